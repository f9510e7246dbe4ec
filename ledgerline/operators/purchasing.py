"""Supplier contracts: what they cover, what they save, and whether purchases keep to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import MONEY, as_of_date, count_if, date_lit, sum_if
from ledgerline.operators.intermediate import DELIVERED_PO_STATUSES


def in_force(day: Column) -> Column:
    """Whether a contract runs on ``day``; one without an end date runs on."""
    return (F.col("contract_start_date") <= day) & (F.col("contract_end_date").isNull() | (day <= F.col("contract_end_date")))


def supplier_material_coverage(suppliers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per supplier the materials it quotes, its primary contracts and its mean quoted price."""
    quotes = contracts.groupBy("supplier_id").agg(
        F.countDistinct("material_id").alias("materials"), count_if(F.col("is_primary_supplier")).alias("primary"),
        F.avg(F.col("quoted_unit_price").cast("double")).alias("avg_quoted_price"))
    return suppliers.select("supplier_id").join(quotes, "supplier_id", "left").select(
        "supplier_id", F.coalesce("materials", F.lit(0)).cast("bigint").alias("materials_supplied"),
        F.coalesce("primary", F.lit(0)).cast("bigint").alias("primary_material_count"), "avg_quoted_price")


def cheapest_material_source(materials: DataFrame, contracts: DataFrame, suppliers: DataFrame,
                             as_of: dt.date | str | None = None) -> DataFrame:
    """Per material the cheapest offer on a date, and its saving against the primary supplier.

    Of equal prices the shorter lead time wins, then the supplier id.
    """
    offers = contracts.where(F.col("quoted_unit_price").isNotNull() & in_force(date_lit(as_of_date(as_of)))) \
        .join(suppliers.select("supplier_id"), "supplier_id", "left_semi")
    best = offers.groupBy("material_id").agg(
        F.countDistinct("supplier_id").alias("suppliers"),
        F.min(F.struct("quoted_unit_price", "lead_time_days", "supplier_id")).alias("best"),
        F.min(F.when(F.col("is_primary_supplier"), F.col("quoted_unit_price"))).alias("primary_unit_price"))
    return materials.select("material_id").join(best, "material_id", "left").select(
        "material_id", F.coalesce("suppliers", F.lit(0)).cast("bigint").alias("supplier_count"),
        F.col("best.supplier_id").alias("cheapest_supplier_id"),
        F.col("best.quoted_unit_price").alias("cheapest_unit_price"),
        F.col("best.lead_time_days").alias("cheapest_lead_time_days"), "primary_unit_price",
        (F.col("primary_unit_price") - F.col("best.quoted_unit_price")).cast("decimal(10,4)").alias("saving_per_unit"))


def purchase_prices_against_quotes(purchase_orders: DataFrame, po_items: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per supplier and material what was paid, against the contract in force on the order date.

    Lines are summed per supplier, material and day before they meet the contracts, so a
    large supplier brings one row a day, and every line counts once. Of several contracts
    the latest holds.
    """
    delivered = purchase_orders.where(F.col("status").isin(*DELIVERED_PO_STATUSES)) \
        .select("purchase_order_id", "supplier_id", "order_date")
    key = ["supplier_id", "material_id", "order_date"]
    ordered = F.col("qty_ordered").cast("decimal(10,0)")
    bought = po_items.join(delivered, "purchase_order_id").groupBy(*key).agg(
        F.count("*").alias("lines"), F.sum("total_cost").alias("spend"),
        F.sum(ordered * F.col("unit_price")).alias("paid"), sum_if(F.col("unit_price").isNotNull(), ordered).alias("units"))
    terms = contracts.where("quoted_unit_price IS NOT NULL").select(
        F.col("supplier_id").alias("seller"), F.col("material_id").alias("material"), "contract_start_date",
        "contract_end_date", "supplier_material_id", "quoted_unit_price")
    matches = (F.col("supplier_id") == F.col("seller")) & (F.col("material_id") == F.col("material")) & in_force(F.col("order_date"))
    latest = F.max(F.when(F.col("seller").isNotNull(), F.struct("contract_start_date", "supplier_material_id", "quoted_unit_price")))
    sums = ["lines", "spend", "paid", "units"]
    quoted = bought.join(terms, matches, "left").groupBy(*key, *sums).agg(latest.alias("contract"))
    has_quote = F.col("contract").isNotNull()
    overpaid = F.col("paid") - F.col("units") * F.col("contract.quoted_unit_price")
    return quoted.groupBy("supplier_id", "material_id").agg(
        F.sum("lines").alias("line_count"), F.sum("spend").cast(MONEY).alias("total_spend"),
        F.coalesce(sum_if(has_quote, "lines"), F.lit(0)).cast("bigint").alias("quoted_line_count"),
        F.coalesce(sum_if(~has_quote, "spend"), F.lit(0)).cast(MONEY).alias("off_contract_spend"),
        F.sum(overpaid).cast("decimal(22,4)").alias("overpaid_amount"))
