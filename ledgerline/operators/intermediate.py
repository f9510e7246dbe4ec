"""Business-rule models between staging and the marts.

Every function takes staged DataFrames (and an ``as_of`` date where recency
matters) and returns a lazy DataFrame. Aggregations are plain ``groupBy().agg``
with conditional aggregates, so Spark plans them as partial + final hash
aggregates: each task pre-reduces its rows before the shuffle, which keeps hot
keys (a customer with 2% of orders, a product with a tenth of the lines, a
manufacturer with a tenth of the runs) from piling raw rows onto one reducer.
Dimension joins carry no broadcast hints: Spark broadcasts a side only when its
measured size is under ``spark.sql.autoBroadcastJoinThreshold`` (AQE re-checks
at runtime) and otherwise sort-merges.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    MONEY,
    as_of_date,
    count_if,
    date_lit,
    flag,
    month_start,
    ratio,
    sum_if,
    week_start,
)
from ledgerline.sources.schemas import REVENUE_STATUSES


def mean4(c: str | Column) -> Column:
    """Mean of the non-null values as DOUBLE, 4 decimals; null over no values.

    The sum stays exact (decimal) and only the final division is floating point.
    """
    x = F.col(c) if isinstance(c, str) else c
    n = F.count(x)
    return F.when(n > 0, F.round(F.sum(x).cast("double") / n, 4))


def is_revenue_status(status: str | Column) -> Column:
    s = F.col(status) if isinstance(status, str) else status
    return s.isin(*REVENUE_STATUSES)


# --------------------------------------------------------------------------- orders

def order_product_lines(lines: DataFrame) -> DataFrame:
    """Staged lines reduced to one row per (order, product): counts and exact sums.

    The per-order summary starts from this narrow aggregate, so the lines
    themselves are shuffled once (by their line key, when repeats are removed)
    and everything after moves at most one row per order and product. Its
    map-side partial aggregate also collapses a very large order to a few rows
    per task before any shuffle by order_id.
    """
    return lines.groupBy("order_id", "product_id").agg(
        F.count("order_item_id").alias("line_ids"),
        F.count(F.lit(1)).alias("line_rows"),
        F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("line_total"),
        F.sum("discount_amount").alias("discount_amount"),
        F.sum("unit_price").alias("unit_price_sum"),
        F.count("unit_price").alias("unit_price_n"),
    )


def order_line_summary(lines: DataFrame) -> DataFrame:
    """Per order: line count, units, line totals, line discounts, distinct products."""
    return order_product_lines(lines).groupBy("order_id").agg(
        F.sum("line_ids").alias("item_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum("line_total").cast(MONEY).alias("items_subtotal"),
        F.sum("discount_amount").cast(MONEY).alias("items_discount_total"),
        F.count("product_id").alias("distinct_product_count"),
    )


ORDERS_ENRICHED_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "total_amount", "shipping_amount",
    "header_discount_amount", "item_count", "total_units", "items_subtotal",
    "items_discount_total", "distinct_product_count", "net_revenue",
    "gross_merchandise_value", "is_revenue_order", "order_size_segment", "order_month",
    "order_week", "order_year", "order_day_of_week",
]


def enrich_orders(orders: DataFrame, summary: DataFrame) -> DataFrame:
    """Attach the line summary to typed orders and derive revenue, size and calendar parts."""
    total = F.col("total_amount")
    size = F.when(total >= 500, "large").when(total >= 100, "medium").otherwise("small")
    return (
        orders.join(summary, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_date",
            "status",
            "total_amount",
            "shipping_amount",
            F.col("discount_amount").alias("header_discount_amount"),
            "item_count",
            "total_units",
            "items_subtotal",
            "items_discount_total",
            "distinct_product_count",
            (total - F.col("shipping_amount")).cast(MONEY).alias("net_revenue"),
            (F.col("items_subtotal") + F.col("items_discount_total")).cast(MONEY)
            .alias("gross_merchandise_value"),
            flag(is_revenue_status("status")).alias("is_revenue_order"),
            size.alias("order_size_segment"),
            month_start("order_date").alias("order_month"),
            week_start("order_date").alias("order_week"),
            F.year("order_date").alias("order_year"),
            F.dayofweek("order_date").alias("order_day_of_week"),
        )
    )


def orders_enriched(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per current order with its line summary (staged inputs).

    ``orders`` comes from ``stg_orders`` (grouped by order_id) and the line
    summary is a partial + final aggregate by order_id, so both sides of the
    join arrive hash-partitioned by order_id with one row per order: the join
    adds no shuffle, and a very large order is reduced map-side to one summary
    row per task before its key is shuffled.
    """
    return enrich_orders(orders, order_line_summary(lines))


# ------------------------------------------------------------------------ customers

CUSTOMER_HISTORY_COLUMNS = [
    "customer_id", "total_orders", "revenue_orders", "cancelled_orders", "lifetime_value",
    "avg_order_value", "first_order_date", "most_recent_order_date", "days_since_last_order",
    "customer_segment", "is_repeat_customer",
]


def customer_segment(revenue_orders: Column, days: Column) -> Column:
    """Recency/frequency segment; the first matching rule wins."""
    return (
        F.when(revenue_orders == 0, "no_purchases")
        .when((days <= 30) & (revenue_orders >= 3), "champion")
        .when((days <= 90) & (revenue_orders >= 2), "loyal")
        .when(days <= 30, "new_customer")
        .when(days.between(91, 180), "at_risk")
        .when(days > 180, "churned")
        .otherwise("one_time")
    )


def order_history_by_customer(enriched: DataFrame) -> DataFrame:
    """Per customer_id aggregates of its orders (orders without a customer are skipped)."""
    revenue = F.col("is_revenue_order") == 1
    net = F.col("net_revenue")
    return (
        enriched.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("total_orders"),
            count_if(revenue).alias("revenue_orders"),
            count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
            count_if(F.col("status") == "refunded").alias("refunded_orders"),
            sum_if(revenue, net).alias("lifetime_value"),
            mean4(F.when(revenue, net)).alias("avg_order_value"),
            F.max(F.when(revenue, net)).alias("max_order_value"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("most_recent_order_date"),
            F.sum("distinct_product_count").alias("total_products_purchased"),
        )
    )


def customer_order_history(customers: DataFrame, enriched: DataFrame,
                           as_of: dt.date | str | None = None) -> DataFrame:
    """One row per customer (with or without orders) with counts, value, recency and segment.

    The customer's own columns are carried along, so the order fact and the
    customer dimension take attributes and history from this one join.
    """
    day = date_lit(as_of_date(as_of))
    history = order_history_by_customer(enriched)
    zero = F.lit(0).cast("bigint")
    joined = customers.join(history, "customer_id", "left")
    revenue_orders = F.coalesce(F.col("revenue_orders"), zero)
    days = F.datediff(day, F.col("most_recent_order_date"))
    attributes = [c for c in customers.columns if c != "customer_id"]
    return joined.select(
        "customer_id",
        *attributes,
        F.coalesce("total_orders", zero).alias("total_orders"),
        revenue_orders.alias("revenue_orders"),
        F.coalesce("cancelled_orders", zero).alias("cancelled_orders"),
        F.coalesce("refunded_orders", zero).alias("refunded_orders"),
        F.coalesce(F.col("lifetime_value"), F.lit(0)).cast(MONEY).alias("lifetime_value"),
        "avg_order_value",
        "max_order_value",
        "first_order_date",
        "most_recent_order_date",
        days.alias("days_since_last_order"),
        F.datediff("most_recent_order_date", "first_order_date").alias("customer_lifespan_days"),
        F.coalesce("total_products_purchased", zero).alias("total_products_purchased"),
        customer_segment(revenue_orders, days).alias("customer_segment"),
        (revenue_orders >= 2).alias("is_repeat_customer"),
    )


# ------------------------------------------------------------------------- products

def revenue_orders(enriched: DataFrame) -> DataFrame:
    return enriched.where(F.col("is_revenue_order") == 1).select("order_id", "order_date")


def revenue_order_lines(lines: DataFrame, enriched: DataFrame) -> DataFrame:
    """Lines of revenue orders per (order, product) (see ``order_product_lines``), with the order date."""
    return order_product_lines(lines).join(revenue_orders(enriched), "order_id", "inner")


def product_sales(lines: DataFrame, enriched: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Per product its sales in revenue orders.

    The lines join their orders as they are: few orders have a product twice, so adding
    lines up per order and product first would shuffle them once more and save nothing.
    """
    since = date_lit(as_of_date(as_of) - dt.timedelta(days=30))
    recent = F.col("order_date") >= since
    priced = F.count("unit_price")
    return (
        lines.join(revenue_orders(enriched), "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("total_line_items"),
            F.sum("quantity").cast("bigint").alias("total_units_sold"),
            F.sum("line_total").alias("total_revenue"),
            F.when(priced > 0, F.round(F.sum("unit_price").cast("double") / priced, 4))
            .alias("avg_selling_price"),
            F.sum("discount_amount").alias("total_discounts"),
            F.min("order_date").alias("first_sale_date"),
            F.max("order_date").alias("last_sale_date"),
            sum_if(recent, "quantity").cast("bigint").alias("units_last_30_days"),
            count_if(recent).alias("line_items_last_30_days"),
        )
    )


def performance_tier(total_revenue: Column, units: Column) -> Column:
    return (
        F.when(total_revenue == 0, "no_sales")
        .when(units >= 50, "top_seller")
        .when(units >= 10, "steady_seller")
        .when(units > 0, "slow_mover")
        .otherwise("stale")
    )


def product_revenue(products: DataFrame, lines: DataFrame, enriched: DataFrame,
                    as_of: dt.date | str | None = None) -> DataFrame:
    """Per product: revenue-order sales, gross margin and 30-day performance tier."""
    sales = product_sales(lines, enriched, as_of)
    zero = F.lit(0).cast("bigint")
    units = F.coalesce("total_units_sold", zero)
    revenue = F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY)
    recent_units = F.coalesce("units_last_30_days", zero)
    margin = F.when(revenue > 0, ratio(revenue - units * F.col("cost"), revenue, 4))
    return products.join(sales, "product_id", "left").select(
        "product_id",
        "product_name",
        "sku",
        "category",
        "subcategory",
        "list_price",
        "cost",
        "catalog_stock_quantity",
        "status",
        units.alias("total_units_sold"),
        revenue.alias("total_revenue"),
        "avg_selling_price",
        F.coalesce("total_line_items", zero).alias("total_line_items"),
        F.coalesce("line_items_last_30_days", zero).alias("line_items_last_30_days"),
        F.coalesce(F.col("total_discounts"), F.lit(0)).cast(MONEY).alias("total_discounts"),
        "first_sale_date",
        "last_sale_date",
        recent_units.alias("units_last_30_days"),
        margin.alias("gross_margin_rate"),
        performance_tier(revenue, recent_units).alias("performance_tier"),
    )


# ------------------------------------------------------------------------ inventory

def movement_totals(movements: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """One fused pass over staged movements: balance, per-type totals and recent sales."""
    t, q = F.col("movement_type"), F.col("quantity_change")
    aggs = [
        F.sum(q).cast("bigint").alias("net_quantity_change"),
        F.coalesce(sum_if(t == "production_receipt", q), F.lit(0)).cast("bigint").alias("units_received"),
        F.coalesce(sum_if(t == "sale", F.abs(q)), F.lit(0)).cast("bigint").alias("units_sold"),
        F.coalesce(sum_if(t == "return", q), F.lit(0)).cast("bigint").alias("units_returned"),
        F.coalesce(sum_if(t == "damaged_write_off", F.abs(q)), F.lit(0)).cast("bigint")
        .alias("units_written_off"),
        F.coalesce(sum_if(t == "adjustment", q), F.lit(0)).cast("bigint").alias("net_adjustments"),
        F.count("movement_id").alias("movement_count"),
        F.min("movement_date").alias("first_movement_date"),
        F.max("movement_date").alias("last_movement_date"),
    ]
    if as_of is not None:
        since = date_lit(as_of_date(as_of) - dt.timedelta(days=30))
        recent_sale = (t == "sale") & (F.col("movement_date") >= since)
        aggs.append(sum_if(recent_sale, F.abs(q)).cast("bigint").alias("units_sold_last_30_days"))
    return movements.groupBy("product_id").agg(*aggs)


def pending_production(runs: DataFrame) -> DataFrame:
    return (
        runs.where(F.col("status") == "in_progress")
        .groupBy("product_id")
        .agg(F.sum("planned_quantity").cast("bigint").alias("pending_units_in_production"))
    )


def inventory_health(products: DataFrame, movements: DataFrame, runs: DataFrame,
                     as_of: dt.date | str | None = None) -> DataFrame:
    """Per product stock position, sales velocity, cover and health status."""
    totals = movement_totals(movements, as_of_date(as_of))
    pending = pending_production(runs)
    zero = F.lit(0).cast("bigint")
    base = (
        products.select("product_id", "product_name", "category", "cost", "catalog_stock_quantity")
        .join(totals, "product_id", "left")
        .join(pending, "product_id", "left")
    )
    on_hand = (F.coalesce("net_quantity_change", zero) + F.col("catalog_stock_quantity")).cast("bigint")
    sold = F.coalesce("units_sold_last_30_days", zero)
    breakdown = ["units_received", "units_sold", "units_returned", "units_written_off", "net_adjustments", "movement_count"]
    pos = base.select(
        "product_id",
        "product_name",
        "category",
        *[F.coalesce(c, zero).alias(c) for c in breakdown],
        "last_movement_date",
        on_hand.alias("current_stock_on_hand"),
        sold.alias("units_sold_last_30_days"),
        (sold.cast("double") / F.lit(30.0)).alias("avg_daily_sales_rate"),
        F.coalesce("pending_units_in_production", zero).alias("pending_units_in_production"),
        F.round(on_hand.cast("decimal(20,0)") * F.col("cost"), 2).cast(MONEY).alias("inventory_value_at_cost"),
    )
    rate = F.col("avg_daily_sales_rate")
    stock = F.col("current_stock_on_hand")
    cover = F.when(rate > 0, stock.cast("double") / rate)
    alert = flag((stock <= 0) | ((rate > 0) & (cover < 30)))
    status = (
        F.when(stock <= 0, "stockout")
        .when(cover < 7, "critical")
        .when(cover < 30, "low")
        .when(cover > 120, "overstock")
        .when(rate > 0, "healthy")
        .otherwise("no_velocity")
    )
    return pos.select(
        "*",
        F.round(cover, 1).alias("days_of_stock_remaining"),
        alert.alias("reorder_alert"),
        status.alias("stock_health_status"),
    ).withColumn(
        "needs_immediate_reorder",
        (F.col("reorder_alert") == 1) & (F.col("pending_units_in_production") == 0),
    )


# ------------------------------------------------------------------------ suppliers

DELIVERED_PO_STATUSES = ["received", "partially_received"]


def po_delivery(purchase_orders: DataFrame) -> DataFrame:
    actual, expected = F.col("actual_delivery_date"), F.col("expected_delivery_date")
    late = actual > expected
    return purchase_orders.groupBy("supplier_id").agg(
        F.count(F.lit(1)).alias("total_pos"),
        count_if(F.col("status") == "received").alias("received_pos"),
        count_if(F.col("status").isin(*DELIVERED_PO_STATUSES)).alias("fulfilled_po_count"),
        count_if(F.col("status") == "cancelled").alias("cancelled_pos"),
        count_if(actual <= expected).alias("on_time_deliveries"),
        count_if(late).alias("late_deliveries"),
        F.avg(F.when(late, F.datediff(actual, expected))).cast("double").alias("avg_days_late"),
        F.avg(F.when(actual.isNotNull(), F.datediff(actual, "order_date"))).cast("double")
        .alias("avg_actual_lead_time_days"),
        F.min("order_date").alias("first_po_date"),
        F.max("order_date").alias("most_recent_po_date"),
    )


def cost_variance(unit_price: Column, standard_cost: Column) -> Column:
    """(price − standard) / standard as DOUBLE where the standard cost is positive."""
    return F.when(
        standard_cost > 0,
        (unit_price.cast("double") - standard_cost.cast("double")) / standard_cost.cast("double"),
    )


def po_fill_rates(purchase_orders: DataFrame, po_items: DataFrame, materials: DataFrame) -> DataFrame:
    delivered = purchase_orders.where(F.col("status").isin(*DELIVERED_PO_STATUSES)).select(
        "purchase_order_id", "supplier_id"
    )
    std = materials.select("material_id", "standard_cost")
    return (
        po_items.join(delivered, "purchase_order_id", "inner")
        .join(std, "material_id", "left")
        .groupBy("supplier_id")
        .agg(
            F.sum("qty_ordered").cast("bigint").alias("total_qty_ordered"),
            F.sum(F.coalesce("qty_received", F.lit(0))).cast("bigint").alias("total_qty_received"),
            F.sum("total_cost").cast(MONEY).alias("total_po_spend"),
            F.avg(cost_variance(F.col("unit_price"), F.col("standard_cost"))).alias("avg_cost_variance_pct"),
        )
    )


def supplier_score(otd: Column, fill: Column, quoted: Column, quality: Column, variance: Column) -> Column:
    cost_part = (
        F.when(variance.isNull(), 5)
        .when(variance <= 0, 10)
        .when(variance <= 0.05, 8)
        .when(variance <= 0.15, 5)
        .otherwise(2)
    )
    raw = (
        F.coalesce(otd, quoted) * 40
        + F.coalesce(fill, quoted) * 35
        + quality / 5 * 15
        + cost_part
    )
    return F.round(raw, 1)


def supplier_performance(suppliers: DataFrame, purchase_orders: DataFrame, po_items: DataFrame,
                         materials: DataFrame, coverage: DataFrame) -> DataFrame:
    """One row per supplier with its terms, deliveries, fill and cost rates, and score.

    ``coverage`` has each supplier's ``materials_supplied`` and ``primary_material_count``.
    """
    delivery = po_delivery(purchase_orders)
    fills = po_fill_rates(purchase_orders, po_items, materials)
    zero = F.lit(0).cast("bigint")
    covered = coverage.select("supplier_id", "materials_supplied", "primary_material_count")
    base = suppliers.join(delivery, "supplier_id", "left").join(fills, "supplier_id", "left").join(covered, "supplier_id", "left")
    received = F.coalesce("received_pos", zero)
    ordered = F.coalesce("total_qty_ordered", zero)
    perf = base.select(
        "supplier_id",
        "supplier_name",
        "supplier_type",
        "country",
        "state",
        "onboarded_at",
        "materials_supplied",
        "primary_material_count",
        "quoted_fill_rate",
        "quality_rating",
        "is_preferred",
        "payment_terms_days",
        F.col("avg_lead_time_days").alias("quoted_lead_time_days"),
        "first_po_date",
        "most_recent_po_date",
        F.coalesce("total_pos", zero).alias("total_pos"),
        received.alias("received_pos"),
        F.coalesce("fulfilled_po_count", zero).alias("fulfilled_po_count"),
        F.coalesce("cancelled_pos", zero).alias("cancelled_pos"),
        F.coalesce("on_time_deliveries", zero).alias("on_time_deliveries"),
        F.coalesce("late_deliveries", zero).alias("late_deliveries"),
        "avg_days_late",
        "avg_actual_lead_time_days",
        F.when(received > 0, ratio(F.coalesce("on_time_deliveries", zero), received, 4))
        .alias("on_time_delivery_rate"),
        F.when(ordered > 0, ratio(F.coalesce("total_qty_received", zero), ordered, 4))
        .alias("actual_fill_rate"),
        F.coalesce(F.col("total_po_spend"), F.lit(0)).cast(MONEY).alias("total_po_spend"),
        "avg_cost_variance_pct",
    )
    score = supplier_score(
        F.col("on_time_delivery_rate"), F.col("actual_fill_rate"), F.col("quoted_fill_rate"),
        F.col("quality_rating"), F.col("avg_cost_variance_pct"),
    )
    tier = (
        F.when(F.col("total_pos") == 0, "unrated")
        .when(F.col("supplier_score") >= 85, "gold")
        .when(F.col("supplier_score") >= 70, "silver")
        .when(F.col("supplier_score") >= 55, "bronze")
        .otherwise("probation")
    )
    return perf.withColumn("supplier_score", score).withColumn("performance_tier", tier)


# -------------------------------------------------------------------- manufacturers

def run_summary(runs: DataFrame) -> DataFrame:
    actual = F.coalesce("actual_quantity", F.lit(0))
    return runs.groupBy("manufacturer_id").agg(
        F.count(F.lit(1)).alias("total_runs"),
        count_if(F.col("status") == "completed").alias("completed_runs"),
        count_if(F.col("status") == "cancelled").alias("cancelled_runs"),
        count_if(F.col("status") == "in_progress").alias("in_progress_runs"),
        F.sum("planned_quantity").cast("bigint").alias("total_planned_units"),
        F.sum(actual).cast("bigint").alias("total_actual_units"),
        F.sum(F.coalesce("defects_found", F.lit(0))).cast("bigint").alias("total_defects"),
        F.sum(F.coalesce(F.col("total_production_cost"), F.lit(0))).cast(MONEY).alias("total_labor_cost"),
        F.countDistinct("product_id").alias("distinct_products_made"),
        F.avg(F.datediff("actual_end_date", "planned_start_date")).alias("avg_run_duration_days"),
        F.min("planned_start_date").alias("first_run_date"),
        F.max(F.coalesce("actual_end_date", "planned_start_date")).alias("most_recent_run_date"),
    )


def material_cost_by_manufacturer(runs: DataFrame, inputs: DataFrame) -> DataFrame:
    """Material cost of all inputs of each manufacturer's runs (every run status)."""
    return (
        inputs.join(runs.select("production_run_id", "manufacturer_id"), "production_run_id", "inner")
        .groupBy("manufacturer_id")
        .agg(
            F.sum("total_material_cost").cast(MONEY).alias("total_material_cost"),
            F.countDistinct("material_id").alias("distinct_materials_used"),
        )
    )


def manufacturer_tier(total_runs: Column, yield_rate: Column, defect_rate: Column) -> Column:
    return (
        F.when(total_runs == 0, "unrated")
        .when((yield_rate >= 0.92) & (defect_rate <= 0.02), "tier_1")
        .when((yield_rate >= 0.85) & (defect_rate <= 0.03), "tier_2")
        .when(yield_rate >= 0.75, "tier_3")
        .otherwise("under_review")
    )


def manufacturer_performance(manufacturers: DataFrame, runs: DataFrame, inputs: DataFrame) -> DataFrame:
    summary = run_summary(runs)
    materials = material_cost_by_manufacturer(runs, inputs)
    zero = F.lit(0).cast("bigint")
    base = manufacturers.join(summary, "manufacturer_id", "left").join(materials, "manufacturer_id", "left")
    actual = F.coalesce("total_actual_units", zero)
    planned = F.col("total_planned_units")
    labor = F.coalesce(F.col("total_labor_cost"), F.lit(0)).cast(MONEY)
    material = F.coalesce(F.col("total_material_cost"), F.lit(0)).cast(MONEY)
    perf = base.select(
        "manufacturer_id",
        "manufacturer_name",
        "country",
        "state",
        "onboarded_at",
        "lead_time_days",
        "avg_yield_rate",
        "defect_rate",
        "cost_per_unit_labor",
        "production_capacity_units",
        "quality_certification",
        "avg_run_duration_days",
        "first_run_date",
        "most_recent_run_date",
        "distinct_products_made",
        F.coalesce("total_runs", zero).alias("total_runs"),
        F.coalesce("completed_runs", zero).alias("completed_runs"),
        F.coalesce("cancelled_runs", zero).alias("cancelled_runs"),
        F.coalesce("in_progress_runs", zero).alias("in_progress_runs"),
        F.coalesce(planned, zero).alias("total_planned_units"),
        actual.alias("total_actual_units"),
        F.coalesce("total_defects", zero).alias("total_defects"),
        F.when(planned > 0, ratio(actual, planned, 4)).alias("overall_yield_rate"),
        F.when(actual > 0, ratio(F.coalesce("total_defects", zero), actual, 6)).alias("actual_defect_rate"),
        labor.alias("total_labor_cost"),
        material.alias("total_material_cost"),
        (labor + material).cast(MONEY).alias("total_manufacturing_cost"),
        F.when(actual > 0, ratio(labor + material, actual, 4)).alias("true_cost_per_unit"),
        ratio(labor, actual, 4).alias("avg_labor_cost_per_unit"),
        F.coalesce("distinct_materials_used", zero).alias("distinct_materials_used"),
    )
    return perf.withColumn(
        "yield_variance", F.round(F.col("overall_yield_rate") - F.col("avg_yield_rate"), 4)
    ).withColumn(
        "manufacturer_tier",
        manufacturer_tier(F.col("total_runs"), F.col("overall_yield_rate"), F.col("actual_defect_rate")),
    ).withColumn("efficiency_score", efficiency_score())


def efficiency_score() -> Column:
    """Weighted 0-100 score against the manufacturer's quoted yield, defect rate and labour cost."""
    y, q = F.col("overall_yield_rate"), F.col("avg_yield_rate")
    d, r = F.col("actual_defect_rate"), F.col("defect_rate")
    c, lab = F.col("true_cost_per_unit"), F.col("cost_per_unit_labor").cast("double")
    yield_part = (
        F.when(y.isNull(), 20).when(y >= q, 40).when(y >= q - 0.05, 32).when(y >= q - 0.10, 24).otherwise(12)
    )
    defect_part = (
        F.when(d.isNull(), 15).when(d <= r, 30).when(d <= r * 1.5, 21).when(d <= r * 2, 12).otherwise(3)
    )
    cost_part = (
        F.when(c.isNull(), 10).when(c <= lab, 20).when(c <= lab * 1.1, 16).when(c <= lab * 1.25, 10)
        .otherwise(4)
    )
    completion = F.when(F.col("total_runs") == 0, F.lit(5.0)).otherwise(
        F.col("completed_runs").cast("double") / F.col("total_runs") * 10
    )
    return F.round((yield_part + defect_part + cost_part).cast("double") + completion, 1)


# ---------------------------------------------------------------------- true margin

def completed_run_inputs(runs: DataFrame, inputs: DataFrame) -> DataFrame:
    completed = runs.where(F.col("status") == "completed").select(
        "production_run_id", "product_id", "actual_quantity"
    )
    return inputs.join(completed, "production_run_id", "inner")


def material_cost_per_unit(runs: DataFrame, inputs: DataFrame, grain: str = "input_line") -> DataFrame:
    """Material cost per produced unit and product.

    ``grain="input_line"`` carries each run's quantity on every one of its
    input lines (a run with three inputs counts its quantity three times), the
    definition the published true-margin mart uses. ``grain="run"`` totals
    inputs per run first, so each run's quantity counts once.
    """
    qty = F.coalesce("actual_quantity", F.lit(0))
    if grain == "input_line":
        lines = completed_run_inputs(runs, inputs)
        agg = lines.groupBy("product_id").agg(
            F.sum("total_material_cost").alias("material_cost"),
            F.sum(qty).cast("bigint").alias("units"),
        )
    elif grain == "run":
        per_run = inputs.groupBy("production_run_id").agg(
            F.sum("total_material_cost").alias("run_material_cost")
        )
        completed = runs.where(F.col("status") == "completed").select(
            "production_run_id", "product_id", "actual_quantity"
        )
        agg = completed.join(per_run, "production_run_id", "inner").groupBy("product_id").agg(
            F.sum("run_material_cost").alias("material_cost"),
            F.sum(qty).cast("bigint").alias("units"),
        )
    else:
        raise ValueError(f"grain must be 'input_line' or 'run', not {grain!r}")
    return agg.select(
        "product_id",
        F.when(F.col("units") > 0, ratio("material_cost", "units", 4)).alias("material_cost_per_unit"),
    )


def labor_cost_per_unit(runs: DataFrame) -> DataFrame:
    return (
        runs.where(F.col("status") == "completed")
        .groupBy("product_id")
        .agg(F.avg(F.col("cost_per_unit").cast("double")).alias("avg_labor_cost_per_unit"))
    )


LOGISTICS_SHARE = 0.08  # freight estimate: 8% of the material's average purchase price


def material_purchase_price(purchase_orders: DataFrame, po_items: DataFrame) -> DataFrame:
    """Mean unit price per material over lines of received or partially received purchase orders."""
    delivered = purchase_orders.where(F.col("status").isin(*DELIVERED_PO_STATUSES)).select("purchase_order_id")
    return (
        po_items.join(delivered, "purchase_order_id", "inner")
        .groupBy("material_id")
        .agg(F.avg(F.col("unit_price").cast("double")).alias("avg_purchase_price"))
    )


def logistics_cost_per_unit(runs: DataFrame, inputs: DataFrame, purchase_orders: DataFrame,
                            po_items: DataFrame) -> DataFrame:
    return (
        completed_run_inputs(runs, inputs)
        .join(material_purchase_price(purchase_orders, po_items), "material_id", "left")
        .groupBy("product_id")
        .agg(F.avg(F.col("avg_purchase_price") * LOGISTICS_SHARE).alias("logistics_cost_per_unit"))
    )


def input_line_costs(runs: DataFrame, inputs: DataFrame, purchase_orders: DataFrame,
                     po_items: DataFrame) -> DataFrame:
    """Material cost per unit (input-line grain) and logistics per product in one pass.

    Both are aggregates over the same completed-run input lines, so one join
    and one shuffle by product serve them.
    """
    qty = F.coalesce("actual_quantity", F.lit(0))
    agg = (
        completed_run_inputs(runs, inputs)
        .join(material_purchase_price(purchase_orders, po_items), "material_id", "left")
        .groupBy("product_id")
        .agg(
            F.sum("total_material_cost").alias("material_cost"),
            F.sum(qty).cast("bigint").alias("units"),
            F.avg(F.col("avg_purchase_price") * LOGISTICS_SHARE).alias("logistics_cost_per_unit"),
        )
    )
    return agg.select(
        "product_id",
        F.when(F.col("units") > 0, ratio("material_cost", "units", 4)).alias("material_cost_per_unit"),
        "logistics_cost_per_unit",
    )


def margin_health(true_margin: Column) -> Column:
    return (
        F.when(true_margin.isNull(), "unknown")
        .when(true_margin < 0, "negative")
        .when(true_margin < 0.10, "critical")
        .when(true_margin < 0.20, "at_risk")
        .when(true_margin < 0.35, "acceptable")
        .when(true_margin < 0.50, "good")
        .otherwise("excellent")
    )


def product_true_margin(products: DataFrame, revenue: DataFrame, runs: DataFrame, inputs: DataFrame,
                        purchase_orders: DataFrame, po_items: DataFrame,
                        grain: str = "input_line") -> DataFrame:
    """True landed cost (material + labour + logistics) against price and catalog cost.

    ``revenue`` is the output of :func:`product_revenue` (for the selling price).
    """
    if grain == "input_line":
        line_costs = input_line_costs(runs, inputs, purchase_orders, po_items)
    else:
        line_costs = material_cost_per_unit(runs, inputs, grain).join(
            logistics_cost_per_unit(runs, inputs, purchase_orders, po_items), "product_id", "full"
        )
    labor = labor_cost_per_unit(runs)
    base = (
        products.select("product_id", "product_name", "category", "list_price", "cost")
        .join(revenue.select("product_id", "avg_selling_price"), "product_id", "left")
        .join(line_costs, "product_id", "left")
        .join(labor, "product_id", "left")
    )
    landed = (
        F.coalesce("material_cost_per_unit", F.lit(0.0))
        + F.coalesce("avg_labor_cost_per_unit", F.lit(0.0))
        + F.coalesce("logistics_cost_per_unit", F.lit(0.0))
    )
    price, cost, asp = F.col("list_price"), F.col("cost"), F.col("avg_selling_price")
    out = base.select(
        "product_id",
        "product_name",
        "category",
        "list_price",
        "avg_selling_price",
        F.col("cost").alias("catalog_cost"),
        "material_cost_per_unit",
        "avg_labor_cost_per_unit",
        F.coalesce("logistics_cost_per_unit", F.lit(0.0)).alias("logistics_cost_per_unit"),
        landed.alias("true_landed_cost"),
        flag(F.col("material_cost_per_unit").isNotNull() & F.col("avg_labor_cost_per_unit").isNotNull())
        .alias("has_true_cost_data"),
        F.when(price > 0, ratio(price - cost, price, 4)).alias("catalog_margin_rate"),
    )
    tl = F.col("true_landed_cost")
    out = out.withColumn(
        "true_margin_rate", F.when((asp > 0) & (tl > 0), F.round((asp - tl) / asp, 4))
    )
    catalog = F.col("catalog_cost")
    cost_variance = F.when(catalog > 0, ratio(F.col("true_landed_cost") - catalog.cast("double"), catalog, 4))
    return out.select(
        "*",
        cost_variance.alias("cost_variance_pct"),
        F.round(F.col("catalog_margin_rate") - F.col("true_margin_rate"), 4).alias("margin_gap"),
        margin_health(F.col("true_margin_rate")).alias("margin_health"),
        flag(F.col("true_margin_rate") < 0.20).alias("margin_risk_flag"),
    )
