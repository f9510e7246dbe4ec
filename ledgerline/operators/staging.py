"""Staging: one typed, normalised dataset per source at its declared grain.

Staging only renames, casts and normalises, with two exceptions that fix the
grain of dirty sources:

* ``shop_orders`` carries several versions of an order; staging keeps the one
  with the greatest ``updated_at``. It is a two-phase ``max(struct(...))``
  aggregate, so each task pre-reduces its versions before the shuffle.
* ``order_items`` and ``inventory_movements`` carry exact repeats; staging keeps
  each key once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    canonical_channel,
    money,
    name_piece,
    norm_label,
    ratio,
)

ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "total_amount",
    "shipping_amount", "discount_amount", "updated_at", "_loaded_at",
]


def latest_order_versions(shop_orders: DataFrame) -> DataFrame:
    """Raw order rows reduced to the newest version of each order_id (raw types)."""
    others = [c for c in shop_orders.columns if c not in ("order_id", "updated_at")]
    latest = F.max(F.struct("updated_at", *others)).alias("v")
    return (
        shop_orders.groupBy("order_id")
        .agg(latest)
        .select("order_id", "v.updated_at", *[f"v.{c}" for c in others])
    )


def type_orders(orders: DataFrame) -> DataFrame:
    """Cast and normalise order rows (any grain)."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        norm_label("status").alias("status"),
        money("total_amount").alias("total_amount"),
        money("shipping_amount").alias("shipping_amount"),
        money("discount_amount").alias("discount_amount"),
        "updated_at",
        "_loaded_at",
    )


def stg_orders(shop_orders: DataFrame) -> DataFrame:
    """Current version of every order, typed: one row per order_id."""
    return type_orders(latest_order_versions(shop_orders)).select(*ORDER_COLUMNS)


def stg_customers(customers: DataFrame) -> DataFrame:
    return customers.select(
        "customer_id",
        norm_label("email").alias("email"),
        name_piece("full_name", 1).alias("first_name"),
        name_piece("full_name", 2).alias("last_name"),
        "full_name",
        "city",
        "state",
        "country",
        "postal_code",
        canonical_channel("acquisition_channel").alias("acquisition_channel"),
        F.col("is_active").cast("boolean").alias("is_active"),
        "created_at",
        "updated_at",
    )


def stg_products(products: DataFrame) -> DataFrame:
    return products.select(
        "product_id",
        "product_name",
        "sku",
        norm_label("category").alias("category"),
        norm_label("subcategory").alias("subcategory"),
        money("price").alias("list_price"),
        money("cost").alias("cost"),
        F.col("stock_quantity").cast("int").alias("catalog_stock_quantity"),
        norm_label("status").alias("status"),
    )


def distinct_order_lines(order_items: DataFrame) -> DataFrame:
    """Order lines with repeats of the same (order_id, order_item_id) removed.

    A plain aggregate on the line key: each task drops the copies it holds
    before the shuffle, and the shuffle spreads an order's lines over their
    line ids, so neither a line repeated many times nor one very large order
    lands whole on a single task.
    """
    return order_items.dropDuplicates(["order_id", "order_item_id"])


def stg_order_items(order_items: DataFrame) -> DataFrame:
    lines = distinct_order_lines(order_items)
    unit_price = money("unit_price")
    discount = money("discount_amount")
    line_total = (F.col("quantity").cast("decimal(10,0)") * unit_price - discount).cast("decimal(18,2)")
    return lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        F.col("quantity").cast("int").alias("quantity"),
        unit_price.alias("unit_price"),
        discount.alias("discount_amount"),
        line_total.alias("line_total"),
    )


def stg_suppliers(suppliers: DataFrame) -> DataFrame:
    return suppliers.select(
        "supplier_id",
        "supplier_name",
        "country",
        "state",
        norm_label("supplier_type").alias("supplier_type"),
        "avg_lead_time_days",
        F.col("quoted_fill_rate").cast("double").alias("quoted_fill_rate"),
        "payment_terms_days",
        F.col("is_preferred").cast("boolean").alias("is_preferred"),
        F.col("quality_rating").cast("double").alias("quality_rating"),
        "onboarded_at",
    )


def stg_raw_materials(raw_materials: DataFrame) -> DataFrame:
    return raw_materials.select(
        "material_id",
        "material_name",
        norm_label("material_category").alias("material_category"),
        "unit_of_measure",
        money("standard_cost", 12, 4).alias("standard_cost"),
        "reorder_point",
        "current_stock",
        "lead_time_days",
        "created_at",
    )


def stg_manufacturers(manufacturers: DataFrame) -> DataFrame:
    return manufacturers.select(
        "manufacturer_id",
        "manufacturer_name",
        "country",
        "state",
        F.col("avg_yield_rate").cast("double").alias("avg_yield_rate"),
        "production_capacity_units",
        "lead_time_days",
        "quality_certification",
        F.col("defect_rate").cast("double").alias("defect_rate"),
        money("cost_per_unit_labor", 10, 2).alias("cost_per_unit_labor"),
        "onboarded_at",
    )


def stg_purchase_orders(purchase_orders: DataFrame) -> DataFrame:
    return purchase_orders.select(
        "purchase_order_id",
        "supplier_id",
        "order_date",
        "expected_delivery_date",
        "actual_delivery_date",
        norm_label("status").alias("status"),
        "currency",
        "notes",
    )


def stg_purchase_order_items(purchase_order_items: DataFrame) -> DataFrame:
    ordered, received = F.col("qty_ordered"), F.col("qty_received")
    fill = F.when((ordered > 0) & received.isNotNull(), ratio(received, ordered, 4))
    return purchase_order_items.select(
        "po_item_id",
        "purchase_order_id",
        "material_id",
        ordered.cast("int").alias("qty_ordered"),
        received.cast("int").alias("qty_received"),
        money("unit_price", 10, 4).alias("unit_price"),
        money("total_cost", 14, 2).alias("total_cost"),
        fill.alias("line_fill_rate"),
    )


def stg_supplier_materials(supplier_materials: DataFrame) -> DataFrame:
    """Supplier contracts: who sells which material at what quoted price, and for how long."""
    return supplier_materials.withColumn("quoted_unit_price", money("quoted_unit_price", 10, 4))


def stg_production_runs(production_runs: DataFrame) -> DataFrame:
    planned, actual = F.col("planned_quantity"), F.col("actual_quantity")
    cost = money("cost_per_unit", 10, 2)
    yield_rate = F.when((planned > 0) & actual.isNotNull(), ratio(actual, planned, 4))
    total_cost = F.round(actual.cast("decimal(10,0)") * cost, 2).cast("decimal(18,2)")
    return production_runs.select(
        "production_run_id",
        "manufacturer_id",
        "product_id",
        planned.cast("int").alias("planned_quantity"),
        actual.cast("int").alias("actual_quantity"),
        "planned_start_date",
        "actual_end_date",
        norm_label("status").alias("status"),
        cost.alias("cost_per_unit"),
        F.col("defects_found").cast("int").alias("defects_found"),
        F.col("quality_passed").cast("boolean").alias("quality_passed"),
        yield_rate.alias("actual_yield_rate"),
        total_cost.alias("total_production_cost"),
    )


def stg_production_run_inputs(production_run_inputs: DataFrame) -> DataFrame:
    return production_run_inputs.select(
        "run_input_id",
        "production_run_id",
        "material_id",
        money("qty_used", 12, 4).alias("qty_used"),
        money("unit_cost", 10, 4).alias("unit_cost"),
        money("total_material_cost", 14, 2).alias("total_material_cost"),
    )


def stg_inventory_movements(inventory_movements: DataFrame) -> DataFrame:
    return inventory_movements.dropDuplicates(["movement_id"]).select(
        "movement_id",
        "product_id",
        norm_label("movement_type").alias("movement_type"),
        F.col("quantity_change").cast("int").alias("quantity_change"),
        "reference_id",
        "movement_date",
        money("unit_cost", 10, 2).alias("unit_cost"),
        "notes",
        "_loaded_at",
    )


# Staged dataset name -> (source table, staging function).
STAGING = {
    "stg_orders": ("shop_orders", stg_orders),
    "stg_order_items": ("order_items", stg_order_items),
    "stg_customers": ("customers", stg_customers),
    "stg_products": ("products", stg_products),
    "stg_suppliers": ("suppliers", stg_suppliers),
    "stg_raw_materials": ("raw_materials", stg_raw_materials),
    "stg_manufacturers": ("manufacturers", stg_manufacturers),
    "stg_purchase_orders": ("purchase_orders", stg_purchase_orders),
    "stg_purchase_order_items": ("purchase_order_items", stg_purchase_order_items),
    "stg_production_runs": ("production_runs", stg_production_runs),
    "stg_production_run_inputs": ("production_run_inputs", stg_production_run_inputs),
    "stg_inventory_movements": ("inventory_movements", stg_inventory_movements),
}
