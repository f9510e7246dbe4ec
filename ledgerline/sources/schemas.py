"""Declared schemas of the raw extracts.

Raw tables keep the loader's types (DOUBLE money, UTC timestamps); staging casts
them. The first column of every source is its key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

S, D, TS, DB, I, B = StringType(), DateType(), TimestampType(), DoubleType(), IntegerType(), BooleanType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_date", D), ("status", S),
        ("total_amount", DB), ("shipping_amount", DB), ("discount_amount", DB),
        ("updated_at", TS), ("_loaded_at", TS),
    ),
    "order_items": _schema(
        ("order_item_id", S), ("order_id", S), ("product_id", S), ("quantity", I),
        ("unit_price", DB), ("discount_amount", DB), ("_loaded_at", TS),
    ),
    "customers": _schema(
        ("customer_id", S), ("full_name", S), ("email", S), ("city", S), ("state", S),
        ("country", S), ("postal_code", S), ("acquisition_channel", S), ("is_active", B),
        ("created_at", TS), ("updated_at", TS), ("_loaded_at", TS),
    ),
    "products": _schema(
        ("product_id", S), ("product_name", S), ("category", S), ("subcategory", S),
        ("sku", S), ("price", DB), ("cost", DB), ("stock_quantity", I), ("status", S),
        ("created_at", TS), ("updated_at", TS), ("_loaded_at", TS),
    ),
    "suppliers": _schema(
        ("supplier_id", S), ("supplier_name", S), ("country", S), ("state", S),
        ("supplier_type", S), ("avg_lead_time_days", I), ("quoted_fill_rate", DB),
        ("payment_terms_days", I), ("is_preferred", B), ("quality_rating", DB),
        ("onboarded_at", TS), ("_loaded_at", TS),
    ),
    "raw_materials": _schema(
        ("material_id", S), ("material_name", S), ("material_category", S),
        ("unit_of_measure", S), ("standard_cost", DB), ("reorder_point", I),
        ("current_stock", I), ("lead_time_days", I), ("created_at", TS), ("_loaded_at", TS),
    ),
    "manufacturers": _schema(
        ("manufacturer_id", S), ("manufacturer_name", S), ("country", S), ("state", S),
        ("avg_yield_rate", DB), ("production_capacity_units", I), ("lead_time_days", I),
        ("quality_certification", S), ("defect_rate", DB), ("cost_per_unit_labor", DB),
        ("onboarded_at", TS), ("_loaded_at", TS),
    ),
    "purchase_orders": _schema(
        ("purchase_order_id", S), ("supplier_id", S), ("order_date", D),
        ("expected_delivery_date", D), ("actual_delivery_date", D), ("status", S),
        ("currency", S), ("notes", S), ("_loaded_at", TS),
    ),
    "purchase_order_items": _schema(
        ("po_item_id", S), ("purchase_order_id", S), ("material_id", S), ("qty_ordered", I),
        ("qty_received", I), ("unit_price", DB), ("total_cost", DB), ("_loaded_at", TS),
    ),
    "production_runs": _schema(
        ("production_run_id", S), ("manufacturer_id", S), ("product_id", S),
        ("planned_quantity", I), ("actual_quantity", I), ("planned_start_date", D),
        ("actual_end_date", D), ("status", S), ("cost_per_unit", DB), ("defects_found", I),
        ("quality_passed", B), ("_loaded_at", TS),
    ),
    "production_run_inputs": _schema(
        ("run_input_id", S), ("production_run_id", S), ("material_id", S), ("qty_used", DB),
        ("unit_cost", DB), ("total_material_cost", DB), ("_loaded_at", TS),
    ),
    "inventory_movements": _schema(
        ("movement_id", S), ("product_id", S), ("movement_type", S), ("quantity_change", I),
        ("reference_id", S), ("movement_date", D), ("unit_cost", DB), ("notes", S),
        ("_loaded_at", TS),
    ),
    "supplier_materials": _schema(
        ("supplier_material_id", S), ("supplier_id", S), ("material_id", S), ("quoted_unit_price", DB),
        ("min_order_quantity", I), ("lead_time_days", I), ("is_primary_supplier", B),
        ("contract_start_date", D), ("contract_end_date", D), ("_loaded_at", TS),
    ),
}

# The extracts of the regular load. Supplier contracts come apart from it.
SOURCES: list[str] = [name for name in RAW_SCHEMAS if name != "supplier_materials"]


def key_column(source: str) -> str:
    """The key of a source is its first declared column."""
    return RAW_SCHEMAS[source].fields[0].name


# References a source row needs to be loadable at all (besides its key).
REQUIRED_REFERENCES: dict[str, list[str]] = {
    "order_items": ["order_id", "product_id"],
    "purchase_order_items": ["purchase_order_id"],
    "production_run_inputs": ["production_run_id"],
    "inventory_movements": ["product_id"],
}

# Foreign keys: (child table, child column, parent table); the parent column is the parent key.
REFERENCES: list[tuple[str, str, str]] = [
    ("shop_orders", "customer_id", "customers"),
    ("order_items", "order_id", "shop_orders"),
    ("order_items", "product_id", "products"),
    ("purchase_orders", "supplier_id", "suppliers"),
    ("purchase_order_items", "purchase_order_id", "purchase_orders"),
    ("purchase_order_items", "material_id", "raw_materials"),
    ("production_runs", "manufacturer_id", "manufacturers"),
    ("production_runs", "product_id", "products"),
    ("production_run_inputs", "production_run_id", "production_runs"),
    ("production_run_inputs", "material_id", "raw_materials"),
    ("inventory_movements", "product_id", "products"),
]

# Allowed label values, compared after lower-casing and trimming.
ORDER_STATUSES = ["pending", "processing", "shipped", "delivered", "cancelled", "refunded"]
PO_STATUSES = ["submitted", "acknowledged", "shipped", "received", "partially_received", "cancelled"]
RUN_STATUSES = ["planned", "in_progress", "completed", "cancelled"]
MOVEMENT_TYPES = ["production_receipt", "sale", "adjustment", "return", "damaged_write_off"]
PRODUCT_STATUSES = ["active", "discontinued", "draft"]

ACCEPTED_VALUES: list[tuple[str, str, list[str]]] = [
    ("shop_orders", "status", ORDER_STATUSES),
    ("purchase_orders", "status", PO_STATUSES),
    ("production_runs", "status", RUN_STATUSES),
    ("inventory_movements", "movement_type", MOVEMENT_TYPES),
    ("products", "status", PRODUCT_STATUSES),
]

# Statuses that make a customer order count as revenue.
REVENUE_STATUSES = ["delivered", "shipped", "processing"]
