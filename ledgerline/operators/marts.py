"""The eight BI marts (facts and dimensions).

Each ``*_COLUMNS`` list is the published column set of a mart; the builders
return those columns first and, with ``with_extras=True``, the surrogate key and
convenience flags after them (extra columns never break a reader that selects by
name).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    MONEY,
    as_of_date,
    flag,
    month_start,
    norm_label,
    ratio,
    surrogate_key,
    utc_midnight,
)
from ledgerline.operators.joins import left_join_spreading_null_keys

FCT_ORDERS_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_month", "order_year", "status",
    "order_size_segment", "total_amount", "shipping_amount", "net_revenue", "item_count",
    "total_units", "distinct_product_count", "is_revenue_order", "customer_first_name",
    "customer_last_name", "customer_city", "customer_state", "customer_country",
    "acquisition_channel", "customer_segment",
]

DIM_CUSTOMERS_COLUMNS = [
    "customer_id", "email", "first_name", "last_name", "full_name", "acquisition_channel",
    "customer_segment", "total_orders", "revenue_orders", "lifetime_value", "avg_order_value",
    "days_since_last_order", "has_purchased", "is_high_value", "account_tenure",
]

DIM_PRODUCTS_COLUMNS = [
    "product_id", "category", "status", "list_price", "cost", "total_units_sold", "total_revenue",
    "avg_selling_price", "units_last_30_days", "gross_margin_rate", "performance_tier",
    "list_margin_rate", "is_available",
]

DIM_SUPPLIERS_COLUMNS = [
    "supplier_id", "total_pos", "received_pos", "on_time_deliveries", "late_deliveries",
    "avg_days_late", "on_time_delivery_rate", "actual_fill_rate", "avg_cost_variance_pct",
    "supplier_score", "performance_tier",
]

DIM_MANUFACTURERS_COLUMNS = [
    "manufacturer_id", "total_runs", "completed_runs", "overall_yield_rate", "actual_defect_rate",
    "total_labor_cost", "total_material_cost", "true_cost_per_unit", "yield_variance",
    "manufacturer_tier",
]

FCT_TRUE_MARGIN_COLUMNS = [
    "product_id", "avg_selling_price", "catalog_cost", "material_cost_per_unit",
    "avg_labor_cost_per_unit", "logistics_cost_per_unit", "true_landed_cost",
    "has_true_cost_data", "catalog_margin_rate", "true_margin_rate", "margin_gap",
    "margin_health", "margin_risk_flag",
]

FCT_INVENTORY_HEALTH_COLUMNS = [
    "product_id", "current_stock_on_hand", "units_sold_last_30_days", "avg_daily_sales_rate",
    "pending_units_in_production", "inventory_value_at_cost", "days_of_stock_remaining",
    "reorder_alert", "stock_health_status", "needs_immediate_reorder",
]

FCT_INVENTORY_MOVEMENTS_COLUMNS = [
    "movement_id", "product_id", "movement_date", "movement_month", "movement_year",
    "movement_type", "quantity_change", "quantity_absolute", "movement_direction", "unit_cost",
    "movement_value", "reference_id", "notes", "product_name", "category",
]

# Mart name -> (published columns, key column).
MART_COLUMNS = {
    "fct_orders": (FCT_ORDERS_COLUMNS, "order_id"),
    "dim_customers": (DIM_CUSTOMERS_COLUMNS, "customer_id"),
    "dim_products": (DIM_PRODUCTS_COLUMNS, "product_id"),
    "dim_suppliers": (DIM_SUPPLIERS_COLUMNS, "supplier_id"),
    "dim_manufacturers": (DIM_MANUFACTURERS_COLUMNS, "manufacturer_id"),
    "fct_true_margin": (FCT_TRUE_MARGIN_COLUMNS, "product_id"),
    "fct_inventory_health": (FCT_INVENTORY_HEALTH_COLUMNS, "product_id"),
    "fct_inventory_movements": (FCT_INVENTORY_MOVEMENTS_COLUMNS, "movement_id"),
}


def _finish(df: DataFrame, columns: list[str], extras: list, with_extras: bool) -> DataFrame:
    return df.select(*columns, *extras) if with_extras else df.select(*columns)


def customer_attributes(history: DataFrame) -> DataFrame:
    """Customer columns denormalised onto orders: name, location, channel, segment.

    ``history`` is the customer order history, which carries the staged
    customer columns.
    """
    return history.select(
        "customer_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("city").alias("customer_city"),
        F.col("state").alias("customer_state"),
        F.col("country").alias("customer_country"),
        "acquisition_channel",
        "customer_segment",
    )


def fct_orders(enriched: DataFrame, history: DataFrame, with_extras: bool = False) -> DataFrame:
    """Order fact: every current order once, with its customer's attributes (null if unknown).

    The join is on customer_id, whose distribution is skewed: orders without a
    customer are spread by order_id instead of sharing the null key's partition
    (they match nothing either way), and AQE's skew-join handling splits the
    oversized partitions a very large account gives the order side.
    """
    df = left_join_spreading_null_keys(enriched, customer_attributes(history), "customer_id", "order_id")
    extras = [surrogate_key("order_id").alias("order_sk"), "order_week", "order_day_of_week", "items_subtotal",
              "gross_merchandise_value", "header_discount_amount", "items_discount_total"]
    return _finish(df, FCT_ORDERS_COLUMNS, extras, with_extras)


def customer_dimension(history: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Wide customer dimension (staged attributes + order history + flags) from the customer history."""
    day = as_of_date(as_of)
    created = F.col("created_at")
    tenure = (
        F.when(created >= utc_midnight(day - dt.timedelta(days=30)), "new")
        .when(created >= utc_midnight(day - dt.timedelta(days=365)), "established")
        .otherwise("long_term")
    )
    return history.select(
        "customer_id",
        "email",
        "first_name",
        "last_name",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        "city",
        "state",
        "country",
        "postal_code",
        "acquisition_channel",
        "is_active",
        "created_at",
        "customer_segment",
        "total_orders",
        "revenue_orders",
        "cancelled_orders",
        "refunded_orders",
        "lifetime_value",
        "avg_order_value",
        "max_order_value",
        "first_order_date",
        "most_recent_order_date",
        "days_since_last_order",
        "customer_lifespan_days",
        "is_repeat_customer",
        flag(F.col("total_orders") > 0).alias("has_purchased"),
        flag(F.col("lifetime_value") >= 1000).alias("is_high_value"),
        tenure.alias("account_tenure"),
    )


def dim_customers(history: DataFrame, as_of: dt.date | str | None, with_extras: bool = False) -> DataFrame:
    df = customer_dimension(history, as_of)
    extras = [surrogate_key("customer_id").alias("customer_sk"), "city", "state", "country",
              "first_order_date", "most_recent_order_date", "is_repeat_customer", "cancelled_orders"]
    return _finish(df, DIM_CUSTOMERS_COLUMNS, extras, with_extras)


def product_dimension(revenue: DataFrame) -> DataFrame:
    """Wide product dimension from the product revenue model."""
    price, cost = F.col("list_price"), F.col("cost")
    stock = F.col("catalog_stock_quantity")
    return revenue.select(
        "*",
        F.round(price - cost, 2).cast(MONEY).alias("list_margin_dollars"),
        F.when(price != 0, ratio(price - cost, price, 4)).alias("list_margin_rate"),
        flag(stock > 0).alias("is_in_stock"),
        flag((F.col("status") == "active") & (stock > 0)).alias("is_available"),
    )


def product_list_margins(product_dim: DataFrame) -> DataFrame:
    """Catalog margin per product in currency and as a rate, with stock and availability flags."""
    return product_dim.select("product_id", "list_price", "cost", "list_margin_dollars", "list_margin_rate",
                              "is_in_stock", "is_available")


def dim_products(revenue: DataFrame, with_extras: bool = False) -> DataFrame:
    df = product_dimension(revenue)
    extras = [surrogate_key("product_id").alias("product_sk"), "product_name", "subcategory",
              "is_in_stock", "list_margin_dollars", "total_line_items", "line_items_last_30_days", "total_discounts",
              "first_sale_date", "last_sale_date"]
    return _finish(df, DIM_PRODUCTS_COLUMNS, extras, with_extras)


def supplier_flag_columns() -> list:
    tier = F.col("performance_tier")
    return [
        flag(tier.isin("gold", "silver")).alias("is_high_performing"),
        flag(tier == "probation").alias("is_at_risk"),
        flag(F.col("avg_days_late") > 5).alias("is_chronically_late"),
    ]


def dim_suppliers(perf: DataFrame, with_extras: bool = False) -> DataFrame:
    extras = [surrogate_key("supplier_id").alias("supplier_sk"), "supplier_name", "supplier_type", "country", "state",
              "is_preferred", "onboarded_at", "quoted_fill_rate", "quality_rating", "materials_supplied", "primary_material_count",
              "payment_terms_days", "quoted_lead_time_days", "avg_actual_lead_time_days", "fulfilled_po_count",
              "cancelled_pos", "first_po_date", "most_recent_po_date", "total_po_spend", *supplier_flag_columns()]
    return _finish(perf, DIM_SUPPLIERS_COLUMNS, extras, with_extras)


def supplier_risk_flags(perf: DataFrame) -> DataFrame:
    """Scorecard flags per supplier: high performing (gold/silver), at risk (probation), chronically late."""
    return perf.select("supplier_id", "supplier_name", "performance_tier", "supplier_score", "avg_days_late",
                       *supplier_flag_columns())


def manufacturer_flag_columns() -> list:
    return [
        flag(F.col("manufacturer_tier").isin("tier_1", "tier_2")).alias("is_preferred_manufacturer"),
        flag(F.col("actual_defect_rate") > F.col("defect_rate") * 1.5).alias("has_elevated_defects"),
        flag(F.col("yield_variance") < -0.05).alias("has_yield_shortfall"),
    ]


def dim_manufacturers(perf: DataFrame, with_extras: bool = False) -> DataFrame:
    extras = [surrogate_key("manufacturer_id").alias("manufacturer_sk"), "manufacturer_name", "country", "state",
              "onboarded_at", "lead_time_days", F.col("avg_yield_rate").alias("quoted_yield_rate"),
              F.col("defect_rate").alias("quoted_defect_rate"), "cost_per_unit_labor", "efficiency_score",
              "production_capacity_units", "quality_certification", "cancelled_runs", "in_progress_runs",
              "total_planned_units", "total_actual_units", "total_defects", "avg_run_duration_days",
              "avg_labor_cost_per_unit", "total_manufacturing_cost", "first_run_date", "most_recent_run_date",
              "distinct_products_made", "distinct_materials_used",
              *manufacturer_flag_columns()]
    return _finish(perf, DIM_MANUFACTURERS_COLUMNS, extras, with_extras)


def manufacturer_risk_flags(perf: DataFrame) -> DataFrame:
    """Preferred (tier 1/2), elevated defects (over 1.5x quoted) and yield shortfall (over 5 points) per manufacturer."""
    return perf.select("manufacturer_id", "manufacturer_name", "manufacturer_tier", "actual_defect_rate",
                       "yield_variance", *manufacturer_flag_columns())


def margin_flag_columns() -> list:
    return [
        flag(F.col("cost_variance_pct") > 0.10).alias("has_significant_cost_overrun"),
        flag(F.col("margin_gap") > 0.05).alias("catalog_overstates_margin"),
    ]


def fct_true_margin(margin: DataFrame, with_extras: bool = False) -> DataFrame:
    extras = [surrogate_key("product_id").alias("product_sk"), "product_name", "cost_variance_pct",
              *margin_flag_columns()]
    return _finish(margin, FCT_TRUE_MARGIN_COLUMNS, extras, with_extras)


def true_margin_flags(margin: DataFrame) -> DataFrame:
    """Products whose landed cost overruns catalog cost by over 10%, or whose catalog margin overstates the true one."""
    return margin.select("product_id", "product_name", "true_landed_cost", "catalog_cost", "cost_variance_pct",
                         "margin_gap", *margin_flag_columns())


def inventory_flag_columns() -> list:
    status = F.col("stock_health_status")
    return [
        (F.col("current_stock_on_hand") + F.col("pending_units_in_production")).alias("total_available_stock"),
        flag(status == "stockout").alias("is_stockout"),
        flag(status == "critical").alias("is_critical"),
        flag(status == "overstock").alias("is_overstock"),
    ]


def fct_inventory_health(health: DataFrame, with_extras: bool = False) -> DataFrame:
    extras = [surrogate_key("product_id").alias("product_sk"), "product_name", "category", "units_received",
              "units_sold", "units_returned", "units_written_off", "net_adjustments", "movement_count",
              "last_movement_date", *inventory_flag_columns()]
    return _finish(health, FCT_INVENTORY_HEALTH_COLUMNS, extras, with_extras)


def inventory_alert_flags(health: DataFrame) -> DataFrame:
    """Stock available including pending production, and stockout / critical / overstock flags per product."""
    return health.select("product_id", "stock_health_status", "needs_immediate_reorder", *inventory_flag_columns())


def inventory_movement_facts(movements: DataFrame, products: DataFrame) -> DataFrame:
    """Movement rows (already one per movement_id) enriched with calendar, direction and value.

    ``products`` is the raw catalog; only the name and the normalised category
    are taken from it.
    """
    q = F.col("quantity_change")
    catalog = products.select("product_id", "product_name", norm_label("category").alias("category"))
    direction = F.when(q > 0, "inbound").when(q < 0, "outbound").otherwise("neutral")
    return movements.join(catalog, "product_id", "left").select(
        "movement_id",
        "product_id",
        "movement_date",
        month_start("movement_date").alias("movement_month"),
        F.year("movement_date").alias("movement_year"),
        "movement_type",
        "quantity_change",
        F.abs(q).alias("quantity_absolute"),
        direction.alias("movement_direction"),
        "unit_cost",
        F.round(F.abs(q).cast("decimal(10,0)") * F.col("unit_cost"), 2).cast(MONEY).alias("movement_value"),
        "reference_id",
        "notes",
        "product_name",
        "category",
    )


def fct_inventory_movements(movements: DataFrame, products: DataFrame, with_extras: bool = False) -> DataFrame:
    df = inventory_movement_facts(movements, products)
    extras = [surrogate_key("movement_id").alias("movement_sk")]
    return _finish(df, FCT_INVENTORY_MOVEMENTS_COLUMNS, extras, with_extras)
