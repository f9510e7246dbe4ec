"""Metric layer: declared measures and dimensions, domain KPIs and time intelligence.

A measure is an aggregate ``Column`` (with any fixed filter folded in as
``F.when``) and a dimension is a grouping ``Column``; ``metric_query`` groups
a mart by any declared dimensions and evaluates any declared measures in one
aggregate. Time-intelligence measures aggregate to one row per period first
and then shift or accumulate over that bounded calendar, so no window or
self-join ever runs over fact rows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import (
    MONEY,
    count_if,
    ratio,
    ratio_or_zero,
    sum_if,
)
from ledgerline.operators.intermediate import mean4
from ledgerline.operators.joins import left_join_spreading_null_keys, side_by_side

def revenue_order() -> Column:
    """Predicate selecting revenue orders of the order fact."""
    return F.col("is_revenue_order") == 1


# ------------------------------------------------------------------ semantic layer

@dataclass(frozen=True)
class Measure:
    name: str
    label: str
    build: Callable[[], Column]
    description: str = ""
    empty: object = None  # its value for a group that its mart does not have


@dataclass
class SemanticTable:
    """A mart with its primary key, declared dimensions and measures."""

    name: str
    primary_key: str
    dimensions: dict[str, Callable[[], Column]]
    measures: dict[str, Measure] = field(default_factory=dict)

    def add(self, *measures: Measure) -> SemanticTable:
        for m in measures:
            self.measures[m.name] = m
        return self


def _dim(name: str) -> Callable[[], Column]:
    return lambda: F.col(name)


ORDERS = SemanticTable(
    "orders", "order_id",
    {d: _dim(d) for d in ["order_date", "order_month", "order_year", "status", "order_size_segment", "customer_segment",
                          "acquisition_channel", "customer_state", "customer_country", "is_revenue_order"]},
).add(
    Measure("total_revenue", "Total Revenue",
            lambda: F.coalesce(sum_if(revenue_order(), "net_revenue"), F.lit(0)).cast(MONEY),
            "Net revenue of revenue orders", empty=0),
    Measure("order_count", "Order Count", lambda: F.count("order_id"), "All orders", empty=0),
    Measure("avg_order_value", "Average Order Value", lambda: mean4(F.when(revenue_order(), F.col("net_revenue"))),
            "Mean net revenue of revenue orders"),
    Measure("total_units_sold", "Units Sold",
            lambda: F.coalesce(F.sum("total_units"), F.lit(0)).cast("bigint"), "Units over all orders", empty=0),
)

CUSTOMERS = SemanticTable(
    "customers", "customer_id",
    {d: _dim(d) for d in ["customer_segment", "acquisition_channel", "country", "state", "account_tenure",
                          "is_repeat_customer", "is_high_value"]}
    | {"customer_country": _dim("country"), "customer_state": _dim("state")},  # as orders name them
).add(
    Measure("customer_count", "Customer Count", lambda: F.count("customer_id"), "All customers", empty=0),
    Measure("avg_lifetime_value", "Average Lifetime Value", lambda: mean4("lifetime_value"),
            "Mean lifetime value, customers without revenue included"),
    Measure("purchasing_customers", "Purchasing Customers", lambda: count_if(F.col("total_orders") > 0),
            "Customers with an order", empty=0),
)

PRODUCTS = SemanticTable(
    "products", "product_id",
    {d: _dim(d) for d in ["category", "subcategory", "status", "performance_tier", "is_available",
                          "is_in_stock"]},
).add(
    Measure("product_count", "Product Count", lambda: F.count("product_id"), "All products", empty=0),
    Measure("avg_list_price", "Average List Price", lambda: mean4("list_price"), "All statuses"),
    Measure("avg_gross_margin", "Average Gross Margin", lambda: mean4("gross_margin_rate"),
            "Mean of non-null margins"),
    Measure("total_product_revenue", "Product Revenue",
            lambda: F.coalesce(F.sum("total_revenue"), F.lit(0)).cast(MONEY), "Sum of product revenue", empty=0),
)

SEMANTIC_TABLES = {t.name: t for t in (ORDERS, CUSTOMERS, PRODUCTS)}

#: Measures that divide one measure by another, 0 where there is nothing to divide by.
RATIOS = {"revenue_per_customer": ("total_revenue", "purchasing_customers")}


def metric_query(frames: Mapping[str, DataFrame], measures: Sequence[str], by: Sequence[str] = (),
                 where: Column | None = None, table: str | None = None) -> DataFrame:
    """Evaluate declared measures, grouped by declared dimensions.

    ``frames`` maps semantic table names ("orders", "customers", "products") to
    their marts. When an orders query asks for a dimension that only the
    customer table has, customers are left-joined on customer_id (many orders
    to one customer; every order is kept).

    Measures of several tables may be asked for at once if all have the dimensions. Each
    table is aggregated on its own, so nothing is counted twice, and the groups are then put
    side by side; a null is a group like any other. ``where`` applies to every table.
    """
    parts = [m for name in measures for m in RATIOS.get(name, (name,))]
    owners: dict[str, list[str]] = {}
    for m in dict.fromkeys(parts):
        owners.setdefault(table or _owner([m]), []).append(m)
    grouped = [_table_measures(frames, owner, own, by, where) for owner, own in owners.items()]
    found = grouped[0] if len(grouped) == 1 else _side_by_side(grouped, owners, by)
    return found.select(*by, *[
        ratio_or_zero(*RATIOS[m], 4).alias(m) if m in RATIOS else F.col(m) for m in measures])


def _table_measures(frames: Mapping[str, DataFrame], owner: str, measures: Sequence[str], by: Sequence[str],
                    where: Column | None) -> DataFrame:
    sem = SEMANTIC_TABLES[owner]
    unknown = [m for m in measures if m not in sem.measures]
    if unknown:
        raise ValueError(f"{owner} has no measures {unknown}")
    if owner not in frames:
        raise ValueError(f"{measures} need the mart of {owner}")
    df = frames[owner]
    extra = [d for d in by if d not in sem.dimensions]
    if extra:
        if owner != "orders" or any(d not in CUSTOMERS.dimensions for d in extra):
            raise ValueError(f"{owner} has no dimensions {extra}")
        customers = frames["customers"].select("customer_id", *[F.col(d) for d in extra])
        df = left_join_spreading_null_keys(df, customers, "customer_id", "order_id")
    if where is not None:
        df = df.where(where)
    aggs = [sem.measures[m].build().alias(m) for m in measures]
    return df.groupBy(*[sem.dimensions.get(d, _dim(d))().alias(d) for d in by]).agg(*aggs)


def _side_by_side(grouped: Sequence[DataFrame], owners: Mapping[str, Sequence[str]], by: Sequence[str]) -> DataFrame:
    """Join aggregates on their groups, nulls included: stacked, each group has one value of every measure."""
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), grouped)
    types = dict(stacked.dtypes)
    return stacked.groupBy(*by).agg(*[
        F.coalesce(F.max(m), F.lit(SEMANTIC_TABLES[owner].measures[m].empty)).cast(types[m]).alias(m)
        for owner, own in owners.items() for m in own])


def _owner(measures: Sequence[str]) -> str:
    owners = {t.name for t in SEMANTIC_TABLES.values() for m in measures if m in t.measures}
    if len(owners) != 1:
        raise ValueError(f"measures {list(measures)} must belong to exactly one semantic table")
    return owners.pop()


def _grouped_measures(df: DataFrame, sem: SemanticTable, by: str, measures: Sequence[str]) -> DataFrame:
    if by not in sem.dimensions:
        raise ValueError(f"{sem.name} cannot be grouped by {by!r}; choose one of {sorted(sem.dimensions)}")
    out = metric_query({sem.name: df}, measures, [by], table=sem.name)
    return out.select(F.col(by).cast("string").alias("group_value"), *measures)


def semantic_order_measures(fct: DataFrame, by: str) -> DataFrame:
    return _grouped_measures(fct, ORDERS, by, ["total_revenue", "order_count", "avg_order_value", "total_units_sold"])


def semantic_customer_measures(customer_dim: DataFrame, by: str) -> DataFrame:
    return _grouped_measures(customer_dim, CUSTOMERS, by, ["customer_count", "avg_lifetime_value"])


def semantic_product_measures(product_dim: DataFrame, by: str) -> DataFrame:
    return _grouped_measures(
        product_dim, PRODUCTS, by, ["product_count", "avg_list_price", "avg_gross_margin", "total_product_revenue"]
    )


# ------------------------------------------------------------------- domain KPIs

def order_domain_kpis(fct: DataFrame) -> DataFrame:
    agg = fct.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(revenue_order()).alias("revenue_orders"),
        sum_if(revenue_order(), "total_amount").cast(MONEY).alias("gross_revenue"),
        sum_if(revenue_order(), "net_revenue").cast(MONEY).alias("net_revenue"),
        count_if(F.col("status") == "cancelled").alias("cancelled"),
    )
    return agg.select(
        "total_orders", "revenue_orders", "gross_revenue", "net_revenue",
        ratio("net_revenue", "revenue_orders", 4).alias("average_order_value"),
        ratio("cancelled", "total_orders", 4).alias("cancellation_rate"),
    )


def customer_domain_kpis(customer_dim: DataFrame) -> DataFrame:
    ltv = F.col("lifetime_value")
    agg = customer_dim.agg(
        F.count(F.lit(1)).alias("total_customers"),
        count_if((F.col("days_since_last_order") <= 90) & (F.col("revenue_orders") > 0)).alias("active_customers"),
        count_if(F.col("is_repeat_customer")).alias("repeaters"),
        count_if(F.col("revenue_orders") > 0).alias("revenue_customers"),
        mean4(F.when(ltv > 0, ltv)).alias("avg_customer_ltv"),
    )
    return agg.select(
        "total_customers", "active_customers",
        ratio("repeaters", "revenue_customers", 4).alias("repeat_customer_rate"),
        "avg_customer_ltv",
    )


def product_domain_kpis(product_dim: DataFrame) -> DataFrame:
    return product_dim.agg(
        F.count(F.lit(1)).alias("total_products"),
        count_if(F.col("is_available") == 1).alias("active_products"),
        mean4("gross_margin_rate").alias("avg_gross_margin"),
        count_if(F.col("performance_tier") == "top_seller").alias("top_seller_count"),
    )


def supplier_domain_kpis(purchase_orders: DataFrame, po_items: DataFrame, materials: DataFrame) -> DataFrame:
    """Supply KPIs over all purchase orders, from two one-row aggregates placed side by side."""
    from ledgerline.operators.intermediate import cost_variance

    actual, expected = F.col("actual_delivery_date"), F.col("expected_delivery_date")
    pos = purchase_orders.agg(
        count_if(actual <= expected).alias("on_time"),
        count_if(F.col("status") == "received").alias("received"),
        F.avg(F.when(actual > expected, F.datediff(actual, expected))).alias("days_late"),
    )
    lines = po_items.join(materials.select("material_id", "standard_cost"), "material_id", "left").agg(
        F.sum("qty_received").alias("qty_received"),
        F.sum("qty_ordered").alias("qty_ordered"),
        F.avg(cost_variance(F.col("unit_price"), F.col("standard_cost"))).alias("variance"),
        F.sum("total_cost").cast(MONEY).alias("total_po_spend"),
    )
    return side_by_side(pos, lines).select(
        ratio("on_time", "received", 4).alias("on_time_delivery_rate"),
        ratio("qty_received", "qty_ordered", 4).alias("actual_fill_rate"),
        F.round("variance", 4).alias("supplier_cost_variance"),
        "total_po_spend",
        F.round(F.col("days_late").cast("double"), 4).alias("avg_days_late"),
    )


def production_domain_kpis(runs: DataFrame, inputs: DataFrame, manufacturers: DataFrame) -> DataFrame:
    quoted = manufacturers.select("manufacturer_id", F.col("avg_yield_rate").alias("quoted_yield"))
    run_totals = runs.join(quoted, "manufacturer_id", "left").agg(
        F.sum("actual_quantity").alias("actual"),
        F.sum("planned_quantity").alias("planned"),
        F.sum("defects_found").alias("defects"),
        F.sum(F.coalesce(F.col("total_production_cost"), F.lit(0))).alias("labor"),
        count_if(F.col("status") == "completed").alias("completed"),
        F.count(F.lit(1)).alias("runs"),
        F.avg(F.col("actual_quantity").cast("double") / F.when(F.col("planned_quantity") > 0,
                                                               F.col("planned_quantity"))).alias("mean_yield"),
        F.avg("quoted_yield").alias("mean_quoted"),
    )
    material = inputs.agg(F.coalesce(F.sum("total_material_cost"), F.lit(0)).alias("material"))
    return side_by_side(run_totals, material).select(
        ratio("actual", "planned", 4).alias("overall_yield_rate"),
        ratio("defects", "actual", 4).alias("actual_defect_rate"),
        ratio(F.col("labor") + F.col("material"), "actual", 4).alias("true_cost_per_unit"),
        ratio("completed", "runs", 4).alias("production_completion_rate"),
        F.round(F.col("mean_yield") - F.col("mean_quoted"), 4).alias("yield_variance"),
    )


def inventory_domain_kpis(health: DataFrame) -> DataFrame:
    value = F.col("inventory_value_at_cost")
    status = F.col("stock_health_status")
    return health.agg(
        F.sum(value).cast(MONEY).alias("total_inventory_value"),
        count_if(status == "stockout").alias("stockout_count"),
        count_if(F.col("reorder_alert") == 1).alias("reorder_alert_count"),
        mean4("days_of_stock_remaining").alias("avg_days_of_stock"),
        F.coalesce(sum_if(status == "overstock", value), F.lit(0)).cast(MONEY).alias("overstock_value"),
    )


def margin_domain_kpis(margin: DataFrame) -> DataFrame:
    return margin.agg(
        mean4(F.when(F.col("has_true_cost_data") == 1, F.col("true_margin_rate"))).alias("avg_true_margin_rate"),
        count_if(F.col("margin_risk_flag") == 1).alias("margin_at_risk_count"),
        mean4("catalog_margin_rate").alias("avg_catalog_margin_rate"),
        mean4("margin_gap").alias("avg_margin_gap"),
        count_if(F.col("margin_gap") > 0.05).alias("catalog_overstating_count"),
    )


# ------------------------------------------------------------- BI measures / time

def month_spine(fct: DataFrame) -> DataFrame:
    """Every calendar month from the first to the last order month (a few hundred rows at most)."""
    bounds = fct.agg(F.min("order_month").alias("lo"), F.max("order_month").alias("hi"))
    return bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("order_month")
    )


def monthly_revenue(fct: DataFrame) -> DataFrame:
    """Revenue per month on the full month spine (0 for months without revenue orders)."""
    per_month = fct.where(revenue_order()).groupBy("order_month").agg(F.sum("net_revenue").alias("rev"))
    return month_spine(fct).join(per_month, "order_month", "left").select(
        "order_month", F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY).alias("total_revenue")
    )


def order_measures_by_month(fct: DataFrame) -> DataFrame:
    per_month = fct.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(revenue_order()).alias("revenue_order_count"),
        count_if(F.col("status") == "cancelled").alias("cancelled_orders"),
        sum_if(revenue_order(), "net_revenue").alias("rev"),
        sum_if(revenue_order(), "total_amount").alias("gross"),
        sum_if(revenue_order(), "shipping_amount").alias("ship"),
        sum_if(revenue_order(), "total_units").alias("units"),
    )
    zero = F.lit(0).cast("bigint")
    filled = month_spine(fct).join(per_month, "order_month", "left").select(
        "order_month",
        F.coalesce("total_orders", zero).alias("total_orders"),
        F.coalesce("revenue_order_count", zero).alias("revenue_order_count"),
        F.coalesce("cancelled_orders", zero).alias("cancelled_orders"),
        F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        F.coalesce(F.col("gross"), F.lit(0)).cast(MONEY).alias("gross_revenue"),
        F.coalesce(F.col("ship"), F.lit(0)).cast(MONEY).alias("shipping_revenue"),
        F.coalesce(F.col("units"), zero).cast("bigint").alias("total_units_sold"),
    )
    return filled.select(
        "order_month", "total_orders", "revenue_order_count", "cancelled_orders",
        ratio_or_zero("cancelled_orders", "total_orders", 4).alias("cancellation_rate"),
        "total_revenue", "gross_revenue", "shipping_revenue",
        ratio_or_zero("total_revenue", "revenue_order_count", 4).alias("aov"),
        "total_units_sold",
    ).orderBy("order_month")


def _shifted(monthly: DataFrame, months: int, name: str) -> DataFrame:
    """Each month with the revenue of the calendar month ``months`` earlier (0 outside the spine).

    A self-join on ``add_months`` pairs true calendar months, where a row-based
    ``lag`` would pair across gaps.
    """
    prior = monthly.select(
        F.add_months("order_month", months).alias("order_month"), F.col("total_revenue").alias(name)
    )
    return monthly.join(prior, "order_month", "left").select(
        "order_month", "total_revenue", F.coalesce(F.col(name), F.lit(0)).cast(MONEY).alias(name)
    )


def revenue_month_over_month(fct: DataFrame) -> DataFrame:
    df = _shifted(monthly_revenue(fct), 1, "revenue_prior_month")
    growth = ratio_or_zero(F.col("total_revenue") - F.col("revenue_prior_month"), "revenue_prior_month", 4)
    return df.select("*", growth.alias("mom_growth")).orderBy("order_month")


def revenue_year_over_year(fct: DataFrame) -> DataFrame:
    df = _shifted(monthly_revenue(fct), 12, "revenue_prior_year")
    growth = ratio_or_zero(F.col("total_revenue") - F.col("revenue_prior_year"), "revenue_prior_year", 4)
    return df.select("*", growth.alias("yoy_growth")).orderBy("order_month")


def revenue_ytd(fct: DataFrame) -> DataFrame:
    monthly = monthly_revenue(fct)
    w = (Window.partitionBy(F.year("order_month")).orderBy("order_month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return monthly.select(
        "order_month", "total_revenue", F.sum("total_revenue").over(w).cast(MONEY).alias("revenue_ytd")
    ).orderBy("order_month")


TREND_DIMENSIONS = ["customer_segment", "acquisition_channel", "order_size_segment", "customer_state", "customer_country", "status"]


def revenue_trends_by_group(fct: DataFrame, by: str) -> DataFrame:
    """Monthly revenue of every value of ``by`` with the month and year before, growth and year to date.

    All groups have all months from the first to the last with an order, so the row before
    is the month before. Everything after the first aggregate works on one row per group
    and month.
    """
    if by not in TREND_DIMENSIONS:
        raise ValueError(f"choose one of {TREND_DIMENSIONS}, not {by!r}")
    zero = F.lit(0).cast(MONEY)
    monthly = fct.where("order_month IS NOT NULL").groupBy(F.col(by).alias("group_value"), "order_month") \
        .agg(F.coalesce(sum_if(revenue_order(), "net_revenue"), zero).alias("revenue"))
    groups = monthly.groupBy("group_value").agg(F.min("order_month").alias("first"), F.max("order_month").alias("last"))
    all_groups = Window.partitionBy()
    months = F.sequence(F.min("first").over(all_groups), F.max("last").over(all_groups), F.expr("INTERVAL 1 MONTH"))
    grid = groups.select("group_value", months.alias("months")).select("group_value", F.explode("months").alias("order_month"), zero.alias("revenue"))
    filled = monthly.unionByName(grid).groupBy("group_value", "order_month").agg(F.sum("revenue").cast(MONEY).alias("total_revenue"))
    in_order = Window.partitionBy("group_value").orderBy("order_month")
    year_so_far = Window.partitionBy("group_value", F.year("order_month")).orderBy("order_month") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = filled.select(
        "*", *[F.coalesce(F.lag("total_revenue", n).over(in_order), zero).alias(f"revenue_prior_{unit}") for n, unit in ((1, "month"), (12, "year"))],
        F.sum("total_revenue").over(year_so_far).cast(MONEY).alias("revenue_ytd"))

    def growth(prior: str) -> Column:
        return ratio_or_zero(F.col("total_revenue") - F.col(prior), prior, 4)

    return found.select(
        "group_value", "order_month", "total_revenue", "revenue_prior_month", growth("revenue_prior_month").alias("mom_growth"),
        "revenue_prior_year", growth("revenue_prior_year").alias("yoy_growth"), "revenue_ytd")


def revenue_running_total(fct: DataFrame, by_segment: bool = False) -> DataFrame:
    """Cumulative revenue by order date, optionally per customer segment.

    Fact rows are first reduced to one row per (segment, date); the running sum
    then windows over that calendar-bounded set.
    """
    segment = F.col("customer_segment") if by_segment else F.lit(None).cast("string")
    daily = (
        fct.where(revenue_order())
        .groupBy(segment.alias("customer_segment"), "order_date")
        .agg(F.coalesce(F.sum("net_revenue"), F.lit(0)).cast(MONEY).alias("daily_revenue"))
    )
    w = (Window.partitionBy("customer_segment").orderBy("order_date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.select(
        "customer_segment", "order_date", "daily_revenue",
        F.sum("daily_revenue").over(w).cast(MONEY).alias("running_revenue"),
    )


def customer_measures(customer_dim: DataFrame, by_segment: bool = False) -> DataFrame:
    segment = F.col("customer_segment") if by_segment else F.lit(None).cast("string")
    ltv = F.col("lifetime_value")
    agg = customer_dim.groupBy(segment.alias("customer_segment")).agg(
        F.count(F.lit(1)).alias("customer_count"),
        count_if(F.col("total_orders") > 0).alias("purchasing_customers"),
        F.coalesce(mean4(F.when(ltv > 0, ltv)), F.lit(0.0)).alias("avg_customer_ltv"),
        count_if(F.col("is_repeat_customer")).alias("repeaters"),
        count_if(F.col("is_high_value") == 1).alias("high_value_customers"),
    )
    return agg.select(
        "customer_segment", "customer_count", "purchasing_customers", "avg_customer_ltv",
        ratio_or_zero("repeaters", "purchasing_customers", 4).alias("repeat_customer_rate"),
        "high_value_customers",
    )


def product_measures(product_dim: DataFrame) -> DataFrame:
    active = F.col("status") == "active"
    return product_dim.groupBy("category").agg(
        F.count(F.lit(1)).alias("product_count"),
        count_if(F.col("is_available") == 1).alias("active_products"),
        F.coalesce(mean4(F.when(active, F.col("list_price"))), F.lit(0.0)).alias("avg_list_price"),
        F.coalesce(mean4("gross_margin_rate"), F.lit(0.0)).alias("avg_gross_margin"),
    )


def revenue_per_customer(fct: DataFrame, customer_dim: DataFrame) -> DataFrame:
    """Revenue per purchasing customer by segment: two aggregates joined on the segment."""
    revenue = (
        fct.where(revenue_order() & F.col("customer_id").isNotNull() & F.col("customer_segment").isNotNull())
        .groupBy("customer_segment")
        .agg(F.sum("net_revenue").alias("rev"))
    )
    buyers = customer_dim.groupBy("customer_segment").agg(
        count_if(F.col("total_orders") > 0).alias("purchasing_customers")
    )
    joined = buyers.join(revenue, "customer_segment", "left")
    total = F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY)
    return joined.select(
        "customer_segment",
        total.alias("total_revenue"),
        "purchasing_customers",
        ratio_or_zero(total, "purchasing_customers", 4).alias("revenue_per_customer"),
    )


# -------------------------------------------------------------- approximate

def approx_distinct_customers_by_month(fct: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """HyperLogLog sketch estimate of distinct purchasing customers per order month.

    Uses the DataSketches HLL aggregate: a fixed-size (2^lg_config_k registers)
    mergeable sketch per group, built map-side and merged after the shuffle.
    While a group is small the sketch keeps exact coupons, so small counts come
    out exact; at lg_config_k=14 the relative standard error above that is
    about 0.8%.
    """
    sketch = F.hll_sketch_agg("customer_id", lg_config_k)
    return (
        fct.where(revenue_order())
        .groupBy("order_month")
        .agg(F.hll_sketch_estimate(sketch).cast("bigint").alias("approx_customers"))
    )


def approx_order_value_quantiles(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of net revenue per order size segment (rank error ≈ n / accuracy)."""
    value = F.col("net_revenue").cast("double")
    q = F.percentile_approx(value, [0.5, 0.9, 0.99], accuracy)
    return (
        fct.where(revenue_order() & F.col("net_revenue").isNotNull())
        .groupBy("order_size_segment")
        .agg(F.count(F.lit(1)).alias("order_count"), q.alias("q"))
        .select("order_size_segment", "order_count",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )

