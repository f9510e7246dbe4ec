"""Read queries served over the marts: filtered, paged lists and summaries.

Lists sort by their business order with the primary key as tie-breaker, so a
page is deterministic; ``orderBy().offset().limit()`` becomes a single
TakeOrderedAndProject (a per-partition top-k merged on one task), never a full
sort of the mart. Filters are plain predicates, so they reach the Parquet scan
when the mart is read from storage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.columns import MONEY, count_if, ratio_or_zero
from ledgerline.operators import intermediate as im
from ledgerline.operators.joins import left_join_spreading_null_keys
from ledgerline.operators import staging as st

DEFAULT_LIMIT = 100
MAX_LIMIT = 1000


def page_bounds(limit: int | None, offset: int | None) -> tuple[int, int]:
    """Default 100 rows, never more than 1000; offset defaults to 0."""
    lim = DEFAULT_LIMIT if limit is None else max(0, min(int(limit), MAX_LIMIT))
    return lim, max(0, int(offset or 0))


def _apply_filters(df: DataFrame, filters: Mapping | None, spec: Mapping[str, tuple[str, str]]) -> DataFrame:
    """AND together the given filters; a null in a filtered column fails the filter."""
    preds: list[Column] = []
    for name, value in (filters or {}).items():
        if value is None:
            continue
        if name not in spec:
            raise ValueError(f"unknown filter {name!r}; expected one of {sorted(spec)}")
        column, op = spec[name]
        c = F.col(column)
        preds.append({"eq": c == F.lit(value), "ge": c >= F.lit(value), "le": c <= F.lit(value)}[op])
    if preds:
        df = df.where(reduce(lambda a, b: a & b, preds))
    return df


def _page(df: DataFrame, order: list[Column], limit: int | None, offset: int | None) -> DataFrame:
    lim, off = page_bounds(limit, offset)
    ordered = df.orderBy(*order)
    if off:
        ordered = ordered.offset(off)
    return ordered.limit(lim)


ORDER_FILTERS = {
    "status": ("status", "eq"),
    "customer_segment": ("customer_segment", "eq"),
    "acquisition_channel": ("acquisition_channel", "eq"),
    "order_size_segment": ("order_size_segment", "eq"),
    "min_revenue": ("net_revenue", "ge"),
    "max_revenue": ("net_revenue", "le"),
    "order_year": ("order_year", "eq"),
    "is_revenue_order": ("is_revenue_order", "eq"),
}

ORDERS_LIST_COLUMNS = [
    "order_id", "customer_id", "order_date", "order_year", "status", "is_revenue_order",
    "order_size_segment", "total_amount", "shipping_amount", "net_revenue", "item_count",
    "total_units", "distinct_product_count", "customer_segment", "acquisition_channel",
    "customer_city", "customer_state", "customer_country",
]


def orders_list(fct: DataFrame, filters: Mapping | None = None, limit: int | None = None,
                offset: int | None = None) -> DataFrame:
    df = _apply_filters(fct, filters, ORDER_FILTERS).select(*ORDERS_LIST_COLUMNS)
    return _page(df, [F.col("order_date").desc(), F.col("order_id").asc()], limit, offset)


def orders_page_after(fct: DataFrame, order_date: dt.date | None = None, order_id: str | None = None,
                      filters: Mapping | None = None, limit: int | None = None) -> DataFrame:
    """The page of the orders list that follows a given order; the first page without ``order_id``.

    Rows before the start are filtered out, so a page deep in the list costs no more than
    the first one, and orders added before it don't shift it. Orders without a date come last.
    """
    if order_id is not None:
        later = F.col("order_id") > F.lit(order_id)
        if order_date is None:
            fct = fct.where(F.col("order_date").isNull() & later)
        else:
            day = F.lit(order_date).cast("date")
            fct = fct.where((F.col("order_date") < day) | ((F.col("order_date") == day) & later) | F.col("order_date").isNull())
    return orders_list(fct, filters, limit)


def number_pages(fct: DataFrame, page_size: int = MAX_LIMIT, filters: Mapping | None = None) -> DataFrame:
    """Every order of the list with its ``page_number`` and ``position`` on the page, both from 1.

    The list is sorted once over all tasks; each task numbers its range from the number of
    rows in the ranges before it. The last row of a page is the start of the next one for
    ``orders_page_after``, so all pages can be fetched side by side.
    """
    if not 1 <= page_size <= MAX_LIMIT:
        raise ValueError(f"a page has 1 to {MAX_LIMIT} rows, not {page_size}")
    order = [F.col("order_date").desc(), F.col("order_id").asc()]
    listed = _apply_filters(fct, filters, ORDER_FILTERS).select(*ORDERS_LIST_COLUMNS)
    # Written out, so that the ranges stay as they are; ids count up from 0 in each range.
    placed = listed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id()).checkpoint()
    part, row = F.shiftright("place", 33), F.col("place").bitwiseAND(F.lit((1 << 33) - 1))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("rows")) \
        .select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))  # one row per task
    number = F.col("start") + row
    return placed.withColumn("part", part).join(F.broadcast(starts), "part").select(
        (F.floor(number / page_size) + 1).cast("bigint").alias("page_number"), (number % page_size + 1).cast("int").alias("position"),
        *ORDERS_LIST_COLUMNS)


def order_summary(fct: DataFrame) -> DataFrame:
    """One KPI row; zeros (not nulls) when nothing qualifies, also on an empty input."""
    rev = F.col("is_revenue_order") == 1
    net = F.col("net_revenue")
    agg = fct.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_if(rev).alias("revenue_orders"),
        F.sum(F.when(rev, net)).alias("rev_sum"),
        F.count(F.when(rev, net)).alias("rev_n"),
        F.sum(F.when(rev, F.col("total_units"))).alias("units"),
        count_if(F.col("status") == "cancelled").alias("cancelled"),
    )
    return agg.select(
        "total_orders",
        "revenue_orders",
        F.coalesce(F.col("rev_sum"), F.lit(0)).cast(MONEY).alias("total_revenue"),
        ratio_or_zero("rev_sum", "rev_n", 4).alias("avg_order_value"),
        F.coalesce(F.col("units"), F.lit(0)).cast("bigint").alias("total_units_sold"),
        ratio_or_zero("cancelled", "total_orders", 4).alias("cancellation_rate"),
    )


REVENUE_DIMENSIONS = [
    "customer_segment", "acquisition_channel", "order_size_segment", "customer_state",
    "customer_country", "order_year", "status",
]


def revenue_by_dimension(fct: DataFrame, dimension: str) -> DataFrame:
    """Revenue orders grouped by one whitelisted dimension, largest revenue first."""
    if dimension not in REVENUE_DIMENSIONS:
        raise ValueError(f"dimension must be one of {REVENUE_DIMENSIONS}, not {dimension!r}")
    value = F.coalesce(F.col(dimension).cast("string"), F.lit("unknown"))
    return (
        fct.where(F.col("is_revenue_order") == 1)
        .groupBy(value.alias("dimension_value"))
        .agg(F.count(F.lit(1)).alias("order_count"), F.sum("net_revenue").alias("rev"))
        .select(
            "dimension_value",
            "order_count",
            F.coalesce(F.col("rev"), F.lit(0)).cast(MONEY).alias("total_revenue"),
            ratio_or_zero(F.coalesce(F.col("rev"), F.lit(0)), "order_count", 4).alias("avg_order_value"),
        )
        .orderBy(F.col("total_revenue").desc(), F.col("dimension_value").asc())
    )


CUSTOMER_FILTERS = {
    "customer_segment": ("customer_segment", "eq"),
    "acquisition_channel": ("acquisition_channel", "eq"),
    "country": ("country", "eq"),
    "state": ("state", "eq"),
    "is_repeat_customer": ("is_repeat_customer", "eq"),
    "is_high_value": ("is_high_value", "eq"),
    "min_lifetime_value": ("lifetime_value", "ge"),
}

CUSTOMERS_LIST_COLUMNS = [
    "customer_id", "full_name", "email", "city", "state", "country", "acquisition_channel",
    "customer_segment", "total_orders", "revenue_orders", "lifetime_value", "avg_order_value",
    "first_order_date", "most_recent_order_date", "is_repeat_customer", "is_high_value",
]


def customers_list(customer_dim: DataFrame, filters: Mapping | None = None, limit: int | None = None,
                   offset: int | None = None) -> DataFrame:
    """``customer_dim`` is the wide customer dimension (``Models.customer_dimension``)."""
    df = _apply_filters(customer_dim, filters, CUSTOMER_FILTERS).select(*CUSTOMERS_LIST_COLUMNS)
    return _page(df, [F.col("lifetime_value").desc(), F.col("customer_id").asc()], limit, offset)


def customer_segment_summary(history: DataFrame) -> DataFrame:
    ltv = F.col("lifetime_value")
    return (
        history.groupBy("customer_segment")
        .agg(
            F.count(F.lit(1)).alias("customer_count"),
            im.mean4(F.when(ltv > 0, ltv)).alias("avg_lifetime_value"),
            count_if(F.col("is_repeat_customer")).alias("repeaters"),
            count_if(F.col("total_orders") > 0).alias("purchasers"),
        )
        .select(
            "customer_segment",
            "customer_count",
            "avg_lifetime_value",
            ratio_or_zero("repeaters", "purchasers", 4).alias("repeat_rate"),
        )
        .orderBy(F.col("customer_count").desc(), F.col("customer_segment").asc())
    )


PRODUCT_FILTERS = {
    "category": ("category", "eq"),
    "performance_tier": ("performance_tier", "eq"),
    "status": ("status", "eq"),
    "is_available": ("is_available", "eq"),
    "min_price": ("list_price", "ge"),
    "max_price": ("list_price", "le"),
}

PRODUCTS_LIST_COLUMNS = [
    "product_id", "product_name", "category", "subcategory", "status", "list_price", "cost",
    "total_units_sold", "total_revenue", "avg_selling_price", "gross_margin_rate",
    "performance_tier", "is_available", "list_margin_rate",
]


def products_list(product_dim: DataFrame, filters: Mapping | None = None, limit: int | None = None,
                  offset: int | None = None) -> DataFrame:
    """``product_dim`` is the wide product dimension (``Models.product_dimension``)."""
    df = _apply_filters(product_dim, filters, PRODUCT_FILTERS).select(*PRODUCTS_LIST_COLUMNS)
    return _page(df, [F.col("total_revenue").desc(), F.col("product_id").asc()], limit, offset)


def dashboard(fct: DataFrame, history: DataFrame, product_dim: DataFrame, top_n: int = 5) -> dict[str, DataFrame]:
    """The four panels of the dashboard request, each its own small DataFrame."""
    top = product_dim.where(F.col("performance_tier") == "top_seller")
    return {
        "order_summary": order_summary(fct),
        "revenue_by_segment": revenue_by_dimension(fct, "customer_segment"),
        "segment_summary": customer_segment_summary(history),
        "top_products": _page(top.select(*PRODUCTS_LIST_COLUMNS),
                              [F.col("total_revenue").desc(), F.col("product_id").asc()], top_n, 0),
    }


# Row order of each dashboard panel, as (column, descending) pairs: the order
# its standalone read serves.
DASHBOARD_ORDER = {
    "order_summary": [],
    "revenue_by_segment": [("total_revenue", True), ("dimension_value", False)],
    "segment_summary": [("customer_count", True), ("customer_segment", False)],
    "top_products": [("total_revenue", True), ("product_id", False)],
}


def panel_order(name: str) -> list[Column]:
    return [F.col(c).desc() if desc else F.col(c).asc() for c, desc in DASHBOARD_ORDER.get(name, [])]


def dashboard_rows(panels: Mapping[str, DataFrame]) -> DataFrame:
    """All dashboard panels as one frame: panel name, row position and the row as JSON.

    ``position`` numbers each panel's rows in the order its own read returns
    them (largest revenue first, largest segment first); a panel without a
    declared order is numbered by its columns. Every panel is bounded in size
    (one summary row, one row per segment, five products), so numbering each
    panel's rows in a single window partition is cheap at any data volume.
    """
    parts = []
    for name, df in panels.items():
        order = panel_order(name) or [F.col(c) for c in df.columns]
        numbered = df.select(
            F.lit(name).alias("panel"),
            F.row_number().over(_window(order)).alias("position"),
            F.to_json(F.struct(*df.columns)).alias("record"),
        )
        parts.append(numbered)
    return reduce(lambda a, b: a.unionByName(b), parts)


def _window(order):
    from pyspark.sql import Window
    return Window.orderBy(*order)


# ------------------------------------------------------------ lenient variants

def lenient_number(c: str) -> Column:
    """Tolerant numeric parse: anything that is not a number becomes null."""
    return F.col(c).try_cast("double")


def lenient_orders(shop_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Current orders with DOUBLE amounts and line counts that are 0 (not null) without lines."""
    orders = st.latest_order_versions(shop_orders).select(
        "order_id", "customer_id", "order_date",
        F.lower(F.trim("status")).alias("status"),
        lenient_number("total_amount").alias("total_amount"),
        lenient_number("shipping_amount").alias("shipping_amount"),
    )
    lines = st.distinct_order_lines(order_items)
    summary = lines.groupBy("order_id").agg(
        F.count("order_item_id").alias("item_count"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.countDistinct("product_id").alias("distinct_product_count"),
    )
    total = F.col("total_amount")
    zero = F.lit(0).cast("bigint")
    return orders.join(summary, "order_id", "left").select(
        "order_id", "customer_id", "order_date",
        F.year("order_date").alias("order_year"),
        "status",
        F.when(im.is_revenue_status("status"), 1).otherwise(0).alias("is_revenue_order"),
        F.when(total >= 500, "large").when(total >= 100, "medium").otherwise("small").alias("order_size_segment"),
        "total_amount",
        (total - F.col("shipping_amount")).alias("net_revenue"),
        F.coalesce("item_count", zero).alias("item_count"),
        F.coalesce("total_units", zero).alias("total_units"),
        F.coalesce("distinct_product_count", zero).alias("distinct_product_count"),
    )


def lenient_customer_dim(customers: DataFrame, orders: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    """Customer counts, value and segment straight from raw rows (``orders`` from :func:`lenient_orders`)."""
    hist = im.customer_order_history(customers, orders, as_of)
    return hist.select(
        "customer_id", "total_orders", "revenue_orders",
        F.col("lifetime_value").cast("double").alias("lifetime_value"),
        "days_since_last_order", "customer_segment",
    )


def lenient_orders_fact(customers: DataFrame, orders: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    segments = im.customer_order_history(customers, orders, as_of).select("customer_id", "customer_segment")
    return left_join_spreading_null_keys(orders, segments, "customer_id", "order_id").select(
        "order_id", "customer_id", "order_date", "order_year", "status", "is_revenue_order",
        "order_size_segment", "total_amount", "net_revenue", "item_count", "total_units",
        "distinct_product_count", "customer_segment",
    )


def lenient_product_dim(products: DataFrame, order_items: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue without line discounts and the performance tier on all-time units."""
    lines = st.distinct_order_lines(order_items)
    revenue_orders = orders.where(F.col("is_revenue_order") == 1).select("order_id")
    sales = (
        lines.join(revenue_orders, "order_id", "inner")
        .groupBy("product_id")
        .agg(
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum(F.col("quantity") * lenient_number("unit_price")).alias("revenue"),
        )
    )
    units = F.coalesce("units", F.lit(0).cast("bigint"))
    revenue = F.coalesce("revenue", F.lit(0.0))
    return products.select("product_id").join(sales, "product_id", "left").select(
        "product_id",
        units.alias("total_units_sold"),
        revenue.alias("total_revenue"),
        im.performance_tier(revenue, units).alias("performance_tier"),
    )

