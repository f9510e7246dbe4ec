"""BI report queries over the order fact and the customer dimension.

All of them aggregate the fact first (partial + final hash aggregate on a small
key such as the order month) and only then join, sort or window the bounded
result.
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
    fiscal_quarter,
    ratio_or_zero,
    sum_if,
)
from ledgerline.operators.joins import side_by_side

def revenue_order() -> Column:
    """Predicate selecting revenue orders of the order fact."""
    return F.col("is_revenue_order") == 1


def _money_or_zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def revenue_by_month(fct: DataFrame) -> DataFrame:
    """Revenue-order count and revenue per order month (months with any order)."""
    return (
        fct.groupBy("order_month")
        .agg(
            count_if(revenue_order()).alias("revenue_order_count"),
            _money_or_zero(sum_if(revenue_order(), "net_revenue")).alias("total_revenue"),
        )
        .orderBy("order_month")
    )


def revenue_by_month_segment_channel(fct: DataFrame) -> DataFrame:
    return (
        fct.where(revenue_order())
        .groupBy("order_month", "customer_segment", "acquisition_channel")
        .agg(
            F.count(F.lit(1)).alias("revenue_order_count"),
            _money_or_zero(F.sum("net_revenue")).alias("total_revenue"),
        )
    )


LATEST_ORDER_COLUMNS = ["order_id", "order_date", "status", "net_revenue", "customer_segment", "acquisition_channel"]


def latest_orders(fct: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most recent orders (ties by order_id): a top-k, not a full sort."""
    return fct.select(*LATEST_ORDER_COLUMNS).orderBy(F.col("order_date").desc(), F.col("order_id").asc()).limit(n)


def kpi_cards(fct: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Headline cards from two global one-row aggregates placed side by side."""
    orders = fct.where(revenue_order()).agg(
        _money_or_zero(F.sum("net_revenue")).alias("total_revenue"),
        F.count(F.lit(1)).alias("revenue_order_count"),
    )
    customers = dim_customers.agg(F.count(F.lit(1)).alias("customer_count"))
    return side_by_side(orders, customers).select(
        "total_revenue",
        "revenue_order_count",
        ratio_or_zero("total_revenue", "revenue_order_count", 4).alias("average_order_value"),
        "customer_count",
    )


def revenue_by_fiscal_quarter(fct: DataFrame) -> DataFrame:
    """Revenue per calendar year and fiscal quarter (Q1 = February to April)."""
    return (
        fct.where(revenue_order())
        .groupBy("order_year", fiscal_quarter("order_date").alias("fiscal_quarter"))
        .agg(
            F.count(F.lit(1)).alias("revenue_order_count"),
            _money_or_zero(F.sum("net_revenue")).alias("total_revenue"),
        )
    )


def new_customers_since(dim_customers: DataFrame, period_start: dt.date | str) -> DataFrame:
    """Customers whose first order (any status) is on or after ``period_start``."""
    start = as_of_date(period_start)
    return dim_customers.agg(
        count_if(F.col("first_order_date") >= date_lit(start)).alias("new_customers")
    ).select(date_lit(start).alias("period_start"), "new_customers")
