"""Measures of several marts at once, trends by group, and paging."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import metrics, reads
from ledgerline.plans.models import Models
from tests.conftest import AS_OF


@pytest.fixture(scope="module")
def marts(spark, data_root):
    models = Models.from_folder(spark, os.path.join(data_root, "odd"), AS_OF)
    return {"orders": models.fct_orders().checkpoint(), "customers": models.customer_dimension.checkpoint()}


def test_measures_of_two_marts_count_nothing_twice(spark, marts):
    # Made up: one customer with two orders, one without, and an order of an unknown customer.
    orders = spark.createDataFrame(
        [("o1", "loyal", 1, 10.0), ("o2", "loyal", 0, 99.0), ("o3", None, 1, 5.0)],
        "order_id string, customer_segment string, is_revenue_order int, net_revenue double")
    customers = spark.createDataFrame(
        [("c1", "loyal", 10.0, 2), ("c2", "no_purchases", 0.0, 0)],
        "customer_id string, customer_segment string, lifetime_value double, total_orders long")
    names = ["order_count", "total_revenue", "customer_count", "avg_lifetime_value", "revenue_per_customer"]
    found = metrics.metric_query({"orders": orders, "customers": customers}, names, ["customer_segment"])
    assert sorted(map(tuple, found.collect()), key=str) == [
        ("loyal", 2, Decimal("10.00"), 1, 10.0, 10.0), ("no_purchases", 0, Decimal("0.00"), 1, 0.0, 0.0),
        (None, 1, Decimal("5.00"), 0, None, 0.0)]
    by = ["customer_segment", "customer_state"]
    whole = metrics.metric_query(marts, names, by)
    assert whole.agg(F.sum("order_count"), F.sum("customer_count")).first() == (marts["orders"].count(), marts["customers"].count())
    alone = metrics.metric_query(marts, ["customer_count"], by)
    assert alone.exceptAll(whole.select(*by, "customer_count")).count() == 0
    assert metrics.metric_query(marts, ["order_count", "customer_count"]).first() == (marts["orders"].count(), marts["customers"].count())
    assert metrics.metric_query(marts, ["order_count"], ["order_date"]).count() == marts["orders"].select("order_date").distinct().count()


def test_trends_of_groups_that_skip_months(spark, marts):
    # Made up: group a skips March, b has one month only, null sold nothing that counts.
    rows = [("a", "2024-12-05", 1, 50), ("a", "2025-02-01", 1, 100), ("a", "2025-04-01", 1, 40), ("b", "2025-03-31", 1, 7),
            (None, "2025-12-09", 0, 9), ("a", "2025-12-01", 1, 75)]
    orders = spark.createDataFrame([(g, dt.date.fromisoformat(d).replace(day=1), r, Decimal(n)) for g, d, r, n in rows],
                                   "status string, order_month date, is_revenue_order int, net_revenue decimal(18,2)")
    found = {(r.group_value, r.order_month.strftime("%Y-%m")): tuple(r)[2:] for r in metrics.revenue_trends_by_group(orders, "status").collect()}
    assert len(found) == 3 * 13
    assert found["a", "2024-12"] == (50, 0, 0.0, 0, 0.0, 50)
    assert found["a", "2025-01"] == (0, 50, -1.0, 0, 0.0, 0)
    assert found["a", "2025-03"] == (0, 100, -1.0, 0, 0.0, 100)
    assert found["a", "2025-04"] == (40, 0, 0.0, 0, 0.0, 140)
    assert found["a", "2025-12"] == (75, 0, 0.0, 50, 0.5, 215)
    assert found["b", "2025-04"] == (0, 7, -1.0, 0, 0.0, 7)
    assert found[None, "2025-12"] == (0, 0, 0.0, 0, 0.0, 0)

    columns = ["total_revenue", "revenue_prior_month", "revenue_prior_year", "revenue_ytd"]
    trends = metrics.revenue_trends_by_group(marts["orders"], "customer_state").groupBy("order_month").agg(*[F.sum(c).alias(c) for c in columns])
    whole = metrics.revenue_month_over_month(marts["orders"]).drop("mom_growth") \
        .join(metrics.revenue_year_over_year(marts["orders"]).select("order_month", "revenue_prior_year"), "order_month") \
        .join(metrics.revenue_ytd(marts["orders"]).select("order_month", "revenue_ytd"), "order_month")
    assert trends.exceptAll(whole.select("order_month", *columns)).count() == 0 == whole.count() - trends.count()


def test_pages_follow_each_other_with_ties_and_missing_dates(spark, marts):
    no_date = marts["orders"].limit(5).select(F.concat(F.lit("~"), "order_id").alias("order_id"), F.lit(None).cast("date").alias("order_date"),
                                              *[c for c in marts["orders"].columns if c not in ("order_id", "order_date")])
    orders = marts["orders"].unionByName(no_date).checkpoint()
    size = 37
    listed = [tuple(r) for r in orders.select("order_id", "order_date").orderBy(F.desc("order_date"), "order_id").collect()]
    numbered = {r.order_id: (r.page_number, r.position) for r in reads.number_pages(orders, size).collect()}
    assert numbered == {order_id: (i // size + 1, i % size + 1) for i, (order_id, _) in enumerate(listed)}
    for page in (0, 1, 5, len(listed) // size):
        order_id, day = listed[page * size - 1] if page else (None, None)
        found = reads.orders_page_after(orders, day, order_id, limit=size).collect()
        assert [r.order_id for r in found] == [order_id for order_id, _ in listed[page * size:(page + 1) * size]]
    assert [r.order_id for r in reads.orders_page_after(orders, None, listed[-3][0]).collect()] == [x for x, _ in listed[-2:]]
    with pytest.raises(ValueError):
        reads.number_pages(orders, 1001)
