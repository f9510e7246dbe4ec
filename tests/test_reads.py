"""Read API filters, paging and the metric evaluator."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import metrics, reads
from ledgerline.plans.models import Models
from tests.conftest import AS_OF


@pytest.fixture(scope="module")
def m(spark, data_root):
    return Models.from_folder(spark, os.path.join(data_root, "odd"), AS_OF)


def ids(df, key):
    return [r[key] for r in df.collect()]


def test_orders_list_filters_sort_and_pages(m):
    fct = m.fct_orders().cache()
    filters = {"status": "delivered", "min_revenue": 100, "max_revenue": 400, "order_year": 2025}
    page1 = ids(reads.orders_list(fct, filters, limit=50), "order_id")
    page2 = ids(reads.orders_list(fct, filters, limit=50, offset=50), "order_id")
    expected = ids(
        fct.where((F.col("status") == "delivered") & F.col("net_revenue").between(100, 400)
                  & (F.col("order_year") == 2025))
        .orderBy(F.col("order_date").desc(), "order_id"), "order_id")
    assert page1 == expected[:50] and page2 == expected[50:100]


def test_limit_is_capped(m):
    assert reads.page_bounds(5000, None) == (1000, 0)
    assert reads.page_bounds(None, None) == (100, 0)
    assert reads.orders_list(m.fct_orders(), limit=5000).count() == 1000


def test_null_fails_a_filter(m):
    fct = m.fct_orders()
    got = reads.orders_list(fct, {"acquisition_channel": "email"}, limit=1000).where(
        F.col("acquisition_channel").isNull()).count()
    assert got == 0


def test_unknown_filter_and_dimension_raise(m):
    with pytest.raises(ValueError):
        reads.orders_list(m.fct_orders(), {"colour": "red"})
    with pytest.raises(ValueError):
        reads.revenue_by_dimension(m.fct_orders(), "order_id")


def test_customers_and_products_lists(m):
    cust = reads.customers_list(m.customer_dimension, {"is_repeat_customer": True, "min_lifetime_value": 500})
    rows = cust.collect()
    assert all(r["is_repeat_customer"] and float(r["lifetime_value"]) >= 500 for r in rows)
    values = [float(r["lifetime_value"]) for r in rows]
    assert values == sorted(values, reverse=True)
    prods = reads.products_list(m.product_dimension, {"status": "active", "min_price": 10, "max_price": 200}).collect()
    assert all(r["status"] == "active" and 10 <= float(r["list_price"]) <= 200 for r in prods)


def test_metric_query_joins_customer_dimensions_without_losing_orders(m):
    frames = {"orders": m.fct_orders(), "customers": m.customer_dimension}
    by_tenure = metrics.metric_query(frames, ["order_count", "total_revenue"], ["account_tenure"])
    total = by_tenure.agg(F.sum("order_count")).collect()[0][0]
    assert total == m.fct_orders().count()
    overall = metrics.metric_query(frames, ["total_revenue"]).collect()[0][0]
    assert sum(r["total_revenue"] for r in by_tenure.collect()) == overall
    with pytest.raises(ValueError):
        metrics.metric_query(frames, ["order_count", "product_count"])


def test_dashboard_panels(m):
    panels = reads.dashboard(m.fct_orders(), m.customer_history, m.product_dimension)
    assert set(panels) == {"order_summary", "revenue_by_segment", "segment_summary", "top_products"}
    assert panels["order_summary"].count() == 1
    top = panels["top_products"].collect()
    assert len(top) <= 5 and all(r["performance_tier"] == "top_seller" for r in top)
    rows = reads.dashboard_rows(panels)
    assert rows.select("panel").distinct().count() == 4 - (0 if top else 1)
    # Each panel is numbered in the order its own read serves it.
    records = {(r["panel"], r["position"]): json.loads(r["record"]) for r in rows.collect()}
    keys = {"revenue_by_segment": "dimension_value", "segment_summary": "customer_segment",
            "top_products": "product_id"}
    for name, key in keys.items():
        served = [r[key] for r in panels[name].orderBy(*reads.panel_order(name)).collect()]
        assert [records[(name, i + 1)][key] for i in range(len(served))] == served
