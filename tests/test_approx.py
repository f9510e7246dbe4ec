"""Approximate aggregates against brute-force exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans import metrics
from ledgerline.plans.models import Models
from tests.conftest import AS_OF


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def fct(request, spark, data_root):
    return Models.from_folder(spark, os.path.join(data_root, request.param), AS_OF).fct_orders().cache()


def test_distinct_customers_within_stated_error(fct):
    approx = {r["order_month"]: r["approx_customers"] for r in metrics.approx_distinct_customers_by_month(fct).collect()}
    exact = {
        r["order_month"]: r["n"]
        for r in fct.where(F.col("is_revenue_order") == 1).groupBy("order_month")
        .agg(F.countDistinct("customer_id").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for month, n in exact.items():
        if n < 100:
            assert approx[month] == n, month
        else:
            assert abs(approx[month] - n) <= 0.05 * n, month


def test_quantiles_are_values_within_one_percent_rank(fct):
    out = metrics.approx_order_value_quantiles(fct).collect()
    for row in out:
        values = sorted(
            float(r[0]) for r in fct.where((F.col("is_revenue_order") == 1) & F.col("net_revenue").isNotNull()
                                           & (F.col("order_size_segment") == row["order_size_segment"]))
            .select("net_revenue").collect()
        )
        n = len(values)
        assert row["order_count"] == n
        assert row["p50"] <= row["p90"] <= row["p99"]
        for q, got in ((0.5, row["p50"]), (0.9, row["p90"]), (0.99, row["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks, f"{got} is not a value of the group"
            assert min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)
