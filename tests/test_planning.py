"""Purchase planning, stock audit, reported revenue, segment moves, and scores worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerline.operators import intermediate as im
from ledgerline.plans.models import Models
from tests.conftest import AS_OF


@pytest.fixture(scope="module")
def models(spark, data_root):
    return Models.from_folder(spark, os.path.join(data_root, "odd"), AS_OF)


def test_scores_worked_out_by_hand(spark):
    # 40 x 0.9 + 35 x 0.8 + 15 x 4 / 5 + 8 for a cost 3% over standard; then with nothing but quotes.
    rows = spark.createDataFrame([(0.9, 0.8, 0.95, 4.0, 0.03), (None, None, 0.95, 5.0, None)],
                                 "otd double, fill double, quoted double, quality double, variance double")
    score = im.supplier_score(*[F.col(c) for c in rows.columns])
    assert [r[0] for r in rows.select(score).collect()] == [84.0, 91.3]
    # Yield 3 points under the quote 32, defects 1.2 times it 21, cost 1.05 times 16, 9 of 10 runs done 9; then without any run.
    makers = spark.createDataFrame([(0.92, 0.95, 0.012, 0.01, 10.5, 10.0, 10, 9), (None, 0.95, None, 0.01, None, 10.0, 0, 0)],
                                   "overall_yield_rate double, avg_yield_rate double, actual_defect_rate double, defect_rate double, "
                                   "true_cost_per_unit double, cost_per_unit_labor double, total_runs long, completed_runs long")
    assert [r[0] for r in makers.select(im.efficiency_score()).collect()] == [78.0, 50.0]
