"""Cost of sales against a queue of single units, and forecasts against what was sold later."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import defaultdict

import pytest

from ledgerline.operators import costing
from ledgerline.plans.models import Models
from tests.conftest import AS_OF


def cost_unit_by_unit(products, movements, runs, inputs):
    """The same result from plain rows, one unit after the other."""
    materials = defaultdict(float)
    for r in inputs:
        materials[r["production_run_id"]] += r["total_material_cost"]
    made = {r["production_run_id"]: r["cost_per_unit"] + materials[r["production_run_id"]] / r["actual_quantity"]
            for r in runs if (r["actual_quantity"] or 0) > 0}
    came, went = defaultdict(list), defaultdict(list)
    for r in products:
        came[r["product_id"]] += [r["cost"]] * max(r["stock_quantity"] or 0, 0)
    moves = {r["movement_id"]: r for r in movements}
    for r in sorted(moves.values(), key=lambda r: (r["movement_date"], r["movement_id"])):
        kind, units = (r["movement_type"] or "").strip().lower(), r["quantity_change"]
        if units > 0:
            cost = made.get(r["reference_id"], r["unit_cost"]) if kind == "production_receipt" else r["unit_cost"]
            came[r["product_id"]] += [cost] * units
        else:
            went[r["product_id"]] += [r["movement_date"].replace(day=1) if kind == "sale" else None] * -units
    found = defaultdict(lambda: [0, 0.0, 0])
    for product, months in went.items():
        for n, month in enumerate(months):
            if month:
                cost = came[product][n] if n < len(came[product]) else None
                row = found[product, month]
                row[0] += 1
                row[1] += cost or 0
                row[2] += cost is None
    return {k: (units, pytest.approx(cost, abs=1e-6), uncosted) for k, (units, cost, uncosted) in found.items()}


@pytest.mark.parametrize("folder, stretch", [("odd", 100_000), ("odd", 7), ("sf0.001", 50)])
def test_sales_cost_what_their_units_cost(spark, data_root, monkeypatch, folder, stretch):
    monkeypatch.setattr(costing, "STRETCH_ROWS", stretch)
    m = Models.from_folder(spark, os.path.join(data_root, folder), AS_OF)
    found = costing.fifo_cost_of_sales(m.products, m.movements, m.runs, m.run_inputs).collect()
    names = ["products", "inventory_movements", "production_runs", "production_run_inputs"]
    expected = cost_unit_by_unit(*[[r.asDict() for r in m.tables[n].collect()] for n in names])
    assert len(found) == len(expected)
    assert {(r.product_id, r.sale_month): tuple(r)[2:] for r in found} == expected


def test_cost_of_sales_worked_out_by_hand(spark):
    day = dt.date
    products = spark.createDataFrame([("A", 2, 5.0), ("B", None, 9.0)], "product_id string, catalog_stock_quantity int, cost double")
    runs = spark.createDataFrame([("R1", 10, 1.0), ("R2", 0, 1.0)], "production_run_id string, actual_quantity int, cost_per_unit double")
    inputs = spark.createDataFrame([("R1", 15.0), ("R1", 5.0)], "production_run_id string, total_material_cost double")
    movements = spark.createDataFrame([
        ("m1", "A", "sale", -1, "O1", day(2025, 1, 5), None),
        ("m2", "A", "damaged_write_off", -1, None, day(2025, 1, 6), None),
        ("m3", "A", "sale", -4, "O2", day(2025, 2, 1), None),  # 3 from the run at 3, 1 returned at 4
        ("m4", "A", "production_receipt", 3, "R1", day(2025, 3, 1), 99.0),  # arrives after the sale
        ("m5", "A", "return", 1, "R1", day(2025, 3, 2), 4.0),
        ("m6", "A", "production_receipt", 1, "R2", day(2025, 3, 3), None),  # no cost
        ("m7", "A", "sale", -3, "O3", day(2025, 3, 4), None),  # 1 without a cost, 2 that never came in
        ("m8", "B", "sale", -2, "O4", day(2025, 3, 4), None),
        ("m9", "B", "sale", 1, "O4", day(2025, 3, 5), 7.0),
    ], "movement_id string, product_id string, movement_type string, quantity_change int, reference_id string, movement_date date, unit_cost double")
    found = sorted(map(tuple, costing.fifo_cost_of_sales(products, movements, runs, inputs).collect()))
    assert found == [("A", day(2025, 1, 1), 1, 5.0, 0), ("A", day(2025, 2, 1), 4, 13.0, 0), ("A", day(2025, 3, 1), 3, 0.0, 3),
                     ("B", day(2025, 3, 1), 2, 7.0, 1)]
