"""Column helpers and rule boundaries on small hand-built rows (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerline.functions import columns as c
from ledgerline.operators import intermediate as im
from ledgerline.operators import staging as st


def one_col(spark, values, dtype, expr):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_name_pieces_follow_single_space_split(spark):
    names = ["Ana Lu", " Ana  Lu ", "Ana", "Ana Maria Lu", "Zoë Ørsted", "", None]
    first = one_col(spark, names, "string", lambda v: c.name_piece(v, 1))
    last = one_col(spark, names, "string", lambda v: c.name_piece(v, 2))
    assert first == ["Ana", "", "Ana", "Ana", "Zoë", "", None]
    assert last == ["Lu", "Ana", "", "Maria", "Ørsted", "", None]


def test_channel_rules_first_match_wins(spark):
    raw = ["ORGANIC SEARCH", "Paid Social", "PAID_SEARCH", "social media", "email ", "Referral program",
           "affiliate", "", None, "TV"]
    got = one_col(spark, raw, "string", c.canonical_channel)
    assert got == ["organic_search", "paid_search", "paid_search", "social_media", "email", "referral",
                   "unknown", "unknown", "unknown", "unknown"]


def test_fiscal_quarter(spark):
    days = [dt.date(2024, m, 15) for m in range(1, 13)] + [None]
    got = one_col(spark, days, "date", c.fiscal_quarter)
    assert got == ["Q4", "Q1", "Q1", "Q1", "Q2", "Q2", "Q2", "Q3", "Q3", "Q3", "Q4", "Q4", None]


def test_ratio_guards_and_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (5, 0), (None, 3), (3, None), (-1, 8)], "n int, d int")
    got = [r[0] for r in df.select(c.ratio("n", "d", 2)).collect()]
    assert got == [0.13, None, None, None, -0.13]
    got0 = [r[0] for r in df.select(c.ratio_or_zero("n", "d", 2)).collect()]
    assert got0 == [0.13, 0.0, 0.0, 0.0, -0.13]
    safe = [r[0] for r in df.select(c.safe_divide("n", "d", -1)).collect()]
    assert safe[1] == -1 and safe[2] is None


def test_segment_boundaries(spark):
    # (revenue orders, days since last order) -> expected segment
    cases = [
        (0, 5, "no_purchases"), (3, 30, "champion"), (3, 31, "loyal"), (2, 90, "loyal"), (1, 30, "new_customer"),
        (1, 31, "one_time"), (1, 90, "one_time"), (1, 91, "at_risk"), (2, 91, "at_risk"), (5, 180, "at_risk"),
        (1, 181, "churned"), (2, -3, "loyal"),
    ]
    df = spark.createDataFrame([(r, d) for r, d, _ in cases], "r long, d int")
    got = [row[0] for row in df.select(im.customer_segment(F.col("r"), F.col("d"))).collect()]
    assert got == [e for _, _, e in cases]


def test_performance_tier_boundaries(spark):
    cases = [(0.0, 100, "no_sales"), (10.0, 50, "top_seller"), (10.0, 49, "steady_seller"),
             (10.0, 10, "steady_seller"), (10.0, 9, "slow_mover"), (10.0, 1, "slow_mover"), (10.0, 0, "stale")]
    df = spark.createDataFrame([(r, u) for r, u, _ in cases], "r double, u long")
    got = [row[0] for row in df.select(im.performance_tier(F.col("r"), F.col("u"))).collect()]
    assert got == [e for _, _, e in cases]


def test_inventory_cover_rules(spark):
    as_of = dt.date(2026, 1, 1)
    products = spark.createDataFrame(
        [("P1", 100, 1.0), ("P2", 0, 1.0), ("P3", 50, 1.0), ("P4", 1000, 1.0), ("P5", 10, 1.0), ("P6", None, 1.0),
         ("P7", 6, 1.0)],
        "product_id string, catalog_stock_quantity int, cost double",
    ).select("product_id", "catalog_stock_quantity", F.col("cost").cast("decimal(18,2)").alias("cost"),
             F.lit(None).cast("string").alias("product_name"), F.lit(None).cast("string").alias("category"))
    # 30 units sold in the last 30 days for P1..P7 except P5 (no sales): rate 1/day.
    sales = [(f"M{p}", p, "sale", -30, as_of - dt.timedelta(days=3)) for p in ["P1", "P2", "P3", "P4", "P6", "P7"]]
    moves = spark.createDataFrame(sales, "movement_id string, product_id string, movement_type string, "
                                         "quantity_change int, movement_date date")
    runs = spark.createDataFrame([("P3", "in_progress", 40)], "product_id string, status string, planned_quantity int")
    out = {r["product_id"]: r for r in im.inventory_health(products, moves, runs, as_of).collect()}
    assert out["P1"]["current_stock_on_hand"] == 70 and out["P1"]["stock_health_status"] == "healthy"
    assert out["P2"]["stock_health_status"] == "stockout" and out["P2"]["needs_immediate_reorder"]
    assert out["P3"]["stock_health_status"] == "low" and out["P3"]["reorder_alert"] == 1
    assert not out["P3"]["needs_immediate_reorder"]
    assert out["P4"]["stock_health_status"] == "overstock" and out["P4"]["days_of_stock_remaining"] == 970.0
    assert out["P5"]["stock_health_status"] == "no_velocity" and out["P5"]["days_of_stock_remaining"] is None
    assert out["P6"]["current_stock_on_hand"] is None and out["P6"]["stock_health_status"] == "healthy"
    assert out["P6"]["reorder_alert"] == 0 and out["P6"]["needs_immediate_reorder"] is False
    assert out["P7"]["stock_health_status"] == "stockout"


def test_worked_order_example(spark):
    # 142.50 total with 12.00 shipping: net 130.50, medium, a revenue order.
    orders = spark.createDataFrame(
        [("O1", "C1", dt.date(2024, 3, 6), " Delivered ", 142.50, 12.00, 0.0,
          dt.datetime(2024, 3, 6, 10), dt.datetime(2024, 3, 6, 11))],
        "order_id string, customer_id string, order_date date, status string, total_amount double, "
        "shipping_amount double, discount_amount double, updated_at timestamp, _loaded_at timestamp",
    )
    lines = spark.createDataFrame([("L1", "O1", "P1", 2, 50.0, 5.0, dt.datetime(2024, 3, 6, 11))],
                                  "order_item_id string, order_id string, product_id string, quantity int, "
                                  "unit_price double, discount_amount double, _loaded_at timestamp")
    row = im.orders_enriched(st.stg_orders(orders), st.stg_order_items(lines)).collect()[0]
    assert float(row["net_revenue"]) == 130.50
    assert row["order_size_segment"] == "medium" and row["is_revenue_order"] == 1
    assert float(row["items_subtotal"]) == 95.0 and float(row["gross_merchandise_value"]) == 100.0
    assert row["order_week"] == dt.date(2024, 3, 4) and row["order_day_of_week"] == 4


def test_latest_version_wins_regardless_of_arrival(spark):
    rows = [
        ("O1", "C1", dt.date(2024, 1, 1), "pending", 10.0, 1.0, 0.0, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1)),
        ("O1", "C1", dt.date(2024, 1, 1), "REFUNDED", 10.0, 1.0, 0.0, dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 2)),
        ("O1", "C1", dt.date(2024, 1, 1), "REFUNDED", 10.0, 1.0, 0.0, dt.datetime(2024, 2, 1), dt.datetime(2024, 1, 2)),
        ("O2", None, dt.date(2024, 1, 5), None, None, None, None, dt.datetime(2024, 1, 5), dt.datetime(2024, 1, 5)),
    ]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, order_date date, status string, "
                                     "total_amount double, shipping_amount double, discount_amount double, "
                                     "updated_at timestamp, _loaded_at timestamp")
    out = {r["order_id"]: r for r in st.stg_orders(df).collect()}
    assert len(out) == 2 and out["O1"]["status"] == "refunded"
    assert out["O2"]["status"] is None and out["O2"]["total_amount"] is None
