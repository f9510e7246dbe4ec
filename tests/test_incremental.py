"""Incremental and streaming jobs end in the same tables as a one-shot batch build."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import intermediate as im
from ledgerline.operators import marts as mt
from ledgerline.operators import staging as st
from ledgerline.plans import incremental as inc
from ledgerline.plans.models import Models
from ledgerline.sources import store
from ledgerline.sources.tables import Tables
from ledgerline.streaming import jobs as sj
from tests.conftest import AS_OF


def assert_same(a, b, key):
    """Same rows (as multisets) and one row per key."""
    cols = a.columns
    got = sorted(map(tuple, a.collect()), key=repr)
    want = sorted(map(tuple, b.select(*cols).collect()), key=repr)
    assert len(got) == len(want)
    assert len({r[cols.index(key)] for r in got}) == len(got)
    assert got == want


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables.from_folder(spark, os.path.join(data_root, "odd"))


@pytest.fixture()
def work():
    return tempfile.mkdtemp(prefix="ledgerline-inc-")


def test_upsert_is_independent_of_batch_order_and_repeats(spark, tables, work):
    orders = tables["shop_orders"]
    expected = st.stg_orders(orders).select(*inc.CURRENT_ORDER_COLUMNS)
    forward = inc.backfill_current_orders(orders, f"{work}/fwd")
    assert_same(forward, expected, "order_id")
    periods = inc.load_periods(orders)
    path = f"{work}/rev"
    for start in reversed(periods):
        inc.upsert_current_orders(orders.where(inc.in_period("_loaded_at", start)), path)
    inc.upsert_current_orders(orders.where(inc.in_period("_loaded_at", periods[0])), path)
    assert_same(inc.read_current_orders(spark, path), expected, "order_id")


def test_stopped_merge_loses_nothing(spark, tables, work, monkeypatch):
    """A batch whose write, or whose merge into the base, stops midway is applied again."""
    orders = tables["shop_orders"]
    expected = st.stg_orders(orders).select(*inc.CURRENT_ORDER_COLUMNS)
    batches = [orders.where(inc.in_period("_loaded_at", p)) for p in inc.load_periods(orders)]
    path = f"{work}/stopped"
    monkeypatch.setattr(inc, "MAX_DELTAS", 2)
    publish = store.publish
    for batch in batches:
        for table in ("deltas", "base"):
            def stop(df, root, name, *args, table=table, **more):
                written = publish(df, root, name, *args, **more)
                if name == table:
                    os.remove(f"{written}/_SUCCESS")  # as if the job had stopped before its commit
                    raise InterruptedError
                return written

            monkeypatch.setattr(store, "publish", stop)
            try:
                inc.upsert_current_orders(batch, path)
            except InterruptedError:
                pass
            monkeypatch.setattr(store, "publish", publish)
        inc.upsert_current_orders(batch, path)
    assert store.exists(spark, path, "base")
    assert_same(inc.read_current_orders(spark, path), expected, "order_id")


def test_late_versions_take_their_place_in_the_history(spark, tables, work):
    orders = tables["shop_orders"]
    want = sorted(map(tuple, inc.backfill_order_versions(orders, f"{work}/in-order").collect()), key=repr)
    path = f"{work}/late"
    for start in [*reversed(inc.load_periods(orders)), inc.load_periods(orders)[0]]:
        inc.add_order_versions(orders.where(inc.in_period("_loaded_at", start)), path)
    assert sorted(map(tuple, inc.order_versions(path).read(spark).collect()), key=repr) == want


def test_load_periods_are_ranges_that_reach_the_scan(spark, tables):
    orders = tables["shop_orders"]
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = orders.where(inc.in_period("_loaded_at", inc.load_periods(orders)[0]))._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(_loaded_at," in plan and "LessThan(_loaded_at," in plan


def test_incremental_movements_fact_matches_full_build(spark, tables, work):
    path = f"{work}/mv"
    got = inc.backfill_movements_fact(tables["inventory_movements"], tables["products"], path)
    expected = mt.fct_inventory_movements(st.stg_inventory_movements(tables["inventory_movements"]),
                                          tables["products"])
    assert_same(got, expected, "movement_id")
    # Re-applying an old batch adds nothing.
    first = inc.load_periods(tables["inventory_movements"])[0]
    inc.append_new_movements(tables["inventory_movements"].where(inc.in_period("_loaded_at", first)),
                             tables["products"], path)
    assert_same(inc.read_movements_fact(spark, path), expected, "movement_id")


def test_incremental_orders_enriched_matches_full_build(spark, tables, work):
    got = inc.backfill_orders_enriched(tables["shop_orders"], tables["order_items"], f"{work}/oe")
    expected = Models(tables, AS_OF).orders_enriched.select(*inc.INCREMENTAL_ENRICHED_COLUMNS)
    assert_same(got, expected, "order_id")


def test_orders_enriched_reads_only_the_partitions_of_a_batch(spark, tables, work):
    path, orders, lines = f"{work}/parts", tables["shop_orders"], tables["order_items"]
    inc.refresh_orders_enriched(orders, lines, path)
    one = orders.where("order_id IS NOT NULL").limit(1).checkpoint()
    kept = inc.KeyedTable(f"{path}/lines", "order_id", inc.raw_lines)
    spark.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = kept.read(spark, one)._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PartitionFilters: [isnotnull(bucket" in plan or "PartitionFilters: [(bucket" in plan
    # A batch of one order leaves all the others as they are.
    inc.refresh_orders_enriched(one, lines.limit(0), path)
    expected = Models(tables, AS_OF).orders_enriched.select(*inc.INCREMENTAL_ENRICHED_COLUMNS)
    assert_same(inc.read_orders_enriched(spark, path), expected, "order_id")


def test_no_batch_is_lost_when_the_clock_steps_back(spark, tables, work, monkeypatch):
    orders = tables["shop_orders"]
    expected = st.stg_orders(orders).select(*inc.CURRENT_ORDER_COLUMNS)
    monkeypatch.setattr(inc, "MAX_DELTAS", 2)
    now = [2_000_000_000.0]
    monkeypatch.setattr(store.time, "time", lambda: now[0])
    for start in inc.load_periods(orders):
        inc.upsert_current_orders(orders.where(inc.in_period("_loaded_at", start)), f"{work}/clock")
        now[0] -= 60
    assert store.exists(spark, f"{work}/clock", "base")
    assert_same(inc.read_current_orders(spark, f"{work}/clock"), expected, "order_id")


def test_customer_history_equals_a_full_build_after_every_batch(spark, tables, work):
    orders, customers = tables["shop_orders"], Models(tables, AS_OF).customers
    applied, path = None, f"{work}/history"
    periods = inc.load_periods(orders)
    # The newest rows come first, so later batches bring older versions; the last batch comes twice.
    for start in [*reversed(periods), periods[0]]:
        batch = orders.where(inc.in_period("_loaded_at", start))
        applied = batch if applied is None else applied.unionByName(batch)
        inc.refresh_customer_history(batch, customers, AS_OF, path)
        full = Models(tables.with_frames({"shop_orders": applied}), AS_OF).customer_history
        assert_same(inc.read_customer_history(spark, path), full.select(*im.CUSTOMER_HISTORY_COLUMNS), "customer_id")


def test_an_order_that_changes_its_customer_leaves_the_old_history(spark, tables, work):
    day, columns = "DATE'2025-12-01'", "order_id, customer_id, order_date, status, total_amount, shipping_amount, discount_amount, updated_at, _loaded_at"
    one, two = [r[0] for r in tables["customers"].select("customer_id").orderBy("customer_id").limit(2).collect()]

    def version(customer, hour, amount):
        time = f"TIMESTAMP'2025-12-01 {hour:02d}:00:00'"
        return spark.sql(f"SELECT * FROM VALUES ('O1', '{customer}', {day}, 'delivered', {amount}D, 5D, 0D, {time}, {time}) AS t({columns})")

    customers, path = Models(tables, AS_OF).customers, f"{work}/moved"
    for batch in (version(one, 1, 100), version(two, 3, 80), version(one, 2, 999)):
        inc.refresh_customer_history(batch, customers, AS_OF, path)
    found = {r.customer_id: (r.total_orders, float(r.lifetime_value)) for r in inc.read_customer_history(spark, path).collect()}
    assert (found[one], found[two]) == ((0, 0.0), (1, 75.0))
    assert len(found) == customers.count()


def _split_by_year(df, folder):
    """Write the table as one Parquet file per load year, in load order."""
    for i, start in enumerate(inc.load_periods(df)):
        part = df.where(inc.in_period("_loaded_at", start)).coalesce(1)
        part.write.mode("errorifexists").parquet(f"{folder}/staging-{i}")
        os.makedirs(folder, exist_ok=True)
        src = [f for f in os.listdir(f"{folder}/staging-{i}") if f.endswith(".parquet")][0]
        os.replace(f"{folder}/staging-{i}/{src}", f"{folder}/part-{i:03d}.parquet")


def _stream_source(spark, tables, name, work, files):
    """A landing folder holding the first ``files`` load-year files of ``name``."""
    all_parts = f"{work}/all-{name}"
    if not os.path.exists(all_parts):
        _split_by_year(tables[name], all_parts)
    landing = f"{work}/landing-{name}/{name}.parquet"
    os.makedirs(landing, exist_ok=True)
    for f in sorted(p for p in os.listdir(all_parts) if p.endswith(".parquet"))[:files]:
        if not os.path.exists(f"{landing}/{f}"):
            os.link(f"{all_parts}/{f}", f"{landing}/{f}")
    return f"{work}/landing-{name}"


def test_stream_movements_fact_survives_restart(spark, tables, work):
    ckpt, fact = f"{work}/ckpt", f"{work}/fact"
    folder = _stream_source(spark, tables, "inventory_movements", work, 2)
    sj.stream_movements_fact(sj.read_stream(spark, folder, "inventory_movements", 1), tables["products"], fact, ckpt)
    folder = _stream_source(spark, tables, "inventory_movements", work, 99)
    sj.stream_movements_fact(sj.read_stream(spark, folder, "inventory_movements", 1), tables["products"], fact, ckpt)
    expected = mt.fct_inventory_movements(st.stg_inventory_movements(tables["inventory_movements"]),
                                          tables["products"])
    assert_same(inc.read_movements_fact(spark, fact), expected, "movement_id")


def test_stream_stock_balance_equals_batch(spark, tables, work):
    ckpt = f"{work}/ckpt-balance"
    folder = _stream_source(spark, tables, "inventory_movements", work, 2)
    sj.stream_stock_balance(sj.read_stream(spark, folder, "inventory_movements", 1), work, "balance", ckpt)
    folder = _stream_source(spark, tables, "inventory_movements", work, 99)
    sj.stream_stock_balance(sj.read_stream(spark, folder, "inventory_movements", 1), work, "balance", ckpt)
    expected = sj.stock_balance(tables["inventory_movements"])
    assert_same(store.read_table(spark, work, "balance"), expected, "product_id")


def test_stream_daily_revenue_retracts_old_versions(spark, tables, work):
    ckpt, state = f"{work}/ckpt-daily", f"{work}/state"
    folder = _stream_source(spark, tables, "shop_orders", work, 2)
    sj.stream_daily_order_revenue(sj.read_stream(spark, folder, "shop_orders", 1), state, ckpt)
    folder = _stream_source(spark, tables, "shop_orders", work, 99)
    sj.stream_daily_order_revenue(sj.read_stream(spark, folder, "shop_orders", 1), state, ckpt)
    expected = sj.daily_order_revenue(st.stg_orders(tables["shop_orders"]))
    got = store.read_table(spark, state, "daily")
    assert_same(got, expected, "order_date")
    # Replaying an already applied micro-batch changes nothing.
    sj.apply_order_batch(tables["shop_orders"].where(F.year("_loaded_at") == 2023), 0, state)
    assert_same(store.read_table(spark, state, "daily"), expected, "order_date")
