"""Batch jobs that write tables: raw load, staging, mart build and the checks over them."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerline import queries
from ledgerline.operators import marts as mt
from ledgerline.plans import jobs
from ledgerline.plans.models import Models
from ledgerline.sources import store
from ledgerline.sources.schemas import RAW_SCHEMAS, SOURCES
from ledgerline.sources.tables import SchemaMismatch, Tables, read_source
from tests.conftest import AS_OF


@pytest.fixture()
def out():
    return tempfile.mkdtemp(prefix="ledgerline-jobs-")


def test_load_raw_sources_counts_add_up_and_rerun_replaces(spark, data_root, out):
    folder = os.path.join(data_root, "odd")
    first = {r["source"]: r.asDict() for r in jobs.load_raw_sources(spark, folder, out).collect()}
    assert set(first) == set(SOURCES)
    for name, row in first.items():
        raw_rows = spark.read.parquet(f"{folder}/{name}.parquet").count()
        assert row["rows_read"] == raw_rows == row["rows_loaded"] + row["rows_rejected"]
    again = {r["source"]: r.asDict() for r in jobs.load_raw_sources(spark, folder, out).collect()}
    assert again == first
    quarantine = jobs.raw_quarantine(spark, out)
    assert quarantine.count() == sum(r["rows_rejected"] for r in first.values())
    loaded = jobs.raw_tables(spark, out)["order_items"]
    assert loaded.count() == first["order_items"]["rows_loaded"]


def test_schema_mismatch_fails_before_writing(spark, out):
    # Made-up extract whose money column arrives as text instead of a number.
    bad = spark.createDataFrame([("O1", "C1", "12.50")], "order_id string, customer_id string, total_amount string")
    bad.write.parquet(f"{out}/src/shop_orders.parquet")
    with pytest.raises(SchemaMismatch):
        read_source(spark, f"{out}/src", "shop_orders")


def test_stage_all_sources_has_one_row_per_key(spark, data_root, out):
    summary = jobs.stage_all_sources(Tables.from_folder(spark, os.path.join(data_root, "odd")), out).collect()
    assert len(summary) == 12
    for row in summary:
        assert row["row_count"] == row["key_count"], row


def test_build_marts_counts_contract_check_and_restart(spark, data_root, out):
    folder = os.path.join(data_root, "sf0.001")
    tables = Tables.from_folder(spark, folder)
    counts = {r["mart"]: r["row_count"] for r in jobs.build_marts(tables, AS_OF, out).collect()}
    raw = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in SOURCES}
    assert counts["fct_orders"] == raw["shop_orders"].select("order_id").distinct().count()
    assert counts["dim_customers"] == raw["customers"].count()
    for mart in ("dim_products", "fct_true_margin", "fct_inventory_health"):
        assert counts[mart] == raw["products"].count()
    assert counts["dim_suppliers"] == raw["suppliers"].count()
    assert counts["dim_manufacturers"] == raw["manufacturers"].count()
    assert counts["fct_inventory_movements"] == raw["inventory_movements"].select("movement_id").distinct().count()
    first = {n: store.latest_path(spark, out, n) for n in counts}
    # A stopped build leaves a version without its commit marker; readers skip it.
    os.makedirs(f"{out}/fct_orders/v=999999999999999-partial")
    assert store.latest_path(spark, out, "fct_orders") == first["fct_orders"]
    again = {r["mart"]: r["row_count"] for r in jobs.build_marts(tables, AS_OF, out).collect()}
    assert again == counts
    check = {r["mart"]: r.asDict() for r in jobs.mart_contract_check(spark, out).collect()}
    assert all(r["passed"] and r["missing_columns"] == [] for r in check.values())


def test_update_marts_rebuilds_what_changed(spark, data_root, out, monkeypatch):
    tables = Tables.from_folder(spark, os.path.join(data_root, "odd"))

    def rebuilt(tables, as_of=AS_OF):
        return {r.mart for r in jobs.update_marts(tables, as_of, out).collect() if r.rebuilt}

    publish = store.publish

    def stop(df, root, name, *args, **more):
        written = publish(df, root, name, *args, **more)
        if name == "dim_products":
            os.remove(f"{written}/_SUCCESS")  # as if the job had stopped before its commit
            raise InterruptedError
        return written

    monkeypatch.setattr(store, "publish", stop)
    with pytest.raises(InterruptedError):
        rebuilt(tables)
    monkeypatch.setattr(store, "publish", publish)
    assert "dim_products" in rebuilt(tables)
    full = tempfile.mkdtemp(prefix="ledgerline-full-")
    jobs.build_marts(tables, AS_OF, full)
    for name, mart in jobs.read_marts(spark, full).items():
        assert mart.exceptAll(store.read_table(spark, out, name)).count() == 0, name
    # Row order and layout don't matter, a changed material concerns the suppliers alone.
    same = tables.with_frames({"shop_orders": tables["shop_orders"].repartition(3).orderBy(F.desc("order_id"))})
    assert rebuilt(same) == set()
    materials = tables["raw_materials"]
    dearer = materials.withColumn("standard_cost", F.col("standard_cost") + 1)
    assert rebuilt(tables.with_frames({"raw_materials": dearer})) == {"dim_suppliers"}
    assert rebuilt(tables.with_frames({"raw_materials": materials.unionByName(materials.limit(1))})) == {"dim_suppliers"}
    assert rebuilt(tables) == {"dim_suppliers"}
    assert len(rebuilt(tables, "2025-06-01")) == 8


def test_a_changed_mart_query_keeps_the_columns_of_the_build(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    queries.build_marts(spark, folder)
    root = queries.output_root(spark, "marts")
    before = {name: mart.columns for name, mart in jobs.read_marts(spark, root).items()}
    queries.dim_suppliers(spark, folder)
    assert {name: mart.columns for name, mart in jobs.read_marts(spark, root).items()} == before
    assert {"materials_supplied", "quoted_fill_rate", "state", "onboarded_at"} <= set(before["dim_suppliers"])
    assert {"efficiency_score", "quoted_yield_rate", "lead_time_days", "state"} <= set(before["dim_manufacturers"])


def test_mart_contract_check_reports_missing_mart_and_columns(spark, out):
    thin = spark.createDataFrame([("O1",)], "ORDER_ID string")
    store.publish(thin, out, "fct_orders")
    check = {r["mart"]: r.asDict() for r in jobs.mart_contract_check(spark, out).collect()}
    assert check["fct_orders"]["mart_exists"] and check["fct_orders"]["row_count"] == 1
    assert "order_id" not in check["fct_orders"]["missing_columns"]
    assert "net_revenue" in check["fct_orders"]["missing_columns"]
    assert not check["fct_orders"]["passed"]
    assert check["dim_customers"] == {
        "mart": "dim_customers", "mart_exists": False, "row_count": None,
        "missing_columns": sorted(c.lower() for c in mt.DIM_CUSTOMERS_COLUMNS), "passed": False,
    }


def test_run_data_tests_reports_twenty_tests(spark, data_root):
    report = jobs.run_data_tests(Models.from_folder(spark, os.path.join(data_root, "odd"), AS_OF))
    rows = {r["test_name"]: r for r in report.collect()}
    assert len(rows) == 20
    for name, row in rows.items():
        assert row["passed"] == (row["failures"] == 0)
        if name.startswith(("unique_", "not_null_")):
            assert row["passed"], name


def test_quarantine_partitions_movements(spark, data_root, out):
    folder = os.path.join(data_root, "odd")
    quarantined = jobs.quarantine_movements(Tables.from_folder(spark, folder), AS_OF, out)
    clean = store.read_table(spark, out, "movements_clean")
    total = spark.read.parquet(f"{folder}/inventory_movements.parquet").select("movement_id").distinct().count()
    assert quarantined.count() + clean.count() == total
    assert quarantined.where(F.col("reason").isNull()).count() == 0


def test_csv_records_keep_odd_fields_and_set_malformed_ones_aside(spark, out):
    header = "material_id,material_name,material_category,unit_of_measure,standard_cost,reorder_point,current_stock,lead_time_days,created_at,_loaded_at"
    lines = [  # made-up records; the last four are malformed on purpose
        'M1," steel, ""flat""\nrolled ",Metal,kg,1.5,1,2,3,2024-01-01 10:00:00.123456,2024-01-02 00:00:00',
        "M2,Öl ,,l,,,,,,2024-01-02 00:00:00",
        "M3,short,Metal,kg,1.5,1,2,3,2024-01-01 10:00:00",
        'M4,"long, too",Metal,kg,1.5,1,2,3,2024-01-01 10:00:00,2024-01-02 00:00:00,extra',
        "M5,bad,Metal,kg,cheap,1,2,3,2024-01-01 10:00:00,2024-01-02 00:00:00",
        "M6,bad,Metal,kg,1.5,1,2,3,2024-01-01 10:00:00,n/a",
    ]
    os.makedirs(f"{out}/in")
    for name, schema in RAW_SCHEMAS.items():
        text = "\n".join([header, *lines]) if name == "raw_materials" else ",".join(schema.fieldNames())
        with open(f"{out}/in/{name}.csv", "w") as f:
            f.write(text + "\n")
    for _ in range(2):  # a rerun replaces what was loaded
        found = {r.source: tuple(r)[1:] for r in jobs.load_csv_extracts(spark, f"{out}/in", out).collect()}
        assert found.pop("raw_materials") == (6, 2, 1, 1, 2)
        assert len(found) == 12 and set(found.values()) == {(0, 0, 0, 0, 0)}
    first, second = store.read_table(spark, out, "csv_raw_materials").orderBy("material_id").collect()
    assert (first.material_name, first.standard_cost, first.created_at.microsecond) == (' steel, "flat"\nrolled ', 1.5, 123456)
    assert (second.material_name, second.standard_cost) == ("Öl ", None)
    aside = {r.malformed_record[:2]: (r.source, r.reason) for r in store.read_table(spark, out, "csv_quarantine").collect()}
    assert aside == {"M3": ("raw_materials", "too_few_fields"), "M4": ("raw_materials", "too_many_fields"),
                     "M5": ("raw_materials", "bad_value"), "M6": ("raw_materials", "bad_value")}


def test_named_tables_are_replaced_and_others_stay(spark, data_root, out):
    tables = Tables.from_folder(spark, os.path.join(data_root, "odd"))
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS shelf LOCATION '{out}/shelf.db'")
    spark.range(3).write.saveAsTable("shelf.own")
    for _ in range(2):
        rows = jobs.publish_named_tables(tables, AS_OF, out, staging="shelf", marts="shop").collect()
        assert len({(r.schema_name, r.table_name) for r in rows}) == len(rows) == 21
    models = Models(tables, AS_OF)
    assert spark.table("shelf.own").count() == 3
    assert spark.table("shelf.stg_supplier_materials").exceptAll(models.contracts).count() == 0
    assert spark.table("shop.fct_orders").schema.simpleString() == models.fct_orders(with_extras=True).schema.simpleString()
    assert {r.table_name: r.row_count for r in rows}["stg_orders"] == models.orders.count()
    tables["suppliers"].write.saveAsTable("shelf.suppliers")
    assert read_source(spark, "shelf", "suppliers", "table").count() == tables["suppliers"].count()


def test_published_marts_are_made_of_the_written_staged_datasets(spark, small_dir, out, monkeypatch):
    made_of = {}

    def publish(df, root, name, *args, _publish=store.publish, **kwargs):
        made_of[name] = {source for source in SOURCES for f in df.inputFiles() if f.endswith(f"/{source}.parquet")}
        return _publish(df, root, name, *args, **kwargs)

    monkeypatch.setattr(store, "publish", publish)
    jobs.publish_named_tables(Tables.from_folder(spark, small_dir), AS_OF, out, staging="shelf_once", marts="shop_once")
    repeats = {"shop_orders": "stg_orders", "order_items": "stg_order_items", "inventory_movements": "stg_inventory_movements"}
    for source, staged in repeats.items():
        assert [name for name, sources in made_of.items() if source in sources] == [staged]
