"""Rules that protect written tables and row counts."""

from __future__ import annotations

import os
import tempfile

import pytest

from ledgerline import queries
from ledgerline.plans import jobs
from ledgerline.sources.schemas import RAW_SCHEMAS
from ledgerline.sources.tables import read_source


def test_csv_with_reordered_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="ledgerline-csv-")
    names = RAW_SCHEMAS["products"].fieldNames()
    source = "products"
    with open(os.path.join(folder, f"{source}.csv"), "w") as f:
        f.write(",".join([names[1], names[0], *names[2:]]) + "\n" + "," * (len(names) - 1) + "\n")
    with pytest.raises(Exception, match="(?i)header|column name"):
        read_source(spark, folder, source, "csv").collect()


def test_mart_query_writes_its_table_and_replaces_it(spark, small_dir):
    first = queries.dim_products(spark, small_dir)
    again = queries.dim_products(spark, small_dir)
    assert first.inputFiles() and set(first.inputFiles()).isdisjoint(again.inputFiles())
    assert first.count() == again.count() == first.select("product_id").distinct().count()


def test_raw_tables_hold_accepted_rows_only(spark, data_root):
    out = tempfile.mkdtemp(prefix="ledgerline-raw-")
    jobs.load_raw_sources(spark, os.path.join(data_root, "odd"), out)
    loaded = jobs.read_raw(spark, out, "order_items")
    assert loaded.columns == RAW_SCHEMAS["order_items"].fieldNames()
    assert loaded.where("order_id IS NULL OR trim(order_id) = ''").count() == 0
    assert jobs.raw_quarantine(spark, out).columns == ["source", "reason", "row_json"]
