"""Staged datasets, models and marts against their reference SQL at sf0.01."""

from __future__ import annotations

import os

import pytest

from ledgerline.operators import marts_sql as q
from ledgerline.operators import staging as st
from ledgerline.plans.models import Models
from tests.conftest import AS_OF
from tests.helpers import assert_same_rows, duck


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def models(spark, folder):
    return Models.from_folder(spark, folder, AS_OF)


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


def sql(text: str) -> str:
    return text.format(as_of=f"'{AS_OF}'")


CASES = [
    ("stg_orders", lambda m: m.orders, q.STAGED_ORDERS_SQL, ["order_id"]),
    ("stg_customers", lambda m: m.customers, q.STAGED_CUSTOMERS_SQL, ["customer_id"]),
    ("stg_order_items", lambda m: m.lines, q.STAGED_ORDER_ITEMS_SQL, ["order_item_id"]),
    ("stg_products", lambda m: m.products, q.STAGED_PRODUCTS_SQL, ["product_id"]),
    ("stg_purchase_order_items", lambda m: m.po_items, q.STAGED_PURCHASE_ORDER_ITEMS_SQL, ["po_item_id"]),
    ("stg_production_runs", lambda m: m.runs, q.STAGED_PRODUCTION_RUNS_SQL, ["production_run_id"]),
    ("orders_enriched", lambda m: m.orders_enriched, q.ORDERS_ENRICHED_SQL, ["order_id"]),
    ("customer_order_history",
     lambda m: m.customer_history.select(*q_cols("customer_order_history")),
     q.CUSTOMER_ORDER_HISTORY_SQL, ["customer_id"]),
    ("fct_orders", lambda m: m.fct_orders(), q.FCT_ORDERS_SQL, ["order_id"]),
    ("dim_customers", lambda m: m.dim_customers(), q.DIM_CUSTOMERS_SQL, ["customer_id"]),
    ("dim_products", lambda m: m.dim_products(), q.DIM_PRODUCTS_SQL, ["product_id"]),
    ("fct_inventory_health", lambda m: m.fct_inventory_health(), q.FCT_INVENTORY_HEALTH_SQL, ["product_id"]),
    ("fct_inventory_movements", lambda m: m.fct_inventory_movements(), q.FCT_INVENTORY_MOVEMENTS_SQL,
     ["movement_id"]),
    ("dim_suppliers", lambda m: m.dim_suppliers(), q.DIM_SUPPLIERS_SQL, ["supplier_id"]),
    ("dim_manufacturers", lambda m: m.dim_manufacturers(), q.DIM_MANUFACTURERS_SQL, ["manufacturer_id"]),
    ("fct_true_margin", lambda m: m.fct_true_margin(), q.FCT_TRUE_MARGIN_SQL, ["product_id"]),
    ("fct_true_margin_run_grain", lambda m: m.fct_true_margin(grain="run"), q.FCT_TRUE_MARGIN_RUN_GRAIN_SQL,
     ["product_id"]),
]


def q_cols(name):
    from ledgerline.operators.intermediate import CUSTOMER_HISTORY_COLUMNS
    return CUSTOMER_HISTORY_COLUMNS


@pytest.mark.parametrize("name,build,text,key", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(models, con, name, build, text, key):
    assert_same_rows(build(models), con, sql(text), key)


def test_staging_registry_covers_every_source():
    from ledgerline.sources.schemas import SOURCES
    assert sorted(src for src, _ in st.STAGING.values()) == sorted(SOURCES)
