"""Wiring from raw tables to staged data, models and marts for one as-of date.

``Models`` memoises each DataFrame it builds, so every consumer of, say, the
enriched orders shares one logical plan; within a single Spark job Catalyst
then reuses the shuffle (ReusedExchange) instead of recomputing it. Nothing is
cached in memory unless a job asks for it.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.functions.columns import as_of_date
from ledgerline.operators import intermediate as im
from ledgerline.operators import marts as mt
from ledgerline.operators import staging as st
from ledgerline.operators.purchasing import supplier_material_coverage
from ledgerline.sources.tables import Tables


class Models:
    """All staged datasets, models and marts derivable from ``tables`` at ``as_of``.

    ``staged`` holds datasets that are staged already, such as written ones read back, by name;
    the others are made of the raw tables.
    """

    def __init__(self, tables: Tables, as_of: dt.date | str | None = None, staged: dict[str, DataFrame] | None = None):
        self.tables = tables
        self.as_of = as_of_date(as_of)
        self._frames = dict(staged or {})

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of: dt.date | str | None = None) -> Models:
        return cls(Tables.from_folder(spark, folder), as_of)

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    # staging -------------------------------------------------------------
    def staged(self, name: str) -> DataFrame:
        source, fn = st.STAGING[name]
        return self._memo(name, lambda: fn(self.tables[source]))

    def _memo(self, key: str, build):
        if key not in self._frames:
            self._frames[key] = build()
        return self._frames[key]

    @property
    def orders(self) -> DataFrame:
        return self.staged("stg_orders")

    @property
    def lines(self) -> DataFrame:
        return self.staged("stg_order_items")

    @property
    def customers(self) -> DataFrame:
        return self.staged("stg_customers")

    @property
    def products(self) -> DataFrame:
        return self.staged("stg_products")

    @property
    def movements(self) -> DataFrame:
        return self.staged("stg_inventory_movements")

    @property
    def runs(self) -> DataFrame:
        return self.staged("stg_production_runs")

    @property
    def run_inputs(self) -> DataFrame:
        return self.staged("stg_production_run_inputs")

    @property
    def purchase_orders(self) -> DataFrame:
        return self.staged("stg_purchase_orders")

    @property
    def po_items(self) -> DataFrame:
        return self.staged("stg_purchase_order_items")

    @property
    def contracts(self) -> DataFrame:
        return self._memo("stg_supplier_materials", lambda: st.stg_supplier_materials(self.tables["supplier_materials"]))

    # intermediate --------------------------------------------------------
    @cached_property
    def orders_enriched(self) -> DataFrame:
        return im.orders_enriched(self.orders, self.lines)

    @cached_property
    def customer_history(self) -> DataFrame:
        return im.customer_order_history(self.customers, self.orders_enriched, self.as_of)

    @cached_property
    def product_revenue(self) -> DataFrame:
        return im.product_revenue(self.products, self.lines, self.orders_enriched, self.as_of)

    @cached_property
    def inventory_health(self) -> DataFrame:
        return im.inventory_health(self.products, self.movements, self.runs, self.as_of)

    @cached_property
    def supplier_performance(self) -> DataFrame:
        return im.supplier_performance(
            self.staged("stg_suppliers"), self.purchase_orders, self.po_items,
            self.staged("stg_raw_materials"), supplier_material_coverage(self.tables["suppliers"], self.contracts),
        )

    @cached_property
    def manufacturer_performance(self) -> DataFrame:
        return im.manufacturer_performance(self.staged("stg_manufacturers"), self.runs, self.run_inputs)

    def true_margin(self, grain: str = "input_line") -> DataFrame:
        return self._memo(
            f"true_margin:{grain}",
            lambda: im.product_true_margin(
                self.products, self.product_revenue, self.runs, self.run_inputs,
                self.purchase_orders, self.po_items, grain,
            ),
        )

    # wide dimensions -----------------------------------------------------
    @cached_property
    def customer_dimension(self) -> DataFrame:
        return mt.customer_dimension(self.customer_history, self.as_of)

    @cached_property
    def product_dimension(self) -> DataFrame:
        return mt.product_dimension(self.product_revenue)

    # marts ---------------------------------------------------------------
    def fct_orders(self, with_extras: bool = False) -> DataFrame:
        return mt.fct_orders(self.orders_enriched, self.customer_history, with_extras)

    def dim_customers(self, with_extras: bool = False) -> DataFrame:
        return mt.dim_customers(self.customer_history, self.as_of, with_extras)

    def dim_products(self, with_extras: bool = False) -> DataFrame:
        return mt.dim_products(self.product_revenue, with_extras)

    def dim_suppliers(self, with_extras: bool = False) -> DataFrame:
        return mt.dim_suppliers(self.supplier_performance, with_extras)

    def dim_manufacturers(self, with_extras: bool = False) -> DataFrame:
        return mt.dim_manufacturers(self.manufacturer_performance, with_extras)

    def fct_true_margin(self, with_extras: bool = False, grain: str = "input_line") -> DataFrame:
        return mt.fct_true_margin(self.true_margin(grain), with_extras)

    def fct_inventory_health(self, with_extras: bool = False) -> DataFrame:
        return mt.fct_inventory_health(self.inventory_health, with_extras)

    def fct_inventory_movements(self, with_extras: bool = False) -> DataFrame:
        return mt.fct_inventory_movements(self.movements, self.tables["products"], with_extras)

    def mart(self, name: str, with_extras: bool = False) -> DataFrame:
        return getattr(self, name)(with_extras=with_extras)


MART_NAMES = list(mt.MART_COLUMNS)
