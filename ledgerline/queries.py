"""Runnable queries: each takes a SparkSession and the folder of raw tables.

These are the entry points a scheduler or notebook calls. They fix the
parameters a report would use (the as-of date, the grouping dimension, the
page) and return a lazy DataFrame; jobs that write tables put them under the
session's shared ``spark.checkpoint.dir`` folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import behaviour, costing, purchasing
from ledgerline.operators.intermediate import revenue_order_lines
from ledgerline.operators.marts import MART_COLUMNS
from ledgerline.operators.staging import type_orders
from ledgerline.plans import jobs, metrics, reads, reports
from ledgerline.plans.models import Models
from ledgerline.sources import store
from ledgerline.sources.tables import Tables

# Reports are evaluated as of the first day after the business calendar the
# extracts cover (orders run to 2025-12-31).
AS_OF = dt.date(2026, 1, 1)
# Start of the period the "new customers" card counts from.
PERIOD_START = dt.date(2025, 1, 1)


def models(spark: SparkSession, folder: str, as_of: dt.date = AS_OF) -> Models:
    return Models(Tables.from_folder(spark, folder), as_of)


def output_root(spark: SparkSession, job: str) -> str:
    return f"{store.work_root(spark)}/ledgerline/{job}"


# Queries over the order fact that use no customer column read the enriched
# orders instead: the fact is exactly those rows plus customer attributes, and
# skipping the customer join saves a shuffle of every order.

# --------------------------------------------------------------- staging
def staged_orders(spark, folder):
    return models(spark, folder).orders

def staged_customers(spark, folder):
    return models(spark, folder).customers

def staged_order_items(spark, folder):
    return models(spark, folder).lines

def staged_products(spark, folder):
    return models(spark, folder).products

def staged_purchase_order_items(spark, folder):
    return models(spark, folder).po_items

def staged_production_runs(spark, folder):
    return models(spark, folder).runs

def staged_supplier_materials(spark, folder):
    return models(spark, folder).contracts


# --------------------------------------------------------------- models & marts
def orders_enriched(spark, folder):
    return models(spark, folder).orders_enriched


def customer_order_history(spark, folder):
    from ledgerline.operators.intermediate import CUSTOMER_HISTORY_COLUMNS
    return models(spark, folder).customer_history.select(*CUSTOMER_HISTORY_COLUMNS)


def _replaced(spark: SparkSession, mart: str, folder: str) -> DataFrame:
    """Write the whole mart as a new version, which replaces the last one, and read its main columns back."""
    written = store.publish(models(spark, folder).mart(mart, with_extras=True), output_root(spark, "marts"), mart)
    return spark.read.parquet(written).select(*MART_COLUMNS[mart][0])


def fct_orders(spark, folder):
    return _replaced(spark, "fct_orders", folder)

def dim_customers(spark, folder):
    return _replaced(spark, "dim_customers", folder)

def dim_products(spark, folder):
    return _replaced(spark, "dim_products", folder)

def dim_suppliers(spark, folder):
    return _replaced(spark, "dim_suppliers", folder)

def dim_manufacturers(spark, folder):
    return _replaced(spark, "dim_manufacturers", folder)

def fct_true_margin(spark, folder):
    return _replaced(spark, "fct_true_margin", folder)

def fct_true_margin_run_grain(spark, folder):
    return models(spark, folder).fct_true_margin(grain="run")

def fct_inventory_health(spark, folder):
    return _replaced(spark, "fct_inventory_health", folder)

def fct_inventory_movements(spark, folder):
    return _replaced(spark, "fct_inventory_movements", folder)


def product_list_margins(spark, folder):
    from ledgerline.operators.marts import product_list_margins as margins
    return margins(models(spark, folder).product_dimension)


def supplier_risk_flags(spark, folder):
    from ledgerline.operators.marts import supplier_risk_flags as flags
    return flags(models(spark, folder).supplier_performance)


def manufacturer_risk_flags(spark, folder):
    from ledgerline.operators.marts import manufacturer_risk_flags as flags
    return flags(models(spark, folder).manufacturer_performance)


def true_margin_flags(spark, folder):
    from ledgerline.operators.marts import true_margin_flags as flags
    return flags(models(spark, folder).true_margin())


def inventory_alert_flags(spark, folder):
    from ledgerline.operators.marts import inventory_alert_flags as flags
    return flags(models(spark, folder).inventory_health)


def manufacturer_efficiency_score(spark, folder):
    return models(spark, folder).manufacturer_performance.select("manufacturer_id", "efficiency_score")


def fifo_cost_of_sales(spark, folder):
    m = models(spark, folder)
    return costing.fifo_cost_of_sales(m.products, m.movements, m.runs, m.run_inputs)


def supplier_material_coverage(spark, folder):
    m = models(spark, folder)
    return purchasing.supplier_material_coverage(m.tables["suppliers"], m.contracts)


def cheapest_material_source(spark, folder):
    m = models(spark, folder)
    return purchasing.cheapest_material_source(m.tables["raw_materials"], m.contracts, m.tables["suppliers"], m.as_of)


def purchase_prices_against_quotes(spark, folder):
    m = models(spark, folder)
    return purchasing.purchase_prices_against_quotes(m.purchase_orders, m.po_items, m.contracts)


def customer_cohort_retention(spark, folder):
    return behaviour.customer_cohort_retention(models(spark, folder).orders)


def products_bought_together(spark, folder):
    m = models(spark, folder)
    return behaviour.products_bought_together(m.orders, m.tables["order_items"])

def run_data_tests(spark, folder):
    return jobs.run_data_tests(models(spark, folder))


def quarantine_bad_movements(spark, folder):
    return jobs.quarantine_movements(Tables.from_folder(spark, folder), AS_OF, output_root(spark, "quarantine"))


# --------------------------------------------------------------- batch jobs
def load_raw_sources(spark, folder):
    return jobs.load_raw_sources(spark, folder, output_root(spark, "raw"))


def stage_all_sources(spark, folder):
    return jobs.stage_all_sources(Tables.from_folder(spark, folder), output_root(spark, "staging"))


def build_marts(spark, folder):
    return jobs.build_marts(Tables.from_folder(spark, folder), AS_OF, output_root(spark, "marts"))


def incremental_marts_by_as_of(spark, folder):
    return jobs.update_marts(Tables.from_folder(spark, folder), AS_OF, output_root(spark, "updated_marts"))


def publish_warehouse_tables(spark, folder):
    return jobs.publish_named_tables(Tables.from_folder(spark, folder), AS_OF, output_root(spark, "warehouse"))


def mart_contract_check(spark, folder):
    root = output_root(spark, "marts")
    jobs.build_marts(Tables.from_folder(spark, folder), AS_OF, root)
    return jobs.mart_contract_check(spark, root)


# --------------------------------------------------------------- read API
def orders_list(spark, folder):
    return reads.orders_list(models(spark, folder).fct_orders())

def page_through_orders(spark, folder):
    return reads.number_pages(models(spark, folder).fct_orders()).select(
        "page_number", "position", "order_id", "order_date", "customer_id", "status", "net_revenue")

def order_summary(spark, folder):
    return reads.order_summary(models(spark, folder).orders_enriched)


def revenue_by_dimension(spark, folder):
    return reads.revenue_by_dimension(models(spark, folder).fct_orders(), "customer_segment")


def customers_list(spark, folder):
    return reads.customers_list(models(spark, folder).customer_dimension)

def customer_segment_summary(spark, folder):
    return reads.customer_segment_summary(models(spark, folder).customer_history)

def products_list(spark, folder):
    return reads.products_list(models(spark, folder).product_dimension)


def dashboard(spark, folder):
    m = models(spark, folder)
    return reads.dashboard_rows(reads.dashboard(m.fct_orders(), m.customer_history, m.product_dimension))


def lenient_orders_fact(spark, folder):
    t = Tables.from_folder(spark, folder)
    orders = reads.lenient_orders(t["shop_orders"], t["order_items"])
    return reads.lenient_orders_fact(t["customers"], orders, AS_OF)


def lenient_customer_dim(spark, folder):
    t = Tables.from_folder(spark, folder)
    orders = reads.lenient_orders(t["shop_orders"], t["order_items"])
    return reads.lenient_customer_dim(t["customers"], orders, AS_OF)


def lenient_product_dim(spark, folder):
    t = Tables.from_folder(spark, folder)
    orders = reads.lenient_orders(t["shop_orders"], t["order_items"])
    return reads.lenient_product_dim(t["products"], t["order_items"], orders)


# --------------------------------------------------------------- reports
def revenue_by_month(spark, folder):
    return reports.revenue_by_month(models(spark, folder).orders_enriched)


def revenue_by_month_segment_channel(spark, folder):
    return reports.revenue_by_month_segment_channel(models(spark, folder).fct_orders())


def latest_orders(spark, folder):
    return reports.latest_orders(models(spark, folder).fct_orders())


def kpi_cards(spark, folder):
    m = models(spark, folder)
    return reports.kpi_cards(m.orders_enriched, m.customer_history)


def revenue_by_fiscal_quarter(spark, folder):
    return reports.revenue_by_fiscal_quarter(models(spark, folder).orders_enriched)


def new_customers_since(spark, folder):
    return reports.new_customers_since(models(spark, folder).customer_dimension, PERIOD_START)


# --------------------------------------------------------------- metrics
def metric_query(spark, folder):
    m = models(spark, folder)
    frames = {"orders": m.fct_orders(), "customers": m.customer_dimension, "products": m.product_dimension}
    return metrics.metric_query(
        frames, ["total_revenue", "order_count", "avg_order_value"], ["order_year", "account_tenure"],
        where=F.col("status").isNotNull(),
    )


def metrics_across_marts(spark, folder):
    m = models(spark, folder)
    return metrics.metric_query(
        {"orders": m.fct_orders(), "customers": m.customer_dimension},
        ["order_count", "total_revenue", "customer_count", "avg_lifetime_value", "revenue_per_customer"],
        ["customer_segment", "acquisition_channel"])


def revenue_trends_by_group(spark, folder):
    return metrics.revenue_trends_by_group(models(spark, folder).fct_orders(), "customer_state")


def semantic_order_measures(spark, folder):
    return metrics.semantic_order_measures(models(spark, folder).fct_orders(), "customer_segment")


def semantic_customer_measures(spark, folder):
    return metrics.semantic_customer_measures(models(spark, folder).customer_dimension, "customer_segment")


def semantic_product_measures(spark, folder):
    return metrics.semantic_product_measures(models(spark, folder).product_dimension, "category")


def order_domain_kpis(spark, folder):
    return metrics.order_domain_kpis(models(spark, folder).orders_enriched)

def customer_domain_kpis(spark, folder):
    return metrics.customer_domain_kpis(models(spark, folder).customer_dimension)

def product_domain_kpis(spark, folder):
    return metrics.product_domain_kpis(models(spark, folder).product_dimension)


def supplier_domain_kpis(spark, folder):
    m = models(spark, folder)
    return metrics.supplier_domain_kpis(m.purchase_orders, m.po_items, m.staged("stg_raw_materials"))


def production_domain_kpis(spark, folder):
    m = models(spark, folder)
    return metrics.production_domain_kpis(m.runs, m.run_inputs, m.staged("stg_manufacturers"))


def inventory_domain_kpis(spark, folder):
    return metrics.inventory_domain_kpis(models(spark, folder).inventory_health)

def margin_domain_kpis(spark, folder):
    return metrics.margin_domain_kpis(models(spark, folder).fct_true_margin())

def order_measures_by_month(spark, folder):
    return metrics.order_measures_by_month(models(spark, folder).orders_enriched)

def revenue_month_over_month(spark, folder):
    return metrics.revenue_month_over_month(models(spark, folder).orders_enriched)

def revenue_year_over_year(spark, folder):
    return metrics.revenue_year_over_year(models(spark, folder).orders_enriched)

def revenue_ytd(spark, folder):
    return metrics.revenue_ytd(models(spark, folder).orders_enriched)


def revenue_running_total(spark, folder):
    return metrics.revenue_running_total(models(spark, folder).fct_orders(), by_segment=True)


def customer_measures(spark, folder):
    return metrics.customer_measures(models(spark, folder).customer_dimension, by_segment=True)


def product_measures(spark, folder):
    return metrics.product_measures(models(spark, folder).product_dimension)


def revenue_per_customer(spark, folder):
    m = models(spark, folder)
    return metrics.revenue_per_customer(m.fct_orders(), m.customer_dimension)


def approx_distinct_customers_by_month(spark, folder):
    return metrics.approx_distinct_customers_by_month(models(spark, folder).orders_enriched)


def approx_order_value_quantiles(spark, folder):
    return metrics.approx_order_value_quantiles(models(spark, folder).orders_enriched)


def flagship(spark, folder) -> DataFrame:
    """Revenue by customer segment over the order fact: the headline report."""
    return revenue_by_dimension(spark, folder)


# --------------------------------------------------------------- incremental & streaming
def upsert_current_orders(spark, folder):
    from ledgerline.plans import incremental as inc
    target = inc.fresh_target(output_root(spark, "incremental"), "current_orders")
    return inc.backfill_current_orders(Tables.from_folder(spark, folder)["shop_orders"], target)


def order_version_history(spark, folder):
    from ledgerline.plans import incremental as inc
    target = inc.fresh_target(output_root(spark, "incremental"), "order_versions")
    return inc.backfill_order_versions(Tables.from_folder(spark, folder)["shop_orders"], target)


def incremental_movements_fact(spark, folder):
    from ledgerline.plans import incremental as inc
    t = Tables.from_folder(spark, folder)
    target = inc.fresh_target(output_root(spark, "incremental"), "movements_fact")
    return inc.backfill_movements_fact(t["inventory_movements"], t["products"], target)


def incremental_orders_enriched(spark, folder):
    from ledgerline.plans import incremental as inc
    t = Tables.from_folder(spark, folder)
    target = inc.fresh_target(output_root(spark, "incremental"), "orders_enriched")
    return inc.backfill_orders_enriched(t["shop_orders"], t["order_items"], target)


def incremental_customer_history(spark, folder):
    from ledgerline.plans import incremental as inc
    m = models(spark, folder)
    target = inc.fresh_target(output_root(spark, "incremental"), "customer_history")
    return inc.backfill_customer_history(m.tables["shop_orders"], m.customers, m.as_of, target)


def _stream_root(spark, name):
    from ledgerline.plans import incremental as inc
    return inc.fresh_target(output_root(spark, "streaming"), name)


def stream_inventory_movements(spark, folder):
    from ledgerline.plans import incremental as inc
    from ledgerline.streaming import jobs as sj
    root = _stream_root(spark, "movements_fact")
    products = Tables.from_folder(spark, folder)["products"]
    sj.stream_movements_fact(sj.read_stream(spark, folder, "inventory_movements"), products,
                             f"{root}/table", f"{root}/_checkpoint")
    return inc.read_movements_fact(spark, f"{root}/table")


def stream_stock_balance(spark, folder):
    from ledgerline.streaming import jobs as sj
    root = _stream_root(spark, "stock_balance")
    sj.stream_stock_balance(sj.read_stream(spark, folder, "inventory_movements"), root, "balance",
                            f"{root}/_checkpoint")
    return store.read_table(spark, root, "balance")


def stream_daily_order_revenue(spark, folder):
    from ledgerline.streaming import jobs as sj
    root = _stream_root(spark, "daily_order_revenue")
    sj.stream_daily_order_revenue(sj.read_stream(spark, folder, "shop_orders"), f"{root}/state",
                                  f"{root}/_checkpoint")
    return store.read_table(spark, f"{root}/state", "daily").select(*sj.DAILY_COLUMNS)
