"""Batch jobs that write tables: raw load, staging, mart build, data tests, contract check.

Every written table goes through ``ledgerline.sources.store.publish``: a new
committed version per run, so a rerun replaces (never appends) and a reader
never sees a half-written table. Job summaries are computed by reading the
just-written tables back (Parquet row counts come from file footers).
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

from ledgerline.functions.columns import as_of_date
from ledgerline.operators import marts as mt
from ledgerline.operators import quality as dq
from ledgerline.operators import staging as st
from ledgerline.plans.models import MART_NAMES, Models
from ledgerline.sources import store
from ledgerline.sources.schemas import RAW_SCHEMAS, REQUIRED_REFERENCES, SOURCES, key_column
from ledgerline.sources.tables import MALFORMED, Tables, malformed_reason, read_csv_records, read_source


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def run_concurrently(tasks: dict, max_workers: int = 4) -> None:
    """Submit independent write jobs from a few driver threads at once.

    Spark schedules jobs from different threads side by side, so small tables
    stop queueing behind each other and large ones share the cluster. Only the
    job submission is threaded; data never passes through the driver. The
    first failure is re-raised after all submitted jobs finish.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = [pool.submit(task) for task in tasks.values()]
        errors = [f.exception() for f in futures]
    for error in errors:
        if error is not None:
            raise error


def _blank(c: str):
    return F.col(c).isNull() | (F.trim(F.col(c).cast("string")) == "")


# ---------------------------------------------------------------- raw load

def rejection_reason(source: str):
    """First failed requirement of a raw row (null when the row is loadable)."""
    checks = [key_column(source)] + REQUIRED_REFERENCES.get(source, [])
    reason = None
    for c in checks:
        cond, label = _blank(c), f"missing_{c}"
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return reason


QUARANTINE = "raw_quarantine"
CSV_QUARANTINE = "csv_quarantine"


def load_raw_sources(spark: SparkSession, folder: str, out_root: str, fmt: str = "parquet") -> DataFrame:
    """Read each source with its declared schema; write accepted rows and quarantine the others.

    A schema mismatch raises ``SchemaMismatch`` before anything is written. Accepted rows
    go unchanged, repeats included, to one table ``raw_<source>`` each; rejected rows of
    all sources go to ``raw_quarantine`` with their source, reason and content.
    """
    frames = {name: read_source(spark, folder, name, fmt) for name in SOURCES}
    rejected = _union([
        df.withColumn("reason", rejection_reason(name)).where("reason IS NOT NULL").select(
            F.lit(name).alias("source"), "reason", F.to_json(F.struct(*df.columns)).alias("row_json"))
        for name, df in frames.items()
    ])

    def load(name: str, df: DataFrame):
        return lambda: store.publish(df.where(rejection_reason(name).isNull()), out_root, f"raw_{name}")

    run_concurrently({name: load(name, df) for name, df in frames.items()}
                     | {QUARANTINE: lambda: store.publish(rejected, out_root, QUARANTINE)})
    return raw_load_summary(spark, out_root)


def read_raw(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    """Accepted rows of a loaded source."""
    return store.read_table(spark, out_root, f"raw_{name}")


def raw_quarantine(spark: SparkSession, out_root: str) -> DataFrame:
    """All rejected rows across sources: source, reason and the row as JSON."""
    return store.read_table(spark, out_root, QUARANTINE)


def raw_load_summary(spark: SparkSession, out_root: str) -> DataFrame:
    """Per source the rows read, loaded and rejected, and its distinct keys."""
    loaded = _union([
        read_raw(spark, out_root, name).agg(
            F.count("*").alias("rows_loaded"), F.countDistinct(key_column(name)).alias("distinct_keys"),
        ).select(F.lit(name).alias("source"), "rows_loaded", "distinct_keys")
        for name in SOURCES
    ])
    rejected = raw_quarantine(spark, out_root).groupBy("source").agg(F.count("*").alias("n"))
    rows_rejected = F.coalesce("n", F.lit(0)).cast("bigint")
    return loaded.join(rejected, "source", "left").select(
        "source", (F.col("rows_loaded") + rows_rejected).alias("rows_read"), "rows_loaded",
        rows_rejected.alias("rows_rejected"), "distinct_keys")


CSV_ERRORS = {"too_few_fields": "too_few_fields", "too_many_fields": "too_many_fields", "bad_value": "bad_values"}


def load_csv_extracts(spark: SparkSession, folder: str, out_root: str) -> DataFrame:
    """Load the CSV extracts ``<source>.csv`` of all thirteen sources with their declared types.

    Good records go to one table ``csv_<source>`` each. Malformed ones cost no good one:
    their text goes to ``csv_quarantine`` with source and reason. Returns the number of
    records of either kind per source.
    """
    records = {}

    def load(name: str, schema: StructType) -> None:
        # Parsed once, as all fields have to be read to find the malformed records.
        records[name] = read_csv_records(spark, f"{folder.rstrip('/')}/{name}.csv", schema).checkpoint()
        store.publish(records[name].where(F.col(MALFORMED).isNull()).drop(MALFORMED), out_root, f"csv_{name}")

    run_concurrently({name: (lambda name=name, schema=schema: load(name, schema)) for name, schema in RAW_SCHEMAS.items()})
    store.publish(_union([
        records[name].where(F.col(MALFORMED).isNotNull())
        .select(F.lit(name).alias("source"), malformed_reason(len(schema)).alias("reason"), MALFORMED)
        for name, schema in RAW_SCHEMAS.items()]), out_root, CSV_QUARANTINE)
    loaded = _union([store.read_table(spark, out_root, f"csv_{name}").agg(F.count("*").alias("n"))
                     .select(F.lit(name).alias("source"), F.lit("rows_loaded").alias("kind"), "n") for name in RAW_SCHEMAS])
    set_aside = store.read_table(spark, out_root, CSV_QUARANTINE).groupBy("source", F.col("reason").alias("kind")).agg(F.count("*").alias("n"))
    kinds = {"rows_loaded": "rows_loaded"} | CSV_ERRORS
    counts = [F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0)).cast("bigint").alias(c) for kind, c in kinds.items()]
    return loaded.unionByName(set_aside).groupBy("source").agg(F.sum("n").alias("records_read"), *counts)


def raw_tables(spark: SparkSession, out_root: str) -> Tables:
    """The loaded raw tables as a ``Tables`` mapping (newest committed versions)."""
    return Tables(spark, {name: read_raw(spark, out_root, name) for name in SOURCES})


# ---------------------------------------------------------------- staging

def stage_all_sources(tables: Tables, out_root: str) -> DataFrame:
    """Write the twelve staged datasets; return row and key counts per dataset."""
    spark = tables.spark

    def stage(dataset: str, source: str, fn):
        df = fn(tables[source])
        return lambda: store.publish(df, out_root, dataset)

    run_concurrently({d: stage(d, src, fn) for d, (src, fn) in st.STAGING.items()})
    return _union([
        store.read_table(spark, out_root, dataset).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.countDistinct(key_column(source)).alias("key_count"),
        ).select(F.lit(dataset).alias("dataset"), "row_count", "key_count")
        for dataset, (source, _) in st.STAGING.items()
    ])


# ---------------------------------------------------------------- marts

#: The raw tables each mart is made of.
MART_INPUTS = {
    "fct_orders": ["shop_orders", "order_items", "customers"],
    "dim_customers": ["shop_orders", "order_items", "customers"],
    "dim_products": ["products", "order_items", "shop_orders"],
    "dim_suppliers": ["suppliers", "purchase_orders", "purchase_order_items", "raw_materials", "supplier_materials"],
    "dim_manufacturers": ["manufacturers", "production_runs", "production_run_inputs"],
    "fct_true_margin": ["products", "order_items", "shop_orders", "production_runs", "production_run_inputs",
                        "purchase_orders", "purchase_order_items"],
    "fct_inventory_health": ["products", "inventory_movements", "production_runs"],
    "fct_inventory_movements": ["inventory_movements", "products"],
}

LINES = "stg_order_items"

#: Models that several marts share, and the marts made of each; enriched orders come first, as the others need them.
SHARED_MODELS = {
    "orders_enriched": ["fct_orders", "dim_customers", "dim_products", "fct_true_margin"],
    "customer_history": ["fct_orders", "dim_customers"],
    "product_revenue": ["dim_products", "fct_true_margin"],
}


def write_marts(tables: Tables, as_of: dt.date | str | None, out_root: str, notes: dict[str, str],
                staged: dict[str, DataFrame] | None = None) -> None:
    """Publish the marts named in ``notes`` whole, each with its note in the version's label.

    The models that several marts share are written once and read back, which cuts their
    lineage: a lost executor re-reads a committed file instead of recomputing the chain,
    and no shuffle is computed twice. So are the staged order lines, when both the orders and
    the products' revenue are made of them, unless ``staged`` has them already.
    """
    spark = tables.spark
    shared_root = f"{out_root}/_shared/{store.new_version()}"
    staged = dict(staged or {})
    if LINES not in staged and not notes.keys().isdisjoint(SHARED_MODELS["product_revenue"]):
        staged[LINES] = spark.read.parquet(store.publish(Models(tables, as_of).lines, shared_root, LINES))
    models = Models(tables, as_of, staged)

    def share(name: str) -> None:
        models.__dict__[name] = spark.read.parquet(store.publish(getattr(models, name), shared_root, name))

    first, *later = [name for name, marts in SHARED_MODELS.items() if not notes.keys().isdisjoint(marts)] or [None]
    if first:
        share(first)
        run_concurrently({name: (lambda name=name: share(name)) for name in later})
    marts = {name: models.mart(name, with_extras=True) for name in notes}
    run_concurrently({name: (lambda name=name: store.publish(marts[name], out_root, name, note=notes[name])) for name in notes})


def build_marts(tables: Tables, as_of: dt.date | str | None, out_root: str) -> DataFrame:
    """Rebuild the eight marts for ``as_of`` and publish each whole.

    A run stopped midway leaves earlier committed versions untouched; rerunning publishes
    a complete new set.
    """
    write_marts(tables, as_of, out_root, dict.fromkeys(MART_NAMES, ""))
    return mart_row_counts(tables.spark, out_root)


def table_fingerprint(df: DataFrame) -> DataFrame:
    """One row that changes when rows are added, removed or altered, whatever their order.

    Sums of row hashes add up over partitions and, unlike an exclusive or, count repeated rows.
    """
    total = [F.sum(F.col(f"row.{h}").cast("decimal(20,0)")) for h in ("h1", "h2")]
    return df.select(dq.row_fingerprint(df).alias("row")).agg(
        F.md5(F.concat_ws("/", F.count("*").cast("string"), *[t.cast("string") for t in total])).alias("fingerprint"))


def table_fingerprints(tables: Tables, names: list[str]) -> dict[str, str]:
    """The fingerprint of each table: one short text a table reaches the driver."""
    rows = _union([table_fingerprint(tables[n]).select(F.lit(n).alias("name"), "fingerprint") for n in names])
    return dict(map(tuple, rows.collect()))


def update_marts(tables: Tables, as_of: dt.date | str | None, out_root: str) -> DataFrame:
    """Rebuild only the marts whose inputs changed since they were last built for ``as_of``.

    What a mart was made of stands in the label of its version, as the as-of date and a
    digest of its inputs' fingerprints. The label is committed with the data, so a build that
    stops midway has finished the marts it committed, and the next run builds the others.
    Returns per mart whether this run wrote it, and its rows.
    """
    day = as_of_date(as_of).strftime("%Y%m%d")
    found = table_fingerprints(tables, sorted({t for inputs in MART_INPUTS.values() for t in inputs}))
    notes = {}
    for mart, inputs in MART_INPUTS.items():
        digest = hashlib.md5("/".join(found[t] for t in inputs).encode()).hexdigest()
        note = f"-{day}-{digest}"
        if not (store.latest_version(tables.spark, out_root, mart) or "").endswith(note):
            notes[mart] = note
    if notes:
        write_marts(tables, as_of, out_root, notes)
    return mart_row_counts(tables.spark, out_root).select("mart", F.col("mart").isin(list(notes)).alias("rebuilt"), "row_count")


def mart_row_counts(spark: SparkSession, out_root: str) -> DataFrame:
    return _union([
        store.read_table(spark, out_root, name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("mart"), "row_count")
        for name in MART_NAMES
    ])


def read_marts(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    return {name: store.read_table(spark, out_root, name) for name in MART_NAMES}


# ---------------------------------------------------------------- named tables

def publish_named_tables(tables: Tables, as_of: dt.date | str | None, out_root: str, staging: str = "staging",
                         marts: str = "marts") -> DataFrame:
    """Publish all staged datasets and marts as tables of Spark's catalog; return their rows, read by name.

    The data is written first, as new versions under ``out_root``; the marts are made of the
    written staged datasets, so that repeats are removed once. Only then do the names
    move to them, one after the other; a job that stops before leaves all tables as they
    were. Missing schemas are created, other tables in them stay.
    """
    spark = tables.spark
    models = Models(tables, as_of)
    staged = {name: models.staged(name) for name in st.STAGING} | {"stg_supplier_materials": models.contracts}
    run_concurrently({name: (lambda name=name: store.publish(staged[name], f"{out_root}/{staging}", name)) for name in staged})
    written = {name: store.read_table(spark, f"{out_root}/{staging}", name) for name in staged}
    write_marts(tables, as_of, f"{out_root}/{marts}", dict.fromkeys(MART_NAMES, ""), written)
    named = [(staging, name) for name in staged] + [(marts, name) for name in MART_NAMES]
    for schema in (staging, marts):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{out_root}/{schema}.db'")
    for schema, name in named:
        spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{name}`")
        spark.catalog.createTable(f"`{schema}`.`{name}`", store.latest_path(spark, f"{out_root}/{schema}", name), "parquet")
    return _union([
        spark.table(f"`{schema}`.`{name}`").agg(F.count("*").alias("row_count"))
        .select(F.lit(schema).alias("schema_name"), F.lit(name).alias("table_name"), "row_count") for schema, name in named])


# ---------------------------------------------------------------- data tests

def run_data_tests(models: Models) -> DataFrame:
    """Failing-row counts of the four singular tests and the mart key tests (20 rows)."""
    tables = models.tables
    enriched = models.orders_enriched
    results = [
        dq.count_test("orphan_order_items", dq.orphan_order_items(tables["order_items"], tables["shop_orders"])),
        dq.count_test("orders_without_items", dq.orders_without_items(models.orders, tables["order_items"])),
        dq.count_test("revenue_customers_without_orders",
                      dq.revenue_customers_without_orders(models.customer_history, enriched)),
        dq.count_test("revenue_reconciles", dq.revenue_reconciles(enriched, models.customer_history)),
    ]
    for name, (_, key) in mt.MART_COLUMNS.items():
        results.append(dq.key_test_counts(name, models.mart(name).select(key), key))
    return dq.report(results)


CONTRACT_SCHEMA = StructType([
    StructField("mart", StringType(), False),
    StructField("mart_exists", BooleanType(), False),
    StructField("row_count", LongType(), True),
    StructField("missing_columns", ArrayType(StringType()), False),
])


def mart_contract_check(spark: SparkSession, out_root: str) -> DataFrame:
    """Per mart: exists, row count, expected columns missing (case-insensitive), passed.

    Only table metadata reaches the driver (existence and column names); row
    counts are Spark aggregates over the committed files.
    """
    parts = []
    for name, (columns, _) in mt.MART_COLUMNS.items():
        expected = sorted(c.lower() for c in columns)
        path = store.latest_path(spark, out_root, name)
        if path is None:
            parts.append(spark.createDataFrame([(name, False, None, expected)], CONTRACT_SCHEMA))
            continue
        df = spark.read.parquet(path)
        present = {c.lower() for c in df.columns}
        missing = [c for c in expected if c not in present]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("mart"), F.lit(True).alias("mart_exists"), "row_count",
                F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
            )
        )
    checked = _union(parts)
    return checked.select(
        "*",
        (F.col("mart_exists") & (F.coalesce("row_count", F.lit(0)) > 0) & (F.size("missing_columns") == 0))
        .alias("passed"),
    )


# ---------------------------------------------------------------- quarantine

def quarantine_movements(tables: Tables, as_of: dt.date | str | None, out_root: str) -> DataFrame:
    """Write clean and quarantined movements; return the quarantined rows with reasons."""
    movements = st.stg_inventory_movements(tables["inventory_movements"])
    # Materialise the classification once (in the session's checkpoint folder)
    # so the two writes below do not each re-read and re-classify the movements.
    classified = dq.classify_movements(movements, tables["products"], as_of).checkpoint()
    store.publish(dq.clean_movements(classified), out_root, "movements_clean")
    store.publish(dq.quarantined_movements(classified), out_root, "movements_quarantine")
    return store.read_table(tables.spark, out_root, "movements_quarantine")
