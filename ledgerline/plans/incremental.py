"""Incremental maintenance: merge arriving rows instead of rebuilding whole tables.

A ``KeyedTable`` (current orders, order versions, enriched orders, customer histories) is a
folder with two published tables, both partitioned by a hash of the key. Every batch writes
its own rows as a version of ``deltas`` and reads nothing of the table. Once ``MAX_DELTAS``
of them wait, they are merged with the newest version of ``base`` into the next one. Readers
merge ``base`` with the deltas after it; one that asks for some keys only reads the
partitions those fall into.

Merging keeps the newest row of a key, so batches may come in any order and more than
once. A version counts only once its write is committed: after a stop the batch is
either in the table or not, and applying it again gives the same table. One job at a
time may write a table.

The movements fact only grows. It is partitioned by month; a batch appends the ids that
the months it touches do not have yet (a repeated movement is an identical row, so it
falls in the same month).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ledgerline.functions.columns import MONEY, flag
from ledgerline.operators import intermediate as im
from ledgerline.operators import marts as mt
from ledgerline.operators import staging as st
from ledgerline.sources import store

MAX_DELTAS = 16
Merge = Callable[[DataFrame], DataFrame]
BUCKET = "bucket"
#: Column that merge functions may order by: the version a row was written in, later ones sorting last.
WRITTEN = "written_in"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one merged row, or group of rows, per ``key``.

    ``merge`` reduces rows of several versions to those that count. ``buckets`` is the
    number of partitions of a new table; an existing one keeps its own. Choose it so that
    a partition is read in seconds: a batch reads all of each that it touches.
    """

    path: str
    key: str
    merge: Merge
    buckets: int = 16

    def _waiting(self, spark: SparkSession) -> tuple[str | None, list[str]]:
        """Newest version of ``base``, and the versions of ``deltas`` that it does not hold."""
        base = store.latest_version(spark, self.path, "base")
        held = base.split("_")[0] if base else ""
        return base, [v for v in store.versions(spark, self.path, "deltas") if v > held]

    def exists(self, spark: SparkSession) -> bool:
        return store.exists(spark, self.path, "layout")

    def _bucket(self, buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.key), F.lit(buckets)).cast("int")

    def read(self, spark: SparkSession, keys: DataFrame | None = None) -> DataFrame:
        """All rows applied so far, merged; with ``keys``, those of its keys, from their partitions alone."""
        if not self.exists(spark):
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        schema = store.read_table(spark, self.path, "layout").schema
        base, deltas = self._waiting(spark)
        rows = spark.createDataFrame([], schema).withColumn(WRITTEN, F.lit(""))
        for name, labels in (("base", [base] if base else []), ("deltas", deltas)):
            folders = [store.version_path(self.path, name, v) for v in labels]
            folders = [f for f in folders if store.has_data_entries(spark, f)]
            if folders:
                # Versions are partitions themselves, so their label comes as a column.
                reader = spark.read.schema(StructType([*schema.fields, StructField("v", StringType())]))
                part = reader.option("basePath", store.table_path(self.path, name)).parquet(*folders)
                rows = rows.unionByName(part.withColumnRenamed("v", WRITTEN))
        if keys is not None:
            keys = keys.select(self.key).distinct()
            bucket = self._bucket(schema[BUCKET].metadata["buckets"])
            touched = [r[0] for r in keys.select(bucket).distinct().collect()]  # at most one row per partition
            rows = rows.where(F.col(BUCKET).isin(touched)).join(keys, self.key, "left_semi")
        return self.merge(rows.drop(BUCKET)).drop(WRITTEN)

    def _publish(self, rows: DataFrame, name: str, buckets: int, version: str | None = None) -> None:
        rows = rows.withColumn(BUCKET, self._bucket(buckets))
        # A partition's rows meet in few files; Spark splits large partitions and merges small ones.
        store.publish(rows.hint("rebalance", BUCKET), self.path, name, partition_by=[BUCKET], version=version)

    def _layout(self, rows: DataFrame) -> int:
        """The number of partitions; a new table is laid out for ``rows`` first."""
        spark = rows.sparkSession
        if not self.exists(spark):
            bucket = F.lit(0).alias(BUCKET, metadata={"buckets": self.buckets})
            store.publish(spark.createDataFrame([], rows.schema).select("*", bucket), self.path, "layout")
        return store.read_table(spark, self.path, "layout").schema[BUCKET].metadata["buckets"]

    def apply(self, batch: DataFrame) -> None:
        """Add the rows of ``batch``, which has the table's columns."""
        rows = self.merge(batch.withColumn(WRITTEN, F.lit(""))).drop(WRITTEN)
        self._publish(rows, "deltas", self._layout(rows))
        if len(self._waiting(batch.sparkSession)[1]) >= MAX_DELTAS:
            self.compact(batch.sparkSession)

    def compact(self, spark: SparkSession) -> None:
        """Merge the waiting deltas into a new version of ``base``."""
        _, deltas = self._waiting(spark)
        if deltas:
            # The name says which deltas are in it, and is new for each attempt.
            rows = self.read(spark)
            self._publish(rows, "base", self._layout(rows), version=f"{deltas[-1]}_{store.new_version()}")


def last_written(key: str) -> Merge:
    """For rows that are computed whole each time: the ones written last count."""
    def merge(rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (key, WRITTEN)]
        last = F.max_by(F.struct(*others), WRITTEN).alias("row")
        return rows.groupBy(key).agg(last, F.max(WRITTEN).alias(WRITTEN)).select(key, "row.*", WRITTEN)

    return merge


def load_periods(df: DataFrame, column: str = "_loaded_at", unit: str = "year") -> list[dt.date]:
    """Distinct load periods present in ``df`` (a handful of dates), in load order."""
    period = F.date_trunc(unit, F.col(column)).cast("date").alias("period")
    return sorted(r[0] for r in df.select(period).distinct().collect())


def _period_end(start: dt.date, unit: str) -> Column:
    return F.expr(f"CAST(DATE'{start.isoformat()}' + INTERVAL 1 {unit} AS TIMESTAMP)")


def in_period(column: str, start: dt.date, unit: str = "year") -> Column:
    """Whether a timestamp lies in the period; a plain range, which the Parquet scan can skip by."""
    return (F.col(column) >= F.lit(start).cast("timestamp")) & (F.col(column) < _period_end(start, unit))


# ------------------------------------------------------------- current orders

CURRENT_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "total_amount", "shipping_amount",
    "discount_amount", "updated_at",
]


def newest_orders(typed: DataFrame) -> DataFrame:
    return st.latest_order_versions(typed.select(*CURRENT_ORDER_COLUMNS)).select(*CURRENT_ORDER_COLUMNS)


def current_orders(path: str) -> KeyedTable:
    return KeyedTable(path, "order_id", newest_orders)


def upsert_current_orders(batch: DataFrame, path: str) -> None:
    """Merge raw ``shop_orders`` rows into the current-orders table at ``path``."""
    current_orders(path).apply(st.type_orders(batch))


def read_current_orders(spark: SparkSession, path: str) -> DataFrame:
    return current_orders(path).read(spark)


def backfill_current_orders(shop_orders: DataFrame, path: str, unit: str = "year") -> DataFrame:
    """Apply the whole order history batch by batch in load order; return the current table."""
    for start in load_periods(shop_orders, unit=unit):
        upsert_current_orders(shop_orders.where(in_period("_loaded_at", start, unit)), path)
    return read_current_orders(shop_orders.sparkSession, path)


# ------------------------------------------------------------- order versions

ORDER_HISTORY_COLUMNS = [
    "order_id", "version_number", "valid_from", "valid_to", "is_current", "customer_id", "order_date",
    "status", "total_amount", "shipping_amount", "discount_amount",
]


def with_validity(versions: DataFrame) -> DataFrame:
    """Each version of an order once, numbered and valid until the next one begins."""
    by_time = Window.partitionBy("order_id").orderBy("valid_from")
    return (
        versions.drop("version_number", "valid_to", "is_current").dropDuplicates(["order_id", "valid_from"])
        .withColumn("version_number", F.row_number().over(by_time))
        .withColumn("valid_to", F.lead("valid_from").over(by_time))
        .withColumn("is_current", F.col("valid_to").isNull())
        .select(*ORDER_HISTORY_COLUMNS)
    )


def order_versions(path: str) -> KeyedTable:
    return KeyedTable(path, "order_id", with_validity)


def add_order_versions(batch: DataFrame, path: str) -> None:
    """Fit raw ``shop_orders`` rows into the version history at ``path``, however late they come."""
    order_versions(path).apply(st.type_orders(batch).drop("_loaded_at").withColumnRenamed("updated_at", "valid_from"))


def backfill_order_versions(shop_orders: DataFrame, path: str, unit: str = "year") -> DataFrame:
    """Apply the whole order history batch by batch; write and return the version history."""
    spark = shop_orders.sparkSession
    for start in load_periods(shop_orders, unit=unit):
        add_order_versions(shop_orders.where(in_period("_loaded_at", start, unit)), path)
    order_versions(path).compact(spark)
    return order_versions(path).read(spark)


# ------------------------------------------------------------- movements fact

def movement_facts(batch: DataFrame, products: DataFrame) -> DataFrame:
    return mt.fct_inventory_movements(st.stg_inventory_movements(batch), products)


def append_new_movements(batch: DataFrame, products: DataFrame, path: str) -> None:
    """Append the batch's movements whose movement_id is not yet in the fact at ``path``.

    Repeats inside the batch collapse first. Repeats of earlier batches are removed by
    an anti-join that reads the batch's months only. Re-running a batch after a stop
    appends nothing twice.
    """
    spark = batch.sparkSession
    facts = movement_facts(batch, products)
    if store.has_data_entries(spark, path):
        months = [r[0] for r in batch.select(F.trunc("movement_date", "month")).distinct().collect()]
        existing = spark.read.parquet(path).where(F.col("movement_month").isin(months)).select("movement_id")
        facts = facts.join(existing, "movement_id", "left_anti")
    # A month's rows meet in few files; Spark splits large months and merges small ones.
    facts.checkpoint().hint("rebalance", "movement_month").write.mode("append").partitionBy("movement_month").parquet(path)


def read_movements_fact(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*mt.FCT_INVENTORY_MOVEMENTS_COLUMNS)


def backfill_movements_fact(movements: DataFrame, products: DataFrame, path: str, unit: str = "year") -> DataFrame:
    for start in load_periods(movements, unit=unit):
        append_new_movements(movements.where(in_period("_loaded_at", start, unit)), products, path)
    return read_movements_fact(movements.sparkSession, path)


# ------------------------------------------------------------ enriched orders

INCREMENTAL_ENRICHED_COLUMNS = [
    "order_id", "customer_id", "order_date", "status", "total_amount", "shipping_amount", "item_count",
    "total_units", "items_subtotal", "net_revenue", "is_revenue_order", "order_size_segment", "order_month",
]


def raw_lines(rows: DataFrame) -> DataFrame:
    """Each order line once; repeated lines are identical rows."""
    return rows.drop(WRITTEN).dropDuplicates(["order_id", "order_item_id"])


def raw_orders(rows: DataFrame) -> DataFrame:
    return st.latest_order_versions(rows.drop(WRITTEN))


def enriched_orders(path: str) -> KeyedTable:
    return KeyedTable(f"{path}/enriched", "order_id", last_written("order_id"))


def refresh_orders_enriched(batch_orders: DataFrame, batch_items: DataFrame, path: str) -> None:
    """Recompute the enriched rows of every order the batch touches, from all rows applied so far.

    Orders and lines are kept at ``path`` by order, so only the partitions that the batch's
    orders fall into are read. Orders touched only through a line are recomputed too; rows
    of untouched orders stay as they are.
    """
    spark = batch_orders.sparkSession
    orders, lines = KeyedTable(f"{path}/orders", "order_id", raw_orders), KeyedTable(f"{path}/lines", "order_id", raw_lines)
    orders.apply(batch_orders.where("order_id IS NOT NULL"))
    lines.apply(batch_items.where("order_id IS NOT NULL"))
    touched = batch_orders.select("order_id").unionByName(batch_items.select("order_id")).where("order_id IS NOT NULL") \
        .distinct().checkpoint()
    fresh = im.orders_enriched(st.stg_orders(orders.read(spark, touched)), st.stg_order_items(lines.read(spark, touched)))
    enriched_orders(path).apply(fresh.select(*INCREMENTAL_ENRICHED_COLUMNS))


def read_orders_enriched(spark: SparkSession, path: str) -> DataFrame:
    return enriched_orders(path).read(spark).select(*INCREMENTAL_ENRICHED_COLUMNS)


def backfill_orders_enriched(shop_orders: DataFrame, order_items: DataFrame, path: str,
                             unit: str = "year") -> DataFrame:
    for start in sorted(set(load_periods(shop_orders, unit=unit)) | set(load_periods(order_items, unit=unit))):
        refresh_orders_enriched(
            shop_orders.where(in_period("_loaded_at", start, unit)), order_items.where(in_period("_loaded_at", start, unit)), path)
    return read_orders_enriched(shop_orders.sparkSession, path)


# ------------------------------------------------------------ customer history

def newest_of_customer(rows: DataFrame) -> DataFrame:
    """The newest row of each order that a customer has or had."""
    others = [c for c in rows.columns if c not in ("customer_id", "order_id", "updated_at", WRITTEN)]
    newest = F.max(F.struct("updated_at", *others)).alias("row")
    return rows.groupBy("customer_id", "order_id").agg(newest).select("customer_id", "order_id", "row.*")


def customer_history(path: str) -> KeyedTable:
    return KeyedTable(f"{path}/history", "customer_id", last_written("customer_id"))


def refresh_customer_history(batch: DataFrame, customers: DataFrame, as_of: dt.date | str | None, path: str) -> None:
    """Apply raw ``shop_orders`` rows to the order history of every customer they touch.

    Orders are kept twice at ``path``: by order, to know which version a new one replaces,
    and by customer, to recompute a history from that customer's orders alone. A version
    that names another customer than the one before marks the order as moved with the old
    one. Older versions than the current one change nothing. ``customers`` are staged; the
    first batch also writes the rows of those without orders. After a stop, apply the same
    batch again before the next.
    """
    spark = batch.sparkSession
    current = current_orders(f"{path}/current")
    placed = KeyedTable(f"{path}/by_customer", "customer_id", newest_of_customer)
    history = customer_history(path)
    incoming = newest_orders(st.type_orders(batch)).checkpoint()
    if current.exists(spark):
        replaced = current.read(spark, incoming).select("order_id", F.col("updated_at").alias("old_at"), F.col("customer_id").alias("old_id"))
    else:
        replaced = incoming.limit(0).select("order_id", F.col("updated_at").alias("old_at"), F.col("customer_id").alias("old_id"))
    changed = incoming.join(replaced, "order_id", "left").where("old_at IS NULL OR updated_at > old_at").withColumn("moved", F.lit(False)).checkpoint()
    moved = changed.where("old_id IS NOT NULL AND NOT old_id <=> customer_id").withColumns({"customer_id": F.col("old_id"), "moved": F.lit(True)})
    orders = changed.unionByName(moved).drop("old_at", "old_id").where("customer_id IS NOT NULL").checkpoint()
    placed.apply(orders)
    touched = orders.select("customer_id").distinct() if history.exists(spark) else customers.select("customer_id")
    kept = placed.read(spark, touched).where("NOT moved").select(
        "*", flag(im.is_revenue_status("status")).alias("is_revenue_order"),
        (F.col("total_amount") - F.col("shipping_amount")).cast(MONEY).alias("net_revenue"),
        F.lit(None).cast("bigint").alias("distinct_product_count"))
    fresh = im.customer_order_history(customers.join(touched, "customer_id", "left_semi"), kept, as_of)
    history.apply(fresh.select(*im.CUSTOMER_HISTORY_COLUMNS))
    current.apply(incoming)  # last, so that a batch stopped before is seen as new when applied again


def read_customer_history(spark: SparkSession, path: str) -> DataFrame:
    return customer_history(path).read(spark).select(*im.CUSTOMER_HISTORY_COLUMNS)


def backfill_customer_history(shop_orders: DataFrame, customers: DataFrame, as_of: dt.date | str | None, path: str,
                              unit: str = "year") -> DataFrame:
    for start in load_periods(shop_orders, unit=unit):
        refresh_customer_history(shop_orders.where(in_period("_loaded_at", start, unit)), customers, as_of, path)
    return read_customer_history(shop_orders.sparkSession, path)


def fresh_target(root: str, name: str) -> str:
    """A new, empty target location under ``root`` for one run."""
    return f"{root.rstrip('/')}/{name}/run={store.new_version()}"
