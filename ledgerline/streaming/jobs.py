"""Structured Streaming jobs over the arriving movement and order rows.

* ``stream_movements_fact``: each micro-batch appends only movement ids not yet
  in the fact (``foreachBatch`` + month-pruned anti-join). A micro-batch that
  is replayed after a restart finds its rows already written and adds nothing,
  so the sink is exactly-once on top of Spark's at-least-once replay.
* ``stream_stock_balance``: a streaming ``dropDuplicates`` on movement_id
  (state kept in the checkpoint, no watermark because a repeat may arrive any
  time later) feeding a streaming aggregation per product; every trigger
  publishes the complete, bounded per-product result as a new table version.
* ``stream_daily_order_revenue``: keeps the current version of every order in
  a merged table and the per-day totals in a small table. Each micro-batch
  retracts the old version of every order it supersedes and adds the new
  one; the day table is versioned by batch id, so a replayed batch is detected
  and not counted twice.

All three read with the declared schema and stop after the available input when
``available_now`` is set (the way a scheduled incremental run is driven).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import MONEY, norm_label
from ledgerline.operators import intermediate as im
from ledgerline.operators import staging as st
from ledgerline.plans import incremental as inc
from ledgerline.sources import store
from ledgerline.sources.schemas import RAW_SCHEMAS


def read_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of source ``name`` as they land in ``folder``.

    The source is either a folder ``<name>.parquet/`` of part files or a single
    ``<name>.parquet`` file; the stream watches the folder that holds it and
    picks up new part files as they appear.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    path = f"{folder.rstrip('/')}/{name}.parquet"
    if store.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def _run(writer, available_now: bool, timeout_s: float | None = None):
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination(timeout_s)
    return query


# ------------------------------------------------------------------ movements fact

def stream_movements_fact(movements: DataFrame, products: DataFrame, fact_path: str, checkpoint: str,
                          available_now: bool = True):
    """Maintain the movements fact at ``fact_path`` from a movement stream."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        inc.append_new_movements(batch, products, fact_path)

    writer = movements.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


# ------------------------------------------------------------------ stock balance

def stock_balance(movements: DataFrame) -> DataFrame:
    """Per product balance and movement totals; works on a stream or a batch frame."""
    typed = movements.select(
        "movement_id", "product_id", norm_label("movement_type").alias("movement_type"),
        "quantity_change", "movement_date",
    )
    return im.movement_totals(typed.dropDuplicates(["movement_id"]))


def stream_stock_balance(movements: DataFrame, root: str, name: str, checkpoint: str,
                         available_now: bool = True):
    """Publish the complete per-product balance as a new version of ``root/name`` each trigger."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        store.publish(batch, root, name, version=f"{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    writer = (
        stock_balance(movements).writeStream.outputMode("complete")
        .foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    )
    return _run(writer, available_now)


# ------------------------------------------------------------ daily order revenue

DAILY_COLUMNS = ["order_date", "orders", "revenue_orders", "net_revenue"]


def _contribution(orders: DataFrame, sign: int) -> DataFrame:
    """Per-day contribution of current order rows (sign -1 retracts them)."""
    revenue = im.is_revenue_status("status")
    net = F.when(revenue, F.col("total_amount") - F.col("shipping_amount"))
    return orders.select(
        "order_date",
        F.lit(sign).cast("bigint").alias("orders"),
        F.when(revenue, F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("revenue_orders"),
        (F.coalesce(net, F.lit(0)) * F.lit(sign)).cast(MONEY).alias("net_revenue"),
    )


def _last_batch(spark: SparkSession, root: str, name: str) -> int:
    label = store.latest_version(spark, root, name)
    return int(label.split("-")[0]) if label else -1


def apply_order_batch(batch: DataFrame, batch_id: int, state_root: str) -> None:
    """Fold one batch of raw order rows into the current-orders and daily tables."""
    spark = batch.sparkSession
    current_path = f"{state_root}/current_orders"
    if batch_id > _last_batch(spark, state_root, "daily"):
        incoming = inc.newest_orders(st.type_orders(batch)).checkpoint()
        current = inc.current_orders(current_path)
        if current.exists(spark):
            old = current.read(spark, incoming).checkpoint()
            known = old.select("order_id", F.col("updated_at").alias("known_at"))
            changed = incoming.join(known, "order_id", "left").where("known_at IS NULL OR updated_at > known_at") \
                .drop("known_at").checkpoint()
            retracted = old.join(changed, "order_id", "left_semi")
            delta = _contribution(changed, 1).unionByName(_contribution(retracted, -1))
        else:
            delta = _contribution(incoming, 1)
        previous = (
            store.read_table(spark, state_root, "daily") if store.exists(spark, state_root, "daily")
            else spark.createDataFrame([], delta.schema)
        )
        daily = (
            previous.unionByName(delta).groupBy("order_date")
            .agg(F.sum("orders").alias("orders"), F.sum("revenue_orders").alias("revenue_orders"),
                 F.sum("net_revenue").cast(MONEY).alias("net_revenue"))
            .where(F.col("orders") > 0)
            .select(*DAILY_COLUMNS)
        )
        store.publish(daily, state_root, "daily", version=f"{batch_id:012d}-{uuid.uuid4().hex[:8]}")
    inc.upsert_current_orders(batch, current_path)


def stream_daily_order_revenue(orders: DataFrame, state_root: str, checkpoint: str, available_now: bool = True):
    writer = orders.writeStream.foreachBatch(
        lambda batch, batch_id: apply_order_batch(batch, batch_id, state_root)
    ).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def daily_order_revenue(current_orders: DataFrame) -> DataFrame:
    """Batch definition of the daily table over current orders (what the stream maintains)."""
    contrib = _contribution(current_orders, 1)
    return contrib.groupBy("order_date").agg(
        F.sum("orders").alias("orders"), F.sum("revenue_orders").alias("revenue_orders"),
        F.sum("net_revenue").cast(MONEY).alias("net_revenue"),
    )
