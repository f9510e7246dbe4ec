"""Intermediate results in the session's shared folder."""

from __future__ import annotations

import os
import uuid

import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.store import work_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path that no other run uses, under the folder all executors share."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage like a checkpoint, survives lost executors, and keeps columns
    prunable. The files stay until the shared folder's retention removes them.
    """
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def has_repeated_ids(rows: DataFrame, id_col: str) -> bool:
    """Whether two rows share an id; only ids are shuffled for it, and only the answer is returned."""
    ids = rows.select(F.col(id_col).alias("id")).where("id IS NOT NULL")
    return not ids.groupBy("id").count().where("count > 1").isEmpty()


def read_file(path: str) -> bytes:
    """A whole file, such as a tokenizer, from a local path or any store that Arrow reads."""
    filesystem, place = pyarrow.fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    with filesystem.open_input_stream(place) as f:
        return f.read()
