"""Exact duplicates: documents whose texts are identical byte for byte.

Texts are grouped by their 128-bit content hash and, inside a hash, by their
bytes, so two texts that share a hash stay apart. The grouping combines copies
before the shuffle: a group that holds a third of all rows sends one row per task.

A null text counts as an empty one. Rows without an id are kept only when no row
of their group has one. Works on DataFrame functions alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _content_hash(text: Column) -> Column:
    return F.unhex(F.md5(text))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: the id, ``keep_id``, ``group_size`` (rows with this text), ``kept`` and
    ``text_sha256``. ``keep`` names the id that stays, ``smallest`` or ``largest``.
    Rows that repeat an id together with its text are all marked alike.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    digests = (_content_hash(F.col("text")).alias("hash"), F.sha2("text", 256).alias("text_sha256"))
    # Only texts that occur more than once are joined back, by both digests.
    shared = (
        rows.groupBy(_content_hash(F.col("text")).alias("hash"), "text")
        .agg(chosen("id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
        .checkpoint()
    )
    return (
        rows.select("id", *digests)
        .join(shared, ["hash", "text_sha256"], "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
            (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
            "text_sha256",
        )
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    keep: str = "smallest") -> DataFrame:
    """The documents with one row left of each group of equal texts, all columns kept.

    Of rows that repeat an id together with its text, one stays.
    """
    chosen = {"smallest": F.min_by, "largest": F.max_by}[keep]
    # A null id comes last either way.
    order = F.struct(F.col(id_col).isNull() if keep == "smallest" else F.col(id_col).isNotNull(), F.col(id_col))
    return (
        docs.groupBy(_content_hash(F.coalesce(F.col(text_col), F.lit(""))).alias("hash"),
                     F.coalesce(F.col(text_col), F.lit("")).alias("content"))
        .agg(chosen(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col],
                             F.col(text_col).isNull().alias("__null_text")), order).alias("row"))
        .select(*[
            F.when(~F.col("row.__null_text"), F.col("content")).alias(c) if c == text_col
            else F.col(f"row.`{c}`").alias(c)
            for c in docs.columns
        ])
    )
