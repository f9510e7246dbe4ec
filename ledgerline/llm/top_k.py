"""Exact nearest vectors by integer inner product.

Vectors are quantised to integers, so scores are exact. Queries and candidates are dealt
into blocks of bounded size; each pair of a query block and a candidate block is one
tile, a matrix product that keeps the best ``k`` of each query. The lists of a query are
merged in a tree: first those of a group of tiles, then those of all groups.

Vectors that are null or hold a null or non-finite component take no part. Equal scores
go to the smaller id. Rows that repeat an id are candidates of their own, except for a
query with that id. Repeated query rows count once; different queries of one id share a list.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 32768  # vectors on either side of a tile; every vector is sent once per block of the other side
SMALLEST_BLOCK = 1024
MERGED_TILES = 32


def quantise(vector: Column, scale: int = 64) -> Column:
    """Whole numbers floor(scale * x); null where a vector can take no part."""
    usable = vector.isNotNull() & ~F.exists(
        vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x.cast("double")) == float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _tile(k: int):
    def best(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        none = np.array([], np.int64)
        asked, lengths, found, reached = [none], [none], [none], [none]
        for width, qs in queries.groupby(queries["vector"].str.len()):
            cs = candidates[candidates["vector"].str.len() == width].sort_values("id")
            if cs.empty:
                continue
            ids = cs["id"].to_numpy()
            q, c = np.stack(qs["vector"].to_numpy()), np.stack(cs["vector"].to_numpy())
            # Doubles hold these sums exactly up to 2**53 and multiply much faster.
            bound = float(np.abs(q.astype(float)).max(initial=0)) * float(np.abs(c.astype(float)).max(initial=0)) * width
            kind = np.float64 if bound < 2.0 ** 53 else np.int64
            c = np.ascontiguousarray(c.astype(kind).T)
            for at in range(0, len(q), 256):
                scores = q[at:at + 256].astype(kind) @ c
                for query, row in zip(qs["id"].to_numpy()[at:at + 256], scores):
                    others = ids != query
                    row, own = row[others], ids[others]
                    if len(row) > k:
                        # All that reach the k-th score; the ids are ascending, so ties fall right.
                        kept = np.flatnonzero(row >= np.partition(row, -k)[-k])
                        row, own = row[kept], own[kept]
                    order = np.argsort(-row, kind="stable")[:k]
                    found.append(own[order])
                    reached.append(row[order].astype(np.int64))
                    lengths.append([len(order)])
                asked.append(qs["id"].to_numpy()[at:at + 256])
        return pd.DataFrame({"query_id": np.repeat(np.concatenate(asked), np.concatenate(lengths).astype(int)),
                             "vec_id": np.concatenate(found), "score": np.concatenate(reached)})

    return best


def top_k(queries: DataFrame, candidates: DataFrame, k: int = 20, scale: int = 64,
          id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` candidates of highest score for each query, all if there are fewer.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``. A query is not a
    candidate of its own. Only vectors of the query's length are compared.
    """
    def prepared(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), quantise(F.col(vector_col), scale).alias("vector"))
        return rows.where("id IS NOT NULL AND vector IS NOT NULL")

    qs, cs = prepared(queries).distinct(), prepared(candidates)
    n_q, n = -(-qs.count() // BLOCK) or 1, cs.count()
    # Few vectors are dealt into smaller blocks, so that all cores have a tile.
    n_c = max(-(-n // BLOCK), min(-(-n // SMALLEST_BLOCK), cs.sparkSession.sparkContext.defaultParallelism), 1)

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        block = F.pmod(F.xxhash64("id", "vector"), F.lit(n_own))
        return df.withColumn(own, block).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<bigint>")))

    tiles = dealt(qs, "q", n_q, "c", n_c).groupBy("q", "c").cogroup(dealt(cs, "c", n_c, "q", n_q).groupBy("q", "c"))
    lists = tiles.applyInPandas(_tile(k), "query_id long, vec_id long, score long")

    def merged(df: DataFrame, *groups: str) -> DataFrame:
        order = Window.partitionBy("query_id", *groups).orderBy(F.desc("score"), "vec_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    if n_c > MERGED_TILES:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(-(-n_c // MERGED_TILES)))
        lists = merged(lists.withColumn("part", part), "part").drop("part", "rank")
    return merged(lists).select("query_id", "rank", "vec_id", "score")
