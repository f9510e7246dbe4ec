"""Near duplicates: groups of documents linked by the Jaccard similarity of their word shingles.

Two documents link when they share at least ``PERCENT`` of the shingles that either has.
The join is exact and runs in these steps:

1. Count in how many documents each shingle occurs, and keep the order of magnitude in a
   table of fixed size (``LEVELS`` entries; shingles that share an entry get the largest).
2. Sort each document's shingles from rare to common. Of documents that link, the first
   few hold at least one common shingle; a prefix longer by ``k`` holds ``k + 1``. Each
   document takes the prefix length of least estimated cost and so sets how many common
   prefix shingles a pair must have before it is verified. Shingles that occur once can
   match nothing and are left out.
3. Documents with equal sets are one node from here on.
4. In every group of nodes that share a prefix shingle, compare all with the node whose
   shingles are the most common ones. In a group of near copies that is the text they
   derive from, or one close to it, so as many comparisons as nodes settle the group.
5. Only pairs that are still in different components are counted and verified. The two
   sizes say how many shingles a pair must share, and so how far up in both prefixes the
   common ones must lie.

A null text, or one without words, has no shingles and links with nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.llm.storage import has_repeated_ids, written
from ledgerline.llm.words import chunks, mixed, shingle_sets

PERCENT = 80
WORDS = 5
LEVELS = 1 << 24
RANGE_BYTES = 16 << 20
TEXT_BYTES = 2 << 20
COUNTED_SHINGLES = 3 << 19
LONGEST_REQUIREMENT = 4


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return ((t.as_py() or "").encode().lower() for t in batch.column("text"))  # lowers A-Z only


def shingle_levels(rows: DataFrame) -> np.ndarray:
    """log2 of the number of documents with a shingle, by the first bits of its hash.

    Tasks count their own shingles and send each range of hashes as one packed row. There
    are as many ranges as hold about ``RANGE_BYTES`` of text each.
    """
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(8, (size // RANGE_BYTES).bit_length()), 16)
    ranges, per_range = 1 << bits, LEVELS >> bits

    def packed(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, counts = np.unique(np.concatenate(parts), return_counts=True)
        numbers = found >> np.uint64(64 - bits)
        cuts = np.searchsorted(numbers, np.arange(ranges + 1, dtype=np.uint64))
        # 32 bits within a range tell shingles apart well enough for an estimate.
        short, counts = (found >> np.uint64(32 - bits)).astype("<u4"), counts.astype("<u4")
        used = np.flatnonzero(np.diff(cuts))
        return pa.RecordBatch.from_pydict({
            "range": pa.array(used, pa.int32()),
            "shingles": pa.array([short[cuts[r]:cuts[r + 1]].tobytes() for r in used], pa.binary()),
            "counts": pa.array([counts[cuts[r]:cuts[r + 1]].tobytes() for r in used], pa.binary()),
        })

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for batch in batches:
            for texts in chunks(_texts(batch), TEXT_BYTES):
                held.append(shingle_sets(texts, WORDS)[0])
                if sum(map(len, held)) > COUNTED_SHINGLES:
                    yield packed(held)
                    held = []
        if held:
            yield packed(held)

    def combine(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        shingles = np.frombuffer(b"".join(frame["shingles"]), "<u4")
        counts = np.frombuffer(b"".join(frame["counts"]), "<u4")
        order = np.argsort(shingles, kind="stable")
        shingles, sums = shingles[order], np.cumsum(counts[order], dtype=np.int64)
        last = np.flatnonzero(np.append(shingles[1:] != shingles[:-1], True))
        total = np.diff(sums[last], prepend=0)
        table = np.zeros(per_range, np.uint8)
        entry = shingles[last] >> np.uint32(32 - (per_range.bit_length() - 1))
        np.maximum.at(table, entry, np.ceil(np.log2(total)).astype(np.uint8))
        return pd.DataFrame({"range": [key[0]], "levels": [table.tobytes()]})

    levels = np.zeros((ranges, per_range), np.uint8)
    counted = rows.select("text").mapInArrow(count, "range int, shingles binary, counts binary")
    for row in counted.groupBy("range").applyInPandas(combine, "range int, levels binary").toLocalIterator():
        levels[row["range"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _prefixes(rows: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per document its number of shingles, a digest of the set, and its prefix.

    ``required`` is how many prefix shingles it must share with a partner; ``rarity`` is
    lower the more common all its shingles are. ``places`` are those of the prefix
    shingles in the order from rare to common.
    """
    table = rows.sparkSession.sparkContext.broadcast(levels)
    shift = np.uint64(64 - (LEVELS.bit_length() - 1))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(_texts(batch), TEXT_BYTES):
                ids = batch.column("id").slice(at, len(texts))
                at += len(texts)
                hashes, offsets = shingle_sets(texts, WORDS)
                n, starts = np.diff(offsets), offsets[:-1]
                of = np.repeat(np.arange(len(texts)), n)
                sums = np.concatenate([np.zeros((2, 1), np.uint64), np.cumsum(
                    [hashes, mixed(hashes + np.uint64(1))], axis=1, dtype=np.uint64)], axis=1)
                digest = sums[:, offsets[1:]] - sums[:, starts]
                level = table.value[hashes >> shift]
                order = np.lexsort((hashes, level, of))
                hashes, level = hashes[order], level[order]
                cost = np.concatenate([[0.0], np.cumsum(np.where(level > 0, 2.0 ** level, 0.0))])
                least = (PERCENT * n + 99) // 100  # shingles shared with any partner
                equal = -(-2 * PERCENT * n // (100 + PERCENT))  # and with one of its size
                best, required = np.full(len(n), np.inf), np.ones(len(n), int)
                for k in range(1, LONGEST_REQUIREMENT + 1):
                    end = starts + np.minimum(n, n - equal + k)
                    reads = cost[end] - cost[starts]
                    total = np.where(k <= np.maximum(least, 1), reads * (1 + 8 / k), np.inf)
                    required = np.where(total < best * 0.999, k, required)
                    best = np.minimum(best, total)
                place = np.arange(len(hashes)) - np.repeat(starts, n)
                chosen = (level > 0) & (place < np.repeat(np.minimum(n, n - least + required), n))
                cuts = np.concatenate([[0], np.cumsum(np.bincount(of[chosen], minlength=len(n)))])
                yield pa.RecordBatch.from_arrays([
                    ids, pa.array(n, pa.int64()), *[pa.array(d.view(np.int64)) for d in digest],
                    pa.array(required.astype(np.int32)), pa.array(-np.bincount(of, level, minlength=len(n)) / np.maximum(n, 1)),
                    pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(hashes[chosen].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), pa.array(place[chosen].astype(np.int32))),
                ], ["id", "n", "digest", "digest2", "required", "rarity", "prefix", "places"])

    return rows.mapInArrow(run, "id long, n long, digest long, digest2 long, required int, rarity double, "
                                "prefix array<long>, places array<int>")


def _sets(rows: DataFrame) -> DataFrame:
    """Each document's whole shingle set: (id, shingles)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for texts in chunks(_texts(batch), TEXT_BYTES):
                hashes, offsets = shingle_sets(texts, WORDS)
                lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(at, len(texts)), lists], ["id", "shingles"])
                at += len(texts)

    return rows.mapInArrow(run, "id long, shingles array<long>")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    first, second = (sets.select(F.col("id").alias(x), F.col("shingles").alias(f"{x}_set")) for x in "ab")
    shared = F.size(F.array_intersect("a_set", "b_set"))
    compared = pairs.join(first, "a").join(second, "b").withColumn("shared", shared)
    return compared.where(
        100 * F.col("shared") >= PERCENT * (F.size("a_set") + F.size("b_set") - F.col("shared"))).select("a", "b")


def _ordered(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def _numbered(docs: DataFrame, id_col: str) -> DataFrame:
    """The documents with a ``row`` number of their own; none where the id is null."""
    return written(docs.withColumn("row", F.when(F.col(id_col).isNotNull(), F.monotonically_increasing_id())), "numbered")


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable over links, the document's own included.
    Rows without an id keep a null component and link with nothing; rows that share an id
    are documents of their own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    if not has_repeated_ids(rows, "id"):
        return _components(rows).withColumnsRenamed({"id": id_col, "component": "component_id"})
    rows = _numbered(rows, "id")
    found = _components(rows.select(F.col("row").alias("id"), "text")).withColumnRenamed("id", "row")
    found = written(found.join(rows.select("row", "id").where("row IS NOT NULL"), "row", "left"), "components-by-row")
    least = found.where("id IS NOT NULL").groupBy("component").agg(F.min("id").alias("component_id"))
    return found.join(least, "component", "left").select(F.col("id").alias(id_col), "n_shingles", "component_id")


def _components(rows: DataFrame) -> DataFrame:
    """(id, n_shingles, component) for rows of distinct ids, or none, and texts."""
    documents = written(_prefixes(rows, shingle_levels(rows)), "prefixes")
    usable = documents.where("n > 0 AND id IS NOT NULL")
    nodes = written(
        usable.groupBy("digest", "digest2", "n", "required", "rarity", "prefix", "places")
        .agg(F.min("id").alias("node"), F.count("*").alias("copies")), "nodes")

    postings = nodes.select("node", "n", "required", "rarity", F.inline(F.arrays_zip("prefix", "places"))) \
        .withColumnsRenamed({"prefix": "shingle", "places": "place"})
    groups = postings.groupBy("shingle").agg(
        F.min(F.struct("rarity", "node", "n")).alias("centre"), F.count("*").alias("nodes")).where("nodes > 1")
    groups = groups.select("shingle", F.col("centre.node").alias("centre"), F.col("centre.n").alias("centre_n")).checkpoint()
    postings = written(postings.drop("rarity").join(groups, "shingle"), "postings")
    sets = written(_sets(rows.join(postings.select(F.col("node").alias("id")).distinct(), "id", "left_semi")).dropDuplicates(["id"]), "sets")

    def sizes_fit(x: str, y: str) -> Column:
        return 100 * F.least(x, y) >= PERCENT * F.greatest(x, y)

    stars = postings.where((F.col("node") != F.col("centre")) & sizes_fit("n", "centre_n")) \
        .select(*_ordered(F.col("node"), F.col("centre"))).distinct()
    links = _linked(stars, sets).checkpoint()
    so_far = connected_components(links)

    def labelled(df: DataFrame, node: str, name: str) -> DataFrame:
        labels = so_far.select(F.col("node").alias(node), F.col("component").alias("label"))
        return df.join(labels, node, "left").withColumn(name, F.coalesce("label", node)).drop("label")

    # What is outside the component of its group's centre may still link with any other node.
    placed = written(labelled(labelled(postings, "node", "component"), "centre", "centre_component")
                     .withColumn("outside", F.col("component") != F.col("centre_component")), "placed")
    others = placed.select("shingle", *[F.col(c).alias(f"other_{c}") for c in ("node", "n", "required", "place", "component", "outside")])
    shared = F.ceil(PERCENT * (F.col("n") + F.col("other_n")) / (100 + PERCENT))
    further = F.least("required", "other_required") - shared
    rest = (
        placed.where("outside").join(others, "shingle")
        .where((F.col("component") != F.col("other_component")) & sizes_fit("n", "other_n")
               & (F.col("place") < F.col("n") + further) & (F.col("other_place") < F.col("other_n") + further)
               & (~F.col("other_outside") | (F.col("node") < F.col("other_node"))))
        .groupBy(*_ordered(F.col("node"), F.col("other_node")))
        .agg(F.count("*").alias("matches"), F.min(F.least("required", "other_required")).alias("required"))
        .where("matches >= required").select("a", "b").join(stars, ["a", "b"], "left_anti")
    )
    links = links.unionByName(_linked(rest, sets))
    components = connected_components(links)
    found = written(
        nodes.join(components, "node", "left").where("component IS NOT NULL OR copies > 1")
        .select("digest", "digest2", "n", F.coalesce("component", "node").alias("component")), "components")
    return documents.join(found, ["digest", "digest2", "n"], "left").select(
        "id", F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNull(), None).when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("id")).alias("component"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with one left of each group, the one of smallest id; all columns kept."""
    if has_repeated_ids(docs, id_col):
        # Rows that share an id stay or go on their own; they are numbered in the order of ids.
        ordered = _numbered(docs.repartitionByRange(id_col).sortWithinPartitions(id_col), id_col)
        return drop_near_duplicates(ordered, "row", text_col).drop("row")
    dropped = similar_documents(docs, id_col, text_col).where(F.col(id_col) != F.col("component_id")).select(id_col)
    return docs.join(dropped, id_col, "left_anti")
