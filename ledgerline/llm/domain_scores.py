"""How much more a text resembles a target domain than the corpus at large.

Two word bigram models with one vocabulary and equal smoothing, one of the target texts and
one of all documents, each give every word of a text a loss in bits. The score is the mean
difference, target minus background: the lower, the closer to the target.

The counts are those of all documents, for every word and every pair of words:

1. Words and pairs that are common in a sample are counted over all documents and sent to
   every task. The sample only decides which way a count takes, never its value.
2. Each place in a text with any other word or pair is sent to the task for that word or pair, where all
   its places in the corpus meet. They are counted there, and each gets its loss.
3. The losses of a text are summed. They are whole numbers of 1/``SCALE`` bit, so that the sum
   does not depend on the order.

A null text, or one without words, has no loss and a null score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import MULTIPLIER, chunks, mixed, word_hashes

BACKOFF = 2.0
SAMPLE = 10_000  # documents
OFTEN = 4  # times in the sample
COMMON = 1 << 18
PART_BYTES = 8 << 20
RANGE_WORDS = 1 << 21
SCALE = 1 << 16


@dataclass
class CommonCounts:
    """Sorted hashes of common words and pairs with their counts: a row for the background, one for the target.

    The first word is 0, which stands before the first word of every text.
    """

    words: np.ndarray
    pairs: np.ndarray
    word_counts: np.ndarray
    pair_counts: np.ndarray
    total: np.ndarray  # words in the texts
    vocabulary: int  # different words

    def pair_bits(self, pairs: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Loss of words by the counts of their pairs, smoothed by their own, before division by the context."""
        single = (words + 1) / (self.total[:, None] + self.vocabulary)
        return np.rint(-np.log2(pairs + BACKOFF * single) * SCALE)

    def context_bits(self, words: np.ndarray) -> np.ndarray:
        """What the word before adds to the loss, by its counts."""
        return np.rint(np.log2(words + BACKOFF) * SCALE)


def _hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, of the word before each, and of both together, and word offsets."""
    words, offsets = word_hashes(texts)
    before = np.concatenate([np.zeros(1, np.uint64), words])[:len(words)]
    before[offsets[:-1][np.diff(offsets) > 0]] = 0
    return words, before, mixed(before * MULTIPLIER + words), offsets


def _lowered(batch: pa.RecordBatch) -> Iterator[bytes]:
    return ((t.as_py() or "").encode().lower() for t in batch.column("text"))


def _places(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Where each hash stands in a sorted table, or -1."""
    if not len(table):
        return np.full(len(hashes), -1)
    at = np.searchsorted(table, hashes).clip(max=len(table) - 1)
    return np.where(table[at] == hashes, at, -1)


def _packed(columns: list[np.ndarray]) -> bytes:
    """64-bit columns of one length, compressed by the place of their bytes."""
    return pa.compress(np.array(columns).view(np.uint8).reshape(len(columns), -1, 8).transpose(0, 2, 1).tobytes(), "zstd", asbytes=True)


def _unpacked(data: bytes, n: int, kind: type) -> np.ndarray:
    """Three packed columns of ``n`` numbers."""
    raw = np.frombuffer(pa.decompress(data, 24 * n, "zstd"), np.uint8)
    return np.ascontiguousarray(raw.reshape(3, 8, n).transpose(0, 2, 1)).view(kind)[:, :, 0]


def common_hashes(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted hashes of the words and of the pairs that a sample of the documents often has."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(_lowered(batch), PART_BYTES):
                words, _, pairs, _ = _hashes(texts)
                for pair, hashes in ((False, words), (True, pairs)):
                    found, n = np.unique(hashes, return_counts=True)
                    yield pa.RecordBatch.from_pydict({"pair": np.full(len(found), pair), "hash": found.view(np.int64), "n": n})

    every = max(1, rows.count() // SAMPLE)
    counted = rows.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0).select("text").mapInArrow(count, "pair boolean, hash long, n long")
    often = counted.groupBy("pair", "hash").agg(F.sum("n").alias("n")).where(F.col("n") >= OFTEN).orderBy(F.desc("n")).limit(COMMON).toPandas()
    words, pairs = (np.sort(often["hash"][often["pair"] == pair].to_numpy(np.int64).view(np.uint64)) for pair in (False, True))
    return np.concatenate([np.zeros(1, np.uint64), words]), pairs


def count_common(rows: DataFrame, words: np.ndarray, pairs: np.ndarray) -> CommonCounts:
    """Count the given words and pairs, all words, and how many different ones there are, over all documents."""
    shared = rows.sparkSession.sparkContext.broadcast((words, pairs))
    size = len(words) + len(pairs) + 1  # the last entry is for all words

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common_words, common_pairs = shared.value
        table = np.zeros((2, size), np.int64)
        for batch in batches:
            flags, at = batch.column("target").to_numpy(zero_copy_only=False).astype(bool), 0
            for texts in chunks(_lowered(batch), PART_BYTES):
                found, _, both, offsets = _hashes(texts)
                own, sizes = flags[at:at + len(texts)], np.diff(offsets)
                at += len(texts)
                target = np.repeat(own, sizes)
                word, pair = _places(common_words, found), _places(common_pairs, both)
                for row, of, texts_of in ((0, slice(None), slice(None)), (1, target, own)):
                    table[row, :len(words)] += np.bincount(word[of] + 1, minlength=len(words) + 1)[1:]
                    table[row, len(words):-1] += np.bincount(pair[of] + 1, minlength=len(pairs) + 1)[1:]
                    table[row, 0] += (sizes[texts_of] > 0).sum()
                    table[row, -1] += sizes[texts_of].sum()
                rare = np.unique(found[word < 0]).view(np.int64)
                none = np.zeros(len(rare), np.int64)
                yield pa.RecordBatch.from_pydict({"rare": np.ones(len(rare), bool), "at": rare, "n": none, "n_target": none})
        used = np.flatnonzero(table[0])
        yield pa.RecordBatch.from_pydict({"rare": np.zeros(len(used), bool), "at": used, "n": table[0, used], "n_target": table[1, used]})

    sums = [F.sum(c).alias(c) for c in ("n", "n_target")]
    counted = rows.select("text", "target").mapInArrow(count, "rare boolean, at long, n long, n_target long").groupBy("rare", "at").agg(*sums)
    # All rare words make one row, which tells how many there are.
    found = counted.groupBy(F.when(F.col("rare"), -1).otherwise(F.col("at")).alias("at")).agg(*sums, F.count("*").alias("different")).toPandas()
    rare, known = found[found["at"] < 0], found[found["at"] >= 0]
    table = np.zeros((2, size))
    table[:, known["at"].to_numpy(np.int64)] = known[["n", "n_target"]].to_numpy(float).T
    return CommonCounts(words, pairs, table[:, :len(words)], table[:, len(words):-1], table[:, -1], len(words) - 1 + int(rare["different"].sum()))


def domain_scores(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_col: str = "target") -> DataFrame:
    """Score every document against those of the target domain.

    ``docs`` marks target documents in ``target_col`` (null: not one). Returns the id,
    ``n_words``, ``target_loss`` and ``background_loss`` in bits per word, and ``score``.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(F.col(target_col), F.lit(False)).alias("target"))
    model = count_common(rows, *common_hashes(rows))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    bits = min(max(6, (int(model.total[0]) // RANGE_WORDS).bit_length()), 16)
    id_type = rows.schema["id"].dataType
    ids_type = f"array<{id_type.simpleString()}>"

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Per part of the documents a row with ids and the losses by common counts, and a row for each range of the rest."""
        common, part = shared.value, TaskContext.get().partitionId() << 32
        for batch in batches:
            flags, at = batch.column("target").to_numpy(zero_copy_only=False).astype(np.uint64), 0
            for texts in chunks(_lowered(batch), PART_BYTES):
                ids, own = batch.column("id").slice(at, len(texts)), flags[at:at + len(texts)]
                at += len(texts)
                words, before, pairs, offsets = _hashes(texts)
                sizes = np.diff(offsets)
                of = np.repeat(np.arange(len(texts)), sizes)
                followed = np.ones(len(words), bool)
                followed[offsets[1:][sizes > 0] - 1] = False
                word, pair = _places(common.words, words), _places(common.pairs, pairs)
                known, context = (word >= 0) & (pair >= 0), (word >= 0) & followed
                by_pair = common.pair_bits(common.pair_counts[:, pair[known]], common.word_counts[:, word[known]])
                by_context = common.context_bits(common.word_counts)
                sums = [np.bincount(of[known], by_pair[m], len(texts)) + np.bincount(of[context], by_context[m, word[context]], len(texts))
                        + by_context[m, 0] * (sizes > 0) for m in (0, 1)]

                rest = np.flatnonzero(~known)
                rare = word[rest] < 0
                # A common word is sent as its place, and its pairs are spread over all ranges.
                ranges = (np.where(rare, words[rest], pairs[rest]) >> np.uint64(64 - bits)).astype(np.uint16)
                names = np.where(rare, words[rest], word[rest].astype(np.uint64))
                order = np.argsort(names)
                order = order[np.argsort(ranges[order], kind="stable")]
                rest, names, rare = rest[order], names[order], rare[order]
                contexts = before[rest] >> np.uint64(24)  # 40 bits tell apart the words before one word
                places = of[rest].astype(np.uint64) * np.uint64(4) + own[of[rest]] * np.uint64(2) + (rare & followed[rest])
                cuts = np.searchsorted(ranges[order], np.arange((1 << bits) + 1))
                used = np.flatnonzero(np.diff(cuts))
                data = [_packed([np.diff(names[a:b], prepend=np.uint64(0)), contexts[a:b], places[a:b]]) for a, b in zip(cuts[used], cuts[used + 1])]
                yield pa.RecordBatch.from_pydict({
                    "range": pa.array([part % (1 << bits), *used], pa.int32()),
                    "part": pa.array([part] * (len(used) + 1), pa.int64()),
                    "ids": pa.ListArray.from_arrays(pa.array([0, *[None] * len(used), len(ids)], pa.int32()), ids),
                    "docs": pa.array([len(texts)] * (len(used) + 1), pa.int32()),
                    "n": pa.array([len(texts), *np.diff(cuts)[used]], pa.int32()),
                    "data": pa.array([_packed([sizes, *(s.astype(np.int64) for s in sums)]), *data], pa.binary())})
                part += 1

    def settle(group: pa.Table) -> pa.Table:
        """Count the words and pairs of a range and sum their losses by document."""
        common, group = shared.value, group.combine_chunks()
        docs_of, n, data = group["docs"].to_numpy(), group["n"].to_numpy(), group["data"].to_pylist()
        settled = group["ids"].is_valid().to_numpy()
        open_rows = np.flatnonzero(~settled)
        if len(open_rows):
            parts = [_unpacked(data[r], n[r], np.uint64) for r in open_rows]
            ends = np.cumsum(docs_of[open_rows])
            names = np.concatenate([np.cumsum(p[0], dtype=np.uint64) for p in parts])
            contexts, places = (np.concatenate([p[k] for p in parts]) for k in (1, 2))
            of = np.repeat(ends - docs_of[open_rows], n[open_rows]) + (places >> np.uint64(2)).astype(np.int64)
            order = np.lexsort((contexts, names))
            names, contexts, places, of = names[order], contexts[order], places[order], of[order]
            new_word = np.concatenate([[True], names[1:] != names[:-1]])
            new_pair = new_word | np.concatenate([[True], contexts[1:] != contexts[:-1]])
            word, pair = np.cumsum(new_word) - 1, np.cumsum(new_pair) - 1
            target, followed = (places >> np.uint64(1)) & np.uint64(1), places & np.uint64(1)
            word_counts, pair_counts = (np.stack([np.bincount(x), np.bincount(x, target)]) for x in (word, pair))
            known = np.flatnonzero(names[new_word] < len(common.words))
            word_counts[:, known] = common.word_counts[:, names[new_word][known].astype(np.int64)]
            by_pair, by_context = common.pair_bits(pair_counts, word_counts[:, word[new_pair]]), common.context_bits(word_counts)
            sums = np.stack([np.bincount(of, by_pair[m, pair] + by_context[m, word] * followed, ends[-1]) for m in (0, 1)]).astype(np.int64)
            for r, end in zip(open_rows, ends):
                data[r] = _packed([np.zeros(docs_of[r], np.int64), *sums[:, end - docs_of[r]:end]])
        return pa.table({"part": group["part"], "ids": group["ids"], "docs": group["docs"], "data": pa.array(data, pa.binary())})

    def add(group: pa.Table) -> pa.Table:
        """The documents of a part with the sums of all ranges."""
        n = group["docs"][0].as_py()
        size, background, target = sum(_unpacked(data, n, np.int64) for data in group["data"].to_pylist())
        none = size == 0
        losses = [x / SCALE / np.maximum(size, 1) for x in (target, background)]
        return pa.table({
            "id": group["ids"].combine_chunks().flatten(), "n_words": size, "target_loss": pa.array(losses[0], mask=none),
            "background_loss": pa.array(losses[1], mask=none), "score": pa.array(losses[0] - losses[1], mask=none)})

    spread = rows.mapInArrow(split, f"range int, part long, ids {ids_type}, docs int, n int, data binary")
    sums = spread.groupBy("range").applyInArrow(settle, f"part long, ids {ids_type}, docs int, data binary")
    scored = sums.groupBy("part").applyInArrow(add, f"id {id_type.simpleString()}, n_words long, target_loss double, background_loss double, score double")
    return scored.withColumnRenamed("id", id_col)
