"""A quality score from a linear model on hashed word n-grams.

Words, numbers and runs of other signs are the tokens of a text; each token and each pair
of neighbours is a feature, hashed into ``DIMENSIONS``. Any token that follows itself, or
the one before its neighbour, also counts as a repetition, whatever the token. Counts enter
as logarithms, scaled to unit length. Logistic regression learns the weights with follow-the-regularised-
leader updates, in several shards whose weights are averaged.

The model is fitted on a bounded sample of ``sample`` labelled documents, a quarter of which
turns its sums into probabilities; scoring reads every whole text. A null or empty text has no features and gets the score of the bias. Without any labelled document every score is 0.5; an empty table has
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import MULTIPLIER, byte_classes, chunks, mixed, word_hashes

DIMENSIONS = 1 << 20
SAMPLE = 16_000
SHARD_ROWS = 2000
UPDATES = 8000
TOKENS = byte_classes(
    words=bytes(b for b in range(256) if chr(b).isascii() and chr(b).isalpha() or b >= 0x80),
    numbers=b"0123456789",
    signs=bytes(b for b in range(33, 127) if not chr(b).isalnum()),
)


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature numbers and values of all texts, and per text the features before it (total at the end)."""
    tokens, offsets = word_hashes(texts, TOKENS)
    of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    pairs = mixed(tokens[:-1] * MULTIPLIER + tokens[1:])[of[:-1] == of[1:]]
    repeats = [np.flatnonzero((tokens[k:] == tokens[:-k]) & (of[k:] == of[:-k])) for k in (1, 2)]
    repeated = np.repeat(np.array([1, 2], np.uint64), [len(r) for r in repeats])
    of = np.concatenate([of, of[:-1][of[:-1] == of[1:]], *(of[r] for r in repeats)]).astype(np.uint64)
    size = np.uint64(DIMENSIONS)
    keys, counts = np.unique(of * size + np.concatenate([tokens, pairs, repeated]) % size, return_counts=True)
    of, values = (keys // size).astype(int), np.log1p(counts)
    length = np.sqrt(np.bincount(of, values ** 2, minlength=len(texts)))
    return (keys % size).astype(int), values / length[of], np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)))])


def ftrl(texts: list[bytes], labels: np.ndarray, rate: float = 2.0, l1: float = 1e-3, l2: float = 1e-3) -> np.ndarray:
    """Weights from at least two passes over the texts and ``UPDATES`` steps; the last one is the bias."""
    z, n = np.zeros(DIMENSIONS + 1), np.zeros(DIMENSIONS + 1)

    def weights(at: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z[at]) <= l1, 0, -(z[at] - np.sign(z[at]) * l1) / ((1 + np.sqrt(n[at])) / rate + l2))

    index, values, offsets = features(texts)
    for _ in range(max(2, -(-UPDATES // max(1, len(labels))))):
        for row, label in enumerate(labels):
            part = slice(offsets[row], offsets[row + 1])
            at, x = np.append(index[part], DIMENSIONS), np.append(values[part], 1.0)
            w = weights(at)
            gradient = (1 / (1 + np.exp(-np.clip(w @ x, -35, 35))) - label) * x
            z[at] += gradient - (np.sqrt(n[at] + gradient ** 2) - np.sqrt(n[at])) / rate * w
            n[at] += gradient ** 2
    return weights(np.arange(DIMENSIONS + 1))


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> np.ndarray:
    """Fit on about ``sample`` of the labelled documents, chosen by a hash of their ids.

    ``labels`` has the id and a 0/1 label; rows without either are left out.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"), F.xxhash64(id_col).alias("hash"))
    labelled = known.count()
    share = sample / max(1, labelled)
    chosen = known.where(F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53)) < share)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")) \
        .join(F.broadcast(chosen), "id")  # at most about ``sample`` rows

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("hash")
        weights = ftrl([t.encode() for t in frame["text"]], frame["label"].to_numpy())
        return pd.DataFrame({"rows": [len(frame)], "weights": [weights.astype("<f4").tobytes()]})

    fold = F.pmod(F.shiftright("hash", 20), F.lit(4))
    shard = F.pmod(F.shiftright("hash", 8), F.lit(-(-min(sample, labelled) // SHARD_ROWS) or 1))
    shards = rows.where(fold > 0).groupBy(shard).applyInPandas(fit, "rows long, weights binary").toPandas()
    if shards.empty:
        return np.zeros(DIMENSIONS + 1, "f4")
    fitted = np.stack([np.frombuffer(w, "<f4") for w in shards["weights"]])
    weights = np.average(fitted, axis=0, weights=shards["rows"])
    held = score(rows.where(fold == 0).select("label", "text"), weights).select("label", "score").toPandas()
    slope, shift = _calibration(np.log(held["score"] / (1 - held["score"])).to_numpy(), held["label"].to_numpy())
    weights *= slope
    weights[-1] += shift
    return weights.astype("f4")


def _calibration(sums: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn sums into probabilities (Platt scaling); 1 and 0 for one class."""
    good = labels == 1
    if good.all() or not good.any():
        return 1.0, 0.0
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x, w = np.stack([sums, np.ones(len(sums))], axis=1), np.array([1.0, 0.0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -35, 35)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-6 * np.eye(2), x.T @ (p - wanted))
        w = w - np.clip(step, -2, 2)
    return (float(w[0]), float(w[1])) if w[0] > 0 else (1.0, 0.0)


def score(docs: DataFrame, weights: np.ndarray, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability of label 1. A column of the name ``score_col`` is replaced."""
    kept = [c for c in docs.columns if c != score_col]
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value.astype(float)
        for batch in batches:
            out = []
            for texts in chunks((t.as_py() or "").encode() for t in batch.column(text_col)):
                index, values, offsets = features(texts)
                sums = np.concatenate([[0], np.cumsum(w[index] * values)])
                out.append(1 / (1 + np.exp(-np.clip(np.diff(sums[offsets]) + w[-1], -35, 35))))
            yield pa.RecordBatch.from_arrays(
                [*map(batch.column, kept), pa.array(np.concatenate(out or [np.zeros(0)]))], [*kept, score_col])

    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    return source.mapInArrow(run, source.withColumn(score_col, F.lit(0.0)).schema)
