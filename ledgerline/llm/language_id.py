"""Language identification with character language models.

Each language has an interpolated Kneser-Ney model over the characters of words, a space
on either side. The language of a text is the one whose model gives its words the lowest
cross-entropy per character. A text that even the best model finds far less likely than
``TYPICAL`` of the labelled texts of that language is rejected; the few others, which may
be labelled wrongly, have no say. The mean over a short text varies more, so it may be higher.

Models are fitted on a bounded sample: at most ``sample`` labelled documents a language,
half for counts and half to calibrate rejection. They are small, sorted arrays of hashed
n-grams, with one column of values per language, and are sent to every worker. Prediction
reads every whole text; each distinct word of a batch is scored once.

A null text, or one without a letter, has the language ``und`` and score 0. So has every
text if there was no labelled one to learn from; an empty table has an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import MULTIPLIER, byte_classes, chunks, span_hashes, spans

ORDER = 5
SAMPLE = 1000
TYPICAL = 0.95
#: Three standard errors of a mean over one character; losses vary by about 4 bits.
SHORT_MARGIN = 12.0
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")
#: Bytes of words in lower-case text: letters of ASCII and all parts of other characters.
LETTERS = byte_classes(letters=bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)))


@dataclass
class CharacterModels:
    """Kneser-Ney models of several languages over one set of n-grams.

    For order k, ``grams[k]`` has the sorted hashes; a row of ``seen[k]`` has the
    discounted probability of the last character after the others, and a row of
    ``back[k]`` the weight of the lower order after the whole n-gram, per language.
    """

    languages: list[str]
    grams: list[np.ndarray]
    seen: list[np.ndarray]
    back: list[np.ndarray]
    limits: np.ndarray  # highest cross-entropy accepted for a long text, per language


def _characters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of the words with a space before, between and after, and the place in the word."""
    codes = np.frombuffer((" " + " ".join(words) + " ").encode("utf-32-le"), "<u4").astype(np.uint64)
    spaces = np.flatnonzero(codes == 32)
    place = np.arange(len(codes)) - np.repeat(spaces, np.diff(spaces, append=len(codes)))
    place[spaces[1:]] = np.diff(spaces)  # a space ends the word before it
    return codes, place


def _gram_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the n-grams of each order that end at each character; order 0 is empty."""
    hashes = [np.zeros(len(codes), np.uint64)]
    for _ in range(ORDER):
        before = np.concatenate([[np.uint64(0)], hashes[-1][:-1]])
        hashes.append((before + codes + np.uint64(1)) * MULTIPLIER)
    return hashes


def _kneser_ney(words: list[str], counts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per order from 1: hashes, discounted probabilities; context hashes, lower-order weights."""
    codes, place = _characters(words)
    hashes = _gram_hashes(codes)
    starts = np.flatnonzero(codes == 32)[:-1]
    weights = np.concatenate([[0], np.repeat(counts, np.diff(starts, append=len(codes) - 1))]).astype(float)
    tables, longer = [], None
    for k in range(ORDER, 0, -1):
        ends = np.flatnonzero(place >= max(k - 1, 1))
        grams, first, of = np.unique(hashes[k][ends], return_index=True, return_inverse=True)
        value = np.bincount(of, weights[ends])
        ends = ends[first]
        if longer is not None:
            # In lower orders an n-gram counts once for each character seen before it,
            # unless it begins its word, where nothing can stand before it.
            different = np.zeros(len(grams))
            np.add.at(different, np.searchsorted(grams, hashes[k][longer]), 1)
            value = np.where(place[ends] == k - 1, value, different)
        once, twice = (value == 1).sum(), (value == 2).sum()
        discount = once / (once + 2 * twice) if once else 0.5
        contexts, of = np.unique(hashes[k - 1][ends - 1], return_inverse=True)
        total, kinds = np.bincount(of, value), np.bincount(of)
        tables.append((grams, (value - discount) / total[of], contexts, discount * kinds / total))
        longer = ends
    return tables[::-1]


def build_models(words: pd.DataFrame) -> CharacterModels:
    """Fit on a table of (lang, word, n). Limits accept everything until calibrated."""
    languages = sorted(words["lang"].unique())
    fitted = [_kneser_ney(list(own["word"]), own["n"].to_numpy()) for _, own in words.groupby("lang", sort=True)]
    grams = [np.zeros(1, np.uint64)] + [np.unique(np.concatenate([f[k][0] for f in fitted])) for k in range(ORDER)]
    seen = [np.zeros((len(g), len(languages)), np.float32) for g in grams]
    back = [np.ones((len(g), len(languages)), np.float32) for g in grams]
    characters = len(grams[1]) + 1
    for column, tables in enumerate(fitted):
        for k, (keys, probability, contexts, weight) in enumerate(tables, 1):
            seen[k][np.searchsorted(grams[k], keys), column] = probability
            at = np.searchsorted(grams[k - 1], contexts).clip(max=len(grams[k - 1]) - 1)
            known = grams[k - 1][at] == contexts
            back[k - 1][at[known], column] = weight[known]
    seen[0][:] = 1 / characters  # below single characters all are alike
    return CharacterModels(languages, grams, seen, back, np.full(len(languages), np.inf))


def word_bits(models: CharacterModels, words: list[str]) -> np.ndarray:
    """Bits each model needs for each word and the space after it."""
    codes, place = _characters(words)
    hashes = _gram_hashes(codes)
    probability = np.repeat(models.seen[0], len(codes), axis=0)
    weight = np.repeat(models.back[0], len(codes), axis=0)
    for k in range(1, ORDER + 1):
        at = np.searchsorted(models.grams[k], hashes[k]).clip(max=len(models.grams[k]) - 1)
        known = models.grams[k][at] == hashes[k]
        here = np.flatnonzero(place >= max(k - 1, 1))
        probability[here] = np.where(known[here, None], models.seen[k][at[here]], 0) + weight[here] * probability[here]
        if k < ORDER:
            # The context of the next order is the n-gram that ends one character earlier.
            after = np.where(known[:, None], models.back[k][at], 1)
            weight = np.concatenate([np.ones((1, after.shape[1]), np.float32), after[:-1]])
    bits = -np.log2(np.maximum(probability, 1e-12))
    bits[0] = 0
    return np.add.reduceat(bits[1:], np.flatnonzero(codes == 32)[:-1], axis=0)


def text_words(texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words of some lower-case texts, which of them each word is, the lengths, and word offsets."""
    joined, starts, lengths, offsets = spans(texts, LETTERS)
    if not len(starts):
        return [], np.array([], int), np.array([], int), offsets
    _, first, of = np.unique(span_hashes(joined, starts, lengths), return_index=True, return_inverse=True)
    raw = joined.tobytes()
    return [raw[a:a + n].decode() for a, n in zip(starts[first].tolist(), lengths[first].tolist())], of, lengths, offsets


def cross_entropies(models: CharacterModels, texts: list[bytes]) -> np.ndarray:
    """Bits per character of each text under each model, nan for a text without words; last, its characters."""
    words, of, _, offsets = text_words(texts)
    if not words:
        return np.tile([*[np.nan] * len(models.languages), 0], (len(texts), 1))
    bits = np.concatenate([word_bits(models, words), [[len(w) + 1] for w in words]], axis=1)
    sums = np.concatenate([np.zeros((1, bits.shape[1])), np.cumsum(bits[of], axis=0, dtype=float)])
    sums = sums[offsets[1:]] - sums[offsets[:-1]]
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.concatenate([sums[:, :-1] / sums[:, -1:], sums[:, -1:]], axis=1)


def _lowered(texts: pa.Array) -> Iterator[bytes]:
    return ((t.as_py() or "").lower().encode() for t in texts)


def _batch_entropies(models: CharacterModels, texts: pa.Array) -> np.ndarray:
    parts = [cross_entropies(models, part) for part in chunks(_lowered(texts), 2 << 20)]
    return np.concatenate(parts or [np.zeros((0, len(models.languages) + 1))])


def _sampled(docs: DataFrame, sample: int, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    """About ``sample`` documents of each language, by a hash of their ids."""
    rows = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(F.col(id_col)).alias("hash"))
    share = rows.groupBy("lang").agg((F.lit(float(sample)) / F.count("*")).alias("share"))
    chosen = F.shiftrightunsigned("hash", 11) / F.lit(float(1 << 53)) < F.col("share")
    return rows.join(F.broadcast(share), "lang").where(chosen).drop("share")  # one row per language


def train(docs: DataFrame, sample: int = SAMPLE, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> CharacterModels:
    """Fit a model for each language that ``docs`` is labelled with."""
    sampled = _sampled(docs, sample, id_col, text_col, lang_col)
    even = F.col("hash") % 2 == 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            texts = list(_lowered(batch.column("text")))
            for lang in sorted(set(langs)):
                words, of, _, _ = text_words([texts[i] for i in np.flatnonzero(langs == lang)])
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(words), "word": words, "n": np.bincount(of, minlength=len(words))})

    counted = sampled.where(even).select("lang", "text").mapInArrow(count, "lang string, word string, n long")
    words = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).toPandas()
    if words.empty:
        return CharacterModels([], [], [], [], np.array([]))
    models = build_models(words)
    labels = sampled.where(~even).select("lang", "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _batch_entropies(models, batch.column("text"))
            own = [models.languages.index(x) if x in models.languages else 0 for x in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_pydict({"lang": batch.column("lang"), "bits": bits[np.arange(len(own)), own]})

    seen = labels.mapInArrow(measure, "lang string, bits double").where("NOT isnan(bits)") \
        .groupBy("lang").agg(F.percentile("bits", F.lit(TYPICAL)).alias("most")).toPandas().set_index("lang")["most"]
    # Half above what is typical; a language without a labelled text left takes the highest limit.
    models.limits = np.array([1.5 * seen.get(x, seen.max() if len(seen) else np.inf) for x in models.languages])
    return models


def identify(docs: DataFrame, models: CharacterModels, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` to the documents.

    ``score`` falls from 1 as the cross-entropy grows; at 0.5 it reaches the limit of
    acceptance. Columns of these names are replaced.
    """
    added = ["lang_pred", "score", "accepted"]
    kept = [c for c in docs.columns if c not in added]
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            bits = _batch_entropies(model, batch.column(text_col))
            known = np.array([bool(LETTER.search(t.as_py() or "")) for t in batch.column(text_col)], bool)
            best = np.where(known, np.argmin(np.nan_to_num(bits[:, :-1]), axis=1), 0)
            limits = model.limits[best] + SHORT_MARGIN / np.sqrt(np.maximum(bits[:, -1], 1))
            relative = np.where(known, bits[np.arange(len(best)), best] / limits, np.inf)
            score = np.clip(1 - relative / 2, 0, 1)
            yield pa.RecordBatch.from_arrays([
                *map(batch.column, kept),
                pa.array([model.languages[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                pa.array(score), pa.array(score >= 0.5)], [*kept, *added])

    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    unknown = source.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0), "accepted": F.lit(False)})
    if not models.languages:
        return unknown
    schema = unknown.schema
    return source.mapInArrow(run, schema)

