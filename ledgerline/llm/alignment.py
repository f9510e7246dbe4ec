"""Alignment of two tokenizers over the same texts.

Both tokenizers cut the bytes of a text, led by a space, into tokens. Where a token of each
ends, the text is cut into groups: the shortest runs of tokens that cover the same bytes.
The two tokens that end there are linked.

Token ends are ascending, so they are found by merging. The merge of a whole batch of texts
is cut along its diagonals: a binary search on each says how many ends of either side come
before it, which gives pieces of ``STEPS`` steps that are merged on their own. Groups that
reach over the border of a piece come together as the pieces' cuts are joined.

Linked tokens end with the same bytes, so one of them is a suffix of the other. A token has
at most as many suffixes as bytes, which bounds the number of different linked pairs by the
two vocabularies, whatever the corpus: a few hundred thousand. Their counts are therefore
safe to send to every task.

A null or empty text has no tokens here, nor has one whose tokens do not spell it.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.bpe import byte_characters, encoder
from ledgerline.llm.storage import read_file, written
from ledgerline.llm.words import slices

STEPS = 1 << 16
IDS_BYTES = 1 << 20
CACHED_WORDS = 400_000
SPACE = "▁"  # stands for a space in sentencepiece vocabularies


class PieceIds(dict):
    """Ids of words that follow a space, as bytes; encoded when first asked for."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__()
        self.model = model

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = np.array(self.model.encode(word), "<u2").tobytes()
        return ids


class PieceEncoder:
    """Encodes texts, led by a space, to the bytes of their ids as unsigned 16-bit integers.

    No piece goes on over a space into the next word, so words are encoded on their own;
    texts with runs of spaces are encoded whole.
    """

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=read_file(path))
        self.words = PieceIds(self.model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.by_word = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.bytes = [
            bytes([int(piece[1:-1], 16)]) if self.model.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)]

    def encode(self, text: str) -> bytes:
        if not self.by_word or "  " in text or text[0] == " " or text[-1] == " ":
            return np.array(self.model.encode(text), "<u2").tobytes()
        return b"".join(map(self.words.__getitem__, text.split(" ")))


@functools.lru_cache(maxsize=1)
def piece_encoder(path: str) -> PieceEncoder:
    return PieceEncoder(path)


@functools.lru_cache(maxsize=1)
def byte_level_tokens(path: str) -> list[bytes]:
    """Bytes of each id of a byte-level tokenizer file."""
    byte_of = {c: b for b, c in byte_characters().items()}
    tokenizer = Tokenizer.from_buffer(read_file(path))
    table = [b""] * tokenizer.get_vocab_size()
    for token, i in tokenizer.get_vocab(with_added_tokens=False).items():
        table[i] = bytes(map(byte_of.__getitem__, token))
    return table


def _spelt(ids: bytes, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u2").tolist()))


def encode_both(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its id, ``ids_a`` and ``ids_b``: little-endian unsigned 16-bit token ids.

    ``byte_level`` is a byte-level tokenizers file and ``pieces`` a sentencepiece model, of
    at most 65,536 tokens each, that every executor can read.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        a, b = encoder(byte_level, "<u2", CACHED_WORDS), piece_encoder(pieces)
        table = byte_level_tokens(byte_level)
        for batch in batches:
            for part in slices(batch, "text"):
                ids = []
                for text in part.column("text").to_pylist():
                    both = (a.encode(" " + text), b.encode(text)) if text else (b"", b"")
                    if text and not _spelt(both[0], table) == _spelt(both[1], b.bytes) == b" " + text.encode():
                        both = b"", b""
                    ids.append(both)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(pa.array([i[k] for i in ids], pa.binary()) for k in (0, 1))], ["id", "ids_a", "ids_b"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, ids_a binary, ids_b binary").withColumnRenamed("id", id_col)


def diagonal_cuts(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut two ascending arrays so that each pair of parts takes ``steps`` merge steps.

    Equal values are never parted.
    """
    diagonals = np.append(np.arange(0, len(a) + len(b), steps), len(a) + len(b))
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while True:
        open_ = np.flatnonzero(low < high)
        if not len(open_):
            break
        middle = (low[open_] + high[open_]) // 2
        before = a[middle] <= b[diagonals[open_] - middle - 1]
        low[open_[before]] = middle[before] + 1
        high[open_[~before]] = middle[~before]
    other = diagonals - low
    inner = np.flatnonzero((low > 0) & (other < len(b)))
    other[inner] += a[low[inner] - 1] == b[other[inner]]
    return low, other


def common_ends(a: np.ndarray, b: np.ndarray, steps: int = STEPS) -> tuple[np.ndarray, np.ndarray]:
    """The places in two strictly ascending arrays of the values that both have."""
    cuts_a, cuts_b = diagonal_cuts(a, b, steps)
    found = [(np.array([], int),) * 2]
    for a_from, a_to, b_from, b_to in zip(cuts_a[:-1], cuts_a[1:], cuts_b[:-1], cuts_b[1:]):
        if a_from < a_to and b_from < b_to:
            part = b[b_from:b_to]
            at = np.searchsorted(part, a[a_from:a_to]).clip(max=len(part) - 1)
            same = np.flatnonzero(part[at] == a[a_from:a_to])
            found.append((a_from + same, b_from + at[same]))
    return tuple(np.concatenate(side) for side in zip(*found))


class Aligned:
    """The tokens of a batch of texts, one text after the other, and the places where both end."""

    def __init__(self, batch: pa.RecordBatch, lengths: tuple[np.ndarray, np.ndarray]):
        self.ids, self.offsets, ends = [], [], []
        for column, length in zip(("ids_a", "ids_b"), lengths):
            values = batch.column(column)
            ids = np.frombuffer(b"".join(values.to_pylist()), "<u2").astype(np.int64)
            self.ids.append(ids)
            self.offsets.append(np.concatenate([[0], np.cumsum(pc.binary_length(values).to_numpy() // 2)]))
            ends.append(np.cumsum(length[ids]))
        self.a, self.b = common_ends(*ends)
        self.pairs = (self.ids[0][self.a] << 16) + self.ids[1][self.b]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sums over the links of each text."""
        sums = np.concatenate([[0], np.cumsum(values)])
        return np.diff(sums[np.searchsorted(self.a, self.offsets[0])])

    def groups(self, shown: list[str]) -> list[str]:
        """Per text its groups, such as ``5,6|9;7|3,4``: ids of the first tokenizer, then of the second.

        ``shown`` has the text of every id followed by a comma, then by a bar, a semicolon
        and nothing.
        """
        size, (ids_a, ids_b) = len(shown) // 4, self.ids
        group_a = np.searchsorted(self.a, np.arange(len(ids_a)))  # also the number of groups that end before a token
        group_b = np.searchsorted(self.b, np.arange(len(ids_b)))
        code_a, code_b = ids_a.copy(), ids_b.copy()
        code_a[self.a] += size
        code_b[self.b] += 2 * size
        last = self.offsets[1][1:][np.diff(self.offsets[1]) > 0] - 1
        code_b[last] += size
        both = np.empty(len(ids_a) + len(ids_b), np.int64)
        both[np.arange(len(ids_a)) + np.concatenate([[0], self.b + 1])[group_a]] = code_a
        both[np.arange(len(ids_b)) + (self.a + 1)[group_b]] = code_b
        parts = list(map(shown.__getitem__, both.tolist()))
        cuts = (self.offsets[0] + self.offsets[1]).tolist()
        return ["".join(parts[i:j]) for i, j in zip(cuts, cuts[1:])]


def _lengths(byte_level: str, pieces: str) -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.array([len(t) for t in table]) for table in (byte_level_tokens(byte_level), piece_encoder(pieces).bytes))


def count_links(encoded: DataFrame, byte_level: str, pieces: str) -> DataFrame:
    """How often each pair of tokens is linked in the corpus: (pair, n), ``pair`` being a * 65,536 + b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, held = _lengths(byte_level, pieces), pd.Series(dtype=np.int64)
        for batch in batches:
            for part in slices(batch, "ids_a", IDS_BYTES):
                held = held.add(pd.Series(Aligned(part, lengths).pairs).value_counts(sort=False), fill_value=0)
        yield pa.RecordBatch.from_pydict({"pair": pa.array(held.index, pa.int64()), "n": pa.array(held.to_numpy().astype(np.int64))})

    return encoded.select("ids_a", "ids_b").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def align(docs: DataFrame, byte_level: str, pieces: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its groups of tokens, and how usual its links are in the corpus.

    Columns: the id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``n_best``
    (links that no other token of the first tokenizer has more often with the same token of
    the second), ``count_sum`` (of all links) and ``groups`` (see ``Aligned.groups``).
    """
    encoded = written(encode_both(docs, byte_level, pieces, id_col, text_col), "token-pairs")
    counts = count_links(encoded, byte_level, pieces).toPandas().sort_values("pair")  # bounded by the vocabularies
    best = counts["n"] == counts.groupby(counts["pair"] & 0xFFFF)["n"].transform("max")
    shared = encoded.sparkSession.sparkContext.broadcast((counts["pair"].to_numpy(), counts["n"].to_numpy(), best.to_numpy()))
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, (pairs, n, usual) = _lengths(byte_level, pieces), shared.value
        shown = [f"{i}{sign}" for sign in (",", "|", ";", "") for i in range(max(map(len, lengths)))]
        for batch in batches:
            for part in slices(batch, "ids_a", IDS_BYTES):
                found = Aligned(part, lengths)
                at = np.searchsorted(pairs, found.pairs)
                links = found.per_text(np.ones(len(at), np.int64))
                sums = [*map(np.diff, found.offsets), links, links, found.per_text(usual[at]), found.per_text(n[at])]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), *(pa.array(s.astype(np.int64)) for s in sums), pa.array(found.groups(shown), pa.string())],
                    [id_col, *names, "groups"])

    kind = encoded.schema[id_col].dataType.simpleString()
    return encoded.mapInArrow(run, f"`{id_col}` {kind}, {', '.join(f'{c} long' for c in names)}, groups string")
