"""Packing of tokenised documents into training sequences of a fixed length.

Every document becomes the ids of its text and an end id. One longer than a sequence is
cut into pieces that fill whole sequences, and a shorter last piece. Pieces are then packed
by bounded-space best fit: they arrive in an order that depends on a hash alone, and each
goes into the open sequence that it leaves the least room in. At most ``OPEN`` sequences
are open; when a piece fits in none of them and no more may be opened, the fullest one is
closed. Open sequences are kept by their free space, and a bit set of the spaces in use
finds the right one at once.

Pieces are dealt out evenly, about ``PIECES_A_TASK`` to a task, so each task leaves a few
sequences partly filled among thousands. A null or empty text is packed as its end id.
"""

from __future__ import annotations

import functools
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerline.llm.bpe import byte_characters
from ledgerline.llm.storage import read_file, written
from ledgerline.llm.words import slices

OPEN = 64
PIECES_A_TASK = 1 << 15
CACHED_WORDS = 1_000_000


class WordIds(dict):
    """Ids of words, as bytes; a word is encoded when it is first asked for.

    For tokenizers that drop white space and part letters from other signs: runs of
    letters go to the model at once, other words through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, most: int):
        super().__init__({"": b""})
        self.tokenizer, self.model, self.most = tokenizer, tokenizer.model, most
        self.shown = str.maketrans({chr(b): c for b, c in byte_characters().items()})

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
            self[""] = b""
        if word[-1] in ".,;:!?" and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1]]
        elif word.isalpha() and unicodedata.is_normalized("NFC", word):
            letters = word if word.isascii() else word.encode().decode("latin-1").translate(self.shown)
            ids = b"".join([t.id.to_bytes(4, "little") for t in self.model.tokenize(letters)])
        else:
            ids = self.whole(word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts to the bytes of their ids, word by word where the tokenizer allows it."""

    def __init__(self, tokenizer: Tokenizer, cached_words: int = CACHED_WORDS):
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.words = WordIds(tokenizer, cached_words)
        self.by_word = self.words.whole("Two b.") == b"".join(self.words[w] for w in ("two", "b."))

    def encode(self, text: str) -> bytes:
        if not self.by_word or "Σ" in text:  # the only letter whose lower case depends on its place
            return self.words.whole(text)
        return b"".join(map(self.words.__getitem__, text.lower().replace("\n", " ").split(" ")))


@functools.lru_cache(maxsize=1)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(Tokenizer.from_buffer(read_file(path)))


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per piece: the document's id, ``piece`` from 0, ``start``, ``length`` and ``ids``.

    ``start`` is the number of the document's ids before the piece; ``ids`` are
    little-endian unsigned 32-bit integers. ``tokenizer`` is a tokenizers file that every
    executor can read.
    """
    end, width = np.array([end_id], "<u4").tobytes(), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer)
        for batch in batches:
            for part in slices(batch, "text"):
                documents = [encoder.encode(t.as_py() or "") + end for t in part.column("text")]
                counts = np.array([-(-len(d) // width) for d in documents])
                of = np.repeat(np.arange(len(documents)), counts)
                piece = np.arange(len(of)) - np.repeat(np.cumsum(counts) - counts, counts)
                ids = [documents[d][width * k:width * (k + 1)] for d, k in zip(of.tolist(), piece.tolist())]
                yield pa.RecordBatch.from_pydict({
                    "id": part.column("id").take(pa.array(of)), "piece": pa.array(piece, pa.int32()),
                    "start": piece * capacity, "length": np.array([len(i) // 4 for i in ids], np.int64),
                    "ids": pa.array(ids, pa.binary())})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)


class BestFit:
    """Bounded-space best fit of lengths, one after the other."""

    def __init__(self, capacity: int, most_open: int = OPEN):
        self.capacity, self.most_open = capacity, most_open
        self.spaces = 0  # bit n is set when an open sequence has room for exactly n more
        self.open: dict[int, list[int]] = {}
        self.opened = self.sequences = 0

    def _take(self, space: int) -> int:
        sequences = self.open[space]
        if len(sequences) == 1:
            self.spaces ^= 1 << space
        self.opened -= 1
        return sequences.pop()

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to, and its place there."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.opened == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # closed for good
            space, sequence = self.capacity, self.sequences
            self.sequences += 1
        left = space - length
        if left:
            self.open.setdefault(left, []).append(sequence)
            self.spaces |= 1 << left
            self.opened += 1
        return sequence, self.capacity - space


def pack(pieces: DataFrame, capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """Add to each piece the ``sequence_id`` it goes to and its ``offset`` there.

    ``pieces`` may have any columns, such as the ids; lengths are from 1 to ``capacity``.
    Columns of the added names are replaced. The pieces of a sequence have no gap between
    them, and sequences hold nothing else.
    """
    added = ["sequence_id", "offset"]
    pieces = written(pieces.drop(*added), "pieces")
    tasks = max(1, -(-pieces.count() // PIECES_A_TASK))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, first = BestFit(capacity), TaskContext.get().partitionId() << 33
        for batch in batches:
            placed = np.array([packer.place(n) for n in batch.column(length_col).to_pylist()], np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(placed[:, 0] + first), pa.array(placed[:, 1].copy())], [*batch.schema.names, *added])

    # The same order in every attempt of a task; rows that tie are alike.
    keys = [F.col(f"`{c}`") for c, kind in pieces.dtypes if kind != "binary"]
    dealt = pieces.repartition(tasks).sortWithinPartitions(F.xxhash64(*keys), *keys)
    return dealt.mapInArrow(run, pieces.withColumns({c: F.lit(0).cast("long") for c in added}).schema)
