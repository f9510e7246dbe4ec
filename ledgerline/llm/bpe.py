"""Byte-level BPE encoding and decoding.

The tokenizers library encodes; Arrow batches carry the texts. Pre-tokens never cross
the start of a space-led word, so a text is encoded as its words, each looked up in a
bounded cache of words already encoded: the library sees a frequent word once per
worker. Texts where a cut at spaces could fall inside a run of white space go to the
library whole.

A null text counts as an empty one and has no ids.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, pre_tokenizers

from ledgerline.llm.words import slices

# The split pattern published with byte-level BPE rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
INSIDE_SPACE_RUN = re.compile(r"\s (?!\S)")
CACHED_WORDS = 200_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: lines of base64 bytes and a number."""
    filesystem, local = pa.fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
    with filesystem.open_input_stream(local) as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f.read().splitlines()) if token}


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others for characters from 256 on.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


def tokenizer_from_ranks(ranks: dict[bytes, int]) -> Tokenizer:
    """A tokenizers BPE that merges by rank: any two tokens whose bytes join to a token merge."""
    shown = byte_characters()
    text = {token: "".join(map(shown.__getitem__, token)) for token in ranks}
    merges = [
        (text[token[:i]], text[token[i:]])
        for token in sorted(ranks, key=ranks.__getitem__)
        for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks
    ]
    tokenizer = Tokenizer(models.BPE({text[t]: r for t, r in ranks.items()}, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(PATTERN), "isolated"),
        pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
    ])
    tokenizer.decoder = decoders.ByteLevel()
    return tokenizer


class WordEncoder:
    """Encodes texts to the bytes of their ids, word by word."""

    def __init__(self, tokenizer: Tokenizer, dtype: str = "<u4", cached_words: int = CACHED_WORDS):
        tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.tokenizer, self.dtype, self.cached_words = tokenizer, dtype, cached_words
        self.known: dict[str, bytes] = {}
        shown_space = byte_characters()[ord(" ")]
        vocabulary = tokenizer.get_vocab()
        self.begins_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.begins_word[[i for token, i in vocabulary.items() if token.startswith(shown_space)]] = True

    def _bytes(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _learn(self, words: list[str]) -> None:
        """Cache words, which follow a space. One text holds many: a token with a space in front begins the next."""
        plain = [w for w in words if w and not w[0].isspace()]
        for at in range(0, len(plain), 1000):
            part = plain[at:at + 1000]
            ids = np.array(self.tokenizer.encode_batch_fast([" " + " ".join(part)], add_special_tokens=False)[0].ids)
            cuts = (np.append(np.flatnonzero(self.begins_word[ids]), len(ids)) * np.dtype(self.dtype).itemsize).tolist()
            raw = ids.astype(self.dtype).tobytes()
            self.known.update(zip(part, [raw[a:b] for a, b in zip(cuts, cuts[1:])], strict=True))
        others = [w for w in words if not w or w[0].isspace()]
        self.known.update(zip(others, self._bytes([" " + w for w in others])))

    def encode(self, text: str) -> bytes:
        if INSIDE_SPACE_RUN.search(text):
            return self._bytes([text])[0]
        # The first word has no space before it; the others are cached without theirs.
        first, *words = text.split(" ")
        head = self._bytes([first])[0] if first else b""
        known = self.known
        try:
            return head + b"".join(map(known.__getitem__, words))
        except KeyError:
            pass
        missing = [w for w in dict.fromkeys(words) if w not in known]
        if len(known) + len(missing) > self.cached_words:
            known.clear()
            missing = list(dict.fromkeys(words))
        self._learn(missing)
        return head + b"".join(map(known.__getitem__, words))


@functools.lru_cache(maxsize=1)
def encoder(path: str, dtype: str = "<u4", cached_words: int = CACHED_WORDS) -> WordEncoder:
    """The worker's encoder for a tokenizer file, ``.json`` or ``.tiktoken`` ranks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path.endswith(".json"):
        filesystem, local = pa.fs.FileSystem.from_uri(path if "://" in path else "file://" + os.path.abspath(path))
        with filesystem.open_input_stream(local) as f:
            return WordEncoder(Tokenizer.from_buffer(f.read()), dtype, cached_words)
    return WordEncoder(tokenizer_from_ranks(read_ranks(path)), dtype, cached_words)


@functools.lru_cache(maxsize=2)
def token_bytes(path: str) -> list[bytes]:
    """Bytes of each id of a rank file."""
    ranks = read_ranks(path)
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    return table


def encode(docs: DataFrame, path: str, text_col: str = "text", ids_col: str = "ids", spans_col: str | None = None,
           decoded_col: str | None = None) -> DataFrame:
    """Add the ids of each whole text as little-endian unsigned 32-bit integers.

    ``path`` is a rank file or tokenizer JSON that every executor can read. On request,
    and for rank files only, ``spans_col`` gets the characters [from, to) of every token,
    and ``decoded_col`` the bytes that the ids stand for. Columns of the added names are
    replaced.
    """
    added = {ids_col: F.lit(b"")}
    if spans_col:
        added[spans_col] = F.array(F.struct(F.lit(0).alias("from"), F.lit(0).alias("to")))
    if decoded_col:
        added[decoded_col] = F.lit(b"")
    kept = [c for c in docs.columns if c not in added]
    names = [*kept, *added]
    source = docs.select(*[F.col(f"`{c}`") for c in kept])
    schema = source.withColumns(added).schema
    span_type = pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(path)
        table = token_bytes(path) if spans_col or decoded_col else []
        for batch in batches:
            for part in slices(batch, text_col):
                ids = [enc.encode(t.as_py() or "") for t in part.column(text_col)]
                columns = [*map(part.column, kept), pa.array(ids, pa.binary())]
                if spans_col:
                    spans = [[{"from": a, "to": b} for a, b in token_spans(i, table)] for i in ids]
                    columns.append(pa.array(spans, span_type))
                if decoded_col:
                    columns.append(pa.array((_joined(i, table) for i in ids), pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, names)

    return source.mapInArrow(run, schema)


def _joined(ids: bytes, table: list[bytes]) -> bytes:
    return b"".join(map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def decode(encoded: DataFrame, path: str, ids_col: str = "ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that the ids of ``encode`` stand for.

    A character whose bytes lie in two tokens comes back whole, as all bytes of a text
    are joined before anything reads them as characters.
    """
    kept = [c for c in encoded.columns if c != bytes_col]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = token_bytes(path)
        for batch in batches:
            for part in slices(batch, ids_col):
                out = pa.array((_joined(ids.as_py() or b"", table) for ids in part.column(ids_col)), pa.binary())
                yield pa.RecordBatch.from_arrays([*map(part.column, kept), out], [*kept, bytes_col])

    source = encoded.select(*[F.col(f"`{c}`") for c in kept])
    return source.mapInArrow(run, source.withColumn(bytes_col, F.lit(b"")).schema)


def token_spans(ids: bytes, table: list[bytes]) -> list[tuple[int, int]]:
    """Characters [from, to) that each token touches; tokens that split one share it."""
    spans, at = [], 0
    for token in map(table.__getitem__, np.frombuffer(ids, "<u4").tolist()):
        begins = sum(byte & 0xC0 != 0x80 for byte in token)
        inside = bool(token) and token[0] & 0xC0 == 0x80  # goes on with the character before
        spans.append((at - inside, at + begins))
        at += begins
    return spans
