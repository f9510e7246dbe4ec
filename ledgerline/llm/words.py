"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A batch of texts is one byte array; words are spans of it. All functions work on whole
arrays, so Python never loops over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
CHUNK_BYTES = 4 << 20


def byte_classes(**classes: bytes) -> np.ndarray:
    """A table byte -> class number: 0, or 1, 2, ... in the order given."""
    table = np.zeros(256, np.uint8)
    for number, members in enumerate(classes.values(), 1):
        table[list(members)] = number
    return table


#: Everything but ASCII white space belongs to a word.
WORD = byte_classes(word=bytes(b for b in range(256) if b not in b" \t\n\v\f\r"))


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def chunks(texts: Iterable[bytes], limit: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """Lists of whole texts of about ``limit`` bytes; a longer text comes alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def slices(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Whole rows of ``batch`` with about ``limit`` bytes in ``column``; a longer value comes alone."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(), dtype=np.int64)
    at = 0
    while at < len(sizes):
        before = sizes[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield batch.slice(at, until - at)
        at = until


def spans(texts: list[bytes], classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes of one non-zero class.

    Returns the joined bytes (with 8 more at the end), each run's start and length, and
    per text the number of runs before it, with the total at the end.
    """
    joined = np.frombuffer(b"\0".join(texts) + b"\0" * 9, np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts]) - 1
    kind = classes[joined]
    kind[ends] = 0  # the byte between two texts
    kind[ends[-1]:] = 0
    changes = np.flatnonzero(np.diff(kind, prepend=np.uint8(0)))
    begins = kind[changes] > 0
    following = np.append(changes[1:], len(kind))
    starts = changes[begins]
    return joined, starts, following[begins] - starts, np.concatenate([[0], np.searchsorted(starts, ends)])


def span_hashes(joined: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, read eight at a time."""
    eights = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    hashes = mixed(lengths.astype(np.uint64) + MULTIPLIER)
    at, left, rows = starts.copy(), lengths.copy(), np.arange(len(starts))
    while len(rows):
        value = eights[at]
        short = left < 8
        value[short] &= (np.uint64(1) << (left[short].astype(np.uint64) * np.uint64(8))) - np.uint64(1)
        hashes[rows] = mixed((hashes[rows] ^ value) * MULTIPLIER)
        more = left > 8
        at, left, rows = at[more] + 8, left[more] - 8, rows[more]
    return hashes


def word_hashes(texts: list[bytes], classes: np.ndarray = WORD) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and per text the number of words before it (total at the end)."""
    joined, starts, lengths, offsets = spans(texts, classes)
    return span_hashes(joined, starts, lengths), offsets


def shingle_sets(texts: list[bytes], size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct ``size``-word shingles as hashes, ascending within a text.

    A text of fewer words is one shingle, one without words has none. Returns the hashes
    and per text the number of hashes before it (total at the end).
    """
    words, offsets = word_hashes(texts)
    counts = np.diff(offsets)
    joined = np.zeros(len(words), np.uint64)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    for k in range(size):
        joined = joined * MULTIPLIER + padded[k:k + len(words)]
    last = np.repeat(offsets[1:], counts)
    inside = np.arange(len(words)) + size <= last
    # The whole of a short text, hashed with its number of words.
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        at, value = offsets[row], np.zeros(1, np.uint64)
        for word in words[at:offsets[row + 1]]:
            value = value * MULTIPLIER + word
        joined[at], inside[at] = (value + np.uint64(counts[row]))[0], True
    hashes, of = mixed(joined[inside]), np.repeat(np.arange(len(texts)), counts)[inside]
    order = np.lexsort((hashes, of))
    hashes, of = hashes[order], of[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (of[1:] != of[:-1])
    return hashes[first], np.concatenate([[0], np.cumsum(np.bincount(of[first], minlength=len(texts)))])
