"""Passages of ``LENGTH`` bytes or more that several documents share.

A byte is repeated when a string of ``LENGTH`` bytes covers it that also starts in a document
with a smaller id. Every such string is found, and compared byte for byte:

1. Each string of ``LENGTH`` bytes is named by the least hash of the ``PIECE``-byte pieces in it, so
   equal strings have one name. Neighbouring strings of one name form a segment.
2. Names are counted. A bit table of fixed size keeps the ones that occur more than once;
   segments of all other names can repeat nothing.
3. Equal segments are combined, keeping the smallest document id. Segments that differ but
   have strings of one hash are split into shards, each sorted into its Burrows-Wheeler transform. The transforms
   are merged by refining how their rows interleave: each step sorts all rows by one more
   character without comparing suffixes, and after ``LENGTH`` steps the rows still together
   are the equal strings. Segments of a name that occurs more than ``CROWD`` times may be too many
   for one task; their strings are grouped one by one instead, over all tasks.
4. Every segment, found by a 64-bit hash, learns the smallest document id of each of its
   strings, and the repeated bytes of a document follow.

A null text counts as an empty one. Rows without an id keep all their bytes and remove none.
Rows that share an id do not repeat each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.storage import has_repeated_ids, written
from ledgerline.llm.words import MULTIPLIER, chunks, mixed

LENGTH = 50
PIECE = 24  # a multiple of 8
STRINGS = 32  # at most so many strings in a segment
TABLE_BITS = 28
RANGE_BYTES = 16 << 20
SHARDS = 4
CROWD = 1 << 15
PLACE_BITS = 36  # of a byte in its text; the bits above may hold part of the text's hash


def _segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Name, text number, first byte in the text and number of strings of each segment."""
    joined = np.frombuffer(b"".join(texts) + b"\0" * 16, np.uint8)
    lengths = np.array([len(t) for t in texts])
    ends = np.cumsum(lengths)
    strings = int(ends[-1]) - LENGTH + 1
    if strings <= 0:
        return (np.array([], np.uint64), *(np.array([], int),) * 3)
    eights = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    pieces = strings + LENGTH - PIECE
    least = eights[:pieces] * MULTIPLIER
    for at in range(8, PIECE, 8):
        least += eights[at:at + pieces]
        least *= MULTIPLIER
    least = mixed(least)
    span = 1
    while 2 * span <= LENGTH - PIECE + 1:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    rest = LENGTH - PIECE + 1 - span
    least = np.minimum(least[:len(least) - rest], least[rest:])[:strings]
    change = np.ones(strings, bool)
    change[1:] = least[1:] != least[:-1]
    begins = ends - lengths
    change[begins[begins < strings]] = True
    first = np.flatnonzero(change)
    of = np.searchsorted(ends, first, side="right")
    count = np.minimum(np.append(first[1:], strings), ends[of] - LENGTH + 1) - first  # within the text
    parts = np.maximum(-(-count // STRINGS), 0)
    at = STRINGS * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    first, of, count = np.repeat(first, parts) + at, np.repeat(of, parts), np.minimum(np.repeat(count, parts) - at, STRINGS)
    # Least hashes are small numbers; hashed again they fill all ranges evenly.
    return mixed(least[first] + MULTIPLIER), of, first - begins[of], count


def _encoded(batch: pa.RecordBatch) -> Iterator[bytes]:
    return ((t.as_py() or "").encode() for t in batch.column("text"))


def repeated_names(rows: DataFrame, bits: int, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """A bit for every segment name that occurs more than once, by the first bits of its hash.

    Also the first ``bits`` + 32 bits of the names that occur more than ``crowd`` times, sorted.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(_encoded(batch)):
                names = np.sort(_segments(texts)[0])
                if len(names):
                    ranges = names >> np.uint64(64 - bits)
                    cuts = np.searchsorted(ranges, np.arange((1 << bits) + 1, dtype=np.uint64))
                    short, used = (names >> np.uint64(32 - bits)).astype("<u4"), np.flatnonzero(np.diff(cuts))
                    yield pa.RecordBatch.from_pydict({
                        "range": pa.array(used, pa.int32()),
                        "names": pa.array([short[cuts[r]:cuts[r + 1]].tobytes() for r in used], pa.binary())})

    size = 1 << (TABLE_BITS - bits)

    def combine(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        names = np.sort(np.frombuffer(b"".join(frame["names"]), "<u4"))
        table = np.zeros(size, bool)
        table[names[1:][names[1:] == names[:-1]] >> np.uint32(32 - (TABLE_BITS - bits))] = True
        crowded = np.unique(names[crowd:][names[crowd:] == names[:-crowd]])
        return pd.DataFrame({"range": [key[0]], "bits": [np.packbits(table).tobytes()], "crowded": [crowded.tobytes()]})

    found, often = np.zeros((1 << bits, size // 8), np.uint8), [np.array([], np.uint64)]
    counted = rows.select("text").mapInArrow(count, "range int, names binary")
    for row in counted.groupBy("range").applyInPandas(combine, "range int, bits binary, crowded binary").toLocalIterator():
        found[row["range"]] = np.frombuffer(row["bits"], np.uint8)
        often.append((np.uint64(row["range"]) << np.uint64(32)) + np.frombuffer(row["crowded"], "<u4"))
    return found.ravel(), np.sort(np.concatenate(often))


def _shared_segments(rows: DataFrame, table: np.ndarray, often: np.ndarray, bits: int) -> DataFrame:
    """Segments whose name occurs more than once: (name, id, start, segment, crowded)."""
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, at = batch.column("id").to_numpy(zero_copy_only=False), 0
            texts_tags = batch.column("tag").to_numpy()
            for texts in chunks(_encoded(batch)):
                names, of, start, strings = _segments(texts)
                bit = names >> np.uint64(64 - TABLE_BITS)
                kept = (shared.value[bit >> np.uint64(3)] >> (np.uint64(7) - (bit & np.uint64(7))).astype(np.uint8)) & 1 == 1
                names, of, start, strings = (x[kept] for x in (names, of, start, strings))
                ends = (start + strings + LENGTH - 1).tolist()
                yield pa.RecordBatch.from_pydict({
                    "name": pa.array(names.view(np.int64)), "id": pa.array(ids[at + of], pa.int64()),
                    "start": pa.array(start + texts_tags[at + of], pa.int64()),
                    "segment": pa.array([texts[t][a:b] for t, a, b in zip(of.tolist(), start.tolist(), ends)], pa.binary()),
                    "crowded": np.isin(names >> np.uint64(32 - bits), often)})
                at += len(texts)

    return rows.where("id IS NOT NULL").mapInArrow(run, "name long, id long, start long, segment binary, crowded boolean")


def transform(segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of distinct, sorted strings, and the suffix of each row.

    Symbols are bytes plus one; 0 ends a string and precedes its first byte. Suffixes are
    numbered through the strings with their ends.
    """
    lengths = np.array([len(s) + 1 for s in segments])
    ends = np.cumsum(lengths) - 1
    symbols = np.frombuffer(b"\0".join(segments) + b"\0", np.uint8).astype(np.int64) + 1
    symbols[ends] = 0
    rank = symbols + len(segments)
    rank[ends] = np.arange(len(segments))
    step = 1
    while step < lengths.max():
        after = np.minimum(np.arange(len(rank)) + step, np.repeat(ends, lengths))  # beyond the end all is decided
        key = rank * (len(rank) + 258) + rank[after]
        order = np.argsort(key, kind="stable")
        rank = np.empty_like(order)
        rank[order] = np.concatenate([[0], np.cumsum(np.diff(key[order]) > 0)])
        step *= 2
    rows = np.argsort(rank, kind="stable")
    before = np.concatenate([[0], symbols[:-1]])
    return before[rows].astype(np.uint16), rows.astype(np.int32)


def merge(transforms: list[np.ndarray], steps: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """Interleave transforms so that rows are sorted by their first ``steps`` characters.

    Returns from which transform each merged row comes (a transform's rows keep their
    order), and whether it differs from the row before within these characters.
    """
    source = np.repeat(np.arange(len(transforms), dtype=np.uint8), [len(t) for t in transforms])
    used, symbols = np.unique(np.concatenate(transforms), return_inverse=True)
    symbols = symbols.astype(np.uint8 if len(used) <= 256 else np.uint16)  # few symbols sort faster
    group = np.zeros(len(source), np.int32)
    starts = np.zeros(len(source), bool)
    for _ in range(steps):
        now = np.empty_like(symbols)
        now[np.argsort(source, kind="stable")] = symbols
        order = np.argsort(now, kind="stable")
        source, group, now = source[order], group[order], now[order]
        starts = np.concatenate([[True], (now[1:] != now[:-1]) | (group[1:] != group[:-1])])
        group = np.cumsum(starts, dtype=np.int32)
    return source, starts


def smallest_ids(segments: list[bytes], ids: np.ndarray) -> list[np.ndarray]:
    """For each string in each distinct segment the smallest id of a segment that has it."""
    order = np.array(sorted(range(len(segments)), key=segments.__getitem__))
    shards = [order[k::SHARDS] for k in range(SHARDS) if len(order[k::SHARDS])]
    parts = [transform([segments[i] for i in shard]) for shard in shards]
    source, starts = merge([p[0] for p in parts])
    by_source = np.argsort(source, kind="stable")
    lengths = np.array([len(segments[i]) for i in np.concatenate(shards)])
    begins = np.concatenate([[0], np.cumsum(lengths + 1)])
    shard_begins = np.cumsum([0] + [len(p[1]) for p in parts])
    suffix = np.empty(len(source), np.int64)
    suffix[by_source] = np.concatenate([p[1] + b for p, b in zip(parts, shard_begins)])
    of = np.repeat(np.arange(len(lengths)), lengths + 1)[suffix]
    owner = ids[np.concatenate(shards)][of]
    first = np.flatnonzero(starts)
    least = np.empty(len(source), np.int64)
    least[suffix] = np.repeat(np.minimum.reduceat(owner, first), np.diff(first, append=len(source)))
    found = [np.array([], np.int64)] * len(segments)
    for place, i in enumerate(np.concatenate(shards).tolist()):
        found[i] = least[begins[place]:begins[place] + lengths[place] - LENGTH + 1]
    return found


def may_share(segments: list[bytes]) -> np.ndarray:
    """Whether a segment has a string whose hash occurs in another one as well."""
    joined = np.frombuffer(b"".join(segments) + b"\0" * LENGTH, np.uint8)
    eights = np.ndarray((len(joined) - 7,), "<u8", joined, strides=(1,))
    strings = np.array([len(x) - LENGTH + 1 for x in segments])
    of = np.repeat(np.arange(len(segments)), strings)
    at = np.arange(len(of)) + of * (LENGTH - 1)
    hashes = np.zeros(len(at), np.uint64)
    for k in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        hashes = (hashes ^ eights[at + k]) * MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    order = np.argsort(hashes)
    same = np.concatenate([[False], hashes[order[1:]] == hashes[order[:-1]], [False]])
    found = np.zeros(len(segments), bool)
    found[of[order[same[1:] | same[:-1]]]] = True
    return found


def _owners(group: pa.Table) -> pa.Table:
    """Segments that something repeats: their smallest id, and the smallest of each string where these differ.

    Crowded segments stay as they are.
    """
    crowded = group.filter(group["crowded"])
    group = group.filter(pc.invert(group["crowded"]))
    ids = group["id"].to_numpy()
    useful, owners = group["n"].to_numpy() > 1, {}
    _, name, count = np.unique(group["name"].to_numpy(), return_inverse=True, return_counts=True)
    rest = np.flatnonzero(count[name] > 1)  # other segments have the same name
    if len(rest):
        segments = group["segment"].take(pa.array(rest)).to_pylist()
        near = np.flatnonzero(may_share(segments))
        if len(near):
            rest = rest[near]
            for i, least in zip(rest.tolist(), smallest_ids([segments[k] for k in near], ids[rest])):
                if (least < ids[i]).any():
                    owners[i], useful[i] = least, True
    rows = np.flatnonzero(useful)
    found = pa.table({
        "digest": group["digest"].take(pa.array(rows)), "first": pa.array(ids[rows], pa.int64()),
        "owners": pa.array([owners.get(i) for i in rows.tolist()], pa.list_(pa.int64())),
        "n": pa.nulls(len(rows), pa.int64()), "segment": pa.nulls(len(rows), pa.binary())})
    return pa.concat_tables([found, pa.table({
        "digest": crowded["digest"], "first": crowded["id"], "owners": pa.nulls(len(crowded), pa.list_(pa.int64())),
        "n": crowded["n"], "segment": crowded["segment"].cast(pa.binary())})])


def _crowd_owners(segments: DataFrame) -> DataFrame:
    """What ``_owners`` finds, for crowded segments: each string is grouped on its own."""
    count = F.octet_length("segment") - (LENGTH - 1)
    each = F.transform(F.sequence(F.lit(1), count), lambda at: F.substring("segment", at, LENGTH))
    strings = segments.select("digest", "first", F.posexplode(each).alias("place", "string"))
    least = strings.groupBy("string").agg(F.min("first").alias("least"), F.max("first").alias("most")).where("least < most")
    places = strings.join(least, "string").where("least < first").groupBy("digest").agg(
        F.map_from_entries(F.collect_list(F.struct("place", "least"))).alias("places"))  # at most STRINGS
    owner = F.transform(F.sequence(F.lit(0), count - 1), lambda at: F.coalesce(F.try_element_at("places", at), "first"))
    return segments.join(places, "digest", "left").where("n > 1 OR places IS NOT NULL").select(
        "digest", "first", F.when(F.col("places").isNotNull(), owner).alias("owners"))


def _covered(repeats: pa.ListArray, lengths: np.ndarray) -> np.ndarray:
    """Which bytes of texts of these lengths, one after the other, lie in repeated strings."""
    of = np.repeat(np.arange(len(lengths)), pc.fill_null(pc.list_value_length(repeats), 0).to_numpy())
    start, strings, owned = repeats.flatten().flatten()
    start, strings = start.to_numpy(), strings.to_numpy()
    whole = owned.is_null().to_numpy(zero_copy_only=False)
    sizes = pc.fill_null(pc.list_value_length(owned), 0).to_numpy()
    single = np.flatnonzero(owned.flatten().to_numpy(zero_copy_only=False))  # strings of partly repeated segments
    segment = np.repeat(np.arange(len(sizes)), sizes)[single]
    first = np.concatenate([start[whole], start[segment] + single - (np.cumsum(sizes) - sizes)[segment]])
    until = first + LENGTH + np.concatenate([strings[whole] - 1, np.zeros(len(single), int)])
    of = np.concatenate([of[whole], of[segment]])
    inside = until <= lengths[of]
    begins = (np.cumsum(lengths) - lengths)[of]
    total = int(lengths.sum()) + 1
    change = np.bincount((begins + first)[inside], minlength=total) - np.bincount((begins + until)[inside], minlength=total)
    return np.cumsum(change)[:-1] > 0


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the repeats of whole batches of documents at once."""
    for batch in batches:
        at = 0
        for texts in chunks(_encoded(batch)):
            part = batch.slice(at, len(texts))
            at += len(texts)
            lengths = np.array([len(t) for t in texts])
            ends = np.cumsum(lengths)
            gone = _covered(part.column("repeats"), lengths)
            begins = np.diff(gone.astype(np.int8), prepend=np.int8(0)) == 1
            inner = (ends - lengths)[lengths > 0]
            begins[inner] = gone[inner]  # a run ends with its document

            def per_text(flags: np.ndarray) -> np.ndarray:
                sums = np.concatenate([[0], np.cumsum(flags)])
                return sums[ends] - sums[ends - lengths]

            removed = per_text(gone)
            offsets = np.concatenate([[0], np.cumsum(lengths - removed)]).astype(np.int32)
            kept = np.frombuffer(b"".join(texts), np.uint8)[~gone]
            yield pa.RecordBatch.from_arrays([
                part.column("id"), pa.array(lengths), pa.array(removed), pa.array(per_text(begins)),
                pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(kept)]),
            ], ["id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document without its repeated bytes.

    Columns: the id, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and ``kept``,
    the bytes left.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    # Repeats are brought back to their documents by id; a tag tells texts that share one apart.
    tagged = has_repeated_ids(rows, "id")
    tag = F.shiftleft(F.shiftrightunsigned(F.xxhash64("text"), PLACE_BITS + 1), PLACE_BITS) if tagged else F.lit(0).cast("long")
    rows = rows.withColumn("tag", tag)
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(6, (size // RANGE_BYTES).bit_length()), 16)
    table, often = repeated_names(rows, bits, CROWD)
    shared = _shared_segments(rows, table, often, bits)
    digest = F.xxhash64("segment").alias("digest")
    segments = shared.groupBy("name", "segment").agg(F.min("id").alias("id"), F.count("*").alias("n"), F.first("crowded").alias("crowded")).select("*", digest)
    group = F.shiftrightunsigned(F.when(F.col("crowded"), F.xxhash64("segment")).otherwise(F.col("name")), 64 - bits)
    found = written(segments.groupBy(group).applyInArrow(
        _owners, "digest long, first long, owners array<long>, n long, segment binary"), "owners")
    owners = found.where("segment IS NULL").select("digest", "first", "owners")
    if len(often):
        owners = owners.unionByName(_crowd_owners(found.where("segment IS NOT NULL")))
    strings = F.octet_length("segment").cast("long") - (LENGTH - 1)
    removed = (
        shared.select("id", "start", strings.alias("strings"), digest).join(owners, "digest")
        .withColumn("owned", F.transform("owners", lambda x: x < F.col("id")))
        .where(F.coalesce(F.exists("owned", lambda x: x), F.col("first") < F.col("id")))
        .groupBy("id").agg(F.collect_list(F.struct("start", "strings", "owned")).alias("repeats"))  # at most the document's strings
    )
    found = rows.join(removed, "id", "left")
    if tagged:
        own = F.filter("repeats", lambda r: F.shiftright(r.start, PLACE_BITS) == F.shiftright("tag", PLACE_BITS))
        place = F.lit((1 << PLACE_BITS) - 1)
        found = found.withColumn("repeats", F.transform(own, lambda r: r.withField("start", r.start.bitwiseAND(place))))
    cleaned = found.mapInArrow(_cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return cleaned.withColumnRenamed("id", id_col)
