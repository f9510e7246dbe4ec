"""Token ids of a corpus as flat binary files.

A corpus is a folder of shards, ordered by document id. Each shard has three files of
little-endian integers that can be memory-mapped:

* ``<shard>.ids``: the ids of all its documents, one after the other, as unsigned
  16-bit integers, or 32-bit ones when the vocabulary needs them;
* ``<shard>.offsets``: where each document starts in it, and its end, as unsigned
  64-bit integers;
* ``<shard>.docs``: the document ids, as signed 64-bit integers (the least one stands
  for null).

The table ``index`` beside them names the shards that count, with their number of
documents and ids and the ids before them in the corpus. An attempt of a task that did
not finish leaves files that the index does not name.

A null text counts as an empty one. Rows with a null id come first; rows that share an
id are ordered by text.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.bpe import encoder

NULL_ID = np.iinfo("<i8").min
SHARD_TEXT_BYTES = 32 << 20
CACHED_WORDS = 1_000_000


def _open_folder(folder: str) -> tuple[pa.fs.FileSystem, str]:
    return pa.fs.FileSystem.from_uri(folder if "://" in folder or folder.startswith("file:") else f"file://{folder}")


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, vocabulary: int = 1 << 16,
                 id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text, append ``end_id``, and write the corpus to ``folder``.

    ``folder`` must be new and on storage that all executors reach. Each range of
    document ids is one task, which streams its ids to its shard.
    """
    dtype = "<u2" if vocabulary <= 1 << 16 else "<u4"
    end = np.array([end_id], dtype).tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _open_folder(folder)
        filesystem.create_dir(root, recursive=True)
        enc, shard = encoder(tokenizer, dtype, CACHED_WORDS), uuid.uuid4().hex
        lengths, keys = [], []
        with filesystem.open_output_stream(f"{root}/{shard}.ids") as out:
            for batch in batches:
                keys.append(batch.column("id").fill_null(NULL_ID).to_numpy(zero_copy_only=False))
                for text in batch.column("text"):
                    ids = enc.encode(text.as_py() or "")
                    out.write(ids)
                    out.write(end)
                    lengths.append(len(ids) // len(end) + 1)
        if lengths:
            offsets = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
            for name, values in (("offsets", offsets), ("docs", np.concatenate(keys).astype("<i8"))):
                with filesystem.open_output_stream(f"{root}/{shard}.{name}") as out:
                    out.write(values.tobytes())
            yield pa.RecordBatch.from_pylist([{"shard": shard, "first": int(keys[0][0]), "documents": len(lengths), "ids": int(offsets[-1])}])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    size = rows.select(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = (
        rows.repartitionByRange(max(1, -(-size // SHARD_TEXT_BYTES)), "id").sortWithinPartitions("id", "text")
        .mapInArrow(run, "shard string, first long, documents long, ids long")
    )
    shards.withColumn("width", F.lit(len(end))).write.parquet(f"{folder}/index")


def shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """The shards in order with ``start``, the ids of all shards before: one row per shard."""
    before = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/index").withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_documents(spark: SparkSession, folder: str, summary: Callable[[np.ndarray], object], returns: str) -> DataFrame:
    """Read a corpus back: per document ``doc_id``, ``start``, ``n_tokens`` and ``value``.

    ``summary`` gets the ids of one document as unsigned 32-bit integers and gives its
    value, of the Spark type ``returns``. Local shards are memory-mapped.
    """
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filesystem, root = _open_folder(folder)
        local = isinstance(filesystem, pa.fs.LocalFileSystem)

        def load(name: str, dtype: str) -> np.ndarray:
            if local:
                return np.memmap(f"{root}/{name}", dtype, "r")
            with filesystem.open_input_file(f"{root}/{name}") as f:
                return np.frombuffer(f.read(), dtype)

        for frame in frames:
            for shard in frame.itertuples():
                offsets, keys = load(f"{shard.shard}.offsets", "<u8").astype("int64"), load(f"{shard.shard}.docs", "<i8")
                ids = load(f"{shard.shard}.ids", f"<u{shard.width}")
                for at in range(0, len(keys), 4096):
                    rows = range(at, min(at + 4096, len(keys)))
                    yield pd.DataFrame({
                        "doc_id": pd.array([None if keys[i] == NULL_ID else int(keys[i]) for i in rows], "Int64"),
                        "start": offsets[rows.start:rows.stop] + shard.start,
                        "n_tokens": np.diff(offsets[rows.start:rows.stop + 1]),
                        "value": [summary(ids[offsets[i]:offsets[i + 1]].astype("<u4")) for i in rows],
                    })

    shards = shard_index(spark, folder)
    spread = shards.repartition(max(1, shards.count()), "shard")
    return spread.mapInPandas(run, f"doc_id long, start long, n_tokens long, value {returns}")


def ids_crc32(ids: np.ndarray) -> int:
    """Unsigned crc32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4", copy=False).tobytes())
