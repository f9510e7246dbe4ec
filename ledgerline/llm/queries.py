"""One runnable function ``(spark, folder)`` for each corpus operator.

The folder holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    alignment,
    bpe,
    domain_scores as domains,
    exact_dedup,
    jaccard_join,
    language_id,
    mixing,
    packing,
    passages,
    quality,
    storage,
    token_files,
    top_k,
)

BROADCAST_IDS = 5_000_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix of all sources takes from each document."""
    return mixing.mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the newest document with the same text, which stays."""
    return exact_dedup.duplicate_groups(_table(spark, folder, "documents"), keep="largest")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest of all other vectors for every vector whose id 20 divides."""
    vectors = _table(spark, folder, "embeddings")
    return top_k.top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def token_files_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents and describe each document as read back."""
    out = storage.new_folder(spark, "tokens")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    token_files.write_tokens(_table(spark, folder, "documents"), out, tokenizer, end_id=0, vocabulary=50_257)
    read = token_files.read_documents(spark, out, token_files.ids_crc32, "long")
    return read.withColumnRenamed("value", "ids_crc32")


def _multilingual_ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _ids_digest() -> list[Column]:
    return [(F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256")]


def byte_bpe_ids(docs: DataFrame) -> DataFrame:
    """Each text's token ids, their number and a digest of them."""
    return bpe.encode(docs.select("doc_id", "text"), _multilingual_ranks()).select("doc_id", *_ids_digest(), "ids")


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; the digests of both."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    coded = bpe.encode(docs, _multilingual_ranks(), decoded_col="decoded")
    return coded.select("doc_id", *_ids_digest(), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of shingles and the group of near copies it belongs to."""
    return jaccard_join.similar_documents(_table(spark, folder, "documents"))


def _remainder(n: int) -> Column:
    """A fold number from the document id: crc32 of its digits modulo ``n``."""
    return F.crc32(F.col("doc_id").cast("string")) % n


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the labelled documents."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    models = language_id.train(docs.where(_remainder(4) != 2))
    return language_id.identify(docs.select("doc_id", "text"), models).select(
        "doc_id", (_remainder(4) == 2).alias("held_out"), "lang_pred", "score", "accepted")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality, learnt from four fifths of the labels."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.train(docs, _table(spark, folder, "labels").where(_remainder(5) != 0))
    return quality.score(docs, weights).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def domain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much more each document resembles the ones labelled good than all documents."""
    good = _table(spark, folder, "labels").where("quality = 1 AND toxic = 0").select("doc_id")
    good = storage.written(good, "good-ids")
    few = good.count() <= BROADCAST_IDS
    # Distinct, they cannot repeat a document, so Spark leaves the join out where only texts are read.
    good = good.distinct().withColumn("target", F.lit(True))
    if few:
        good = F.broadcast(good)  # or the join would move all texts
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return domains.domain_scores(docs.join(good, "doc_id", "left"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that an earlier document has."""
    return passages.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 4,096."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(_table(spark, folder, "documents"), tokenizer, end_id=1, capacity=4096)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=4096)


def aligned_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer cut each document, group by group."""
    tokenizers = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = alignment.align(_table(spark, folder, "documents"), *tokenizers)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return aligned.select("*", digest.alias("groups_sha256")).drop("groups")
