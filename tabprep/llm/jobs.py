"""The training-data jobs: each reads its table under ``data_dir`` and returns one row per input row or match."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import (
    cover_tree,
    document_tree,
    exact_topk,
    mixing,
    packing,
    projection_forest,
    repeated_spans,
    secret_scan,
    sharding,
    shingle_join,
    toxicity,
    warc,
    whitening,
)
from tabprep.sources.storage import new_output_path
from tabprep.sources.tables import read_table


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then list the records as read back from the archives."""
    path = new_output_path(spark, "page-archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is taken when the sources are mixed by weight."""
    return mixing.mix_plan(read_table(spark, data_dir, "documents"))


def exact_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best matches of every fiftieth vector by exact search."""
    vectors = read_table(spark, data_dir, "embeddings")
    return exact_topk.exact_top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and positions of the secrets in each document."""
    return secret_scan.secret_report(secret_scan.scan_secrets(read_table(spark, data_dir, "documents")))


def held_out(doc_id: str) -> F.Column:
    """One document in three is never learned from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document, by a lexicon learned from two thirds of the labels."""
    docs = read_table(spark, data_dir, "documents")
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, data_dir, "labels"), ~held_out("doc_id"))
    score = toxicity.toxicity(F.col("text"), lexicon).alias("score")
    scored = docs.select("doc_id", held_out("doc_id").alias("held_out"), score)
    return scored.withColumn("predicted", (F.col("score") >= toxicity.REJECT).cast("int"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their shingles of four words."""
    return shingle_join.near_duplicates(read_table(spark, data_dir, "documents"), words=4, percent=85)


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector by approximate search."""
    vectors = read_table(spark, data_dir, "embeddings")
    return projection_forest.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=20)


def tokenizer_path() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of each document's pieces in sequences of 4096 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of each document, with nearly equal bytes in 40 shards."""
    placed = sharding.shard_records(read_table(spark, data_dir, "documents"), shards=40)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without the passages of 200 bytes or more that occur elsewhere."""
    return repeated_spans.remove_repeats(read_table(spark, data_dir, "documents"))


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 leading whitened components of every vector."""
    whitened = whitening.whiten(read_table(spark, data_dir, "embeddings"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more, and which of each group to keep."""
    grouped = cover_tree.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
    return grouped.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best by their terms."""
    return document_tree.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
