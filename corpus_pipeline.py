"""Turn the documents of a corpus into packed training sequences.

Each stage takes the documents that the one before it kept, and is written out
before the next one starts, so a lost executor never sets the run back by more than
a stage. The last stage returns where the pieces of each document lie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm import mixing, packing, secret_scan, shingle_join, toxicity
from tabprep.llm.jobs import held_out, tokenizer_path
from tabprep.sources.storage import checkpoint_table
from tabprep.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Reject documents that the lexicon learned from the labels finds toxic."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, data_dir, "labels"), ~held_out("doc_id"))
    return docs.where(toxicity.toxicity(F.col("text"), lexicon) < toxicity.REJECT)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return shingle_join.keep_one_of_each_group(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts, and count the characters anew."""
    clean = secret_scan.redact_secrets(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop or repeat documents so that each source gets its share of all words."""
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and place them in sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("secrets", redact),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, over the documents under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint_table(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
