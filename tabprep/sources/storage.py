"""Where jobs write: a fresh folder under the cluster's shared checkpoint folder.

The folder comes from the session setting ``spark.checkpoint.dir``, which on a
cluster names storage that every executor can reach. Jobs never fall back to a
machine-local temporary folder: without the setting they stop with an error.
Each write goes to a new uniquely named folder, and nothing here deletes files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage "
            "that every executor can reach"
        )
    return base.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder path under the shared folder."""
    return f"{shared_dir(spark)}/tabprep/{name}-{uuid.uuid4().hex}"


def checkpoint_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and read it back.

    This cuts the lineage of a long plan: later steps and retries after a lost
    executor read the written files instead of recomputing joins and fits.
    """
    spark = df.sparkSession
    path = new_output_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
