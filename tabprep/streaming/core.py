"""Stream sources, idempotent aggregate sinks and run-to-completion helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabprep.sources.tables import SURVEY_SCHEMA

BATCH_COLUMN = "__batch"
LATE_AFTER_HOURS = 48


def table_glob(data_dir: str, name: str) -> str:
    """A path pattern matching exactly the stored table ``name`` (file or folder).

    File streams need a folder or a pattern, not a single file path.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def response_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Survey response lines arriving as Parquet files under ``path``, with the declared schema.

    Files are taken oldest first; ``max_files_per_trigger`` caps how many files
    one micro-batch reads.
    """
    reader = spark.readStream.schema(SURVEY_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def is_late(submitted: str = "submitted_at", received: str = "received_at", hours: int = LATE_AFTER_HOURS) -> Column:
    """True when the line has no submission time or arrived more than ``hours`` after it."""
    s, r = F.col(submitted), F.col(received)
    limit = F.lit(hours * 3600 * 1_000_000)
    return s.isNull() | ((F.unix_micros(r) - F.unix_micros(s)) > limit)


def run_until_caught_up(writer: DataStreamWriter) -> StreamingQuery:
    """Start the query, process everything available now, and wait for it to finish."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def batch_sink(path: str):
    """A ``foreachBatch`` function that writes each micro-batch to ``path/__batch=<id>``.

    Overwriting the batch's own folder makes a replayed batch idempotent.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return write


def latest_values(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key across all batch folders written by :func:`batch_sink`."""
    changes = spark.read.parquet(path)
    values = [c for c in changes.columns if c not in keys and c != BATCH_COLUMN]
    latest = changes.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("__v")
    )
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])
