"""Streaming jobs that read the survey export as a stream and run to completion.

Each job keeps its checkpoints and outputs in a fresh folder under the shared
folder; the ``*_into`` functions take explicit paths so that a caller can stop
and restart the same query over a growing source folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.plans.cleaning import WORKING_COLUMNS
from tabprep.sources.storage import new_output_path
from tabprep.sources.tables import SURVEY_SCHEMA
from tabprep.streaming.core import (
    BATCH_COLUMN,
    batch_sink,
    is_late,
    latest_values,
    response_stream,
    run_until_caught_up,
    table_glob,
)
from tabprep.streaming.responses import (
    country_hourly_counts,
    first_line_per_key,
    profile_rows,
    quarantine_counts,
    running_missing_profile,
    salary_sliding_mean,
)

RESPONSES = "survey_responses"


def ingest_into(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> tuple[str, str]:
    """Append on-time lines under ``root/responses`` and late ones under ``root/quarantine``.

    Returns both table paths. Both queries run together over the same source,
    each with its own checkpoint.
    """
    stream = response_stream(spark, source, max_files_per_trigger)
    late = is_late()
    queries = []
    for name, rows in (("responses", stream.filter(~late)), ("quarantine", stream.filter(late))):
        queries.append(
            rows.writeStream.format("parquet")
            .option("path", f"{root}/{name}")
            .option("checkpointLocation", f"{root}/_checkpoints/{name}")
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        q.awaitTermination()
    return f"{root}/responses", f"{root}/quarantine"


def stream_response_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export as a stream; return the responses table of on-time lines."""
    responses, _ = ingest_into(spark, table_glob(data_dir, RESPONSES), new_output_path(spark, "ingest"))
    return spark.read.schema(SURVEY_SCHEMA).parquet(responses)


def _aggregate_into(
    spark: SparkSession, aggregate: DataFrame, root: str, keys: Sequence[str], transform=None
) -> DataFrame:
    sink = batch_sink(f"{root}/changes")
    write = sink if transform is None else (lambda df, batch_id: sink(transform(df), batch_id))
    run_until_caught_up(
        aggregate.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", f"{root}/_checkpoints/aggregate")
    )
    return latest_values(spark, f"{root}/changes", keys)


def country_hourly_counts_into(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the hourly per-country line count over ``source``; return the current counts."""
    agg = country_hourly_counts(response_stream(spark, source, max_files_per_trigger))
    return _aggregate_into(spark, agg, root, ["window_start", "window_end", "Country"])


def stream_country_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time lines per country and hour of submission, from the export read as a stream."""
    return country_hourly_counts_into(spark, table_glob(data_dir, RESPONSES), new_output_path(spark, "hourly"))


def salary_sliding_mean_into(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the six-hour sliding salary mean over ``source``; return the current windows."""
    agg = salary_sliding_mean(response_stream(spark, source, max_files_per_trigger))
    return _aggregate_into(spark, agg, root, ["window_start", "window_end"])


def stream_salary_sliding_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean valid salary in six-hour windows sliding hourly, from the export read as a stream."""
    return salary_sliding_mean_into(spark, table_glob(data_dir, RESPONSES), new_output_path(spark, "sliding"))


def quarantine_counts_into(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Run the daily count of quarantined lines over ``source``; return the current counts."""
    agg = quarantine_counts(response_stream(spark, source, max_files_per_trigger))
    return _aggregate_into(spark, agg, root, ["day"])


def stream_late_quarantine_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late and unstamped lines per UTC day of receipt, from the export read as a stream."""
    return quarantine_counts_into(spark, table_glob(data_dir, RESPONSES), new_output_path(spark, "quarantined"))


def missing_profile_into(
    spark: SparkSession,
    source: str,
    root: str,
    columns: Sequence[str] = WORKING_COLUMNS,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the running broad missing profile over ``source``; return the current counts."""
    agg = running_missing_profile(response_stream(spark, source, max_files_per_trigger), columns)
    return _aggregate_into(
        spark, agg, root, ["column_name"], transform=lambda df: profile_rows(df, columns)
    )


def stream_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running broad missing counts of the working columns, from the export read as a stream."""
    return missing_profile_into(spark, table_glob(data_dir, RESPONSES), new_output_path(spark, "missing"))


def dedup_into(
    spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append the first line of every respondent under ``root/first_lines``; return all of them."""
    path = f"{root}/first_lines"
    write = batch_sink(path)

    def append(lines: DataFrame, batch_id: int) -> None:
        earlier = None
        if batch_id:
            # A micro-batch that is run again replaces its own lines.
            earlier = lines.sparkSession.read.parquet(path).where(F.col(BATCH_COLUMN) < batch_id)
        write(first_line_per_key(lines, earlier), batch_id)

    run_until_caught_up(
        response_stream(spark, source, max_files_per_trigger)
        .writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{root}/_checkpoints/first_lines")
    )
    return spark.read.parquet(path).select(*SURVEY_SCHEMA.names)


def stream_dedup_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """First line received of every respondent, from the export read as a stream."""
    return dedup_into(spark, table_glob(data_dir, RESPONSES), new_output_path(spark, "dedup"))
