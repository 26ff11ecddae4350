"""Streaming operators over survey response lines.

* :func:`ingest_responses` appends on-time lines to a responses table and
  late or unstamped lines to a quarantine table (exactly once, via file sinks).
* :func:`country_hourly_counts` and :func:`salary_sliding_mean` aggregate
  event-time windows of submission time. Lines that are late are filtered out by
  their own two times. There is no watermark: a single submission time in the
  future would move it ahead and drop later lines that are on time. State is one
  row per window and country, which grows by the hour, not with the lines.
* :func:`running_missing_profile` keeps running broad missing counts.
* :func:`first_line_per_key` keeps the first line received per respondent of a
  micro-batch. The lines kept before tell which respondents are known, so a
  respondent is kept once across all micro-batches and restarts, without state in memory.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing_broad
from tabprep.functions.numbers import positive_number
from tabprep.functions.time import utc_date
from tabprep.operators.dedup import first_per_key, without_keys
from tabprep.streaming.core import is_late

def on_time(stream: DataFrame) -> DataFrame:
    """Lines that are not late."""
    return stream.filter(~is_late())


def country_hourly_counts(stream: DataFrame) -> DataFrame:
    """Lines per country in one-hour tumbling windows of submission time."""
    w = F.window("submitted_at", "1 hour")
    return (
        on_time(stream)
        .groupBy(w.alias("w"), F.col("Country"))
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "Country",
            "lines",
        )
    )


def salary_sliding_mean(stream: DataFrame, salary: str = "ConvertedSalary") -> DataFrame:
    """Lines with a valid salary and their mean salary, in six-hour windows sliding hourly."""
    lines = on_time(stream).select("submitted_at", positive_number(salary).alias("__s"))
    w = F.window("submitted_at", "6 hours", "1 hour")
    return (
        lines.filter(F.col("__s").isNotNull())
        .groupBy(w.alias("w"))
        .agg(F.count(F.lit(1)).alias("n"), F.avg("__s").alias("mean_salary"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "n",
            "mean_salary",
        )
    )


def quarantine_counts(stream: DataFrame) -> DataFrame:
    """Running number of late and of unstamped lines per UTC day of receipt."""
    unstamped = F.col("submitted_at").isNull()
    return (
        stream.filter(is_late())
        .groupBy(utc_date("received_at").alias("day"))
        .agg(F.count_if(~unstamped).alias("late_lines"), F.count_if(unstamped).alias("unstamped_lines"))
    )


def running_missing_profile(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Running line count and broad missing count per column, as one wide row."""
    return stream.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(is_missing_broad(c)).alias(f"m{i}") for i, c in enumerate(columns)],
    )


def profile_rows(wide: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn the wide row of :func:`running_missing_profile` into one row per column."""
    return wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col("rows").alias("rows"),
                        F.col(f"m{i}").alias("missing_count"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        )
    )


def first_line_per_key(
    lines: DataFrame, earlier: DataFrame | None = None, key: str = "Respondent", order: str = "received_at"
) -> DataFrame:
    """The first line received per key, of the lines of one micro-batch.

    Keys that occur in ``earlier``, the lines kept from the micro-batches before, are left out.
    Lines equal in key and ``order`` must be identical.
    """
    return first_per_key(lines if earlier is None else without_keys(lines, earlier, key), key, order)
