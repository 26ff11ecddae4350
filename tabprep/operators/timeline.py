"""Arrival reports over submission and receipt times (UTC days)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.time import delay_seconds, utc_date


def daily_counts(df: DataFrame, time_column: str, group: str, id_column: str) -> DataFrame:
    """Lines and distinct ids per UTC day of ``time_column`` and ``group``.

    Lines without a time are left out. Distinct ids are counted by grouping on
    (day, group, id) first, which spreads a large group over many tasks.
    """
    per_id = (
        df.filter(col_ref(time_column).isNotNull())
        .groupBy(
            utc_date(time_column).alias("day"),
            col_ref(group).alias(group),
            col_ref(id_column).alias("__id"),
        )
        .agg(F.count(F.lit(1)).alias("__lines"))
    )
    return per_id.groupBy("day", group).agg(
        F.sum("__lines").cast("bigint").alias("lines"),
        F.count(F.lit(1)).alias("respondents"),
    )


def late_arrivals(
    df: DataFrame, submitted: str, received: str, late_after_seconds: int = 3600
) -> DataFrame:
    """Per UTC submission day: lines, lines whose delay exceeds the limit, and the worst delay.

    Delay is whole seconds from submission to receipt, rounded down.
    """
    delay = delay_seconds(received, submitted)
    return (
        df.filter(col_ref(submitted).isNotNull())
        .select(utc_date(submitted).alias("day"), delay.alias("__d"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("__d") > F.lit(late_after_seconds)).alias("late_lines"),
            F.max("__d").alias("max_delay_seconds"),
        )
    )
