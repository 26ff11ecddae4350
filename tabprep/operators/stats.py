"""Statistical aggregations: positive means, modes, peer-group value counts,
numeric summaries and top values.

Modes are found by counting first and then picking the winner per group with
``min_by(value, struct(-count, value))``: the most frequent value wins and a
tie goes to the smallest value in code-point order, whatever the partitioning.
Counting before picking keeps every step a shuffle-and-spill aggregation, so
a column or group with many distinct values never has to fit in one buffer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing
from tabprep.functions.numbers import positive_number
from tabprep.operators._shape import long_text


def positive_mean(df: DataFrame, column: str, alias: str = "mean") -> DataFrame:
    """Mean of the valid positive values of ``column``; NULL when there is none."""
    return df.agg(F.avg(positive_number(column)).alias(alias))


def _winner(value: Column, count: Column) -> Column:
    return F.min_by(value, F.struct(-count, value))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per non-missing value of each column, as ``column_name``, ``value``, ``n``."""
    long = long_text(df, columns).filter(~is_missing(F.col("value")))
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def column_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Most frequent non-missing value (narrow test) of each column, with its row count.

    ``mode`` is NULL and ``n`` is 0 for a column whose values are all missing.
    """
    counts = value_counts(df, columns)
    modes = counts.groupBy("column_name").agg(
        _winner(F.col("value"), F.col("n")).alias("mode"), F.max("n").alias("n")
    )
    names = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(columns)], "column_name string, __pos int"
    )
    return (
        F.broadcast(names)
        .join(modes, "column_name", "left")
        .select(
            "column_name",
            "mode",
            F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        )
    )


def group_value_counts(df: DataFrame, keys: Sequence[str], column: str, count_col: str = "n") -> DataFrame:
    """Rows per (peer group, non-missing value); NULL keys form groups of their own."""
    return (
        df.filter(~is_missing(column))
        .groupBy(*[col_ref(k) for k in keys], col_ref(column))
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def group_mode(df: DataFrame, keys: Sequence[str], column: str, out: str = "mode") -> DataFrame:
    """Most frequent non-missing value of ``column`` per peer group, and its row count.

    The result is unique on ``keys`` and serves as a lookup table.
    """
    counts = group_value_counts(df, keys, column, "__n")
    return counts.groupBy(*[col_ref(k) for k in keys]).agg(
        _winner(col_ref(column), F.col("__n")).alias(out), F.max("__n").alias("n")
    )


def group_mode_ties(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Peer groups whose top count is shared by two or more values.

    Returns the keys, ``top_count``, ``tied_values`` in code-point order and
    ``chosen``, the value the tie rule picks (the first of them).
    """
    key_cols = [col_ref(k) for k in keys]
    counts = group_value_counts(df, keys, column, "__n")
    tops = counts.groupBy(*key_cols).agg(F.max("__n").alias("top_count"))
    tied = (
        counts.join(tops, list(keys))
        .filter(F.col("__n") == F.col("top_count"))
        .groupBy(*key_cols, "top_count")
        .agg(F.count(F.lit(1)).alias("__k"), F.array_sort(F.collect_list(col_ref(column))).alias("tied_values"))
        .filter(F.col("__k") >= 2)
    )
    return tied.select(*key_cols, "top_count", "tied_values", F.col("tied_values")[0].alias("chosen"))


def numeric_summary(df: DataFrame, values: str | Column) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of a numeric column or expression.

    NULLs are ignored; the deviation is NULL below two values.
    """
    x = col_ref(values).cast("double") if isinstance(values, str) else values
    return df.select(x.alias("__x")).agg(
        F.count("__x").alias("n"),
        F.avg("__x").alias("mean"),
        F.stddev_samp("__x").alias("stddev"),
        F.min("__x").alias("min"),
        F.max("__x").alias("max"),
    )


def top_values(df: DataFrame, column: str, k: int = 10, value_alias: str = "value") -> DataFrame:
    """The ``k`` most frequent values with counts and ranks.

    Every raw value counts, NULL included; ties go to NULL first, then the
    smallest value. The ordering runs as a top-k over the counted values, and
    the rank is added to at most ``k`` rows.
    """
    counts = df.groupBy(col_ref(column).alias(value_alias)).agg(F.count(F.lit(1)).alias("n"))
    order = [F.col("n").desc(), F.col(value_alias).asc_nulls_first()]
    top = counts.orderBy(*order).limit(k)
    return top.select(
        value_alias,
        "n",
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
    )
