"""Categorical encoding: frequency-ordered integer codes per column value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.operators.stats import value_counts


def categorical_index(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Integer code per column and non-missing value: 0 for the most frequent,
    then by descending count, ties to the smallest value in code-point order.

    Values are counted in one aggregation over all columns; the ranking window
    is partitioned by column and sees one row per distinct answer, so its
    size is the answer vocabulary of a column, not the table.
    """
    counts = value_counts(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value").asc())
    return counts.select(
        "column_name",
        "value",
        "n",
        (F.row_number().over(w) - 1).cast("int").alias("code"),
    )
