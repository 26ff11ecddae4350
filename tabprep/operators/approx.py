"""Approximate aggregates with stated error bounds.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) and
distinct counts its HyperLogLog++ sketch (``approx_count_distinct``); both
merge partial sketches across partitions, so memory per task is fixed however
large a group is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing
from tabprep.functions.text import split_answers


def approx_quantiles(
    df: DataFrame,
    group: str,
    values: Column,
    probabilities: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact count and approximate quantiles of ``values`` per group.

    Each returned quantile is a value of the group, with a rank error of at
    most ``n / accuracy``. Rows whose value is NULL are left out.
    """
    x = df.select(col_ref(group).alias(group), values.alias("__x")).filter(F.col("__x").isNotNull())
    q = F.percentile_approx("__x", list(probabilities), accuracy)
    agg = x.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(group, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(names)])


def approx_distinct_by_group(
    df: DataFrame, group: str, column: str, rsd: float = 0.01
) -> DataFrame:
    """Exact line count and estimated distinct values of ``column`` per group.

    ``rsd`` is the sketch's relative standard deviation.
    """
    return df.groupBy(col_ref(group).alias(group)).agg(
        F.count(F.lit(1)).alias("lines"),
        F.approx_count_distinct(col_ref(column), rsd).alias("respondents_estimate"),
    )


def top_answers(df: DataFrame, column: str, k: int, delimiter: str = ";", alias: str = "answer") -> DataFrame:
    """The ``k`` answers listed by most lines of a multi-answer column.

    Counting is exact: each line contributes each distinct answer once and
    partial aggregation reduces every partition to one row per answer before
    the shuffle, so the shuffle size is bounded by the answer vocabulary. Ties
    go to the smallest answer.
    """
    answers = df.filter(~is_missing(column)).select(
        F.explode(F.array_distinct(split_answers(column, delimiter))).alias(alias)
    )
    counts = answers.groupBy(alias).agg(F.count(F.lit(1)).alias("lines_estimate"))
    return counts.orderBy(F.col("lines_estimate").desc(), F.col(alias).asc()).limit(k)
