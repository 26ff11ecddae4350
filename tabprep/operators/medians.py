"""Exact medians of groups of any size.

A sketch first narrows down where the median of each group lies, to a few thousandths of
its rows. One more pass counts the values below and keeps only those in between, so no
task ever sorts or holds all values of a large group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.sources.storage import checkpoint_table

# Share of a group's rows on either side of its middle that surely reaches past the sketch's error.
MARGIN = 0.001
ACCURACY = 10_000


def group_medians(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Per group of non-NULL ``keys``: ``n`` values that are not NULL and their ``median``.

    The median of an even number of values is the mean of the middle two.
    """
    names = [col_ref(k) for k in keys]
    values = df.select(*names, value.cast("double").alias("__x")).dropna()
    near = F.percentile_approx("__x", [0.5 - MARGIN, 0.5 + MARGIN], ACCURACY)
    bounds = values.groupBy(*names).agg(F.count(F.lit(1)).alias("n"), near.alias("__near"))
    # Written first, so that the join can be broadcast, or a large group split.
    bounds = checkpoint_table(bounds, "median-bounds")
    placed = values.join(bounds, list(keys))
    below = F.col("__x") < F.col("__near")[0]
    kept = placed.where(F.col("__x") <= F.col("__near")[1]).groupBy(*names, "n", F.when(~below, F.col("__x")).alias("__x"))
    kept = kept.agg(F.count(F.lit(1)).alias("__rows"))
    # NULL stands for all values below and sorts first.
    upto = F.sum("__rows").over(Window.partitionBy(*names).orderBy(F.col("__x").asc_nulls_first()))
    running = kept.withColumn("__upto", upto)

    def at(place: Column) -> Column:
        return F.min(F.when(F.col("__upto") >= place, F.col("__x")))

    middle = (at(F.floor((F.col("n") + 1) / 2)) + at(F.floor(F.col("n") / 2) + 1)) / 2
    return running.groupBy(*names, "n").agg(middle.alias("median"))
