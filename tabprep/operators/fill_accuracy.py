"""How close fills come to the truth: known answers are hidden, filled from other rows, and compared.

Rows are split into folds. Each fold is hidden in turn and filled from all others. Nothing
is filled row by row: the counts of each value in each fold tell both which value the
others would give and how many hidden answers equal it.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing
from tabprep.functions.numbers import positive_number
from tabprep.operators._shape import long_text

FOLDS = 5


def fold_of(id_column: str, folds: int = FOLDS) -> Column:
    """The fold of a row: the remainder of its id."""
    return F.pmod(col_ref(id_column), F.lit(folds)).cast("int")


def _total(parts: Sequence[Column]) -> Column:
    return reduce(add, parts)


def _report(df: DataFrame, known: Column, filled: Column, hits: Column | None, error: Column | None) -> DataFrame:
    """The report's columns from one row per column, with ratios undefined where nothing was filled."""
    hits = F.lit(None) if hits is None else hits
    error = F.lit(None) if error is None else error
    return df.select(
        "column_name",
        F.coalesce(known, F.lit(0)).cast("bigint").alias("known"),
        F.coalesce(filled, F.lit(0)).cast("bigint").alias("filled"),
        hits.cast("bigint").alias("hits"),
        F.when(filled > 0, hits / filled).cast("double").alias("hit_share"),
        error.cast("double").alias("mean_error"),
    )


def mean_fill_accuracy(df: DataFrame, column: str, fold: Column, folds: int = FOLDS) -> DataFrame:
    """Mean distance of valid positive values from the mean of those in the other folds."""
    values = df.select(fold.alias("fold"), positive_number(column).alias("x")).where("x IS NOT NULL")
    sums = values.groupBy("fold").agg(F.sum("x").alias("total"), F.count(F.lit(1)).alias("n"))
    by_fold = sums.agg(F.map_from_entries(F.collect_list(F.struct("fold", F.struct("total", "n"))))).scalar()

    def others(f: int, part: str, nothing: float) -> Column:
        # Added up, not subtracted from the total, so that one huge value leaves the other folds exact.
        found = [F.try_element_at(by_fold, F.lit(g))[part] for g in range(folds) if g != f]
        return _total([F.coalesce(x, F.lit(nothing)) for x in found])

    # A division by no donors is left undefined.
    means = F.array(*[F.try_divide(others(f, "total", 0.0), others(f, "n", 0)) for f in range(folds)])
    errors = values.select(F.abs(F.get(means, F.col("fold")) - F.col("x")).alias("error"))
    report = errors.agg(F.count(F.lit(1)).alias("known"), F.count("error").alias("filled"), F.avg("error").alias("error"))
    return _report(report.withColumn("column_name", F.lit(column)), F.col("known"), F.col("filled"), None, F.col("error"))


def constant_fill_accuracy(df: DataFrame, column: str, constant: str) -> DataFrame:
    """How many known values equal the constant that fills the missing ones."""
    known = df.where(~is_missing(column))
    report = known.agg(F.count(F.lit(1)).alias("known"), F.count_if(col_ref(column) == constant).alias("hits"))
    return _report(report.withColumn("column_name", F.lit(column)), F.col("known"), F.col("known"), F.col("hits"), None)


def mode_fill_accuracy(
    df: DataFrame, columns: Sequence[str], fold: Column, keys: Sequence[str] = (), folds: int = FOLDS
) -> DataFrame:
    """How many known values equal the most frequent one of the other folds, within rows of equal ``keys``.

    Ties go to the smallest value. Rows with a NULL key have no donors.
    """
    groups = [f"__key{i}" for i in range(len(keys))]
    named = df.select(*columns, fold.alias("__fold"), *[col_ref(k).alias(g) for k, g in zip(keys, groups, strict=True)])
    long = long_text(named, columns, ("__fold", *groups)).where(~is_missing("value"))
    in_fold = [F.count_if(F.col("__fold") == f).alias(f"n{f}") for f in range(folds)]
    counts = long.groupBy("column_name", *groups, "value").agg(*in_fold)
    complete = reduce(lambda a, b: a & b, [F.col(g).isNotNull() for g in groups], F.lit(True))

    def hits(f: int) -> Column:
        donors = _total([F.col(f"n{g}") for g in range(folds) if g != f])
        # Values that only the hidden fold has are no candidates.
        return F.min_by(F.col(f"n{f}"), F.when((donors > 0) & complete, F.struct(-donors, "value")))

    per_group = counts.groupBy("column_name", *groups).agg(
        *[F.sum(f"n{f}").alias(f"known{f}") for f in range(folds)], *[hits(f).alias(f"hits{f}") for f in range(folds)]
    )
    known = _total([F.col(f"known{f}") for f in range(folds)])
    filled = _total([F.when(F.col(f"hits{f}").isNotNull(), F.col(f"known{f}")).otherwise(0) for f in range(folds)])
    right = _total([F.coalesce(f"hits{f}", F.lit(0)) for f in range(folds)])
    totals = per_group.groupBy("column_name").agg(
        F.sum(known).alias("known"), F.sum(filled).alias("filled"), F.sum(right).alias("hits")
    )
    # Columns without any known value are reported too.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    totals = names.join(totals, "column_name", "left")
    return _report(totals, F.col("known"), F.col("filled"), F.coalesce("hits", F.lit(0)), None)
