"""Z-score outlier detection and removal.

The score of a value is its absolute distance from the mean in sample
standard deviations, both fitted over the finite values of the input. When the
deviation is zero or undefined every finite value scores 0; NULL, NaN and
infinite values score NULL, are never counted as outliers and are not kept by
the filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.numbers import finite_double


def _value(column: str) -> Column:
    return finite_double(col_ref(column).cast("double"))


def _score(x: Column, mean: Column, sd: Column) -> Column:
    return (
        F.when(x.isNull(), F.lit(None).cast("double"))
        .when(sd.isNull() | (sd == F.lit(0.0)), F.lit(0.0))
        .otherwise(F.abs(x - mean) / sd)
    )


def zscore(df: DataFrame, column: str) -> Column:
    """The absolute z-score of ``column`` as a Column over ``df``.

    Mean and sample deviation come from one aggregate over ``df``, attached as
    a scalar subquery.
    """
    x = _value(column)
    stats = df.select(F.struct(F.avg(x).alias("mean"), F.stddev_samp(x).alias("sd"))).scalar()
    return _score(x, stats.getField("mean"), stats.getField("sd"))


def with_zscore(df: DataFrame, column: str, out: str = "zscore") -> DataFrame:
    """Add the absolute z-score of ``column`` as ``out``."""
    return df.withColumn(out, zscore(df, column))


def count_outliers(df: DataFrame, column: str, threshold: float = 3.0, alias: str = "n") -> DataFrame:
    """Rows whose score is strictly above ``threshold``."""
    return df.agg(F.count_if(zscore(df, column) > F.lit(threshold)).alias(alias))


def drop_outliers(df: DataFrame, column: str, threshold: float = 3.0) -> DataFrame:
    """Keep rows scoring at most ``threshold``, in one pass, without a score column.

    The kept rows may have outliers of their own against their new statistics.
    """
    return df.filter(zscore(df, column) <= F.lit(threshold))


def drop_outliers_until_stable(
    df: DataFrame, column: str, threshold: float = 3.0
) -> DataFrame:
    """Repeat the z-score filter until a round removes nothing.

    Each round fits mean and deviation over the rows kept so far and keeps the
    rows scoring at most ``threshold``. Rounds only ever narrow one numeric
    column, so every round is a single aggregate over ``df`` filtered by the
    rules of all earlier rounds (literal bounds, no growing plan); the loop
    stops when a round keeps as many rows as the one before, or when the
    deviation is zero or undefined. ``df`` should be materialized (a table or
    checkpoint), since every round scans it.
    """
    x = _value(column)
    rules: list[Column] = []
    current = df
    previous_rows: int | None = None
    while True:
        rows, mean, sd = current.agg(F.count(F.lit(1)), F.avg(x), F.stddev_samp(x)).first()
        if previous_rows is not None and rows == previous_rows:
            return current
        previous_rows = rows
        if sd is None or sd == 0.0:
            return current
        rules.append(F.abs(x - F.lit(mean)) / F.lit(sd) <= F.lit(threshold))
        keep = rules[0]
        for r in rules[1:]:
            keep = keep & r
        current = df.filter(keep)
