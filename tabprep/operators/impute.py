"""Imputation: constants, a positive mean, column modes and peer-group modes.

Fitted statistics (a mean, a set of modes) are one-row aggregates attached as
scalar subqueries: Spark runs the aggregate once, ships the value to every
task with the plan, and the fill stays a narrow projection over the rows. No
join, no collect to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing
from tabprep.functions.numbers import positive_number
from tabprep.operators.stats import group_mode, value_counts
from tabprep.sources.storage import checkpoint_table


def impute_mean(df: DataFrame, column: str) -> DataFrame:
    """Cast ``column`` to double; replace every value that is not valid and positive
    (missing, zero, negative, unparseable, non-finite) with the mean of the valid ones.

    The mean is fitted once over the whole input before any value is replaced.
    With no valid value the column becomes NULL. Column order is kept.
    """
    x = positive_number(column)
    mean = df.select(F.avg(x)).scalar()
    return df.withColumn(column, F.coalesce(x, mean))


def impute_constant(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replace narrow-missing values of each column with its constant.

    In-band tokens such as ``NA`` are replaced too, which ``fillna`` would miss;
    every other value stays exactly as it was.
    """
    return df.withColumns(
        {c: F.when(is_missing(c), F.lit(v)).otherwise(col_ref(c)) for c, v in fills.items()}
    )


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace narrow-missing values of each column with that column's mode.

    All modes are fitted in one aggregation over the input before any fill;
    ties go to the smallest value. A column with no non-missing value gets NULL.
    """
    if not columns:
        return df
    # Columns without any non-missing value have no entry and look up NULL.
    winners = value_counts(df, columns).groupBy("column_name").agg(
        F.min_by(F.col("value"), F.struct(-F.col("n"), F.col("value"))).alias("mode")
    )
    lookup = winners.agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "mode")))
    ).scalar()
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.withColumns(
        {
            c: F.when(is_missing(c), F.try_element_at(lookup, F.lit(c)).cast(types[c])).otherwise(col_ref(c))
            for c in columns
        }
    )


def attach_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], values: Sequence[str] | None = None
) -> DataFrame:
    """Many-to-one left join of ``lookup`` on ``keys``; every row kept once.

    ``lookup`` must be unique on ``keys``. Keys compare with plain equality,
    so a NULL key never matches. Input columns keep their order and the
    lookup's value columns follow. The lookup is written first: joined straight from its
    aggregation, a key with very many rows would stay in one task, while
    adaptive execution can split a join of plain tables. It broadcasts the
    lookup if that turns out small.
    """
    vals = list(values) if values is not None else [c for c in lookup.columns if c not in keys]
    written = checkpoint_table(lookup.select(*[col_ref(k) for k in keys], *[col_ref(v) for v in vals]), "lookup")
    joined = df.join(written, list(keys), "left")
    return joined.select(*[col_ref(c) for c in df.columns], *[col_ref(v) for v in vals])


def impute_group_mode(
    df: DataFrame,
    column: str,
    keys: Sequence[str],
    fallback: str | None = "Unknown",
) -> DataFrame:
    """Replace narrow-missing values with the peer group's most frequent value.

    A row's donors are the rows with exactly equal ``keys`` and a non-missing
    value; a NULL key has none. Rows without donors get ``fallback``. Only the
    rows that need a fill go through the join; complete rows pass straight
    through, so the shuffle is as small as the gaps.
    """
    lookup = group_mode(df, keys, column, out="__peer_mode").drop("n")
    gaps = df.filter(is_missing(column))
    complete = df.filter(~is_missing(column))
    filled = attach_lookup(gaps, lookup, keys, ["__peer_mode"]).withColumn(
        column, F.coalesce(F.col("__peer_mode"), F.lit(fallback))
    )
    return complete.unionByName(filled.drop("__peer_mode"))
