"""Projections and row filters."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing
from tabprep.functions.numbers import positive_number


def select_existing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the requested columns that exist, in requested order.

    Names match exactly (case-sensitive); absent names are skipped.
    """
    present = [c for c in columns if c in df.columns]
    return df.select(*[col_ref(c) for c in present])


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop every row in which any of ``columns`` is missing (narrow test)."""
    if not columns:
        return df
    keep = reduce(lambda a, b: a & b, [~is_missing(c) for c in columns])
    return df.filter(keep)


def positive_values(df: DataFrame, column: str, alias: str = "salary") -> DataFrame:
    """The valid positive values of ``column`` as doubles, one row per row that has one."""
    x = positive_number(column)
    return df.select(x.alias(alias)).filter(F.col(alias).isNotNull())


def drop_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Drop rows whose ``column`` equals ``value`` exactly; NULL rows go too."""
    return df.filter(col_ref(column) != F.lit(value))
