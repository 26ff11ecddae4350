"""Small helpers that turn wide one-row results into one row per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import as_text, col_ref


def rows_from_structs(df: DataFrame, structs: Sequence[Column]) -> DataFrame:
    """One output row per struct, per input row (used on one-row aggregates)."""
    return df.select(F.inline(F.array(*structs)))


def long_text(df: DataFrame, columns: Sequence[str], ids: Sequence[str] = ()) -> DataFrame:
    """Unpivot ``columns`` (as text) into ``column_name``/``value`` rows, keeping ``ids``.

    Spark plans this as an Expand node inside whole-stage code generation, so
    no generator or Python code runs per row.
    """
    id_cols = [col_ref(c).alias(c) for c in ids]
    value_cols = [as_text(c).alias(c) for c in columns]
    wide = df.select(*id_cols, *value_cols)
    return wide.unpivot(
        [col_ref(c) for c in ids], [col_ref(c) for c in columns], "column_name", "value"
    )


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail with a message naming every column of ``columns`` that ``df`` lacks."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise ValueError(f"missing required column(s): {', '.join(absent)}")
