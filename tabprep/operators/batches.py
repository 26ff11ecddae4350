"""Late response batches: validation, quarantine and upsert by respondent.

Batch files arrive as text. A line is usable when its respondent number and
submission time can be typed; other lines are kept aside with the reason, so
nothing is silently lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.time import parse_batch_timestamp

# Respondent numbers: 1 to 18 digits once the spaces around them are removed.
RESPONDENT_PATTERN = r"^[0-9]{1,18}\z"


def parsed_respondent(c: str | Column) -> Column:
    """Respondent number as bigint, or NULL when the text is not 1 to 18 digits."""
    t = F.trim(col_ref(c))
    return F.when(t.rlike(RESPONDENT_PATTERN), t.cast("bigint"))


def rejection_reason(
    df: DataFrame, id_column: str, time_column: str, source_column: str
) -> Column:
    """Why a batch line cannot be typed, or NULL for a usable line.

    ``blank`` (every field but the source empty), ``header`` (a repeated
    header line), ``bad_respondent`` or ``bad_timestamp``; the first that
    applies wins.
    """
    others = [c for c in df.columns if c != source_column]
    blank = F.lit(True)
    for c in others:
        blank = blank & col_ref(c).isNull()
    return (
        F.when(blank, F.lit("blank"))
        .when(col_ref(id_column) == F.lit(id_column), F.lit("header"))
        .when(parsed_respondent(id_column).isNull(), F.lit("bad_respondent"))
        .when(parse_batch_timestamp(time_column).isNull(), F.lit("bad_timestamp"))
    )


def quarantine_lines(
    df: DataFrame, id_column: str, time_column: str, source_column: str
) -> DataFrame:
    """The lines that cannot be typed, with the raw id and time text and the reason."""
    reason = rejection_reason(df, id_column, time_column, source_column)
    return df.select(
        col_ref(source_column), col_ref(id_column), col_ref(time_column), reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def typed_lines(
    df: DataFrame, id_column: str, time_column: str, source_column: str
) -> DataFrame:
    """The usable lines with the id as bigint and the time as a UTC timestamp."""
    reason = rejection_reason(df, id_column, time_column, source_column)
    return df.filter(reason.isNull()).withColumns(
        {id_column: parsed_respondent(id_column), time_column: parse_batch_timestamp(time_column)}
    )


def upsert_by_key(
    base: DataFrame,
    updates: DataFrame,
    key: str,
    time_column: str,
    tie_columns: Sequence[str] = (),
    origin_column: str = "origin",
) -> DataFrame:
    """Merge ``updates`` into ``base`` (unique on ``key``); newer submissions win.

    Per key, the update with the latest ``time_column`` competes; ties go to
    the smallest ``tie_columns`` values and then the smallest remaining values,
    column by column with NULL first. It replaces the base row when the key is
    new, when its time is later, or when the base time is NULL. Both sides are
    reduced to one row per key with partial aggregations and then joined once.
    """
    value_cols = [c for c in base.columns if c != key]
    rest = [c for c in value_cols if c not in tie_columns]
    # Latest time first; an update without a time sorts after every timed one.
    newest_first = F.coalesce(-F.unix_micros(col_ref(time_column)), F.lit(2**63 - 1))
    order = F.struct(
        newest_first.alias("__t"),
        *[col_ref(c).alias(f"__k{i}") for i, c in enumerate(list(tie_columns) + rest)],
    )
    row = F.struct(*[col_ref(c).alias(c) for c in value_cols])
    best = (
        updates.dropDuplicates()
        .groupBy(col_ref(key).alias(key))
        .agg(F.min_by(row, order).alias("__u"))
    )
    b = base.select(col_ref(key).alias(key), F.struct(*[col_ref(c).alias(c) for c in value_cols]).alias("__b"))
    merged = b.join(best, key, "full_outer")
    take_update = F.col("__u").isNotNull() & (
        F.col("__b").isNull()
        | F.col(f"__b.{time_column}").isNull()
        | (F.col(f"__u.{time_column}") > F.col(f"__b.{time_column}"))
    )
    chosen = F.when(take_update, F.col("__u")).otherwise(F.col("__b"))
    return merged.select(
        key,
        *[chosen.getField(c).alias(c) for c in value_cols],
        F.when(take_update, F.lit("batch")).otherwise(F.lit("export")).alias(origin_column),
    )
