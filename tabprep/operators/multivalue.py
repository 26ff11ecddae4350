"""Multi-answer columns: one row per ticked answer, answer frequencies and
answer-to-answer transitions.

A multi-answer value is split on its delimiter with :func:`split_answers`;
pieces keep their exact text and empty pieces are dropped. Missing values
(narrow test) contribute nothing. Everything here is a narrow generator
followed by ordinary aggregations, so it partitions like any other group-by.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing
from tabprep.functions.text import split_answers
from tabprep.operators._shape import long_text, rows_from_structs
from tabprep.sources.storage import checkpoint_table


def _pieces(long: DataFrame, delimiters: Mapping[str, str]):
    """Split column of a long (column_name, value) frame, per column's delimiter."""
    distinct = set(delimiters.values())
    if len(distinct) == 1:
        return split_answers(F.col("value"), next(iter(distinct)))
    expr = None
    for name, d in delimiters.items():
        cond = F.col("column_name") == F.lit(name)
        expr = F.when(cond, split_answers(F.col("value"), d)) if expr is None else expr.when(cond, split_answers(F.col("value"), d))
    return expr


def explode_answers(
    df: DataFrame, delimiters: Mapping[str, str], ids: Sequence[str] = ()
) -> DataFrame:
    """One row per input row, multi-answer column and kept piece.

    Returns ``ids``, ``column_name``, ``answer`` and ``position`` (1-based among
    the kept pieces). A piece repeated within one value gives one row per
    occurrence.
    """
    long = long_text(df, list(delimiters), ids).filter(~is_missing(F.col("value")))
    pieces = long.select(*[col_ref(i) for i in ids], "column_name", _pieces(long, delimiters).alias("__p"))
    return pieces.select(
        *[col_ref(i) for i in ids],
        "column_name",
        F.posexplode("__p").alias("__pos", "answer"),
    ).select(
        *[col_ref(i) for i in ids],
        "column_name",
        "answer",
        (F.col("__pos") + 1).cast("int").alias("position"),
    )


def answer_counts(df: DataFrame, delimiters: Mapping[str, str]) -> DataFrame:
    """Per column and answer: lines listing it at least once and their share of answering lines.

    A line answers a column when its value is not missing. Answers are counted
    with one aggregation over the exploded distinct answers of each line; the
    answering lines per column come from a one-row aggregate over the same
    table and join back as a broadcast whose size is the number of columns.
    """
    columns = list(delimiters)
    long = long_text(df, columns).filter(~is_missing(F.col("value")))
    counts = (
        long.select("column_name", F.explode(F.array_distinct(_pieces(long, delimiters))).alias("answer"))
        .groupBy("column_name", "answer")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    wide = df.agg(*[F.count_if(~is_missing(c)).alias(f"a{i}") for i, c in enumerate(columns)])
    answering = rows_from_structs(
        wide,
        [
            F.struct(F.lit(c).alias("column_name"), F.col(f"a{i}").alias("__answering"))
            for i, c in enumerate(columns)
        ],
    )
    return counts.join(F.broadcast(answering), "column_name").select(
        "column_name",
        "answer",
        "lines",
        (F.col("lines") / F.col("__answering")).alias("share"),
    )


def answer_transitions(
    df: DataFrame,
    id_column: str,
    source: str,
    target: str,
    delimiter: str = ";",
    source_alias: str = "from_value",
    target_alias: str = "to_value",
) -> DataFrame:
    """Respondents per (source answer, target answer) pair and share per source answer.

    Only lines with both columns answered count. A respondent has a pair when
    one line lists the source answer in ``source`` and the target answer in
    ``target``. The pairs of one line are distinct, so those of respondents with
    one line are simply counted, before any shuffle; only respondents with
    several lines are told apart.
    """
    eligible = df.filter(~is_missing(source) & ~is_missing(target)).select(
        col_ref(id_column).alias("__id"),
        F.array_distinct(split_answers(source, delimiter)).alias("__s"),
        F.array_distinct(split_answers(target, delimiter)).alias("__t"),
    )
    repeated = eligible.groupBy(F.col("__id").alias("__again")).agg(F.count(F.lit(1)).alias("__n")).where("__n > 1")
    # Written first, so that its size is known when the join is planned.
    repeated = checkpoint_table(repeated, "repeated-respondents")
    marked = eligible.join(repeated, F.col("__id").eqNullSafe(F.col("__again")), "left")
    # NULL for respondents with one line; a struct, so that a NULL id counts as a respondent.
    marked = marked.withColumn("__several", F.when(F.col("__n").isNotNull(), F.struct("__id")))
    sources = marked.select("__several", F.explode("__s").alias(source_alias), "__t")
    respondents = F.count_if(F.col("__several").isNull()) + F.count_distinct("__several")
    pairs = (
        sources.select("__several", source_alias, F.explode("__t").alias(target_alias))
        .groupBy(source_alias, target_alias)
        .agg(respondents.alias("respondents"))
    )
    # A line without target answers has no pair, but its source answers count.
    per_source = sources.groupBy(source_alias).agg(respondents.alias("__source_respondents"))
    return pairs.join(per_source, source_alias).select(
        source_alias,
        target_alias,
        "respondents",
        (F.col("respondents") / F.col("__source_respondents")).alias("share"),
    )

