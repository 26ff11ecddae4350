"""Table inspection and data-quality reports.

Every report is a small typed DataFrame. Per-column reports are computed in one
aggregation over the table, however many columns are profiled, and then turned
into one row per column.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import BROAD_TOKENS, is_missing, is_missing_broad
from tabprep.functions.numbers import finite_double, finite_number
from tabprep.operators._shape import long_text, rows_from_structs
from tabprep.sources.storage import checkpoint_table

_ROWS = "__rows"


def table_shape(df: DataFrame) -> DataFrame:
    """Row count and column count."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.lit(len(df.columns)).cast("int").alias("columns"),
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows in the given order, values untouched.

    With an order Spark runs a top-n per partition and merges the partial
    results, so no full sort happens.
    """
    ordered = df.orderBy(*[col_ref(c) for c in order_by]) if order_by else df
    return ordered.limit(n)


def schema_report(df: DataFrame) -> DataFrame:
    """Column position, name, simple type name and nullability, one row per column."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(df.schema.fields)
    ]
    return df.sparkSession.createDataFrame(
        rows, "position int, column_name string, data_type string, nullable boolean"
    )


def describe_table(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min and max per numeric or string column.

    ``count`` counts non-NULL values. For string columns, mean and deviation
    use the values that parse as finite decimal numbers, and min and max
    compare text in code-point order. For numeric columns min and max compare
    numbers and are rendered as text. Other types are left out.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = [
        c
        for c in (columns if columns is not None else df.columns)
        if isinstance(fields[c], (NumericType, StringType))
    ]
    if not names:
        return df.sparkSession.createDataFrame(
            [], "column_name string, count bigint, mean double, stddev double, min string, max string"
        )
    # Parse every cell once in a projection; the aggregate then only reads
    # the parsed values instead of re-running the number grammar per function.
    projected = []
    for i, c in enumerate(names):
        col = col_ref(c)
        num = finite_double(col.cast("double")) if isinstance(fields[c], NumericType) else finite_number(col)
        projected += [col.alias(f"v{i}"), num.alias(f"x{i}")]
    values = df.select(*projected)
    aggs: list[Column] = []
    for i in range(len(names)):
        v, x = F.col(f"v{i}"), F.col(f"x{i}")
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.stddev_samp(x).alias(f"s{i}"),
            F.min(v).cast("string").alias(f"lo{i}"),
            F.max(v).cast("string").alias(f"hi{i}"),
        ]
    wide = values.agg(*aggs)
    return rows_from_structs(
        wide,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("count"),
                F.col(f"m{i}").alias("mean"),
                F.col(f"s{i}").alias("stddev"),
                F.col(f"lo{i}").alias("min"),
                F.col(f"hi{i}").alias("max"),
            )
            for i, c in enumerate(names)
        ],
    )


def duplicate_keys(df: DataFrame, keys: Sequence[str], count_col: str = "n") -> DataFrame:
    """Key values on more than one row, with their row counts; NULL keys compare equal.

    Partial aggregation collapses repeats before the shuffle, so a key held by
    a large share of the rows costs no more than any other.
    """
    return (
        df.groupBy(*[col_ref(k) for k in keys])
        .agg(F.count(F.lit(1)).alias(count_col))
        .filter(F.col(count_col) > 1)
    )


def _by_hash(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose hash occurs once, and the distinct rows among the others with their ``__copies``.

    Only 64-bit hashes are counted for all rows; whole rows are grouped where a
    hash repeats, so rows that merely share a hash stay apart.
    """
    columns = [col_ref(c) for c in df.columns]
    hashed = df.withColumn("__hash", F.xxhash64(*columns))
    repeated = hashed.groupBy("__hash").agg(F.count(F.lit(1)).alias("__n")).where("__n > 1").select("__hash")
    # Written first, so that its size is known when the joins are planned.
    repeated = checkpoint_table(repeated, "repeated-row-hashes")
    once = hashed.join(repeated, "__hash", "left_anti").select(*columns)
    several = hashed.join(repeated, "__hash", "left_semi").groupBy(*columns)
    return once, several.agg(F.count(F.lit(1)).alias("__copies"))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Distinct rows, NULLs equal, with the number of each one's ``__copies``."""
    once, several = _by_hash(df)
    return once.withColumn("__copies", F.lit(1).cast("long")).unionByName(several)


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Surplus identical rows: all rows minus distinct rows, NULLs equal; 0 when empty."""
    _, copies = _by_hash(df)
    return copies.agg(F.coalesce(F.sum(F.col("__copies") - 1), F.lit(0)).cast("bigint").alias("surplus"))


def _pct(count: Column, total: Column) -> Column:
    return F.try_divide(F.lit(100.0) * count, total)


def missing_profile(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    tokens: Iterable[str] = BROAD_TOKENS,
) -> DataFrame:
    """Per column: rows missing under the broad test and their percentage of all rows.

    The percentage is NULL for an empty table.
    """
    names = list(columns if columns is not None else df.columns)
    toks = tuple(tokens)
    wide = df.agg(
        F.count(F.lit(1)).alias(_ROWS),
        *[F.count_if(is_missing_broad(c, toks)).alias(f"m{i}") for i, c in enumerate(names)],
    )
    return rows_from_structs(
        wide,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"m{i}").alias("missing_count"),
                _pct(F.col(f"m{i}"), F.col(_ROWS)).alias("missing_pct"),
            )
            for i, c in enumerate(names)
        ],
    )


def missing_samples(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    k: int = 3,
    width: int = 15,
    tokens: Iterable[str] = BROAD_TOKENS,
) -> DataFrame:
    """Per column, the first ``k`` distinct raw values that are broadly missing.

    Values are ordered NULL first, then by code point, and cut to ``width``
    characters. The per-column limit is applied on each partition before the
    shuffle, so no task ever holds more than ``k`` values per column and
    partition.
    """
    names = list(columns if columns is not None else df.columns)
    toks = tuple(tokens)
    missing = long_text(df, names).filter(is_missing_broad(F.col("value"), toks))
    distinct = missing.select("column_name", "value").distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_first())
    ranked = distinct.withColumn("sample_rank", F.row_number().over(w)).filter(F.col("sample_rank") <= k)
    return ranked.select(
        "column_name",
        F.col("sample_rank").cast("int").alias("sample_rank"),
        F.substring(F.col("value"), 1, width).alias("sample"),
    )


def quality_audit(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    k: int = 3,
    width: int = 15,
    tokens: Iterable[str] = BROAD_TOKENS,
) -> DataFrame:
    """Missing count, percentage and up to ``k`` sample values per column.

    ``samples`` is an array in sample order (NULL first), empty when the
    column has no missing values.
    """
    names = list(columns if columns is not None else df.columns)
    profile = missing_profile(df, names, tokens)
    samples = (
        missing_samples(df, names, k, width, tokens)
        .groupBy("column_name")
        .agg(F.array_sort(F.collect_list(F.struct("sample_rank", "sample"))).alias("__s"))
        .select("column_name", F.transform("__s", lambda s: s["sample"]).alias("samples"))
    )
    order = df.sparkSession.createDataFrame(
        [(c, i) for i, c in enumerate(names)], "column_name string, __pos int"
    )
    return (
        profile.join(F.broadcast(order), "column_name")
        .join(samples, "column_name", "left")
        .select(
            "column_name",
            "missing_count",
            "missing_pct",
            F.coalesce(F.col("samples"), F.array().cast("array<string>")).alias("samples"),
            "__pos",
        )
        .orderBy("__pos")
        .drop("__pos")
    )


def validate_complete(
    df: DataFrame, columns: Sequence[str], null_only: Sequence[str] = ()
) -> DataFrame:
    """Per column: values still missing (narrow test, or NULL only) and a clean flag."""
    tests = [col_ref(c).isNull() if c in null_only else is_missing(c) for c in columns]
    wide = df.agg(*[F.count_if(t).alias(f"r{i}") for i, t in enumerate(tests)])
    return rows_from_structs(
        wide,
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"r{i}").alias("remaining"),
                (F.col(f"r{i}") == 0).alias("clean"),
            )
            for i, c in enumerate(columns)
        ],
    )


def count_value(df: DataFrame, column: str, value: str, alias: str = "n") -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly; NULL never matches."""
    return df.agg(F.count_if(col_ref(column) == F.lit(value)).alias(alias))


def retention_from_counts(counts: DataFrame, stages: Sequence[tuple[str, str]]) -> DataFrame:
    """Retention rows from a one-row frame of stage counts.

    ``stages`` pairs each stage name with the column of ``counts`` that holds
    its row count, in stage order. The first stage is the denominator.
    """
    first = F.col(stages[0][1])
    structs = []
    for i, (name, c) in enumerate(stages):
        left = F.col(c).cast("bigint")
        removed = F.lit(0).cast("bigint") if i == 0 else (F.col(stages[i - 1][1]) - F.col(c)).cast("bigint")
        structs.append(
            F.struct(
                F.lit(name).alias("stage"),
                F.lit(i + 1).cast("int").alias("stage_order"),
                left.alias("rows_left"),
                removed.alias("rows_removed"),
                _pct(left, first).alias("pct_kept"),
            )
        )
    return rows_from_structs(counts, structs)


def retention_report(stages: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """For named successive stages of a table: rows left, rows removed, percent of the first kept.

    Each stage is counted by its own job; the report itself is one row per
    stage and never touches the data rows.
    """
    spark = stages[0][1].sparkSession
    counts = spark.range(1).select(
        *[sdf.select(F.count(F.lit(1))).scalar().alias(f"c{i}") for i, (_, sdf) in enumerate(stages)]
    )
    return retention_from_counts(counts, [(name, f"c{i}") for i, (name, _) in enumerate(stages)])


def missing_profile_by_group(
    df: DataFrame,
    group: str,
    columns: Sequence[str],
    tokens: Iterable[str] = BROAD_TOKENS,
) -> DataFrame:
    """Broad missing counts and rates of ``columns`` within each value of ``group``.

    One aggregation keyed by the group; partial aggregation keeps a group with
    a large share of the rows cheap.
    """
    toks = tuple(tokens)
    wide = df.groupBy(col_ref(group).alias(group)).agg(
        F.count(F.lit(1)).alias(_ROWS),
        *[F.count_if(is_missing_broad(c, toks)).alias(f"m{i}") for i, c in enumerate(columns)],
    )
    return wide.select(
        col_ref(group),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(_ROWS).alias("rows"),
                        F.col(f"m{i}").alias("missing_count"),
                        _pct(F.col(f"m{i}"), F.col(_ROWS)).alias("missing_pct"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ),
    )

