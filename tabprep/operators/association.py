"""Contingency tables and association strength between two categorical answers.

Cells are counted with one group-by; row and column totals are sums over the
cell table, whose size is the number of observed category pairs, not the
number of rows. The chi-square statistic covers every cell of the full
``r x c`` grid without building it: an empty cell contributes exactly its
expected count, and the expected counts of all cells add up to ``N``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def contingency_cells(df: DataFrame, row: Column, col: Column, row_alias: str, col_alias: str) -> DataFrame:
    """Observed counts ``n`` per (row category, column category), one per pair seen."""
    pairs = df.select(row.alias(row_alias), col.alias(col_alias))
    return pairs.groupBy(row_alias, col_alias).agg(F.count(F.lit(1)).alias("n"))


def contingency_table(cells: DataFrame, row_alias: str, col_alias: str) -> DataFrame:
    """Add expected counts (row total x column total / N) and lift (n / expected)."""
    row_totals = cells.groupBy(row_alias).agg(F.sum("n").alias("__row_total"))
    col_totals = cells.groupBy(col_alias).agg(F.sum("n").alias("__col_total"))
    total = cells.select(F.sum("n")).scalar()
    joined = cells.join(
        row_totals, cells[row_alias].eqNullSafe(row_totals[row_alias])
    ).drop(row_totals[row_alias])
    joined = joined.join(col_totals, joined[col_alias].eqNullSafe(col_totals[col_alias])).drop(
        col_totals[col_alias]
    )
    expected = F.col("__row_total").cast("double") * F.col("__col_total") / total
    return joined.select(
        row_alias,
        col_alias,
        "n",
        expected.alias("expected"),
        (F.col("n") / expected).alias("lift"),
    )


def association_strength(cells: DataFrame, row_alias: str, col_alias: str) -> DataFrame:
    """One row: N, numbers of row and column categories, chi-square and Cramér's V.

    Cramér's V is NULL when either side has fewer than two categories.
    """
    table = contingency_table(cells, row_alias, col_alias)
    e = F.col("expected")

    def categories(c: str) -> Column:
        # NULL is a category of its own; count_distinct alone would skip it.
        return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))

    stats = table.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_total"),
        categories(row_alias).cast("int").alias("r"),
        categories(col_alias).cast("int").alias("c"),
        F.sum((F.col("n") - e) * (F.col("n") - e) / e).alias("__observed_part"),
        F.sum(e).alias("__expected_seen"),
    )
    chi = F.col("__observed_part") + (F.col("n_total") - F.col("__expected_seen"))
    k = F.least(F.col("r"), F.col("c"))
    return stats.select(
        "n_total",
        "r",
        "c",
        chi.alias("chi_square"),
        F.when(k >= 2, F.sqrt(chi / (F.col("n_total") * (k - 1)))).alias("cramers_v"),
    )
