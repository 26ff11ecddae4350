"""Weights that give a group of rows the mix of another one.

Rows are counted by their combination of two answers first. The weights are fitted to
these counts alone by iterative proportional fitting: factors for the values of one
column, then of the other, in turn, until both columns have the wanted shares.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.sources.storage import checkpoint_table

# Largest deviation from a wanted share, relative to it.
EXACT = 1e-6
# Passes after which the two columns' shares are taken to contradict each other.
PASSES = 20_000


def _pooled(values: pd.Series, n: np.ndarray, wanted: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Code of each cell's value, with rare values sharing code 0, and the wanted share of each code."""
    codes, found = pd.factorize(values, use_na_sentinel=False)
    have, want = np.bincount(codes, n, len(found)), np.bincount(codes, wanted, len(found))
    rare = (have < least) | (want < least)
    codes = np.where(rare[codes], 0, codes + 1)
    have, want = np.bincount(codes, n, len(found) + 1), np.bincount(codes, wanted, len(found) + 1)
    # Nothing can stand in for a pooled value that these rows lack.
    want[have == 0] = 0
    return codes, want / max(want.sum(), 1)


def fit_weights(cells: pd.DataFrame, first: str, second: str, least: int) -> np.ndarray:
    """A weight for each cell of ``n`` rows, so that both columns get the shares of ``wanted``; 1 on average.

    NaN if no weights do, such as where no rows are wanted.
    """
    n, wanted = cells["n"].to_numpy(float), cells["wanted"].to_numpy(float)
    sides = [_pooled(cells[c], n, wanted, least) for c in (first, second)]
    weight = np.ones(len(cells))
    for _ in range(PASSES):
        worst = 0.0
        for codes, share in sides:
            have = np.bincount(codes, n * weight, len(share)) / max(n.sum(), 1)
            factor = np.divide(share, have, out=np.zeros_like(share), where=have > 0)
            # A wanted value whose rows all weigh nothing can't be reached.
            if ((share > 0) & (have == 0)).any() or not share.any():
                return np.full(len(cells), np.nan)
            worst = max(worst, np.abs(factor[share > 0] - 1).max())
            weight = weight * factor[codes]
        if worst <= EXACT:
            return weight
    return np.full(len(cells), np.nan)


def raking_weights(df: DataFrame, wanted: DataFrame, group: str, first: str, second: str, least: int = 50) -> DataFrame:
    """``df`` with a ``weight``, so that each ``group`` gets the mix that ``wanted`` has in both columns.

    A row's weight is a factor of its ``first`` times one of its ``second`` value. NULL is a
    value like any other. Values that fewer than ``least`` rows have, in the group or in
    ``wanted``, count as one. Weights average 1 in each group, and are NULL where the shares
    of the two columns contradict each other. A task holds the cells of a group: its
    different pairs of values, not its rows.
    """
    cells = df.groupBy(group, first, second).agg(F.count(F.lit(1)).alias("n"), F.lit(0).cast("long").alias("wanted"))
    groups = df.agg(F.collect_set(group)).scalar()
    mix = wanted.groupBy(first, second).agg(F.count(F.lit(1)).alias("wanted"))
    mix = mix.select(F.explode(groups).alias(group), first, second, F.lit(0).cast("long").alias("n"), "wanted")
    cells = cells.unionByName(mix).groupBy(group, first, second).agg(F.sum("n").alias("n"), F.sum("wanted").alias("wanted"))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        return rows.assign(weight=fit_weights(rows, first, second, least))[[group, first, second, "weight"]]

    kinds = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join(f"`{c}` {kinds[c]}" for c in (group, first, second)) + ", weight double"
    weights = cells.groupBy(group).applyInPandas(fitted, schema)
    # Written first, so that a join with very frequent cells can be split.
    weights = checkpoint_table(weights.toDF("__group", "__first", "__second", "weight"), "cell-weights")
    same = [F.col(c).eqNullSafe(F.col(k)) for c, k in ((group, "__group"), (first, "__first"), (second, "__second"))]
    weight = F.when(~F.isnan("weight"), F.col("weight")).alias("weight")
    return df.join(weights, same, "left").select(*df.columns, weight)
