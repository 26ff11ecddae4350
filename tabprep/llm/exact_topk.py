"""Exact nearest vectors by tiled matrix products.

Queries are dealt into blocks and candidates into shards of bounded size. Each
pair of block and shard is a tile: one matrix product, of which each query keeps
its k best. The short lists of a query are then merged in a tree, a bounded
number of lists at a time, so no task ever holds all scores of a query.

Components are turned into whole numbers first, so that scores are exact and
equal on every machine.

Defined results: a vector that is null, empty, or holds a null, NaN or infinite
component takes no part, neither does one whose length differs from the query's or
one with a null id; equal scores rank by id; rows that repeat an id are queries and
candidates of their own, and find each other; scores beyond a 64-bit integer are cut
to its range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.sources.storage import checkpoint_table

TILE_QUERIES = 1024
TILE_VECTORS = 4096
# Lists merged at once for a query.
FAN_IN = 32
SCALE = 256.0

_LISTS = "query long, query_id long, vec_id long, score long, shard int"


def usable(vector: Column) -> Column:
    """Not null or empty, and all components finite."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def _scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """All inner products, exact."""
    largest = np.abs(queries).max() * np.abs(vectors).max() * queries.shape[1]
    if largest < 2**53:
        return (queries @ vectors.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    products = whole(queries) @ whole(vectors).T
    return np.clip(products, -(2**63), 2**63 - 1).astype(np.int64)


def best_of_tile(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best vectors of the tile for each query but its own row, ties to the smaller id."""
    lists: list[tuple[np.ndarray, ...]] = []
    names = ("query", "query_id", "vec_id", "score")
    if queries.empty or vectors.empty:
        return pd.DataFrame({name: [] for name in names}, dtype="int64")
    vectors = vectors.sort_values("vec_id", kind="stable")
    for size, part in queries.groupby(queries["vector"].map(len)):
        own = vectors[vectors["vector"].map(len) == size]
        if own.empty:
            continue
        all_ids, all_rows = own["vec_id"].to_numpy(), own["row"].to_numpy()
        scores = _scores(np.stack(part["vector"]), np.stack(own["vector"]))
        for query, query_id, row in zip(part["row"], part["vec_id"], scores, strict=True):
            others = all_rows != query
            ids, row = (all_ids, row) if others.all() else (all_ids[others], row[others])
            if not len(ids):
                continue
            keep = min(k, len(ids))
            bound = np.partition(row, len(row) - keep)[len(row) - keep]
            above = np.flatnonzero(row > bound)
            best = np.concatenate([above, np.flatnonzero(row == bound)[: keep - len(above)]])
            lists.append((np.full(len(best), query), np.full(len(best), query_id), ids[best], row[best]))
    columns = [np.concatenate(c) for c in zip(*lists, strict=True)] if lists else [np.empty(0, dtype=np.int64)] * len(names)
    return pd.DataFrame(dict(zip(names, columns, strict=True)))


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    tile_queries: int = TILE_QUERIES,
    tile_vectors: int = TILE_VECTORS,
) -> DataFrame:
    """For each row that ``is_query`` marks, its k best among all other rows: query_id, rank, vec_id, score."""
    valid = vectors.where(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(vector).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Written, so that each row keeps its number.
    valid = checkpoint_table(valid, "numbered-vectors")
    # Floor of a double is a long; what is beyond it is a whole number already.
    scaled = F.transform(
        F.col("vector"),
        lambda x: F.when(F.abs(x) < 2.0**44, F.floor(x.cast("double") * SCALE).cast("double")).otherwise(
            x.cast("double") * SCALE
        ),
    )
    rows = valid.select("row", "vec_id", scaled.alias("vector"), "is_query")
    counts = rows.agg(F.count(F.lit(1)), F.count(F.when(F.col("is_query"), 1))).first()
    shards, blocks = max(1, -(-counts[0] // tile_vectors)), max(1, -(-counts[1] // tile_queries))

    def dealt(parts: int) -> Column:
        return F.pmod(F.xxhash64("row"), F.lit(parts)).cast("int")

    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.where("is_query").select("row", "vec_id", "vector", dealt(blocks).alias("block"), every(shards).alias("shard"))
    right = rows.select("row", "vec_id", "vector", dealt(shards).alias("shard"), every(blocks).alias("block"))

    def tile(key: tuple, both: pd.DataFrame) -> pd.DataFrame:
        return best_of_tile(both[both["asks"]], both[~both["asks"]], k).assign(shard=key[1])

    tiles = left.withColumn("asks", F.lit(True)).unionByName(right.withColumn("asks", F.lit(False)))
    lists = tiles.groupBy("block", "shard").applyInPandas(tile, _LISTS)
    best_first = (F.col("score").desc(), F.col("vec_id"))
    while shards > FAN_IN:
        shards = -(-shards // FAN_IN)
        lists = lists.withColumn("shard", (F.col("shard") / FAN_IN).cast("int"))
        some = Window.partitionBy("query", "shard").orderBy(*best_first)
        lists = lists.withColumn("rank", F.row_number().over(some)).where(F.col("rank") <= k).drop("rank")
    last = Window.partitionBy("query").orderBy(*best_first)
    ranked = lists.withColumn("rank", F.row_number().over(last)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
