"""Connected components of a graph of any size, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.sources.storage import checkpoint_table


def _to_least(edges: DataFrame) -> DataFrame:
    """Add to each edge (a, b) the least neighbour of ``a``, or ``a`` itself.

    The least neighbours are written first, so that the edges of a node with very many can be split in the join.
    """
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return edges.join(checkpoint_table(least, "least-neighbours"), "a")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for the nodes of edges (a, b).

    Each round links every node to smaller ones only, and all of a node's
    neighbours to the smallest of them, until each component is a star. Rounds
    grow with the logarithm of the longest path. Every round's edges are written,
    so that a lost executor costs one round at most. An edge from a node to itself
    counts for nothing, so a node with no other edge is not in the result.
    """
    edges = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct()
    edges, before = checkpoint_table(edges, "component-edges"), None
    while True:
        # Edges are distinct. Unlike a sum of floats, this doesn't depend on the order of the rows.
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        large = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        small = _to_least(large)
        stars = small.select("a", F.col("least").alias("b")).union(small.select("b", "least").where("b != least"))
        edges = checkpoint_table(stars.distinct(), "component-edges")
