"""Approximate nearest vectors with a forest of random-projection trees.

Each tree halves a bounded sample of the vectors again and again by random
planes; every vector then falls into one leaf of each tree. A query goes down all
trees through one shared priority queue, which always opens the most promising
node next, until the opened leaves hold enough vectors, and more than k different ones if
there are so many. Those are reranked by
their exact inner products.

Planes and leaf sizes are a few MB at most and go to every task; vectors meet the
queries leaf by leaf. A leaf with very many vectors is split, as are its queries,
and a task holds the vectors of one part at a time.

Defined results: a vector that is null, empty, zero, or holds a null, NaN or
infinite component takes no part, neither does one of another length than most or
one with a null id; equal scores rank by id; of rows that repeat an id, one is ranked.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.exact_topk import usable
from tabprep.llm.text_hashes import mix

TREES = 4
# The planes are fit on so many vectors at most, those with the smallest hashes of their ids.
SAMPLE = 20_000
DEPTH = 8
LEAST_IN_LEAF = 8
# A query opens leaves until they hold so many times the number of all vectors, those
# met in several trees counted each time. Vectors without any structure need this much
# for a recall over 0.9; clustered ones need a small part of it.
EFFORT = 1.1
# Vectors of a leaf that one task compares with the leaf's queries.
LEAF_PART = 8192
# Queries of all leaves that are dealt to one block; a leaf meets a part of them.
QUERY_BLOCK = 32_768
# Queries in one row, which are compared at once.
ASKED = 1024
# Bytes of packed vectors that a task collects before it hands them on.
PACKED_BYTES = 16 << 20

_PACKED = "block int, leaf int, part int, is_query boolean, ids binary, vectors binary"


def _power(length: np.ndarray | float) -> np.ndarray | float:
    """The nearest power of two, by which numbers can be divided without rounding."""
    return 2.0 ** np.round(np.log2(length))


class Forest:
    """Trees whose inner nodes hold a plane; leaves are numbered through all trees."""

    def __init__(
        self, sample: np.ndarray, trees: int, depth: int, seed: int = 0, ids: np.ndarray | None = None, k: int = 0
    ):
        self.ids, self.k = np.arange(len(sample)) if ids is None else ids, k
        self.random = np.random.default_rng(seed)
        self.planes: list[np.ndarray] = []
        self.levels: list[float] = []
        self.below: list[tuple[int, int]] = []  # a node, or ~leaf
        self.share: list[float] = []  # of the sample, by leaf
        self.some: list[set[int]] = []  # up to k + 1 ids of the sample, by leaf
        self.roots = [self._grow(sample, np.arange(len(sample)), depth) for _ in range(trees)]
        self.planes = np.array(self.planes).reshape(-1, sample.shape[1])
        self.levels = np.array(self.levels)
        # The usual length of a vector, to the next power of two.
        self.size = _power(np.median(np.linalg.norm(sample, axis=1))) if len(sample) else 1.0

    def _grow(self, sample: np.ndarray, rows: np.ndarray, depth: int) -> int:
        if not depth:
            self.share.append(len(rows) / max(1, len(sample)))
            self.some.append(set(np.unique(self.ids[rows])[: self.k + 1].tolist()))
            return ~(len(self.share) - 1)
        plane = self.random.normal(size=sample.shape[1])
        if len(rows) > 1:
            a, b = self.random.choice(rows, 2, replace=False)
            plane = plane * 1e-6 + sample[a] - sample[b]
        plane /= np.linalg.norm(plane)
        height = sample[rows] @ plane
        level = float(np.median(height)) if len(rows) else 0.0
        node = len(self.below)
        self.planes.append(plane)
        self.levels.append(level)
        self.below.append((0, 0))
        low = height < level
        self.below[node] = self._grow(sample, rows[low], depth - 1), self._grow(sample, rows[~low], depth - 1)
        return node

    def heights(self, vectors: np.ndarray) -> np.ndarray:
        """How far each vector lies above each plane, against the usual length; rounded, so that equal vectors go the same way."""
        return np.round((vectors @ self.planes.T - self.levels) / self.size, 9)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        heights, out = self.heights(vectors), np.empty((len(vectors), len(self.roots)), dtype=np.int64)
        for tree, root in enumerate(self.roots):
            todo = [(root, np.arange(len(vectors)))]
            while todo:
                node, rows = todo.pop()
                if node < 0:
                    out[rows, tree] = ~node
                elif len(rows):
                    low = heights[rows, node] < 0
                    todo += [(self.below[node][0], rows[low]), (self.below[node][1], rows[~low])]
        return out

    def search(self, heights: list[float], effort: float) -> list[int]:
        """Leaves to look into, best first; a node is as good as the worst turn on the way to it."""
        queue = [(-np.inf, root) for root in self.roots]
        found: list[int] = []
        seen: set[int] = set()
        while queue and (effort > 0 or len(seen) <= self.k):
            cost, node = heapq.heappop(queue)
            if node < 0:
                found.append(~node)
                effort -= self.share[~node]
                if len(seen) <= self.k:
                    seen |= self.some[~node]
                continue
            height, (low, high) = heights[node], self.below[node]
            heapq.heappush(queue, (max(cost, height), low))
            heapq.heappush(queue, (max(cost, -height), high))
        return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.int32(), pa.bool_(), pa.binary(), pa.binary())
    arrays = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays(arrays, names=["block", "leaf", "part", "is_query", "ids", "vectors"])


def _routed(
    batches: Iterator[pa.RecordBatch], forest: Forest, parts: np.ndarray, blocks: int, effort: float
) -> Iterator[pa.RecordBatch]:
    """Each batch's vectors and queries, packed by leaf: vectors for every block of queries, queries for every part."""
    rows: list[tuple] = []
    size = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, vectors = batch["vec_id"].to_numpy(), _matrix(batch["vector"])
        queries = np.flatnonzero(batch["is_query"].to_numpy(zero_copy_only=False).astype(bool))
        looked = [forest.search(h, effort) for h in forest.heights(vectors[queries]).tolist()]
        opened = np.array([leaf for own in looked for leaf in own], dtype=np.int64)
        asking = np.repeat(queries, [len(own) for own in looked])
        leaves = forest.leaves(vectors)
        own = np.repeat(np.arange(len(ids)), leaves.shape[1])
        # Mixed, as queries may be chosen by their ids.
        dealt = mix(ids.astype(np.uint64))
        for is_query, leaf, row in ((False, leaves.ravel(), own), (True, opened, asking)):
            group = (dealt[row] % (np.uint64(blocks) if is_query else parts[leaf].astype(np.uint64))).astype(np.int64)
            order = np.lexsort((row, group, leaf))
            leaf, group, row = leaf[order], group[order], row[order]
            cuts = np.flatnonzero(np.diff(leaf * (max(blocks, parts.max()) + 1) + group, prepend=-1))
            for a, b in zip(cuts.tolist(), [*cuts[1:].tolist(), len(row)], strict=True):
                for low in range(a, b, ASKED):
                    at = row[low : min(low + ASKED, b)]
                    packed = ids[at].tobytes(), vectors[at].tobytes()
                    for copy in range(parts[leaf[a]] if is_query else blocks):
                        block, part = (int(group[a]), copy) if is_query else (copy, int(group[a]))
                        rows.append((block, int(leaf[a]), part, is_query, *packed))
                        size += len(packed[1])
                        if size >= PACKED_BYTES:
                            yield _packed_batch(rows)
                            rows, size = [], 0
    yield _packed_batch(rows)


def _best(query: np.ndarray, vec: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best distinct vectors of each query, best first."""
    order = np.lexsort((vec, -score, query))
    query, vec, score = query[order], vec[order], score[order]
    new = np.ones(len(query), dtype=bool)
    new[1:] = (query[1:] != query[:-1]) | (vec[1:] != vec[:-1])
    query, vec, score = query[new], vec[new], score[new]
    first = np.flatnonzero(np.diff(query, prepend=query[0] - 1 if len(query) else 0))
    rank = np.arange(len(query)) - np.repeat(first, np.diff(np.append(first, len(query))))
    return query[rank < k], vec[rank < k], score[rank < k]


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray]:
    ids = np.frombuffer(row["ids"], dtype=np.int64)
    return ids, np.frombuffer(row["vectors"], dtype=np.float64).reshape(len(ids), -1)


def _compared(vectors: tuple[np.ndarray, np.ndarray], asking: np.ndarray, points: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k best of the vectors, ordered by id, for each query."""
    ids, matrix = vectors
    # Rounded against the largest score there can be, so that equal vectors tie whatever their place in the product.
    largest = np.linalg.norm(points, axis=1, keepdims=True) * np.linalg.norm(matrix, axis=1).max(initial=0)
    scores = np.round((points / _power(largest)) @ matrix.T, 12)
    scores[asking[:, None] == ids[None, :]] = -np.inf
    # The smaller of two equal ids comes first, so a stable sort keeps the right ties.
    best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    row = np.repeat(np.arange(len(asking)), best.shape[1])
    best = best.ravel()
    real = np.isfinite(scores[row, best])
    row, best = row[real], best[real]
    return asking[row], ids[best], (points[row] * matrix[best]).sum(axis=1)


def _reranked(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Compare queries and vectors that come ordered by block, leaf and part, vectors first.

    For each query of a block, the k best of this task are kept.
    """
    ordered = (row for batch in batches for row in batch.to_pylist())
    for _, block in groupby(ordered, key=itemgetter("block")):
        kept = (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0))
        waiting: list[tuple[np.ndarray, ...]] = []
        for _, group in groupby(block, key=itemgetter("leaf", "part")):
            vectors: list[tuple] = []
            matrix = None
            for row in group:
                if not row["is_query"]:
                    vectors.append(_unpacked(row))
                    continue
                if not vectors:
                    continue
                if matrix is None:
                    ids, points = (np.concatenate(c) for c in zip(*vectors, strict=True))
                    order = np.argsort(ids, kind="stable")
                    matrix = ids[order], points[order]
                waiting.append(_compared(matrix, *_unpacked(row), k))
                if sum(len(w[0]) for w in waiting) > 500_000:
                    kept, waiting = _best(*(np.concatenate(c) for c in zip(kept, *waiting, strict=True)), k), []
        query, vec, score = _best(*(np.concatenate(c) for c in zip(kept, *waiting, strict=True)), k)
        yield pa.RecordBatch.from_pydict({"query_id": query, "vec_id": vec, "score": score})


def nearest_vectors(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    vec_id: str = "vec_id",
    vector: str = "embedding",
    trees: int = TREES,
    effort: float = EFFORT,
) -> DataFrame:
    """For each row that ``is_query`` marks, the nearest other rows found: query_id, rank, vec_id, score."""
    valid = usable(F.col(vector)) & F.exists(F.col(vector), lambda x: x != 0) & F.col(vec_id).isNotNull()
    rows = vectors.where(valid).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.col(vector).cast("array<double>").alias("vector"),
        is_query.alias("is_query"),
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("count"), F.count_if("is_query"))
    lengths = lengths.orderBy(F.desc("count"), "length").first()
    length, count, asked = lengths or (1, 0, 0)
    rows = rows.where(F.size("vector") == length)
    sample = rows.select("vec_id", "vector").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).toArrow()
    depth = int(np.clip(np.log2(max(count, 1) / LEAST_IN_LEAF), 1, DEPTH))
    points = _matrix(sample["vector"].combine_chunks()) if len(sample) else np.zeros((0, length))
    forest = Forest(points, trees, depth, ids=sample["vec_id"].to_numpy(), k=k)
    parts = np.maximum(1, np.ceil(np.array(forest.share) * count / LEAF_PART)).astype(np.int64)

    blocks = max(1, -(-asked // QUERY_BLOCK))

    packed = rows.mapInArrow(lambda batches: _routed(batches, forest, parts, blocks, effort), _PACKED)
    met = packed.repartition("block", "leaf", "part").sortWithinPartitions("block", "leaf", "part", "is_query")
    lists = met.mapInArrow(lambda batches: _reranked(batches, k), "query_id long, vec_id long, score double")
    # A vector can be found in several trees and tasks.
    once = lists.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = once.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
