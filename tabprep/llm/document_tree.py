"""Rank all documents for each of a set of query texts, by branch and bound over a tree of documents.

Only terms that some query asks for matter, so each document is cut down to those, most
frequent first. Documents that begin with the same terms share a path of a trie, as in an
FP-tree. Every subtree knows the highest frequency of each of its terms and the least
length factor of its documents; a document can't score more than those two allow. A query
goes depth-first into the most promising subtree, and skips each that can't reach the
scores it has already found. Trees hold a bounded number of documents, and a task carries
a query's best scores on from tree to tree.

Scores are sums of whole numbers, so they are equal on every machine. Terms are known by
64-bit hashes.

Defined results: a null or empty document, or one without terms, is never returned and
doesn't count; repeated rows are documents of their own; a document with a null id ranks
after others of its score; a query without terms has no rows; queries that repeat an id are
answered one by one. Other columns don't matter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabprep.llm.postings import text_blocks
from tabprep.llm.text_hashes import PUNCTUATION, range_hashes, string_bytes, word_bounds
from tabprep.sources.storage import checkpoint_table

BEST = 20
# Documents in one tree.
TREE = 8192
# Subtrees of at most so many documents are bounded, one size inside the other.
SUBTREES = (512, 64, 8)
# Leading terms by which documents are put in order; those equal so far stay together.
PATH = 64
# Text of the queries answered in one pass over the documents.
QUERY_BYTES = 16 << 20

_DOCS = "doc_id long, n long, terms array<int>, counts array<int>"
_RANKED = "query int, doc_id long, score long"


def term_hashes(texts: pa.Array) -> list[np.ndarray]:
    """The terms of each text, in their order and with repeats."""
    data, offsets = string_bytes(texts)
    starts, ends, first = word_bounds(data, offsets, PUNCTUATION)
    return np.split(range_hashes(data, starts, ends), first[1:-1]) if len(texts) else []


def _restricted(batches: Iterator[pa.RecordBatch], vocabulary: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each document's number of terms, and those of the vocabulary with their counts."""
    for rows, data, offsets in text_blocks(batches):
        starts, ends, first = word_bounds(data, offsets, PUNCTUATION)
        hashes = range_hashes(data, starts, ends)
        place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
        known = vocabulary[place] == hashes
        size = np.diff(first)
        owner = np.repeat(np.arange(len(size)), size)[known]
        pairs, counts = np.unique(owner * len(vocabulary) + place[known], return_counts=True)
        bounds = pa.array(np.searchsorted(pairs, np.arange(len(size) + 1) * len(vocabulary)).astype(np.int32))
        terms, counts = pa.array((pairs % len(vocabulary)).astype(np.int32)), pa.array(counts.astype(np.int32))
        lists = [pa.ListArray.from_arrays(bounds, values) for values in (terms, counts)]
        yield pa.RecordBatch.from_arrays(
            [rows["doc_id"].cast(pa.int64()), pa.array(size.astype(np.int64)), *lists], names=["doc_id", "n", "terms", "counts"]
        )


def _frequencies(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    total = np.zeros(size, dtype=np.int64)
    for batch in batches:
        total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=size)
    found = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"term": found, "documents": total[found]})


def gain(counts: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term adds to the score for each unit of its weight: grows with its count, falls with the length factor."""
    return (1_000_000_000 * counts) // (1000 * counts + 12 * length)


@dataclass
class Level:
    """Subtrees of one size, in the order of the trie: their parts one level down, and gains by term."""

    parts: np.ndarray
    bounds: np.ndarray
    terms: np.ndarray
    gains: np.ndarray

    def limits(self, low: int, high: int, weights: np.ndarray) -> np.ndarray:
        """The score that no document of each subtree from low to below high can exceed."""
        start, end = self.bounds[low], self.bounds[high]
        upto = np.concatenate([[0], np.cumsum(weights[self.terms[start:end]] * self.gains[start:end])])
        return np.diff(upto[self.bounds[low : high + 1] - start])


def _subtrees(shared: np.ndarray, most: int) -> np.ndarray:
    """Starts of the largest subtrees of at most so many documents; those on one path stay together.

    ``shared`` is the number of leading terms that each document has in common with the one before.
    """
    size = len(shared)
    starts = np.zeros(size, dtype=bool)
    starts[0] = True
    for depth in range(1, PATH + 1):
        edges = np.append(np.flatnonzero(starts), size)
        large = np.repeat(np.diff(edges) > most, np.diff(edges))
        if not large.any():
            break
        starts |= large & (shared < depth)
    return np.flatnonzero(starts)


def document_tree(bounds: np.ndarray, terms: np.ndarray, counts: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, list[Level]]:
    """The order of the documents in the trie, and its levels from the largest subtrees to single documents.

    Document i has the terms from bounds[i] to bounds[i + 1], numbered by falling frequency and in that order.
    """
    size = np.diff(bounds)
    place = np.arange(len(terms)) - np.repeat(bounds[:-1], size)
    owner = np.repeat(np.arange(len(size)), size)
    path = np.full((len(size), PATH), -1, dtype=np.int64)
    path[owner[place < PATH], place[place < PATH]] = terms[place < PATH]
    order = np.lexsort(path.T[::-1])
    path = path[order]
    shared = np.concatenate([[0], np.cumprod(path[1:] == path[:-1], axis=1).sum(axis=1)])
    rank = np.empty(len(order), dtype=np.int64)
    rank[order] = np.arange(len(order))
    owner, length = rank[owner], length[order]

    levels: list[Level] = []
    below = np.arange(len(size))
    many = int(terms.max(initial=0)) + 1
    for most in (1, *reversed(SUBTREES)):
        starts = np.arange(len(size)) if most == 1 else _subtrees(shared, most)
        node = np.searchsorted(starts, owner, side="right") - 1
        keys = node * many + terms
        by_key = np.argsort(keys, kind="stable")
        keys, ordered = keys[by_key], counts[by_key]
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        highest = np.maximum.reduceat(ordered, first) if len(first) else ordered
        keys = keys[first]
        least = np.minimum.reduceat(length, starts)
        edges = np.searchsorted(keys, np.arange(len(starts) + 1) * many)
        parts = np.append(np.searchsorted(below, starts), len(below))
        levels.append(Level(parts, edges, keys % many, gain(highest, least[keys // many])))
        below = starts
    return order, levels[::-1]


class Best:
    """The best documents found so far for one query, as rows of (score, unnamed, doc_id)."""

    def __init__(self, k: int):
        self.k = k
        self.rows = np.empty((0, 3), dtype=np.int64)

    @property
    def least(self) -> int:
        """A score below this can't be among the best any more."""
        return max(1, int(self.rows[-1, 0])) if len(self.rows) == self.k else 1

    def add(self, scores: np.ndarray, unnamed: np.ndarray, ids: np.ndarray) -> None:
        rows = np.vstack([self.rows, np.column_stack([scores, unnamed, ids])])
        self.rows = rows[np.lexsort((rows[:, 2], rows[:, 1], -rows[:, 0]))[: self.k]]


def search(levels: list[Level], weights: np.ndarray, unnamed: np.ndarray, ids: np.ndarray, best: Best) -> None:
    """Add the tree's documents to the best of a query, going into the most promising subtree first."""
    open_parts = [(None, 0, 0, len(levels[0].parts) - 1)]
    while open_parts:
        limit, depth, low, high = open_parts.pop()
        if limit is not None and limit < best.least:
            continue
        level = levels[depth]
        limits = level.limits(low, high, weights)
        promising = np.flatnonzero(limits >= best.least)
        if depth == len(levels) - 1:
            if len(promising):
                best.add(limits[promising], unnamed[low + promising], ids[low + promising])
            continue
        promising = promising[np.argsort(limits[promising], kind="stable")]
        nodes = low + promising
        ranges = zip(limits[promising].tolist(), level.parts[nodes].tolist(), level.parts[nodes + 1].tolist(), strict=True)
        open_parts += [(limit, depth + 1, start, end) for limit, start, end in ranges]


def _ranked(
    batches: Iterator[pa.RecordBatch], queries: list[tuple[np.ndarray, np.ndarray]], rank: np.ndarray, docs: int, terms: int, k: int
) -> Iterator[pa.RecordBatch]:
    """The best documents of a task for each query. ``rank`` numbers the terms by falling frequency."""
    best = [Best(k) for _ in queries]
    weights = np.zeros(len(rank), dtype=np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, TREE):
            rows = batch.slice(start, TREE)
            size = rows["terms"].value_lengths().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(size)])
            owner = np.repeat(np.arange(len(size)), size)
            own = rank[rows["terms"].flatten().to_numpy()]
            order = np.lexsort((own, owner))
            length = 75 + (25 * rows["n"].to_numpy() * docs) // terms
            counts = rows["counts"].flatten().to_numpy().astype(np.int64)
            order, levels = document_tree(bounds, own[order], counts[order], length)
            unnamed = rows["doc_id"].is_null().to_numpy(zero_copy_only=False).astype(np.int64)[order]
            ids = rows["doc_id"].fill_null(0).to_numpy()[order]
            for (asked, weight), found in zip(queries, best, strict=True):
                weights[asked] = weight
                search(levels, weights, unnamed, ids, found)
                weights[asked] = 0
    for query, found in enumerate(best):
        score, unnamed, ids = found.rows.T
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(ids), query, dtype=np.int32)),
                pa.array(ids, mask=unnamed == 1),
                pa.array(score),
            ],
            names=["query", "doc_id", "score"],
        )


def _answered(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The best documents of each query text, named by its place in the list."""
    asked = [np.unique(t, return_counts=True) for t in term_hashes(pa.array(texts, pa.string()))]
    vocabulary = np.unique(np.concatenate([np.empty(0, np.uint64), *(terms for terms, _ in asked)]))
    spark = docs.sparkSession
    if not len(vocabulary):
        return spark.createDataFrame([], _RANKED)
    size = len(vocabulary)
    rows = checkpoint_table(docs.mapInArrow(lambda b: _restricted(b, vocabulary), _DOCS), "restricted-documents")
    count, terms = rows.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    if not count:
        return spark.createDataFrame([], _RANKED)
    frequency = np.zeros(size, dtype=np.int64)
    found = rows.select("terms").mapInArrow(lambda b: _frequencies(b, size), "term long, documents long")
    for term, documents in found.groupBy("term").agg(F.sum("documents")).collect():
        frequency[term] = documents
    weight = np.floor(1000 * np.log((2 * count + 2) / (2 * frequency + 1))).astype(np.int64)
    rank = np.empty(size, dtype=np.int64)
    rank[np.argsort(-frequency, kind="stable")] = np.arange(size)
    queries = []
    for own, repeats in asked:
        place = np.searchsorted(vocabulary, own)
        queries.append((rank[place], weight[place] * repeats))
    return rows.where(F.size("terms") > 0).mapInArrow(lambda b: _ranked(b, queries, rank, count, terms, k), _RANKED)


def ranked_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = BEST,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The k best documents of each item with a score above 0: item_id, rank, doc_id, score."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    asked = items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).alias("item_text"))
    asked = checkpoint_table(asked.withColumn("row", F.monotonically_increasing_id()), "queries")
    passes = 1 + (asked.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0) // QUERY_BYTES
    best_first = (F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    found = None
    for number in range(passes):
        part = asked.where(F.pmod(F.xxhash64("row"), F.lit(passes)) == number).orderBy("row").collect()
        ranked = _answered(rows, [p["item_text"] for p in part], k)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(*best_first))
        ranked = ranked.withColumn("rank", rank).where(F.col("rank") <= k)
        names = docs.sparkSession.createDataFrame([(i, p["item_id"]) for i, p in enumerate(part)], "query int, item_id long")
        ranked = ranked.join(names, "query").select("item_id", "rank", "doc_id", "score")
        found = ranked if found is None else found.union(ranked)
    return found
