"""Whitening, near-duplicate vectors and ranked documents against plain versions over rows made up here."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabprep.llm import cover_tree, document_tree, whitening
from tabprep.llm.cover_tree import near_duplicate_vectors
from tabprep.llm.document_tree import ranked_documents
from tabprep.llm.whitening import largest_roots, polynomial_modulo, principal_components, whiten

# Clashing names: columns that the operators also make themselves.
VECTORS = "vec_id long, embedding array<double>, id long, block string, n string, component int"


def table(spark, vectors, ids=None):
    ids = range(len(vectors)) if ids is None else ids
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], 7, "b", "n", None) for i, v in zip(ids, vectors, strict=True)]
    return spark.createDataFrame(rows, VECTORS)


def unusable(size: int) -> list:
    return [None, [], [None] * size, [math.nan] * size, [math.inf] + [1.0] * (size - 1)]


# --- whitening ------------------------------------------------------------------


def plain_whitening(vectors: np.ndarray, components: int):
    grid = np.floor(vectors * 64)
    fit = np.unique(grid, axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(fit.shape[1], -1))
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    n = len(fit)
    deviation = ((n * grid - fit.sum(axis=0)) ** 2).sum(axis=1)
    return n, deviation, (grid - fit.mean(axis=0)) @ axes / np.sqrt(values), values / np.cov(fit.T, bias=True).trace()


def test_whitened_values_equal_a_plain_version(spark):
    chance = np.random.default_rng(3)
    vectors = chance.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2]
    vectors[1] = vectors[0]
    ids = [None, 5, 5, *range(10, 307)]
    odd = unusable(6) + [[1.0, 2.0]]
    found = whiten(table(spark, [*vectors.tolist(), *odd], [*ids, *range(900, 906)]), components=4).toPandas()
    n, deviation, whitened, explained = plain_whitening(vectors, 4)
    assert n == 299 and len(found) == 4 * len(vectors)
    assert set(found["n"]) == {n} and found["identity_error"].max() < 1e-9
    assert sorted(map(int, found["deviation"][found["component"] == 1])) == sorted(deviation.astype(int))
    for k in range(4):
        own = found[found["component"] == k + 1]
        assert np.allclose(own["explained"], explained[k], rtol=1e-12)
        assert np.allclose(np.sort(np.abs(own["whitened"])), np.sort(np.abs(whitened[:, k])), atol=1e-10)


def test_equal_variances_and_missing_directions(spark):
    # A square in the plane: both variances are equal, and the third dimension never changes.
    square = [[a, b, 1.0] for a in (-1.0, 1.0) for b in (-1.0, 1.0)]
    found = whiten(table(spark, square)).toPandas()
    assert set(found["component"]) == {1, 2} and np.allclose(found["explained"], 0.5)
    assert found["identity_error"].max() < 1e-12
    assert np.allclose(found.groupby("vec_id")["whitened"].apply(lambda w: (w**2).sum()), 2)


def test_whitening_of_tables_without_variance(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, unusable(3))).count() == 0
    assert whiten(table(spark, [[1.0, 2.0]] * 3)).count() == 0


def test_huge_components_stay_exact(spark):
    found = whiten(table(spark, [[2.0**50, 0.0], [-(2.0**50), 1.0], [0.0, 5.0]])).toPandas()
    grid = [(2**56, 0), (-(2**56), 64), (0, 320)]
    deviation = [sum((3 * x - s) ** 2 for x, s in zip(g, (0, 384), strict=True)) for g in grid]
    assert [int(d) for d in found[found["component"] == 1].sort_values("vec_id")["deviation"]] == deviation
    assert found["identity_error"].max() < 1e-9


def test_polynomial_and_roots_of_a_known_matrix():
    # Roots 9, 4, 4 and 0, turned by an orthogonal matrix of halves.
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], dtype=object)
    matrix = turn @ np.diag([9, 4, 4, 0]).astype(object) @ turn.T
    prime = 2**31 - 1
    # (x - 36) (x - 16)**2 x, for four times the matrix
    expected = [0, -9216, 1408, -68, 1]
    assert polynomial_modulo(matrix, prime).tolist() == [c % prime for c in expected]
    roots, shift = largest_roots(expected, 4)
    assert [r / 2**shift for r in roots] == [36, 16, 16]
    shares, axes = principal_components(matrix, expected, 4)
    assert np.allclose(shares, [36 / 68, 16 / 68, 16 / 68])
    assert np.allclose(axes.T @ axes, np.eye(3), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ axes, axes * [36, 16, 16], atol=1e-12)


def test_close_roots_keep_their_own_components():
    # Two variances that differ by one part in a billion.
    turn = np.array([[3, 4], [-4, 3]], dtype=object)
    matrix = turn @ np.diag([10**9 + 1, 10**9]).astype(object) @ turn.T
    trace, product = int(np.trace(matrix)), int(matrix[0, 0] * matrix[1, 1] - matrix[0, 1] * matrix[1, 0])
    _, axes = principal_components(matrix, [product, -trace, 1], 2)
    assert np.allclose(np.abs(axes), [[0.6, 0.8], [0.8, 0.6]], atol=1e-14)


# --- near-duplicate vectors -------------------------------------------------------


def plain_groups(ids, vectors, cosine):
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    linked = unit @ unit.T >= cosine
    component = np.arange(len(ids))
    while True:
        lower = np.array([component[row].min() for row in linked])
        if (lower == component).all():
            break
        component = lower
    named = {}
    for i, c in zip(ids, component, strict=True):
        named[c] = min(i, named.get(c, i), key=lambda x: (x is None, x or 0))
    return sorted(zip(ids, linked.sum(axis=1) - 1, (named[c] for c in component), strict=True), key=str)


@pytest.mark.parametrize("block", [16, 64, 4096])
def test_links_equal_all_pairs(spark, block):
    chance = np.random.default_rng(8)
    centres = chance.normal(size=(12, 5))
    near = centres[chance.integers(12, size=260)] + chance.normal(size=(260, 5)) * chance.choice([0.01, 0.2, 0.6], size=(260, 1))
    vectors = np.vstack([near, near[:20], near[:10] * 3, np.repeat(near[:1], 40, axis=0)])
    ids = [None, None, *range(2, len(vectors) - 1), 5]
    found = near_duplicate_vectors(table(spark, vectors.tolist(), ids), cosine=0.95, block=block)
    assert sorted(map(tuple, found.collect()), key=str) == plain_groups(ids, vectors, 0.95)


def test_vectors_that_link_with_nothing(spark):
    odd = [*unusable(2), [0.0, 0.0], [1.0, 0.0, 0.0], [1.0, 0.0], [1e-200, 0.0], [1e200, 0.0]]
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table(spark, odd)).collect()}
    assert found == {i: (0, i) for i in range(7)} | {i: (2, 7) for i in (7, 8, 9)}
    assert near_duplicate_vectors(table(spark, [])).count() == 0


def test_cover_tree_levels():
    unit = cover_tree.unit_vectors(np_list(np.random.default_rng(2).normal(size=(400, 3))))
    tree = cover_tree.cover_tree(unit, 0.2)
    assert sorted(tree.order) == list(range(400))
    for node in range(len(tree.low)):
        own = tree.unit[tree.low[node] : tree.high[node]]
        assert np.sqrt(np.maximum(0, 2 - 2 * own @ own[0])).max() <= tree.radius[node] + 1e-7
        inner = tree.unit[tree.low[tree.first[node] : tree.last[node]]]
        if len(inner) > 1:
            apart = np.sqrt(np.maximum(0, 2 - 2 * inner @ inner.T))[~np.eye(len(inner), dtype=bool)]
            assert apart.min() > 2.0 ** (np.ceil(np.log2(tree.radius[node])) - 1) - 1e-7


def np_list(rows: np.ndarray) -> pa.Array:
    return pa.array(rows.tolist(), pa.list_(pa.float64()))


# --- ranked documents ---------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))


def plain_ranking(docs, items, k):
    counted = [(i, terms(t)) for i, t in docs if terms(t)]
    n, all_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    frequency = Counter(w for _, c in counted for w in c)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counted:
            m = 75 + (25 * sum(own.values()) * n) // all_terms
            score = sum(
                repeats * math.floor(1000 * math.log((2 * n + 2) / (2 * frequency[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 12 * m))
                for w, repeats in terms(text).items()
                if w in own
            )
            if score > 0:
                scores.append((-score, doc is None, doc or 0, doc))
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def test_ranking_equals_scores_of_all_documents(spark, monkeypatch):
    # Small trees and passes, so that several of each are needed.
    chance = random.Random(4)
    vocabulary = ["".join(chance.choices("abcdeé", k=chance.randint(1, 4))) for _ in range(120)]
    weights = [1 / (i + 1) for i in range(120)]
    text = lambda n: " ".join(chance.choices(vocabulary, weights, k=n))
    docs = [(i, text(chance.randint(1, 80))) for i in range(500)]
    docs += [docs[3], docs[3], (None, docs[4][1]), (600, None), (601, ""), (602, " .,- "), (603, text(20_000)), (604, docs[5][1].upper())]
    items = [(i, text(12)) for i in range(30)] + [(3, text(5)), (None, text(5)), (40, None), (41, "..."), (42, "zzzz")]
    monkeypatch.setattr(document_tree, "QUERY_BYTES", 400)
    monkeypatch.setattr(document_tree, "TREE", 200)
    rows = spark.createDataFrame([(*d, 1, 2, "q") for d in docs], "doc_id long, text string, rank int, score long, item_id string")
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = ranked_documents(rows, asked, k=7)
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranking(docs, items, 7)


def test_ranking_of_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ranked_documents(docs, items.where(F.lit(False))).count() == 0
    assert ranked_documents(docs.where(F.lit(False)), items).count() == 0
