"""Null ids, repeated rows and unusual values in the training-data operators, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.llm import toxicity, warc
from tabprep.llm.exact_topk import exact_top_k
from tabprep.llm.projection_forest import nearest_vectors
from tabprep.llm.sharding import shard_records
from tabprep.llm.shingle_join import keep_one_of_each_group, links_within, near_duplicates
from tabprep.sources.storage import new_output_path


def test_pages_without_an_id_are_archived(spark):
    long = "<html>" + "x" * 200
    rows = [(None, "u", long), (4, "v", long), (7, "w", long), (None, None, "short"), (None, "a", "y" * 150), (None, "b", "y" * 150)]
    path = new_output_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = Counter((r["page_id"], r["url"], r["payload_digest"], r["refers_to"]) for r in warc.read_archives(spark, path).collect())
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    refers = {("u", long): 4, ("w", long): 4}
    assert found == Counter((i, u, digest(t), refers.get((u, t))) for i, u, t in rows)


def test_repeated_query_rows_are_answered_one_by_one(spark):
    chance = np.random.default_rng(1)
    vectors = chance.integers(-3, 4, size=(40, 4)).astype(float)
    ids = [0, 0, 0, 10, *range(11, 47)]
    vectors[1] = vectors[0]
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in zip(ids, vectors, strict=True)], "vec_id long, embedding array<double>")
    found = exact_top_k(rows, F.col("vec_id") % 10 == 0, k=5, tile_vectors=7, tile_queries=2)
    expected = []
    for i in range(40):
        if ids[i] % 10 == 0:
            scores = [(-int(65536 * vectors[i] @ vectors[j]), ids[j]) for j in range(40) if j != i]
            expected += [(ids[i], rank, j, -s) for rank, (s, j) in enumerate(sorted(scores)[:5], 1)]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


@pytest.mark.parametrize("scale", [1e-7, 1.0, 1e90])
def test_nearest_vectors_of_any_length(spark, scale):
    vectors = np.random.default_rng(2).normal(size=(300, 6)) * scale
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["rank"]): r["vec_id"] for r in nearest_vectors(rows, F.col("vec_id") % 20 == 0, k=5).collect()}
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -math.inf)
    right = sum(found[q, 1] == scores[q].argmax() for q in range(0, 300, 20))
    assert right >= 14


def test_many_rows_of_one_id_spread_over_the_shards(spark):
    rows = spark.range(20_000).select(
        F.when(F.col("id") % 2 == 0, 7).when(F.col("id") % 5 == 0, F.lit(None)).otherwise(F.col("id")).alias("doc_id"),
        F.concat(F.lit("some text "), F.col("id").cast("string")).alias("text"),
    )
    placed = shard_records(rows, shards=8).toPandas()
    loads = placed.groupby("shard")["size"].sum()
    assert len(placed) == 20_000 and loads.max() - loads.min() < 0.02 * loads.mean()
    assert all(sorted(places) == list(range(len(places))) for _, places in placed.groupby("shard")["place"])


def test_near_copies_without_an_id(spark):
    base = [str(i) for i in range(60)]
    near = [*base[:59], "x"]
    rows = [(None, " ".join(base)), (5, " ".join(near)), (3, " ".join(base)), (None, "alone here"), (None, None), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect())
    assert found == Counter([(None, 56, 3), (5, 56, 3), (3, 56, 3), (None, 1, None), (None, 0, None), (9, 0, 9)])
    assert keep_one_of_each_group(docs).count() == 4


def test_near_copies_when_most_tasks_have_no_rows(spark):
    assert list(links_within([], [], 80)) == []
    docs = spark.createDataFrame([(i, f"a b c d e f g {i % 2}") for i in range(4)], "doc_id long, text string")
    before = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        assert {r["component_id"] for r in near_duplicates(docs).collect()} == {0, 1}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", before)


def test_a_lexicon_keeps_all_its_terms(spark):
    # Made-up insults, more than any fixed limit would keep.
    chance = random.Random(3)
    insults = ["z" + "".join(chance.choices("aeioubdgklmn", k=9)) for _ in range(2400)]
    plain = ["".join(chance.choices("prstvw", k=6)) for _ in range(300)]
    rows = []
    for i in range(3000):
        toxic = i % 2 == 0
        own = chance.sample(plain, 20) + (chance.sample(insults, 100) if toxic else [])
        chance.shuffle(own)
        rows.append((i, " ".join(own), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.drop("toxic"), table.drop("text"))
    assert len(set(lexicon.exact) & set(insults)) > 2300
    assert not set(lexicon.exact) & set(plain)
    assert toxicity.learn_lexicon(table.drop("toxic").repartition(9), table.drop("text")) == lexicon
