"""Training-data operators against plain versions over rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabprep.llm import (
    components,
    exact_topk,
    mixing,
    packing,
    projection_forest,
    repeated_spans,
    secret_scan,
    sharding,
    shingle_join,
    toxicity,
    warc,
)
from tabprep.llm.components import connected_components
from tabprep.llm.jobs import tokenizer_path
from tabprep.llm.text_hashes import string_bytes
from tabprep.sources.storage import checkpoint_table, new_output_path

# Clashing names: columns that the operators also make themselves.
DOCS = "doc_id long, text string, source string, key long, size string, score double"


def words(seed: int, n: int) -> list[str]:
    chance = random.Random(seed)
    return ["".join(chance.choices("abcdefgh", k=chance.randint(1, 7))) for _ in range(n)]


def texts() -> list[str | None]:
    base = words(1, 300)
    near = [*base[:100], "changed", *base[101:]]
    passage = " ".join(words(2, 60))
    return [
        None,
        "",
        " \t\n",
        "one",
        "two words",
        " ".join(base),
        " ".join(base).upper(),
        " ".join(near),
        " ".join(base),
        f"{' '.join(words(3, 50))} {passage} {' '.join(words(4, 50))}",
        f"{passage} {' '.join(words(5, 40))} é ß",
        "ab" * 400,
        " ".join(words(6, 30_000)),
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", 7, "x", None) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[5]], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_archives_return_every_page(spark):
    long = "<html>" + "x" * 200
    rows = [(3, "u", long), (1, None, long), (2, "u", None), (4, "u", ""), (5, "u", "short"), (6, "u", "short"), (7, "u", "é" * 90)]
    path = new_output_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path, archive_bytes=500)
    found = {r["page_id"]: r for r in warc.read_archives(spark, path).collect()}
    assert len(found) == len(rows)
    for page, url, html in rows:
        own, payload = found[page], (html or "").encode()
        assert own["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert (own["payload_bytes"], own["url"]) == (len(payload), url)
        assert own["refers_to"] == (1 if page == 3 else None)
        assert own["payload"] == (None if page == 3 else payload)


def test_archive_of_no_pages(spark):
    path = new_output_path(spark, "archives")
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), path)
    assert warc.read_archives(spark, path).count() == 0


def test_mixed_sources_come_near_their_targets(spark):
    rows = spark.range(3000).select(
        F.col("id").alias("doc_id"),
        F.repeat(F.lit("w "), (F.col("id") % 50).cast("int")).alias("text"),
        F.when(F.col("id") % 10 > 0, F.concat(F.lit("s"), (F.col("id") % 3).cast("string"))).alias("source"),
        F.lit(1).alias("copies"),
    )
    plan = mixing.mix_plan(rows)
    by_target = plan.groupBy("target", "source_size").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size"))
    found = by_target.collect()
    assert len(found) == 4 and sum(r["target"] for r in found) == pytest.approx(sum(r["size"] for r in found))
    assert all(abs(r["taken"] / r["target"] - 1) < 0.02 for r in found)
    mixed = mixing.mix_documents(rows)
    assert mixed.columns == rows.columns
    assert mixed.count() == plan.agg(F.sum("copies")).first()[0]


def test_exact_search_ranks_ties_by_id(spark):
    chance = np.random.default_rng(0)
    vectors = [[float(x) for x in chance.integers(-2, 3, 4)] for _ in range(300)]
    odd = [(900, None), (950, [1.0, None, 0.0, 0.0]), (901, [float("nan"), 0.0, 0.0, 0.0]), (902, [])]
    table = spark.createDataFrame([*enumerate(vectors), *odd], "vec_id long, embedding array<double>")
    found = exact_topk.exact_top_k(table, F.col("vec_id") % 50 == 0, k=5, tile_queries=2, tile_vectors=7)
    got: dict[int, list] = {}
    for r in found.orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    whole = np.array(vectors) * 256
    for q in range(0, 300, 50):
        scores = (whole @ whole[q]).astype(int)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert got[q] == [(i, scores[i]) for i in order]
    assert len(got) == 6


def test_forest_finds_most_neighbours(spark):
    chance = np.random.default_rng(1)
    vectors = chance.normal(size=(1500, 16))
    vectors[700:900] = vectors[700]  # one very common vector
    rows = [*((i, v.tolist()) for i, v in enumerate(vectors)), (2000, [0.0] * 16), (2020, None)]
    found = projection_forest.nearest_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, k=20
    )
    got: dict[int, set] = {}
    for r in found.collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    hits = 0
    for q in range(0, 1500, 20):
        scores = np.round(vectors @ vectors[q], 9)
        hits += len(got[q] & set([i for i in np.lexsort((np.arange(1500), -scores)) if i != q][:20]))
    assert len(got) == 75 and hits / (75 * 20) >= 0.9


@pytest.mark.parametrize("n", [2, 10, 25])
def test_forest_finds_enough_neighbours_in_small_tables(spark, n):
    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(n, 8)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = Counter(r["query_id"] for r in projection_forest.nearest_vectors(vectors, F.lit(True), k=20).collect())
    assert found == dict.fromkeys(range(n), min(20, n - 1))


def test_queries_of_a_leaf_are_dealt_into_blocks():
    vectors = np.random.default_rng(5).normal(size=(400, 8))
    forest = projection_forest.Forest(vectors, 2, 1)
    rows = pa.RecordBatch.from_pydict({"vec_id": np.arange(400) * 4, "vector": vectors.tolist(), "is_query": [True] * 400})
    parts = np.full(4, 2)
    sent = [r for b in projection_forest._routed([rows], forest, parts, 4, 9.0) for r in b.to_pylist()]
    order = lambda r: (r["block"], r["leaf"], r["part"], r["is_query"])
    groups = Counter()
    for r in sent:
        groups[order(r)] += len(r["ids"]) // 8
    assert len(groups) == 4 * 4 * 2 * 2 and max(n for key, n in groups.items() if key[3]) < 150
    found = [r for b in projection_forest._reranked([pa.RecordBatch.from_pylist(sorted(sent, key=order))], 5) for r in b.to_pylist()]
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    want = {(q * 4, v * 4) for q in range(400) for v in np.argsort(-scores[q])[:5].tolist()}
    assert {(r["query_id"], r["vec_id"]) for r in found} == want and len(found) == 2000


def test_secrets_are_scanned_once_and_found_in_every_copy(spark):
    # Credentials made up for this test.
    hidden = "é token = 'abcdefgh12' and AKIA" + "Z" * 16 + " " + "0af" * 12 + " secret=short password: x=abcdefgh"
    rows = [(1, hidden), (2, hidden), (3, None), (4, ""), (1, hidden)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ledger = new_output_path(spark, "ledger")
    found = secret_scan.secret_report(secret_scan.scan_secrets(docs, ledger)).collect()
    assert Counter((r["doc_id"], r["n_assign"], r["n_access"], r["n_hex"]) for r in found) == {
        (1, 2, 1, 1): 2, (2, 2, 1, 1): 1, (3, 0, 0, 0): 1, (4, 0, 0, 0): 1,
    }
    spans = found[0]["spans"] or found[-1]["spans"]
    kind, start, end = spans.split(",")[0].split(":")
    assert (kind, hidden[int(start) : int(end)]) == ("assign", "token = 'abcdefgh12")
    scanned = spark.read.parquet(f"{ledger}/scanned").count()
    secret_scan.scan_secrets(docs, ledger).collect()
    assert spark.read.parquet(f"{ledger}/scanned").count() == scanned == 2 * len(secret_scan.RULES)
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert clean[2].startswith("é [assign]' and [access] [hex] secret=short") and clean[3] is None


def test_automaton_finds_words_one_edit_away():
    find = toxicity.TermAutomaton(["wicked", "bad"])
    assert find.find("wicked") == ("wicked", True)
    for word in ("wickd", "wikked", "wiccked", "icked", "wickedd"):
        assert find.find(word) == ("wicked", False)
    assert [find.find(w) for w in ("wikkd", "bat", "", "wick")] == [None] * 4


def test_toxicity_is_learned_from_labels(spark):
    # Made-up insults stand in for real ones.
    rows = [(i, " ".join([*words(i, 40), *(["grumblox"] if i % 4 == 0 else [])])) for i in range(400)]
    docs = spark.createDataFrame([*rows, (1000, None), (1001, "you grumblx"), (1002, 'he said "grumblox" again')], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(300, None)], "doc_id long, toxic int")
    score = toxicity.toxicity(F.col("text"), toxicity.learn_lexicon(docs, labels))
    found = {r[0]: r[1] for r in docs.select("doc_id", score).collect()}
    assert all((found[i] >= toxicity.REJECT) == (i % 4 == 0) for i in range(400))
    assert found[1000] < found[1002] < found[4] and found[1000] < found[1001]


def _shingles(text: str | None, n: int) -> set:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    own = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(own[i : i + n]) for i in range(max(1, len(own) - n + 1))} if own else set()


def test_near_copies_share_a_component(docs):
    sets = [_shingles(t, 5) for t in texts()]
    root = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    found = shingle_join.near_duplicates(docs).collect()
    assert len(found) == len(sets) + 1
    assert all((r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), root[r["doc_id"]]) for r in found)


def test_one_near_copy_stays_whatever_the_ids(spark):
    base, other, third = (" ".join(words(seed, 200)) for seed in (11, 12, 13))
    near = f"{base} changed"
    rows = [(None, base), (2, near), (1, base), (None, near), (3, other), (3, near), (4, third), (4, third), (None, None), (5, "")]
    found = shingle_join.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter([(1, base), (3, other), (4, third), (None, None), (5, "")])


def test_links_within_agree_with_all_pairs():
    chance = np.random.default_rng(2)
    base = [np.unique(chance.integers(0, 10**6, 60).astype(np.uint64)) for _ in range(5)]
    sets = [np.unique(np.concatenate([b[chance.random(len(b)) > 0.08], chance.integers(0, 99, 2).astype(np.uint64)])) for b in base * 12]
    close = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    want, got = list(range(60)), list(range(60))
    pairs = [(i, j) for i in range(60) for j in range(i) if close(sets[i], sets[j])]
    for root, edges in ((want, pairs), (got, list(shingle_join.links_within(list(range(60)), sets, 80)))):
        for i, j in edges:
            a, b = root[i], root[j]
            root[:] = [min(a, b) if r in (a, b) else r for r in root]
    assert got == want


def test_pairs_of_tiles_are_compared_one_after_another(monkeypatch):
    held = []

    def count_sets(keys, sets, percent):
        held.append(len(keys))
        return links_within(keys, sets, percent)

    links_within = shingle_join.links_within
    monkeypatch.setattr(shingle_join, "links_within", count_sets)
    monkeypatch.setattr(shingle_join, "TILE", 10)
    # A group of 60 near copies in six tiles.
    sets = [np.append(np.arange(50), 100 + i).astype(np.uint64).tobytes() for i in range(60)]
    rows = [
        {"group": 0, "i": i, "j": j, "key": key, "shingles": sets[key]}
        for i in range(6) for j in range(i, 6) for key in range(60) if key // 10 in (i, j)
    ]
    batches = [pa.RecordBatch.from_pylist(rows[a : a + 70]) for a in range(0, len(rows), 70)]
    root = list(range(60))
    for batch in shingle_join._links(iter(batches), 80):
        for link in batch.to_pylist():
            a, b = root[link["a"]], root[link["b"]]
            root = [min(a, b) if r in (a, b) else r for r in root]
    assert max(held) <= 20 and set(root) == {0}


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (7, 7)], "a long, b long")
    found = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 99: 99, 100: 99}


def test_components_stop_once_nothing_changes(spark, monkeypatch):
    written = []

    def count_writes(df, name):
        written.append(name)
        return checkpoint_table(df, name)

    monkeypatch.setattr(components, "checkpoint_table", count_writes)
    # Stars already: one round finds that nothing changes, whatever order the edges are read in.
    edges = spark.range(1, 60_000).repartition(40).selectExpr("id AS a", "id % 100 * 1000000 - 100000000 AS b")
    found = connected_components(edges)
    assert found.count() == 59_999 + 100
    assert written.count("component-edges") == 2


def test_pieces_hold_the_tokenizers_ids_without_gaps(docs):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_path())
    packed = packing.pack_documents(docs, tokenizer_path(), with_ids=True).toPandas()
    for doc, own in packed[packed["doc_id"] != 5].groupby("doc_id"):
        ids = np.frombuffer(b"".join(own.sort_values("piece")["ids"]), dtype="<u4").tolist()
        assert ids == [*plain.encode(texts()[doc] or "", add_special_tokens=False).ids, packing.END_ID]
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 4096


def test_two_documents_replace_one_that_fits_worse():
    assert sorted(map(sorted, packing.best_two_fit(np.array([6, 3, 2, 2]), 10))) == [[2, 2, 6], [3]]


def test_shards_are_even_and_stay_when_nothing_changes(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("é"), (F.col("id") % 90).cast("int")).alias("text"))
    path = new_output_path(spark, "map")
    sharding.store_map(spark, path, 0, np.arange(sharding.SLOTS) % 8)
    first = sharding.shard_records(docs, 8, path).toPandas()
    size = first.groupby("shard")["size"].sum()
    assert len(size) == 8 and size.max() - size.min() <= 0.01 * size.mean()
    assert all(sorted(p) == list(range(len(p))) for _, p in first.groupby("shard")["place"])
    again = sharding.shard_records(docs, 8, path).toPandas().set_index("doc_id")["shard"]
    assert (again == first.set_index("doc_id")["shard"]).all()


def _without_repeats(all_texts: list[str], least: int) -> list[bytes]:
    raw = [t.encode() for t in all_texts]
    seen = Counter(t[i : i + least] for t in raw for i in range(len(t) - least + 1))
    out = []
    for t in raw:
        gone = np.zeros(len(t), dtype=bool)
        for i in range(len(t) - least + 1):
            if seen[t[i : i + least]] > 1:
                gone[i : i + least] = True
        out.append(np.frombuffer(t, dtype=np.uint8)[~gone].tobytes())
    return out


@pytest.mark.parametrize("shard_bytes", [1 << 20, 700])
def test_repeated_passages_go_and_all_else_stays(docs, monkeypatch, shard_bytes):
    own = [*texts()[:12], texts()[5]]
    small = docs.where("doc_id < 12")
    monkeypatch.setattr(repeated_spans, "SHARD_BYTES", shard_bytes)
    batches = small.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("key"), "text").toArrow().to_batches()
    want = [hashlib.sha256(t).hexdigest() for t in _without_repeats([t or "" for t in own], 200)]
    found = repeated_spans.remove_repeats(small).collect()
    assert batches and len(found) == len(own)
    assert all(r["kept_sha256"] == want[r["doc_id"]] for r in found)


def test_shards_that_share_an_anchor_are_merged():
    chance = random.Random(3)
    common = bytes(chance.choices(range(97, 123), k=240))
    # The byte before the common part differs, as does the one after it.
    regions = [
        bytes(chance.choices(range(97, 123), k=29)) + bytes([65 + i]) + common + bytes([97 + i]) * 20 for i in range(8)
    ]
    rows = [
        {"key": i, "start": 0, "windows": len(r) - 199, "anchor": 1, "again": False, "region": r} for i, r in enumerate(regions)
    ]
    shards = [repeated_spans._Shard(rows[i::4], 200) for i in range(4)] + [repeated_spans._Shard([rows[0] | {"key": 9, "region": b"q" * 290}], 200)]
    for a in shards:
        for b in shards:
            if a is not b:
                a.merge(b)
    spans = {s[0]: s[1:] for shard in shards[:4] for s in shard.spans()}
    assert spans == {i: (30, 270) for i in range(8)}


@pytest.mark.parametrize("length", [120, 260])
def test_regions_of_a_common_anchor_go_to_many_tasks(length):
    chance = random.Random(4)
    draw = lambda n: "".join(chance.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    shared = draw(length)
    own = [draw(300) + shared + draw(300) for _ in range(60)]
    raw = [np.frombuffer(t.encode(), dtype=np.uint8) for t in own]
    postings = [repeated_spans.anchors(t) for t in raw]
    places = [repeated_spans.anchor_places(*p) for p in postings]
    seen = Counter(h for (hashes, _), p in zip(postings, places, strict=True) for h in hashes[p].tolist())
    common = [[i for i in p.tolist() if seen[hashes[i]] > 5] for (hashes, _), p in zip(postings, places, strict=True)]
    rows = pa.RecordBatch.from_pydict({"key": list(range(60)), "places": common, "common": common, "text": own})
    # Each text is read by a task of its own.
    sent = [r for i in range(60) for b in repeated_spans._regions([rows.slice(i, 1)], 200) for r in b.to_pylist()]
    groups: dict[int, list] = {}
    for row in sent:
        groups.setdefault(row["anchor"], []).append(row)
    total = sum(len(r["region"]) for r in sent)
    assert max(sum(len(r["region"]) for r in g) for g in groups.values()) < total / 20
    gone = [np.zeros(len(t), dtype=bool) for t in raw]
    for group in groups.values():
        for batch in repeated_spans._spans([pa.RecordBatch.from_pylist(group, repeated_spans._REGION_SCHEMA)], 200, 1 << 20):
            for s in batch.to_pylist():
                gone[s["key"]][s["start"] : s["end"]] = True
    assert [t[~g].tobytes() for t, g in zip(raw, gone, strict=True)] == _without_repeats(own, 200)


def test_empty_tables_give_empty_results(empty):
    assert mixing.mix_plan(empty).count() == 0
    assert secret_scan.scan_secrets(empty).count() == 0
    assert shingle_join.near_duplicates(empty).count() == 0
    assert packing.pack_documents(empty, tokenizer_path()).count() == 0
    assert sharding.shard_records(empty).count() == 0
    assert repeated_spans.remove_repeats(empty).count() == 0
    vectors = empty.select("doc_id", F.array("score").alias("v"))
    assert exact_topk.exact_top_k(vectors, F.lit(True), vec_id="doc_id", vector="v").count() == 0
    assert projection_forest.nearest_vectors(vectors, F.lit(True), vec_id="doc_id", vector="v").count() == 0


def test_word_parts_have_the_ids_of_the_whole_text():
    encode = packing.WordTokenizer(tokenizer_path())
    draw = random.Random(5)
    # Made-up strings with contractions, combining marks, other scripts and unusual spaces.
    letters = "abSTRE's'dll059.,\"-_ \t\n\x1c\x85\xa0éÉßΣ…̸́漢ع٣½&😀"
    texts = ["", "...", "it's.'s", *("".join(draw.choices(letters, k=draw.randint(1, 30))) for _ in range(3000))]
    ids, first = encode(*string_bytes(pa.array(texts)))
    for text, a, b in zip(texts, first[:-1], first[1:], strict=True):
        assert ids[a:b].tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids
