"""Technology bundles, segments, medians and edition files against plain versions over rows made up here."""

from __future__ import annotations

import random
import statistics
import tempfile
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabprep.functions.numbers import parse_number
from tabprep.functions.time import parse_batch_timestamp
from tabprep.operators import segments
from tabprep.operators.batches import parsed_respondent
from tabprep.operators.bundles import answer_items, bundle_rules, frequent_sets
from tabprep.operators.medians import group_medians
from tabprep.operators.segments import fit_segments
from tabprep.plans.export_jobs import load_and_describe, read_batch_parts, read_survey_export
from tabprep.sources.csv import write_csv
from tabprep.sources.editions import read_editions


# --- bundles ----------------------------------------------------------------------


def test_rules_equal_counts_of_all_sets(spark):
    chance = random.Random(5)
    baskets = [[x for x in "abcdeéF" if chance.random() < 0.45] for _ in range(400)]
    rows = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    filled = [set(b) for b in baskets if b]
    holding = lambda items: sum(set(items) <= b for b in filled)
    expected = {}
    for size in range(2, 8):
        for items in combinations(sorted("abcdeéF"), size):
            both = holding(items)
            if both * 100 >= 5 * len(filled):
                for then in items:
                    others = tuple(i for i in items if i != then)
                    confidence = both / holding(others)
                    expected[others, then] = (both, both / len(filled), confidence, confidence * len(filled) / holding([then]))
    found = {(tuple(r[0]), r[1]): tuple(r)[2:] for r in bundle_rules(frequent_sets(rows, "items", 5)).collect()}
    assert found.keys() == expected.keys() and len(found) > 100
    for key, values in found.items():
        assert values == pytest.approx(expected[key])


def test_a_set_exactly_at_the_limit_is_frequent(spark):
    rows = spark.createDataFrame([(["a", "b"],)] * 3 + [(["c"],)] * 57 + [([],)] * 40, "items array<string>")
    assert bundle_rules(frequent_sets(rows, "items", 5)).count() == 2
    assert bundle_rules(frequent_sets(rows.where(F.lit(False)), "items", 5)).count() == 0


def test_baskets_arent_grown_into_trees(spark, monkeypatch):
    # A tree of shared items holds nearly every basket where few are alike, however much memory there is.
    monkeypatch.setattr("pyspark.ml.fpm.FPGrowth.fit", None)
    monkeypatch.setattr("pyspark.ml.fpm.FPGrowth._fit", None)
    rows = spark.createDataFrame([([*"abcd", f"only {i}"],) for i in range(200)], "items array<string>").repartition(7)
    found = {tuple(r["items"]): (r["baskets"], r["all_baskets"]) for r in frequent_sets(rows, "items", 5).collect()}
    assert found == {s: (200, 200) for size in range(1, 5) for s in combinations("abcd", size)}


def test_items_of_a_line(spark):
    line = spark.createDataFrame([("x;;y;x", " NA ", None)], "a string, b string, c string")
    assert line.select(answer_items(["a", "b", "c"])).first()[0] == ["a=x", "a=y"]


# --- segments ---------------------------------------------------------------------


def segment_rows(spark, profiles):
    rows = spark.createDataFrame([(i, p) for i, p in enumerate(profiles)], "id long, profile array<string>")
    rule, own, sizes = fit_segments(rows, "profile")
    return {r["id"]: r["segment"] for r in rule.assign(rows, "profile").collect()}, own, sizes


def test_rows_are_nearest_to_their_own_centre(spark):
    chance = random.Random(6)
    kinds = [[chance.random() ** 2 for _ in range(15)] for _ in range(8)]
    profiles = []
    for _ in range(3000):
        kind = chance.choice(kinds)
        listed = [f"l{i}" for i, share in enumerate(kind) if chance.random() < share] or ["l0"]
        profiles.append(chance.sample(listed, len(listed)))
    found, own, sizes = segment_rows(spark, profiles)
    matrix = np.array([[f"l{i}" in p for i in range(15)] for p in profiles], dtype=float)
    segment = np.array([found[i] - 1 for i in range(len(profiles))])
    centres = np.array([matrix[segment == s].mean(axis=0) for s in range(8)])
    distance = ((matrix[:, None] - centres) ** 2).sum(axis=2)
    mine = distance[np.arange(len(matrix)), segment]
    assert (mine <= distance.min(axis=1) + 1e-9).mean() >= 0.99
    assert sizes.tolist() == np.bincount(segment).tolist()
    assert np.allclose(own.centres[:, [own.answers.index(f"l{i}") for i in range(15)]], centres)
    top = matrix[:, matrix.sum(axis=0).argmax()] == 1
    two_groups = sum(((part - part.mean(axis=0)) ** 2).sum() for part in (matrix[top], matrix[~top]))
    assert mine.sum() <= two_groups
    by_profile = {}
    for i, p in enumerate(profiles):
        assert by_profile.setdefault(frozenset(p), found[i]) == found[i]


@pytest.mark.parametrize("different", [0, 1, 3, 8, 9])
def test_few_profiles_get_segments_of_their_own(spark, different):
    # The rarest answers alone tell the profiles apart.
    profiles = [["a", "b", "c"] + [f"x{i}"] for i in range(different)] * 3
    found, _, _ = segment_rows(spark, profiles)
    assert len(set(found.values())) == min(8, different)


# --- medians ----------------------------------------------------------------------


def test_medians_of_small_and_large_groups(spark):
    chance = random.Random(7)
    groups = {"one": [5.0], "two": [1.0, 4.0], "ties": [2.0] * 9 + [3.0] * 9, "none": [None]}
    groups |= {f"g{n}": [chance.lognormvariate(10, 2) for _ in range(n)] for n in (3, 10, 99, 100, 30_000, 30_001)}
    rows = spark.createDataFrame([(k, x) for k, v in groups.items() for x in v] + [(None, 1.0)], "k string, x double")
    found = {r["k"]: (r["n"], r["median"]) for r in group_medians(rows.repartition(7), ["k"], F.col("x")).collect()}
    assert found == {k: (len(v), statistics.median(v)) for k, v in groups.items() if v != [None]}


# --- CSV files whose answers hold line breaks ----------------------------------------


def test_editions_go_to_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="editions-")
    comment = 'one\ntwo\r\nthree, "quoted"\t\\ '
    with open(f"{folder}/survey-2023.csv", "w", newline="") as f:
        f.write('Respondent,Comment,Country\n7,"' + comment.replace('"', '""') + '", Peru \n7,"",\n')
    with open(f"{folder}/2024.csv", "w", newline="") as f:
        f.write("Country,Respondent,Platform\nChile,8,Linux\n")
    found = read_editions(spark, folder, ["Country", "Platform", "Comment"])
    assert found.columns == ["Respondent", "survey_year", "Country", "Platform", "Comment"]
    expected = [(7, 2023, " Peru ", None, comment), (7, 2023, None, None, None), (8, 2024, "Chile", "Linux", None)]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_answers_with_line_breaks_survive_in_every_csv_job(spark):
    rows = spark.createDataFrame([(1, "a\nb", "x"), (2, "c", "y\r\nz")], "Respondent long, Country string, DevType string")
    folder = tempfile.mkdtemp(prefix="line-breaks-")
    write_csv(rows, f"{folder}/export")
    assert sorted(map(tuple, read_survey_export(spark, f"{folder}/export").collect())) == sorted(map(tuple, rows.collect()))
    assert load_and_describe(spark, f"{folder}/export").where("column_name = 'Country'").first()["count"] == 2
    parts = {tuple(r) for r in read_batch_parts(spark, f"{folder}/export").collect()}
    assert parts == {("1", "a\nb", "x"), ("2", "c", "y\r\nz")}


def test_a_final_line_break_is_not_part_of_a_number_or_time(spark):
    texts = ["12", "12\n", "2026-01-20T05:49:17Z", "2026-01-20T05:49:17Z\n", "20/01/2026 05:49\n", " 1.5e3\n", "5d"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    found = rows.select(parsed_respondent("t"), parse_batch_timestamp("t").isNotNull(), parse_number("t")).collect()
    assert [r[0] for r in found] == [12] + [None] * 6
    assert [r[1] for r in found] == [False, False, True, False, False, False, False]
    # White space around a salary is allowed.
    assert [r[2] for r in found] == [12.0, 12.0, None, None, None, 1500.0, None]


def test_segments_settle_within_few_passes(spark, monkeypatch):
    rows = spark.range(5000).select(F.array(F.concat(F.lit("l"), (F.col("id") % 11).cast("string"))).alias("profile"))
    passes = []
    monkeypatch.setattr(segments, "_pass", lambda *a, run=segments._pass: passes.append(1) or run(*a))
    fit_segments(rows, "profile")
    assert len(passes) < 30


def test_an_edition_may_come_in_several_files(spark):
    folder = tempfile.mkdtemp(prefix="editions-")
    # Exports made up for the test; two files of 2018 share a header.
    for name, text in {"2018": "Respondent,Comment\n1,\"a\nb\"\n", "2018-1": "Respondent,Comment\n2,c\n", "2018-2": "Comment,Respondent\nd,3\n"}.items():
        with open(f"{folder}/{name}.csv", "w") as f:
            f.write(text)
    found = read_editions(spark, folder, ["Comment"])
    assert sorted(map(tuple, found.collect())) == [(1, 2018, "a\nb"), (2, 2018, "c"), (3, 2018, "d")]
