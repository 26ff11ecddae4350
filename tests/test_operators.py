"""Operators on small hand-built tables, including the odd cases each rule is about."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabprep.functions.numbers import positive_number
from tabprep.operators.association import association_strength, contingency_cells, contingency_table
from tabprep.operators.batches import quarantine_lines, typed_lines, upsert_by_key
from tabprep.operators.filters import drop_missing, drop_value, positive_values, select_existing
from tabprep.operators.impute import attach_lookup, impute_constant, impute_group_mode, impute_mean, impute_mode
from tabprep.operators.multivalue import answer_counts, answer_transitions, explode_answers
from tabprep.operators.outliers import (
    count_outliers,
    drop_outliers,
    drop_outliers_until_stable,
    with_zscore,
)
from tabprep.operators.profile import (
    describe_table,
    distinct_rows,
    duplicate_keys,
    duplicate_rows,
    missing_profile,
    missing_samples,
    quality_audit,
    retention_report,
    table_shape,
    validate_complete,
)
from tabprep.operators.stats import column_mode, group_mode, group_mode_ties, numeric_summary, top_values
from tabprep.plans.cleaning import WORKING_COLUMNS, SurveyCleaning

# A small survey export with every case the cleaning rules cover (invented rows).
GOLDEN = [
    (1, "US", "Back;Front", "Full", "3-5 years", "25-34", "Male", "High", "CS", "Online", "Python;SQL", "50000"),
    (2, "US", "Back;Front", "Full", "3-5 years", "25-34", "Female", "High", "CS", "Online", "Python;SQL", "60000"),
    (3, "US", "Back;Front", "Full", "3-5 years", "25-34", "Male", "Low", "Math", "Bootcamp", "Java", "70000"),
    (4, "US", "Back;Front", "Full", "3-5 years", "NA", "NA", "NA", "NA", "NA", "NA", "NA"),
    (5, "US", "Front;Back", "Full", "3-5 years", "25-34", "Male", "High", "CS", "Online", "NA", "40000"),
    (6, "DE", "Data", "Part", "0-2 years", "18-24", "Female", "High", "Math", "Online", "R", "30000"),
    (7, "DE", "Data", "Part", "NA", "18-24", "Male", "Low", "CS", "Online", "Go", "0"),
    (8, "DE", "Data", "Part", " na ", "18-24", "Male", "High", "CS", "Online", None, "-5"),
    (9, "NA", "Data", "Full", "3-5 years", "25-34", "Male", "Low", "CS", "Online", "R", "90000"),
    (10, "IN", None, "Full", "3-5 years", "25-34", "Male", "Low", "CS", "Online", "Java", "90000"),
    (11, "IN", "Mobile", " ", "3-5 years", "25-34", "Male", "Low", "CS", "Online", "Java", "90000"),
    (12, "IN", "Mobile", "Full", "6-8 years", "25-34", "N/A", "High", "CS", "Online", "Kotlin", "20000"),
    (13, "IN", "Mobile", "Full", "6-8 years", "25-34", "Male", "Low", "CS", "Online", "Unknown", "25000"),
    (14, "UK", "Back", "Full", "6-8 years", "35-44", "Female", "High", "CS", "Online", "C", "80000"),
    (15, "UK", "Back", "Full", "6-8 years", "35-44", "Male", "High", "Arts, design", "Online", "C", "55000"),
    (16, "UK", "Back", "Full", "6-8 years", "35-44", "Male", "Low", "CS", "Online", "C", "45000"),
    (17, "UK", "Back", "Full", "6-8 years", "35-44", "Male", "High", "CS", "Online", "C", "2000000"),
]
GOLDEN_SCHEMA = "Respondent int, " + ", ".join(f"{c} string" for c in WORKING_COLUMNS[1:])


@pytest.fixture(scope="module")
def golden(spark):
    return spark.createDataFrame(GOLDEN, GOLDEN_SCHEMA)


def test_golden_pipeline(golden):
    run = SurveyCleaning(golden)
    assert sorted(r.Respondent for r in run.critical.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 12, 13, 14, 15, 16, 17]
    filled = {r.Respondent: r for r in run.filled.collect()}
    assert filled[4].ConvertedSalary == pytest.approx(225000.0)
    assert filled[7].ConvertedSalary == pytest.approx(225000.0)
    assert filled[8].ConvertedSalary == pytest.approx(225000.0)
    assert filled[7].YearsCoding == "0-2 years" and filled[8].YearsCoding == "0-2 years"
    assert (filled[4].EducationTypes, filled[4].UndergradMajor, filled[4].Gender) == ("Unknown",) * 3
    assert filled[12].Gender == "N/A"
    assert (filled[4].Age, filled[4].JobSatisfaction) == ("25-34", "High")
    lang = {r.Respondent: r.LanguageWorkedWith for r in run.language_filled.collect()}
    assert lang[4] == "Python;SQL" and lang[8] == "Go" and lang[5] == "Unknown"
    assert sorted(r.Respondent for r in run.known.collect()) == [1, 2, 3, 4, 6, 7, 8, 12, 14, 15, 16, 17]
    report = run.outlier_report().first()
    assert report.mean_before == pytest.approx(257083.333, rel=1e-6)
    assert report.stddev_before == pytest.approx(554528.70, rel=1e-6)
    assert report.outliers == 1
    cleaned = run.cleaned
    assert cleaned.columns == list(WORKING_COLUMNS)
    assert sorted(r.Respondent for r in cleaned.collect()) == [1, 2, 3, 4, 6, 7, 8, 12, 14, 15, 16]
    stats = numeric_summary(cleaned, F.col("ConvertedSalary")).first()
    assert stats.mean == pytest.approx(98636.36, rel=1e-6)
    assert stats.stddev == pytest.approx(82827.86, rel=1e-6)
    assert (stats.min, stats.max) == (20000.0, 225000.0)
    retention = {r.stage: (r.rows_left, r.rows_removed) for r in run.retention().collect()}
    assert retention == {"raw": (17, 0), "critical_drop": (14, 3), "language_drop": (12, 2), "outlier_drop": (11, 1)}
    assert all(r.clean for r in run.validation().collect())


def test_pipeline_fails_naming_absent_column(golden):
    with pytest.raises(ValueError, match="Gender"):
        SurveyCleaning(golden.drop("Gender"))
    assert len(select_existing(golden.drop("Gender"), WORKING_COLUMNS).columns) == 11
    SurveyCleaning(golden.drop("Respondent"))


def test_mean_fill_of_invalid_values(spark):
    df = spark.createDataFrame([(v,) for v in ["10", "30", "0", "-5", "NA", "N/A", "NaN", "inf"]], "x string")
    assert [r.x for r in impute_mean(df, "x").collect()] == [10.0, 30.0] + [20.0] * 6
    assert [r.salary for r in positive_values(df, "x").collect()] == [10.0, 30.0]


def test_mean_fill_without_valid_values(spark):
    df = spark.createDataFrame([("NA",), (None,)], "x string")
    assert [r.x for r in impute_mean(df, "x").collect()] == [None, None]


def test_mode_ties_and_all_missing(spark):
    df = spark.createDataFrame(
        [("b", "NA"), ("b", None), ("a", " na "), ("a", None), ("NA", None), ("NA", ""), ("NA", None)],
        "v string, w string",
    )
    modes = {r.column_name: (r.mode, r.n) for r in column_mode(df, ["v", "w"]).collect()}
    assert modes == {"v": ("a", 2), "w": (None, 0)}
    filled = impute_mode(df, ["v", "w"]).collect()
    assert [r.v for r in filled] == ["b", "b", "a", "a", "a", "a", "a"]
    assert all(r.w is None for r in filled)


def test_modes_do_not_depend_on_partitioning(spark):
    rows = [("x", str(i % 7)) for i in range(700)] + [("y", "b")] * 3 + [("y", "a")] * 3
    df = spark.createDataFrame(rows, "g string, v string")
    first = sorted(group_mode(df.repartition(1), ["g"], "v").collect())
    for n in (3, 11):
        assert sorted(group_mode(df.repartition(n), ["g"], "v").collect()) == first
    assert dict((r.g, r.mode) for r in first) == {"x": "0", "y": "a"}


def test_group_mode_null_keys_never_donate(spark):
    df = spark.createDataFrame([(None, "a"), (None, "NA"), ("k", "NA")], "g string, v string")
    got = [r.v for r in impute_group_mode(df, "v", ["g"], "Unknown").orderBy(F.col("v")).collect()]
    assert sorted(got) == ["Unknown", "Unknown", "a"]
    lookup = group_mode(df, ["g"], "v")
    attached = attach_lookup(df, lookup, ["g"], ["mode"]).collect()
    assert [r["mode"] for r in attached] == [None, None, None]


def test_group_mode_ties(spark):
    df = spark.createDataFrame([("g", "b"), ("g", "a"), ("h", "a"), ("h", "a"), ("h", "b")], "k string, v string")
    ties = group_mode_ties(df, ["k"], "v").collect()
    assert [(r.k, r.top_count, r.tied_values, r.chosen) for r in ties] == [("g", 1, ["a", "b"], "a")]


def test_constant_fill_keeps_other_tokens(spark):
    df = spark.createDataFrame([("NA", 1), ("\tNA", 2), ("N/A", 3), (None, 4)], "g string, i int")
    assert [r.g for r in impute_constant(df, {"g": "Unknown"}).orderBy("i").collect()] == [
        "Unknown",
        "\tNA",
        "N/A",
        "Unknown",
    ]


def test_drop_missing_and_drop_value(spark):
    df = spark.createDataFrame(
        [("a", "x"), ("NA", "x"), ("b", " na "), ("c", "\tNA"), ("d", None)], "p string, q string"
    )
    assert [r.p for r in drop_missing(df, ["p", "q"]).collect()] == ["a", "c"]
    df2 = spark.createDataFrame([("Unknown",), ("unknown",), ("Unknown ",), (None,), ("C",)], "v string")
    assert sorted(r.v for r in drop_value(df2, "v", "Unknown").collect()) == ["C", "Unknown ", "unknown"]


def test_zscore_constant_and_single_row(spark):
    for values in ([5.0, 5.0, 5.0], [7.0]):
        df = spark.createDataFrame([(v,) for v in values], "x double")
        assert [r.zscore for r in with_zscore(df, "x").collect()] == [0.0] * len(values)
        assert drop_outliers(df, "x").count() == len(values)


def test_zscore_threshold_is_inclusive(spark):
    df = spark.createDataFrame([(-3.0,), (3.0,)] + [(0.0,)] * 17, "x double")
    scores = sorted(r.zscore for r in with_zscore(df, "x").collect())
    assert scores[-2:] == [3.0, 3.0]
    assert count_outliers(df, "x").first().n == 0
    assert drop_outliers(df, "x").count() == 19


def test_zscore_null_nan_and_infinite_values(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,), (float("nan"),), (float("inf"),)], "x double")
    scores = [r.zscore for r in with_zscore(df, "x").collect()]
    assert scores[:3] == [1.0, 0.0, 1.0]
    assert scores[3:] == [None, None, None]
    assert drop_outliers(df, "x").count() == 3


def test_iterative_outlier_removal_matches_brute_force(spark):
    values = [float(v) for v in list(range(1, 60)) + [400, 900, 2500, 10000, 60000]]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    kept = sorted(r.x for r in drop_outliers_until_stable(df, "x").collect())

    current = list(values)
    while True:
        n = len(current)
        mean = sum(current) / n
        sd = math.sqrt(sum((v - mean) ** 2 for v in current) / (n - 1))
        nxt = [v for v in current if abs(v - mean) / sd <= 3]
        if len(nxt) == n:
            break
        current = nxt
    assert kept == sorted(current)
    assert len(kept) < len(values) - 1


def test_duplicate_keys_and_rows_with_nulls(spark):
    rows = [(1, "a")] * 3 + [(2, "b"), (2, "c"), (None, None), (None, None)]
    df = spark.createDataFrame(rows, "k int, v string")
    keys = {(r.k, r.n) for r in duplicate_keys(df, ["k"]).collect()}
    assert keys == {(1, 3), (2, 2), (None, 2)}
    assert duplicate_rows(df).first().surplus == 3
    assert duplicate_rows(df.limit(0)).first().surplus == 0


def test_describe_text_column(spark):
    df = spark.createDataFrame([("9",), ("10",), ("NA",)], "x string")
    r = describe_table(df).first()
    assert (r.column_name, r["count"], r.mean, r["min"], r["max"]) == ("x", 3, 9.5, "10", "NA")


def test_reports_on_an_empty_table(spark, golden):
    empty = golden.limit(0)
    profile = missing_profile(empty).collect()
    assert all(r.missing_count == 0 and r.missing_pct is None for r in profile)
    assert table_shape(empty).first() == (0, 12)
    assert missing_samples(empty).count() == 0
    audit = quality_audit(empty).collect()
    assert all(r.samples == [] for r in audit)
    assert all(r.pct_kept is None for r in retention_report([("raw", empty), ("again", empty)]).collect())


def test_missing_samples_order_and_cut(spark):
    df = spark.createDataFrame(
        [("NA",), (None,), (" na ",), ("rather not say  and more",), ("x",), ("RATHER NOT SAY",)], "v string"
    )
    got = [(r.sample_rank, r.sample) for r in missing_samples(df).orderBy("sample_rank").collect()]
    assert got == [(1, None), (2, " na "), (3, "NA")]


def test_validate_complete_null_only(spark):
    df = spark.createDataFrame([("NA", None), ("x", "NA")], "a string, s string")
    got = {r.column_name: (r.remaining, r.clean) for r in validate_complete(df, ["a", "s"], ["s"]).collect()}
    assert got == {"a": (1, False), "s": (1, False)}


def test_top_values_ties_null_first(spark):
    df = spark.createDataFrame([(None,), ("b",), ("a",), ("a",), ("b",), (None,), ("c",)], "v string")
    got = [(r.value, r.n, r.rank) for r in top_values(df, "v", 3).collect()]
    assert got == [(None, 2, 1), ("a", 2, 2), ("b", 2, 3)]


def test_explode_and_answer_counts(spark):
    df = spark.createDataFrame([(1, "A;B;A"), (2, ";"), (3, "NA"), (4, "B")], "id int, m string")
    rows = sorted((r.id, r.answer, r.position) for r in explode_answers(df, {"m": ";"}, ids=["id"]).collect())
    assert rows == [(1, "A", 1), (1, "A", 3), (1, "B", 2), (4, "B", 1)]
    counts = {(r.answer, r.lines, r.share) for r in answer_counts(df, {"m": ";"}).collect()}
    assert counts == {("A", 1, 1 / 3), ("B", 2, 2 / 3)}


def test_answer_transitions_count_respondents_once(spark):
    df = spark.createDataFrame(
        [(1, "Py;Go", "Rust"), (1, "Py", "Rust;Go"), (2, "Py", "NA"), (3, "Go", "Go")],
        "r int, cur string, des string",
    )
    got = {(r.from_value, r.to_value): (r.respondents, r.share) for r in answer_transitions(df, "r", "cur", "des").collect()}
    assert got == {
        ("Py", "Rust"): (1, 1.0),
        ("Py", "Go"): (1, 1.0),
        ("Go", "Rust"): (1, 0.5),
        ("Go", "Go"): (1, 0.5),
    }


def test_answer_transitions_take_null_ids_as_one_respondent(spark):
    rows = [(None, "Py", "Go"), (None, "Py", "Go"), (7, "Py", "Go"), (8, "Py", "Py")]
    got = answer_transitions(spark.createDataFrame(rows, "r int, cur string, des string"), "r", "cur", "des")
    assert {(r.from_value, r.to_value): r.respondents for r in got.collect()} == {("Py", "Go"): 2, ("Py", "Py"): 1}
    assert {r.share for r in got.collect()} == {2 / 3, 1 / 3}


def test_distinct_rows_keep_apart_rows_that_share_a_hash(spark):
    # A null leaves the hash as it was, so the first two rows have the same one.
    rows = [(None, "a"), ("a", None), ("a", None), ("b", "b"), (None, None)]
    df = spark.createDataFrame(rows, "x string, y string")
    assert df.select(F.xxhash64("x", "y").alias("h")).distinct().count() == 3
    got = {(r.x, r.y): r["__copies"] for r in distinct_rows(df).collect()}
    assert got == {(None, "a"): 1, ("a", None): 2, ("b", "b"): 1, (None, None): 1}


def test_contingency_and_association_match_brute_force(spark):
    rows = [("CS", "Back;Front"), ("CS", "Back"), ("Math", "Data"), ("Math", "Data;Back"), ("Arts", "Front")]
    df = spark.createDataFrame(rows, "major string, roles string")
    cells = contingency_cells(df, F.col("major"), F.explode(F.array_distinct(F.split("roles", ";"))), "major", "role")
    table = {(r.major, r.role): (r.n, r.expected, r.lift) for r in contingency_table(cells, "major", "role").collect()}
    counts: dict = {}
    for major, roles in rows:
        for role in set(roles.split(";")):
            counts[(major, role)] = counts.get((major, role), 0) + 1
    total = sum(counts.values())
    majors = {m for m, _ in counts}
    roles = {r for _, r in counts}
    rt = {m: sum(v for (mm, _), v in counts.items() if mm == m) for m in majors}
    ct = {r: sum(v for (_, rr), v in counts.items() if rr == r) for r in roles}
    chi = 0.0
    for m in majors:
        for r in roles:
            e = rt[m] * ct[r] / total
            chi += (counts.get((m, r), 0) - e) ** 2 / e
            if (m, r) in counts:
                n, exp_, lift = table[(m, r)]
                assert n == counts[(m, r)] and exp_ == pytest.approx(e) and lift == pytest.approx(n / e)
    assert len(table) == len(counts)
    stats = association_strength(cells, "major", "role").first()
    assert (stats.n_total, stats.r, stats.c) == (total, 3, 3)
    assert stats.chi_square == pytest.approx(chi)
    assert stats.cramers_v == pytest.approx(math.sqrt(chi / (total * 2)))


def test_batch_reasons_and_typing(spark):
    # Batch lines invented for the test.
    rows = [
        ("f1", "Respondent", "x", "submitted_at"),
        ("f1", None, None, None),
        ("f1", "R-12", "x", "2026-01-20T05:49:17Z"),
        ("f1", " 12 ", "x", "not recorded"),
        ("f1", "", "x", "2026-01-20 05:49:17"),
        ("f1", " 13", "x", "20/01/2026 05:49"),
    ]
    df = spark.createDataFrame(rows, "source_file string, Respondent string, a string, submitted_at string")
    reasons = [r.reason for r in quarantine_lines(df, "Respondent", "submitted_at", "source_file").collect()]
    assert reasons == ["header", "blank", "bad_respondent", "bad_timestamp", "bad_respondent"]
    typed = typed_lines(df, "Respondent", "submitted_at", "source_file").collect()
    assert [(r.Respondent, r.a) for r in typed] == [(13, "x")]


def test_upsert_newer_submissions_win(spark):
    base = spark.createDataFrame(
        [(1, "old", 100, None), (2, "old", 100, None), (3, "old", None, None)], "k int, v string, t long, src string"
    ).withColumn("t", F.timestamp_seconds("t"))
    updates = spark.createDataFrame(
        [(1, "new", 50, "b"), (2, "new", 200, "b"), (2, "newer", 200, "a"), (3, "new", 10, "a"), (4, "new", 1, "a")],
        "k int, v string, t long, src string",
    ).withColumn("t", F.timestamp_seconds("t"))
    got = {r.k: (r.v, r.origin) for r in upsert_by_key(base, updates, "k", "t", ("src",)).collect()}
    assert got == {1: ("old", "export"), 2: ("newer", "batch"), 3: ("new", "batch"), 4: ("new", "batch")}


def test_positive_number_column(spark):
    df = spark.createDataFrame([("1E400",), ("12",)], "x string")
    assert [r[0] for r in df.select(positive_number("x")).collect()] == [None, 12.0]
