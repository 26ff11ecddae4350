"""Approximate jobs against exact answers computed by brute force, and the
iterative outlier removal against a plain loop over the same rows."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tabprep.plans import analysis_jobs as A
from tabprep.plans import cleaning_jobs as C
from tests.oracle import duck


def _valid_salaries(con):
    return con.execute(
        """
        SELECT "Country", s FROM (
          SELECT "Country",
                 CASE WHEN regexp_full_match("ConvertedSalary", '[ \\t\\n\\r\\f]*[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[ \\t\\n\\r\\f]*')
                      THEN TRY_CAST(trim("ConvertedSalary", ' ' || chr(9) || chr(10) || chr(13) || chr(12)) AS DOUBLE) END AS s
          FROM survey_responses)
        WHERE isfinite(s) AND s > 0
        """
    ).fetchall()


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_quantiles_within_rank_error(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    groups = defaultdict(list)
    for country, s in _valid_salaries(duck(data_dir)):
        groups[country].append(s)
    got = {r.Country: r for r in A.approx_salary_quantiles(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for country, values in groups.items():
        values.sort()
        n = len(values)
        row = got[country]
        assert row.n == n
        for p, q in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks, f"{q} is not a salary of {country}"
            assert min(abs(i - target) for i in ranks) <= max(1, 0.01 * n)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_distinct_respondents_within_relative_error(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    table = pq.read_table(os.path.join(data_dir, "survey_responses.parquet"), columns=["Country", "Respondent"])
    lines = Counter(table.column("Country").to_pylist())
    distinct = defaultdict(set)
    for c, r in zip(table.column("Country").to_pylist(), table.column("Respondent").to_pylist()):
        distinct[c].add(r)
    got = {r.Country: r for r in A.approx_distinct_respondents(spark, data_dir).collect()}
    assert set(got) == set(lines)
    for c, row in got.items():
        assert row.lines == lines[c]
        exact = len(distinct[c])
        assert abs(row.respondents_estimate - exact) <= 0.05 * exact + 1


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_top_languages_within_error(spark, scale):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    values = pq.read_table(os.path.join(data_dir, "survey_responses.parquet"), columns=["LanguageWorkedWith"])
    values = values.column(0).to_pylist()
    n_lines = len(values)
    counts = Counter()
    for v in values:
        if v is None or v.strip(" ").lower() in ("", "na"):
            continue
        counts.update({p for p in v.split(";") if p})
    got = A.approx_top_languages(spark, data_dir).collect()
    assert 0 < len(got) <= 20
    assert [r["rank"] for r in got] == list(range(1, len(got) + 1))
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    returned = {r.language for r in got}
    for r in got:
        assert abs(r.lines_estimate - counts[r.language]) <= 0.01 * n_lines
        assert counts[r.language] >= twentieth - 0.02 * n_lines
    for lang, c in counts.items():
        if c > twentieth + 0.02 * n_lines:
            assert lang in returned


def test_iterative_outlier_removal_on_cleaned_rows(spark, sf0001):
    run = C.survey_cleaning(spark, sf0001)
    salaries = [r.ConvertedSalary for r in run.known.select("ConvertedSalary").collect()]
    while True:
        n = len(salaries)
        mean = sum(salaries) / n
        sd = math.sqrt(sum((s - mean) ** 2 for s in salaries) / (n - 1))
        kept = [s for s in salaries if sd == 0 or abs(s - mean) / sd <= 3]
        if len(kept) == n:
            break
        salaries = kept
    result = C.iterative_outlier_removal(spark, sf0001)
    assert result.columns == run.known.columns
    assert sorted(r.ConvertedSalary for r in result.collect()) == sorted(salaries)
