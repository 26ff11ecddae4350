"""Physical plans: no Python in the batch jobs, pruned scans, one scan per profile."""

from __future__ import annotations

import pytest

from tabprep.plans import analysis_jobs as A
from tabprep.plans import cleaning_jobs as C
from tabprep.plans import survey_jobs as S

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        S.survey_impute_group_mode,
        S.survey_missing_profile,
        S.survey_quality_audit,
        C.salary_by_country,
        C.salary_outlier_report,
        A.multi_value_answer_counts,
        A.technology_transitions,
        A.latest_responses,
        A.batch_upsert_responses,
        A.repeated_respondent_conflicts,
    ],
)
def test_no_python_runs_next_to_the_data(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    df = C.salary_by_country(spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line] or [plan]
    for line in schemas:
        assert "Hobby" not in line and "IDE" not in line


def test_profile_scans_the_table_once_however_many_columns(spark, sf0001):
    plan = _plan(S.survey_missing_profile(spark, sf0001))
    assert plan.count("FileScan parquet") == 1


def test_per_key_picks_are_aggregations_not_windows(spark, sf0001):
    plan = _plan(A.latest_responses(spark, sf0001))
    assert "Window" not in plan
    assert "max_by" in plan
