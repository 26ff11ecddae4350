"""Inputs that are rare in practice: huge totals, hot peer groups, empty first answers, large vocabularies."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from tabprep.operators.association import contingency_table
from tabprep.operators.impute import impute_group_mode
from tabprep.plans.analysis_jobs import latest_responses
from tabprep.plans.cleaning_jobs import cleaned_country_salary_quantiles, cleaned_survey
from tabprep.streaming.jobs import ingest_into, quarantine_counts_into


def test_expected_counts_of_billions_do_not_overflow(spark):
    cells = spark.createDataFrame([("a", "x", 4_000_000_000), ("b", "x", 7_000_000_000)], "r string, c string, n long")
    table = {r["r"]: r for r in contingency_table(cells, "r", "c").collect()}
    assert table["a"]["expected"] == 4e9 and table["b"]["lift"] == 1.0


def test_join_of_a_dominant_peer_group_is_split(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        rows = spark.range(0, 200_000, 1, 8).select(
            F.when(F.col("id") % 10 == 0, F.col("id") % 500).otherwise(F.lit(-1)).cast("string").alias("peer"),
            F.when(F.col("id") % 7 == 0, F.lit("Go")).alias("answer"),
            F.sha2(F.col("id").cast("string"), 256).alias("other"),
        )
        filled = impute_group_mode(rows, "answer", ["peer"])
        assert {r[0]: r[1] for r in filled.groupBy("answer").count().collect()} == {"Go": 200_000}
        filled.collect()
        assert "skew=true" in filled._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_exact_salary_quartiles(spark, sf0001):
    found = {r["Country"]: r for r in cleaned_country_salary_quantiles(spark, sf0001).collect()}
    salaries: dict[str, list[float]] = {}
    for r in cleaned_survey(spark, sf0001).select("Country", "ConvertedSalary").collect():
        salaries.setdefault(r[0], []).append(float(r[1]))
    assert found.keys() == salaries.keys()
    for country, own in salaries.items():
        own.sort()
        want = [own[-(-len(own) * q // 4) - 1] for q in (1, 2, 3)]
        assert [found[country][p] for p in ("p25", "p50", "p75")] == want and found[country]["n"] == len(own)


def test_quarantine_counts_add_up_to_the_quarantine_table(spark, sf0001, tmp_path):
    source = os.path.join(sf0001, "survey_responses*")
    _, quarantine = ingest_into(spark, source, str(tmp_path / "ingest"))
    counts = quarantine_counts_into(spark, source, str(tmp_path / "counts"))
    total = counts.agg(F.sum(F.col("late_lines") + F.col("unstamped_lines"))).first()[0]
    assert total == spark.read.parquet(quarantine).count() > 0
