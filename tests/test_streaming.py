"""Streaming jobs stopped and restarted over a growing source folder.

The export is split into four files in arrival order. Each query first reads
the first two files one per micro-batch, stops, then resumes from its
checkpoint after the other two arrive, and runs once more with nothing new.
The final result must equal the statement of the whole table's result.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import tabprep.streaming as streaming_pkg
from tabprep.sources.tables import SURVEY_SCHEMA
from tabprep.streaming import jobs as T
from tests.oracle import assert_matches_sql

SQL = Path(streaming_pkg.__file__).parent


def _split_in_arrival_order(data_dir: str, parts: int = 4) -> tuple[str, list[str]]:
    table = pq.read_table(os.path.join(data_dir, "survey_responses.parquet"))
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    staging = tempfile.mkdtemp(prefix="stream-parts-")
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(staging, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        files.append(path)
    return tempfile.mkdtemp(prefix="stream-source-"), files


def _arrive(source: str, path: str) -> None:
    os.link(path, os.path.join(source, os.path.basename(path)))
    time.sleep(0.05)


@pytest.fixture()
def growing(sf0001):
    source, files = _split_in_arrival_order(sf0001)
    root = tempfile.mkdtemp(prefix="stream-root-")

    def run(step):
        for f in files[:2]:
            _arrive(source, f)
        step(source, root)
        for f in files[2:]:
            _arrive(source, f)
        step(source, root)
        return step(source, root)

    return run


def test_ingest_resumes_without_loss_or_duplicates(spark, sf0001, growing):
    paths = growing(lambda src, root: T.ingest_into(spark, src, root, max_files_per_trigger=1))
    responses, quarantine = paths
    on_time = spark.read.schema(SURVEY_SCHEMA).parquet(responses)
    assert_matches_sql(on_time, (SQL / "stream_response_ingest.sql").read_text(), sf0001)
    late = spark.read.schema(SURVEY_SCHEMA).parquet(quarantine)
    total = spark.read.parquet(os.path.join(sf0001, "survey_responses.parquet")).count()
    assert on_time.count() + late.count() == total


def test_hourly_counts_resume(spark, sf0001, growing):
    result = growing(lambda src, root: T.country_hourly_counts_into(spark, src, root, max_files_per_trigger=1))
    assert_matches_sql(result, (SQL / "stream_country_hourly_counts.sql").read_text(), sf0001)


def test_sliding_mean_resumes(spark, sf0001, growing):
    result = growing(lambda src, root: T.salary_sliding_mean_into(spark, src, root, max_files_per_trigger=1))
    assert_matches_sql(result, (SQL / "stream_salary_sliding_mean.sql").read_text(), sf0001)


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_dedup_resumes_without_repeating_a_respondent(spark, sf0001, growing, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        first = growing(lambda src, root: T.dedup_into(spark, src, root, max_files_per_trigger=1))
        assert first.count() == first.select("Respondent").distinct().count()
        lines = spark.read.schema(SURVEY_SCHEMA).parquet(os.path.join(sf0001, "survey_responses.parquet"))
        assert first.exceptAll(lines).isEmpty()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_matches_sql(first, (SQL / "stream_dedup_respondents.sql").read_text(), sf0001)


def test_dedup_keeps_no_lines_in_state_and_can_run_a_batch_again(spark):
    # Made-up lines; of respondent 2 one more comes later, and of respondent 1 two come at once.
    source, root = tempfile.mkdtemp(prefix="stream-source-"), tempfile.mkdtemp(prefix="stream-root-")
    start = dt.datetime(2026, 1, 10, 12, tzinfo=dt.timezone.utc)
    for batch in ([(1, 5), (1, 3), (2, 4)], [(2, 6), (3, 7)]):
        empty = {c: None for c in SURVEY_SCHEMA.names}
        lines = [
            empty | {"Respondent": r, "Country": str(at), "received_at": start + dt.timedelta(hours=at)} for r, at in batch
        ]
        spark.createDataFrame(lines, SURVEY_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        first = T.dedup_into(spark, source, root)
    expected = [(1, "3"), (2, "4"), (3, "7")]
    assert sorted(map(tuple, first.select("Respondent", "Country").collect())) == expected
    checkpoint = Path(root, "_checkpoints", "first_lines")
    assert not (checkpoint / "state").exists()
    # As if the last micro-batch had been stopped after its lines were written.
    for name in ("1", ".1.crc"):
        (checkpoint / "commits" / name).unlink()
    again = T.dedup_into(spark, source, root)
    assert sorted(map(tuple, again.select("Respondent", "Country").collect())) == expected


def test_a_submission_time_in_the_future_drops_no_later_line(spark):
    hour = dt.datetime(2026, 1, 10, 12, 30, tzinfo=dt.timezone.utc)
    day = dt.timedelta(days=1)
    # Made-up lines: the second one's clock is a year ahead.
    times = [(hour, hour), (hour + 365 * day, hour + day), (hour + 2 * day, hour + 2 * day)]
    source, root = tempfile.mkdtemp(prefix="stream-source-"), tempfile.mkdtemp(prefix="stream-root-")
    for i, (submitted, received) in enumerate(times):
        line = {c: None for c in SURVEY_SCHEMA.names} | {"Respondent": i, "Country": "Peru", "ConvertedSalary": "10"}
        rows = spark.createDataFrame([line | {"submitted_at": submitted, "received_at": received}], SURVEY_SCHEMA)
        rows.coalesce(1).write.mode("append").parquet(source)
        time.sleep(0.05)
    counts = T.country_hourly_counts_into(spark, source, f"{root}/counts", max_files_per_trigger=1)
    assert [r["lines"] for r in counts.collect()] == [1, 1, 1]
    means = T.salary_sliding_mean_into(spark, source, f"{root}/means", max_files_per_trigger=1)
    assert means.count() == 18
