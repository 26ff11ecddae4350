"""Column expressions: missing tests, number parsing, splitting and time helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabprep.functions import (
    delay_seconds,
    finite_number,
    is_missing,
    is_missing_broad,
    parse_batch_timestamp,
    parse_number,
    positive_number,
    split_answers,
    utc_date,
)


def _eval(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_missing_under_both_tests(spark):
    values = [None, "", " ", "NA", " na "]
    assert _eval(spark, values, is_missing("v")) == [True] * 5
    assert _eval(spark, values, is_missing_broad("v")) == [True] * 5


def test_missing_only_under_broad_test(spark):
    values = ["N/A", "NaN", "null", "-", "--", "None", "Unknown", "Rather not say", "0"]
    assert _eval(spark, values, is_missing("v")) == [False] * len(values)
    assert _eval(spark, values, is_missing_broad("v")) == [True] * len(values)


def test_missing_under_neither_test(spark):
    values = ["0.0", "Namibia", "\tNA", "NA ", "N A"]
    assert _eval(spark, values, is_missing("v")) == [False] * len(values)
    assert _eval(spark, values, is_missing_broad("v")) == [False] * len(values)


def test_non_text_values_are_tested_as_text(spark):
    assert _eval(spark, [0, 5, None], is_missing_broad("v"), "v bigint") == [True, False, True]
    assert _eval(spark, [0.0], is_missing_broad("v"), "v double") == [False]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("52000", 52000.0),
        (" 28580 ", 28580.0),
        ("\t7\n", 7.0),
        ("49.5E3", 49500.0),
        ("+.5e3", 500.0),
        ("5.", 5.0),
        ("-5", -5.0),
        ("0", 0.0),
        ("62,096", None),
        ("5d", None),
        ("1_000", None),
        ("NaN", None),
        ("Infinity", None),
        ("NA", None),
        ("", None),
        (None, None),
        ("1E400", float("inf")),
    ],
)
def test_parse_number(spark, text, expected):
    assert _eval(spark, [text], parse_number("v")) == [expected]


def test_positive_and_finite_numbers(spark):
    values = ["10", "0", "-5", "1E400", "-1E400", "NaN", "2.5"]
    assert _eval(spark, values, positive_number("v")) == [10.0, None, None, None, None, None, 2.5]
    assert _eval(spark, values, finite_number("v")) == [10.0, 0.0, -5.0, None, None, None, 2.5]


def test_split_answers_keeps_text_and_drops_empty_pieces(spark):
    values = ["A;B", "A;;B;", ";", " A ; b", "A;A", None]
    got = _eval(spark, values, split_answers("v"))
    assert got == [["A", "B"], ["A", "B"], [], [" A ", " b"], ["A", "A"], None]


def test_split_answers_with_regex_characters(spark):
    assert _eval(spark, ["a|b||c"], split_answers("v", "|")) == [["a", "b", "c"]]
    assert _eval(spark, ["a.b"], split_answers("v", ".")) == [["a", "b"]]
    assert _eval(spark, ["a::b"], split_answers("v", "::")) == [["a", "b"]]


def test_utc_date_and_delay_ignore_session_time_zone(spark):
    utc = dt.timezone.utc
    rows = [(dt.datetime(2026, 1, 8, 23, 59, 59, tzinfo=utc), dt.datetime(2026, 1, 9, 1, 0, 0, 999999, tzinfo=utc))]
    df = spark.createDataFrame(rows, "s timestamp, r timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            day, delay = df.select(utc_date("s"), delay_seconds("r", "s")).first()
            assert day == dt.date(2026, 1, 8)
            assert delay == 3601
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_parse_batch_timestamp(spark):
    values = [
        "2026-01-20T05:49:17Z",
        "2026-01-20 05:49:17",
        "20/01/2026 05:49",
        "2026-02-30 05:49:17",
        "2026-01-20 24:00:00",
        "2026-01-20 05:49:60",
        "not recorded",
        "2026-01-20T05:49:17",
        None,
    ]
    got = spark.createDataFrame([(v,) for v in values], "v string").select(
        F.unix_micros(parse_batch_timestamp("v"))
    ).collect()
    micros = [r[0] for r in got]
    base = int(dt.datetime(2026, 1, 20, 5, 49, 17, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert micros[0] == base
    assert micros[1] == base
    assert micros[2] == base - 17_000_000
    assert micros[3:] == [None] * 6
