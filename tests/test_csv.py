"""CSV round trips and part reads on tables the tests build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tabprep.plans.export_jobs import load_and_describe
from tabprep.sources.csv import read_csv, read_csv_parts, write_csv


def _fresh(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="csv-"), name)


def test_round_trip_keeps_awkward_text(spark):
    long_text = "Python;" * 900
    rows = [
        (1, 'say "hi", then leave', "  padded  "),
        (2, "line one\nline two", "Curaçao;Réunion"),
        (3, "", None),
        (4, long_text, "a,b,c"),
        (5, '"', " "),
    ]
    df = spark.createDataFrame(rows, "id bigint, a string, b string")
    path = _fresh("out")
    write_csv(df, path)
    back = read_csv(spark, path, schema=df.schema, multi_line=True)
    expected = {(i, None if a == "" else a, None if b == "" else b) for i, a, b in rows}
    assert {tuple(r) for r in back.collect()} == expected


def test_single_file_on_request(spark):
    df = spark.range(100).select(F.col("id"), (F.col("id") * 2).alias("x"))
    path = _fresh("one")
    write_csv(df.repartition(7), path, single_file=True)
    parts = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(parts) == 1
    assert read_csv(spark, path).count() == 100


def test_compressed_files_of_limited_length(spark):
    rows = [(i, f'line "{i}"\nof an answer') for i in range(100)]
    path = _fresh("packed")
    write_csv(spark.createDataFrame(rows, "id int, a string").coalesce(1), path, compression="gzip", rows_per_file=30)
    assert len([f for f in os.listdir(path) if f.endswith(".csv.gz")]) == 4
    assert sorted(map(tuple, read_csv(spark, path, multi_line=True).collect())) == rows


def test_inferred_types(spark):
    ts = dt.datetime(2026, 1, 20, 5, 49, 17, 123456, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(7, "NA", ts), (8, "52000", None)], "id bigint, s string, t timestamp")
    path = _fresh("typed")
    write_csv(df, path)
    back = read_csv(spark, path)
    assert dict(back.dtypes) == {"id": "int", "s": "string", "t": "timestamp"}
    got = back.orderBy("id").select(F.unix_micros("t")).collect()
    assert got[0][0] == int(ts.timestamp()) * 1_000_000 + 123456 and got[1][0] is None


def test_parts_drop_only_each_files_first_line(spark):
    folder = tempfile.mkdtemp(prefix="parts-")
    # Delivered batch files made up for the test: a stray header line and a blank line inside.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("Respondent,Country\n1,France\nRespondent,Country\n,\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write('Respondent,Country\n2,"Korea, Republic of"\n')
    with open(os.path.join(folder, "notes.txt"), "w") as f:
        f.write("not a part\n")
    rows = read_csv_parts(spark, f"{folder}/*.csv")
    assert rows.dtypes == [("Respondent", "string"), ("Country", "string")]
    assert sorted(rows.collect(), key=str) == sorted(
        [("1", "France"), ("Respondent", "Country"), (None, None), ("2", "Korea, Republic of")], key=str
    )


def _in_small_pieces(spark, size: str):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    return before


def test_a_file_with_line_breaks_in_answers_is_read_in_pieces(spark):
    # Answers made up for the test: quotes, commas and line breaks at all places.
    texts = ["a\nb", 'say "x",\n"y"', "\n", '"', "c\r\nd", ",\n,", "plain", None, 'e"\n', "long\n" * 40]
    rows = [(i, texts[i % 10], texts[i // 10 % 10]) for i in range(300)]
    path = _fresh("pieces")
    write_csv(spark.createDataFrame(rows, "id int, a string, b string"), path, single_file=True)
    before = _in_small_pieces(spark, "500")
    try:
        back = read_csv(spark, path, multi_line=True)
        assert back.dtypes == [("id", "int"), ("a", "string"), ("b", "string")]
        assert back.rdd.getNumPartitions() > 5
        assert sorted(back.collect(), key=lambda r: r[0]) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_short_and_long_records_and_stray_quotes(spark):
    # A file made up for the test, with lines that end in CR LF.
    path = _fresh("stray.csv")
    with open(path, "w", newline="") as f:
        f.write('id,a,b\r\n1\r\n\r\n2,5" pipe,"x\r\ny"\r\n3,z",1,2\r\n')
    expected = [(1, None, None), (2, '5" pipe', "x\ny"), (3, 'z"', "1")]
    before = _in_small_pieces(spark, "4")
    try:
        assert sorted(map(tuple, read_csv(spark, path, multi_line=True).collect())) == expected
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_an_export_is_parsed_once_for_its_description(spark, capsys):
    path = _fresh("export")
    write_csv(spark.createDataFrame([(1, "a\nb"), (2, None)], "id int, a string"), path, single_file=True)
    described = load_and_describe(spark, path)
    assert "2 rows and 2 columns" in capsys.readouterr().out
    assert all(f.endswith(".parquet") for f in described.inputFiles()) and described.inputFiles()
    assert {(r["column_name"], r["count"], r["max"]) for r in described.collect()} == {("id", 2, "2"), ("a", 1, "a\nb")}


def test_a_file_without_line_breaks_in_answers_is_read_in_pieces_too(spark):
    rows = [(i, 'a, "b"', f"{i};x") for i in range(300)]
    path = _fresh("lines")
    write_csv(spark.createDataFrame(rows, "id int, a string, b string"), path, single_file=True)
    before = _in_small_pieces(spark, "500")
    try:
        back = read_csv(spark, path, multi_line=True)
        assert back.rdd.getNumPartitions() > 5 and sorted(map(tuple, back.collect())) == rows
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
