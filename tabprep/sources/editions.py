"""Yearly exports of the survey as CSV files with differing columns."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.sources.csv import csv_header, read_csv_parts

# The year in a file name such as 2024.csv or survey-2024.csv.
YEAR = re.compile(r"(?<![0-9])((?:19|20)[0-9]{2})(?![0-9])[^/]*$")


def edition_files(spark: SparkSession, folder: str) -> dict[int, list[str]]:
    """The paths of the CSV files in ``folder`` by the year in their names."""
    # Only paths are read, not the files. Spark lists whatever store the folder is in.
    listed = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.csv").select("path").collect()
    files: dict[int, list[str]] = {}
    for path in sorted(r["path"] for r in listed):
        year = YEAR.search(path)
        if not year:
            raise ValueError(f"no year in the name of {path}")
        files.setdefault(int(year[1]), []).append(path)
    return files


def read_editions(spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """All editions' lines as one table: Respondent as a number, survey_year, and ``columns`` as text.

    Each file has a header of its own; values go to columns by name, and a column that a
    file lacks is NULL. Answers may hold line breaks. An edition may come in several files;
    those with the same header are read together.
    """
    alike: dict[tuple[int, tuple[str, ...]], list[str]] = {}
    for year, paths in edition_files(spark, folder).items():
        for path in paths:
            alike.setdefault((year, csv_header(spark, path)), []).append(path)
    parts = []
    for (year, header), paths in alike.items():
        lines = read_csv_parts(spark, paths, multi_line=True)
        present = [F.col(f"`{c}`") if c in header else F.lit(None).cast("string").alias(c) for c in columns]
        parts.append(lines.select(F.col("Respondent").cast("bigint"), F.lit(year).alias("survey_year"), *present))
    return reduce(DataFrame.unionByName, parts)
