"""CSV exports in one consistent dialect.

Writer and reader agree on every option that matters for a round trip:

* a header line;
* fields quoted with ``"`` where needed and inner quotes doubled;
* leading and trailing spaces kept (Spark's writer trims them by default);
* timestamps as ISO-8601 text with microseconds and offset.

An empty string is written as a quoted empty field and, as with any Spark CSV
read, comes back as NULL. Values with embedded newlines need ``multi_line``
on read. Such files are read in pieces too, but first scanned for where their
records begin, so it is opt-in. A compressed file is always read whole by one task,
so large tables need several.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabprep.sources.records import csv_records, lines_are_records

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "timestampFormat": TIMESTAMP_FORMAT}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with a header.

    With ``schema`` the columns get those types and no inference pass runs;
    without it Spark infers the types from the values (an extra scan).
    """
    if multi_line:
        return _read_records(spark, path, schema, infer=schema is None)
    reader = spark.read.options(**_COMMON)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def _read_records(spark: SparkSession, path: str | list[str], schema: StructType | str | None, infer: bool) -> DataFrame:
    """Read CSV files whose values may hold line breaks, each file in as many tasks as its size asks for."""
    text = spark.read.text(path, lineSep="\n")
    reader = spark.read.options(**_COMMON).option("multiLine", "true")
    reader = reader if schema is None else reader.schema(schema)
    # Without inference Spark reads no further than the first header.
    named = reader.csv(path)
    if text.columns != ["value"] or not named.columns:
        # Folders named by a column's values, or nothing to read.
        return reader.option("inferSchema", str(infer).lower()).csv(path)
    if lines_are_records(text):
        return reader.options(multiLine="false", inferSchema=str(infer).lower()).csv(path)
    records, found = csv_records(text), named.schema
    # A record's own line breaks stay as they are.
    reader = spark.read.options(**_COMMON).options(header="false", multiLine="true", lineSep="\n")
    if infer:
        # The first record tells how many columns there are, and later ones may be shorter or longer.
        empty = spark.range(1).select(F.lit("," * (len(found) - 1) or '""').alias("value"))
        inferred = _parsed(reader.option("inferSchema", "true"), empty.union(records)).schema
        for field, of_values in zip(found, inferred, strict=True):
            field.dataType = of_values.dataType
    return _parsed(reader.schema(found), records)


def _parsed(reader: DataFrameReader, records: DataFrame) -> DataFrame:
    """CSV records given as one column of text, read by Spark's own parser."""
    spark = records.sparkSession
    texts = getattr(records._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    return DataFrame(reader._jreader.csv(texts), spark)


def csv_header(spark: SparkSession, path: str) -> tuple[str, ...]:
    """The column names of a CSV file, of which no more than the beginning is read."""
    return tuple(spark.read.options(**_COMMON).option("multiLine", "true").csv(path).columns)


def read_csv_parts(spark: SparkSession, pattern: str | list[str], multi_line: bool = False) -> DataFrame:
    """Read every CSV file matching ``pattern`` as one all-text table.

    The first line of each file is its header and is dropped; a header-like
    line further down a file stays as a row. Types are not inferred.
    """
    if multi_line:
        return _read_records(spark, pattern, None, infer=False)
    return spark.read.options(**_COMMON).option("inferSchema", "false").csv(pattern)


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    mode: str = "errorifexists",
    partition_by: str | None = None,
    compression: str | None = None,
    rows_per_file: int | None = None,
) -> None:
    """Write ``df`` as a CSV folder with a header.

    ``single_file`` gathers the rows into one part file: the upstream work stays
    parallel and only the final write runs as one task, so use it only for
    outputs that one writer can handle. ``partition_by`` names a column whose
    values become folders; it isn't written into the files. ``compression`` names a codec such as
    ``gzip``; with it, ``rows_per_file`` keeps every file small enough for one task.
    """
    out = df.repartition(1) if single_file else df
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if rows_per_file:
        writer = writer.option("maxRecordsPerFile", rows_per_file)
    (
        writer
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path, compression=compression)
    )
