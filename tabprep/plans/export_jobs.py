"""Jobs over CSV exports: loading and describing a raw export, reading and
consolidating delivered part files, and CSV round trips of survey tables."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.filters import select_existing
from tabprep.operators.profile import describe_table, preview, table_shape
from tabprep.plans.cleaning import WORKING_COLUMNS
from tabprep.sources.csv import read_csv, read_csv_parts, write_csv
from tabprep.sources.storage import checkpoint_table, new_output_path
from tabprep.sources.tables import read_table



def read_survey_export(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read a raw survey CSV export with a header and inferred types. Answers may hold line breaks.

    Respondent numbers are widened to 64-bit integers whatever width the
    inference chose, so small and large exports share one schema.
    """
    df = read_csv(spark, csv_path, multi_line=True)
    if "Respondent" in df.columns:
        df = df.withColumn("Respondent", F.col("Respondent").cast("bigint"))
    return df


def load_and_describe(spark: SparkSession, csv_path: str) -> DataFrame:
    """Load a raw export, report its size, first five rows and schema, and describe it.

    The row count, the preview (full cell values) and the schema are printed. The returned table describes every numeric
    and text column.
    """
    df = read_csv(spark, csv_path, multi_line=True)
    preview(df, 5).show(5, truncate=False)
    df.printSchema()
    # Written once, so that the text isn't parsed again for each step.
    df = checkpoint_table(df, "survey-export-typed")
    shape = table_shape(df).first()
    print(f"export has {shape['rows']} rows and {shape['columns']} columns")
    return describe_table(df)


def read_batch_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.csv`` part file in ``folder`` as one all-text table. Answers may hold line breaks."""
    return read_csv_parts(spark, f"{folder.rstrip('/')}/*.csv", multi_line=True)


def consolidate_batch_parts(spark: SparkSession, folder: str, output_path: str) -> DataFrame:
    """Read every ``*.csv`` part in ``folder`` and save them as one CSV file with one header.

    Returns the rows as read from the parts.
    """
    parts = read_batch_parts(spark, folder)
    write_csv(parts, output_path, single_file=True)
    return parts


def survey_write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round trip of the working columns through a CSV folder.

    Writes them with :func:`write_csv`, then reads the folder back with the
    input's own schema and multi-line values allowed.
    """
    working = select_existing(read_table(spark, data_dir, "survey_responses"), WORKING_COLUMNS)
    path = new_output_path(spark, "working-columns-csv")
    write_csv(working, path)
    return read_csv(spark, path, schema=working.schema, multi_line=True)
