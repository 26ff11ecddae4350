"""Late batch lines cleaned as they arrive, with values fitted on the survey export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.operators.batches import quarantine_lines, typed_lines
from tabprep.plans.cleaning import WORKING_COLUMNS
from tabprep.plans.fitted_cleaning import FittedCleaning, load_fit, save_fit
from tabprep.sources.storage import new_output_path
from tabprep.sources.tables import read_table
from tabprep.streaming.core import table_glob

# A delivered line: every field is text.
DELIVERY_COLUMNS = (
    "source_file",
    "Respondent",
    "Hobby",
    "Country",
    "DevType",
    "Employment",
    "YearsCoding",
    "Age",
    "Gender",
    "JobSatisfaction",
    "UndergradMajor",
    "EducationTypes",
    "LanguageWorkedWith",
    "LanguageDesireNextYear",
    "ConvertedSalary",
    "submitted_at",
)
_FIELDS = ("Respondent", "submitted_at", "source_file")


def clean_deliveries_into(
    spark: SparkSession, source: str, fit: FittedCleaning, root: str, max_files_per_trigger: int | None = None
) -> tuple[str, str]:
    """Append cleaned lines under ``root/cleaned`` and unusable ones under ``root/quarantine``.

    Reads what has arrived under ``source`` since the last run with the same ``root``, and
    returns both table paths. Each line is written exactly once, whatever stops a run.
    """
    reader = spark.readStream.schema(", ".join(f"{c} string" for c in DELIVERY_COLUMNS))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.parquet(source)
    cleaned = fit.apply(typed_lines(lines, *_FIELDS)).select("source_file", *WORKING_COLUMNS)
    queries = [
        rows.writeStream.format("parquet")
        .option("path", f"{root}/{name}")
        .option("checkpointLocation", f"{root}/_checkpoints/{name}")
        .trigger(availableNow=True)
        .start()
        for name, rows in (("cleaned", cleaned), ("quarantine", quarantine_lines(lines, *_FIELDS)))
    ]
    for query in queries:
        query.awaitTermination()
    return f"{root}/cleaned", f"{root}/quarantine"


def stream_clean_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the cleaning to the survey export, clean all delivered lines as a stream, and return them."""
    root = new_output_path(spark, "clean-deliveries")
    save_fit(read_table(spark, data_dir, "survey_responses"), f"{root}/fit")
    fit = load_fit(spark, f"{root}/fit")
    cleaned, _ = clean_deliveries_into(spark, table_glob(data_dir, "response_batches"), fit, root)
    kinds = {"Respondent": "bigint", "ConvertedSalary": "double"}
    return spark.read.schema(", ".join(f"{c} {kinds.get(c, 'string')}" for c in ("source_file", *WORKING_COLUMNS))).parquet(cleaned)
