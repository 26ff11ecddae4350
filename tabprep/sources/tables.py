"""Parquet tables by name, and the declared schema of the survey export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

# Column names of the survey export, in file order.
SURVEY_COLUMNS: tuple[str, ...] = (
    "Respondent",
    "Hobby",
    "OpenSource",
    "Country",
    "Student",
    "Employment",
    "FormalEducation",
    "UndergradMajor",
    "CompanySize",
    "DevType",
    "YearsCoding",
    "YearsCodingProf",
    "JobSatisfaction",
    "CareerSatisfaction",
    "Currency",
    "Salary",
    "SalaryType",
    "ConvertedSalary",
    "EducationTypes",
    "LanguageWorkedWith",
    "LanguageDesireNextYear",
    "DatabaseWorkedWith",
    "PlatformWorkedWith",
    "FrameworkWorkedWith",
    "IDE",
    "OperatingSystem",
    "Gender",
    "Age",
    "submitted_at",
    "received_at",
)


def _survey_type(name: str):
    if name == "Respondent":
        return LongType()
    if name in ("submitted_at", "received_at"):
        return TimestampType()
    return StringType()


SURVEY_SCHEMA = StructType([StructField(c, _survey_type(c), True) for c in SURVEY_COLUMNS])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
