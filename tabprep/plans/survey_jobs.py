"""Jobs that apply one operator to the survey export with the survey's parameters,
plus the audits of the shared order-line, document and event tables.

Every job reads whole tables from ``data_dir`` and returns a DataFrame.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing, is_missing_broad
from tabprep.functions.numbers import positive_number
from tabprep.operators.filters import drop_missing, drop_value, positive_values, select_existing
from tabprep.operators.impute import (
    attach_lookup,
    impute_constant,
    impute_group_mode,
    impute_mean,
    impute_mode,
)
from tabprep.operators.outliers import count_outliers, drop_outliers, with_zscore
from tabprep.operators.profile import (
    count_value,
    describe_table,
    distinct_rows,
    duplicate_keys,
    duplicate_rows,
    missing_profile,
    missing_samples,
    preview,
    quality_audit,
    retention_from_counts,
    schema_report,
    table_shape,
    validate_complete,
)
from tabprep.operators.stats import (
    column_mode,
    group_mode,
    group_value_counts,
    numeric_summary,
    positive_mean,
    top_values,
)
from tabprep.plans.cleaning import ANSWER_COLUMNS, PEER_KEYS, WORKING_COLUMNS, CleanConfig
from tabprep.sources.storage import checkpoint_table
from tabprep.sources.tables import read_table


RESPONSES = "survey_responses"
SALARY = "ConvertedSalary"
LANGUAGE = "LanguageWorkedWith"
CRITICAL = CleanConfig().critical
MODE_COLUMNS = ("JobSatisfaction", "Age", "Employment", "Country")


def survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw survey export."""
    return read_table(spark, data_dir, RESPONSES)


# --- imputation -------------------------------------------------------------


def survey_impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid salaries replaced by the mean of the valid positive ones."""
    return impute_mean(survey(spark, data_dir), SALARY)


def survey_impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing education, major, gender and coding years filled with constants."""
    return impute_constant(survey(spark, data_dir), CleanConfig().constant_fills)


def survey_impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing satisfaction, age, employment and country filled with each column's mode."""
    return impute_mode(survey(spark, data_dir), MODE_COLUMNS)


def survey_impute_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing languages filled with the peer group's mode, else ``Unknown``."""
    return impute_group_mode(survey(spark, data_dir), LANGUAGE, PEER_KEYS, "Unknown")


# --- outliers ---------------------------------------------------------------


def survey_with_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute salary z-score of every line after the mean fill."""
    df = impute_mean(survey(spark, data_dir), SALARY)
    return with_zscore(df, SALARY).select("Respondent", "received_at", SALARY, "zscore")


def survey_count_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose salary z-score exceeds 3 after the mean fill."""
    return count_outliers(impute_mean(survey(spark, data_dir), SALARY), SALARY, 3.0)


def survey_drop_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose salary z-score is at most 3 after the mean fill (one pass).

    The filled lines are written first, so that each salary is parsed once.
    """
    filled = checkpoint_table(impute_mean(survey(spark, data_dir), SALARY), "filled-salaries")
    return drop_outliers(filled, SALARY, 3.0)


def event_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose value lies more than three sample deviations from the mean."""
    events = read_table(spark, data_dir, "events")
    scored = with_zscore(events, "value")
    return scored.filter(F.col("zscore") > F.lit(3.0)).select("event_id", "value", "zscore")


# --- inspection -------------------------------------------------------------


def survey_table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column count of the export."""
    return table_shape(survey(spark, data_dir))


def survey_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """First five lines by respondent and receipt time."""
    return preview(survey(spark, data_dir), 5, ["Respondent", "received_at"])


def survey_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names, types and nullability of the export."""
    return schema_report(survey(spark, data_dir))


def survey_describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of every numeric or text column."""
    return describe_table(survey(spark, data_dir))


def survey_select_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The working columns, asked for together with two names the export lacks."""
    return select_existing(survey(spark, data_dir), [*WORKING_COLUMNS, "SurveyLength", "country"])


# --- missing values and filters ----------------------------------------------


def _flags(spark: SparkSession, data_dir: str, test) -> DataFrame:
    df = survey(spark, data_dir)
    return df.select(
        "Respondent", "received_at", *[test(c).alias(f"{c}_missing") for c in ANSWER_COLUMNS]
    )


def survey_missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, which answer columns are missing under the narrow test."""
    return _flags(spark, data_dir, is_missing)


def survey_missing_flags_broad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, which answer columns are missing under the broad test."""
    return _flags(spark, data_dir, is_missing_broad)


def survey_drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with country, role and employment all answered."""
    return drop_missing(survey(spark, data_dir), CRITICAL)


def survey_positive_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid positive salaries as doubles."""
    return positive_values(survey(spark, data_dir), SALARY, "salary")


def survey_drop_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose language answer is not the placeholder ``Unknown``."""
    return drop_value(survey(spark, data_dir), LANGUAGE, "Unknown")


def survey_count_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose language answer is exactly ``Unknown``."""
    return count_value(survey(spark, data_dir), LANGUAGE, "Unknown")


def survey_validate_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing answers left per column (salary: NULL only), with a clean flag."""
    return validate_complete(survey(spark, data_dir), ANSWER_COLUMNS, null_only=(SALARY,))


def survey_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad missing count and percentage of every column."""
    return missing_profile(survey(spark, data_dir))


def survey_missing_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three distinct missing raw values of every column."""
    return missing_samples(survey(spark, data_dir))


def survey_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing counts, rates and samples of the working columns.

    Also prints the repeated respondent ids (how many, and up to five of them)
    and the number of surplus identical lines, as the audit's side reports.
    """
    df = select_existing(survey(spark, data_dir), WORKING_COLUMNS)
    if "Respondent" in df.columns:
        repeated = checkpoint_table(duplicate_keys(df, ["Respondent"], "count"), "repeated-respondents")
        print(f"repeated respondent ids: {repeated.count()}")
        for row in repeated.orderBy(F.col("count").desc(), "Respondent").take(5):
            print(f"  respondent {row['Respondent']} on {row['count']} lines")
    print(f"surplus identical lines: {duplicate_rows(df).first()['surplus']}")
    return quality_audit(df)


def survey_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondent numbers on more than one line, with their line counts."""
    return duplicate_keys(survey(spark, data_dir), ["Respondent"])


def survey_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus identical lines over all columns."""
    return duplicate_rows(survey(spark, data_dir))


def survey_retention_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept by successive stages: raw, distinct, critical answers present, language known.

    All four counts come from one aggregation over the distinct lines with their
    number of copies; each stage is a condition on them.
    """
    copies = distinct_rows(survey(spark, data_dir))
    critical = ~is_missing("Country") & ~is_missing("DevType") & ~is_missing("Employment")
    known = critical & (col_ref(LANGUAGE) != F.lit("Unknown"))
    counts = copies.agg(
        F.coalesce(F.sum("__copies"), F.lit(0)).alias("raw"),
        F.count(F.lit(1)).alias("distinct"),
        F.count_if(critical).alias("critical"),
        F.count_if(known).alias("language_known"),
    )
    return retention_from_counts(
        counts, [(s, s) for s in ("raw", "distinct", "critical", "language_known")]
    )


# --- statistics ---------------------------------------------------------------


def survey_positive_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the valid positive salaries."""
    return positive_mean(survey(spark, data_dir), SALARY)


def survey_column_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode of satisfaction, age, employment and country."""
    return column_mode(survey(spark, data_dir), MODE_COLUMNS)


def survey_group_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language answer counts within each peer group."""
    return group_value_counts(survey(spark, data_dir), PEER_KEYS, LANGUAGE)


def survey_group_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent language answer per peer group."""
    return group_mode(survey(spark, data_dir), PEER_KEYS, LANGUAGE, out="inferred_language")


def survey_attach_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Working columns with each line's peer-group language attached."""
    df = survey(spark, data_dir)
    lookup = group_mode(df, PEER_KEYS, LANGUAGE, out="inferred_language")
    return attach_lookup(select_existing(df, WORKING_COLUMNS), lookup, PEER_KEYS, ["inferred_language"])


def survey_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max of the valid positive salaries."""
    return numeric_summary(survey(spark, data_dir), positive_number(SALARY))


def survey_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most frequent raw country values."""
    return top_values(survey(spark, data_dir), "Country", 10)


# --- shared tables -----------------------------------------------------------


def lineitem_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated (order, line number) keys of the order-line table."""
    return duplicate_keys(read_table(spark, data_dir, "lineitem"), ["l_orderkey", "l_linenumber"])


def document_duplicate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus identical texts of the document table."""
    return duplicate_rows(read_table(spark, data_dir, "documents").select(col_ref("text")))
