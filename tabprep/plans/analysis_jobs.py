"""Jobs that analyse the raw export: multi-answer questions, categorical codes,
approximate statistics, arrival times, repeated respondents and late batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.missing import is_missing
from tabprep.functions.numbers import positive_number
from tabprep.operators.anonymity import blank_identifying
from tabprep.operators.approx import approx_distinct_by_group, approx_quantiles, top_answers
from tabprep.operators.batches import quarantine_lines, rejection_reason, typed_lines, upsert_by_key
from tabprep.operators.bundles import answer_items, bundle_rules, frequent_sets
from tabprep.operators.dedup import conflicting_versions, latest_per_key
from tabprep.operators.double_entries import double_entries
from tabprep.operators.encoding import categorical_index
from tabprep.operators.medians import group_medians
from tabprep.operators.multivalue import answer_counts, answer_transitions, explode_answers
from tabprep.operators.profile import missing_profile, missing_profile_by_group
from tabprep.operators.timeline import daily_counts, late_arrivals
from tabprep.sources.storage import checkpoint_table, new_output_path
from tabprep.sources.tables import read_table

RESPONSES = "survey_responses"
QUESTIONS = "survey_questions"
BATCHES = "response_batches"


def _survey(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, RESPONSES)


def question_columns(spark: SparkSession, data_dir: str, kinds: tuple[str, ...]) -> dict[str, str | None]:
    """Columns of the export whose questionnaire answer kind is one of ``kinds``,
    in questionnaire order, with their delimiters.

    The questionnaire has one row per column of the export, so this reads a
    table whose size is fixed by the export's width.
    """
    questions = read_table(spark, data_dir, QUESTIONS)
    rows = (
        questions.filter(F.col("answer_kind").isin(*kinds))
        .select("column_name", "delimiter", "position")
        .orderBy("position")
        .collect()
    )
    present = set(_survey(spark, data_dir).columns)
    return {r["column_name"]: r["delimiter"] for r in rows if r["column_name"] in present}


def _multi_columns(spark: SparkSession, data_dir: str) -> dict[str, str]:
    return {c: (d or ";") for c, d in question_columns(spark, data_dir, ("multi",)).items()}


# --- multi-answer questions ---------------------------------------------------


def multi_value_explode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per line, multi-answer column and ticked answer, with its position."""
    return explode_answers(
        _survey(spark, data_dir), _multi_columns(spark, data_dir), ids=("Respondent", "received_at")
    )


def multi_value_answer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines ticking each answer of each multi-answer question, and their share."""
    return answer_counts(_survey(spark, data_dir), _multi_columns(spark, data_dir))


def technology_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents per (language used, language wanted next year) pair and share per used language."""
    return answer_transitions(
        _survey(spark, data_dir),
        "Respondent",
        "LanguageWorkedWith",
        "LanguageDesireNextYear",
        source_alias="from_language",
        target_alias="to_language",
    )


def survey_categorical_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-ordered codes for every value of every single-choice, range and scale column."""
    columns = list(question_columns(spark, data_dir, ("single", "range", "scale")))
    return categorical_index(_survey(spark, data_dir), columns)


def technology_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between technologies that at least 5 % of respondents use together, in sets of any size."""
    columns = ["LanguageWorkedWith", "DatabaseWorkedWith", "PlatformWorkedWith", "FrameworkWorkedWith"]
    baskets = latest_responses(spark, data_dir, columns).select(answer_items(columns).alias("items"))
    return bundle_rules(frequent_sets(baskets, "items", percent=5))


# --- local pay ------------------------------------------------------------------


def salary_from_local_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly dollar salary of each line: as given, else recovered from pay in the line's own currency.

    A currency's rate is the median ratio of local to dollar pay over the lines that have both.
    """
    periods = {"Yearly": 1.0, "Monthly": 12.0, "Weekly": 52.0}
    per_year = F.coalesce(*[F.when(F.col("SalaryType") == name, F.lit(n)) for name, n in periods.items()])
    local = F.when(~is_missing("Currency"), positive_number("Salary") * per_year)
    lines = _survey(spark, data_dir).select(
        "Respondent", "received_at", "Currency", local.alias("local"), positive_number("ConvertedSalary").alias("given")
    )
    # Written first: the amounts are parsed once, and the join below can be split.
    lines = checkpoint_table(lines, "yearly-pay")
    rates = group_medians(lines, ["Currency"], F.col("local") / F.col("given")).select("Currency", "median")
    priced = lines.join(checkpoint_table(rates, "currency-rates"), "Currency", "left")
    recovered = F.col("local") / F.col("median")
    source = F.when(F.col("given").isNotNull(), "given").when(recovered.isNotNull(), "recovered").otherwise("none")
    return priced.select("Respondent", "received_at", F.coalesce("given", recovered).alias("yearly_usd"), source.alias("source"))


# --- approximate statistics ---------------------------------------------------


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate salary quartiles per country, rank error at most 1/10000 of the group."""
    return approx_quantiles(
        _survey(spark, data_dir),
        "Country",
        positive_number("ConvertedSalary"),
        [0.25, 0.5, 0.75],
        ["p25", "p50", "p75"],
    )


def approx_distinct_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and estimated distinct respondents per country."""
    return approx_distinct_by_group(_survey(spark, data_dir), "Country", "Respondent", rsd=0.01)


def approx_top_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty languages listed by most lines, with counts and ranks."""
    top = top_answers(_survey(spark, data_dir), "LanguageWorkedWith", 20, alias="language")
    return top.select(
        "language",
        "lines_estimate",
        F.row_number()
        .over(Window.orderBy(F.col("lines_estimate").desc(), F.col("language").asc()))
        .cast("int")
        .alias("rank"),
    )


# --- profiles -----------------------------------------------------------------


def questions_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad missing rate of every questionnaire column, with its wording and kind."""
    questions = read_table(spark, data_dir, QUESTIONS)
    profile = missing_profile(_survey(spark, data_dir))
    return questions.join(profile, "column_name", "left").select(
        "position", "column_name", "answer_kind", "question_text", "missing_count", "missing_pct"
    )


def missing_profile_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad missing rates of the answer columns within each country."""
    columns = [
        "DevType",
        "Employment",
        "YearsCoding",
        "Age",
        "Gender",
        "JobSatisfaction",
        "UndergradMajor",
        "EducationTypes",
        "LanguageWorkedWith",
        "ConvertedSalary",
    ]
    return missing_profile_by_group(_survey(spark, data_dir), "Country", columns)


# --- arrival times --------------------------------------------------------------


def daily_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines and distinct respondents per UTC submission day and country."""
    return daily_counts(_survey(spark, data_dir), "submitted_at", "Country", "Respondent")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC submission day: lines, lines over an hour late and the worst delay."""
    return late_arrivals(_survey(spark, data_dir), "submitted_at", "received_at", 3600)


# --- repeated respondents and late batches --------------------------------------


def latest_responses(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """One line per respondent, the most recently received (not written); with the given columns, or all."""
    lines = _survey(spark, data_dir)
    if columns is not None:
        lines = lines.select("Respondent", *columns, "received_at")
    return latest_per_key(lines, "Respondent", "received_at")


def latest_response_per_respondent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the export deduplicated to one current line per respondent and return it."""
    return checkpoint_table(latest_responses(spark, data_dir), "latest-responses")


def repeated_respondent_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Respondents whose distinct lines disagree, and the answer columns that changed."""
    return conflicting_versions(
        _survey(spark, data_dir), "Respondent", "received_at", ignore=("submitted_at",)
    )


def suspected_double_entries(responses: DataFrame, least: int = 20) -> DataFrame:
    """Pairs of respondents with ``least`` or more equal answers, who may be one person.

    ``responses`` has one line per respondent; all its columns but the number and the times are compared.
    """
    answers = [c for c in responses.columns if c not in ("Respondent", "submitted_at", "received_at")]
    pairs = double_entries(responses, "Respondent", answers, least)
    return pairs.toDF("first_respondent", "second_respondent", "equal_answers")


# Answers by which a respondent could be recognised.
IDENTIFYING = ("Country", "Employment", "UndergradMajor", "YearsCoding", "Gender", "Age")


def anonymous_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the survey for publication, without numbers and times and with nobody singled out by identifying answers.

    The rows are returned with their respondent numbers, so that the release can be checked.
    """
    lines = latest_responses(spark, data_dir).drop("submitted_at", "received_at")
    released = checkpoint_table(blank_identifying(lines, IDENTIFYING), "checked-release")
    # In random order: the survey's own would tell who answered when.
    released.drop("Respondent").orderBy(F.rand()).write.parquet(new_output_path(spark, "anonymous-release"))
    return released


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, BATCHES)


def batch_parse_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch lines that cannot be typed to a quarantine table and return them."""
    bad = quarantine_lines(_batches(spark, data_dir), "Respondent", "submitted_at", "source_file")
    return checkpoint_table(bad, "batch-quarantine")


def batch_upsert_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the valid batch lines into the deduplicated export, newer submissions winning.

    Invalid batch lines are written to a quarantine table first. The merged table
    is written too, and returned from there.
    """
    batches = _batches(spark, data_dir)
    checkpoint_table(
        quarantine_lines(batches, "Respondent", "submitted_at", "source_file"), "batch-quarantine"
    )
    updates = typed_lines(batches, "Respondent", "submitted_at", "source_file")
    answers = [c for c in batches.columns if c not in ("source_file", "Respondent", "submitted_at")]
    base = latest_responses(spark, data_dir, [*answers, "submitted_at"]).drop("received_at")
    updates = updates.select("Respondent", *answers, "submitted_at", "source_file")
    merged = upsert_by_key(
        base.withColumn("source_file", F.lit(None).cast("string")),
        updates,
        "Respondent",
        "submitted_at",
        tie_columns=("source_file",),
    )
    return checkpoint_table(merged.select("Respondent", *answers, "submitted_at", "origin"), "merged-responses")


def batch_source_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered batch file: lines, unusable lines by reason, and the share usable.

    Uses the same validation as the quarantine, so a broken delivery (a file
    of blank lines, stray headers or unreadable times) shows up before its
    lines are merged.
    """
    batches = _batches(spark, data_dir)
    reason = rejection_reason(batches, "Respondent", "submitted_at", "source_file")
    lines = F.count(F.lit(1))
    return batches.groupBy("source_file").agg(
        lines.alias("lines"),
        F.count_if(reason == F.lit("blank")).alias("blank"),
        F.count_if(reason == F.lit("header")).alias("header"),
        F.count_if(reason == F.lit("bad_respondent")).alias("bad_respondent"),
        F.count_if(reason == F.lit("bad_timestamp")).alias("bad_timestamp"),
        (F.count_if(reason.isNull()) / lines).alias("usable_share"),
    )
