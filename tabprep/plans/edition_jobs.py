"""Jobs that compare the yearly editions of the survey.

Earlier editions word some answers otherwise, join lists with other spaces and leave out
questions. :func:`combine_editions` brings them all into one table in today's wording,
with lists as arrays; the other jobs build on that table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.missing import is_missing
from tabprep.functions.numbers import positive_number
from tabprep.functions.text import split_answers
from tabprep.operators.medians import group_medians
from tabprep.operators.raking import raking_weights
from tabprep.plans.analysis_jobs import latest_responses
from tabprep.sources.storage import new_output_path
from tabprep.sources.tables import read_table

PRESENT_EDITION = 2026
SINGLE_ANSWERS = ("Country", "Employment")
LISTS = (
    "DevType",
    "LanguageWorkedWith",
    "LanguageDesireNextYear",
    "DatabaseWorkedWith",
    "PlatformWorkedWith",
    "FrameworkWorkedWith",
)
TECHNOLOGIES = ("LanguageWorkedWith", "DatabaseWorkedWith", "PlatformWorkedWith", "FrameworkWorkedWith")
SALARY = "ConvertedSalary"


def _in_one_form(df: DataFrame, renames: Column | None) -> DataFrame:
    """Trim answers, split lists, put old wordings into today's, and make missing answers NULL."""

    def today(answer: Column) -> Column:
        return answer if renames is None else F.coalesce(F.try_element_at(F.col("__renames"), answer), answer)

    def single(column: str) -> Column:
        return F.when(~is_missing(column), today(F.trim(column))).alias(column)

    def pieces(column: str) -> Column:
        trimmed = F.array_remove(F.transform(split_answers(column), lambda piece: F.trim(piece)), "")
        renamed = trimmed if renames is None else F.transform(trimmed, today)
        return F.when(~is_missing(column) & (F.size(renamed) > 0), F.array_distinct(renamed)).alias(column)

    if renames is not None:
        df = df.withColumn("__renames", renames)
    return df.select(
        F.col("survey_year").cast("int").alias("survey_year"),
        "Respondent",
        *[single(c) for c in SINGLE_ANSWERS],
        *[pieces(c) for c in LISTS],
        positive_number(SALARY).alias("salary"),
    )


def combine_editions(past: DataFrame, present: DataFrame, renames: DataFrame, year: int = PRESENT_EDITION) -> DataFrame:
    """One row per edition and respondent, in today's wording.

    ``past`` has a ``survey_year`` and may hold exact copies; its lines of ``year`` or later
    are left out. ``present`` has one line per respondent. ``renames`` maps each
    ``old_answer`` to its ``current_answer``; there are as many as the questionnaire has changes.
    """
    columns = ["Respondent", *SINGLE_ANSWERS, *LISTS, SALARY]
    lookup = renames.agg(F.map_from_entries(F.collect_list(F.struct("old_answer", "current_answer")))).scalar()
    earlier = past.where(F.col("survey_year") < year).select("survey_year", *columns)
    earlier = earlier.dropDuplicates(["survey_year", "Respondent"])
    current = present.select(F.lit(year).alias("survey_year"), *columns)
    return _in_one_form(earlier, lookup).unionByName(_in_one_form(current, None))


def survey_editions_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all editions as one table, a folder for each, and return it."""
    combined = combine_editions(
        read_table(spark, data_dir, "past_responses"),
        latest_responses(spark, data_dir, [*SINGLE_ANSWERS, *LISTS, SALARY]),
        read_table(spark, data_dir, "answer_renames"),
    )
    path = new_output_path(spark, "survey-editions")
    combined.write.partitionBy("survey_year").parquet(path)
    return spark.read.schema(combined.schema).parquet(path).select(*combined.columns)


def adoption_by_edition(editions: DataFrame, columns: tuple[str, ...] = TECHNOLOGIES) -> DataFrame:
    """Per edition, question and answer: respondents listing it, their share, and its change.

    The change is from the latest earlier edition that asked the question; nobody listing
    the answer then counts as 0.
    """
    asked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("answers")) for c in columns]))
    lists = editions.select("survey_year", asked.alias("q")).select("survey_year", "q.*").where("answers IS NOT NULL")
    by_question = Window.partitionBy("column_name").orderBy("survey_year")
    totals = lists.groupBy("survey_year", "column_name").agg(F.count(F.lit(1)).alias("answering"))
    totals = totals.withColumn("earlier_year", F.lag("survey_year").over(by_question))
    counts = lists.select("survey_year", "column_name", F.explode("answers").alias("answer"))
    counts = counts.groupBy("survey_year", "column_name", "answer").agg(F.count(F.lit(1)).alias("respondents"))
    shares = counts.join(totals, ["survey_year", "column_name"]).withColumn("share", F.col("respondents") / F.col("answering"))
    earlier = shares.select(
        F.col("survey_year").alias("earlier_year"), "column_name", "answer", F.col("share").alias("earlier_share")
    )
    change = F.when(F.col("earlier_year").isNotNull(), F.col("share") - F.coalesce("earlier_share", F.lit(0.0)))
    compared = shares.join(earlier, ["earlier_year", "column_name", "answer"], "left")
    return compared.select("survey_year", "column_name", "answer", "respondents", "share", change.alias("change"))


def technology_adoption_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of respondents using each language, database, platform and framework, by edition."""
    return adoption_by_edition(survey_editions_combined(spark, data_dir))


def country_salary_by_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median salary per country and edition, and its change since the country's edition before."""
    medians = group_medians(survey_editions_combined(spark, data_dir), ["Country", "survey_year"], F.col("salary"))
    before = F.lag("median").over(Window.partitionBy("Country").orderBy("survey_year"))
    return medians.select(
        "Country",
        "survey_year",
        F.col("n").alias("respondents"),
        F.col("median").alias("median_salary"),
        (100 * (F.col("median") - before) / before).alias("change_pct"),
    )


def wish_outcomes(editions: DataFrame, used: str = "LanguageWorkedWith", wanted: str = "LanguageDesireNextYear") -> DataFrame:
    """Per edition and answer: how many wanted it anew, how many use it an edition later, and how many others do.

    A case is a respondent with both editions answered. Only the answers that a case lists
    are counted; those who neither used nor wanted an answer follow from the totals.
    """
    earlier = editions.where(F.col(used).isNotNull() & F.col(wanted).isNotNull())
    earlier = earlier.select("survey_year", "Respondent", F.col(used).alias("had"), F.col(wanted).alias("wished"))
    later = editions.where(F.col(used).isNotNull())
    later = later.select((F.col("survey_year") - 1).alias("survey_year"), "Respondent", F.col(used).alias("has"))
    cases = earlier.join(later, ["survey_year", "Respondent"])
    all_cases = cases.groupBy("survey_year").agg(F.count(F.lit(1)).alias("cases"))
    answer = F.explode(F.array_union(F.array_union("had", "wished"), F.col("has"))).alias("language")
    listed = cases.select("*", answer)
    had, wished, has = (F.array_contains(c, F.col("language")) for c in ("had", "wished", "has"))
    counts = listed.groupBy("survey_year", "language").agg(
        F.count_if(wished & ~had).alias("wanted"),
        F.count_if(wished & ~had & has).alias("adopted"),
        F.count_if(wished | had).alias("listed"),
        F.count_if(~wished & ~had).alias("others_adopted"),
    )
    others = F.col("cases") - F.col("listed")
    return counts.where("wanted > 0").join(all_cases, "survey_year").select(
        "survey_year",
        "language",
        "wanted",
        "adopted",
        (F.col("adopted") / F.col("wanted")).alias("adoption_rate"),
        F.when(others > 0, F.col("others_adopted") / others).alias("other_rate"),
    )


def desired_language_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether respondents who wanted a new language used it in the next edition."""
    return wish_outcomes(survey_editions_combined(spark, data_dir))


def edition_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights that give each earlier edition the present mix of countries and employment."""
    editions = survey_editions_combined(spark, data_dir).select("survey_year", "Respondent", *SINGLE_ANSWERS)
    earlier = editions.where(F.col("survey_year") < PRESENT_EDITION)
    present = editions.where(F.col("survey_year") == PRESENT_EDITION)
    return raking_weights(earlier, present, "survey_year", *SINGLE_ANSWERS).select("survey_year", "Respondent", "weight")
