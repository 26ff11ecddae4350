"""Jobs built on the survey cleaning pipeline: the cleaning itself, its reports,
and analyses of the cleaned rows.

The cleaning reads the export, keeps the working columns and runs the seven
steps of :mod:`tabprep.plans.cleaning`; the reports look at its stages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.functions.missing import is_missing
from tabprep.functions.numbers import positive_number
from tabprep.functions.text import split_answers
from tabprep.operators.association import association_strength, contingency_cells, contingency_table
from tabprep.operators.fill_accuracy import constant_fill_accuracy, fold_of, mean_fill_accuracy, mode_fill_accuracy
from tabprep.operators.filters import drop_missing
from tabprep.operators.impute import attach_lookup
from tabprep.operators.outliers import drop_outliers_until_stable
from tabprep.operators.profile import missing_profile
from tabprep.operators.segments import fit_segments
from tabprep.operators.stats import group_mode, group_mode_ties, top_values
from tabprep.plans.cleaning import CleanConfig, SurveyCleaning
from tabprep.sources.csv import read_csv, write_csv
from tabprep.sources.storage import checkpoint_table, new_output_path
from tabprep.sources.tables import read_table



def survey_cleaning(spark: SparkSession, data_dir: str) -> SurveyCleaning:
    """The cleaning pipeline over the survey export stored in ``data_dir``."""
    return SurveyCleaning(read_table(spark, data_dir, "survey_responses"))


def cleaned_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned working columns of the survey export stored in ``data_dir``."""
    return survey_cleaning(spark, data_dir).cleaned


def clean_survey_export(
    spark: SparkSession, csv_path: str, output_path: str, multi_line: bool = True
) -> DataFrame:
    """Clean a raw survey CSV export and save the result as a CSV folder.

    Reads the export with a header and inferred types, keeps the working
    columns (failing on any absent one except the id), prints the advisory
    completeness check before outlier removal and the retention of every
    removing stage, writes the cleaned rows to ``output_path`` and returns them.
    Answers may hold line breaks. Without any, ``multi_line=False`` lets Spark split large files.

    The working columns are landed once as Parquet under the shared folder:
    every later fit, join branch and count then scans that columnar copy
    instead of parsing the text export again.
    """
    checked = SurveyCleaning(read_csv(spark, csv_path, multi_line=multi_line))
    landed = checkpoint_table(checked.raw, "survey-export-working")
    run = SurveyCleaning(landed, checked.config)
    for row in run.validation().collect():
        print(f"still missing after fills: {row['column_name']}={row['remaining']}")
    for row in run.retention().collect():
        left, removed, kept = row["rows_left"], row["rows_removed"], row["pct_kept"]
        print(f"stage {row['stage']}: {left} rows left, {removed} removed, {kept}% kept")
    cleaned = run.cleaned
    if "Respondent" in cleaned.columns:
        cleaned = cleaned.withColumn("Respondent", F.col("Respondent").cast("bigint"))
    write_csv(cleaned, output_path)
    return cleaned


def cleaned_country_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact salary quartiles per country on the cleaned survey; each is a salary that occurs.

    Equal salaries of a country are counted together first, since imputed ones are
    very common, so the running counts go over distinct salaries.
    """
    salary = F.col("ConvertedSalary").cast("double").alias("salary")
    counts = cleaned_survey(spark, data_dir).groupBy("Country", salary).agg(F.count(F.lit(1)).alias("rows"))
    country = Window.partitionBy("Country")
    upto = F.sum("rows").over(country.orderBy("salary"))
    running = counts.withColumn("upto", upto).withColumn("n", F.sum("rows").over(country))

    def quartile(quarters: int) -> Column:
        return F.min(F.when(F.col("upto") * 4 >= F.col("n") * quarters, F.col("salary")))

    return running.groupBy("Country").agg(
        F.max("n").alias("n"), quartile(1).alias("p25"), quartile(2).alias("p50"), quartile(3).alias("p75")
    )


def survey_clean_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and removed by each removing stage of the cleaning."""
    return survey_cleaning(spark, data_dir).retention()


def survey_clean_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advisory check that no answer is missing after fills and the language drop."""
    return survey_cleaning(spark, data_dir).validation()


def salary_outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics before and after the cleaning's z-score filter."""
    return survey_cleaning(spark, data_dir).outlier_report()


def cleaned_language_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent whole language answers after the fill and the Unknown drop."""
    known = survey_cleaning(spark, data_dir).known
    return top_values(known, "LanguageWorkedWith", 10, value_alias="LanguageWorkedWith")


def peer_group_mode_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peer groups whose top language answer is tied, and the value the tie rule picks."""
    run = survey_cleaning(spark, data_dir)
    cfg = run.config
    return group_mode_ties(run.filled, cfg.peer_keys, cfg.peer_column)


def language_fill_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How missing languages were resolved: from peers, by fallback, dropped as Unknown."""
    run = survey_cleaning(spark, data_dir)
    cfg = run.config
    filled = run.filled
    lang = F.col(cfg.peer_column)
    lookup = group_mode(filled, cfg.peer_keys, cfg.peer_column, out="__peer").drop("n")
    gaps = attach_lookup(filled.filter(is_missing(cfg.peer_column)), lookup, cfg.peer_keys, ["__peer"])
    real_unknown = filled.select(F.count_if(lang == F.lit(cfg.fallback))).scalar()
    peer = F.col("__peer")
    return gaps.agg(
        F.count(F.lit(1)).alias("missing"),
        F.count_if(peer.isNotNull()).alias("filled_from_peers"),
        F.count_if(peer.isNull()).alias("fallback_unknown"),
        F.count_if(peer == F.lit(cfg.fallback)).alias("peer_unknown"),
    ).select(
        "missing",
        "filled_from_peers",
        "fallback_unknown",
        "peer_unknown",
        real_unknown.alias("real_unknown"),
        (F.col("fallback_unknown") + F.col("peer_unknown") + real_unknown).alias("dropped"),
    )


def cleaned_profile_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Broad missing profile of the cleaned rows (filled placeholders count)."""
    return missing_profile(cleaned_survey(spark, data_dir))


def cleaned_export_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned rows as a CSV folder, read it back with inferred types."""
    path = new_output_path(spark, "cleaned-export")
    write_csv(cleaned_survey(spark, data_dir), path)
    # Answers may hold line breaks.
    reloaded = read_csv(spark, path, multi_line=True)
    return reloaded.withColumns(
        {"Respondent": F.col("Respondent").cast("bigint"), "ConvertedSalary": F.col("ConvertedSalary").cast("double")}
    )


def iterative_outlier_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary outliers removed round after round until none is left."""
    run = survey_cleaning(spark, data_dir)
    return drop_outliers_until_stable(run.known, run.config.salary, run.config.outlier_threshold)


def _salary_stats(salary: str = "ConvertedSalary"):
    x = F.col(salary)
    return [
        F.count(F.lit(1)).alias("rows"),
        F.avg(x).alias("mean_salary"),
        F.stddev_samp(x).alias("stddev_salary"),
        F.min(x).alias("min_salary"),
        F.max(x).alias("max_salary"),
    ]


def salary_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per developer role, counting a line under every role it lists."""
    cleaned = cleaned_survey(spark, data_dir)
    roles = cleaned.select(
        F.explode(F.array_distinct(split_answers("DevType"))).alias("role"), "ConvertedSalary"
    )
    return roles.groupBy("role").agg(*_salary_stats())


def cleaned_salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary statistics per coding-experience band of the cleaned rows."""
    return cleaned_survey(spark, data_dir).groupBy("YearsCoding").agg(*_salary_stats())


def salary_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average salary per country over lines with country, role and employment,
    after invalid salaries get the mean of the valid ones."""
    cfg = CleanConfig()
    kept = drop_missing(read_table(spark, data_dir, "survey_responses"), cfg.critical)
    x = positive_number(cfg.salary)
    mean = kept.select(F.avg(x)).scalar()
    return kept.groupBy("Country").agg(
        F.count(F.lit(1)).alias("respondents"),
        F.count_if(x.isNull()).alias("imputed"),
        F.avg(F.coalesce(x, mean)).alias("mean_salary"),
    )


def _major_role_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned = cleaned_survey(spark, data_dir)
    return contingency_cells(
        cleaned,
        F.col("UndergradMajor"),
        F.explode(F.array_distinct(split_answers("DevType"))),
        "UndergradMajor",
        "role",
    )


def major_role_contingency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed and expected counts and lift of academic major against developer role."""
    return contingency_table(_major_role_cells(spark, data_dir), "UndergradMajor", "role")


def major_role_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chi-square and Cramér's V of academic major against developer role."""
    stats = association_strength(_major_role_cells(spark, data_dir), "UndergradMajor", "role")
    return stats.select(
        "n_total",
        F.col("r").alias("majors"),
        F.col("c").alias("roles"),
        "chi_square",
        "cramers_v",
    )



def cleaned_retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw country value: lines before cleaning, lines the cleaning keeps, and the share kept.

    Shows where the cleaning discards most answers. Countries compare by exact
    text; NULL is a group of its own (and always loses its lines).
    """
    run = survey_cleaning(spark, data_dir)
    raw = run.raw.groupBy("Country").agg(F.count(F.lit(1)).alias("raw_lines"))
    kept = run.cleaned.groupBy("Country").agg(F.count(F.lit(1)).alias("kept_lines"))
    joined = raw.join(kept, raw["Country"].eqNullSafe(kept["Country"]), "left").drop(kept["Country"])
    kept_lines = F.coalesce(F.col("kept_lines"), F.lit(0)).cast("bigint")
    return joined.select(
        "Country",
        "raw_lines",
        kept_lines.alias("kept_lines"),
        (F.lit(100.0) * kept_lines / F.col("raw_lines")).alias("pct_kept"),
    )


def developer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight groups of cleaned respondents with similar languages.

    Also saves a description of the segments: their size and the share of their rows that lists each language.
    """
    profile = F.array_distinct(split_answers("LanguageWorkedWith")).alias("profile")
    rows = checkpoint_table(cleaned_survey(spark, data_dir).select("Respondent", profile), "respondent-languages")
    rule, own, sizes = fit_segments(rows, "profile")
    described = [
        (segment + 1, int(size), language, float(share))
        for segment, (size, shares) in enumerate(zip(sizes, own.centres, strict=True))
        for language, share in zip(own.answers, shares, strict=True)
        if size
    ]
    columns = "segment int, rows long, language string, share double"
    checkpoint_table(spark.createDataFrame(described, columns), "segment-languages")
    return rule.assign(rows, "profile").select("Respondent", "segment")


def imputation_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close the cleaning's fills come to known answers that are hidden from it, per filled column."""
    run = survey_cleaning(spark, data_dir)
    cfg, fold = run.config, fold_of(run.config.id_column)
    # Peer groups are those of the cleaning itself, with their own gaps filled.
    language = mode_fill_accuracy(run.filled, [cfg.peer_column], fold, cfg.peer_keys)
    return (
        mean_fill_accuracy(run.critical, cfg.salary, fold)
        .unionByName(constant_fill_accuracy(run.critical, "YearsCoding", cfg.constant_fills["YearsCoding"]))
        .unionByName(mode_fill_accuracy(run.critical, cfg.mode_fills, fold))
        .unionByName(language)
    )
