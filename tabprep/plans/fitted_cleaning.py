"""Clean later lines with the values that the survey cleaning fitted.

Fitting runs the cleaning once over a survey export and saves its salary mean, modes,
peer-group languages and outlier limits as tables. Applying them takes each line by
itself, so a line's result never depends on what arrives with it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tabprep.functions.missing import is_missing
from tabprep.functions.numbers import positive_number
from tabprep.operators.filters import drop_missing, drop_value
from tabprep.operators.impute import impute_constant
from tabprep.operators.stats import column_mode, group_mode
from tabprep.plans.cleaning import CleanConfig, SurveyCleaning


@dataclass(frozen=True)
class FittedCleaning:
    """The fitted values of one cleaning: single ones in a row, and the peer groups' languages as a table."""

    config: CleanConfig
    values: Row
    peers: DataFrame

    def apply(self, lines: DataFrame) -> DataFrame:
        """The cleaning's steps 1 to 7 for each line of a table or stream; other columns stay."""
        cfg, values = self.config, self.values
        df = drop_missing(lines, cfg.critical)
        df = df.withColumn(cfg.salary, F.coalesce(positive_number(cfg.salary), F.lit(values["salary_mean"])))
        df = impute_constant(df, {**cfg.constant_fills, **{c: values[c] for c in cfg.mode_fills}})
        language = F.when(~is_missing(cfg.peer_column), F.col(cfg.peer_column))
        joined = df.join(self.peers, list(cfg.peer_keys), "left")
        filled = F.coalesce(language, "__peer_mode", F.lit(cfg.fallback))
        df = joined.withColumn(cfg.peer_column, filled).select(*df.columns)
        df = drop_value(df, cfg.peer_column, cfg.fallback)
        if values["known_deviation"]:
            away = F.abs(F.col(cfg.salary) - F.lit(values["known_mean"])) / F.lit(values["known_deviation"])
            return df.where(away <= cfg.outlier_threshold)
        return df.where(F.col(cfg.salary).isNotNull())


def save_fit(export: DataFrame, path: str, config: CleanConfig | None = None) -> None:
    """Fit the cleaning to a survey export and save its values in the new folder ``path``."""
    run = SurveyCleaning(export, config)
    cfg = run.config
    group_mode(run.filled, cfg.peer_keys, cfg.peer_column, out="__peer_mode").drop("n").write.parquet(f"{path}/peers")
    salary = F.col(cfg.salary)
    modes = column_mode(run.critical, cfg.mode_fills).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "mode"))))
    known = run.known.agg(F.avg(salary).alias("known_mean"), F.stddev_samp(salary).alias("known_deviation"))
    values = known.select(
        "*",
        run.critical.select(F.avg(positive_number(cfg.salary))).scalar().alias("salary_mean"),
        *[F.try_element_at(modes.scalar(), F.lit(c)).alias(c) for c in cfg.mode_fills],
    )
    values.write.parquet(f"{path}/values")


def load_fit(spark: SparkSession, path: str, config: CleanConfig | None = None) -> FittedCleaning:
    """The values that :func:`save_fit` saved under ``path``."""
    return FittedCleaning(config or CleanConfig(), spark.read.parquet(f"{path}/values").first(), spark.read.parquet(f"{path}/peers"))
