"""The survey cleaning pipeline.

Steps, over the working columns of a survey export:

1. drop rows missing any critical answer (country, role, employment);
2. salary becomes a double, invalid salaries get the mean of the valid ones;
3. constant fills for a few categorical answers;
4. mode fills for satisfaction and age;
5. the language answer gets its peer group's mode, or a fallback;
6. rows whose language is exactly the fallback placeholder are dropped;
7. salary outliers (z-score above a threshold) are dropped in one pass.

All statistics of steps 2 to 4 are fitted on the rows left by step 1, before
any fill; the peer-group lookup of step 5 uses the filled keys of step 4; the
z-score statistics use the rows left by step 6. The rows of step 6 are written
once to the shared folder so that the later fits, reports and the final filter
read them instead of replaying the joins.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.functions.numbers import finite_double
from tabprep.operators._shape import require_columns
from tabprep.operators.filters import drop_missing, drop_value, select_existing
from tabprep.operators.impute import impute_constant, impute_group_mode, impute_mean, impute_mode
from tabprep.operators.outliers import drop_outliers, zscore
from tabprep.operators.profile import retention_report, validate_complete
from tabprep.sources.storage import checkpoint_table

# The twelve working columns of the survey, in their order.
WORKING_COLUMNS: tuple[str, ...] = (
    "Respondent",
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
    "ConvertedSalary",
)

# Answer columns checked for completeness after cleaning (all but the id).
ANSWER_COLUMNS: tuple[str, ...] = WORKING_COLUMNS[1:]

PEER_KEYS: tuple[str, ...] = ("Country", "DevType", "Employment", "YearsCoding", "Age")


@dataclass(frozen=True)
class CleanConfig:
    """Parameters of the cleaning pipeline; the defaults clean the developer survey."""

    columns: tuple[str, ...] = WORKING_COLUMNS
    id_column: str = "Respondent"
    critical: tuple[str, ...] = ("Country", "DevType", "Employment")
    salary: str = "ConvertedSalary"
    constant_fills: dict[str, str] = field(
        default_factory=lambda: {
            "EducationTypes": "Unknown",
            "UndergradMajor": "Unknown",
            "Gender": "Unknown",
            "YearsCoding": "0-2 years",
        }
    )
    mode_fills: tuple[str, ...] = ("JobSatisfaction", "Age")
    peer_column: str = "LanguageWorkedWith"
    peer_keys: tuple[str, ...] = PEER_KEYS
    fallback: str = "Unknown"
    outlier_threshold: float = 3.0


class SurveyCleaning:
    """The stages of one cleaning run, each a lazily built DataFrame.

    ``raw`` → ``critical`` (step 1) → ``filled`` (steps 2-4) →
    ``language_filled`` (step 5) → ``known`` (step 6, written once) →
    ``cleaned`` (step 7).
    """

    def __init__(self, export: DataFrame, config: CleanConfig | None = None):
        self.config = config or CleanConfig()
        cfg = self.config
        require_columns(export, [c for c in cfg.columns if c != cfg.id_column])
        self.raw = select_existing(export, cfg.columns)

    @cached_property
    def critical(self) -> DataFrame:
        return drop_missing(self.raw, self.config.critical)

    @cached_property
    def filled(self) -> DataFrame:
        cfg = self.config
        df = impute_mean(self.critical, cfg.salary)
        df = impute_constant(df, cfg.constant_fills)
        return impute_mode(df, cfg.mode_fills)

    @cached_property
    def language_filled(self) -> DataFrame:
        cfg = self.config
        return impute_group_mode(self.filled, cfg.peer_column, cfg.peer_keys, cfg.fallback)

    @cached_property
    def known(self) -> DataFrame:
        cfg = self.config
        return checkpoint_table(drop_value(self.language_filled, cfg.peer_column, cfg.fallback), "survey-known")

    @cached_property
    def cleaned(self) -> DataFrame:
        cfg = self.config
        return drop_outliers(self.known, cfg.salary, cfg.outlier_threshold)

    def validation(self) -> DataFrame:
        """Advisory completeness check of the answer columns after step 6."""
        cfg = self.config
        answers = [c for c in self.known.columns if c != cfg.id_column]
        return validate_complete(self.known, answers, null_only=(cfg.salary,))

    def retention(self) -> DataFrame:
        """Rows kept and removed by each removing stage."""
        return retention_report(
            [
                ("raw", self.raw),
                ("critical_drop", self.critical),
                ("language_drop", self.known),
                ("outlier_drop", self.cleaned),
            ]
        )

    def outlier_report(self) -> DataFrame:
        """Salary statistics before and after the single z-score pass, in one row."""
        cfg = self.config
        x = finite_double(F.col(cfg.salary).cast("double"))
        z = zscore(self.known, cfg.salary)
        kept = z <= F.lit(cfg.outlier_threshold)
        kx = F.when(kept, x)
        return self.known.agg(
            F.count(F.lit(1)).alias("rows_before"),
            F.avg(x).alias("mean_before"),
            F.stddev_samp(x).alias("stddev_before"),
            F.count_if(z > F.lit(cfg.outlier_threshold)).alias("outliers"),
            F.avg(kx).alias("mean_after"),
            F.stddev_samp(kx).alias("stddev_after"),
            F.min(kx).alias("min_after"),
            F.max(kx).alias("max_after"),
        ).select(
            "rows_before",
            "mean_before",
            "stddev_before",
            "outliers",
            (F.col("rows_before") - F.col("outliers")).alias("rows_after"),
            "mean_after",
            "stddev_after",
            "min_after",
            "max_after",
        )


def clean_survey(export: DataFrame, config: CleanConfig | None = None) -> DataFrame:
    """Run all seven cleaning steps over a survey export and return the cleaned rows."""
    return SurveyCleaning(export, config).cleaned
