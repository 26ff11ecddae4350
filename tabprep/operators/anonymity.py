"""Blank identifying answers until each row looks like several others, and none needlessly.

Combinations of columns are tried from all of them down to single ones. Under each, rows
that aren't settled yet are counted by their values; where enough agree, these values are
shown and the rest blanked. A combination comes after all that contain it. So a row that
could show more, alone or with others, was still open when the fuller combination was
tried, and too few rows agreed on it then. Rows left at the end show none of the columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import is_missing
from tabprep.sources.storage import checkpoint_table, new_output_path


# Up to so many combinations of values are sent to every executor.
BROADCAST_COMBINATIONS = 3_000_000


def blank_identifying(df: DataFrame, columns: Sequence[str], least: int = 10) -> DataFrame:
    """``df`` with values of ``columns`` blanked so that ``least`` rows or more show the same ones, or a row shows none.

    Missing answers become NULL. Work goes over the different combinations of values, which
    are counted once; each step reads those still open and writes what it settles.
    """
    spark = df.sparkSession
    rows = df.withColumns({c: F.when(~is_missing(c), col_ref(c)) for c in columns})
    open_ = checkpoint_table(rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("__n")), "answer-combinations")
    schema = StructType([*open_.schema.fields, StructField("settled", BooleanType())])
    choices = [choice for size in range(len(columns), 0, -1) for choice in combinations(columns, size)]
    folder = new_output_path(spark, "shown-combinations")
    for step, choice in enumerate(choices):
        given = open_.where(reduce(lambda a, b: a & b, [col_ref(c).isNotNull() for c in choice]))
        enough = given.groupBy(*choice).agg(F.sum("__n").alias("__rows")).where(F.col("__rows") >= least)
        path = f"{folder}/step={step}"
        decided = open_.join(enough, list(choice), "left").withColumn("settled", F.col("__rows").isNotNull())
        decided.select(*open_.columns, "settled").write.partitionBy("settled").parquet(path)
        open_ = spark.read.schema(schema).parquet(path).where(~F.col("settled")).drop("settled")
    settled = spark.read.schema(schema.add("step", IntegerType())).parquet(folder).where("settled").select(*columns, "step")
    # What is still open shows nothing.
    steps = settled.unionByName(open_.select(*columns, F.lit(-1).alias("step")))
    shown = {c: F.col("step").isin([i for i, choice in enumerate(choices) if c in choice]) for c in columns}
    blanked = [F.when(shown[c], col_ref(c)).alias(c) if c in shown else col_ref(c) for c in df.columns]
    return _with_steps(rows, steps, columns).select(*blanked)


def _with_steps(rows: DataFrame, steps: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``rows`` with the step of their combination of values.

    Steps are sent to the rows under a hash of the values, so that whole rows needn't be
    shuffled. If there are too many, or combinations of different steps share a hash, values are joined.
    """
    # NULL differs from any answer, since missing ones became NULL.
    digest = F.xxhash64(*[F.coalesce(col_ref(c).cast("string"), F.lit("")) for c in columns])
    hashed = checkpoint_table(steps.select(digest.alias("__digest"), "step").distinct(), "combination-steps")
    n, different = hashed.agg(F.count(F.lit(1)), F.count_distinct("__digest")).first()
    if n == different and n <= BROADCAST_COMBINATIONS:
        return rows.withColumn("__digest", digest).join(F.broadcast(hashed), "__digest", "left")
    steps = steps.select(*[col_ref(c).alias(f"__{i}") for i, c in enumerate(columns)], "step")
    same = [col_ref(c).eqNullSafe(F.col(f"__{i}")) for i, c in enumerate(columns)]
    return rows.join(steps, same, "left")
