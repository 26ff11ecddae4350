"""Mix documents of several sources so that each source gets its share of all words.

The words of each source are summed, a target is derived from the sources'
weights, and the ratio of target to sum is the source's repetition rate. Each
document is then taken floor(rate) times, and once more with a probability of
the rate's fraction. That draw is a hash of the document's id and a seed, so a
rerun, or a task repeated after a lost executor, takes the same documents.

Defined results: a null or empty text has no words and is taken like any other
document of its source; a null source is a source of its own, after all others;
rows that repeat an id get the same draw; a source without words gets no copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabprep.sources.storage import checkpoint_table

# A word is a longest run of characters that are not ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

WEIGHTS = (5.0, 2.0, 1.0)
LARGEST_RATE = 3.0
SEEDS = 16


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_sizes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Id, source and number of words of each document."""
    return docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size")
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, largest_rate: float = LARGEST_RATE
) -> DataFrame:
    """Size and target of each source; the targets add up to all words.

    Sources in order of their names take the weights in turn. A target stops at
    ``largest_rate`` times the source's size, and what is over goes to the other
    sources by weight. With the sources in order of limit per weight, those that
    stop come first; the level (words per weight) that the others reach is the
    highest of the levels got by stopping the first 0, 1, 2, ... of them.

    The windows hold one row for each source, never documents.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    limit = F.col("source_size") * F.lit(float(largest_rate))
    weighted = totals.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    levels = weighted.withColumn("level", left / F.sum("weight").over(onward))
    return levels.select(
        "source",
        "source_size",
        F.least(limit, F.col("weight") * F.max("level").over(everything)).alias("target"),
    )


def _drawn(doc_id: Column, seed: Column | int, fraction: Column) -> Column:
    """True with the given probability, decided by id and seed alone."""
    seed = F.lit(seed) if isinstance(seed, int) else seed
    return F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 52)) / F.lit(float(1 << 52)) < fraction


def source_rates(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    largest_rate: float = LARGEST_RATE,
    seeds: int = SEEDS,
) -> DataFrame:
    """Per source: source_size, target, whole and fraction of its repetition rate, and seed.

    Of ``seeds`` seeds, each source gets the one with which the words taken come
    closest to its target. ``sizes`` is read twice and should be a written table.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    targets = checkpoint_table(
        source_targets(sizes, weights, largest_rate)
        .withColumn("whole", F.floor(rate))
        .withColumn("fraction", rate - F.col("whole")),
        "source-targets",
    )
    own = targets.withColumnRenamed("source", "name")
    drawn = sizes.join(own, F.col("source").eqNullSafe(F.col("name")))
    taken = drawn.groupBy("source").agg(
        *[
            F.sum(F.when(_drawn(F.col("doc_id"), s, F.col("fraction")), F.col("size")).otherwise(0)).alias(f"s{s}")
            for s in range(seeds)
        ]
    )
    missed = [
        F.struct(
            F.abs(F.col("whole") * F.col("source_size") + F.col(f"s{s}") - F.col("target")).alias("by"),
            F.lit(s).alias("seed"),
        )
        for s in range(seeds)
    ]
    best = F.array_min(F.array(*missed))["seed"]
    joined = taken.join(own, F.col("source").eqNullSafe(F.col("name")))
    return checkpoint_table(
        joined.select("source", "source_size", "target", "whole", "fraction", best.alias("seed")), "source-rates"
    )


def _with_copies(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """``rows`` (with doc_id and source) with their source's rates and the number of copies to take."""
    own = rates.withColumnRenamed("source", "name")
    extra = _drawn(F.col("doc_id"), F.col("seed"), F.col("fraction")).cast("int")
    return rows.join(own, F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", F.col("whole") + extra)


def mix_plan(docs: DataFrame, **columns: str) -> DataFrame:
    """One row per document: doc_id, size, source_size, target, taken (words) and copies."""
    sizes = checkpoint_table(document_sizes(docs, **columns), "document-sizes")
    return _with_copies(sizes, source_rates(sizes)).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("copies") * F.col("size")).cast("long").alias("taken"),
        F.col("copies").cast("int").alias("copies"),
    )


def mix_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed documents with their columns as they were; a document taken n times is n rows."""
    sizes = checkpoint_table(document_sizes(docs, doc_id, text, source), "document-sizes")
    rows = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("document"),
        docs[doc_id].alias("doc_id"),
        docs[source].alias("source"),
    )
    taken = _with_copies(rows, source_rates(sizes)).where("copies > 0")
    return taken.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        "document.*"
    )
