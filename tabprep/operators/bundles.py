"""Answers that are often given together: frequent sets of any size, and rules from them.

Sets are counted size by size: a set can only be frequent if all its parts are. Each pass
goes once over the baskets, as bits of a few thousand baskets at a time, so a task's memory
doesn't depend on how many baskets there are.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabprep.functions.missing import is_missing
from tabprep.functions.text import split_answers
from tabprep.sources.storage import checkpoint_table


def answer_items(columns: Sequence[str], delimiter: str = ";") -> Column:
    """All answers of a line to several multi-answer columns, each once and named ``column=answer``."""

    def named(column: str) -> Column:
        prefix = F.lit(f"{column}=")
        pieces = F.transform(F.array_distinct(split_answers(column, delimiter)), lambda piece: F.concat(prefix, piece))
        return F.when(is_missing(column), F.array().cast("array<string>")).otherwise(pieces)

    return F.concat(*[named(c) for c in columns])


def _larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Every set of one item more whose parts are all among ``sets``; items and sets are in ascending order."""
    known = set(sets)
    larger = []
    for start, alike in groupby(sets, key=lambda s: s[:-1]):
        for one, other in combinations([s[-1] for s in alike], 2):
            candidate = (*start, one, other)
            if all(part in known for part in combinations(candidate, len(start) + 1)):
                larger.append(candidate)
    return larger


def _count_sets(baskets: DataFrame, names: list[str], sets: list[tuple[int, ...]]) -> dict[int, int]:
    """How many baskets hold each of ``sets``, by the set's place; sets name items by their place in ``names``."""
    # Sets that differ only in their last item are counted together.
    families = [(list(start), [s[-1] for s in alike]) for start, alike in groupby(sets, key=lambda s: s[:-1])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(sets), dtype=np.int64)
        values = pa.array(names, pa.string())
        for batch in batches:
            column = batch.column(0)
            item = pc.index_in(pc.list_flatten(column).cast(pa.string()), value_set=values)
            frequent = pc.is_valid(item)
            held = np.zeros((len(names), -(-batch.num_rows // 64) * 64), dtype=bool)
            held[item.filter(frequent).to_numpy(), pc.list_parent_indices(column).filter(frequent).to_numpy()] = True
            bits = np.packbits(held, axis=1).view(np.uint64)
            at = 0
            for start, last in families:
                both = bits[last] & np.bitwise_and.reduce(bits[start], axis=0)
                totals[at : at + len(last)] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
                at += len(last)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(sets)), pa.int64()), pa.array(totals)], ["place", "n"])

    counts = baskets.mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n"))
    return {r["place"]: r["n"] for r in counts.collect()}


def frequent_sets(baskets: DataFrame, items: str, percent: float) -> DataFrame:
    """Every set of items that at least ``percent`` of the non-empty baskets hold: items, in order, and baskets.

    The items of a basket are distinct. The total number of baskets comes along as ``all_baskets``.
    The sets pass through the driver: their number depends on ``percent``, not on that of the baskets.
    """
    filled = checkpoint_table(baskets.where(F.size(items) > 0).select(items), "baskets")
    total = filled.count()
    single = filled.select(F.explode(items).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    found = sorted((r["item"], r["n"]) for r in single.where(F.col("n") * 100 >= F.lit(percent * total)).collect())
    names = [item for item, _ in found]
    rows = [([item], n, total) for item, n in found]
    sets = _larger_sets([(i,) for i in range(len(names))])
    while sets:
        counts = _count_sets(filled, names, sets)
        frequent = [(s, counts[i]) for i, s in enumerate(sets) if counts[i] * 100 >= percent * total]
        rows += [([names[i] for i in s], n, total) for s, n in frequent]
        sets = _larger_sets([s for s, _ in frequent])
    return baskets.sparkSession.createDataFrame(rows, "items array<string>, baskets long, all_baskets long")


def bundle_rules(sets: DataFrame) -> DataFrame:
    """One rule for each item of every frequent set of two or more: how likely the others bring it along.

    Every part of a frequent set is frequent too, so all counts are found among the sets.
    """
    sets = checkpoint_table(sets, "frequent-sets")
    rules = sets.where(F.size("items") > 1).select("items", "baskets", "all_baskets", F.explode("items").alias("then_item"))
    rules = rules.withColumn("if_items", F.array_remove("items", F.col("then_item")))
    others = sets.select(F.col("items").alias("if_items"), F.col("baskets").alias("__if"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("then_item"), F.col("baskets").alias("__then"))
    confidence = F.col("baskets") / F.col("__if")
    return rules.join(others, "if_items").join(single, "then_item").select(
        "if_items",
        "then_item",
        F.col("baskets").alias("respondents"),
        (F.col("baskets") / F.col("all_baskets")).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("__then") / F.col("all_baskets"))).alias("lift"),
    )
