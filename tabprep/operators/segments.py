"""Segments of rows with similar sets of answers, by k-means over the different sets.

A row's profile has a 1 for every answer it lists and a 0 for all others. Equal profiles
are counted together first, so each pass goes over the different ones only. A pass is one
Spark job: tasks deal their profiles to the nearest centre and return sums for each
segment, and the driver holds nothing but the centres, one number per segment and answer.

The start splits the rows by their most frequent answers. Every pass lowers the sum of
squared distances, so the result is never worse than such a split. A segment that loses
all rows starts anew at the profile farthest from its centre. Distances are sums of whole
numbers, so equal profiles always meet in one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabprep.sources.storage import checkpoint_table

_UNIT = 2.0**40


@dataclass(frozen=True)
class Segments:
    """Centres, one in each row, over the given answers; segments are numbered from 1."""

    answers: list[str]
    centres: np.ndarray

    def places(self, profiles: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Row and answer number of every listed answer."""
        rows = np.repeat(np.arange(len(profiles)), pc.list_value_length(profiles).to_numpy(zero_copy_only=False).astype(np.int64))
        return rows, pc.index_in(profiles.flatten(), value_set=pa.array(self.answers, pa.string())).to_numpy().astype(np.int64)

    def distances(self, profiles: pa.Array) -> np.ndarray:
        """Squared distance of every profile to every centre, in whole steps."""
        rows, answers = self.places(profiles)
        steps = np.rint((1 - 2 * self.centres.T) * _UNIT).astype(np.int64)
        total = np.tile(np.rint((self.centres**2).sum(axis=1) * _UNIT).astype(np.int64), (len(profiles), 1))
        np.add.at(total, rows, steps[answers])
        return total

    def assign(self, df: DataFrame, profile: str, out: str = "segment") -> DataFrame:
        """Add the number of the segment whose centre is nearest to each row's profile."""

        def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                segment = self.distances(batch[profile]).argmin(axis=1).astype(np.int32) + 1
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], names=[*batch.schema.names, out])

        schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
        return df.mapInArrow(dealt, f"{schema}, `{out}` int")


def _pass(profiles: DataFrame, new: Segments, old: Segments | None) -> tuple[np.ndarray, np.ndarray, int]:
    """Rows and sums of profiles of the new segments, and the rows that left their old one for a nearer centre."""
    segments, answers = new.centres.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(segments * (answers + 1) + 1, dtype=np.int64)
        for batch in batches:
            rows = batch["rows"].to_numpy()
            distance = new.distances(batch["profile"])
            nearest = distance.argmin(axis=1)
            at, answer = new.places(batch["profile"])
            np.add.at(cells, nearest[at] * (answers + 1) + answer, rows[at])
            np.add.at(cells, nearest * (answers + 1) + answers, rows)
            if old is not None:
                before = old.distances(batch["profile"]).argmin(axis=1)
                each = np.arange(len(before))
                cells[-1] += rows[distance[each, before] > distance[each, nearest]].sum()
        yield pa.RecordBatch.from_pydict({"cell": np.flatnonzero(cells), "total": cells[cells != 0]})

    cells = np.zeros(segments * (answers + 1) + 1, dtype=np.int64)
    for cell, total in profiles.mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        cells[cell] = total
    sums = cells[:-1].reshape(segments, answers + 1)
    return sums[:, -1], sums[:, :-1], int(cells[-1])


def _farthest(profiles: DataFrame, segments: Segments, many: int) -> list[list[str]]:
    """The profiles farthest from the nearest centre, but none that is a centre itself."""

    def away(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distance = segments.distances(batch["profile"]).min(axis=1)
            yield pa.RecordBatch.from_arrays([batch["profile"], pa.array(distance)], names=["profile", "away"])

    found = profiles.mapInArrow(away, "profile array<string>, away long").where(F.col("away") > 1000)
    return [r["profile"] for r in found.orderBy(F.desc("away"), "profile").limit(many).collect()]


def fit_segments(df: DataFrame, profile: str, halvings: int = 3, restless: float = 0.005) -> tuple[Segments, Segments, np.ndarray]:
    """Fit 2**halvings segments to the rows of ``df`` by their array of distinct answers.

    Returns the rule that deals rows to segments, the segments' own centres (the share of
    their rows that lists each answer) and their numbers of rows. At most the share
    ``restless`` of all rows has a nearer centre than that of its own segment. With fewer
    different profiles than segments, some segments stay empty.
    """
    profiles = df.groupBy(F.array_sort(profile).alias("profile")).agg(F.count(F.lit(1)).alias("rows"))
    profiles = checkpoint_table(profiles, "answer-profiles")
    counted = profiles.select(F.explode("profile").alias("answer"), "rows").groupBy("answer").agg(F.sum("rows").alias("rows"))
    answers = [r["answer"] for r in counted.orderBy(F.desc("rows"), "answer").collect()]
    corners = np.array([[(i >> k) & 1 for k in range(halvings)] for i in range(2**halvings)], dtype=np.float64)
    centres = np.zeros((2**halvings, len(answers)))
    centres[:, : min(halvings, len(answers))] = corners[:, : len(answers)]
    rule = Segments(answers, centres)
    rows, sums, _ = _pass(profiles, rule, None)
    while True:
        own = Segments(answers, sums / np.maximum(rows, 1)[:, None])
        empty = np.flatnonzero(rows == 0)
        if len(empty):
            # An empty segment must not attract rows before it has a place.
            filled = Segments(answers, own.centres[rows > 0])
            seeds = _farthest(profiles, filled, len(empty)) if rows.any() else []
            if seeds:
                for segment, seed in zip(empty, seeds, strict=False):
                    own.centres[segment] = np.isin(answers, seed)
                own.centres[empty[len(seeds) :]] = own.centres[empty[0]]
            else:
                return rule, own, rows
        new_rows, new_sums, moved = _pass(profiles, own, rule)
        if not len(empty) and moved <= restless * rows.sum():
            return rule, own, rows
        rule, rows, sums = own, new_rows, new_sums
