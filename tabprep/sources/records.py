"""Whole CSV records from files that are read in pieces.

An answer between quotes may hold line breaks, so a line alone doesn't tell whether it
begins a record. For every piece of a file it is worked out where its last line ends,
within quotes or not, for both ways in which the piece may begin. Put together in file order,
these tell how each piece really begins. Each piece then gives the records that begin in it; the
end of its last one may come from the pieces after it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A quote opens a field only at its start; within the field, quotes are doubled.
_REST = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_REST}"[^,]*+|(?!")[^,]*+)'
_OPEN = rf'(?:{_FIELD},)*+"{_REST}\z'
# Lines at whose end a quoted field is open, if none is at their start, or if one is.
OPENS = rf"\A{_OPEN}"
STAYS = rf'\A{_REST}(?:\z|"[^,]*+,{_OPEN})'

# Lines left out between records.
BLANK = pa.array(["", "\r"])

Piece = tuple[int, int]


def lines_are_records(text: DataFrame) -> bool:
    """Whether every line of the CSV files is a record of its own, so that Spark can read them line by line."""
    value = F.col("value")
    # Spark also ends lines at a CR alone, and leaves out those of spaces only.
    other = (value.contains("\r") & value.rlike(r"\r(?!\z)")) | ((value != "") & (F.trim(value) == ""))
    return not text.agg(F.max((value.contains('"') & value.rlike(OPENS)) | other)).first()[0]


def _lines(text: DataFrame) -> DataFrame:
    """The lines with their file, the piece's place in it, and what they do to quotes."""
    quoted = F.col("value").contains('"')
    lines = text.select(
        "value",
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("start"),
        (quoted & F.col("value").rlike(OPENS)).alias("opens"),
        (~quoted | F.col("value").rlike(STAYS)).alias("stays"),
    )
    spark = text.sparkSession
    # Files may be cut otherwise each time they are read; the rows of an RDD keep their pieces.
    return DataFrame(spark._jsparkSession.createDataFrame(lines._jdf.javaRDD(), lines._jdf.schema()), spark)


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[Piece, Iterator[pa.RecordBatch]]]:
    """The batches cut and grouped by piece."""

    def cut() -> Iterator[tuple[Piece, pa.RecordBatch]]:
        for batch in batches:
            file, start = batch["file"].to_numpy(), batch["start"].to_numpy()
            ends = np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1
            for a, b in zip([0, *ends], [*ends, len(file)], strict=True):
                if a < b:
                    yield (int(file[a]), int(start[a])), batch.slice(a, b - a)

    for piece, parts in groupby(cut(), key=lambda part: part[0]):
        yield piece, (part for _, part in parts)


def _within(lines: pa.RecordBatch, inside: bool) -> np.ndarray:
    """Whether each line begins within quotes, and, last, whether the line after them does."""
    opens, stays = (lines[c].to_numpy(zero_copy_only=False) for c in ("opens", "stays"))
    within, done = np.empty(len(opens) + 1, dtype=bool), 0
    for i in np.flatnonzero(opens | ~stays):
        within[done : i + 1] = inside
        inside, done = bool(stays[i] if inside else opens[i]), i + 1
    within[done:] = inside
    return within


def _ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per piece, whether it ends within quotes if it begins outside, and if it begins within."""
    for (file, start), parts in _pieces(batches):
        outside, inside = False, True
        for lines in parts:
            outside, inside = bool(_within(lines, outside)[-1]), bool(_within(lines, inside)[-1])
        yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "outside": [outside], "inside": [inside]})


def _heads(batches: Iterable[pa.RecordBatch], inside: set[Piece]) -> Iterator[pa.RecordBatch]:
    """Of pieces that begin within quotes, the lines up to the end of that record, and whether it ends there."""
    for (file, start), parts in _pieces(batches):
        if (file, start) not in inside:
            continue
        head, still = [], True
        for lines in parts:
            if still:
                within = _within(lines, True)
                still = bool(within.all())
                head += lines["value"].slice(0, len(lines) if still else int(within.argmin())).to_pylist()
        yield pa.RecordBatch.from_pydict({"file": [file], "start": [start], "head": ["\n".join(head)], "ended": [not still]})


def _joined(batches: Iterable[pa.RecordBatch], inside: set[Piece], rest: dict[Piece, str]) -> Iterator[pa.RecordBatch]:
    """The records that begin in each piece, without the files' headers."""
    for piece, parts in _pieces(batches):
        within_quotes, header = piece in inside, piece[1] == 0
        open_record: list[str] | None = None
        for lines in parts:
            within = _within(lines, within_quotes)
            within_quotes = bool(within[-1])
            starts = np.flatnonzero(~within[:-1])
            first = int(starts[0]) if len(starts) else len(lines)
            records = []
            if open_record is not None:
                open_record += lines["value"].slice(0, first).to_pylist()
                if len(starts) or not within_quotes:
                    records.append(pa.array(["\n".join(open_record)], pa.string()))
                    open_record = None
            if len(starts) and within_quotes:
                open_record = lines["value"].slice(int(starts[-1])).to_pylist()
                starts, end = starts[:-1], int(starts[-1])
            else:
                end = len(lines)
            if len(starts) == end:
                records.append(lines["value"].slice(0, end))
            elif len(starts):
                offsets = pa.array([*starts, end], pa.int32())
                records.append(pc.binary_join(pa.ListArray.from_arrays(offsets, lines["value"]), "\n"))
            for found in records:
                found = found.filter(pc.invert(pc.is_in(found, BLANK)))
                if header and len(found):
                    found, header = found.slice(1), False
                yield pa.RecordBatch.from_arrays([found], ["value"])
        if open_record is not None and not header:
            whole = "\n".join([*open_record, *([rest[piece]] if piece in rest else [])])
            yield pa.RecordBatch.from_pydict({"value": [whole]})


def csv_records(text: DataFrame) -> DataFrame:
    """Every record of the CSV files read as ``text``, as one text each, without the files' headers.

    ``text`` holds the lines of the files, ended by LF alone. Only a few facts about each piece of a
    file, and a record cut by its end, pass through the driver.
    """
    lines = _lines(text)
    ends = lines.drop("value").mapInArrow(_ends, "file long, start long, outside boolean, inside boolean").collect()
    inside: set[Piece] = set()
    order = sorted((r["file"], r["start"]) for r in ends)
    after = {(r["file"], r["start"]): (r["outside"], r["inside"]) for r in ends}
    for piece, following in zip(order, order[1:], strict=False):
        if following[0] == piece[0] and after[piece][piece in inside]:
            inside.add(following)
    rest: dict[Piece, str] = {}
    if inside:
        schema = "file long, start long, head string, ended boolean"
        found = lines.mapInArrow(lambda batches: _heads(batches, inside), schema).collect()
        heads = {(r["file"], r["start"]): r for r in found}
        for piece, following in reversed([*zip(order, order[1:], strict=False)]):
            if following in inside:
                head = heads[following]
                more = "" if head["ended"] or following not in rest else "\n" + rest[following]
                rest[piece] = head["head"] + more
    records = lines.mapInArrow(lambda batches: _joined(batches, inside, rest), "value string")
    # Where lines end in CR LF, Spark reads those within answers as LF.
    plain = F.replace(F.expr("left(value, length(value) - 1)"), F.lit("\r\n"), F.lit("\n"))
    records = records.select(F.when(F.col("value").endswith("\r"), plain).otherwise(F.col("value")).alias("value"))
    # Its parser of single records would leave out those of spaces only.
    spaces = F.concat(F.lit('"'), "value", F.lit('"'))
    return records.select(F.when(F.trim("value") == "", spaces).otherwise(F.col("value")).alias("value"))
