"""Splitting of multi-answer survey values.

A multi-answer column holds the ticked answers in one string, joined by a
delimiter (``;`` in the survey). Pieces keep their exact text: nothing is
trimmed or re-cased, and empty pieces are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.functions.columns import as_text


_REGEX_SPECIAL = set(".$|()[]{}^?*+\\")


def _literal_pattern(delimiter: str) -> str:
    # A single plain character is passed as is, which lets the JVM split
    # without a regex engine; anything else is quoted to be matched literally.
    if len(delimiter) == 1 and delimiter not in _REGEX_SPECIAL:
        return delimiter
    return "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def split_answers(c: str | Column, delimiter: str = ";") -> Column:
    """Array of the non-empty pieces of the value, in their order; NULL for NULL."""
    pieces = F.split(as_text(c), _literal_pattern(delimiter), -1)
    return F.array_remove(pieces, "")
