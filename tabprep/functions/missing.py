"""The two definitions of a missing answer.

Both tests look at the value as text after removing leading and trailing
U+0020 spaces (Spark's ``trim`` removes nothing else, so tabs and non-breaking
spaces stay) and lower-casing. Neither test ever returns NULL, so negating it
is safe inside filters.

* The narrow test drives all cleaning: NULL, empty, or ``na``.
* The broad test is used for profiling only and also catches other in-band
  placeholders such as ``N/A``, ``none`` or ``Rather not say``.

A value that is only broadly missing is reported by the profile but left in
place by the cleaning jobs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.functions.columns import as_text, col_ref

# Normalised answers that mean "not answered" for cleaning.
NARROW_TOKENS: tuple[str, ...] = ("", "na")

# Normalised answers that count as missing when profiling.
BROAD_TOKENS: tuple[str, ...] = (
    "",
    "na",
    "n/a",
    "nan",
    "null",
    "-",
    "--",
    "none",
    "unknown",
    "rather not say",
    "0",
)


def normalized(c: str | Column) -> Column:
    """Text of the value with U+0020 spaces trimmed at both ends, lower-cased."""
    return F.lower(F.trim(as_text(c)))


def is_missing(c: str | Column) -> Column:
    """Narrow test: NULL, or '' / 'na' after trimming spaces and lower-casing."""
    return col_ref(c).isNull() | normalized(c).isin(*NARROW_TOKENS)


def is_missing_broad(c: str | Column, tokens: Iterable[str] = BROAD_TOKENS) -> Column:
    """Broad test: NULL, or one of ``tokens`` after trimming spaces and lower-casing.

    Non-text columns are tested as their text, so an integer 0 is missing while
    a double 0.0 (text ``0.0``) and a non-NULL timestamp are not.
    """
    return col_ref(c).isNull() | normalized(c).isin(*tuple(tokens))
