"""Strict parsing of numbers typed as text.

Spark's own cast is lenient (it accepts ``5d``, ``NaN`` and ``Infinity``), so
the text is first matched against a plain decimal grammar: optional sign,
digits with an optional fraction (or a bare fraction), an optional exponent,
and optional surrounding white space. Thousands separators such as
``62,096`` do not match. A match that overflows a double (``1E400``) becomes
infinite and is rejected by the finite and positive variants.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.functions.columns import as_text

_WS = "[ \\t\\n\\r\\f]*"
# Decimal number with optional sign, fraction and exponent, padded by white space.
NUMBER_PATTERN = "^" + _WS + "[+-]?(?:[0-9]+[.]?[0-9]*|[.][0-9]+)(?:[eE][+-]?[0-9]+)?" + _WS + "\\z"

_INF = float("inf")


# Code points a plain decimal number can start with: white space, sign, dot, digits.
_NUMBER_STARTS = (9, 10, 12, 13, 32, 43, 45, 46)


def parse_number(c: str | Column) -> Column:
    """The value as a double when its text is a plain decimal number, else NULL.

    Overflowing values come back as +/- infinity. The first character is
    checked before the pattern runs, so text answers cost one comparison.
    """
    text = as_text(c)
    first = F.ascii(text)
    plausible = ((first >= F.lit(48)) & (first <= F.lit(57))) | first.isin(*_NUMBER_STARTS)
    # The cast skips the white space itself.
    return F.when(plausible & text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def finite_number(c: str | Column) -> Column:
    """Like :func:`parse_number`, but NULL for values beyond double range."""
    x = parse_number(c)
    return F.when((x > F.lit(-_INF)) & (x < F.lit(_INF)), x)


def positive_number(c: str | Column) -> Column:
    """A valid positive value: a finite plain decimal number above zero, else NULL."""
    x = parse_number(c)
    return F.when((x > F.lit(0.0)) & (x < F.lit(_INF)), x)


def finite_double(c: Column) -> Column:
    """A double column with NaN and infinities turned into NULL."""
    return F.when(~F.isnan(c) & (c > F.lit(-_INF)) & (c < F.lit(_INF)), c)
