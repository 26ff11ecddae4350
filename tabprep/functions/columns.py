"""Safe references to columns whose names may contain dots or spaces."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_ref(c: str | Column) -> Column:
    """Return a Column for a name (quoted, so dots and spaces are literal) or pass a Column through."""
    if isinstance(c, Column):
        return c
    return F.col("`" + c.replace("`", "``") + "`")


def as_text(c: str | Column) -> Column:
    """The value rendered as text, as Spark casts it; strings pass unchanged."""
    return col_ref(c).cast("string")
