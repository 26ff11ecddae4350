"""Time helpers that do not depend on the session time zone.

Calendar days are UTC days computed from the epoch offset, and batch
timestamps typed as text are built as UTC instants, so results are the same on
any cluster whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabprep.functions.columns import col_ref

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_SECOND = 1_000_000


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    days = F.floor(F.unix_micros(col_ref(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def delay_seconds(later: str | Column, earlier: str | Column) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down, as bigint."""
    diff = F.unix_micros(col_ref(later)) - F.unix_micros(col_ref(earlier))
    return F.floor(diff / F.lit(_MICROS_PER_SECOND)).cast("bigint")


# Accepted text forms of a batch submission time, all read as UTC.
ISO_UTC = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z\z"
SPACED = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
DAY_FIRST = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})\z"


def _part(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).cast("int")


def _utc_instant(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    # try_make_timestamp gives NULL for impossible dates and times; a seconds
    # field of 60 would roll over, so it is rejected first.
    return F.when(
        s < F.lit(60),
        F.try_make_timestamp(y, mo, d, h, mi, s.cast("decimal(16,6)"), F.lit("UTC")),
    )


def parse_batch_timestamp(c: str | Column) -> Column:
    """Timestamp from ``YYYY-MM-DDTHH:MM:SSZ``, ``YYYY-MM-DD HH:MM:SS`` or
    ``DD/MM/YYYY HH:MM`` text read as UTC; NULL for any other text or an
    impossible date or time."""
    t = col_ref(c)
    iso = _utc_instant(*[_part(t, ISO_UTC, i) for i in range(1, 7)])
    spaced = _utc_instant(*[_part(t, SPACED, i) for i in range(1, 7)])
    day_first = _utc_instant(
        _part(t, DAY_FIRST, 3),
        _part(t, DAY_FIRST, 2),
        _part(t, DAY_FIRST, 1),
        _part(t, DAY_FIRST, 4),
        _part(t, DAY_FIRST, 5),
        F.lit(0),
    )
    return (
        F.when(t.rlike(ISO_UTC), iso)
        .when(t.rlike(SPACED), spaced)
        .when(t.rlike(DAY_FIRST), day_first)
    )
