"""Column expressions shared by the operators: missing-value tests, number
parsing, multi-answer splitting and time helpers."""

from tabprep.functions.columns import col_ref
from tabprep.functions.missing import (
    BROAD_TOKENS,
    NARROW_TOKENS,
    is_missing,
    is_missing_broad,
)
from tabprep.functions.numbers import finite_number, parse_number, positive_number
from tabprep.functions.text import split_answers
from tabprep.functions.time import delay_seconds, parse_batch_timestamp, utc_date

__all__ = [
    "BROAD_TOKENS",
    "NARROW_TOKENS",
    "col_ref",
    "delay_seconds",
    "finite_number",
    "is_missing",
    "is_missing_broad",
    "parse_batch_timestamp",
    "parse_number",
    "positive_number",
    "split_answers",
    "utc_date",
]
