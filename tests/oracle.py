"""Order-insensitive comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import calendar
import datetime as dt
import math
import os
from pathlib import Path

import duckdb

TABLES = (
    "survey_responses",
    "response_batches",
    "survey_questions",
    "past_responses",
    "answer_renames",
    "lineitem",
    "documents",
    "events",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            return round(v.timestamp() * 1_000_000)
        return calendar.timegm(v.timetuple()) * 1_000_000 + v.microsecond
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def read_sql(path: str | Path) -> str:
    return Path(path).read_text()


def assert_matches_sql(df, sql: str, data_dir: str, check_names: bool = True) -> None:
    """Assert that ``df`` holds the same multiset of rows as ``sql`` in DuckDB."""
    con = duck(data_dir)
    rel = con.execute(sql)
    expected_cols = [d[0] for d in rel.description]
    expected = normalized_rows(rel.fetchall())
    got = normalized_rows([tuple(r) for r in df.collect()])
    if check_names:
        assert df.columns == expected_cols, (df.columns, expected_cols)
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    for g, e in zip(got, expected):
        assert _same(g, e), f"first difference:\n got {g}\n exp {e}"


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-8, abs_tol=1e-9)
    return a == b
