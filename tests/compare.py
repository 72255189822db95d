"""Comparing a Spark result with a DuckDB query of the expected result over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from pathlib import Path

import duckdb

TABLES = ["fetch_attempts", "key_lines", "profile_snapshots", "search_pages", "psc_records", "officer_records", "api_keys"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(tables_dir) / f"{name}.parquet"
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(_norm(v) for v in value)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duck_rows(con, sql: str, columns: list[str]) -> Counter:
    rel = con.sql(sql)
    got = rel.columns
    assert [c.lower() for c in got] == [c.lower() for c in columns], f"columns {got} != {columns}"
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def _strip_floats(row):
    return tuple(None if isinstance(v, float) else v for v in row)


def _tolerant(missing: Counter, extra: Counter) -> bool:
    """True when the unmatched rows pair up exactly apart from float rounding."""
    left = sorted(missing.elements(), key=repr)
    right = list(extra.elements())
    if len(left) != len(right):
        return False
    for row in left:
        for i, other in enumerate(right):
            if _strip_floats(row) == _strip_floats(other) and _close(row, other):
                right.pop(i)
                break
        else:
            return False
    return True


def assert_same(df, con, sql: str) -> None:
    expected = duck_rows(con, sql, df.columns)
    actual = spark_rows(df)
    missing = expected - actual
    extra = actual - expected
    if missing and extra and _tolerant(missing, extra):
        return
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}"
    )
