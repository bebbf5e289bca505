"""Multiset comparison of Spark rows with DuckDB rows, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("news_articles", "incoming_articles", "stop_terms", "run_configs")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB views over a data folder's tables (single files or part folders)."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.isdir(path):
            path = os.path.join(path, "*.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        return (1, round(v, 6))
    if isinstance(v, bool):
        return (2, int(v))
    if isinstance(v, int):
        return (3, v)
    if isinstance(v, tuple):
        return (4, tuple(_key(x) for x in v))
    return (5, str(v))


def _close(a, b, rel: float, abs_: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) and math.isnan(b):
            return True
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_rows, duck_rows, rel: float = 1e-6, abs_: float = 1e-9, ordered: bool = False):
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    assert len(left) == len(right), f"row counts differ: spark {len(left)}, sql {len(right)}"
    if not ordered:
        left.sort(key=lambda r: tuple(_key(v) for v in r))
        right.sort(key=lambda r: tuple(_key(v) for v in r))
    for a, b in zip(left, right):
        assert _close(a, b, rel, abs_), f"rows differ:\n spark {str(a)[:400]}\n sql   {str(b)[:400]}"
