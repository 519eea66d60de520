"""Helpers to compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ["log_lines", "request_feed", "session_store", "load_manifest", "host_labels"]


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each table as a view of the same name, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def normal(v):
    """A hashable, engine-neutral form of one value."""
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple((k, normal(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, normal(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(normal(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "is_integer") and not isinstance(v, int):  # Decimal
        return round(float(v), 6)
    if type(v).__name__ == "JSON" or (hasattr(v, "__str__") and type(v).__module__.startswith("duckdb")):
        return str(v)
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(normal(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(normal(x) for x in r) for r in con.execute(sql).fetchall()]


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    if not only_a and not only_b:
        return ""
    return (f"{len(a)} vs {len(b)} rows; only in first: {only_a}; only in second: {only_b}")
