"""Helpers for comparing a Spark result with a DuckDB statement of it."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("panel_raw", "series_meta", "direction_overrides", "series_notes", "panel_revisions", "entity_meta")


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per input table of the folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, decimal.Decimal):
        return f"{v:.6f}"
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    return v


def rows_of_spark(df, columns):
    return [tuple(_canon(r[c]) for c in columns) for r in df.select(*[f"`{c}`" for c in columns]).collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_canon(row[i]) for i in idx) for row in rel.fetchall()]


def _sort_key(row):
    return tuple(
        (0, "") if v is None else (1, f"{v:.5g}") if isinstance(v, float) else (1, str(v)) for v in row
    )


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    return x == y


def multiset_diff(a, b, limit: int = 5):
    """Rows only in a and only in b; doubles match within 1e-9 (engines sum in different orders)."""
    ca, cb = Counter(a), Counter(b)
    rest_a, rest_b = list((ca - cb).elements()), list((cb - ca).elements())
    if len(rest_a) == len(rest_b):
        rest_a.sort(key=_sort_key)
        rest_b.sort(key=_sort_key)
        if all(len(x) == len(y) and all(_close(p, q) for p, q in zip(x, y)) for x, y in zip(rest_a, rest_b)):
            return [], []
    return rest_a[:limit], rest_b[:limit]
