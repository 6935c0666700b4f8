"""Comparison of a Spark result with DuckDB running expected-result SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["order_rows", "customer_rows", "order_events", "order_appends"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    """A comparable, hashable form of one cell from either engine."""
    if v is None:
        return ("null",)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("nan",) if math.isnan(v) else ("num", v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return ("str", str(v))


def _sort_key(row):
    out = []
    for c in row:
        if c[0] == "num":
            out.append(("num", float(f"{c[1]:.10g}"), ""))
        else:
            out.append((c[0], 0.0, "" if len(c) == 1 else repr(c[1])))
    return out


def _close(a, b, rel=1e-9, tol=1e-6):
    if a[0] == "num" and b[0] == "num":
        x, y = a[1], b[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return abs(x - y) <= max(tol, rel * max(abs(x), abs(y)))
    return a == b


def compare_rows(spark_rows, duck_rows, ordered: bool = False):
    """Return None when equal as multisets (or lists when ``ordered``), else a message."""
    left = [tuple(canon(v) for v in r) for r in spark_rows]
    right = [tuple(canon(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return f"row counts differ: spark {len(left)} vs expected {len(right)}"
    if not ordered:
        left.sort(key=_sort_key)
        right.sort(key=_sort_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y) for x, y in zip(a, b)):
            return f"row {i} differs: spark {a} vs expected {b}"
    return None


def compare_query(spark_df, con, sql: str, ordered: bool = False):
    """Compare column names and rows of a Spark DataFrame with DuckDB's result of ``sql``."""
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    if list(spark_df.columns) != names:
        return f"columns differ: spark {spark_df.columns} vs expected {names}"
    return compare_rows(spark_df.collect(), duck_rows, ordered)
