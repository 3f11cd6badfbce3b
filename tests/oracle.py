"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["payment_messages", "stream_commits", "stream_verdicts", "scored_payments", "fx_routes"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.8g}")
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def normalize(rows, ordered: bool = False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    if ordered:
        return out
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def compare(df, con, sql: str, ordered: bool = False):
    """Return (ok, message); column names must match, rows compared as multisets or in order."""
    rel = con.execute(sql)
    dcols = [d[0] for d in rel.description]
    drows = rel.fetchall()
    if list(df.columns) != dcols:
        return False, f"columns differ: spark={df.columns} duck={dcols}"
    a, b = normalize(spark_rows(df), ordered), normalize(drows, ordered)
    if len(a) != len(b):
        return False, f"row counts differ: spark={len(a)} duck={len(b)}"
    for x, y in zip(a, b):
        if not _same_row(x, y):
            return False, f"first difference: spark={x} duck={y}"
    return True, f"{len(a)} rows match"


def _same_row(x, y) -> bool:
    """Equal rows; floats may differ in summation order (relative 1e-7)."""
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-12):
                return False
        elif u != v:
            return False
    return True
