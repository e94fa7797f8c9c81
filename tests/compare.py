"""Helpers to compare a Spark DataFrame with a DuckDB result, row for row."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

RAW_VIEWS = ["vendor_master", "invoices", "gstr2a_lines", "deliveries", "landing_lines"]


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with the raw tables of ``folder`` as views."""
    con = duckdb.connect()
    for t in RAW_VIEWS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized_rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff_rows(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    """Human-readable differences between two row multisets (empty when equal)."""
    a, b = normalized_rows(spark_rows), normalized_rows(duck_rows)
    if a == b:
        return []
    out = [f"row counts: spark={len(a)} duckdb={len(b)}"]
    sa, sb = {}, {}
    for r in a:
        sa[r] = sa.get(r, 0) + 1
    for r in b:
        sb[r] = sb.get(r, 0) + 1
    only_a = [r for r in sa if sa[r] != sb.get(r, 0)][:limit]
    only_b = [r for r in sb if sb[r] != sa.get(r, 0)][:limit]
    out += [f"spark only: {r}" for r in only_a] + [f"duckdb only: {r}" for r in only_b]
    return out
