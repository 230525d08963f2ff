"""Comparison helpers for tests: rows as order-free, type-normalised multisets."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb


def norm(v):
    if v is None:
        return None
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    return v


def bag(rows) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in rows)


def spark_bag(df) -> Counter:
    return bag(tuple(r) for r in df.collect())


def duckdb_over(tables_dir: str, names=("ev_raw_data", "export_headers", "export_rows")):
    con = duckdb.connect()
    for t in names:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def run_sql(con, sql: str):
    cur = con.execute(sql)
    return [c[0] for c in cur.description], cur.fetchall()
