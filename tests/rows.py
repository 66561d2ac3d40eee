"""Helpers that compare Spark results with DuckDB results or with Python-built rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("txn_feed", "silver_prior", "landing_files")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, bool) or v is None or isinstance(v, (int, str, dt.date)):
        return v
    return v


def bag(rows, columns=None) -> Counter:
    out = Counter()
    for r in rows:
        values = r if columns is None else [r[c] for c in columns]
        out[tuple(repr(norm(v)) for v in values)] += 1
    return out


def spark_bag(df, columns=None) -> Counter:
    cols = columns or df.columns
    return bag([tuple(r) for r in df.select(*cols).collect()])


def duck_bag(con, sql: str, columns=None) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns is None:
        return bag(rows)
    idx = [names.index(c) for c in columns]
    return bag([tuple(r[i] for i in idx) for r in rows])


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).items())[:limit]
    only_b = list((b - a).items())[:limit]
    return f"only in first: {only_a}\nonly in second: {only_b}"
