"""Helpers to compare a Spark result with an SQL statement run in DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def duckdb_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def spark_rows(df, cols: list[str]) -> list[tuple]:
    return [tuple(r[c] for c in cols) for r in df.select(*cols).collect()]


def same_rows(left: list[tuple], right: list[tuple]) -> tuple[bool, str]:
    a = Counter(tuple(norm(v) for v in r) for r in left)
    b = Counter(tuple(norm(v) for v in r) for r in right)
    if a == b:
        return True, ""
    only_a = list((a - b).elements())[:5]
    only_b = list((b - a).elements())[:5]
    return False, f"{sum(a.values())} vs {sum(b.values())} rows; spark only {only_a}; sql only {only_b}"
