"""Run a DuckDB statement over the landed tables and compare it with a job."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(root: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "is_integer") and not isinstance(v, (int, float)):
        return round(float(v), 9)
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in rows]


def sort_key(r):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in r)


def assert_same(spark_df, root: str, sql: str, ordered: bool = False):
    cols, expected = duck(root, sql)
    got_cols = spark_df.columns
    assert got_cols == cols, f"columns differ: {got_cols} vs {cols}"
    got = norm_rows(tuple(r) for r in spark_df.collect())
    exp = norm_rows(expected)
    if not ordered:
        got = sorted(got, key=sort_key)
        exp = sorted(exp, key=sort_key)
    assert len(got) == len(exp), f"row counts differ: {len(got)} vs {len(exp)}"
    for i, (a, b) in enumerate(zip(got, exp)):
        assert a == b, f"row {i} differs: {a} vs {b}"
