"""Small hand-built feed lines for tests (made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from fluwatch import schemas as S

HOSPITAL_LINE = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("file_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in S.HOSPITAL_FEED_COLUMNS]
)
FLU_LINE = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("file_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in S.FLU_FEED_COLUMNS]
)
FETCH_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("source", T.StringType()),
    T.StructField("file_format", T.StringType()),
    T.StructField("run_date", T.DateType()),
    T.StructField("stamp", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampNTZType()),
])


def hospital(spark, rows):
    """rows: dicts with seq, state, date and optional measures."""
    out = []
    for r in rows:
        out.append(tuple([r["seq"], r.get("file_id", 1)] + [r.get(c) for c in S.HOSPITAL_FEED_COLUMNS]))
    return spark.createDataFrame(out, HOSPITAL_LINE)


def flu(spark, rows):
    out = []
    for r in rows:
        out.append(tuple([r["seq"], r.get("file_id", 1)] + [r.get(c) for c in S.FLU_FEED_COLUMNS]))
    return spark.createDataFrame(out, FLU_LINE)


def register(spark, files):
    """files: (file_id, source, run_date, stamp, modified_at)."""
    rows = []
    for fid, source, run_date, stamp, modified in files:
        name = "hospital" if source == "hhs" else "fluview"
        rows.append((fid, source, "csv", run_date, stamp, f"raw/{source}/{run_date}/{name}_{stamp}.csv", modified))
    return spark.createDataFrame(rows, FETCH_FILES)


def day(y, m, d):
    return dt.date(y, m, d)


def stamp_time(y, m, d, h=6):
    return dt.datetime(y, m, d, h, 0, 0)
