"""The individual cleaning steps, each applied to the newest landed snapshot.

These expose every step of curation on its own, one output row per feed
line (or per key for the dedup), so each rule can be inspected and checked
in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import normalize_code, parse_day
from ..functions.calendar import ISO, MMWR
from ..operators import cleaning as ops
from ..sources.snapshots import latest_lines
from ..sources.tables import FeedTables
from .curated import curated_hospital


def _hospital_lines(spark: SparkSession, root: str) -> DataFrame:
    return latest_lines(FeedTables(spark, root), S.HOSPITAL_SOURCE)


def _flu_lines(spark: SparkSession, root: str) -> DataFrame:
    return latest_lines(FeedTables(spark, root), S.FLU_SOURCE)


def coerce_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Hospital measure text -> DOUBLE, one row per line."""
    lines = _hospital_lines(spark, root)
    return ops.coerce_numeric(lines, S.HOSPITAL_MEASURES).select("seq", "file_id", *S.HOSPITAL_MEASURES)


def coerce_date(spark: SparkSession, root: str) -> DataFrame:
    """Hospital date text -> calendar day, one row per line."""
    return ops.coerce_date(_hospital_lines(spark, root)).select("seq", "file_id", "date", "report_date")


def normalize_state(spark: SparkSession, root: str) -> DataFrame:
    """Normalised codes of both newest snapshots: hospital state, flu region."""
    hospital = _hospital_lines(spark, root).select(
        F.lit(S.HOSPITAL_SOURCE).alias("source"), "seq", "file_id", normalize_code("state").alias("state")
    )
    flu = _flu_lines(spark, root).select(
        F.lit(S.FLU_SOURCE).alias("source"), "seq", "file_id", normalize_code("region").alias("state")
    )
    return hospital.unionByName(flu)


def add_week_ending(spark: SparkSession, root: str) -> DataFrame:
    """Flu epiweek codes with the Saturday ending each ISO week."""
    return ops.add_week_ending(_flu_lines(spark, root), calendar=ISO).select("seq", "file_id", "epiweek", "week_ending")


def add_week_ending_mmwr(spark: SparkSession, root: str) -> DataFrame:
    """Flu epiweek codes with the Saturday ending each MMWR week."""
    return ops.add_week_ending(_flu_lines(spark, root), calendar=MMWR).select("seq", "file_id", "epiweek", "week_ending")


def round_rates(spark: SparkSession, root: str) -> DataFrame:
    """Flu ILI percentages parsed and rounded to three places."""
    return ops.round_rates(_flu_lines(spark, root)).select("seq", "file_id", "ili_pct", "wili_pct")


def add_bed_utilization(spark: SparkSession, root: str) -> DataFrame:
    """Bed utilization percentage of every hospital line."""
    return ops.add_bed_utilization(_hospital_lines(spark, root)).select("seq", "file_id", "bed_utilization_pct")


def conform_columns(spark: SparkSession, root: str) -> DataFrame:
    """Hospital lines in the curated layout, before any row is dropped."""
    return ops.conform_hospital(_hospital_lines(spark, root))


def drop_null_keys(spark: SparkSession, root: str) -> DataFrame:
    """Conformed hospital lines with both key parts present."""
    return ops.drop_null_keys(ops.conform_hospital(_hospital_lines(spark, root)), S.HOSPITAL_KEY)


def dedup_keep_last(spark: SparkSession, root: str) -> DataFrame:
    """The whole last raw hospital line per (state, day), in file order."""
    lines = _hospital_lines(spark, root)
    keyed = lines.withColumns({"_state": normalize_code("state"), "_day": parse_day("date")})
    valid = F.col("_state").isNotNull() & F.col("_day").isNotNull()
    kept = ops.dedup_keep_last(keyed, ["_state", "_day"], order=["seq"], valid_key=valid)
    return kept.select("seq", "file_id", *S.HOSPITAL_FEED_COLUMNS)


def sort_series(spark: SparkSession, root: str) -> DataFrame:
    """The curated hospital series numbered in (state, report_date) order."""
    ordered = ops.sort_series(curated_hospital(spark, root), "report_date", with_position=True)
    return ordered.select("position", *S.HOSPITAL_DAILY.fieldNames())
