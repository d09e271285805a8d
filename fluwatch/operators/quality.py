"""Data-quality checks and series profiles.

Checks return findings as rows of (dataset, check, n_failed).  Each check is
one aggregate over the data, so all of a dataset's checks can be answered in
a single pass, and every finding row is always present (0 when it passes).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import parse_day

FINDINGS = T.StructType([
    T.StructField("dataset", T.StringType()),
    T.StructField("check", T.StringType()),
    T.StructField("n_failed", T.LongType()),
])


def findings_rows(agg: DataFrame, dataset: str, checks: Sequence[tuple[str, object]]) -> DataFrame:
    """Turn a one-row aggregate into one finding row per named check."""
    entries = [F.struct(F.lit(name).alias("check"), F.col(col).cast("bigint").alias("n_failed")) for name, col in checks]
    return agg.select(F.lit(dataset).alias("dataset"), F.inline(F.array(*entries))).select("dataset", "check", "n_failed")


def constant_findings(spark: SparkSession, rows: Sequence[tuple[str, str, int]]) -> DataFrame:
    return spark.createDataFrame(list(rows), FINDINGS)


def check_non_empty(spark: SparkSession, lines: DataFrame | None, dataset: str) -> DataFrame:
    """missing (no snapshot at all) and empty (a snapshot with no lines)."""
    if lines is None:
        return constant_findings(spark, [(dataset, "missing", 1), (dataset, "empty", 0)])
    agg = lines.agg(F.lit(0).alias("missing"), F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("empty"))
    return findings_rows(agg, dataset, [("missing", "missing"), ("empty", "empty")])


def check_required_columns(spark: SparkSession, df: DataFrame, dataset: str, required: Sequence[str]) -> DataFrame:
    """missing_columns: how many required columns are absent, and which."""
    absent = [c for c in required if c not in df.columns]
    schema = T.StructType(FINDINGS.fields + [T.StructField("missing", T.StringType())])
    return spark.createDataFrame([(dataset, "missing_columns", len(absent), ",".join(absent))], schema)


def check_dates(lines: DataFrame, dataset: str, column: str) -> DataFrame:
    """invalid_dates (null or unparseable) and all_dates_invalid (none valid)."""
    valid = parse_day(F.col(column)).isNotNull() if column in lines.columns else F.lit(False)
    agg = lines.agg(
        F.count_if(~valid).alias("invalid"),
        F.when(F.count_if(valid) == 0, 1).otherwise(0).alias("all_invalid"),
    )
    return findings_rows(agg, dataset, [("invalid_dates", "invalid"), ("all_dates_invalid", "all_invalid")])


def duplicate_key_lines(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One-row total of rows whose key is shared with another row.

    Null key parts compare equal, as GROUP BY treats them.  The per-key
    counts are partial aggregates, so a hot key is counted locally in every
    task before the shuffle.
    """
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("dups"))


def check_duplicate_keys(lines: DataFrame, dataset: str, keys: Sequence[str]) -> DataFrame:
    """duplicate_keys: every line in a key group holding more than one line."""
    return findings_rows(duplicate_key_lines(lines, keys), dataset, [("duplicate_keys", "dups")])


def check_null_state(lines: DataFrame, dataset: str, column: str) -> DataFrame:
    """null_state: lines whose jurisdiction code is null (blank is not null)."""
    agg = lines.agg(F.count_if(F.col(column).isNull()).alias("nulls"))
    return findings_rows(agg, dataset, [("null_state", "nulls")])


def profile(df: DataFrame, dataset: str, date_column: str, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """One row: n_rows, n_states, first_date, last_date of a curated series.

    With ``approximate`` the state count is a HyperLogLog++ estimate, which
    needs no shuffle of distinct values; ``rsd`` is its relative standard
    deviation.
    """
    states = F.approx_count_distinct("state", rsd) if approximate else F.count_distinct("state")
    return df.agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("n_rows"),
        states.cast("bigint").alias("n_states"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
    )


def coverage(df: DataFrame, dataset: str, date_column: str, step_days: int) -> DataFrame:
    """Per state: periods present, first and last, and periods missing between."""
    periods = F.floor(F.datediff(F.max(date_column), F.min(date_column)) / step_days) + 1
    return df.groupBy("state").agg(
        F.lit(dataset).alias("dataset"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min(date_column).alias("first_date"),
        F.max(date_column).alias("last_date"),
        (periods - F.count(F.lit(1))).cast("bigint").alias("n_missing"),
    ).select("dataset", "state", "n_rows", "first_date", "last_date", "n_missing")
