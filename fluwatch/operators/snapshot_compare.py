"""What curation drops, and how one snapshot differs from the one before.

These reports keep every line accounted for (the quarantine), show what a
re-fetch revised, and list states a replace-style reload would remove.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions import normalize_code, parse_day
from .cleaning import conform_flu, conform_hospital

NULL_STATE = "null_state"
INVALID_DATE = "invalid_date"
SUPERSEDED = "superseded"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Lines with exact repeats removed (a repeat shares its file_id and seq)."""
    return lines.dropDuplicates(["file_id", "seq"])


def _reasons(conformed: DataFrame, keys: Sequence[str], date_ok) -> DataFrame:
    """Attach the first reason that drops each line, null for kept lines.

    The greatest seq of each valid key is joined back on key and seq, so the
    lines of a hot key are spread over all tasks.  It is an aggregate rather
    than a filter, so the parsing is not copied into a pushed-down predicate.
    """
    valid = F.col("state").isNotNull() & date_ok
    last = conformed.groupBy(*keys).agg(F.max(F.when(valid, F.col("seq"))).alias("seq"))
    joined = conformed.join(last.withColumn("_last", F.lit(True)), [*keys, "seq"], "left")
    reason = (
        F.when(F.col("state").isNull(), F.lit(NULL_STATE))
        .when(~date_ok, F.lit(INVALID_DATE))
        .when(F.col("_last").isNull(), F.lit(SUPERSEDED))
    )
    return joined.withColumn("reason", reason).drop("_last")


def flu_line_reasons(lines: DataFrame) -> DataFrame:
    """Flu lines with their curation outcome (``reason`` null = kept).

    Exact copies of a line share its outcome, so lines are not deduplicated
    here; only the rejected rows are, at the end, which keeps a shuffle of
    the whole snapshot out of the plan.
    """
    conformed = conform_flu(lines, keep=["seq", "file_id"])
    date_ok = F.col("epiweek").isNotNull() & F.col("week_ending").isNotNull()
    return _reasons(conformed, S.FLU_KEY, F.coalesce(date_ok, F.lit(False)))


def hospital_line_reasons(lines: DataFrame) -> DataFrame:
    """Hospital lines with their curation outcome (``reason`` null = kept)."""
    conformed = conform_hospital(lines, keep=["seq", "file_id"])
    return _reasons(conformed, S.HOSPITAL_KEY, F.col("report_date").isNotNull())


def rejected(reasons: DataFrame, dataset: str) -> DataFrame:
    """(dataset, file_id, seq, reason) of the distinct lines curation drops."""
    dropped = reasons.filter(F.col("reason").isNotNull()).select(
        F.lit(dataset).alias("dataset"), "file_id", "seq", "reason"
    )
    return dropped.dropDuplicates(["file_id", "seq"])


def rejected_whole_lines(lines: DataFrame, reasons: DataFrame, dataset: str) -> DataFrame:
    """The dropped raw lines, every feed column, with dataset and reason.

    The reasons are joined back on (file_id, seq); copies of a line are
    removed from the dropped lines only.
    """
    tags = rejected(reasons, dataset)
    return distinct_lines(lines.join(tags, ["file_id", "seq"], "inner"))


def revisions(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Keys whose weighted ILI changed, appeared or disappeared between two curated snapshots."""
    o = older.select(*S.FLU_KEY, F.col("wili_pct").alias("old_wili_pct"), F.lit(True).alias("_in_old"))
    n = newer.select(*S.FLU_KEY, F.col("wili_pct").alias("new_wili_pct"), F.lit(True).alias("_in_new"))
    both = o.join(n, S.FLU_KEY, "full_outer")
    change = (
        F.when(F.col("_in_old").isNull(), F.lit("added"))
        .when(F.col("_in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_wili_pct").eqNullSafe(F.col("new_wili_pct")), F.lit("revised"))
    )
    return (
        both.withColumn("change", change)
        .filter(F.col("change").isNotNull())
        .select(*S.FLU_KEY, "old_wili_pct", "new_wili_pct", "change")
    )


def missing_states(previous: DataFrame, newest: DataFrame, source: str, date_column: str) -> DataFrame:
    """States the previous curated snapshot had and the newest lacks."""
    prev = previous.groupBy("state").agg(F.max(date_column).alias("last_date"))
    now = newest.select("state").distinct()
    return prev.join(now, "state", "left_anti").select(F.lit(source).alias("source"), "state", "last_date")


def curated_states(lines: DataFrame, source: str) -> DataFrame:
    """(state, last_date) of the states a snapshot's curated table would hold.

    A state is in the curated table exactly when one of its lines has a
    valid key, and its last date is the greatest valid date, so this needs
    one small aggregate instead of the keep-last of whole rows.  Validity is
    folded into the aggregate rather than filtered first, so the parsing is
    not copied into a pushed-down predicate.
    """
    if source == S.HOSPITAL_SOURCE:
        conformed = conform_hospital(lines, keep=["seq"])
        date_column, valid = "report_date", F.col("report_date").isNotNull()
    else:
        conformed = conform_flu(lines, keep=["seq"])
        date_column, valid = "week_ending", F.col("epiweek").isNotNull() & F.col("week_ending").isNotNull()
    last = F.max(F.when(valid & F.col("state").isNotNull(), F.col(date_column)))
    return conformed.groupBy("state").agg(last.alias("last_date")).filter(F.col("last_date").isNotNull())


def states_missing_from_newest(previous_lines: DataFrame, newest_lines: DataFrame, source: str) -> DataFrame:
    """States the previous snapshot's curated table had and the newest's lacks."""
    prev = curated_states(previous_lines, source)
    now = curated_states(newest_lines, source).select("state")
    return prev.join(now, "state", "left_anti").select(F.lit(source).alias("source"), "state", "last_date")


def duplicate_key_report(lines: DataFrame) -> DataFrame:
    """Hospital (state, day) keys held by two or more distinct lines."""
    keyed = lines.select(normalize_code("state").alias("state"), parse_day("date").alias("report_date"), "seq")
    keyed = keyed.filter(F.col("state").isNotNull() & F.col("report_date").isNotNull())
    return (
        keyed.groupBy("state", "report_date")
        .agg(F.count_distinct("seq").alias("n_lines"), F.max("seq").alias("kept_seq"))
        .filter(F.col("n_lines") >= 2)
        .select("state", "report_date", "n_lines", "kept_seq")
    )
