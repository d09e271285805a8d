"""Jobs over landed snapshots: feed checks, profiles, comparisons, extracts.

Each function takes a Spark session and the folder of landed tables and
returns a DataFrame.  Only ``rejected_lines`` writes, under the output folder.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import quality, snapshot_compare
from ..operators.archive_match import match_records
from ..operators.curate import curate_flu
from ..operators.revision_history import flu_revision_history as history_of
from ..session import new_run_dir
from ..sources import envelopes, extracts
from ..sources.snapshots import (
    SnapshotNotFound,
    csv_files,
    latest_snapshot as latest_snapshot_of,
    newest_file_ids,
    snapshot_lines,
)
from ..sources.tables import FeedTables
from .curated import curated_flu, curated_hospital
from .curation_jobs import CurationPaths

# (dataset name, source, date column, state column, raw key) of each feed.
FEEDS = [
    ("flu_feed", S.FLU_SOURCE, "release_date", "region", ["epiweek", "region"]),
    ("hospital_feed", S.HOSPITAL_SOURCE, "date", "state", ["date", "state"]),
]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _newest_or_none(tables: FeedTables, source: str) -> DataFrame | None:
    try:
        ids = newest_file_ids(tables.fetch_files, source, 1)
    except SnapshotNotFound:
        return None
    return snapshot_lines(tables.feed(source), ids[0])


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest landed CSV file of each source."""
    return latest_snapshot_of(FeedTables(spark, root).fetch_files)


def check_non_empty(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return _union([quality.check_non_empty(spark, _newest_or_none(t, src), name) for name, src, *_ in FEEDS])


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return _union([
        quality.check_required_columns(spark, t.flu_feed, "flu_feed", S.FLU_REQUIRED),
        quality.check_required_columns(spark, t.hospital_feed, "hospital_feed", S.HOSPITAL_REQUIRED),
    ])


def _per_snapshot(spark: SparkSession, root: str, check) -> DataFrame:
    t = FeedTables(spark, root)
    frames = []
    for name, src, date_col, state_col, key in FEEDS:
        lines = _newest_or_none(t, src)
        if lines is not None:
            frames.append(check(lines, name, date_col, state_col, key))
    if not frames:
        return quality.constant_findings(spark, [])
    return _union(frames)


def check_dates(spark: SparkSession, root: str) -> DataFrame:
    return _per_snapshot(spark, root, lambda l, n, d, s, k: quality.check_dates(l, n, d))


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return _per_snapshot(spark, root, lambda l, n, d, s, k: quality.check_duplicate_keys(l, n, k))


def check_null_state(spark: SparkSession, root: str) -> DataFrame:
    return _per_snapshot(spark, root, lambda l, n, d, s, k: quality.check_null_state(l, n, s))


def profile_series(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile(curated_flu(spark, root), S.FLU_DATASET, "week_ending").unionByName(
        quality.profile(curated_hospital(spark, root), S.HOSPITAL_DATASET, "report_date")
    )


def approx_profile_series(spark: SparkSession, root: str) -> DataFrame:
    return quality.profile(curated_flu(spark, root), S.FLU_DATASET, "week_ending", approximate=True).unionByName(
        quality.profile(curated_hospital(spark, root), S.HOSPITAL_DATASET, "report_date", approximate=True)
    )


def state_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.coverage(curated_flu(spark, root), S.FLU_DATASET, "week_ending", 7).unionByName(
        quality.coverage(curated_hospital(spark, root), S.HOSPITAL_DATASET, "report_date", 1)
    )


def _newest(tables: FeedTables, source: str) -> DataFrame:
    return snapshot_lines(tables.feed(source), newest_file_ids(tables.fetch_files, source, 1)[0])


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine every line curation drops from the newest snapshots; the lines' ids and reasons."""
    t, out, written = FeedTables(spark, root), new_run_dir(spark, "rejected_lines"), []
    for source, dataset, reasons in (
        (S.FLU_SOURCE, S.FLU_DATASET, snapshot_compare.flu_line_reasons),
        (S.HOSPITAL_SOURCE, S.HOSPITAL_DATASET, snapshot_compare.hospital_line_reasons),
    ):
        lines, path = _newest(t, source), CurationPaths(out, dataset).quarantine
        snapshot_compare.rejected_whole_lines(lines, reasons(lines), dataset).write.parquet(path)
        written.append(spark.read.parquet(path).select("dataset", "file_id", "seq", "reason"))
    return _union(written)


def _two_newest(tables: FeedTables, source: str) -> tuple[DataFrame, DataFrame] | None:
    ids = newest_file_ids(tables.fetch_files, source, 2)
    if len(ids) < 2:
        return None
    feed = tables.feed(source)
    return snapshot_lines(feed, ids[1]), snapshot_lines(feed, ids[0])


def flu_revisions(spark: SparkSession, root: str) -> DataFrame:
    """How the newest flu snapshot revised the previous one."""
    t = FeedTables(spark, root)
    pair = _two_newest(t, S.FLU_SOURCE)
    if pair is None:
        raise SnapshotNotFound("flu revisions need two landed csv snapshots")
    older, newer = pair
    return snapshot_compare.revisions(curate_flu(older), curate_flu(newer))


def snapshot_missing_states(spark: SparkSession, root: str) -> DataFrame:
    """States the previous snapshot had and the newest lacks, per source."""
    t = FeedTables(spark, root)
    frames = []
    for source in (S.FLU_SOURCE, S.HOSPITAL_SOURCE):
        pair = _two_newest(t, source)
        if pair is not None:
            frames.append(snapshot_compare.states_missing_from_newest(pair[0], pair[1], source))
    if not frames:
        schema = "source string, state string, last_date date"
        return spark.createDataFrame([], schema)
    return _union(frames)


def duplicate_key_report(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return snapshot_compare.duplicate_key_report(_newest(t, S.HOSPITAL_SOURCE))


def check_feed_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Why each flu response or landed hospital extract must be rejected (null: fine)."""
    t = FeedTables(spark, root)
    flu = envelopes.judge_responses(t.flu_responses).select(
        F.lit(S.FLU_SOURCE).alias("source"), F.col("response_id").alias("item_id"), "error", "message"
    )
    landed = t.hospital_feed.select("file_id").distinct().withColumn("_has_lines", F.lit(True))
    files = t.fetch_files.filter(F.col("source") == S.HOSPITAL_SOURCE).select("file_id")
    hhs = files.join(landed, "file_id", "left").select(
        F.lit(S.HOSPITAL_SOURCE).alias("source"),
        F.col("file_id").alias("item_id"),
        F.when(F.col("_has_lines").isNull(), F.lit(envelopes.NO_RECORDS)).alias("error"),
        F.lit(None).cast("string").alias("message"),
    )
    return flu.unionByName(hhs)


def scan_flu_envelopes(spark: SparkSession, root: str) -> DataFrame:
    return envelopes.scan_flu_envelopes(FeedTables(spark, root).flu_responses)


# Regions and epiweek range of the landed-extract filter job.
EXTRACT_REGIONS = ["aaa00", "aaa01", "aab07"]
EXTRACT_EPIWEEKS = "202448-202518"


def select_flu_extract(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return extracts.select_flu_extract(_newest(t, S.FLU_SOURCE), EXTRACT_REGIONS, EXTRACT_EPIWEEKS)


def select_recent_hospital(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return extracts.select_recent_hospital(_newest(t, S.HOSPITAL_SOURCE), extracts.DEFAULT_HOSPITAL_LIMIT)


def flu_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """How each state-week's weighted ILI moved over all landed flu snapshots."""
    t = FeedTables(spark, root)
    return history_of(t.flu_feed, csv_files(t.fetch_files, S.FLU_SOURCE))


def reconcile_flu_archive(spark: SparkSession, root: str) -> DataFrame:
    """Records that each flu run's JSON archive and its CSV copy share, per state."""
    t = FeedTables(spark, root)
    files = t.fetch_files.filter(F.col("source") == S.FLU_SOURCE).select("file_id", "file_format", "run_date", "stamp")
    answered = t.flu_responses.join(files.filter("file_format = 'json'"), "file_id").select("response_id", "run_date", "stamp")
    archive = envelopes.envelope_records(t.flu_responses.filter("file_id IS NOT NULL"), accepted_only=True).join(answered, "response_id")
    copy = t.flu_feed.dropDuplicates(["file_id", "seq"]).join(files.filter("file_format = 'csv'"), "file_id")
    return match_records(archive, copy, S.FLU_RECORD_FIELDS)
