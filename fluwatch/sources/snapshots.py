"""Choosing which landed snapshot a job reads.

Every fetch run lands a full copy of a feed.  Curation reads only the
newest CSV file of each source: the one with the greatest modification
time, ties broken by the greatest path.  The file register is one row per
landed file, so picking a file is a tiny aggregate; the chosen ids are then
applied to the large line tables as literal filters, which reach the Parquet
scan as pushed-down predicates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import FeedTables


class SnapshotNotFound(RuntimeError):
    """Raised when a source has no landed CSV file to read."""


def csv_files(fetch_files: DataFrame, source: str | None = None) -> DataFrame:
    """Register rows of landed CSV files, optionally of one source."""
    files = fetch_files.filter(F.col("file_format") == "csv")
    if source is not None:
        files = files.filter(F.col("source") == source)
    return files


def _recency() -> list:
    return [F.col("modified_at").desc(), F.col("path").desc()]


def latest_snapshot(fetch_files: DataFrame) -> DataFrame:
    """One row per source: its newest CSV file (modified_at, then path)."""
    newest = F.max_by(
        F.struct("file_id", "path", "stamp", "modified_at"),
        F.struct("modified_at", "path"),
    )
    return (
        csv_files(fetch_files)
        .groupBy("source")
        .agg(newest.alias("f"))
        .select("source", "f.file_id", "f.path", "f.stamp", "f.modified_at")
    )


def newest_file_ids(fetch_files: DataFrame, source: str, n: int = 1) -> list[int]:
    """Ids of the ``n`` newest CSV files of a source, newest first.

    Fails when the source has no CSV file at all.
    """
    rows = csv_files(fetch_files, source).orderBy(*_recency()).select("file_id").limit(n).collect()
    if not rows:
        raise SnapshotNotFound(f"no landed csv file for source {source!r}")
    return [r.file_id for r in rows]


def newest_file_id(fetch_files: DataFrame, source: str) -> int:
    return newest_file_ids(fetch_files, source, 1)[0]


def snapshot_lines(feed: DataFrame, file_id: int) -> DataFrame:
    """The lines of one landed file."""
    return feed.filter(F.col("file_id") == F.lit(file_id))


def latest_lines(tables: FeedTables, source: str) -> DataFrame:
    """The lines of the newest CSV file of a source."""
    return snapshot_lines(tables.feed(source), newest_file_id(tables.fetch_files, source))
