"""How a curated value moved over all landed snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .. import schemas as S
from .cleaning import conform_flu, dedup_keep_last, flu_key_valid


def number_snapshots(files: DataFrame) -> DataFrame:
    """(file_id, snapshot_no, newest_no) of register rows, oldest first, from 1.

    The register has one row for each landed file, so one task orders it.
    """
    all_files = Window.partitionBy(F.lit(0))
    return files.select(
        "file_id", F.row_number().over(all_files.orderBy("modified_at", "path")).alias("snapshot_no"), F.count("*").over(all_files).cast("int").alias("newest_no"))


def flu_revision_history(lines: DataFrame, files: DataFrame) -> DataFrame:
    """One row per (epiweek, state) and snapshot, from the first that holds the key.

    All snapshots are curated in one pass, each on its own lines: the file is part of the
    key.  A key's values are then laid out over the snapshots, of which there are few.
    """
    snapshots = number_snapshots(files)
    own = lines.join(snapshots.select("file_id"), "file_id", "left_semi")
    curated = dedup_keep_last(conform_flu(own, keep=["file_id", "seq"]), ["file_id", *S.FLU_KEY], ["seq"], valid_key=flu_key_valid())
    values = F.map_from_entries(F.collect_list(F.struct("snapshot_no", "wili_pct")))
    keys = curated.join(snapshots, "file_id").groupBy(*S.FLU_KEY).agg(
        values.alias("held"), F.min("snapshot_no").alias("first_no"), F.first("newest_no").alias("newest_no"))
    rows = keys.select(*S.FLU_KEY, "held", "first_no", F.explode(F.sequence("first_no", "newest_no")).alias("snapshot_no"))
    value = F.try_element_at("held", F.col("snapshot_no"))
    change = F.round(value - F.try_element_at("held", F.col("snapshot_no") - 1), 3)
    return rows.join(snapshots.select("snapshot_no", "file_id"), "snapshot_no").select(
        *S.FLU_KEY, "snapshot_no", "file_id", F.map_contains_key("held", F.col("snapshot_no")).alias("present"), value.alias("wili_pct"), change.alias("wili_change"))
