"""Bringing a loaded warehouse up to new snapshots by their differences.

Every feed is sent whole each week.  This load compares the fact rows of the
new snapshot with those in the warehouse and keeps every row that is equal, id
included.  Kept and changed rows together are written as the table's next
version, which a reader sees whole or not at all.  A load that stopped halfway
is completed by running it again, since it then finds the remaining differences.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators.curate import curate_flu, curate_hospital
from ..session import new_run_dir
from ..sources.snapshots import newest_file_ids, snapshot_lines
from ..sources.tables import FeedTables
from . import warehouse as WH

FACT_KEY = ["date_id", "location_id", "source_id"]


class NoCuratedRows(RuntimeError):
    """Raised when a newest snapshot has no usable line; nothing has been written."""


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows to insert, update or delete, in the columns of the fact plus ``action``.

    A row to delete carries its old values; equal rows are left out.
    """
    measures = [c for c in new.columns[1:] if c not in FACT_KEY]
    pairs = old.withColumn("_old", F.lit(True)).alias("o").join(
        new.withColumn("_new", F.lit(True)).alias("n"), [F.col(f"o.{k}") == F.col(f"n.{k}") for k in FACT_KEY], "full_outer")
    differs = reduce(lambda a, b: a | b, [~F.col(f"o.{m}").eqNullSafe(F.col(f"n.{m}")) for m in measures])
    action = F.when(F.col("_old").isNull(), "insert").when(F.col("_new").isNull(), "delete").when(differs, "update")
    gone = F.col("_new").isNull()
    return pairs.select(
        *[F.when(gone, F.col(f"o.{c}")).otherwise(F.col(f"n.{c}")).alias(c) for c in new.columns], action.alias("action")
    ).filter("action IS NOT NULL")


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """The fact's rows once the changes are made."""
    kept = old.join(changes.select(*FACT_KEY), FACT_KEY, "left_anti").select(*old.columns)
    return kept.unionByName(changes.filter("action <> 'delete'").drop("action"))


def update(wh: WH.Warehouse, flu: DataFrame, hospital: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Change the fact rows that differ from the curated tables; one row per change.

    A curated table without rows stops the load unless ``allow_empty``, which
    then empties the fact.
    """
    WH.create_warehouse(wh)
    load_id, changes = uuid.uuid4().hex[:12], {}

    def change(table: str, rows: DataFrame) -> DataFrame:
        path = wh.folder("_loads", load_id, f"changes_{table.split('.')[-1]}")
        fact_changes(wh.table(table), rows).write.parquet(path)
        changes[table] = wh.spark.read.parquet(path)
        return apply_changes(wh.table(table), changes[table])

    plan = WH.plan_load(wh, flu, hospital, load_id, change)
    for name, stage in ((S.FLU_DATASET, plan.stg_flu), (S.HOSPITAL_DATASET, plan.stg_hospital)):
        if not allow_empty and stage.isEmpty():
            raise NoCuratedRows(f"the newest snapshot gives no rows of {name}")
    WH.require_valid(plan)
    WH.commit_load(wh, plan)
    return _described(wh, changes[wh.fact_flu], S.FLU_DATASET).unionByName(_described(wh, changes[wh.fact_hospital], S.HOSPITAL_DATASET))


def _described(wh: WH.Warehouse, changes: DataFrame, dataset: str) -> DataFrame:
    """Changes with their date and state; the measures are the new ones, null for a delete."""
    measures = S.FACT_FLU.fields[4:] + S.FACT_HOSPITAL.fields[4:]
    value = {m.name: F.when(F.col("action") != "delete", F.col(m.name)) if m.name in changes.columns else F.lit(None) for m in measures}
    return changes.join(wh.table(wh.dim_date), "date_id").join(wh.table(wh.dim_location), "location_id").select(
        F.lit(dataset).alias("dataset"), F.col("full_date").alias("period_date"), F.col("state_code").alias("state"), "action",
        *[value[m.name].cast(m.dataType).alias(m.name) for m in measures])


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Load each source's second-newest snapshot, then change what the newest one changed."""
    tables = FeedTables(spark, root)
    before, newest = [], []
    for source, curate in ((S.FLU_SOURCE, curate_flu), (S.HOSPITAL_SOURCE, curate_hospital)):
        ids = newest_file_ids(tables.fetch_files, source, 2)
        newest.append(curate(snapshot_lines(tables.feed(source), ids[0])))
        before.append(curate(snapshot_lines(tables.feed(source), ids[1])) if len(ids) > 1 else newest[-1].limit(0))
    wh = WH.Warehouse(spark, new_run_dir(spark, "incremental_refresh"), prefix=f"w{uuid.uuid4().hex[:8]}_")
    update(wh, *before, allow_empty=True)
    return update(wh, *newest)
