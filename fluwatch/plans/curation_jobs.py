"""The curation runs: newest snapshot -> curated table, CSV export, sample, quarantine.

A run writes under one output folder::

    <out>/curated/<dataset>/            Parquet, fixed schema
    <out>/exports/<dataset>/            headed CSV, yyyy-MM-dd dates
    <out>/samples/<dataset>_sample/     first 100 rows in curated order, one CSV
    <out>/quarantine/<dataset>/         the dropped raw lines, whole, with reasons

The curated table is computed once and written; the export, sample and
profile all read the written table, which also cuts the lineage so a lost
executor re-reads files instead of recomputing the snapshot.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S
from ..operators import quality, snapshot_compare
from ..operators.curate import curate_flu, curate_hospital
from ..session import new_run_dir
from ..sinks.csv_export import export_csv, export_sample
from ..sources.snapshots import latest_lines
from ..sources.tables import FeedTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationPaths:
    out: str
    dataset: str

    @property
    def table(self) -> str:
        return f"{self.out}/curated/{self.dataset}"

    @property
    def export(self) -> str:
        return f"{self.out}/exports/{self.dataset}"

    @property
    def sample(self) -> str:
        return f"{self.out}/samples/{self.dataset}_sample"

    @property
    def quarantine(self) -> str:
        return f"{self.out}/quarantine/{self.dataset}"


def _write_table(df: DataFrame, path: str, schema) -> DataFrame:
    df.select(*schema.fieldNames()).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def _report(curated: DataFrame, dataset: str, date_column: str) -> dict:
    row = quality.profile(curated, dataset, date_column).first()
    info = row.asDict()
    line = f"{dataset}: {info['n_rows']} rows, {info['n_states']} states, {info['first_date']} to {info['last_date']}"
    log.info(line)
    print(line)
    return info


def write_curated_flu(lines: DataFrame, out: str) -> DataFrame:
    """Curate one flu snapshot and write table, export, sample, quarantine."""
    paths = CurationPaths(out, S.FLU_DATASET)
    curated = _write_table(curate_flu(lines), paths.table, S.FLU_WEEKLY)
    export_csv(curated, paths.export)
    export_sample(curated, ["state", "week_ending"], paths.sample)
    reasons = snapshot_compare.flu_line_reasons(lines)
    snapshot_compare.rejected_whole_lines(lines, reasons, S.FLU_DATASET).write.mode("overwrite").parquet(paths.quarantine)
    _report(curated, S.FLU_DATASET, "week_ending")
    return curated


def write_curated_hospital(lines: DataFrame, out: str) -> DataFrame:
    """Curate one hospital snapshot and write table, export, sample, quarantine."""
    paths = CurationPaths(out, S.HOSPITAL_DATASET)
    curated = _write_table(curate_hospital(lines), paths.table, S.HOSPITAL_DAILY)
    export_csv(curated, paths.export)
    export_sample(curated, ["state", "report_date"], paths.sample)
    reasons = snapshot_compare.hospital_line_reasons(lines)
    snapshot_compare.rejected_whole_lines(lines, reasons, S.HOSPITAL_DATASET).write.mode("overwrite").parquet(
        paths.quarantine
    )
    _report(curated, S.HOSPITAL_DATASET, "report_date")
    return curated


def run_curate_flu(spark: SparkSession, tables: FeedTables, out: str) -> DataFrame:
    """Curate the newest flu snapshot of the feed tables."""
    return write_curated_flu(latest_lines(tables, S.FLU_SOURCE), out)


def run_curate_hospital(spark: SparkSession, tables: FeedTables, out: str) -> DataFrame:
    """Curate the newest hospital snapshot of the feed tables."""
    return write_curated_hospital(latest_lines(tables, S.HOSPITAL_SOURCE), out)


def curate_flu_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Run the flu curation into a fresh output folder; the written table."""
    return run_curate_flu(spark, FeedTables(spark, root), new_run_dir(spark, "curate_flu_weekly"))


def curate_hospital_daily(spark: SparkSession, root: str) -> DataFrame:
    """Run the hospital curation into a fresh output folder; the written table."""
    return run_curate_hospital(spark, FeedTables(spark, root), new_run_dir(spark, "curate_hospital_daily"))
