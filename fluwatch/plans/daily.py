"""The daily refresh: land both feeds, curate, validate, load the warehouse.

Each stage is retried twice, ten minutes apart, before the run gives up; a
stage that keeps failing stops the run so later stages never see partial
input.  Scheduling (daily at 06:00 UTC) belongs to the cluster's scheduler,
which calls ``daily_refresh``.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from .. import schemas as S
from ..session import new_run_dir
from ..sources.tables import FeedTables
from . import warehouse as WH
from .curation_jobs import write_curated_flu, write_curated_hospital
from .exports import land_feed_extracts, land_flu_responses
from .landed import newest_landed_lines
from .validation import raise_on_findings, validate_exports

log = logging.getLogger(__name__)

RETRIES = 2
RETRY_DELAY_SECONDS = 600


class StageFailed(RuntimeError):
    """Raised when a stage still fails after its retries."""


@dataclass
class RunReport:
    rows: list[tuple] = field(default_factory=list)

    def add(self, stage: str, attempts: int, status: str, seconds: float, detail: str = "") -> None:
        self.rows.append((stage, attempts, status, round(seconds, 3), detail))


def run_stage(
    name: str,
    work: Callable[[], object],
    report: RunReport,
    retries: int = RETRIES,
    delay_seconds: float = RETRY_DELAY_SECONDS,
    sleep: Callable[[float], None] = time.sleep,
):
    """Run ``work``, retrying ``retries`` times ``delay_seconds`` apart."""
    start = time.time()
    for attempt in range(1, retries + 2):
        try:
            result = work()
            report.add(name, attempt, "ok", time.time() - start)
            return result
        except Exception as e:
            log.warning("stage %s failed on attempt %d: %s", name, attempt, e)
            if attempt > retries:
                report.add(name, attempt, "failed", time.time() - start, str(e).splitlines()[0][:500])
                raise StageFailed(f"stage {name} failed after {attempt} attempts") from e
            sleep(delay_seconds)


def daily_refresh_run(
    spark: SparkSession,
    tables: FeedTables,
    out: str,
    warehouse: WH.Warehouse,
    retries: int = RETRIES,
    delay_seconds: float = RETRY_DELAY_SECONDS,
) -> RunReport:
    """One daily run into ``out`` and ``warehouse``; returns the stage report."""
    report = RunReport()

    def stage(name, work):
        return run_stage(name, work, report, retries, delay_seconds)

    landing = f"{out}/landing"
    stage("land_flu", lambda: (land_flu_responses(tables, landing), land_feed_extracts(tables, S.FLU_SOURCE, landing)))
    stage("land_hospital", lambda: land_feed_extracts(tables, S.HOSPITAL_SOURCE, landing))
    flu = stage("curate_flu", lambda: write_curated_flu(newest_landed_lines(spark, landing, S.FLU_SOURCE), out))
    hospital = stage("curate_hospital", lambda: write_curated_hospital(newest_landed_lines(spark, landing, S.HOSPITAL_SOURCE), out))
    stage("validate", lambda: raise_on_findings(validate_exports(spark, out)))
    counts = stage("load_warehouse", lambda: WH.refresh(warehouse, flu, hospital))
    for obj, n in counts:
        report.add(f"count:{obj}", 1, "ok", 0.0, str(n))
    return report


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """A daily run into fresh folders; one row per stage with its outcome."""
    out = new_run_dir(spark, "daily_refresh")
    tables = FeedTables(spark, root)
    wh = WH.Warehouse(spark, f"{out}/warehouse", prefix=f"w{uuid.uuid4().hex[:8]}_")
    WH.create_warehouse(wh)
    WH.restore_dimensions(wh, tables.loc_dim_prior, tables.date_dim_prior)
    report = daily_refresh_run(spark, tables, out, wh)
    return spark.createDataFrame(report.rows, "stage string, attempts int, status string, seconds double, detail string")
