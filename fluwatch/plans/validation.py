"""Validation of the curated exports, read back from storage.

For each dataset every check is reported, 0 when it passes: missing,
empty, missing_columns, invalid_dates, all_dates_invalid, duplicate_keys,
null_state and missing_sample.  A missing export skips its other checks
(they report 0).  The run fails after reporting when any check fails.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..functions.parsing import is_valid_iso_day
from ..operators import quality
from ..session import new_run_dir
from ..sources.csv_feeds import read_text_csv
from ..sources.tables import FeedTables
from .curation_jobs import CurationPaths, run_curate_flu, run_curate_hospital

log = logging.getLogger(__name__)

CHECKS = [
    "missing", "empty", "missing_columns", "invalid_dates", "all_dates_invalid",
    "duplicate_keys", "null_state", "missing_sample",
]


class ValidationFailed(RuntimeError):
    """Raised after reporting when a curated export fails a check."""

    def __init__(self, findings: list[tuple]):
        self.findings = findings
        failed = [f"{d}.{c}={n}" for d, c, n in findings if n]
        super().__init__("curated validation failed: " + ", ".join(failed))


@dataclass(frozen=True)
class DatasetSpec:
    name: str
    date_column: str
    key: list[str]
    columns: list[str]


FLU_SPEC = DatasetSpec(S.FLU_DATASET, "week_ending", S.FLU_KEY, S.FLU_WEEKLY.fieldNames())
HOSPITAL_SPEC = DatasetSpec(S.HOSPITAL_DATASET, "report_date", S.HOSPITAL_KEY, S.HOSPITAL_DAILY.fieldNames())


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def check_export(spark: SparkSession, spec: DatasetSpec, export: str, sample: str) -> DataFrame:
    """The findings of one dataset's export and sample."""
    no_sample = 0 if _exists(spark, sample) else 1
    if not _exists(spark, export):
        rows = [(spec.name, c, 1 if c == "missing" else 0) for c in CHECKS if c != "missing_sample"]
        return quality.constant_findings(spark, rows + [(spec.name, "missing_sample", no_sample)])
    df = read_text_csv(spark, export)
    absent = [c for c in spec.columns if c not in df.columns]
    date = F.col(spec.date_column) if spec.date_column in df.columns else F.lit(None).cast("string")
    valid = F.coalesce(is_valid_iso_day(date), F.lit(False))
    state = F.col("state") if "state" in df.columns else None
    agg = df.agg(
        F.lit(0).alias("missing"),
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("empty"),
        F.lit(len(absent)).alias("missing_columns"),
        F.count_if(~valid).alias("invalid_dates"),
        F.when(F.count_if(valid) == 0, 1).otherwise(0).alias("all_dates_invalid"),
        (F.count_if(state.isNull()) if state is not None else F.lit(0)).alias("null_state"),
        F.lit(no_sample).alias("missing_sample"),
    )
    counts = agg.first().asDict()
    if all(k in df.columns for k in spec.key):
        counts["duplicate_keys"] = quality.duplicate_key_lines(df, spec.key).first()["dups"]
    else:
        counts["duplicate_keys"] = 0
    return quality.constant_findings(spark, [(spec.name, c, int(counts[c])) for c in CHECKS])


def validate_exports(spark: SparkSession, out: str) -> list[tuple]:
    """Findings of both curated exports under a curation output folder."""
    frames = []
    for spec in (FLU_SPEC, HOSPITAL_SPEC):
        paths = CurationPaths(out, spec.name)
        frames.append(check_export(spark, spec, paths.export, paths.sample))
    findings = frames[0].unionByName(frames[1])
    return [(r.dataset, r.check, r.n_failed) for r in findings.collect()]


def raise_on_findings(findings: list[tuple]) -> None:
    """Report every finding, then fail when any check failed."""
    for d, c, n in findings:
        log.info("validate %s %s: %d", d, c, n)
        if n:
            print(f"FAILED {d} {c}: {n}")
    if any(n for _, _, n in findings):
        raise ValidationFailed(findings)
    print("validation passed: " + ", ".join(sorted({d for d, _, _ in findings})))


def validate_curated(spark: SparkSession, root: str) -> DataFrame:
    """Curate both feeds, validate the exports read back, fail on any finding."""
    tables = FeedTables(spark, root)
    out = new_run_dir(spark, "validate_curated")
    run_curate_flu(spark, tables, out)
    run_curate_hospital(spark, tables, out)
    findings = validate_exports(spark, out)
    raise_on_findings(findings)
    return quality.constant_findings(spark, findings)
