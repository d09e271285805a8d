"""Reports and snapshot choice against answers worked out by hand."""

import pytest

from fluwatch import schemas as S
from fluwatch.plans.curation_jobs import CurationPaths
from fluwatch.plans.validation import ValidationFailed, raise_on_findings, validate_exports
from fluwatch.session import new_run_dir
from fluwatch.sources.snapshots import SnapshotNotFound, latest_snapshot, newest_file_id

from feeds import day, register, stamp_time


def flu(spark, *rows):
    """Curated weeks made up for the tests, from (state, week_ending, wili_pct)."""
    full = [(202400 + week.isocalendar().week, week, state, None, wili, None, None) for state, week, wili in rows]
    return spark.createDataFrame([dict(zip(FLU_ORDER, row)) for row in full], S.FLU_WEEKLY)


def hospital(spark, *rows):
    """Curated days made up for the tests, from (state, report_date, bed_utilization_pct)."""
    return spark.createDataFrame([{"state": s, "report_date": d, "bed_utilization_pct": u} for s, d, u in rows], S.HOSPITAL_DAILY)


FLU_ORDER = ["epiweek", "week_ending", "state", "ili_pct", "wili_pct", "ili_cases", "patient_visits"]
W1, W2, W3 = day(2024, 1, 6), day(2024, 1, 13), day(2024, 1, 20)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_newest_snapshot_goes_by_modification_time_then_path(spark):
    at = stamp_time(2024, 5, 2)
    files = register(spark, [
        (1, "hhs", day(2024, 5, 3), "20240503_060000", stamp_time(2024, 5, 1)),  # a later run, written earlier
        (2, "hhs", day(2024, 5, 1), "20240501_060000", at), (3, "hhs", day(2024, 5, 2), "20240502_060000", at),
        (4, "cdc", day(2024, 5, 1), "20240501_060000", at),
    ])
    assert {r.source: r.file_id for r in latest_snapshot(files).collect()} == {"hhs": 3, "cdc": 4}
    assert newest_file_id(files, "hhs") == 3
    with pytest.raises(SnapshotNotFound):
        newest_file_id(files, "other")


def test_planted_defects_are_counted_and_fail_the_run(spark, capsys):
    out = new_run_dir(spark, "test-validation")
    flu_rows = [("202401", "2024-01-06", "CA"), ("202401", "2024-01-06", "CA"), ("202402", "2024-02-30", "NY"), ("202403", None, None)]
    paths = CurationPaths(out, S.FLU_DATASET)
    header = S.FLU_WEEKLY.fieldNames()[:3]
    for path in (paths.export, paths.sample):
        spark.createDataFrame(flu_rows, ", ".join(f"{c} string" for c in header)).write.option("header", True).csv(path)
    found = validate_exports(spark, out)
    got = {(d, c): n for d, c, n in found if n}
    assert got == {
        (S.FLU_DATASET, "missing_columns"): 4, (S.FLU_DATASET, "invalid_dates"): 2, (S.FLU_DATASET, "duplicate_keys"): 2,
        (S.FLU_DATASET, "null_state"): 1, (S.HOSPITAL_DATASET, "missing"): 1, (S.HOSPITAL_DATASET, "missing_sample"): 1,
    }
    with pytest.raises(ValidationFailed, match="duplicate_keys=2"):
        raise_on_findings(found)
    assert f"FAILED {S.HOSPITAL_DATASET} missing: 1" in capsys.readouterr().out
