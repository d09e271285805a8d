import pytest

from fluwatch.plans.daily import RunReport, StageFailed, run_stage


def test_stage_retries_then_succeeds():
    calls, waits = [], []

    def flaky():
        calls.append(1)
        if len(calls) < 3:
            raise RuntimeError("transient")
        return "done"

    report = RunReport()
    assert run_stage("land", flaky, report, retries=2, delay_seconds=600, sleep=waits.append) == "done"
    assert waits == [600, 600]
    assert report.rows[0][:3] == ("land", 3, "ok")


def test_stage_gives_up_after_retries():
    report = RunReport()
    with pytest.raises(StageFailed):
        run_stage("load", lambda: 1 / 0, report, retries=2, delay_seconds=1, sleep=lambda s: None)
    assert report.rows[0][:3] == ("load", 3, "failed")


def test_daily_run_end_to_end(spark):
    import uuid

    from fluwatch.plans import daily
    from fluwatch.plans import warehouse as WH
    from fluwatch.session import new_run_dir
    from fluwatch.sources.tables import FeedTables

    from conftest import data_dir

    tables = FeedTables(spark, data_dir("sf0.001"))
    out = new_run_dir(spark, "test-daily")
    wh = WH.Warehouse(spark, f"{out}/warehouse", prefix=f"d{uuid.uuid4().hex[:8]}_")
    WH.create_warehouse(wh)
    WH.restore_dimensions(wh, tables.loc_dim_prior, tables.date_dim_prior)
    report = daily.daily_refresh_run(spark, tables, out, wh, retries=0, delay_seconds=0)
    stages = [r[0] for r in report.rows if not r[0].startswith("count:")]
    assert stages == ["land_flu", "land_hospital", "curate_flu", "curate_hospital", "validate", "load_warehouse"]
    assert all(r[2] == "ok" for r in report.rows)
    counts = {r[0][len("count:"):]: int(r[4]) for r in report.rows if r[0].startswith("count:")}
    assert counts["fact_flu_weekly"] == counts["stg_flu_weekly"] > 0
    assert counts["analytics_hospital_daily"] == counts["stg_hospital_daily"] > 0
