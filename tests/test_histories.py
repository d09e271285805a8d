import datetime as dt

from pyspark.sql import functions as F
from fluwatch.operators.archive_match import match_records
from fluwatch.operators.forecast import forecast_wili
from fluwatch.operators.revision_history import flu_revision_history
from fluwatch.plans.curated import curated_flu
from fluwatch.session import freeze

from conftest import data_dir
from feeds import day, flu, register, stamp_time


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_revision_history_follows_each_key_over_all_snapshots(spark):
    files = register(spark, [(f, "cdc", day(2025, 5, f), f"2025050{f}_060000", stamp_time(2025, 5, f)) for f in (1, 2, 3, 4)])
    lines = flu(spark, [
        {"file_id": 1, "seq": 1, "region": "ca", "epiweek": "202401", "wili": "1.0"},
        {"file_id": 1, "seq": 2, "region": "ca", "epiweek": "202401", "wili": "1.5"},
        {"file_id": 2, "seq": 1, "region": "CA ", "epiweek": "202401", "wili": None},
        {"file_id": 2, "seq": 2, "region": "ny", "epiweek": "202401", "wili": "3"},
        # the third file came back empty
        {"file_id": 4, "seq": 1, "region": "ny", "epiweek": "202401", "wili": "2.9"},
        {"file_id": 4, "seq": 2, "region": "ny", "epiweek": "bad", "wili": "9"},
        {"file_id": 9, "seq": 1, "region": "ny", "epiweek": "202401", "wili": "9"},
    ])
    assert rows(flu_revision_history(lines, files)) == [
        (202401, "CA", 1, 1, True, 1.5, None), (202401, "CA", 2, 2, True, None, None),
        (202401, "CA", 3, 3, False, None, None), (202401, "CA", 4, 4, False, None, None),
        (202401, "NY", 2, 2, True, 3.0, None), (202401, "NY", 3, 3, False, None, None), (202401, "NY", 4, 4, True, 2.9, None),
    ]


def test_records_match_one_to_one(spark):
    fields = ["region", "wili"]
    schema = "run_date date, stamp string, region string, wili string"
    run = (day(2025, 5, 2), "20250502_060000")
    archive = [("ca", "1.50"), ("ca", "1.50"), ("ca", "1.50"), (None, "2"), ("ny", None)]
    copy = [("ca", "1.50"), ("ca", "1.50"), ("ca", "1.5"), (" ", "2"), ("ny", ""), ("CA", "7"), ("tx", "1")]
    got = match_records(*(spark.createDataFrame([(*run, *r) for r in side], schema) for side in (archive, copy)), fields)
    assert rows(got.select("state", "n_archive", "n_csv", "n_matched")) == [("CA", 3, 4, 2), ("NY", 1, 1, 1), ("TX", 0, 1, 0), (None, 1, 1, 0)]


def test_forecast_is_good_and_never_looks_ahead(spark):
    source = freeze(curated_flu(spark, data_dir("sf0.01")))
    curated, got = source.select("state", "week_ending", "wili_pct").toPandas(), forecast_wili(source).toPandas()
    before = curated.assign(week_ending=[d + dt.timedelta(28) for d in curated["week_ending"]]).rename(columns={"wili_pct": "before"})
    judged = got.merge(before, on=["state", "week_ending"]).dropna()
    assert len(judged) > 200
    errors = (judged["wili_pct"] - judged["forecast_wili_pct"]).abs().mean(), (judged["wili_pct"] - judged["before"]).abs().mean()
    assert errors[0] <= errors[1] / 2
    last = max(curated["week_ending"])
    assert set(got[got["week_ending"] > last]["week_ending"]) == {last + dt.timedelta(7 * k) for k in (1, 2, 3, 4)}

    cut = last - dt.timedelta(140)
    changed = source.withColumn("wili_pct", F.when(F.col("week_ending") > cut, 99.0).otherwise(F.col("wili_pct")))
    other = forecast_wili(changed).toPandas().merge(got, on=["state", "week_ending"])
    early = other[[d <= cut + dt.timedelta(28) for d in other["week_ending"]]]
    assert len(early) > 100 and ((early["forecast_wili_pct_x"] - early["forecast_wili_pct_y"]).abs() < 1e-9).all()


def test_forecast_of_a_state_without_earlier_years(spark):
    weeks = [("CA", day(2025, 1, 4), 2.0), ("CA", day(2025, 2, 1), 4.0), ("NY", day(2025, 2, 1), None)]
    schema = "state string, week_ending date, wili_pct double"
    got = {(r.state, str(r.week_ending)): r.forecast_wili_pct for r in forecast_wili(spark.createDataFrame(weeks, schema)).collect()}
    assert got["CA", "2025-01-04"] is None and got["CA", "2025-02-01"] == 2.0 and got["CA", "2025-03-01"] == 4.0 and got["NY", "2025-03-01"] is None
    assert forecast_wili(spark.createDataFrame([], schema)).count() == 0
