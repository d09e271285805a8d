import datetime as dt

from pyspark.sql import functions as F

from fluwatch.operators.cleaning import conform_hospital, dedup_keep_last, drop_null_keys, sort_series
from fluwatch.operators.curate import curate_flu, curate_hospital
from fluwatch.operators.ordering import with_series_position

from feeds import flu, hospital


def test_hospital_keep_last_even_with_null_measure(spark):
    lines = hospital(spark, [
        {"seq": 1, "state": "ca", "date": "2024-01-01T00:00:00.000", "inpatient_beds": "100", "inpatient_beds_used": "50"},
        {"seq": 2, "state": " CA ", "date": "2024-01-01", "inpatient_beds": None, "inpatient_beds_used": "n/a"},
        {"seq": 3, "state": "ny", "date": "2024-01-01", "inpatient_beds": "1378.0", "inpatient_beds_used": "1055"},
    ])
    rows = {r.state: r for r in curate_hospital(lines).collect()}
    assert rows["CA"].inpatient_beds is None and rows["CA"].bed_utilization_pct is None
    assert rows["NY"].inpatient_beds == 1378 and rows["NY"].bed_utilization_pct == 76.56


def test_two_times_of_one_day_give_one_row(spark):
    lines = hospital(spark, [
        {"seq": 5, "state": "tx", "date": "2024-03-01T08:00:00", "inpatient_beds": "10"},
        {"seq": 9, "state": "TX", "date": "2024-03-01 17:30:00", "inpatient_beds": "20"},
    ])
    out = curate_hospital(lines).collect()
    assert len(out) == 1 and out[0].inpatient_beds == 20 and out[0].report_date == dt.date(2024, 3, 1)


def test_identical_copies_count_once(spark):
    row = {"seq": 4, "state": "KX", "date": "2024-03-01", "inpatient_beds": "7"}
    lines = hospital(spark, [row, row, {"seq": 2, "state": "KX", "date": "2024-03-01", "inpatient_beds": "3"}])
    out = curate_hospital(lines).collect()
    assert [(r.state, r.inpatient_beds) for r in out] == [("KX", 7)]


def test_flu_rules(spark):
    lines = flu(spark, [
        {"seq": 1, "region": "ca", "epiweek": "202448", "wili": "1.0155", "ili": "2.1234", "num_ili": "12.5", "num_patients": "99"},
        {"seq": 2, "region": "ca", "epiweek": "202448.0", "wili": None, "ili": "NaN", "num_ili": "13.5", "num_patients": "n/a"},
        {"seq": 3, "region": "  ", "epiweek": "202449", "wili": "1"},
        {"seq": 4, "region": "fl", "epiweek": "202554", "wili": "1"},
        {"seq": 5, "region": "\tfl", "epiweek": "bad", "wili": "1"},
        {"seq": 6, "region": "FL", "epiweek": "202501", "wili": "3.1415926", "num_ili": "1e10"},
    ])
    out = {(r.epiweek, r.state): r for r in curate_flu(lines).collect()}
    assert set(out) == {(202448, "CA"), (202501, "FL")}
    ca = out[(202448, "CA")]
    assert ca.wili_pct is None and ca.ili_pct is None and ca.ili_cases == 14 and ca.patient_visits is None
    assert ca.week_ending == dt.date(2024, 11, 30)
    fl = out[(202501, "FL")]
    assert fl.wili_pct == 3.142 and fl.ili_cases is None


def test_absent_optional_column_is_all_null(spark):
    lines = hospital(spark, [{"seq": 1, "state": "ca", "date": "2024-01-01", "inpatient_beds": "5"}])
    lines = lines.drop("previous_day_admission_adult_covid_suspected")
    out = conform_hospital(lines)
    assert dict(out.dtypes)["covid_admissions_suspected"] == "double"
    assert out.first().covid_admissions_suspected is None


def test_result_does_not_depend_on_partitioning(spark):
    rows = [{"seq": i, "state": ["KX", "ca", "ny"][i % 3] if i % 5 else "KX", "date": f"2024-01-{1 + i % 4:02d}",
             "inpatient_beds": str(100 + i), "inpatient_beds_used": str(i)} for i in range(300)]
    lines = hospital(spark, rows)
    one = sorted(tuple(r) for r in curate_hospital(lines.repartition(1)).collect())
    many = sorted(tuple(r) for r in curate_hospital(lines.repartition(7, "seq")).collect())
    assert one == many
    # the kept line is the greatest seq of each key
    brute = {}
    for r in rows:
        key = (r["state"].upper(), r["date"])
        brute[key] = max(brute.get(key, -1), r["seq"])
    kept = conform_hospital(lines).transform(lambda d: drop_null_keys(d, ["report_date", "state"]))
    got = {(r.state, r.report_date.isoformat()): r.seq for r in dedup_keep_last(kept, ["report_date", "state"]).collect()}
    assert got == brute


def test_sort_series_positions(spark):
    df = spark.createDataFrame(
        [("NY", dt.date(2024, 1, 2)), ("CA", dt.date(2024, 1, 3)), ("CA", dt.date(2024, 1, 1)), ("AK", dt.date(2023, 5, 1))],
        "state string, report_date date",
    )
    out = [(r.position, r.state, r.report_date) for r in sort_series(df, "report_date", with_position=True).collect()]
    assert [p for p, _, _ in out] == [1, 2, 3, 4]
    assert [s for _, s, _ in out] == ["AK", "CA", "CA", "NY"]
    numbered = with_series_position(df.repartition(3), "state", "report_date")
    assert sorted(r.position for r in numbered.collect()) == [1, 2, 3, 4]
    assert with_series_position(df.limit(0), "state", "report_date").count() == 0


def test_positions_of_one_long_series_over_many_tasks(spark):
    days = spark.range(5000).selectExpr("'KX' AS state", "date_add(DATE'2000-01-01', CAST((id * 7) % 5000 AS INT)) AS report_date")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # so small a table would end in one task
    try:
        numbered = with_series_position(days, "state", "report_date")
    finally:
        spark.conf.set(merging, "true")
    assert numbered.rdd.getNumPartitions() > 1
    got = [(r.position, r.report_date) for r in numbered.collect()]
    assert got == [(i + 1, dt.date(2000, 1, 1) + dt.timedelta(i)) for i in range(5000)]


def test_conform_keeps_null_keys(spark):
    lines = hospital(spark, [{"seq": 1, "state": None, "date": "bad"}])
    out = conform_hospital(lines)
    assert out.count() == 1
    assert drop_null_keys(out, ["report_date", "state"]).count() == 0
    assert out.filter(F.col("state").isNull()).count() == 1
