import datetime as dt
import uuid

import pytest

from fluwatch import schemas as S
from fluwatch.operators import warehouse as W
from fluwatch.plans import warehouse as WH
from fluwatch.session import new_run_dir


def flu_rows(spark, rows):
    return spark.createDataFrame(rows, S.FLU_WEEKLY)


def hospital_rows(spark, rows):
    return spark.createDataFrame(rows, S.HOSPITAL_DAILY)


def new_warehouse(spark):
    wh = WH.Warehouse(spark, new_run_dir(spark, "test-warehouse"), prefix=f"t{uuid.uuid4().hex[:8]}_")
    WH.create_warehouse(wh)
    return wh


def flu(week, state, wili, epiweek):
    return (epiweek, week, state, wili, wili, 1, 2)


def hosp(day, state, used, beds):
    return (day, state, beds, used, round(100.0 * used / beds, 2), None, None, None)


SAT = dt.date(2024, 1, 6)


def first_load(spark):
    f = flu_rows(spark, [flu(SAT, "CA", 1.5, 202401), flu(dt.date(2024, 1, 13), "NY", 2.0, 202402)])
    h = hospital_rows(spark, [hosp(dt.date(2024, 1, 5), "CA", 50, 100), hosp(dt.date(2024, 1, 13), "NY", 10, 20)])
    return f, h


def locations(wh):
    return {r.state_code: r.location_id for r in wh.table(wh.dim_location).collect()}


def test_ids_survive_a_second_load(spark):
    wh = new_warehouse(spark)
    f, h = first_load(spark)
    WH.refresh(wh, f, h)
    before = locations(wh)
    f2 = flu_rows(spark, [flu(SAT, "CA", 1.7, 202401), flu(SAT, "TX", 3.0, 202401)])
    WH.refresh(wh, f2, h)
    after = locations(wh)
    assert {k: after[k] for k in before} == before
    assert after["TX"] > max(before.values())
    view = {(r.state, r.week_ending): r.wili_pct for r in wh.table(wh.view_flu).collect()}
    assert view == {("CA", SAT): 1.7, ("TX", SAT): 3.0}


def test_date_in_both_feeds_takes_flu_epiweek(spark):
    wh = new_warehouse(spark)
    f = flu_rows(spark, [flu(SAT, "CA", 1.5, 202401)])
    h = hospital_rows(spark, [hosp(SAT, "CA", 5, 10)])
    WH.refresh(wh, f, h)
    dates = {r.full_date: r for r in wh.table(wh.dim_date).collect()}
    assert dates[SAT].epiweek == 202401 and dates[SAT].date_id == 20240106
    assert (dates[SAT].year, dates[SAT].month) == (2024, 1)


def test_hospital_date_first_keeps_null_epiweek(spark):
    wh = new_warehouse(spark)
    WH.refresh(wh, flu_rows(spark, [flu(dt.date(2023, 12, 30), "CA", 1.0, 202352)]), hospital_rows(spark, [hosp(SAT, "CA", 5, 10)]))
    WH.refresh(wh, flu_rows(spark, [flu(SAT, "CA", 1.5, 202401)]), hospital_rows(spark, [hosp(SAT, "CA", 5, 10)]))
    dates = {r.full_date: r.epiweek for r in wh.table(wh.dim_date).collect()}
    assert dates[SAT] is None
    assert [r.epiweek for r in wh.table(wh.view_flu).collect()] == [None]


def test_failed_check_leaves_warehouse_unchanged(spark):
    wh = new_warehouse(spark)
    f, h = first_load(spark)
    WH.refresh(wh, f, h)
    facts = sorted(tuple(r) for r in wh.table(wh.fact_flu).collect())
    dims = sorted(tuple(r) for r in wh.table(wh.dim_location).collect())
    too_long = flu_rows(spark, [flu(SAT, "ABCDEFGHIJK", 1.0, 202401)])
    with pytest.raises(WH.ConstraintViolation):
        WH.refresh(wh, too_long, h)
    dup = flu_rows(spark, [flu(SAT, "CA", 1.0, 202401), flu(SAT, "CA", 2.0, 202401)])
    with pytest.raises(WH.ConstraintViolation):
        WH.refresh(wh, dup, h)
    assert sorted(tuple(r) for r in wh.table(wh.fact_flu).collect()) == facts
    assert sorted(tuple(r) for r in wh.table(wh.dim_location).collect()) == dims


def test_rerun_is_idempotent(spark):
    wh = new_warehouse(spark)
    f, h = first_load(spark)
    first = WH.refresh(wh, f, h)
    views = sorted(tuple(r) for r in wh.table(wh.view_hospital).collect())
    dims = sorted(tuple(r) for r in wh.table(wh.dim_location).collect())
    assert WH.refresh(wh, f, h) == first
    assert sorted(tuple(r) for r in wh.table(wh.view_hospital).collect()) == views
    assert sorted(tuple(r) for r in wh.table(wh.dim_location).collect()) == dims
    stage = sorted(tuple(r) for r in wh.table(wh.stg_hospital).collect())
    assert stage == sorted(tuple(r)[:5] for r in h.collect())
    assert views == sorted(tuple(r)[:5] + ("HHS Hospital Capacity",) for r in h.collect())


def test_constraint_rules(spark):
    stg_f = flu_rows(spark, [flu(SAT, "CA", 1.0, 202401)])
    stg_h = W.staging_hospital(hospital_rows(spark, [hosp(SAT, "CA", 1, 2)]))
    source = W.union_dimension(W.empty(spark, S.DIM_SOURCE), W.seed_dim_source(W.empty(spark, S.DIM_SOURCE)))
    loc = spark.createDataFrame([(1, "CA"), (1, "NY"), (3, None)], S.DIM_LOCATION)
    dates = spark.createDataFrame([(20240106, SAT, 202401, 2024, 1)], S.DIM_DATE)
    fact_f = W.build_fact_flu(stg_f, dates, loc, source)
    fact_h = W.build_fact_hospital(stg_h, dates, loc, source)
    orphan = spark.createDataFrame([(1, 20240107, 9, 2, 1, 1, 1.0)], S.FACT_HOSPITAL)
    got = {(r.table_name, r.rule): r.n_violations
           for r in W.check_constraints(stg_f, stg_h, source, loc, dates, fact_f, fact_h.unionByName(orphan)).collect()}
    assert got[("dim_location", "primary_key")] == 2
    assert got[("dim_location", "not_null")] == 1
    assert got[("dim_location", "unique")] == 0
    assert got[("fact_hospital_daily", "foreign_key")] == 1
    # The ids 1 and the two packed ones all differ.
    assert got[("fact_hospital_daily", "primary_key")] == 0
    assert ("stg_flu_weekly", "primary_key") not in got


def test_new_codes_get_ids_above_existing(spark):
    existing = spark.createDataFrame([(1, "KX"), (7, "AAA00")], S.DIM_LOCATION)
    stg = flu_rows(spark, [flu(SAT, "KX", 1.0, 202401), flu(SAT, "ZZ", 1.0, 202401), flu(SAT, "YY", 1.0, 202401)])
    new = W.new_locations(existing, stg, W.staging_hospital(hospital_rows(spark, [])))
    got = {r.state_code: r.location_id for r in new.collect()}
    assert set(got) == {"YY", "ZZ"} and min(got.values()) > 7 and len(set(got.values())) == 2


def test_fact_primary_key_counts_null_and_shared_ids(spark):
    source = W.union_dimension(W.empty(spark, S.DIM_SOURCE), W.seed_dim_source(W.empty(spark, S.DIM_SOURCE)))
    loc = spark.createDataFrame([(1, "CA")], S.DIM_LOCATION)
    dates = spark.createDataFrame([(20240106, SAT, 202401, 2024, 1)], S.DIM_DATE)
    rows = [(5, 20240106, 1, 1, 1, 1, 1.0), (5, 20240106, 1, 2, 1, 1, 1.0), (None, 20240106, 1, 3, 1, 1, 1.0), (6, 20240106, 1, 3, 1, 1, 1.0)]
    nullable = "hospital_fact_id long, date_id int, location_id int, source_id int, inpatient_beds int, inpatient_beds_used int, bed_utilization_pct double"
    fact = spark.createDataFrame(rows, nullable)
    stg_f, stg_h = flu_rows(spark, []), W.staging_hospital(hospital_rows(spark, []))
    got = {(r.table_name, r.rule): r.n_violations
           for r in W.check_constraints(stg_f, stg_h, source, loc, dates, W.empty(spark, S.FACT_FLU), fact).collect()}
    assert got[("fact_hospital_daily", "primary_key")] == 3
    assert got[("fact_hospital_daily", "unique")] == 2


def test_empty_feed_leaves_the_warehouse_as_it_was(spark):
    wh = new_warehouse(spark)
    f, h = first_load(spark)
    WH.refresh(wh, f, h)
    tables = [wh.fact_flu, wh.fact_hospital, wh.stg_flu, wh.stg_hospital, wh.dim_date, wh.dim_location]
    before = [sorted(map(tuple, wh.table(t).collect()), key=str) for t in tables]
    with pytest.raises(WH.EmptyView):
        WH.refresh(wh, f, h.limit(0))
    assert [sorted(map(tuple, wh.table(t).collect()), key=str) for t in tables] == before
