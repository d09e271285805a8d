import datetime as dt

import pytest

from fluwatch.plans import incremental as I
from fluwatch.plans import warehouse as WH

from test_warehouse import SAT, first_load, flu, flu_rows, hosp, hospital_rows, new_warehouse


def contents(wh):
    tables = [wh.fact_flu, wh.fact_hospital, wh.dim_date, wh.dim_location, wh.dim_source, wh.view_flu, wh.view_hospital]
    return [sorted(map(tuple, wh.table(t).collect()), key=str) for t in tables]


def second_load(spark):
    f = flu_rows(spark, [flu(SAT, "CA", None, 202401), flu(SAT, "TX", 3.0, 202401)])
    h = hospital_rows(spark, [hosp(dt.date(2024, 1, 5), "CA", 50, 100), hosp(dt.date(2024, 1, 13), "NY", 11, 20)])
    return f, h


def test_only_differences_change(spark):
    wh, reloaded = new_warehouse(spark), new_warehouse(spark)
    for w in (wh, reloaded):
        WH.refresh(w, *first_load(spark))
    got = {tuple(r) for r in I.update(wh, *second_load(spark)).collect()}
    week = dt.date(2024, 1, 13)
    none = (None,) * 3
    assert got == {
        ("flu_weekly", SAT, "CA", "update", None, None, 1, 2, *none),
        ("flu_weekly", SAT, "TX", "insert", 3.0, 3.0, 1, 2, *none),
        ("flu_weekly", week, "NY", "delete", None, None, None, None, *none),
        ("hospital_daily", week, "NY", "update", None, None, None, None, 20, 11, 55.0),
    }
    WH.refresh(reloaded, *second_load(spark))
    assert contents(wh) == contents(reloaded)
    assert I.update(wh, *second_load(spark)).count() == 0
    assert contents(wh) == contents(reloaded)


def test_an_empty_snapshot_changes_nothing(spark):
    wh = new_warehouse(spark)
    f, h = first_load(spark)
    assert {r.action for r in I.update(wh, f, h.limit(0), allow_empty=True).collect()} == {"insert"}
    before = contents(wh)
    with pytest.raises(I.NoCuratedRows):
        I.update(wh, f.limit(0), h)
    assert contents(wh) == before


def test_a_load_stopped_between_the_facts_is_completed(spark, monkeypatch):
    wh, whole = new_warehouse(spark), new_warehouse(spark)
    for w in (wh, whole):
        WH.refresh(w, *first_load(spark))
    switch = WH.point_to_versions

    def stop_halfway(warehouse, versions):
        switch(warehouse, versions[:3])
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(WH, "point_to_versions", stop_halfway)
        with pytest.raises(RuntimeError, match="stopped"):
            I.update(wh, *second_load(spark))
    assert [r.dataset for r in I.update(wh, *second_load(spark)).collect()] == ["hospital_daily"]
    I.update(whole, *second_load(spark))
    assert contents(wh) == contents(whole)
