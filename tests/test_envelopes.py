import json
from fluwatch.sources.extracts import parse_epiweek_range, select_flu_extract, select_recent_hospital

from feeds import flu, hospital

# Made-up API payloads for the tests, including a cut-off one.
PAYLOADS = [
    (1, '{"epidata":[{"region":"  ca ","epiweek":202401,"wili":1.50000,"ili":1e3,"num_ili":null},'
        '{"region":"ny","wili":"x","extra":[1,2]}],"result":1,"message":"success"}'),
    (2, '{"result":-2,"message":"no results"}'),
    (3, '{"message":"database error","epidata":[]}'),
    (4, '{"result":1,"message":"success","epidata":[]}'),
    (5, '{"epidata":[{"region":"ca","wili":1.5'),
    (6, '[1, 2, 3]'),
    (7, '{"result":1,"epidata":[{"region":"fl"}]}'),
]


def responses(spark):
    return spark.createDataFrame(PAYLOADS, "response_id long, payload string")


def test_select_flu_extract(spark):
    lines = flu(spark, [
        {"seq": 1, "region": " AAA00\t", "epiweek": "202448"},
        {"seq": 2, "region": "aaa00", "epiweek": "202447"},
        {"seq": 3, "region": "aab07", "epiweek": "202518.0"},
        {"seq": 4, "region": "zzz99", "epiweek": "202450"},
        {"seq": 5, "region": None, "epiweek": "202450"},
        {"seq": 6, "region": "aaa01", "epiweek": "bad"},
    ])
    kept = sorted(r.seq for r in select_flu_extract(lines, ["aaa00", "aaa01", "aab07"], "202448-202518").collect())
    assert kept == [1, 3]
    assert parse_epiweek_range("202448-202518") == (202448, 202518)


def test_select_recent_hospital(spark):
    lines = hospital(spark, [
        {"seq": 1, "state": "b", "date": "2024-01-02"},
        {"seq": 2, "state": "a", "date": "2024-01-02"},
        {"seq": 3, "state": None, "date": "2024-01-02"},
        {"seq": 4, "state": "a", "date": "bad"},
        {"seq": 5, "state": "a", "date": "2024-01-03T00:00:00.000"},
    ])
    got = [r.seq for r in select_recent_hospital(lines, 4).collect()]
    assert got == [5, 2, 1, 3]


def test_recent_hospital_ranks_only_the_last_day(spark):
    dates = ["2024-01-03", "2024-01-02", "2024-01-02T00:00:00.000", "2024-01-01", "bad", None]
    rows = [{"seq": i, "state": "ab"[i % 2], "date": d} for i, d in enumerate(dates * 2)]
    day = {d: d[:10] if d and d != "bad" else "" for d in dates}
    order = sorted(rows, key=lambda r: (r["state"], r["seq"]))
    order.sort(key=lambda r: day[r["date"]], reverse=True)
    for limit in (0, 1, 2, 4, 7, 8, 9, 12, 50):
        got = [r.seq for r in select_recent_hospital(hospital(spark, rows), limit).collect()]
        assert got == [r["seq"] for r in order[:limit]]
    assert select_recent_hospital(hospital(spark, []), 5).count() == 0
