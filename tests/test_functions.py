import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fluwatch.functions import (
    bed_utilization,
    normalize_code,
    parse_day,
    parse_number,
    round_half_even,
    week_ending,
)
from fluwatch.operators.cleaning import epiweek_code


def one_column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_number(spark):
    values = ["12.0", "1e3", " 7 ", "abc", "NaN", "1d", "Infinity", "-inf", "1e999", "\t5\u00a0", "", None,
              "+3.5", "-.5", "1.", "0x10", "n/a", "1,000"]
    want = [12.0, 1000.0, 7.0, None, None, None, None, None, None, 5.0, None, None,
            3.5, -0.5, 1.0, None, None, None]
    assert one_column(spark, values, parse_number) == want


def test_parse_day(spark):
    values = ["2024-04-27T00:00:00.000", "2024-02-30", "2024-13-01", "2024-04-27", " 2024-04-27 ",
              "2024-04-27 10:11:12", "2024-04-27T25:00:00", "0000-01-01", "bad", "", None, "2024-4-27",
              "2024-02-29", "2023-02-29"]
    want = [dt.date(2024, 4, 27), None, None, dt.date(2024, 4, 27), dt.date(2024, 4, 27),
            dt.date(2024, 4, 27), None, None, None, None, None, None, dt.date(2024, 2, 29), None]
    assert one_column(spark, values, parse_day) == want


def test_normalize_code(spark):
    values = ["\tca", " ny ", "", "   ", None, "\u00a0tx\u3000", "aab07", "a b"]
    assert one_column(spark, values, normalize_code) == ["CA", "NY", None, None, None, "TX", "AAB07", "A B"]


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet=st.sampled_from(list("aBc \t\u00a0xY0")), max_size=8))
def test_normalize_code_laws(spark, text):
    padded = ["  " + text.upper() + "\t", text.lower(), text]
    got = one_column(spark, padded, normalize_code)
    assert got[0] == got[1] == got[2]
    again = one_column(spark, [got[0]], normalize_code)
    assert again[0] == got[0]


def test_round_half_even(spark):
    got = one_column(spark, [1.015, 0.125, 0.375, 0.625, None], lambda c: round_half_even(c, 2), "double")
    assert got == [1.01, 0.12, 0.38, 0.62, None]


def test_bed_utilization(spark):
    df = spark.createDataFrame(
        [(1055.0, 1378.0), (5.0, 0.0), (5.0, None), (120.0, 100.0), (None, 10.0)], "used double, beds double"
    )
    got = [r[0] for r in df.select(bed_utilization(F.col("used"), F.col("beds"))).collect()]
    assert got == [76.56, None, None, 120.0, None]


@pytest.mark.parametrize(
    "code,iso,mmwr",
    [
        ("202448", dt.date(2024, 11, 30), dt.date(2024, 11, 30)),
        ("202501", dt.date(2025, 1, 4), dt.date(2025, 1, 4)),
        ("202053", dt.date(2021, 1, 2), dt.date(2021, 1, 2)),
        ("202601", dt.date(2026, 1, 3), dt.date(2026, 1, 10)),
        ("202553", None, dt.date(2026, 1, 3)),
        ("202500", None, None),
        ("202554", None, None),
        (None, None, None),
        ("202448.0", dt.date(2024, 11, 30), dt.date(2024, 11, 30)),
        ("202448.5", None, None),
        ("2025-W07", None, None),
        ("bad", None, None),
        ("99", None, None),
    ],
)
def test_week_ending_examples(spark, code, iso, mmwr):
    assert one_column(spark, [code], lambda c: week_ending(epiweek_code(c), "iso")) == [iso]
    assert one_column(spark, [code], lambda c: week_ending(epiweek_code(c), "mmwr")) == [mmwr]


def _mmwr_saturday(year, week):
    jan4 = dt.date(year, 1, 4)
    first_sunday = jan4 - dt.timedelta(days=(jan4.weekday() + 1) % 7)
    sat = first_sunday + dt.timedelta(days=7 * (week - 1) + 6)
    wednesday = sat - dt.timedelta(days=3)
    return sat if wednesday.year == year else None


def _iso_saturday(year, week):
    try:
        return dt.date.fromisocalendar(year, week, 6)
    except ValueError:
        return None


def test_week_ending_all_weeks_1990_to_2040(spark):
    codes = [y * 100 + w for y in range(1990, 2041) for w in range(0, 55)]
    df = spark.createDataFrame([(c,) for c in codes], "e int")
    rows = df.select("e", week_ending(F.col("e"), "iso").alias("iso"), week_ending(F.col("e"), "mmwr").alias("mmwr"))
    for e, iso, mmwr in rows.collect():
        y, w = divmod(e, 100)
        assert iso == (_iso_saturday(y, w) if w >= 1 else None), e
        assert mmwr == (_mmwr_saturday(y, w) if 1 <= w <= 53 else None), e


def test_calendar_rejects_unknown():
    with pytest.raises(ValueError):
        week_ending(F.col("e"), "lunar")
