"""Epiweek codes (YYYYWW) to the Saturday that ends the week.

Two calendars are supported:

* ``iso``  - ISO 8601 weeks: Monday to Sunday, week 1 holds January 4.  The
  Saturday is the sixth day of the week.  This is the curated default.
* ``mmwr`` - public-health (MMWR) weeks: Sunday to Saturday, week 1 is the
  first such week with at least four days in the year, which is also the
  week holding January 4.  A week belongs to the year of its Wednesday.

Both are plain date arithmetic on built-in functions, so they vectorise and
never raise: a week the year lacks, or a year outside 1..9999, gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO = "iso"
MMWR = "mmwr"
CALENDARS = (ISO, MMWR)


def split_epiweek(epiweek: Column) -> tuple[Column, Column]:
    """(year, week) of an integer epiweek code."""
    return F.floor(epiweek / 100).cast("int"), F.pmod(epiweek, F.lit(100))


def week_ending(epiweek: Column, calendar: str = ISO) -> Column:
    """The Saturday ending week W of year Y for epiweek Y*100+W, or null."""
    if calendar not in CALENDARS:
        raise ValueError(f"unknown calendar {calendar!r}; expected one of {CALENDARS}")
    year, week = split_epiweek(epiweek)
    year_ok = year.between(1, 9999)
    # January 4 always lies in week 1 of both calendars.  The year is clamped
    # so make_date never sees an invalid year; the guard nulls those rows.
    jan4 = F.make_date(F.when(year_ok, year).otherwise(F.lit(2000)), F.lit(1), F.lit(4))
    if calendar == ISO:
        # weekday(): Monday=0 .. Sunday=6; Saturday is Monday + 5.
        saturday = F.date_add(jan4, (week - 1) * 7 + 5 - F.weekday(jan4))
        belongs = F.extract(F.lit("YEAROFWEEK"), saturday) == year
    else:
        # dayofweek(): Sunday=1 .. Saturday=7; Saturday is Sunday + 6.
        saturday = F.date_add(jan4, (week - 1) * 7 + 7 - F.dayofweek(jan4))
        belongs = F.year(F.date_sub(saturday, 3)) == year
    ok = epiweek.isNotNull() & year_ok & week.between(1, 53) & belongs
    return F.when(ok, saturday)
