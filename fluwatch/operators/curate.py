"""Curation: one clean row per key from a snapshot of raw feed lines.

Each curated table is a projection (parse every column), one aggregate
(keep the last line per key) and a filter on the aggregated keys (drop null
keys), which Spark runs as a single scan stage and a single shuffle on the
key.  Lines with a null key part only ever group with each other, so
dropping their groups after the aggregate is the same as dropping the lines
before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from .. import schemas as S
from ..functions.calendar import ISO
from .cleaning import conform_flu, conform_hospital, dedup_keep_last, flu_key_valid, hospital_key_valid

FLU_COLUMNS = S.FLU_WEEKLY.fieldNames()
HOSPITAL_COLUMNS = S.HOSPITAL_DAILY.fieldNames()


def curate_flu(lines: DataFrame, calendar: str = ISO, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Raw flu lines -> ``flu_weekly``: one row per (epiweek, state).

    Lines with a null epiweek, week_ending or state are dropped; per key the
    line last in ``order`` wins, its nulls included.
    """
    conformed = conform_flu(lines, calendar, keep=list(order))
    return dedup_keep_last(conformed, S.FLU_KEY, order, valid_key=flu_key_valid()).select(*FLU_COLUMNS)


def curate_hospital(lines: DataFrame, order: Sequence[str] = ("seq",)) -> DataFrame:
    """Raw hospital lines -> ``hospital_daily``: one row per (report_date, state).

    Timestamps are cut to days before deduplication, so the stated grain
    holds even when a feed sends several times of one day.
    """
    conformed = conform_hospital(lines, keep=list(order))
    return dedup_keep_last(conformed, S.HOSPITAL_KEY, order, valid_key=hospital_key_valid()).select(*HOSPITAL_COLUMNS)
