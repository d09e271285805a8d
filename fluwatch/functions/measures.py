"""Derived measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .parsing import round_half_even


def bed_utilization(used: Column, beds: Column) -> Column:
    """100 * used / beds to two places (ties to even); null for 0 or null beds.

    Not capped: a hospital reporting more used beds than beds shows over 100.
    """
    ok = beds.isNotNull() & (beds != 0) & used.isNotNull()
    return F.when(ok, round_half_even(F.lit(100.0) * used / beds, 2))
