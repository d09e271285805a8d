"""Numbering rows in a global order without funnelling them through one task."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import freeze

ROW_BITS = 33  # monotonically_increasing_id keeps the partition above these bits, the row below


def with_series_position(df: DataFrame, group: str, order: str, name: str = "position") -> DataFrame:
    """``df`` in ascending (group, order), with the 1-based place of each row in that order.

    ``(group, order)`` must be unique, as it is for a curated series (one row per state
    and period).  Rows are sorted in ranges, so a long series spreads over several tasks.
    A row's place is its place in its range plus the sizes of the ranges before, of which
    only the sizes, one number per range, pass through the driver.
    """
    # Stored first: Spark samples its input for the ranges, which would compute it twice.
    ranged = freeze(df).orderBy(F.col(group).asc(), F.col(order).asc())
    placed = freeze(ranged.withColumn("_place", F.monotonically_increasing_id()))
    part = F.shiftright("_place", ROW_BITS)
    sizes = sorted(tuple(row) for row in placed.groupBy(part.alias("part")).count().collect())
    starts = dict(zip((p for p, _ in sizes), accumulate((n for _, n in sizes), initial=1)))
    if not starts:
        return placed.withColumn(name, F.col("_place")).drop("_place")
    start = F.get(F.array(*[F.lit(starts.get(p, 0)).cast("long") for p in range(max(starts) + 1)]), part.cast("int"))
    return placed.withColumn(name, start + F.col("_place").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).drop("_place")
