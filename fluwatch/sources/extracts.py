"""The request filters of the two feeds, applied to landed lines.

The flu API takes a list of regions and an inclusive epiweek range; the
hospital extract takes a row limit over lines ordered newest date first.
Applying them to landed data reproduces a narrower fetch without a network
call.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import parse_day, strip_ws
from ..operators.cleaning import epiweek_code
from ..session import freeze

# Request defaults of the flu feed: regions and epiweek range.
DEFAULT_FLU_REGIONS = ["ca", "ny", "tx", "il", "fl"]
DEFAULT_FLU_EPIWEEKS = "202448-202518"
# Row limit of the hospital extract.
DEFAULT_HOSPITAL_LIMIT = 25000


def parse_epiweek_range(spec: str) -> tuple[int, int]:
    """``"YYYYWW-YYYYWW"`` -> (first, last), inclusive."""
    lo, hi = (int(p) for p in spec.split("-", 1))
    if lo > hi:
        raise ValueError(f"empty epiweek range {spec!r}")
    return lo, hi


def select_flu_extract(
    lines: DataFrame, regions: Sequence[str] = tuple(DEFAULT_FLU_REGIONS), epiweeks: str = DEFAULT_FLU_EPIWEEKS
) -> DataFrame:
    """Lines of the requested regions (any case, padded) within the epiweek range."""
    lo, hi = parse_epiweek_range(epiweeks)
    region = F.lower(strip_ws("region"))
    week = epiweek_code(F.col("epiweek"))
    return lines.filter(region.isin([r.lower() for r in regions]) & week.between(lo, hi))


def select_recent_hospital(lines: DataFrame, limit: int = DEFAULT_HOSPITAL_LIMIT) -> DataFrame:
    """The newest ``limit`` lines by day (unparseable last), then state, then seq, in that order.

    Counting lines per day finds the day at which the limit is reached.  Newer days
    are kept whole, and only the lines of that one day are ranked.
    """
    keyed = lines.withColumn("_day", parse_day("date"))
    newer_days = Window.orderBy(F.col("_day").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    days = keyed.groupBy("_day").count().withColumn("_newer", F.coalesce(F.sum("count").over(newer_days), F.lit(0)))
    cut = days.filter(F.col("_newer") < limit).orderBy(F.col("_newer").desc()).first()
    if cut is None:
        return lines.limit(0)
    within = [F.col("state").asc_nulls_last(), F.col("seq").asc()]
    newer = F.col("_day").isNotNull() if cut["_day"] is None else F.col("_day") > F.lit(cut["_day"])
    last = keyed.filter(F.col("_day").eqNullSafe(F.lit(cut["_day"]).cast("date")))
    if cut["_newer"] + cut["count"] > limit:
        last = last.orderBy(*within).limit(limit - cut["_newer"])
    kept = freeze(keyed.filter(newer).unionByName(last))
    return kept.orderBy(F.col("_day").desc_nulls_last(), *within).drop("_day")
