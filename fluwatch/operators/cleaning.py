"""Cleaning steps: typed columns from feed text, key filters, keep-last dedup.

Each step is a DataFrame -> DataFrame function over column names, built from
the expressions in ``fluwatch.functions``.  Row-level steps are narrow, so a
chain of them fuses into one scan stage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas as S
from ..functions import (
    bed_utilization,
    normalize_code,
    parse_day,
    parse_number,
    round_half_even,
    to_int_exact,
    to_int_rounded,
    week_ending,
)
from ..functions.calendar import ISO

RATE_PLACES = 3


def _source(df: DataFrame, name: str, dtype: T.DataType = T.StringType()) -> Column:
    """A feed column, or an all-null column when the feed lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast(dtype)


def coerce_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace text columns by their parsed DOUBLE values (junk gives null)."""
    return df.withColumns({c: parse_number(_source(df, c)) for c in columns})


def coerce_date(df: DataFrame, column: str = "date", out: str = "report_date") -> DataFrame:
    """Add the calendar day parsed from a date or date-time text column."""
    return df.withColumn(out, parse_day(_source(df, column)))


def normalize_state(df: DataFrame, column: str, out: str = "state") -> DataFrame:
    """Add the normalised jurisdiction code of a raw code column."""
    return df.withColumn(out, normalize_code(_source(df, column)))


def epiweek_code(c: Column) -> Column:
    """Epiweek text -> INT when it is an integral number that fits INT."""
    return to_int_exact(parse_number(c))


def add_week_ending(df: DataFrame, column: str = "epiweek", calendar: str = ISO) -> DataFrame:
    """Parse the epiweek code in place and add its week-ending Saturday."""
    code = epiweek_code(_source(df, column))
    return df.withColumn(column, code).withColumn("week_ending", week_ending(F.col(column), calendar))


def round_rates(df: DataFrame, mapping: dict[str, str] | None = None, places: int = RATE_PLACES) -> DataFrame:
    """Add rounded percentages: output column -> source text column."""
    mapping = mapping or {"ili_pct": "ili", "wili_pct": "wili"}
    return df.withColumns({out: round_half_even(parse_number(_source(df, src)), places) for out, src in mapping.items()})


def add_bed_utilization(
    df: DataFrame,
    used: str = "inpatient_beds_used",
    beds: str = "inpatient_beds",
    out: str = "bed_utilization_pct",
) -> DataFrame:
    """Add 100 * used / beds, to two places, from the parsed text columns."""
    return df.withColumn(out, bed_utilization(parse_number(_source(df, used)), parse_number(_source(df, beds))))


def _finish(v: Column, how: str) -> Column:
    """A parsed number in its curated form: rounded INT, rate, or as parsed."""
    if how == "int":
        return to_int_rounded(v)
    if how == "rate":
        return round_half_even(v, RATE_PLACES)
    return v


# Parsing happens in layers: the first projection turns each text column
# into a number, day or code once; the next ones derive from those columns.
# An expensive expression used several times then stays one column instead
# of being copied into every expression that reads it.


def conform_flu(lines: DataFrame, calendar: str = ISO, keep: Sequence[str] = ("seq", "file_id")) -> DataFrame:
    """Raw flu lines -> ``keep`` columns plus the curated flu columns, typed.

    No row is dropped: lines with null keys are kept for the key filter.
    """
    keep = list(keep)
    sources = {"_epiweek": "epiweek", **{f"_{name}": src for name, (src, _) in S.FLU_CONFORM.items()}}
    parsed = lines.select(
        *keep,
        *[parse_number(_source(lines, src)).alias(alias) for alias, src in sources.items()],
        normalize_code(_source(lines, "region")).alias("state"),
    )
    coded = parsed.select(
        *keep,
        to_int_exact(F.col("_epiweek")).alias("epiweek"),
        "state",
        *[_finish(F.col(f"_{name}"), how).alias(name) for name, (_, how) in S.FLU_CONFORM.items()],
    )
    return coded.select(
        *keep, "epiweek", week_ending(F.col("epiweek"), calendar).alias("week_ending"), "state", *S.FLU_CONFORM
    )


def conform_hospital(lines: DataFrame, keep: Sequence[str] = ("seq", "file_id")) -> DataFrame:
    """Raw hospital lines -> ``keep`` columns plus the curated hospital columns."""
    keep = list(keep)
    parsed = lines.select(
        *keep,
        parse_day(_source(lines, "date")).alias("report_date"),
        normalize_code(_source(lines, "state")).alias("state"),
        *[parse_number(_source(lines, src)).alias(f"_{name}") for name, (src, _) in S.HOSPITAL_CONFORM.items()],
    )
    return parsed.select(
        *keep,
        "report_date",
        "state",
        _finish(F.col("_inpatient_beds"), "int").alias("inpatient_beds"),
        _finish(F.col("_inpatient_beds_used"), "int").alias("inpatient_beds_used"),
        bed_utilization(F.col("_inpatient_beds_used"), F.col("_inpatient_beds")).alias("bed_utilization_pct"),
        *[
            _finish(F.col(f"_{name}"), how).alias(name)
            for name, (_, how) in S.HOSPITAL_CONFORM.items()
            if name not in ("inpatient_beds", "inpatient_beds_used")
        ],
    )


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows whose key columns are all non-null."""
    return df.dropna(how="any", subset=list(keys))


def dedup_keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str] = ("seq",),
    valid_key: Column | None = None,
) -> DataFrame:
    """One row per key: the whole row that comes last in ``order``.

    The kept row wins even when its other columns are null.  This is an
    aggregate, not a window: each task first reduces its rows to one per key
    (partial aggregation), so a key that holds a large share of the data is
    collapsed before the shuffle instead of landing whole on one task.
    Exact copies tie on ``order`` and are interchangeable.

    ``valid_key`` drops the keys it marks invalid; it must be true or false
    for a whole key at once (as a null key part is).  It is applied to the
    aggregated rows, which keeps the optimizer from copying the parsing
    behind the key columns into a pre-aggregation filter.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    values = [F.col(c) for c in rest]
    if valid_key is not None:
        values.append(valid_key.alias("_valid_key"))
    last = F.max_by(F.struct(*values), F.struct(*[F.col(c) for c in order]))
    out = df.groupBy(*keys).agg(last.alias("_last"))
    if valid_key is not None:
        out = out.filter(F.col("_last._valid_key"))
    return out.select(*keys, *[F.col(f"_last.{c}").alias(c) for c in rest])


def flu_key_valid() -> Column:
    """A curated flu key: epiweek, week_ending and state all present."""
    return F.col("epiweek").isNotNull() & F.col("week_ending").isNotNull() & F.col("state").isNotNull()


def hospital_key_valid() -> Column:
    """A curated hospital key: report_date and state both present."""
    return F.col("report_date").isNotNull() & F.col("state").isNotNull()


def sort_series(df: DataFrame, date_column: str, with_position: bool = False) -> DataFrame:
    """Order a curated series by state, then date (both ascending).

    With ``with_position`` a 1-based ``position`` column numbers the rows in that order.
    """
    if with_position:
        from .ordering import with_series_position

        return with_series_position(df, "state", date_column)
    return df.orderBy(F.col("state").asc(), F.col(date_column).asc())
