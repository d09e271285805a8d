"""The star schema as DataFrame builders: staging, dimensions, facts, views, checks.

Dimensions only grow: new codes and dates are found with an anti-join
against the existing rows and get ids above the current maximum, so ids
never change across loads.  Facts are rebuilt from staging on every load by
equi-joins to the dimensions.  Spark broadcasts these while they are under its
broadcast threshold.

Fact ids pack the three foreign keys into one BIGINT,
``date_id * 10**10 + location_id * 10**3 + source_id``, which is unique
without a global numbering pass while location ids stay under 10**7; beyond
that the primary-key check would find shared ids.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas as S

DATE_ID_FACTOR = 10**10
LOCATION_ID_FACTOR = 10**3


def staging_flu(curated_flu: DataFrame) -> DataFrame:
    """stg_flu_weekly: exactly the curated flu rows."""
    return curated_flu.select(*S.FLU_WEEKLY.fieldNames())


def staging_hospital(curated_hospital: DataFrame) -> DataFrame:
    """stg_hospital_daily: the curated hospital rows, first five columns."""
    return curated_hospital.select(*S.STAGING_HOSPITAL_COLUMNS)


def max_id(existing: DataFrame, id_column: str) -> int:
    """The greatest id of a dimension, 0 when empty (one scalar)."""
    return existing.agg(F.coalesce(F.max(id_column), F.lit(0)).alias("m")).first()["m"]


def assign_surrogate_keys(new_codes: DataFrame, existing: DataFrame, code: str, id_column: str) -> DataFrame:
    """Give new codes distinct INT ids above every existing id.

    ``new_codes`` must already exclude existing codes.  Numbering follows the
    code order with one window over the new codes only; their number is
    bounded by the new states or calendar days of one load.
    """
    start = max_id(existing, id_column)
    order = Window.orderBy(F.col(code).asc())
    return new_codes.select(code, (F.lit(start) + F.row_number().over(order)).cast("int").alias(id_column))


def seed_dim_source(dim_source: DataFrame) -> DataFrame:
    """New dim_source rows: the two feed sources, unless their code exists."""
    spark = dim_source.sparkSession
    wanted = spark.createDataFrame(S.SOURCE_ROWS, "source_code string, source_name string")
    new = wanted.join(dim_source.select("source_code"), "source_code", "left_anti")
    ids = assign_surrogate_keys(new.select("source_code"), dim_source, "source_code", "source_id")
    return new.join(ids, "source_code").select("source_id", "source_code", "source_name")


def new_locations(dim_location: DataFrame, stg_flu: DataFrame, stg_hospital: DataFrame) -> DataFrame:
    """New dim_location rows for states of either stage not yet present."""
    codes = (
        stg_flu.select(F.col("state").alias("state_code"))
        .unionByName(stg_hospital.select(F.col("state").alias("state_code")))
        .filter(F.col("state_code").isNotNull())
        .distinct()
        .join(dim_location.select("state_code"), "state_code", "left_anti")
    )
    return assign_surrogate_keys(codes, dim_location, "state_code", "location_id").select("location_id", "state_code")


def new_dates(dim_date: DataFrame, stg_flu: DataFrame, stg_hospital: DataFrame) -> DataFrame:
    """New dim_date rows for observed dates not yet present.

    Flu week endings carry their epiweek; hospital dates carry null.  When a
    date is in both stages of one load, the flu epiweek wins; a date that is
    already in the dimension keeps its row, null epiweek included.
    """
    flu = stg_flu.select(F.col("week_ending").alias("full_date"), F.col("epiweek"))
    hospital = stg_hospital.select(F.col("report_date").alias("full_date"), F.lit(None).cast("int").alias("epiweek"))
    candidates = (
        flu.unionByName(hospital)
        .filter(F.col("full_date").isNotNull())
        .groupBy("full_date")
        .agg(F.max("epiweek").alias("epiweek"))
        .join(dim_date.select("full_date"), "full_date", "left_anti")
    )
    return candidates.select(
        F.date_format("full_date", "yyyyMMdd").cast("int").alias("date_id"),
        "full_date",
        "epiweek",
        F.year("full_date").alias("year"),
        F.month("full_date").alias("month"),
    )


def fact_id(date_id, location_id, source_id):
    return (
        date_id.cast("bigint") * F.lit(DATE_ID_FACTOR)
        + location_id.cast("bigint") * F.lit(LOCATION_ID_FACTOR)
        + source_id.cast("bigint")
    )


def source_id_of(dim_source: DataFrame, code: str) -> int:
    row = dim_source.filter(F.col("source_code") == code).select("source_id").first()
    if row is None:
        raise LookupError(f"dim_source has no row for {code!r}")
    return row.source_id


def _keyed(stage: DataFrame, date_column: str, dim_date: DataFrame, dim_location: DataFrame) -> DataFrame:
    dates = dim_date.select(F.col("full_date").alias(date_column), "date_id")
    places = dim_location.select(F.col("state_code").alias("state"), "location_id")
    return stage.join(dates, date_column, "inner").join(places, "state", "inner")


def build_fact_flu(stg_flu: DataFrame, dim_date: DataFrame, dim_location: DataFrame, dim_source: DataFrame) -> DataFrame:
    """fact_flu_weekly from stg_flu_weekly; rows matching no dimension drop out."""
    sid = source_id_of(dim_source, S.FLU_SOURCE_CODE)
    keyed = _keyed(stg_flu, "week_ending", dim_date, dim_location).withColumn("source_id", F.lit(sid).cast("int"))
    return keyed.select(
        fact_id(F.col("date_id"), F.col("location_id"), F.col("source_id")).alias("flu_fact_id"),
        "date_id", "location_id", "source_id", "ili_pct", "wili_pct", "ili_cases", "patient_visits",
    )


def build_fact_hospital(
    stg_hospital: DataFrame, dim_date: DataFrame, dim_location: DataFrame, dim_source: DataFrame
) -> DataFrame:
    """fact_hospital_daily from stg_hospital_daily."""
    sid = source_id_of(dim_source, S.HOSPITAL_SOURCE_CODE)
    keyed = _keyed(stg_hospital, "report_date", dim_date, dim_location).withColumn("source_id", F.lit(sid).cast("int"))
    return keyed.select(
        fact_id(F.col("date_id"), F.col("location_id"), F.col("source_id")).alias("hospital_fact_id"),
        "date_id", "location_id", "source_id", "inpatient_beds", "inpatient_beds_used", "bed_utilization_pct",
    )


def _violations(table: str, rule: str, n) -> DataFrame:
    return n.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("n").cast("bigint").alias("n_violations"))


def _shared_or_null(df: DataFrame, table: str, rule: str, columns: Sequence[str], null_counts: bool) -> DataFrame:
    """Rows whose key is null (when ``null_counts``) or shared with another row."""
    cols = list(columns)
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    bad = F.when(F.col("_null"), F.col("_n") if null_counts else F.lit(0)).when(F.col("_n") > 1, F.col("_n"))
    return _violations(table, rule, grouped.agg(F.coalesce(F.sum(bad), F.lit(0)).alias("n")))


def _count_broken(df: DataFrame, table: str, **rules: Column) -> DataFrame:
    """How many rows break each of ``rules``, counted in one pass."""
    counts = df.agg(*[F.count_if(broken).alias(rule) for rule, broken in rules.items()])
    each = [F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("n_violations")) for rule in rules]
    return counts.select(F.lit(table).alias("table_name"), F.inline(F.array(*each)))


def _fact_checks(fact: DataFrame, table: str, id_column: str, dims: dict[str, DataFrame]) -> list[DataFrame]:
    fks = ["date_id", "location_id", "source_id"]
    out = [
        _shared_or_null(fact, table, "primary_key", [id_column], True),
        _shared_or_null(fact, table, "unique", fks, False),
    ]
    # A row breaks the foreign-key rule when any of its keys has no
    # dimension row; each dimension is joined once as a marker.
    marked = fact
    misses = []
    for col, dim in dims.items():
        marker = dim.select(col).distinct().withColumn(f"_has_{col}", F.lit(True))
        marked = marked.join(marker, col, "left")
        misses.append(F.col(col).isNotNull() & F.col(f"_has_{col}").isNull())
    no_key = [F.col(c).isNull() for c in fks]
    return out + [_count_broken(marked, table, not_null=reduce(or_, no_key), foreign_key=reduce(or_, misses))]


def check_constraints(
    stg_flu: DataFrame,
    stg_hospital: DataFrame,
    dim_source: DataFrame,
    dim_location: DataFrame,
    dim_date: DataFrame,
    fact_flu: DataFrame,
    fact_hospital: DataFrame,
) -> DataFrame:
    """One row per table and applicable rule with its number of violating rows."""
    dims = {"date_id": dim_date, "location_id": dim_location, "source_id": dim_source}
    parts = [
        _shared_or_null(dim_source, "dim_source", "primary_key", ["source_id"], True),
        _shared_or_null(dim_source, "dim_source", "unique", ["source_code"], False),
        _count_broken(
            dim_source, "dim_source",
            not_null=F.col("source_code").isNull() | F.col("source_name").isNull(),
            length=F.coalesce(F.length("source_code") > S.SOURCE_CODE_MAX, F.lit(False))
            | F.coalesce(F.length("source_name") > S.SOURCE_NAME_MAX, F.lit(False)),
        ),
        _shared_or_null(dim_location, "dim_location", "primary_key", ["location_id"], True),
        _shared_or_null(dim_location, "dim_location", "unique", ["state_code"], False),
        _count_broken(
            dim_location, "dim_location", not_null=F.col("state_code").isNull(), length=long_state(F.col("state_code"))
        ),
        _shared_or_null(dim_date, "dim_date", "primary_key", ["date_id"], True),
        _shared_or_null(dim_date, "dim_date", "unique", ["full_date"], False),
        _count_broken(dim_date, "dim_date", not_null=F.col("full_date").isNull()),
        _count_broken(stg_flu, "stg_flu_weekly", length=long_state(F.col("state"))),
        _count_broken(stg_hospital, "stg_hospital_daily", length=long_state(F.col("state"))),
    ]
    parts += _fact_checks(fact_flu, "fact_flu_weekly", "flu_fact_id", dims)
    parts += _fact_checks(fact_hospital, "fact_hospital_daily", "hospital_fact_id", dims)
    return reduce(lambda a, b: a.unionByName(b), parts)


def long_state(c):
    """True for a state code over the length limit (null is not too long)."""
    return F.coalesce(F.length(c) > S.STATE_CODE_MAX, F.lit(False))


def union_dimension(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    return existing.unionByName(new_rows.select(*existing.columns))


def empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)
