"""Warehouse jobs over the landed tables.

The builder jobs (dimension upserts, surrogate keys, facts, constraint
checks) return DataFrames computed from the curated tables and the
dimension rows of the earlier load (``loc_dim_prior``, ``date_dim_prior``)
without writing.  The load jobs (staging, refresh, views, counts, smoke
test) run a real load into a fresh warehouse under the session's output
root whose dimensions start from those earlier rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import warehouse as W
from ..operators.cleaning import conform_flu, conform_hospital, flu_key_valid, hospital_key_valid
from ..session import freeze, new_run_dir
from ..sources.csv_feeds import scan_curated_csv
from ..sources.snapshots import latest_lines
from ..sources.tables import FeedTables
from .curated import curated_flu, curated_hospital
from .validation import raise_on_findings, validate_exports
from .curation_jobs import CurationPaths, run_curate_flu, run_curate_hospital
from .landed import stack_datasets
from . import warehouse as WH


def _prior(spark: SparkSession, root: str):
    t = FeedTables(spark, root)
    loc = t.loc_dim_prior.select(*[F.col(f.name).cast(f.dataType) for f in S.DIM_LOCATION.fields])
    dates = t.date_dim_prior.select(*[F.col(f.name).cast(f.dataType) for f in S.DIM_DATE.fields])
    return loc, dates


def _stages(spark: SparkSession, root: str):
    """Both staging tables, frozen because every check reads them."""
    return freeze(W.staging_flu(curated_flu(spark, root))), freeze(W.staging_hospital(curated_hospital(spark, root)))


def _seen(lines: DataFrame, kept: Column, *columns: str) -> DataFrame:
    """Distinct ``columns`` of the lines whose key curation keeps, a list as short as the dimension."""
    return lines.groupBy(*columns).agg(F.max(kept).alias("_kept")).filter("_kept").select(*columns)


def _new_locations(spark: SparkSession, root: str, known: DataFrame) -> DataFrame:
    t = FeedTables(spark, root)
    flu = _seen(conform_flu(latest_lines(t, S.FLU_SOURCE)), flu_key_valid(), "state")
    hospital = _seen(conform_hospital(latest_lines(t, S.HOSPITAL_SOURCE)), hospital_key_valid(), "state")
    return W.new_locations(known, flu, hospital)


def _new_dates(spark: SparkSession, root: str, known: DataFrame) -> DataFrame:
    t = FeedTables(spark, root)
    flu = _seen(conform_flu(latest_lines(t, S.FLU_SOURCE)), flu_key_valid(), "week_ending", "epiweek")
    hospital = _seen(conform_hospital(latest_lines(t, S.HOSPITAL_SOURCE)), hospital_key_valid(), "report_date")
    return W.new_dates(known, flu, hospital)


def _fail_long_codes(df: DataFrame, column: str) -> DataFrame:
    too_long = F.length(column) > S.STATE_CODE_MAX
    msg = F.concat(F.lit(f"{column} longer than {S.STATE_CODE_MAX} characters: "), F.col(column))
    return df.withColumn(column, F.when(too_long, F.raise_error(msg).cast("string")).otherwise(F.col(column)))


def upsert_dim_location(spark: SparkSession, root: str) -> DataFrame:
    """The location dimension after adding the new states of both stages."""
    loc, _ = _prior(spark, root)
    return W.union_dimension(loc, _fail_long_codes(_new_locations(spark, root, loc), "state_code"))


def assign_surrogate_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ids given to new location codes."""
    loc, _ = _prior(spark, root)
    return _new_locations(spark, root, loc).select("state_code", "location_id")


def upsert_dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The date dimension after adding newly observed dates."""
    _, dates = _prior(spark, root)
    return W.union_dimension(dates, _new_dates(spark, root, dates))


def _dimensions(spark: SparkSession, root: str):
    loc, dates = _prior(spark, root)
    source = W.empty(spark, S.DIM_SOURCE)
    dim_source = W.union_dimension(source, freeze(W.seed_dim_source(source)))
    dim_location = W.union_dimension(loc, freeze(_new_locations(spark, root, loc)))
    dim_date = W.union_dimension(dates, freeze(_new_dates(spark, root, dates)))
    return dim_source, dim_location, dim_date


def build_fact_flu(spark: SparkSession, root: str) -> DataFrame:
    dim_source, dim_location, dim_date = _dimensions(spark, root)
    return W.build_fact_flu(W.staging_flu(curated_flu(spark, root)), dim_date, dim_location, dim_source)


def build_fact_hospital(spark: SparkSession, root: str) -> DataFrame:
    dim_source, dim_location, dim_date = _dimensions(spark, root)
    return W.build_fact_hospital(W.staging_hospital(curated_hospital(spark, root)), dim_date, dim_location, dim_source)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Rule violations of the staging, dimension and fact rows a load would write."""
    stg_flu, stg_hospital = _stages(spark, root)
    dim_source, dim_location, dim_date = _dimensions(spark, root)
    fact_flu = freeze(W.build_fact_flu(stg_flu, dim_date, dim_location, dim_source))
    fact_hospital = freeze(W.build_fact_hospital(stg_hospital, dim_date, dim_location, dim_source))
    return W.check_constraints(stg_flu, stg_hospital, dim_source, dim_location, dim_date, fact_flu, fact_hospital)


def fresh_warehouse(spark: SparkSession, root: str, job: str) -> WH.Warehouse:
    """A new, empty warehouse whose dimensions start from the earlier load's rows."""
    wh = WH.Warehouse(spark, new_run_dir(spark, job), prefix=f"w{uuid.uuid4().hex[:8]}_")
    WH.create_warehouse(wh)
    loc, dates = _prior(spark, root)
    WH.restore_dimensions(wh, loc, dates)
    return wh


def load_staging(spark: SparkSession, root: str) -> DataFrame:
    """Replace both staging tables; the hospital stage read back."""
    wh = fresh_warehouse(spark, root, "load_staging")
    WH.load_staging(wh, curated_flu(spark, root), curated_hospital(spark, root))
    return wh.table(wh.stg_hospital)


def _refreshed(spark: SparkSession, root: str, job: str) -> tuple[WH.Warehouse, list[tuple[str, int]]]:
    wh = fresh_warehouse(spark, root, job)
    counts = WH.refresh(wh, curated_flu(spark, root), curated_hospital(spark, root))
    return wh, counts


def refresh_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Reload the star schema; the row count of every object."""
    _, counts = _refreshed(spark, root, "refresh_warehouse")
    return WH.counts_frame(spark, counts)


def _publish(wh: WH.Warehouse, view: str, name: str) -> DataFrame:
    """Create or replace the analysts' view ``analytics.<name>`` over a loaded warehouse's ``view``."""
    wh.spark.sql("CREATE SCHEMA IF NOT EXISTS analytics")
    wh.spark.sql(f"CREATE OR REPLACE VIEW analytics.{name} AS SELECT * FROM {view}")
    return wh.spark.table(f"analytics.{name}")


def view_flu_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse and publish weekly flu as ``analytics.flu_weekly``."""
    wh, _ = _refreshed(spark, root, "view_flu_weekly")
    return _publish(wh, wh.view_flu, "flu_weekly")


def view_hospital_daily(spark: SparkSession, root: str) -> DataFrame:
    """Load the warehouse and publish daily hospital capacity as ``analytics.hospital_daily``."""
    wh, _ = _refreshed(spark, root, "view_hospital_daily")
    return _publish(wh, wh.view_hospital, "hospital_daily")


def warehouse_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the dimensions, facts and views after a load."""
    wh, _ = _refreshed(spark, root, "warehouse_counts")
    return WH.counts_frame(spark, WH.count_objects(wh, WH.SMOKE_OBJECTS))


def smoke_test_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Validate the curated exports, load, count, and fail on an empty view."""
    tables = FeedTables(spark, root)
    out = new_run_dir(spark, "smoke_test_warehouse")
    flu = run_curate_flu(spark, tables, out)
    hospital = run_curate_hospital(spark, tables, out)
    raise_on_findings(validate_exports(spark, out))
    wh = WH.Warehouse(spark, f"{out}/warehouse", prefix=f"w{uuid.uuid4().hex[:8]}_")
    WH.create_warehouse(wh)
    loc, dates = _prior(spark, root)
    WH.restore_dimensions(wh, loc, dates)
    WH.refresh(wh, flu, hospital)
    counts = WH.count_objects(wh, WH.SMOKE_OBJECTS)
    WH.require_views(counts)
    return WH.counts_frame(spark, counts)


def load_from_files(wh: WH.Warehouse, flu_path: str, hospital_path: str) -> None:
    """Load both facts from headed CSV files, be they whole exports or samples.

    A missing or empty file, or a date that does not parse, fails before the warehouse changes.
    """
    flu = scan_curated_csv(wh.spark, flu_path, S.FLU_WEEKLY)
    hospital = scan_curated_csv(wh.spark, hospital_path, S.HOSPITAL_DAILY)
    WH.refresh(wh, flu, hospital)


VIEW_COLUMNS = ["state", "epiweek", *S.FLU_WEEKLY.fieldNames()[3:], *S.HOSPITAL_DAILY.fieldNames()[2:5]]


def load_warehouse_from_exports(spark: SparkSession, root: str) -> DataFrame:
    """First load of an empty warehouse from the exported CSV files; the rows of both analyst views."""
    tables, out = FeedTables(spark, root), new_run_dir(spark, "load_warehouse_from_exports")
    run_curate_flu(spark, tables, out)
    run_curate_hospital(spark, tables, out)
    wh = WH.Warehouse(spark, f"{out}/warehouse", prefix=f"w{uuid.uuid4().hex[:8]}_")
    load_from_files(wh, *(CurationPaths(out, dataset).export for dataset in (S.FLU_DATASET, S.HOSPITAL_DATASET)))
    return stack_datasets(wh.table(wh.view_flu), wh.table(wh.view_hospital), VIEW_COLUMNS)
