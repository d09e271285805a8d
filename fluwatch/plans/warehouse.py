"""Loading the star schema into Spark's catalog.

Four schemas hold the warehouse: staging, dimensions, facts and analytics.
A load runs in this order, and nothing visible changes until every check
has passed:

1. create any missing schema or table;
2. stage both curated tables into new version folders (written once, read
   back);
3. work out the new dimension rows and freeze them in the load folder;
4. build both facts from the staged rows and all dimension rows, into a new
   versioned folder of each fact;
5. check keys, uniqueness, not-null, foreign keys and lengths; stop on any
   violation;
6. append the new dimension rows, point each staging and fact table at its
   new version, and create or replace the two views.

Dimension ids are appended only, so a rerun after a failure finds no new
rows and rebuilds the same facts.  Each staging and fact version is
written once and never modified; a table switches versions by changing its
location, so a reader sees the old or the new rows, never half-written ones.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..operators import warehouse as W

log = logging.getLogger(__name__)


class ConstraintViolation(RuntimeError):
    """Raised when a load breaks a warehouse rule; nothing has been written."""

    def __init__(self, violations: list[tuple]):
        self.violations = violations
        super().__init__("warehouse load stopped: " + ", ".join(f"{t}.{r}={n}" for t, r, n in violations if n))


class EmptyView(RuntimeError):
    """Raised when an analyst view has no rows or cannot be read."""


@dataclass(frozen=True)
class Warehouse:
    """Where a warehouse lives: a data folder and an optional schema prefix."""

    spark: SparkSession
    location: str
    prefix: str = ""

    def schema(self, name: str) -> str:
        return f"{self.prefix}{name}"

    def name(self, schema: str, table: str) -> str:
        return f"{self.schema(schema)}.{table}"

    @property
    def stg_flu(self) -> str:
        return self.name("staging", "stg_flu_weekly")

    @property
    def stg_hospital(self) -> str:
        return self.name("staging", "stg_hospital_daily")

    @property
    def dim_source(self) -> str:
        return self.name("dimensions", "dim_source")

    @property
    def dim_location(self) -> str:
        return self.name("dimensions", "dim_location")

    @property
    def dim_date(self) -> str:
        return self.name("dimensions", "dim_date")

    @property
    def fact_flu(self) -> str:
        return self.name("facts", "fact_flu_weekly")

    @property
    def fact_hospital(self) -> str:
        return self.name("facts", "fact_hospital_daily")

    @property
    def view_flu(self) -> str:
        return self.name("analytics", "flu_weekly")

    @property
    def view_hospital(self) -> str:
        return self.name("analytics", "hospital_daily")

    def folder(self, *parts: str) -> str:
        return "/".join([self.location.rstrip("/"), *parts])

    def table(self, name: str) -> DataFrame:
        return self.spark.table(name)


STAGING_DDL = {
    "stg_flu_weekly": (
        "epiweek INT, week_ending DATE, state VARCHAR(10), ili_pct DOUBLE, wili_pct DOUBLE, "
        "ili_cases INT, patient_visits INT"
    ),
    "stg_hospital_daily": (
        "report_date DATE, state VARCHAR(10), inpatient_beds INT, inpatient_beds_used INT, bed_utilization_pct DOUBLE"
    ),
}
DIMENSION_DDL = {
    "dim_source": "source_id INT, source_code VARCHAR(50), source_name VARCHAR(200)",
    "dim_location": "location_id INT, state_code VARCHAR(10)",
    "dim_date": "date_id INT, full_date DATE, epiweek INT, year INT, month INT",
}
FACT_DDL = {
    "fact_flu_weekly": S.ddl(S.FACT_FLU),
    "fact_hospital_daily": S.ddl(S.FACT_HOSPITAL),
}


def create_warehouse(wh: Warehouse) -> None:
    """Create the four schemas and seven tables when they are missing."""
    sql = wh.spark.sql
    for schema in ("staging", "dimensions", "facts", "analytics"):
        sql(f"CREATE SCHEMA IF NOT EXISTS {wh.schema(schema)} LOCATION '{wh.folder(schema)}'")
    for name, cols in STAGING_DDL.items():
        initial = wh.folder("staging", name, "load=initial")
        sql(f"CREATE TABLE IF NOT EXISTS {wh.name('staging', name)} ({cols}) USING parquet LOCATION '{initial}'")
    for name, cols in DIMENSION_DDL.items():
        sql(f"CREATE TABLE IF NOT EXISTS {wh.name('dimensions', name)} ({cols}) USING parquet")
    for name, cols in FACT_DDL.items():
        initial = wh.folder("facts", name, "load=initial")
        sql(f"CREATE TABLE IF NOT EXISTS {wh.name('facts', name)} ({cols}) USING parquet LOCATION '{initial}'")


def restore_dimensions(wh: Warehouse, locations: DataFrame, dates: DataFrame) -> None:
    """Fill empty location and date dimensions with rows kept from an earlier load."""
    for table, rows, schema in [(wh.dim_location, locations, S.DIM_LOCATION), (wh.dim_date, dates, S.DIM_DATE)]:
        if wh.table(table).limit(1).count() == 0:
            rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.insertInto(table)


def _freeze(df: DataFrame, path: str) -> DataFrame:
    """Write once and read back, cutting lineage for the steps that follow."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


@dataclass
class PlannedLoad:
    """Everything a load will write, built and frozen but not yet visible."""

    load_id: str
    stg_flu: DataFrame
    stg_hospital: DataFrame
    new_source: DataFrame
    new_location: DataFrame
    new_date: DataFrame
    dim_source: DataFrame
    dim_location: DataFrame
    dim_date: DataFrame
    fact_flu: DataFrame
    fact_hospital: DataFrame
    fact_flu_path: str
    fact_hospital_path: str
    stg_flu_path: str
    stg_hospital_path: str


def plan_load(
    wh: Warehouse,
    curated_flu: DataFrame,
    curated_hospital: DataFrame,
    load_id: str | None = None,
    shape: Callable[[str, DataFrame], DataFrame] = lambda table, rows: rows,
) -> PlannedLoad:
    """Stage, extend the dimensions and build the facts, without touching the tables.

    ``shape`` turns the fact rows built from staging into the rows of the
    table's next version; a full reload takes them as they are.
    """
    load_id = load_id or uuid.uuid4().hex[:12]
    work = wh.folder("_loads", load_id)
    stg_flu_path = wh.folder("staging", "stg_flu_weekly", f"load={load_id}")
    stg_hospital_path = wh.folder("staging", "stg_hospital_daily", f"load={load_id}")
    stg_flu = _freeze(W.staging_flu(curated_flu), stg_flu_path)
    stg_hospital = _freeze(W.staging_hospital(curated_hospital), stg_hospital_path)
    cur_source, cur_location, cur_date = wh.table(wh.dim_source), wh.table(wh.dim_location), wh.table(wh.dim_date)
    new_source = _freeze(W.seed_dim_source(cur_source), f"{work}/dim_source_new")
    new_location = _freeze(W.new_locations(cur_location, stg_flu, stg_hospital), f"{work}/dim_location_new")
    new_date = _freeze(W.new_dates(cur_date, stg_flu, stg_hospital), f"{work}/dim_date_new")
    dim_source = W.union_dimension(cur_source, new_source)
    dim_location = W.union_dimension(cur_location, new_location)
    dim_date = W.union_dimension(cur_date, new_date)
    flu_path = wh.folder("facts", "fact_flu_weekly", f"load={load_id}")
    hospital_path = wh.folder("facts", "fact_hospital_daily", f"load={load_id}")
    fact_flu = _freeze(
        shape(wh.fact_flu, W.build_fact_flu(stg_flu, dim_date, dim_location, dim_source)).sortWithinPartitions("date_id"),
        flu_path,
    )
    fact_hospital = _freeze(
        shape(wh.fact_hospital, W.build_fact_hospital(stg_hospital, dim_date, dim_location, dim_source))
        .sortWithinPartitions("date_id"),
        hospital_path,
    )
    return PlannedLoad(
        load_id, stg_flu, stg_hospital, new_source, new_location, new_date,
        dim_source, dim_location, dim_date, fact_flu, fact_hospital, flu_path, hospital_path,
        stg_flu_path, stg_hospital_path,
    )


def point_to_versions(wh: Warehouse, versions: list[tuple[str, str]]) -> None:
    """Switch each (table, version folder) pair: one metadata change per table."""
    for table, path in versions:
        wh.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        wh.spark.sql(f"REFRESH TABLE {table}")


def load_staging(wh: Warehouse, curated_flu: DataFrame, curated_hospital: DataFrame) -> None:
    """Empty and refill both staging tables together.

    Both new versions are written first; a state over the length limit
    stops the load before either table changes.
    """
    load_id = uuid.uuid4().hex[:12]
    flu_path = wh.folder("staging", "stg_flu_weekly", f"load={load_id}")
    hospital_path = wh.folder("staging", "stg_hospital_daily", f"load={load_id}")
    stg_flu = _freeze(W.staging_flu(curated_flu), flu_path)
    stg_hospital = _freeze(W.staging_hospital(curated_hospital), hospital_path)
    too_long = [
        (name, "length", df.filter(W.long_state(F.col("state"))).count())
        for name, df in (("stg_flu_weekly", stg_flu), ("stg_hospital_daily", stg_hospital))
    ]
    if any(n for _, _, n in too_long):
        raise ConstraintViolation(too_long)
    point_to_versions(wh, [(wh.stg_flu, flu_path), (wh.stg_hospital, hospital_path)])


def check_planned(plan: PlannedLoad) -> DataFrame:
    return W.check_constraints(
        plan.stg_flu, plan.stg_hospital, plan.dim_source, plan.dim_location, plan.dim_date,
        plan.fact_flu, plan.fact_hospital,
    )


def create_views(wh: Warehouse) -> None:
    sql = wh.spark.sql
    sql(f"""CREATE OR REPLACE VIEW {wh.view_flu} AS
        SELECT d.full_date AS week_ending, d.epiweek, l.state_code AS state,
               f.ili_pct, f.wili_pct, f.ili_cases, f.patient_visits, s.source_name
        FROM {wh.fact_flu} f
        JOIN {wh.dim_date} d ON f.date_id = d.date_id
        JOIN {wh.dim_location} l ON f.location_id = l.location_id
        JOIN {wh.dim_source} s ON f.source_id = s.source_id""")
    sql(f"""CREATE OR REPLACE VIEW {wh.view_hospital} AS
        SELECT d.full_date AS report_date, l.state_code AS state,
               f.inpatient_beds, f.inpatient_beds_used, f.bed_utilization_pct, s.source_name
        FROM {wh.fact_hospital} f
        JOIN {wh.dim_date} d ON f.date_id = d.date_id
        JOIN {wh.dim_location} l ON f.location_id = l.location_id
        JOIN {wh.dim_source} s ON f.source_id = s.source_id""")


def commit_load(wh: Warehouse, plan: PlannedLoad) -> None:
    """Make a checked load visible: staging, new dimension rows, facts, views."""
    plan.new_source.select(*S.DIM_SOURCE.fieldNames()).write.insertInto(wh.dim_source)
    plan.new_location.select(*S.DIM_LOCATION.fieldNames()).write.insertInto(wh.dim_location)
    plan.new_date.select(*S.DIM_DATE.fieldNames()).write.insertInto(wh.dim_date)
    point_to_versions(wh, [
        (wh.stg_flu, plan.stg_flu_path), (wh.stg_hospital, plan.stg_hospital_path),
        (wh.fact_flu, plan.fact_flu_path), (wh.fact_hospital, plan.fact_hospital_path),
    ])
    create_views(wh)


COUNTED = [
    ("stg_flu_weekly", "stg_flu"), ("stg_hospital_daily", "stg_hospital"),
    ("dim_source", "dim_source"), ("dim_location", "dim_location"), ("dim_date", "dim_date"),
    ("fact_flu_weekly", "fact_flu"), ("fact_hospital_daily", "fact_hospital"),
    ("analytics_flu_weekly", "view_flu"), ("analytics_hospital_daily", "view_hospital"),
]
SMOKE_OBJECTS = [
    "dim_location", "dim_date", "fact_flu_weekly", "fact_hospital_daily",
    "analytics_flu_weekly", "analytics_hospital_daily",
]


def count_objects(wh: Warehouse, objects: list[str] | None = None) -> list[tuple[str, int]]:
    """(object, n_rows) of warehouse objects; a view that cannot be read fails."""
    wanted = objects or [o for o, _ in COUNTED]
    out = []
    for obj, attr in COUNTED:
        if obj not in wanted:
            continue
        try:
            n = wh.table(getattr(wh, attr)).count()
        except Exception as e:
            if obj.startswith("analytics_"):
                raise EmptyView(f"view {obj} cannot be read: {e}") from e
            raise
        out.append((obj, n))
    return out


def require_views(counts: list[tuple[str, int]]) -> None:
    for obj, n in counts:
        if obj.startswith("analytics_") and n == 0:
            raise EmptyView(f"view {obj} has no rows")


def counts_frame(spark: SparkSession, counts: list[tuple[str, int]]) -> DataFrame:
    return spark.createDataFrame(counts, "object string, n_rows bigint")


def require_valid(plan: PlannedLoad) -> None:
    """Stop a planned load that breaks a warehouse rule."""
    violations = [(r.table_name, r.rule, r.n_violations) for r in check_planned(plan).collect()]
    if any(n for _, _, n in violations):
        raise ConstraintViolation(violations)


def refresh(wh: Warehouse, curated_flu: DataFrame, curated_hospital: DataFrame) -> list[tuple[str, int]]:
    """The full reload; returns the row count of every warehouse object."""
    create_warehouse(wh)
    plan = plan_load(wh, curated_flu, curated_hospital)
    require_valid(plan)
    # A view shows its fact joined to checked keys, so it is empty only if the fact is.
    for view, fact in ((wh.view_flu, plan.fact_flu), (wh.view_hospital, plan.fact_hospital)):
        if fact.isEmpty():
            raise EmptyView(f"view {view} would have no rows; nothing was changed")
    commit_load(wh, plan)
    counts = count_objects(wh)
    for obj, n in counts:
        log.info("%s: %d rows", obj, n)
    require_views(counts)
    return counts
