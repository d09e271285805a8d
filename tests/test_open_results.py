"""Jobs whose exact output is open (ids, approximations, text renderings), checked by their laws."""

import datetime as dt

from pyspark.sql import functions as F
from fluwatch.plans import curated, snapshots, warehouse_jobs

from conftest import data_dir

ROOT = "sf0.01"


def test_new_locations_get_fresh_distinct_ids(spark):
    root = data_dir(ROOT)
    prior = {r.state_code: r.location_id for r in spark.read.parquet(f"{root}/loc_dim_prior.parquet").collect()}
    dim = {r.state_code: r.location_id for r in warehouse_jobs.upsert_dim_location(spark, root).collect()}
    assert {k: dim[k] for k in prior} == prior
    new_ids = [v for k, v in dim.items() if k not in prior]
    assert len(new_ids) == len(set(new_ids)) and min(new_ids) > max(prior.values())
    states = {r.state for r in curated.curated_flu(spark, root).select("state").distinct().collect()}
    states |= {r.state for r in curated.curated_hospital(spark, root).select("state").distinct().collect()}
    assert set(dim) == set(prior) | states
    keys = {r.state_code: r.location_id for r in warehouse_jobs.assign_surrogate_keys(spark, root).collect()}
    assert keys == {k: v for k, v in dim.items() if k not in prior}


def test_facts_carry_every_staged_row(spark):
    root = data_dir(ROOT)
    for build, stage, id_col, date_col in [
        (warehouse_jobs.build_fact_flu, curated.curated_flu(spark, root), "flu_fact_id", "week_ending"),
        (warehouse_jobs.build_fact_hospital, curated.curated_hospital(spark, root), "hospital_fact_id", "report_date"),
    ]:
        fact = build(spark, root)
        n = stage.count()
        assert fact.count() == n
        assert fact.select(id_col).distinct().count() == n
        assert fact.select("date_id", "location_id", "source_id").distinct().count() == n
        days = {r.d for r in fact.select(F.to_date(F.col("date_id").cast("string"), "yyyyMMdd").alias("d")).distinct().collect()}
        assert days == {r[0] for r in stage.select(date_col).distinct().collect()}


def test_clean_load_breaks_no_rule(spark):
    rows = warehouse_jobs.check_constraints(spark, data_dir(ROOT)).collect()
    assert rows and all(r.n_violations == 0 for r in rows)
    rules = {(r.table_name, r.rule) for r in rows}
    assert ("fact_flu_weekly", "foreign_key") in rules and ("stg_hospital_daily", "length") in rules


def test_approximate_profile_within_five_percent(spark):
    root = data_dir(ROOT)
    exact = {r.dataset: r for r in snapshots.profile_series(spark, root).collect()}
    for r in snapshots.approx_profile_series(spark, root).collect():
        e = exact[r.dataset]
        assert (r.n_rows, r.first_date, r.last_date) == (e.n_rows, e.first_date, e.last_date)
        assert abs(r.n_states - e.n_states) <= 0.05 * e.n_states
