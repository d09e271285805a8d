"""DuckDB statements of what the warehouse jobs return (see plans.warehouse_jobs).

Surrogate ids are open by design, so only results that expose no id, or
ids fixed by rule (date_id = YYYYMMDD), have a statement here.
"""

from __future__ import annotations

from .curated_sql import CURATED_FLU_SQL, CURATED_HOSPITAL_SQL

DIM_DATE_SQL = f"""
WITH f AS ({CURATED_FLU_SQL}), h AS ({CURATED_HOSPITAL_SQL}),
c AS (SELECT full_date, max(epiweek) AS epiweek
      FROM (SELECT week_ending AS full_date, epiweek FROM f
            UNION ALL SELECT report_date, CAST(NULL AS INTEGER) FROM h)
      WHERE full_date IS NOT NULL GROUP BY full_date),
n AS (SELECT * FROM c WHERE full_date NOT IN (SELECT full_date FROM date_dim_prior))
SELECT date_id, full_date, epiweek, year, month FROM date_dim_prior
UNION ALL
SELECT CAST(strftime(full_date, '%Y%m%d') AS INTEGER), full_date, epiweek,
       CAST(year(full_date) AS INTEGER), CAST(month(full_date) AS INTEGER) FROM n"""

UPSERT_DIM_DATE_SQL = DIM_DATE_SQL

LOAD_STAGING_SQL = f"""
SELECT report_date, state, inpatient_beds, inpatient_beds_used, bed_utilization_pct FROM ({CURATED_HOSPITAL_SQL})"""

VIEW_HOSPITAL_DAILY_SQL = f"""
SELECT report_date, state, inpatient_beds, inpatient_beds_used, bed_utilization_pct,
       'HHS Hospital Capacity' AS source_name
FROM ({CURATED_HOSPITAL_SQL})"""

VIEW_FLU_WEEKLY_SQL = f"""
WITH f AS ({CURATED_FLU_SQL}), d AS ({DIM_DATE_SQL})
SELECT f.week_ending, d.epiweek, f.state, f.ili_pct, f.wili_pct, f.ili_cases, f.patient_visits,
       'CDC FluView (ILI)' AS source_name
FROM f JOIN d ON d.full_date = f.week_ending"""

_NEW_STATES = f"""
SELECT count(*) FROM (
  SELECT state FROM ({CURATED_FLU_SQL}) UNION SELECT state FROM ({CURATED_HOSPITAL_SQL})) s
WHERE state NOT IN (SELECT state_code FROM loc_dim_prior)"""

_COUNTS = {
    "stg_flu_weekly": f"SELECT count(*) FROM ({CURATED_FLU_SQL})",
    "stg_hospital_daily": f"SELECT count(*) FROM ({CURATED_HOSPITAL_SQL})",
    "dim_source": "SELECT 2",
    "dim_location": f"SELECT (SELECT count(*) FROM loc_dim_prior) + ({_NEW_STATES})",
    "dim_date": f"SELECT count(*) FROM ({DIM_DATE_SQL})",
    "fact_flu_weekly": f"SELECT count(*) FROM ({CURATED_FLU_SQL})",
    "fact_hospital_daily": f"SELECT count(*) FROM ({CURATED_HOSPITAL_SQL})",
    "analytics_flu_weekly": f"SELECT count(*) FROM ({CURATED_FLU_SQL})",
    "analytics_hospital_daily": f"SELECT count(*) FROM ({CURATED_HOSPITAL_SQL})",
}


def _counts(objects: list[str]) -> str:
    return "\nUNION ALL\n".join(f"SELECT '{o}' AS object, CAST(({_COUNTS[o]}) AS BIGINT) AS n_rows" for o in objects)


REFRESH_WAREHOUSE_SQL = _counts(list(_COUNTS))
WAREHOUSE_COUNTS_SQL = _counts([
    "dim_location", "dim_date", "fact_flu_weekly", "fact_hospital_daily",
    "analytics_flu_weekly", "analytics_hospital_daily",
])
SMOKE_TEST_WAREHOUSE_SQL = WAREHOUSE_COUNTS_SQL
