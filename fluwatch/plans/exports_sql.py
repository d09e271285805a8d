"""DuckDB statements of what the export and landing jobs read back (see plans.exports)."""

from __future__ import annotations

from .curated_sql import CURATED_FLU_SQL, CURATED_HOSPITAL_SQL, FLU_COLS, HOSPITAL_COLS

EXPORT_FLU_SAMPLE_SQL = f"SELECT {FLU_COLS} FROM ({CURATED_FLU_SQL}) ORDER BY state, week_ending LIMIT 100"

EXPORT_HOSPITAL_SAMPLE_SQL = f"SELECT {HOSPITAL_COLS} FROM ({CURATED_HOSPITAL_SQL}) ORDER BY state, report_date LIMIT 100"

SCAN_CURATED_CSV_SQL = f"SELECT {FLU_COLS} FROM ({CURATED_FLU_SQL})"

_HOSPITAL_TEXT = [
    "state", "date", "inpatient_beds", "inpatient_beds_used", "inpatient_beds_used_covid",
    "total_staffed_adult_icu_beds", "staffed_icu_adult_patients_confirmed_and_suspected_covid",
    "previous_day_admission_adult_covid_confirmed", "previous_day_admission_adult_covid_suspected",
    "critical_staffing_shortage_today_yes",
]

LAND_RAW_SNAPSHOT_SQL = (
    "SELECT f.run_date, f.stamp, h.seq, "
    + ", ".join(f"nullif(h.{c}, '') AS {c}" for c in _HOSPITAL_TEXT)
    + " FROM hospital_feed h JOIN fetch_files f ON f.file_id = h.file_id"
    + " WHERE f.source = 'hhs' AND f.file_format = 'csv'"
)
