"""DuckDB statements of what each cleaning step returns (see plans.cleaning)."""

from __future__ import annotations

from .curated_sql import (
    CURATED_HOSPITAL_SQL,
    HOSPITAL_COLS,
    bed_util,
    code,
    conformed_hospital,
    day,
    int_exact,
    newest_file,
    num,
    rate,
    week_ending_iso,
    week_ending_mmwr,
)

HOSPITAL_LINES = f"(SELECT * FROM hospital_feed WHERE file_id = {newest_file('hhs')})"
FLU_LINES = f"(SELECT * FROM flu_feed WHERE file_id = {newest_file('cdc')})"

_MEASURES = [
    "inpatient_beds",
    "inpatient_beds_used",
    "staffed_icu_adult_patients_confirmed_and_suspected_covid",
    "previous_day_admission_adult_covid_confirmed",
    "previous_day_admission_adult_covid_suspected",
]

COERCE_NUMERIC_SQL = (
    "SELECT seq, file_id, " + ", ".join(f"{num(m)} AS {m}" for m in _MEASURES) + f" FROM {HOSPITAL_LINES}"
)

COERCE_DATE_SQL = f"SELECT seq, file_id, date, {day('date')} AS report_date FROM {HOSPITAL_LINES}"

NORMALIZE_STATE_SQL = f"""
SELECT 'hhs' AS source, seq, file_id, {code('state')} AS state FROM {HOSPITAL_LINES}
UNION ALL
SELECT 'cdc' AS source, seq, file_id, {code('region')} AS state FROM {FLU_LINES}"""

_E = int_exact("epiweek")
ADD_WEEK_ENDING_SQL = f"SELECT seq, file_id, {_E} AS epiweek, CAST({week_ending_iso(_E)} AS DATE) AS week_ending FROM {FLU_LINES}"
ADD_WEEK_ENDING_MMWR_SQL = (
    f"SELECT seq, file_id, {_E} AS epiweek, CAST({week_ending_mmwr(_E)} AS DATE) AS week_ending FROM {FLU_LINES}"
)

ROUND_RATES_SQL = f"SELECT seq, file_id, {rate('ili')} AS ili_pct, {rate('wili')} AS wili_pct FROM {FLU_LINES}"

ADD_BED_UTILIZATION_SQL = (
    f"SELECT seq, file_id, {bed_util('inpatient_beds_used', 'inpatient_beds')} AS bed_utilization_pct FROM {HOSPITAL_LINES}"
)

CONFORM_COLUMNS_SQL = conformed_hospital(HOSPITAL_LINES)

DROP_NULL_KEYS_SQL = f"SELECT * FROM ({CONFORM_COLUMNS_SQL}) WHERE report_date IS NOT NULL AND state IS NOT NULL"

DEDUP_KEEP_LAST_SQL = f"""
SELECT seq, file_id, state, date, inpatient_beds, inpatient_beds_used, inpatient_beds_used_covid,
       total_staffed_adult_icu_beds, staffed_icu_adult_patients_confirmed_and_suspected_covid,
       previous_day_admission_adult_covid_confirmed, previous_day_admission_adult_covid_suspected,
       critical_staffing_shortage_today_yes
FROM {HOSPITAL_LINES}
WHERE {code('state')} IS NOT NULL AND {day('date')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {code('state')}, {day('date')} ORDER BY seq DESC) = 1"""

SORT_SERIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY state, report_date) AS BIGINT) AS position, {HOSPITAL_COLS}
FROM ({CURATED_HOSPITAL_SQL}) ORDER BY state, report_date"""
