"""DuckDB statements of what the snapshot jobs return (see plans.snapshots)."""

from __future__ import annotations

from .curated_sql import (
    code,
    conformed_flu,
    conformed_hospital,
    curated_flu_of,
    curated_hospital_of,
    day,
    int_exact,
    newest_file,
    strip,
)

FLU_FILE = newest_file("cdc")
HOSPITAL_FILE = newest_file("hhs")
FLU_LINES = f"(SELECT * FROM flu_feed WHERE file_id = {FLU_FILE})"
HOSPITAL_LINES = f"(SELECT * FROM hospital_feed WHERE file_id = {HOSPITAL_FILE})"
CURATED_FLU = curated_flu_of(FLU_FILE)
CURATED_HOSPITAL = curated_hospital_of(HOSPITAL_FILE)

LATEST_SNAPSHOT_SQL = """
SELECT source, file_id, path, stamp, modified_at FROM fetch_files WHERE file_format = 'csv'
QUALIFY row_number() OVER (PARTITION BY source ORDER BY modified_at DESC, path DESC) = 1"""

CHECK_NON_EMPTY_SQL = f"""
WITH d AS (
  SELECT 'flu_feed' AS ds, {FLU_FILE} AS fid, (SELECT count(*) FROM {FLU_LINES}) AS n
  UNION ALL
  SELECT 'hospital_feed', {HOSPITAL_FILE}, (SELECT count(*) FROM {HOSPITAL_LINES}))
SELECT ds AS dataset, 'missing' AS "check", CAST(CASE WHEN fid IS NULL THEN 1 ELSE 0 END AS BIGINT) AS n_failed FROM d
UNION ALL
SELECT ds, 'empty', CAST(CASE WHEN fid IS NOT NULL AND n = 0 THEN 1 ELSE 0 END AS BIGINT) FROM d"""

_REQUIRED = [
    ("flu_feed", ["epiweek", "region", "ili", "wili", "num_ili", "num_patients"]),
    ("hospital_feed", [
        "date", "state", "inpatient_beds", "inpatient_beds_used",
        "staffed_icu_adult_patients_confirmed_and_suspected_covid",
        "previous_day_admission_adult_covid_confirmed",
        "previous_day_admission_adult_covid_suspected",
    ]),
]
_REQ_VALUES = ", ".join(f"('{ds}', {i}, '{c}')" for ds, cols in _REQUIRED for i, c in enumerate(cols))

CHECK_REQUIRED_COLUMNS_SQL = f"""
WITH req(dataset, pos, col) AS (VALUES {_REQ_VALUES}),
have AS (SELECT table_name, column_name FROM information_schema.columns)
SELECT r.dataset, 'missing_columns' AS "check",
       CAST(count(*) FILTER (WHERE h.column_name IS NULL) AS BIGINT) AS n_failed,
       coalesce(string_agg(r.col, ',' ORDER BY r.pos) FILTER (WHERE h.column_name IS NULL), '') AS missing
FROM req r LEFT JOIN have h ON h.table_name = r.dataset AND h.column_name = r.col
GROUP BY r.dataset"""


def _date_checks(ds: str, lines: str, col: str) -> str:
    return f"""
SELECT '{ds}' AS dataset, 'invalid_dates' AS "check", CAST(count(*) FILTER (WHERE {day(col)} IS NULL) AS BIGINT) AS n_failed FROM {lines}
UNION ALL
SELECT '{ds}', 'all_dates_invalid', CAST(CASE WHEN count(*) FILTER (WHERE {day(col)} IS NOT NULL) = 0 THEN 1 ELSE 0 END AS BIGINT) FROM {lines}"""


CHECK_DATES_SQL = _date_checks("flu_feed", FLU_LINES, "release_date") + "\nUNION ALL" + _date_checks(
    "hospital_feed", HOSPITAL_LINES, "date"
)


def _dup_check(ds: str, lines: str, keys: str) -> str:
    return f"""
SELECT '{ds}' AS dataset, 'duplicate_keys' AS "check",
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM {lines} GROUP BY {keys} HAVING count(*) > 1)), 0) AS BIGINT) AS n_failed"""


CHECK_DUPLICATE_KEYS_SQL = (
    _dup_check("flu_feed", FLU_LINES, "epiweek, region") + "\nUNION ALL" + _dup_check("hospital_feed", HOSPITAL_LINES, "date, state")
)

CHECK_NULL_STATE_SQL = f"""
SELECT 'flu_feed' AS dataset, 'null_state' AS "check", CAST(count(*) FILTER (WHERE region IS NULL) AS BIGINT) AS n_failed FROM {FLU_LINES}
UNION ALL
SELECT 'hospital_feed', 'null_state', CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) FROM {HOSPITAL_LINES}"""

PROFILE_SERIES_SQL = f"""
SELECT 'flu_weekly' AS dataset, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(DISTINCT state) AS BIGINT) AS n_states,
       min(week_ending) AS first_date, max(week_ending) AS last_date FROM ({CURATED_FLU})
UNION ALL
SELECT 'hospital_daily', CAST(count(*) AS BIGINT), CAST(count(DISTINCT state) AS BIGINT), min(report_date), max(report_date)
FROM ({CURATED_HOSPITAL})"""

STATE_COVERAGE_SQL = f"""
SELECT 'flu_weekly' AS dataset, state, CAST(count(*) AS BIGINT) AS n_rows, min(week_ending) AS first_date,
       max(week_ending) AS last_date,
       CAST(date_diff('day', min(week_ending), max(week_ending)) // 7 + 1 - count(*) AS BIGINT) AS n_missing
FROM ({CURATED_FLU}) GROUP BY state
UNION ALL
SELECT 'hospital_daily', state, CAST(count(*) AS BIGINT), min(report_date), max(report_date),
       CAST(date_diff('day', min(report_date), max(report_date)) + 1 - count(*) AS BIGINT)
FROM ({CURATED_HOSPITAL}) GROUP BY state"""

REJECTED_LINES_SQL = f"""
WITH fc AS ({conformed_flu(f"(SELECT DISTINCT * FROM {FLU_LINES})")}),
fm AS (SELECT epiweek, state, max(seq) AS ms FROM fc
       WHERE state IS NOT NULL AND epiweek IS NOT NULL AND week_ending IS NOT NULL GROUP BY epiweek, state),
fr AS (SELECT 'flu_weekly' AS dataset, fc.file_id, fc.seq,
              CASE WHEN fc.state IS NULL THEN 'null_state'
                   WHEN fc.epiweek IS NULL OR fc.week_ending IS NULL THEN 'invalid_date'
                   WHEN fc.seq < fm.ms THEN 'superseded' END AS reason
       FROM fc LEFT JOIN fm ON fc.epiweek = fm.epiweek AND fc.state = fm.state),
hc AS ({conformed_hospital(f"(SELECT DISTINCT * FROM {HOSPITAL_LINES})")}),
hm AS (SELECT report_date, state, max(seq) AS ms FROM hc
       WHERE state IS NOT NULL AND report_date IS NOT NULL GROUP BY report_date, state),
hr AS (SELECT 'hospital_daily' AS dataset, hc.file_id, hc.seq,
              CASE WHEN hc.state IS NULL THEN 'null_state'
                   WHEN hc.report_date IS NULL THEN 'invalid_date'
                   WHEN hc.seq < hm.ms THEN 'superseded' END AS reason
       FROM hc LEFT JOIN hm ON hc.report_date = hm.report_date AND hc.state = hm.state)
SELECT * FROM fr WHERE reason IS NOT NULL
UNION ALL
SELECT * FROM hr WHERE reason IS NOT NULL"""

FLU_REVISIONS_SQL = f"""
WITH o AS ({curated_flu_of(newest_file('cdc', 2))}), n AS ({curated_flu_of(newest_file('cdc', 1))}),
j AS (SELECT coalesce(o.epiweek, n.epiweek) AS epiweek, coalesce(o.state, n.state) AS state,
             o.wili_pct AS old_wili_pct, n.wili_pct AS new_wili_pct,
             CASE WHEN o.epiweek IS NULL THEN 'added' WHEN n.epiweek IS NULL THEN 'removed'
                  WHEN o.wili_pct IS DISTINCT FROM n.wili_pct THEN 'revised' END AS change
      FROM o FULL OUTER JOIN n ON o.epiweek = n.epiweek AND o.state = n.state)
SELECT * FROM j WHERE change IS NOT NULL"""


def _missing_states(source: str, curated_of, date_col: str) -> str:
    prev, new = curated_of(newest_file(source, 2)), curated_of(newest_file(source, 1))
    return f"""
SELECT '{source}' AS source, p.state, max(p.{date_col}) AS last_date FROM ({prev}) p
WHERE p.state NOT IN (SELECT state FROM ({new})) GROUP BY p.state"""


SNAPSHOT_MISSING_STATES_SQL = (
    _missing_states("cdc", curated_flu_of, "week_ending") + "\nUNION ALL" + _missing_states("hhs", curated_hospital_of, "report_date")
)

DUPLICATE_KEY_REPORT_SQL = f"""
SELECT {code('state')} AS state, {day('date')} AS report_date, CAST(count(DISTINCT seq) AS BIGINT) AS n_lines,
       max(seq) AS kept_seq
FROM {HOSPITAL_LINES}
WHERE {code('state')} IS NOT NULL AND {day('date')} IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT seq) >= 2"""

CHECK_FEED_PAYLOADS_SQL = """
WITH r AS (SELECT response_id, CASE WHEN json_valid(payload) THEN payload END AS p FROM flu_responses),
o AS (SELECT response_id, CASE WHEN json_type(p) = 'OBJECT' THEN p END AS p FROM r)
SELECT 'cdc' AS source, response_id AS item_id,
       CASE WHEN p IS NULL THEN 'unparseable'
            WHEN coalesce(json_type(p, '$.result') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE'), true)
                 OR TRY_CAST(json_extract_string(p, '$.result') AS DOUBLE) <> 1 THEN 'bad_result'
            WHEN json_type(p, '$.epidata') IS DISTINCT FROM 'ARRAY'
                 OR json_array_length(p, '$.epidata') = 0 THEN 'no_records' END AS error,
       json_extract_string(p, '$.message') AS message
FROM o
UNION ALL
SELECT 'hhs', f.file_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM hospital_feed h WHERE h.file_id = f.file_id) THEN 'no_records' END,
       CAST(NULL AS VARCHAR)
FROM fetch_files f WHERE f.source = 'hhs'"""

_ALL_FLU = (
    "seq, file_id, release_date, region, issue, epiweek, lag, num_ili, num_patients, num_providers, "
    "num_age_0, num_age_1, num_age_2, num_age_3, num_age_4, num_age_5, wili, ili"
)
SELECT_FLU_EXTRACT_SQL = f"""
SELECT {_ALL_FLU} FROM {FLU_LINES}
WHERE lower({strip('region')}) IN ('aaa00', 'aaa01', 'aab07') AND {int_exact('epiweek')} BETWEEN 202448 AND 202518"""

SELECT_RECENT_HOSPITAL_SQL = f"""
SELECT * FROM {HOSPITAL_LINES}
ORDER BY {day('date')} DESC NULLS LAST, state ASC NULLS LAST, seq ASC LIMIT 25000"""

