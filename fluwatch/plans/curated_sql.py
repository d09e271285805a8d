"""DuckDB statements of what the curated tables and their reports hold.

They state the curation rules independently of the Spark code, over the
landed tables registered as views under their own names, and the tests
compare each Spark job with its statement.
"""

from __future__ import annotations

# Unicode White_Space code points trimmed from feed text (see
# fluwatch.functions.parsing.UNICODE_WHITE_SPACE).
_WS_CODES = [9, 10, 11, 12, 13, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
WS = "(" + " || ".join(f"chr({c})" for c in _WS_CODES) + ")"

NUMBER_RE = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
DATE_RE = "[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]+)?)?"


def strip(x: str) -> str:
    return f"trim({x}, {WS})"


def num(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMBER_RE}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END)"
    )


def rint(x: str) -> str:
    return f"round_even({x}, 0)"


def int_rounded(x: str) -> str:
    r = rint(num(x))
    return f"(CASE WHEN {r} BETWEEN -2147483648 AND 2147483647 THEN CAST({r} AS INTEGER) END)"


def int_exact(x: str) -> str:
    v = num(x)
    return f"(CASE WHEN {v} = floor({v}) AND {v} BETWEEN -2147483648 AND 2147483647 THEN CAST({v} AS INTEGER) END)"


def rate(x: str, places: int = 3) -> str:
    s = 10**places
    return f"({rint(f'{num(x)} * {s}')} / {s})"


def day(x: str) -> str:
    t = strip(x)
    return (
        f"(CASE WHEN regexp_full_match({t}, '{DATE_RE}') AND substr({t}, 1, 4) <> '0000' "
        f"THEN CAST(TRY_STRPTIME(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) END)"
    )


def code(x: str) -> str:
    t = f"upper({strip(x)})"
    return f"(CASE WHEN length({t}) > 0 THEN {t} END)"


def week_ending_iso(e: str) -> str:
    y, w = f"({e} // 100)", f"({e} % 100)"
    jan4 = f"make_date(CASE WHEN {y} BETWEEN 1 AND 9999 THEN {y} ELSE 2000 END, 1, 4)"
    sat = f"({jan4} + CAST(7 * ({w} - 1) + 6 - isodow({jan4}) AS INTEGER))"
    return f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {w} BETWEEN 1 AND 53 AND isoyear({sat}) = {y} THEN {sat} END)"


def week_ending_mmwr(e: str) -> str:
    y, w = f"({e} // 100)", f"({e} % 100)"
    jan4 = f"make_date(CASE WHEN {y} BETWEEN 1 AND 9999 THEN {y} ELSE 2000 END, 1, 4)"
    sat = f"({jan4} + CAST(7 * ({w} - 1) + 6 - dayofweek({jan4}) AS INTEGER))"
    return (
        f"(CASE WHEN {y} BETWEEN 1 AND 9999 AND {w} BETWEEN 1 AND 53 "
        f"AND year({sat} - INTERVAL 3 DAY) = {y} THEN {sat} END)"
    )


def bed_util(used: str, beds: str) -> str:
    u, b = num(used), num(beds)
    return f"(CASE WHEN {b} IS NOT NULL AND {b} <> 0 AND {u} IS NOT NULL THEN round_even(100.0 * {u} / {b} * 100, 0) / 100 END)"


def newest_file(source: str, rank: int = 1) -> str:
    """The file_id of a source's rank-th newest csv file."""
    return (
        f"(SELECT file_id FROM fetch_files WHERE source = '{source}' AND file_format = 'csv' "
        f"ORDER BY modified_at DESC, path DESC LIMIT 1 OFFSET {rank - 1})"
    )


def conformed_flu(lines: str, week_fn=week_ending_iso) -> str:
    e = int_exact("epiweek")
    return f"""
    SELECT seq, file_id,
           {e} AS epiweek,
           CAST({week_fn(e)} AS DATE) AS week_ending,
           {code('region')} AS state,
           {rate('ili')} AS ili_pct,
           {rate('wili')} AS wili_pct,
           {int_rounded('num_ili')} AS ili_cases,
           {int_rounded('num_patients')} AS patient_visits
    FROM {lines}"""


def conformed_hospital(lines: str) -> str:
    return f"""
    SELECT seq, file_id,
           {day('date')} AS report_date,
           {code('state')} AS state,
           {int_rounded('inpatient_beds')} AS inpatient_beds,
           {int_rounded('inpatient_beds_used')} AS inpatient_beds_used,
           {bed_util('inpatient_beds_used', 'inpatient_beds')} AS bed_utilization_pct,
           {num('staffed_icu_adult_patients_confirmed_and_suspected_covid')} AS icu_covid_patients,
           {int_rounded('previous_day_admission_adult_covid_confirmed')} AS covid_admissions,
           {num('previous_day_admission_adult_covid_suspected')} AS covid_admissions_suspected
    FROM {lines}"""


FLU_COLS = "epiweek, week_ending, state, ili_pct, wili_pct, ili_cases, patient_visits"
HOSPITAL_COLS = (
    "report_date, state, inpatient_beds, inpatient_beds_used, bed_utilization_pct, "
    "icu_covid_patients, covid_admissions, covid_admissions_suspected"
)


def curated_flu_of(file_expr: str) -> str:
    lines = f"(SELECT * FROM flu_feed WHERE file_id = {file_expr})"
    return f"""
    SELECT {FLU_COLS} FROM ({conformed_flu(lines)}) c
    WHERE epiweek IS NOT NULL AND week_ending IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY epiweek, state ORDER BY seq DESC) = 1"""


def curated_hospital_of(file_expr: str) -> str:
    lines = f"(SELECT * FROM hospital_feed WHERE file_id = {file_expr})"
    return f"""
    SELECT {HOSPITAL_COLS} FROM ({conformed_hospital(lines)}) c
    WHERE report_date IS NOT NULL AND state IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY report_date, state ORDER BY seq DESC) = 1"""


CURATED_FLU_SQL = curated_flu_of(newest_file("cdc"))
CURATED_HOSPITAL_SQL = curated_hospital_of(newest_file("hhs"))

AVG_WILI_BY_STATE_SQL = f"""
WITH f AS ({CURATED_FLU_SQL}),
a AS (SELECT state, sum(CAST(round_even(wili_pct * 1000, 0) AS BIGINT)) AS s,
             count(wili_pct) AS n FROM f GROUP BY state)
SELECT state,
       CASE WHEN n > 0 THEN sign(s) * ((2 * abs(s) + 10 * n) // (20 * n)) / 100.0 END AS avg_wili
FROM a ORDER BY avg_wili DESC NULLS LAST, state"""

TOP_ILI_WEEKS_SQL = f"""
SELECT state, week_ending, wili_pct FROM ({CURATED_FLU_SQL})
ORDER BY wili_pct DESC NULLS LAST, state, week_ending LIMIT 10"""

TOP_BED_UTILIZATION_SQL = f"""
SELECT state, report_date, bed_utilization_pct FROM ({CURATED_HOSPITAL_SQL})
WHERE bed_utilization_pct IS NOT NULL
ORDER BY bed_utilization_pct DESC, state, report_date LIMIT 10"""

FLU_TREND_SQL = f"""
SELECT week_ending, state, wili_pct FROM ({CURATED_FLU_SQL}) ORDER BY state, week_ending"""

HOSPITAL_TREND_SQL = f"""
SELECT report_date, state, bed_utilization_pct FROM ({CURATED_HOSPITAL_SQL}) ORDER BY state, report_date"""

KPI_CARDS_SQL = f"""
SELECT (SELECT max(wili_pct) FROM ({CURATED_FLU_SQL})) AS max_wili,
       (SELECT avg(bed_utilization_pct) FROM ({CURATED_HOSPITAL_SQL})) AS avg_bed_utilization"""

LATEST_WILI_SQL = f"""
WITH f AS ({CURATED_FLU_SQL}), w AS (SELECT max(week_ending) AS week_ending FROM f)
SELECT w.week_ending, (SELECT max(wili_pct) FROM f WHERE f.week_ending = w.week_ending) AS latest_wili FROM w"""

LATEST_WILI_BY_STATE_SQL = f"""
WITH f AS ({CURATED_FLU_SQL}),
w AS (SELECT state, max(week_ending) AS week_ending FROM f GROUP BY state)
SELECT w.state, w.week_ending, f.wili_pct AS latest_wili
FROM w JOIN f ON f.state = w.state AND f.week_ending = w.week_ending ORDER BY w.state"""
