"""DuckDB statements of the streaming curation results (see plans.streaming_jobs).

A single pass over every landed CSV file of a source: per key, the line of
the newest file (modified_at, then path) and, within it, the greatest seq.
"""

from __future__ import annotations

from .curated_sql import FLU_COLS, HOSPITAL_COLS, conformed_flu, conformed_hospital


def _all_lines(feed: str, source: str) -> str:
    return (
        f"(SELECT l.*, f.modified_at AS _m, f.path AS _p FROM {feed} l JOIN fetch_files f ON f.file_id = l.file_id "
        f"WHERE f.source = '{source}' AND f.file_format = 'csv')"
    )


def _with_order(conformed: str) -> str:
    return conformed.replace("SELECT seq, file_id,", "SELECT seq, file_id, _m, _p,", 1)


STREAM_CURATE_HOSPITAL_SQL = f"""
SELECT {HOSPITAL_COLS} FROM ({_with_order(conformed_hospital(_all_lines('hospital_feed', 'hhs')))})
WHERE report_date IS NOT NULL AND state IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY report_date, state ORDER BY _m DESC, _p DESC, seq DESC) = 1"""

STREAM_CURATE_FLU_SQL = f"""
SELECT {FLU_COLS} FROM ({_with_order(conformed_flu(_all_lines('flu_feed', 'cdc')))})
WHERE epiweek IS NOT NULL AND week_ending IS NOT NULL AND state IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY epiweek, state ORDER BY _m DESC, _p DESC, seq DESC) = 1"""
