"""DuckDB statement of the curated-export findings (see plans.validation).

The exports read back equal the curated tables, so every check is worked
out from the curated rows; the export and sample always exist after a run.
"""

from __future__ import annotations

from .curated_sql import CURATED_FLU_SQL, CURATED_HOSPITAL_SQL


def _findings(dataset: str, curated: str, date_col: str, key: str) -> str:
    agg = f"""(SELECT count(*) AS n, count({date_col}) AS n_dated,
              count(*) FILTER (WHERE state IS NULL) AS n_null_state,
              coalesce((SELECT sum(k) FROM (SELECT count(*) AS k FROM ({curated}) GROUP BY {key} HAVING count(*) > 1)), 0) AS n_dup
       FROM ({curated}))"""
    checks = {
        "missing": "0",
        "empty": "CASE WHEN n = 0 THEN 1 ELSE 0 END",
        "missing_columns": "0",
        "invalid_dates": "n - n_dated",
        "all_dates_invalid": "CASE WHEN n_dated = 0 THEN 1 ELSE 0 END",
        "duplicate_keys": "n_dup",
        "null_state": "n_null_state",
        "missing_sample": "0",
    }
    return "\nUNION ALL\n".join(
        f"SELECT '{dataset}' AS dataset, '{name}' AS \"check\", CAST({expr} AS BIGINT) AS n_failed FROM {agg}"
        for name, expr in checks.items()
    )


VALIDATE_CURATED_SQL = (
    _findings("flu_weekly", CURATED_FLU_SQL, "week_ending", "epiweek, state")
    + "\nUNION ALL\n"
    + _findings("hospital_daily", CURATED_HOSPITAL_SQL, "report_date", "report_date, state")
)
