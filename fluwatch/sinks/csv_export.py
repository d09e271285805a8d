"""Headed CSV exports of curated tables, and their small samples.

Exports keep text exactly: no white space is trimmed, quotes are doubled
(RFC 4180), dates are written as yyyy-MM-dd, a null is an empty field and an
empty string is a quoted empty field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE_ROWS = 100

# Writer options shared by every CSV the jobs produce.  A file whose fields may hold
# line breaks is read by one task, so files are kept short.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
}


def export_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as headed CSV files into the folder ``path``.

    ``overwrite`` replaces the previous export, as a refresh must.
    """
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path)


def sample_rows(df: DataFrame, order: Sequence[str], n: int = SAMPLE_ROWS) -> DataFrame:
    """The first ``n`` rows in ``order`` (a prefix, not a random sample).

    Planned as a top-k, so only ``n`` rows per task reach the final merge.
    """
    return df.orderBy(*[F.col(c).asc() for c in order]).limit(n)


def export_sample(df: DataFrame, order: Sequence[str], path: str, n: int = SAMPLE_ROWS) -> None:
    """Write the first ``n`` rows in ``order`` as one headed CSV file."""
    export_csv(sample_rows(df, order, n).coalesce(1), path)
