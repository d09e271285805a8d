"""Replacing the rows of a relational table over JDBC.

The target keeps its definition (column types, length limits, grants):
Spark's ``truncate`` option empties the table instead of dropping and
re-creating it.  Spark truncates before it inserts, so rows that would
break a length limit are looked for first: such a row fails the write
before anything happens and the earlier rows stay in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class RowsRejected(ValueError):
    """Raised when rows break the target table's length limits."""


def replace_rows(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    max_lengths: dict[str, int] | None = None,
) -> None:
    """Empty ``table`` and insert the rows of ``df``, keeping the table definition.

    ``max_lengths`` names the VARCHAR limits of the target's text columns.
    """
    limits = max_lengths or {}
    if limits:
        over = df.agg(*[F.count_if(F.length(c) > n).alias(c) for c, n in limits.items()]).first().asDict()
        bad = {c: k for c, k in over.items() if k}
        if bad:
            raise RowsRejected(f"rows over the length limit of {table}: {bad}")
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties or {})
    )


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})
