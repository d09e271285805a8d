"""Comparing two copies of the same records, in which records may repeat."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import normalize_code


def match_records(archive: DataFrame, copy: DataFrame, fields: Sequence[str], run: Sequence[str] = ("run_date", "stamp")) -> DataFrame:
    """Per run and state: records on each side, and how many pair up one to one.

    A pair is equal in all ``fields``, with null equal to empty text.  Equal records are
    first counted on each side, also when many repeat, and the smaller count is matched.
    """
    def side(df: DataFrame, n_archive: int) -> DataFrame:
        text = [F.coalesce(F.col(f), F.lit("")).alias(f) for f in fields]
        return df.select(*run, *text, F.lit(n_archive).alias("a"), F.lit(1 - n_archive).alias("c"))

    equal = side(archive, 1).unionByName(side(copy, 0)).groupBy(*run, *fields).agg(F.sum("a").alias("a"), F.sum("c").alias("c"))
    return equal.groupBy(*run, normalize_code("region").alias("state")).agg(
        F.sum("a").alias("n_archive"), F.sum("c").alias("n_csv"), F.sum(F.least("a", "c")).alias("n_matched"))
