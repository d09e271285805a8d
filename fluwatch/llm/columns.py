"""Column helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with each whole row in ``_row``, so that no computed column can clash with its own.

    Select ``_row.*`` to return to the rows as they were.
    """
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))


def add_computed(df: DataFrame, columns: dict[str, Column], drop: tuple[str, ...] = ()) -> DataFrame:
    """Add costly columns so that later filters on them do not repeat the work.

    Spark moves a filter below a projection by copying the column's expression
    into it, even into the inner loop of a higher-order function.  It does not do
    so for the output of a generator, which this uses.  Columns of the same names
    are replaced.
    """
    kept = [c for c in df.columns if c not in columns and c not in drop]
    return df.select(*[F.col(f"`{c}`") for c in kept], F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
