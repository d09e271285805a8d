"""Access to the landed feed tables stored as Parquet in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class FeedTables:
    """The landed tables of one landing area.

    ``root`` holds one Parquet dataset per table, named ``<table>.parquet``:
    ``fetch_files`` (the register of landed files), ``flu_feed`` and
    ``hospital_feed`` (one row per landed CSV line), ``flu_responses`` (one
    row per flu API response) and the dimension rows left by an earlier
    warehouse load, ``loc_dim_prior`` and ``date_dim_prior``.
    """

    spark: SparkSession
    root: str

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root.rstrip('/')}/{name}.parquet")

    @property
    def fetch_files(self) -> DataFrame:
        return self.table("fetch_files")

    @property
    def flu_feed(self) -> DataFrame:
        return self.table("flu_feed")

    @property
    def hospital_feed(self) -> DataFrame:
        return self.table("hospital_feed")

    @property
    def flu_responses(self) -> DataFrame:
        return self.table("flu_responses")

    @property
    def loc_dim_prior(self) -> DataFrame:
        return self.table("loc_dim_prior")

    @property
    def date_dim_prior(self) -> DataFrame:
        return self.table("date_dim_prior")

    def feed(self, source: str) -> DataFrame:
        """The line table of a source: ``cdc`` (flu) or ``hhs`` (hospital)."""
        from ..schemas import FLU_SOURCE, HOSPITAL_SOURCE

        if source == FLU_SOURCE:
            return self.flu_feed
        if source == HOSPITAL_SOURCE:
            return self.hospital_feed
        raise ValueError(f"unknown source {source!r}")
