"""Curated tables from the newest landed snapshot, and the reports on them.

Each function takes a Spark session and the folder holding the landed
tables, and returns a DataFrame; nothing is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import forecast, reports, signals
from ..operators.curate import curate_flu, curate_hospital
from ..schemas import FLU_SOURCE, HOSPITAL_SOURCE
from ..session import freeze
from ..sources.snapshots import latest_lines
from ..sources.tables import FeedTables


def curated_flu(spark: SparkSession, root: str) -> DataFrame:
    """``flu_weekly`` built from the newest flu CSV snapshot."""
    return curate_flu(latest_lines(FeedTables(spark, root), FLU_SOURCE))


def curated_hospital(spark: SparkSession, root: str) -> DataFrame:
    """``hospital_daily`` built from the newest hospital CSV snapshot."""
    return curate_hospital(latest_lines(FeedTables(spark, root), HOSPITAL_SOURCE))


def avg_wili_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Mean weighted ILI per state, highest first."""
    return reports.avg_wili_by_state(curated_flu(spark, root))


def top_ili_weeks(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest state-weeks by weighted ILI."""
    return reports.top_ili_weeks(curated_flu(spark, root))


def top_bed_utilization(spark: SparkSession, root: str) -> DataFrame:
    """The ten highest state-days by bed utilization."""
    return reports.top_bed_utilization(curated_hospital(spark, root))


def flu_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.flu_trend(curated_flu(spark, root))


def hospital_trend(spark: SparkSession, root: str) -> DataFrame:
    return reports.hospital_trend(curated_hospital(spark, root))


def kpi_cards(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpi_cards(curated_flu(spark, root), curated_hospital(spark, root))


def latest_wili(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_wili(curated_flu(spark, root))


def latest_wili_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.latest_wili(curated_flu(spark, root), by=["state"]).orderBy("state")


def hospital_weekly_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Hospital capacity at the flu series' weekly grain."""
    return reports.hospital_weekly_rollup(curated_hospital(spark, root))


def flu_season_peaks(spark: SparkSession, root: str) -> DataFrame:
    """Each state's peak week in every flu season."""
    return reports.season_peaks(curated_flu(spark, root))


def flu_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Weighted ILI of the next four weeks per state, and a year of past forecasts to judge them by."""
    return forecast.forecast_wili(freeze(curated_flu(spark, root)))


def flu_outbreaks(spark: SparkSession, root: str) -> DataFrame:
    """When each state's weighted ILI ran above its off-season baseline."""
    return signals.flu_outbreaks(curated_flu(spark, root))


def hospital_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Bed counts that stray far from the state's own level around that day."""
    return signals.hospital_outliers(curated_hospital(spark, root))


def flu_hospital_lead(spark: SparkSession, root: str) -> DataFrame:
    """How a state's flu activity goes with its hospital load up to eight weeks later."""
    return signals.flu_hospital_lead(curated_flu(spark, root), hospital_weekly_rollup(spark, root))


def flu_age_burden(spark: SparkSession, root: str) -> DataFrame:
    """ILI cases per age group, state and season."""
    return signals.flu_age_burden(latest_lines(FeedTables(spark, root), FLU_SOURCE))
