"""Curation from the landing area alone.

Once the feeds have landed, nothing goes back to their source: the landing area knows
which file of each source is the newest, and holds its lines.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas as S
from ..session import new_run_dir
from ..sinks import landing
from ..sources.csv_feeds import read_text_csv
from ..sources.snapshots import SnapshotNotFound
from ..sources.tables import FeedTables
from .curation_jobs import write_curated_flu, write_curated_hospital
from .exports import land_feed_extracts


def newest_landed_lines(spark: SparkSession, landing_root: str, source: str) -> DataFrame:
    """Lines of the source's newest landed CSV file: greatest modification time, then path.

    Fails if no CSV file of the source has landed.
    """
    path = landing.snapshot_root(landing_root, source, "csv")
    newest = landing.landed_snapshots(spark, path).orderBy(F.desc("modified_at"), F.desc("path")).first()
    if newest is None:
        raise SnapshotNotFound(f"no csv file of source {source!r} has landed under {landing_root}")
    text = read_text_csv(spark, landing.snapshot_folder(path, newest.run_date, newest.stamp, newest.attempt))
    return text.withColumns({"seq": F.col("seq").cast("bigint"), "file_id": F.lit(newest.file_id).cast("bigint")})


def curate_landed(spark: SparkSession, landing_root: str, out: str) -> tuple[DataFrame, DataFrame]:
    """Write both curated tables from the newest landed files; neither changes if one file is missing."""
    flu, hospital = (newest_landed_lines(spark, landing_root, source) for source in (S.FLU_SOURCE, S.HOSPITAL_SOURCE))
    return write_curated_flu(flu, out), write_curated_hospital(hospital, out)


def stack_datasets(flu: DataFrame, hospital: DataFrame, columns: list[str]) -> DataFrame:
    """Both datasets under each other: ``dataset``, ``period_date`` and ``columns``, null where one lacks them."""
    frames = []
    for df, dataset, day in ((flu, S.FLU_DATASET, "week_ending"), (hospital, S.HOSPITAL_DATASET, "report_date")):
        frames.append(df.select(F.lit(dataset).alias("dataset"), F.col(day).alias("period_date"), *[c for c in columns if c in df.columns]))
    both = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    return both.select("dataset", "period_date", *columns)


CURATED_COLUMNS = ["state", "epiweek", *S.FLU_WEEKLY.fieldNames()[3:], *S.HOSPITAL_DAILY.fieldNames()[2:]]


def curate_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Land every CSV file of both feeds, then curate from the landing area; all curated rows."""
    out = new_run_dir(spark, "curate_from_landing")
    for source in (S.FLU_SOURCE, S.HOSPITAL_SOURCE):
        land_feed_extracts(FeedTables(spark, root), source, f"{out}/landing")
    return stack_datasets(*curate_landed(spark, f"{out}/landing", out), CURATED_COLUMNS)
