"""Spark session defaults and the shared output area for jobs that write."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job assumes: UTC wall-clock dates, adaptive execution (it
# coalesces small shuffles and splits skewed join partitions at run time),
# and Arrow batches small enough for long texts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.sources.partitionOverwriteMode": "static",
}

# Session setting naming the folder that jobs write under.  When it is not
# set, jobs write under spark.checkpoint.dir, else under the SQL warehouse.
OUTPUT_DIR_CONF = "spark.fluwatch.outputDir"


def build_session(app: str = "fluwatch", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def output_root(spark: SparkSession) -> str:
    """The shared folder jobs write under (see ``OUTPUT_DIR_CONF``)."""
    for key in (OUTPUT_DIR_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/") + ("/fluwatch" if key != OUTPUT_DIR_CONF else "")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fluwatch"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Run the block's actions under a session setting, then restore what was set before."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder: the cluster's spark.checkpoint.dir when set.

    Only when the session names none does it fall back to a folder under the
    shared output root.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    path = spark.conf.get("spark.checkpoint.dir", None) or f"{output_root(spark)}/checkpoints"
    sc.setCheckpointDir(path)
    return path


def freeze(df):
    """Materialise a DataFrame in the checkpoint folder and cut its lineage.

    Later steps read the checkpoint files instead of recomputing, and a lost
    executor re-reads them rather than re-running the plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
