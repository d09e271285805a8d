from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from fluwatch.session import DEFAULT_CONF


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the landed test tables (from TEST_DATA_DIR)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fluwatch-tests-")
    builder = (
        SparkSession.builder.master("local[*]")
        .appName("fluwatch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "4g")
    )
    for k, v in DEFAULT_CONF.items():
        builder = builder.config(k, v)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="fluwatch-run-")
