"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallymesh.plans import limits


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """Return a session whose low thresholds force the plans for large, skewed data on tiny tables.

    It uses a non-UTC time zone to check that results are independent of the session time zone.
    """
    session = spark.newSession()
    settings = {
        limits.BROADCAST_ROWS: 0,
        limits.HOT_KEY_ROWS: 8,
        limits.TASK_ROWS: 40,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 20,
        "spark.sql.optimizer.windowGroupLimitThreshold": 0,
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    for key, value in settings.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(params=["spark", "strained"])
def any_session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of standard tables")
    return Path(os.environ["TEST_DATA_DIR"])
