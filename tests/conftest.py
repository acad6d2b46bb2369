"""Spark session and catalog fixtures shared by all tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from linkloom import tuning
from linkloom.session import create_session
from tests.support import awkward, handmade
from tests.support.building import write_catalog


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = create_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark) -> SparkSession:
    """Return a session that simulates large tables by disabling broadcast joins and lowering the hot key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    session.conf.set(tuning.ROWS_PER_TASK, "10")
    session.conf.set(tuning.MATRIX_LIMIT, "0")
    return session


@pytest.fixture(params=["spark", "cramped_spark"])
def any_spark(request) -> SparkSession:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def handmade_dir(tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("handmade"), **handmade.tables())


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_catalog(tmp_path_factory.mktemp("empty"))
