"""Tests for intermediate table materialization and shuffle file cleanup."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from linkloom.storage.workspace import SHUFFLE_CLEANUP, releasing_shuffles, store
from tests.support.compare import tuples


def get_shuffle_block_ids(spark) -> set[str]:
    disk_block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    return {
        name
        for name in disk_block_manager.getAllBlocks().mkString(" ").split()
        if name.startswith("shuffle_")
    }


def test_stored_table_is_readable_after_shuffle_cleanup(spark):
    initial_block_ids = get_shuffle_block_ids(spark)
    with releasing_shuffles(spark):
        stored_df = store(
            spark.range(300).groupBy((F.col("id") % 3).alias("key")).count()
        )
    deadline = time.monotonic() + 5
    while (
        get_shuffle_block_ids(spark) - initial_block_ids and time.monotonic() < deadline
    ):
        time.sleep(0.1)
    assert get_shuffle_block_ids(spark) <= initial_block_ids
    assert tuples(stored_df) == [(0, 100), (1, 100), (2, 100)]


def test_shuffle_cleanup_config_is_restored_after_failure(spark):
    original_value = spark.conf.get(SHUFFLE_CLEANUP)
    with pytest.raises(RuntimeError), releasing_shuffles(spark):
        raise RuntimeError
    assert spark.conf.get(SHUFFLE_CLEANUP) == original_value
