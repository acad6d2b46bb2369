"""Salted, range-sliced and iterative jobs return the same result under repeated shuffle output loss."""

from __future__ import annotations

import threading
from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from linkloom import plain_sql
from linkloom.jobs import all_jobs
from tests.support.compare import assert_same_rows, run_sql


@contextmanager
def losing_shuffle_output(spark, first_pause: float) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all map output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_map_outputs() -> None:
        pause = first_pause
        while not stop_event.wait(pause):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            pause *= 1.02

    fault_injector = threading.Thread(target=remove_map_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


@pytest.mark.parametrize(
    "name",
    ["sort_desc", "entity_change_history", "join_endpoints", "species_descendants"],
)
def test_results_are_correct_after_shuffle_output_loss(
    cramped_spark, awkward_dir, name
):
    expected = run_sql(plain_sql.load_statements()[name], awkward_dir)
    with losing_shuffle_output(cramped_spark, first_pause=0.04):
        assert_same_rows(all_jobs()[name](cramped_spark, awkward_dir), expected)
