"""Intermediate results that outlive a lost executor, kept in the folder named by ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHARED_FOLDER_LOCK = threading.Lock()
_ITERATIONS_PER_TABLE = 6

# Matches logical plan operators that shuffle, run Python or parse JSON.
_COSTLY_OPERATOR_PATTERN = re.compile(
    r"^[ :+-]*(Join|Aggregate|Window|\w*(Arrow|Python)\w*) |from_json\(", re.MULTILINE
)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    with _SHARED_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or _get_process_temp_dir().name)
    return configured_dir or sc.getCheckpointDir()


@cache
def _get_process_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="linkloom-", ignore_cleanup_errors=True)


def output_folder(spark: SparkSession, output_dir: str | None, job_name: str) -> str:
    """Return ``output_dir`` if set, otherwise a unique path for this run of ``job_name``."""
    return output_dir or f"{shared_folder(spark)}/{job_name}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, truncating the lineage so later actions see the same data without recomputing it."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_if_costly(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` if the plan is expensive to recompute. Plain scans stay lazy to allow column pruning."""
    return (
        materialize(rows)
        if _COSTLY_OPERATOR_PATTERN.search(
            rows._jdf.queryExecution().optimizedPlan().toString()
        )
        else rows
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregate metrics in the same pass."""
    return _observe_metrics(rows, materialize, metrics)


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_metrics(rows, n=F.count("*"))
    return materialized_df, metrics["n"]


def materialize_iteration(
    rows: DataFrame, iteration: int, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``materialize_with_metrics``, but for iterative self-joins. ``iteration`` is 1-based.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates, so the number of digits doubles
    with each iteration until planning stalls. Writing to Parquet every few iterations resets it to the actual size.
    """
    return _observe_metrics(
        rows, materialize if iteration % _ITERATIONS_PER_TABLE else store, metrics
    )


def store(rows: DataFrame) -> DataFrame:
    """Like ``materialize``, but write Parquet, which is much smaller for large datasets and supports column pruning."""
    path = output_folder(rows.sparkSession, None, "intermediate")
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def store_measured(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write ``rows`` to Parquet and compute the named aggregate metrics in the same pass."""
    return _observe_metrics(rows, store, metrics)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to delete each query's shuffle files as soon as the query finishes.

    Otherwise they stay on executor disks until garbage collection triggers cleanup. Use this around a ``store``
    whose large shuffle should be deleted before the next one is written.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def _observe_metrics(
    rows: DataFrame,
    materialize_fn: Callable[[DataFrame], DataFrame],
    metrics: dict[str, Column],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    materialized_df = materialize_fn(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized_df, observation.get
