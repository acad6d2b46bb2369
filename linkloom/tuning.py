"""Session settings that control how work is partitioned. They affect query plans, never results."""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

ROWS_PER_TASK = "spark.linkloom.rowsPerTask"
MATRIX_LIMIT = "spark.linkloom.maxMatrixBytes"
UPSERT_BUCKETS = "spark.linkloom.upsertBuckets"

_BYTE_UNITS = ("", "k", "m", "g", "t", "p")


def _parse_bytes(setting: str) -> int:
    match = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting.strip().lower())
    if match is None:
        raise ValueError(f"{setting!r} is not a size such as '64m'")
    return int(match[1]) * 1024 ** _BYTE_UNITS.index(match[2])


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast threshold for measured table sizes, in bytes; negative if broadcasting is disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def matrix_limit(spark: SparkSession) -> int:
    """Return the per-process size limit for a dense matrix or Bloom filter, in bytes."""
    return _parse_bytes(spark.conf.get(MATRIX_LIMIT, "64m"))


def rows_per_task(spark: SparkSession) -> int:
    """Return the row count above which a key is treated as a hot key and split across tasks."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def upsert_buckets(spark: SparkSession, default: int | None = None) -> int:
    """Return the bucket count for a new upsert table: the session setting, else ``default``, else one per core."""
    return int(
        spark.conf.get(
            UPSERT_BUCKETS, str(default or spark.sparkContext.defaultParallelism)
        )
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that must not be coalesced."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
