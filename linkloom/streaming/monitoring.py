"""Streaming jobs that monitor the crawler: hourly health metrics and outage detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkloom.operators.joins import lookup
from linkloom.sources.documents import is_transient_failure
from linkloom.storage.upserts import UpsertTable
from linkloom.storage.versioned import VersionedTable
from linkloom.streaming.log_stream import LogJob, deduplicate_fetches

# A row counts as late if it is logged more than this long after the fetch.
LATE_AFTER = timedelta(minutes=10)

# Session gap: a failure starts a new burst if it occurs more than this long after the worker's previous failure.
BURST_GAP = timedelta(minutes=5)


def stream_fetch_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate volume, failures, late arrivals and response time by UTC hour and document kind."""
    return FetchHealth(spark, output_dir).replay(data_dir)


class FetchHealth(LogJob):
    """Upserts the hourly windows updated by each batch into the ``hours`` table, regardless of their age."""

    columns = (
        "fetch_id",
        "kind",
        "fetched_at",
        "logged_at",
        "status",
        "elapsed_ms",
        "body",
    )

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        # A window's count only increases, so the row with the most fetches is the latest version.
        self.hours = UpsertTable(
            spark, f"{self.output_dir}/hours", ["window_start", "kind"], ["fetches"]
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        fetches_df = log_df.withColumn(
            "bytes", F.coalesce(F.octet_length("body"), F.lit(0))
        ).drop("body")
        hourly_groups = deduplicate_fetches(fetches_df).groupBy(
            F.window("fetched_at", "1 hour")["start"].alias("window_start"), "kind"
        )
        return hourly_groups.agg(
            F.count("*").alias("fetches"),
            F.count_if(is_transient_failure()).alias("failures"),
            F.count_if(
                F.unix_micros("logged_at") - F.unix_micros("fetched_at")
                > _to_micros(LATE_AFTER)
            ).alias("late"),
            F.sum("bytes").alias("body_bytes"),
            F.avg("elapsed_ms").alias("mean_ms"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each worker's failed requests into bursts, with at most five minutes between consecutive failures."""
    return FailureBursts(spark, output_dir).replay(data_dir)


class FailureBursts(LogJob):
    """Appends each failure to the ``failures`` table and publishes a ``bursts`` snapshot after every batch.

    Time buckets are as wide as the session gap, so a worker's failures in one bucket belong to the same burst. The
    per-worker sort therefore needs only one span per bucket, at most 288 a day regardless of failure volume.
    """

    columns = ("fetch_id", "worker", "url", "fetched_at", "status")

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.failures = VersionedTable(spark, f"{self.output_dir}/failures")
        self.bursts = VersionedTable(spark, f"{self.output_dir}/bursts")

    def transform(self, log_df: DataFrame) -> DataFrame:
        return deduplicate_fetches(log_df.filter(is_transient_failure()))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        failures_df = self.failures.publish(batch_df, batch_id)
        point_spans_df = failures_df.withColumns(
            {
                "started_at": F.col("fetched_at"),
                "ended_at": F.col("fetched_at"),
                "failures": F.lit(1),
            }
        )
        spans_df = _aggregate_spans(point_spans_df, _time_bucket("fetched_at"))
        if batch_id > 0:
            spans_df = spans_df.unionByName(self.bursts.read([batch_id - 1]))
        self.bursts.publish(_merge_spans(spans_df), batch_id)

    def result(self) -> DataFrame:
        """Return the bursts with ``n_urls``, computed on read as it is not additive when a late row merges bursts."""
        bursts_df = self.bursts.read()
        buckets_df = bursts_df.withColumn(
            "tick",
            F.explode(F.sequence(_time_bucket("started_at"), _time_bucket("ended_at"))),
        )
        urls_df = self.failures.read_all().select(
            "worker", _time_bucket("fetched_at").alias("tick"), "url", "fetch_id"
        )
        joined_df = lookup(urls_df, buckets_df, ["worker", "tick"], "inner")
        return joined_df.groupBy(*bursts_df.columns).agg(
            F.count_distinct("url").alias("n_urls")
        )


def _to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(F.unix_seconds(timestamp_col) / BURST_GAP.total_seconds())


def _aggregate_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    """Aggregate to one span per worker and ``group_key``."""
    aggregated_df = spans_df.groupBy("worker", group_key.alias("group")).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("failures").alias("failures"),
    )
    return aggregated_df.drop("group")


def _merge_spans(spans_df: DataFrame) -> DataFrame:
    """Merge each worker's spans that overlap or are at most ``BURST_GAP`` apart."""
    worker_window = Window.partitionBy("worker").orderBy("started_at")
    previous_max_end = F.max(F.unix_micros("ended_at")).over(
        worker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans_df.withColumn(
        "opens", F.unix_micros("started_at") - previous_max_end > _to_micros(BURST_GAP)
    )
    return _aggregate_spans(
        flagged_df.withColumn("burst", F.count_if("opens").over(worker_window)),
        F.col("burst"),
    )
