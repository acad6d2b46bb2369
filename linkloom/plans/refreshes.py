"""Fetch log analysis: crawl frontier, retry outcomes, redundant downloads, staleness and schema drift.

Response bodies are reduced to a flag or a hash in the scan stage, so only narrow rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.binding import with_column_once
from linkloom.functions.json_keys import canonical_json, top_level_values
from linkloom.operators.frequency import heavy_hitters
from linkloom.operators.ordering import assign_range_slices, with_lag_and_lead
from linkloom.plans.crawl import listing_records
from linkloom.sources.documents import NOT_MODIFIED, is_deleted, is_ok, is_readable
from linkloom.sources.fetch_log import EVENT_ORDER
from linkloom.sources.tables import read_table
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import output_folder

# Prior for each URL's change rate: 0.5 changes over 7 days of observation.
_PRIOR_CHANGES, _PRIOR_DAYS = 0.5, 7


def crawl_resume_frontier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish and return the next run's frontier: listed URLs that never returned a readable document or a deletion."""
    records = listing_records(read_table(spark, data_dir, "index_pages")).select(
        "record.url", "ordinal"
    )
    listed_urls = (
        records.filter(F.col("url").isNotNull())
        .groupBy("url")
        .agg(F.min("ordinal").alias("ordinal"))
    )

    log = read_table(spark, data_dir, "fetch_log")
    attempts = log.select(
        "url", *EVENT_ORDER, "status", (is_deleted() | is_readable()).alias("finishes")
    ).distinct()
    attempt_stats = attempts.groupBy("url").agg(
        F.bool_or("finishes").alias("finished"),
        F.count("*").alias("attempts"),
        F.max_by("status", F.struct(*EVENT_ORDER)).alias("last_status"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    joined = listed_urls.join(attempt_stats, "url", "left").fillna(
        {"finished": False, "attempts": 0}
    )
    frontier = joined.filter(~F.col("finished")).drop("finished")
    return VersionedTable(
        spark, output_folder(spark, output_dir, "crawl-frontier")
    ).publish(frontier)


def fetch_retry_outcomes(
    spark: SparkSession, data_dir: str, retry_limit: int = 3
) -> DataFrame:
    """Return each request's final outcome after retries, with its attempt count and total elapsed milliseconds."""
    outcome = (
        F.when(is_readable(), "ok")
        .when(is_ok(), "malformed")
        .when(F.col("status") == NOT_MODIFIED, "unchanged")
        .when(is_deleted(), "deleted")
        .when(F.col("attempt") >= retry_limit, "exhausted")
        .otherwise("abandoned")
    )
    log = read_table(spark, data_dir, "fetch_log").withColumn("outcome", outcome)
    attempts = log.select(
        "request_id", "attempt", "fetch_id", "url", "status", "outcome", "elapsed_ms"
    ).distinct()
    requests = attempts.groupBy("request_id").agg(
        F.max(F.struct("attempt", "fetch_id", "url", "status", "outcome")).alias(
            "final"
        ),
        F.count("*").alias("attempts"),
        F.sum("elapsed_ms").alias("total_ms"),
    )
    final_status = F.col("final.status").alias("final_status")
    return requests.select(
        "request_id", "final.url", "attempts", final_status, "final.outcome", "total_ms"
    )


def redundant_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per URL, the count and total bytes of downloads whose body matched the previous download."""
    body = F.when(is_ok(), F.col("body"))
    fetches = read_table(spark, data_dir, "fetch_log").select(
        "url",
        *EVENT_ORDER,
        F.sha2(body, 256).alias("digest"),
        F.octet_length(body).alias("bytes"),
    )
    lagged = _with_previous_digest(fetches)
    is_redundant = F.col("digest") == F.col("previous")
    return lagged.groupBy("url").agg(
        F.count("*").alias("fetches"),
        F.count("digest").alias("downloads"),
        F.count_distinct("digest").alias("distinct_bodies"),
        F.count_if(is_redundant).alias("redundant"),
        F.sum(F.when(is_redundant, F.col("bytes")).otherwise(0)).alias(
            "redundant_bytes"
        ),
    )


def refresh_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each non-deleted URL's change rate and the probability that it has changed since its last check.

    A check is a readable download, a 304 or a deletion. It counts as a change if the JSON differs from the previous
    value, ignoring key order, whitespace and escaping. Deletion and reappearance also count as changes. Changes are
    modelled as a Poisson process, and the probability is as of the latest fetch in the log. Refreshing in descending
    order of ``stale_chance`` detects the most changes per request.
    """
    log = read_table(spark, data_dir, "fetch_log")
    digest = F.when(is_deleted(), "deleted").when(
        is_ok(), F.sha2(canonical_json("body"), 256)
    )
    checks = with_column_once(log, "digest", digest).filter(
        F.col("digest").isNotNull() | (F.col("status") == NOT_MODIFIED)
    )
    checks_by_url = _with_previous_digest(
        checks.select("url", *EVENT_ORDER, "status", "digest")
    ).groupBy("url")
    url_stats = checks_by_url.agg(
        F.count("*").alias("checks"),
        F.count_if(F.col("digest") != F.col("previous")).alias("changes"),
        F.min("fetched_at").alias("first_checked_at"),
        F.max("fetched_at").alias("last_checked_at"),
        F.max_by(is_deleted(), F.struct(*EVENT_ORDER)).alias("deleted"),
    )

    def days_between(start: str, end: Column | str) -> Column:
        return (F.unix_micros(end) - F.unix_micros(start)) / 86_400e6

    rate = (F.col("changes") + _PRIOR_CHANGES) / (
        days_between("first_checked_at", "last_checked_at") + _PRIOR_DAYS
    )
    days_since_check = days_between(
        "last_checked_at", log.agg(F.max("fetched_at")).scalar()
    )
    return url_stats.filter(~F.col("deleted")).select(
        "url",
        "checks",
        "changes",
        "last_checked_at",
        rate.alias("changes_per_day"),
        (1 - F.exp(-rate * days_since_check)).alias("stale_chance"),
    )


def _with_previous_digest(fetches: DataFrame) -> DataFrame:
    """Deduplicate fetches and, for each one that has a ``digest``, add the URL's preceding digest as ``previous``."""
    # Sort null digests first so that the fetches with a digest are adjacent for the lag.
    order_cols = ["has_digest", *EVENT_ORDER]
    deduplicated = fetches.distinct().withColumn(
        "has_digest", F.col("digest").isNotNull()
    )
    return with_lag_and_lead(
        assign_range_slices(deduplicated, ["url", *order_cols]),
        "url",
        order_cols,
        "digest",
    )


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return occurrence counts and first and last seen times per document kind, top-level field and JSON type."""

    def to_field_type(value: Column) -> Column:
        json_type = F.when(value["json_type"] == "integer", "number").otherwise(
            value["json_type"]
        )
        return F.struct(value["field"].alias("field"), json_type.alias("json_type"))

    log = read_table(spark, data_dir, "fetch_log").filter(is_ok())
    log_with_schema = with_column_once(
        log, "shape", F.transform(top_level_values("body"), to_field_type)
    )
    fetches = log_with_schema.select("kind", "url", *EVENT_ORDER, "shape").distinct()
    url_schema_stats = fetches.groupBy("kind", "url", "shape").agg(
        F.count("*").alias("n"),
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
    )
    return (
        url_schema_stats.select("*", F.inline("shape"))
        .groupBy("kind", "field", "json_type")
        .agg(
            F.sum("n").alias("n_documents"),
            F.count_distinct("url").alias("n_urls"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def approx_hot_urls(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Return caching candidates: URLs with at least ``share`` of all logged requests, with approximate counts."""
    return heavy_hitters(read_table(spark, data_dir, "fetch_log", "url"), "url", share)
