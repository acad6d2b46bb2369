"""Jobs that apply the fetch log to the entity snapshot, as an incremental upsert or a point-in-time rebuild."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas, tuning
from linkloom.concurrency import run_concurrently
from linkloom.functions.arrays import array_length, nested_length
from linkloom.operators.ranking import latest_rows
from linkloom.sources.documents import is_ok, is_readable, with_documents
from linkloom.sources.fetch_log import EVENT_ORDER, is_entity_state_event
from linkloom.sources.tables import read_table
from linkloom.storage.upserts import UpsertTable
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import materialize, output_folder

# Snapshot rows have no event time, so they sort before all log events. Among them, the lowest id takes precedence.
_VERSION_ORDER = (*EVENT_ORDER, "precedence")


def snapshot_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each entity's latest log event into the snapshot as an insert, update or delete.

    The merged table in ``output_dir`` is initialized from the stored snapshot, and each merge writes only the changed
    rows. Rows and tombstones retain their event time, so merges are idempotent and order-independent. Malformed
    response bodies with status 200 are written to ``quarantine``.
    """
    output_dir = output_folder(spark, output_dir, "merged-snapshot")
    table = _open_merged_table(spark, output_dir)
    _, events = run_concurrently(
        spark,
        lambda: (
            table.upsert(_read_snapshot_versions(spark, data_dir), 0)
            if table.next_batch_id() == 0
            else None
        ),
        lambda: _latest_or_unreadable(read_table(spark, data_dir, "fetch_log")),
    )
    quarantine = events.filter(_is_unreadable()).select(
        "fetch_id", "url", "fetched_at", "body"
    )
    VersionedTable(spark, f"{output_dir}/quarantine").publish(quarantine)

    changes = _get_log_versions(events)
    # Materialize first, so the tasks that sort and write the documents do not also hold this join's buffers.
    ordinals = materialize(
        table.history(changes).groupBy("url").agg(F.max("ordinal").alias("ordinal"))
    )
    table.upsert(changes.join(ordinals, "url", "left"), table.next_batch_id())

    scalar_cols = ["name", "is_default", "height", "weight", "base_experience"]
    # An array of one nested field has the same length as moves, and lets Spark prune the other fields.
    n_moves = array_length(F.col("moves.move.name")).alias("n_moves")
    merged = table.read(columns=["deleted", "ordinal", *scalar_cols, n_moves])
    return _get_active_entities(merged).select(
        "url", "action", "fetch_id", *scalar_cols, "n_moves"
    )


def read_merged_entities(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the active entities from the table maintained by ``snapshot_upsert``, each with its source event.

    ``action`` is ``kept`` or ``updated`` for rows from the initial snapshot, and ``inserted`` for new URLs.
    """
    active_entities = _get_active_entities(_open_merged_table(spark, output_dir).read())
    return active_entities.select(
        *schemas.TABLES["entities"].names, *EVENT_ORDER, "action"
    )


def entities_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime | str = "2026-03-16",
    output_dir: str | None = None,
) -> DataFrame:
    """Rebuild the typed entity table as of ``moment``, which is treated as UTC if it has no time zone.

    Publishes the nested table to ``output_dir`` and returns a summary of each row, including its source fetch if the
    log has one at or before the cutoff.
    """
    moment = datetime.fromisoformat(moment) if isinstance(moment, str) else moment
    cutoff = moment if moment.tzinfo else moment.replace(tzinfo=UTC)
    events = _latest_or_unreadable(
        read_table(spark, data_dir, "fetch_log").filter(F.col("fetched_at") <= cutoff)
    )
    versions = (
        _read_snapshot_versions(spark, data_dir)
        .drop("ordinal")
        .unionByName(_get_log_versions(events))
    )
    active_entities = (
        latest_rows(versions, ["url"], _VERSION_ORDER)
        .filter("NOT deleted")
        .drop("deleted", "precedence")
    )
    stored = VersionedTable(
        spark, output_folder(spark, output_dir, "entities-as-of")
    ).publish(active_entities)

    scalar_cols = [
        "id",
        "name",
        "is_default",
        "height",
        "weight",
        "sort_order",
        "base_experience",
    ]
    counts = [
        array_length(F.col(name)).alias(f"n_{name}")
        for name in ("stats", "types", "moves")
    ]
    counts.append(
        nested_length(F.col("moves.version_group_details")).alias("n_details")
    )
    return stored.select(
        "url",
        "fetch_id",
        "fetched_at",
        *scalar_cols,
        F.col("species.name").alias("species"),
        *counts,
    )


def _open_merged_table(spark: SparkSession, output_dir: str) -> UpsertTable:
    # With one bucket per shuffle partition, the shuffle that deduplicates by URL also partitions the rows by bucket.
    n_buckets = tuning.upsert_buckets(spark, default=tuning.shuffle_partitions(spark))
    return UpsertTable(
        spark, f"{output_dir}/entities", ["url"], _VERSION_ORDER, n_buckets
    )


def _get_active_entities(merged: DataFrame) -> DataFrame:
    action = (
        F.when(F.col("fetch_id").isNull(), "kept")
        .when(F.col("ordinal").isNull(), "inserted")
        .otherwise("updated")
    )
    return merged.filter("NOT deleted").withColumn("action", action)


def _read_snapshot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    null_event_cols = {
        name: F.lit(None).cast(schemas.TABLES["fetch_log"][name].dataType)
        for name in EVENT_ORDER
    }
    entities = read_table(spark, data_dir, "entities")
    return entities.withColumns(
        {**null_event_cols, "deleted": F.lit(False), "precedence": F.bitwise_not("id")}
    )


def _get_log_versions(events: DataFrame) -> DataFrame:
    metadata_cols = [
        F.col("document").isNull().alias("deleted"),
        F.lit(0).cast("long").alias("precedence"),
    ]
    versions = events.filter(~_is_unreadable()).select(
        "url", "document.*", *EVENT_ORDER, *metadata_cols
    )
    return versions.withColumnRenamed("order", "sort_order")


def _is_unreadable() -> Column:
    return F.col("problem").eqNullSafe("malformed")


def _latest_or_unreadable(fetch_log: DataFrame) -> DataFrame:
    """Return each entity's latest document or deletion, plus deduplicated malformed fetches. Decodes only these."""
    # Each malformed fetch has its own grouping key, so one shuffle both selects the latest rows and drops duplicates.
    events = fetch_log.filter(is_entity_state_event()).select(
        "url",
        *EVENT_ORDER,
        "status",
        "body",
        F.when(is_ok() & ~is_readable(), F.col("fetch_id")).alias("unreadable"),
    )
    decoded = with_documents(
        latest_rows(events, ["url", "unreadable"], EVENT_ORDER), schemas.ENTITY
    )
    return materialize(
        decoded.withColumn("body", F.when(F.col("document").isNull(), F.col("body")))
    )
