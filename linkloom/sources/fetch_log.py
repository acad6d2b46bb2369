"""Helpers for the log of refresh attempts. Rows arrive in any order, and those sharing a ``fetch_id`` are duplicates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom.sources.documents import DELETED, OK, is_deleted, with_documents

# Sort key that puts a URL's events in event-time order, regardless of arrival order.
EVENT_ORDER = ("fetched_at", "fetch_id")


def is_entity_state_event() -> Column:
    """Return whether a row deletes an entity or, provided its body can be parsed, sets its current state."""
    return (F.col("kind") == "entity") & F.col("status").isin(OK, *DELETED)


def entity_versions(log_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the ``url``, event order columns and ``document`` (null if deleted) of each valid entity state event."""
    parsed_df = with_documents(log_df.filter(is_entity_state_event()), schema)
    return parsed_df.filter(is_deleted() | F.col("document").isNotNull()).select(
        "url", *EVENT_ORDER, "document"
    )
