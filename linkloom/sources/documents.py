"""Parse raw responses ``(url, status, body, error)`` into typed documents.

A response is *readable* if its status is 200 and its entire body is a single valid JSON object.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom import schemas
from linkloom.functions.binding import with_column_once
from linkloom.functions.json_text import is_json_object, json_decode
from linkloom.sources.tables import read_table
from linkloom.storage.versioned import VersionedTable

OK = 200
NOT_MODIFIED = 304
DELETED = (404, 410)

_QUARANTINE_COLUMNS = ("reason", "status", "body", "error")


def is_ok() -> Column:
    """Return whether a response has status 200. Never null."""
    return F.col("status").eqNullSafe(OK)


def is_deleted() -> Column:
    """Return whether a response indicates a deleted document (404 or 410). Never null."""
    return F.col("status").isNotNull() & F.col("status").isin(*DELETED)


def is_transient_failure() -> Column:
    """Return whether a request got no response, was rate limited (429) or hit a server error (5xx). Never null."""
    return (
        F.col("status").isNull() | (F.col("status") == 429) | (F.col("status") >= 500)
    )


def is_readable() -> Column:
    """Return whether a response has status 200 and a valid JSON object as its body. Never null."""
    return F.when(is_ok(), is_json_object("body")).otherwise(False)


def with_documents(responses: DataFrame, schema: StructType) -> DataFrame:
    """Add the parsed ``document`` and, for unreadable responses, a ``problem``: malformed, deleted or failed."""
    decoded = with_column_once(
        responses, "document", F.when(is_ok(), json_decode("body", schema))
    )
    problem = (
        F.when(is_ok(), "malformed").when(is_deleted(), "deleted").otherwise("failed")
    )
    return decoded.withColumn("problem", F.when(F.col("document").isNull(), problem))


def readable_documents(responses: DataFrame, schema: StructType) -> DataFrame:
    """Filter to readable responses and append the fields of ``schema`` as columns."""
    decoded = with_column_once(
        responses.filter(is_ok()), "document", json_decode("body", schema)
    )
    return decoded.filter(F.col("document").isNotNull()).select(
        *responses.columns, "document.*"
    )


def read_documents(
    spark: SparkSession, data_dir: str, kind: str, *fields: str
) -> DataFrame:
    """Read ``url`` and the dotted ``fields`` from all readable stored documents of the given ``kind``."""
    schema = schemas.prune_schema(schemas.DOCUMENTS[kind], *fields)
    return readable_documents(
        read_table(spark, data_dir, f"{kind}_docs"), schema
    ).select("url", *schema.names)


class LoadResult(NamedTuple):
    """The output of a load: typed ``documents`` and a ``quarantine`` of raw responses with their rejection reasons."""

    documents: DataFrame
    quarantine: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> LoadResult:
        """Split a table version written by ``store_documents`` into documents and quarantined responses."""
        return cls(
            df.filter(F.col("table") == "documents").drop(
                "table", *_QUARANTINE_COLUMNS
            ),
            df.filter(F.col("table") == "quarantine").select(
                "url", *_QUARANTINE_COLUMNS
            ),
        )


def store_documents(
    decoded: DataFrame, target: VersionedTable, strict: bool = False
) -> LoadResult:
    """Write the output of ``with_documents`` to separate partitions for typed documents and quarantined responses.

    A single write produces both, so bodies are parsed once and a rerun replaces them together. With ``strict``, the
    first unreadable response fails the write and nothing is published.
    """
    is_unreadable = F.col("problem").isNotNull()
    strict_error = F.raise_error(
        F.format_string("unreadable response for %s: %s", "url", "problem")
    )
    output = decoded.select(
        "url",
        "document.*",
        F.col("problem").alias("reason"),
        *(
            F.when(is_unreadable, F.col(name)).alias(name)
            for name in ("status", "body", "error")
        ),
        F.when(is_unreadable, strict_error if strict else F.lit("quarantine"))
        .otherwise("documents")
        .alias("table"),
    )
    return LoadResult.of(target.publish(output, partition_by=["table"]))
