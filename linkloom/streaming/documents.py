"""Streaming jobs that ingest documents from the fetch log, keeping either the full history or the latest per URL."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom import schemas
from linkloom.concurrency import run_concurrently
from linkloom.functions.binding import with_column_once
from linkloom.functions.json_text import json_decode
from linkloom.sources.documents import is_deleted, is_ok, is_readable
from linkloom.sources.fetch_log import EVENT_ORDER
from linkloom.storage.upserts import UpsertTable
from linkloom.storage.versioned import VersionedTable
from linkloom.streaming.log_stream import LogJob, deduplicate_fetches

_FETCH_COLUMNS = ("fetch_id", "url", "fetched_at")

# The field used as the label for each document kind.
_LABELS = {"entity": "name", "chain": "chain.species.name", "category": "name"}


def stream_document_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse each downloaded body exactly once into the typed table for its kind, quarantining any that fail."""
    return DocumentIngest(spark, output_dir).replay(data_dir)


class DocumentIngest(LogJob):
    """Appends to the ``entity``, ``chain``, ``category`` and ``quarantine`` tables, one version per batch."""

    columns = (*_FETCH_COLUMNS, "kind", "status", "body")

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.tables = {
            name: VersionedTable(spark, f"{self.output_dir}/{name}")
            for name in (*_LABELS, "quarantine")
        }

    def transform(self, log_df: DataFrame) -> DataFrame:
        df = deduplicate_fetches(log_df.filter(is_ok()).drop("status"))
        for kind, schema in schemas.DOCUMENTS.items():
            df = with_column_once(
                df, kind, F.when(F.col("kind") == kind, json_decode("body", schema))
            )
        parsed_kinds = (
            F.when(F.col(kind).isNotNull(), kind) for kind in schemas.DOCUMENTS
        )
        routed_df = df.withColumn(
            "destination", F.coalesce(*parsed_kinds, F.lit("quarantine"))
        )
        return routed_df.withColumn(
            "body", F.when(F.col("destination") == "quarantine", F.col("body"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        def append_to_table(destination: str, *columns: str) -> None:
            df = batch_df.filter(F.col("destination") == destination).select(
                *_FETCH_COLUMNS, *columns
            )
            self.tables[destination].publish(df, batch_id)

        batch_df.persist()
        try:
            # The first write populates the cache, so bodies are parsed and streaming state is updated only once.
            append_to_table("quarantine", "kind", "body")
            run_concurrently(
                self.spark,
                *(
                    partial(append_to_table, kind, f"{kind}.*")
                    for kind in schemas.DOCUMENTS
                ),
            )
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        def read_destination(destination: str, *extra_columns: Column) -> DataFrame:
            df = self.tables[destination].read_all()
            return df.select(
                *_FETCH_COLUMNS, F.lit(destination).alias("destination"), *extra_columns
            )

        document_id = F.col("id").alias("document_id")
        typed_dfs = (
            read_destination(kind, document_id, F.col(label).alias("label"))
            for kind, label in _LABELS.items()
        )
        return reduce(DataFrame.union, typed_dfs).unionByName(
            read_destination("quarantine"), allowMissingColumns=True
        )


def stream_latest_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest raw document per URL. Late-arriving rows never override a newer document or deletion."""
    return LatestDocuments(spark, output_dir).replay(data_dir)


class LatestDocuments(LogJob):
    """Upserts into the ``documents`` table, keeping deleted URLs as tombstones with a null body."""

    columns = (*_FETCH_COLUMNS, "kind", "status", "body")

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        super().__init__(spark, output_dir)
        self.documents = UpsertTable(
            spark, f"{self.output_dir}/documents", ["url"], EVENT_ORDER
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        return log_df.filter(is_deleted() | is_readable()).select(
            "url",
            "kind",
            "fetch_id",
            "fetched_at",
            is_deleted().alias("deleted"),
            F.when(is_ok(), F.col("body")).alias("body"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.documents.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return (
            self.documents.read()
            .withColumn("body_sha256", F.sha2("body", 256))
            .drop("body")
        )
