"""Response sources: a common interface for fetching live, recorded or cached responses by URL."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom import schemas
from linkloom.operators.joins import lookup
from linkloom.operators.membership import prefilter_by_keys
from linkloom.operators.ranking import latest_rows
from linkloom.sources.documents import is_transient_failure
from linkloom.storage import files
from linkloom.storage.workspace import materialize_with_count

_MIN_BATCH_SIZE = 50
_FAILURE_SCHEMA = StructType(
    [
        *schemas.COUNTED_RESPONSE,
        *schemas.record(failed_at=schemas.TIMESTAMP, run=schemas.STRING),
    ]
)


class ResponseSource(ABC):
    """Maps a DataFrame of distinct non-null URLs to at most one ``(url, status, body, error)`` row each."""

    # True if the source returns a row for every URL, so callers can skip checking for missing responses.
    answers_every_url = False

    @abstractmethod
    def fetch(self, urls_df: DataFrame) -> DataFrame:
        """Return the responses for exactly these URLs. Rereading them gives the same rows and sends no requests."""

    def covering(self, urls_df: DataFrame) -> DataFrame:
        """Return the responses for these URLs and possibly others, for callers that then join on URL."""
        return self.fetch(urls_df)


@dataclass(frozen=True)
class RecordedResponses(ResponseSource):
    """Replays a table of recorded responses instead of calling the service.

    Selecting rows by URL would shuffle raw bodies, so ``covering`` returns the whole table and lets the caller prune
    the bodies before its own join. Set ``sparse`` if only a small fraction of the rows will be requested: the other
    bodies are then filtered out before parsing, regardless of the number of URLs.
    """

    table: DataFrame
    sparse: bool = False

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        return lookup(self.table, urls_df, ["url"], "inner")

    def covering(self, urls_df: DataFrame) -> DataFrame:
        return (
            prefilter_by_keys(self.table, urls_df, "url") if self.sparse else self.table
        )


@dataclass(frozen=True)
class ResponseStore(ResponseSource):
    """Caches every response from ``upstream`` in a Parquet table at ``path``, so that no URL is requested twice.

    Missing URLs are fetched and appended in up to ``instalments`` batches. An interruption loses at most one batch,
    and the next run requests only what is still missing. URLs that ``upstream`` has no row for are tracked in a side
    table. With ``retry_failures``, transient failures are also tracked separately and retried once in each later run.
    """

    spark: SparkSession
    path: str
    upstream: ResponseSource
    instalments: int = 1
    retry_failures: bool = False
    _run: str = field(default_factory=lambda: uuid.uuid4().hex, init=False)

    def read(self) -> DataFrame:
        """Return the latest response for each URL."""
        cached_df = read_or_empty(self.spark, self.path, schemas.COUNTED_RESPONSE)
        if not self.retry_failures:
            return cached_df
        failures_df = latest_rows(self._failures(), ["url"], ["failed_at"])
        return cached_df.union(
            failures_df.select(*cached_df.columns).join(cached_df, "url", "left_anti")
        )

    def fetch(self, urls_df: DataFrame) -> DataFrame:
        return RecordedResponses(self.covering(urls_df)).fetch(urls_df)

    def covering(self, urls_df: DataFrame) -> DataFrame:
        self.fill(urls_df)
        return self.read()

    def fill(
        self, urls_df: DataFrame, on_stored: Callable[[DataFrame], None] | None = None
    ) -> int:
        """Fetch and store the URLs that have not been processed yet, and return their count.

        ``on_stored`` is called with each batch of responses, for callers that need only the newly stored rows.
        """
        absent_path = f"{self.path}.unanswered"
        cached_df, absent_df = (
            read_or_empty(self.spark, path, urls_df.schema)
            for path in (self.path, absent_path)
        )
        processed_df = cached_df.union(absent_df).union(
            self._failures().filter(F.col("run") == self._run).select("url")
        )
        missing_df, n_missing = materialize_with_count(
            urls_df.join(processed_df, "url", "left_anti")
        )
        if n_missing == 0 and files.exists(self.spark, self.path):
            return 0
        n_batches = max(min(self.instalments, n_missing // _MIN_BATCH_SIZE), 1)
        for batch_id in range(n_batches):
            batch_df = self.upstream.fetch(
                missing_df.filter(
                    F.pmod(F.xxhash64("url"), F.lit(n_batches)) == batch_id
                )
            )
            self._append(batch_df)
            if on_stored:
                on_stored(batch_df)
        if not self.upstream.answers_every_url:
            missing_df.join(self.read(), "url", "left_anti").write.parquet(
                absent_path, mode="append"
            )
        return n_missing

    def _failures(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.path}.failures", _FAILURE_SCHEMA)

    def _append(self, responses_df: DataFrame) -> None:
        responses_df = responses_df.to(schemas.COUNTED_RESPONSE)
        if self.retry_failures:
            audit_columns = {
                "failed_at": F.current_timestamp(),
                "run": F.lit(self._run),
            }
            failures_df = responses_df.filter(is_transient_failure()).withColumns(
                audit_columns
            )
            failures_df.write.parquet(f"{self.path}.failures", mode="append")
            responses_df = responses_df.filter(~is_transient_failure())
        responses_df.write.parquet(self.path, mode="append")


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the Parquet table at ``path``, or return an empty DataFrame if it does not exist."""
    if files.exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.range(0).select(
        *(F.lit(None).cast(column.dataType).alias(column.name) for column in schema)
    )
