"""Streaming source for the fetch log, and the base class for jobs that consume it."""

from __future__ import annotations

import math
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkloom import schemas, tuning
from linkloom.sources.tables import read_table, table_path
from linkloom.storage import files
from linkloom.storage.versioned import VersionedTable
from linkloom.storage.workspace import output_folder

# Deduplication state is unbounded and would exhaust the heap, so use RocksDB unless the session sets a state store.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_QUERY_START_LOCK = threading.Lock()

_REPLAY_BATCHES = 3
_SLICES_PER_BATCH = 4
_MAX_FILES_PER_BATCH = 10_000

# By default Spark skips files more than a week older than the newest, such as those from a restored backlog.
_UNLIMITED_FILE_AGE = "365000d"


def read_log_stream(
    spark: SparkSession, log_dir: str, columns: Sequence[str], files_per_batch: int
) -> DataFrame:
    """Stream the given ``columns`` from existing and new Parquet files in ``log_dir``."""
    schema = schemas.prune_schema(schemas.TABLES["fetch_log"], *columns)
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(schema).parquet(log_dir)


def deduplicate_fetches(df: DataFrame) -> DataFrame:
    """Deduplicate on ``fetch_id``, regardless of how far apart the duplicates arrive.

    Spark shuffles all rows with the same ID to one task. Duplicates within an Arrow batch are dropped before the
    shuffle, so a heavily repeated row does not cause skew. Only the IDs are sent to the Python workers.
    """

    def is_first_occurrence(ids: pa.Array) -> pa.Array:
        mask = np.zeros(len(ids), bool)
        mask[np.unique(ids.to_numpy(), return_index=True)[1]] = True
        return pa.array(mask)

    first_occurrence_udf = F.arrow_udf(
        is_first_occurrence, "boolean"
    ).asNondeterministic()
    return df.filter(first_occurrence_udf("fetch_id")).dropDuplicates(["fetch_id"])


class LogJob(ABC):
    """Base class for jobs that apply each micro-batch of the fetch log to tables under ``output_dir``."""

    columns: Sequence[str]

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.output_dir = output_folder(spark, output_dir, type(self).__name__)

    @abstractmethod
    def transform(self, log_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the selected ``columns`` of the log."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch. Must be idempotent, since the last batch may be replayed after a restart."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last written batch."""

    def start(
        self,
        log_dir: str,
        files_per_batch: int = _MAX_FILES_PER_BATCH,
        every: str | None = None,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Stream ``log_dir`` with trigger interval ``every`` (e.g. ``"1 minute"``), or ``availableNow`` if unset.

        The number of state ``partitions`` is fixed on the first run and defaults to the shuffle partition count.
        """
        stream_df = self.transform(
            read_log_stream(self.spark, log_dir, self.columns, files_per_batch)
        )
        writer = stream_df.writeStream.outputMode("update").foreachBatch(self.store)
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        with _state_settings(self.spark, partitions):
            return writer.start(checkpointLocation=f"{self.output_dir}/progress")

    def replay(self, data_dir: str) -> DataFrame:
        """Process the fetch log in ``data_dir`` in several micro-batches and return the result.

        An output directory is tied to one log. Later replays resume, picking up new files if the log is a directory.
        """
        log_df = read_table(self.spark, data_dir, "fetch_log", *self.columns)
        path = table_path(data_dir, "fetch_log")
        if files.is_folder(self.spark, path):
            query = self.start(path, _files_per_batch(log_df))
        else:
            query = self._start_on_slices(log_df)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def _start_on_slices(self, log_df: DataFrame) -> StreamingQuery:
        """Copy a single-file log into several files and stream those, since a file cannot span micro-batches."""
        n_rows = log_df.count()
        staging_table = VersionedTable(
            self.spark, f"{self.output_dir}/log", log_df.schema
        )
        if not staging_table.versions():
            staging_table.publish(
                log_df,
                rows_per_file=math.ceil(n_rows / (_REPLAY_BATCHES * _SLICES_PER_BATCH)),
            )
        # The input is bounded, so the number of state partitions can be sized from its row count.
        target_partitions = max(
            n_rows // tuning.rows_per_task(self.spark),
            self.spark.sparkContext.defaultParallelism,
        )
        partitions = min(target_partitions, tuning.shuffle_partitions(self.spark))
        return self.start(
            staging_table.versions()[0],
            _files_per_batch(staging_table.read()),
            partitions=partitions,
        )


def _files_per_batch(log_df: DataFrame) -> int:
    return min(
        max(math.ceil(len(log_df.inputFiles()) / _REPLAY_BATCHES), 1),
        _MAX_FILES_PER_BATCH,
    )


@contextmanager
def _state_settings(spark: SparkSession, partitions: int | None) -> Iterator[None]:
    """Temporarily apply state store settings to the session. A query retains the settings it was started with."""
    with _QUERY_START_LOCK:
        overrides = {
            name: value
            for name, value in _STATE_DEFAULTS.items()
            if spark.conf.get(name, None) is None
        }
        if partitions:
            overrides["spark.sql.shuffle.partitions"] = str(partitions)
        previous_values = {name: spark.conf.get(name, None) for name in overrides}
        for name, value in overrides.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_values.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
