"""Versioned Parquet tables with atomic replace and append. Existing files are never modified."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linkloom.storage import files

_VERSION_FOLDER = re.compile(r"v(\d+)-[0-9a-f]+")


@dataclass
class VersionedTable:
    """A directory of numbered Parquet versions, each committed by Spark's ``_SUCCESS`` marker.

    Partial writes are never visible and nothing is overwritten, so readers always see a consistent snapshot.
    Superseded versions are not cleaned up automatically. Passing ``schema`` skips schema inference, and is
    required to read an empty partitioned version.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    _complete: set[str] = field(default_factory=set, init=False, repr=False)

    def versions(self) -> dict[int, str]:
        """Return the path of each committed version, keyed by version number, oldest first."""
        return {
            int(match[1]): f"{self.path}/{name}"
            for name in files.child_names(self.spark, self.path)
            if (match := _VERSION_FOLDER.fullmatch(name)) and self._is_complete(name)
        }

    def _is_complete(self, name: str) -> bool:
        if name not in self._complete and files.exists(
            self.spark, f"{self.path}/{name}/_SUCCESS"
        ):
            self._complete.add(name)
        return name in self._complete

    def publish(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
        rows_per_file: int = 0,
    ) -> DataFrame:
        """Write ``df`` as ``version`` (by default the next one) and return a DataFrame over the written files.

        Readers see one write per version, so replaying a micro-batch under the same version number is idempotent.
        """
        if version is None:
            version = max(self.versions(), default=-1) + 1
        version_path = f"{self.path}/v{version:08d}-{uuid.uuid4().hex[:8]}"
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(version_path, partitionBy=list(partition_by) or None)
        self.schema = self.schema or df.schema
        return self.spark.read.schema(df.schema).parquet(version_path)

    def read(self, versions: Iterable[int] | None = None) -> DataFrame:
        """Read the union of the given ``versions``, defaulting to the latest version."""
        committed_paths = self.versions()
        if versions is None:
            if not committed_paths:
                raise FileNotFoundError(f"nothing has been published at {self.path}")
            versions = [max(committed_paths)]
        reader = (
            self.spark.read
            if self.schema is None
            else self.spark.read.schema(self.schema)
        )
        return reader.parquet(*(committed_paths[version] for version in versions))

    def read_all(self) -> DataFrame:
        """Read all versions of an append-only table that writes one version per batch."""
        return self.read(self.versions())
