"""A keyed table that supports upserts without reading or rewriting the buckets that a batch does not affect."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkloom import tuning
from linkloom.operators.joins import LookupTable, lookup
from linkloom.operators.ranking import latest_rows
from linkloom.storage import files
from linkloom.storage.versioned import VersionedTable

_LAYER_FOLDER = re.compile(r"layer=(\d+)-of-(\d+)-since-(\d+)")


class _Layer(NamedTuple):
    """A Parquet ``folder`` with one ``bucket``'s latest row per key from batches ``first`` through ``last``."""

    bucket: int
    n_buckets: int
    first: int
    last: int
    folder: str


class UpsertTable:
    """Merge-on-read table that keeps the latest row per key by ``order``, regardless of which batch wrote it.

    Keys are hashed into ``n_buckets``, by default one per core; the first non-empty write fixes that number. A batch
    adds a layer to each bucket it affects. A bucket with more than ``max_layers`` compacts its newest layers, and
    includes an older, larger one only once their combined size matches it. This keeps write amplification logarithmic.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order: Sequence[str],
        n_buckets: int | None = None,
        max_layers: int = 12,
    ):
        self._spark = spark
        self._batches, self._merges = (
            VersionedTable(spark, f"{path}/{name}") for name in ("batches", "merges")
        )
        self._no_rows = VersionedTable(spark, f"{path}/columns")
        self._keys = list(keys)
        self._order = list(order)
        self._max_layers = max_layers
        self._wanted_buckets = n_buckets or tuning.upsert_buckets(spark)
        self._listed: dict[str, list[_Layer]] = {}
        self._schema: StructType | None = None

    def next_batch_id(self) -> int:
        """Return the last stored batch ID plus one, or 0 for a new table."""
        return max(self._batches.versions(), default=-1) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Batch IDs start at 0, and replaying a batch is idempotent."""
        self._schema = df.schema
        # A replayed batch is written again, since a stream commits its state only when the rows are computed.
        self._write(self._batches, df, F.lit(batch_id), batch_id)
        stacks = self._stacks(batch_id)
        if not stacks:
            self._no_rows.publish(df.limit(0))
        to_compact = [
            self._worth_merging(stack)
            for stack in stacks.values()
            if len(stack) > self._max_layers
        ]
        if to_compact:
            first_ids = F.create_map(
                *(
                    F.lit(x)
                    for group in to_compact
                    for x in (group[-1].bucket, group[-1].first)
                )
            )
            merged_df = self._read(layer for group in to_compact for layer in group)
            self._write(self._merges, merged_df, first_ids[self._bucket()], batch_id)

    def read(
        self, batch_id: int | None = None, columns: Sequence[Column | str] = ()
    ) -> DataFrame:
        """Read the table as of a batch (default: the latest), shuffling only recently updated keys where possible.

        Spark cannot push column pruning through the deduplication. If ``columns`` are given, they are computed at scan
        time, and only they, the keys and the ordering columns are shuffled and returned.
        """

        def scan(layers: Iterable[_Layer]) -> DataFrame:
            df = self._read(layers)
            return df.select(*self._keys, *self._order, *columns) if columns else df

        stacks = self._stacks(batch_id).values()
        resolved_df = scan(stack[0] for stack in stacks if len(stack) == 1)
        multi_layer_stacks = [stack for stack in stacks if len(stack) > 1]
        if not multi_layer_stacks:
            return resolved_df
        base_df = scan(stack[-1] for stack in multi_layer_stacks)
        delta_df = scan(layer for stack in multi_layer_stacks for layer in stack[:-1])
        delta_keys = LookupTable(
            delta_df.select(*self._keys).distinct().withColumn("_touched", F.lit(True)),
            self._keys,
        )
        if delta_keys.fits_broadcast:
            flagged_df = delta_keys.attach(base_df)
            resolved_df = resolved_df.unionByName(
                flagged_df.filter("_touched IS NULL").drop("_touched")
            )
            base_df = flagged_df.filter("_touched").drop("_touched")
        return resolved_df.unionByName(self._resolve(delta_df.unionByName(base_df)))

    def history(self, keys_df: DataFrame) -> DataFrame:
        """Return all stored rows for the given distinct keys, including superseded ones, reading only their buckets."""
        buckets = {
            row[0] for row in keys_df.select(self._bucket()).distinct().collect()
        }
        return self._rows_for(keys_df, buckets, None)

    def changes(self, batch_id: int) -> DataFrame:
        """Return the keys the batch inserted or updated, with their ``before`` (null on insert) and ``after`` rows."""
        layers = self._layers_in(batch_id, self._batches.versions()[batch_id])
        batch_df = self._read(layers)
        row = F.struct(
            *self._order,
            *(
                name
                for name in batch_df.columns
                if name not in self._keys + self._order
            ),
        )
        after_df = batch_df.select(*self._keys, row.alias("after"))
        if batch_id == 0:
            return after_df.withColumn(
                "before", F.lit(None).cast(after_df.schema["after"].dataType)
            )
        history_df = self._rows_for(
            batch_df, {layer.bucket for layer in layers}, batch_id - 1
        )
        before_df = self._resolve(history_df).select(*self._keys, row.alias("before"))
        before, after = (
            F.struct(*(F.col(side)[name] for name in self._order))
            for side in ("before", "after")
        )
        return after_df.join(before_df, self._keys, "left").filter(
            F.col("before").isNull() | (after > before)
        )

    def expired_folders(self, keep_batches: int = 2) -> list[str]:
        """List the directories that can be deleted without breaking reads as of the last ``keep_batches`` batches.

        A stream needs to retain two batches, since it may replay its last one.
        """
        retained = list(self._batches.versions())[-keep_batches:]
        live_layers = (
            layer
            for batch_id in retained
            for stack in self._stacks(batch_id).values()
            for layer in stack
        )
        live_folders = {layer.folder.rpartition("/")[0] for layer in live_layers}
        return [
            folder
            for batch_id, folder in self._writes()
            if batch_id < retained[0] and folder not in live_folders
        ]

    def _resolve(self, df: DataFrame) -> DataFrame:
        return latest_rows(df, self._keys, self._order)

    def _n_buckets(self) -> int:
        return next((layer.n_buckets for layer in self._layers()), self._wanted_buckets)

    def _bucket(self) -> Column:
        return F.pmod(F.hash(*self._keys), F.lit(self._n_buckets()))

    def _write(
        self,
        table: VersionedTable,
        df: DataFrame,
        first_batch_id: Column,
        last_batch_id: int,
    ) -> None:
        latest_df = self._resolve(df)
        n_buckets = self._n_buckets()
        # Buckets use Spark's shuffle hash, so each is already in one task if the partition count divides n_buckets.
        if n_buckets % tuning.shuffle_partitions(df.sparkSession):
            latest_df = latest_df.repartition(n_buckets, *self._keys)
        layer = F.format_string(
            f"%d-of-{n_buckets}-since-%d", self._bucket(), first_batch_id
        )
        table.publish(
            latest_df.withColumn("layer", layer), last_batch_id, partition_by=["layer"]
        )

    def _read(self, layers: Iterable[_Layer]) -> DataFrame:
        if self._schema is None:
            stored = self._layers()
            self._schema = (
                self._spark.read.parquet(stored[-1].folder)
                if stored
                else self._no_rows.read()
            ).schema
        folders = [layer.folder for layer in layers]
        df = self._spark.read.schema(self._schema).parquet(*folders)
        return df if folders else df.limit(0)

    def _rows_for(
        self, keys_df: DataFrame, buckets: set[int], batch_id: int | None
    ) -> DataFrame:
        stacks = self._stacks(batch_id)
        stored_df = self._read(
            layer for bucket in buckets for layer in stacks.get(bucket, ())
        )
        return lookup(stored_df, keys_df.select(*self._keys), self._keys, "inner")

    def _worth_merging(self, stack: list[_Layer]) -> list[_Layer]:
        """Select at least two layers to compact: from the newest to the oldest no larger than all newer ones combined."""
        sizes = [files.total_bytes(self._spark, layer.folder) for layer in stack]
        max_depth = max(
            (
                depth
                for depth in range(1, len(stack))
                if sizes[depth] <= sum(sizes[:depth])
            ),
            default=1,
        )
        return stack[: max_depth + 1]

    def _stacks(self, batch_id: int | None) -> dict[int, list[_Layer]]:
        """Return each bucket's live layers as of a batch, newest first."""
        stacks = defaultdict(list)
        for layer in sorted(
            self._layers(), key=lambda layer: (-layer.last, layer.first)
        ):
            if batch_id is None or layer.last <= batch_id:
                stack = stacks[layer.bucket]
                if not stack or layer.last < stack[-1].first:
                    stack.append(layer)
        return dict(stacks)

    def _writes(self) -> list[tuple[int, str]]:
        return [*self._merges.versions().items(), *self._batches.versions().items()]

    def _layers(self) -> list[_Layer]:
        return [
            layer
            for batch_id, folder in self._writes()
            for layer in self._layers_in(batch_id, folder)
        ]

    def _layers_in(self, batch_id: int, folder: str) -> list[_Layer]:
        if folder not in self._listed:
            matches = filter(
                None,
                map(_LAYER_FOLDER.fullmatch, files.child_names(self._spark, folder)),
            )
            self._listed[folder] = [
                _Layer(*map(int, m.groups()), batch_id, f"{folder}/{m[0]}")
                for m in matches
            ]
        return self._listed[folder]
