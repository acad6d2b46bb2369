"""Approximate nearest neighbour search for low-dimensional integer vectors that scales linearly with row count."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.functions.vectors import to_lists, to_matrix
from linkloom.operators.ordering import with_global_position
from linkloom.storage.workspace import materialize, materialize_with_metrics

# Each task scans a contiguous range of a curve. Partitions are kept large so that few points lie near a boundary.
_MAX_PARTITION_ROWS = 500_000
_MIN_PARTITION_ROWS = 5_000
_TARGET_PARTITIONS = 8

_POINTS_PER_CHUNK = 128


def nearest_neighbours(
    points: DataFrame, k: int, curves: int = 5, reach: int = 256
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each row in ``points`` ``(id, vector)``.

    Returns ``id``, ``neighbour_id``, a 1-based ``position`` and the exact ``squared_distance``. Points are sorted along
    several randomly rotated and shifted Z-order ``curves``, and compared with the ``reach`` points on either side.
    Two close points are rarely far apart on every curve. Sorting balances the work for any distribution, even if
    most points are identical. Partition boundaries use exact positions, so the result is deterministic.
    """
    points, metrics = materialize_with_metrics(
        points.select(
            F.col("id").cast("bigint"), F.col("vector").cast("array<bigint>")
        ),
        n=F.count("*"),
        low=F.coalesce(F.min(F.array_min("vector")), F.lit(0)),
        high=F.coalesce(F.max(F.array_max("vector")), F.lit(0)),
    )
    n_rows = metrics["n"] * curves
    n_partitions = max(
        math.ceil(n_rows / _MAX_PARTITION_ROWS),
        min(n_rows // _MIN_PARTITION_ROWS, _TARGET_PARTITIONS),
        1,
    )
    partition_id = (
        F.floor((F.col("position") - 1) / max(n_rows, 1) * n_partitions)
        .cast("int")
        .alias("stretch")
    )

    scan = partial(_scan_partition, k=k, reach=max(reach, k * curves))
    add_sort_keys = partial(
        _compute_z_order_keys, curves=curves, low=metrics["low"], high=metrics["high"]
    )
    keyed = materialize(
        points.mapInArrow(
            add_sort_keys, "place binary, id bigint, vector array<bigint>"
        )
    )
    indexed = with_global_position(keyed, ["place", "id"]).select(
        partition_id, "position", "id", "vector"
    )
    # An explicit partition count stops AQE from coalescing partitions that are small but expensive to scan.
    partitioned = (
        indexed.repartitionById(n_partitions, "stretch")
        .sortWithinPartitions("position")
        .select("id", "vector")
    )
    matches = partitioned.mapInArrow(
        scan, "id bigint, squared_distance array<bigint>, neighbour_id array<bigint>"
    )
    candidates = F.flatten(
        F.collect_list(F.arrays_zip("squared_distance", "neighbour_id"))
    )
    nearest = matches.groupBy("id").agg(
        F.slice(F.sort_array(F.array_distinct(candidates)), 1, k).alias("best")
    )
    ranked = nearest.select("id", F.posexplode("best").alias("at", "match"))
    return ranked.select(
        "id",
        "match.neighbour_id",
        (F.col("at") + 1).alias("position"),
        "match.squared_distance",
    )


def _compute_z_order_keys(
    batches: Iterator[pa.RecordBatch], curves: int, low: int, high: int
) -> Iterator[pa.RecordBatch]:
    """Compute one sort key per point and curve: the curve index followed by the interleaved coordinate bits."""
    for batch in filter(len, batches):
        vectors = to_matrix(batch.column("vector"))
        n_points, width = vectors.shape
        radius = (high - low + 1) * math.sqrt(width)
        bits = np.arange(math.ceil(math.log2(4 * radius)))[::-1]
        for curve in range(curves):
            rng = np.random.default_rng(curve)
            rotation = np.linalg.qr(rng.normal(size=(width, width)))[0]
            cells = (
                (vectors - low) @ rotation + radius * (1 + 2 * rng.random(width))
            ).astype(np.int64)
            interleaved = (
                ((cells[:, None, :] >> bits[:, None]) & 1)
                .astype(np.uint8)
                .reshape(n_points, -1)
            )
            keys = np.insert(np.packbits(interleaved, axis=1), 0, curve, axis=1)
            key_array = pa.Array.from_buffers(
                pa.binary(keys.shape[1]), n_points, [None, pa.py_buffer(keys.tobytes())]
            )
            yield batch.add_column(0, "place", key_array.cast(pa.binary()))


def _scan_partition(
    batches: Iterator[pa.RecordBatch], k: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition with a sliding window, buffering only the current batch and the preceding overlap."""
    buffered, offset = [], 0
    for batch in filter(len, batches):
        points = pa.concat_batches([*buffered, batch])
        starts = range(
            offset, len(points) - reach - _POINTS_PER_CHUNK + 1, _POINTS_PER_CHUNK
        )
        yield from _scan_chunks(points, starts, k, reach)
        offset += len(starts) * _POINTS_PER_CHUNK
        buffered = [points.slice(max(offset - reach, 0))]
        offset = min(offset, reach)
    for points in buffered:
        yield from _scan_chunks(
            points, range(offset, len(points), _POINTS_PER_CHUNK), k, reach
        )


def _scan_chunks(
    points: pa.RecordBatch, starts: range, k: int, reach: int
) -> Iterator[pa.RecordBatch]:
    ids = points.column("id").to_numpy(zero_copy_only=False)
    vectors = to_matrix(points.column("vector"))
    for start in starts:
        chunk = slice(start, start + _POINTS_PER_CHUNK)
        window = slice(max(chunk.start - reach, 0), chunk.stop + reach)
        # Deduplicate, since a window that spans two curves can contain the same point twice.
        candidate_ids, first_idx = np.unique(ids[window], return_index=True)
        candidates = vectors[window][first_idx]
        # Rank in floating point, centred on a nearby point for precision, then compute exact integer distances.
        chunk_deltas, candidate_deltas = (
            (x - vectors[start]).astype(float) for x in (vectors[chunk], candidates)
        )
        distance_scores = (candidate_deltas**2).sum(
            axis=1
        ) - 2 * chunk_deltas @ candidate_deltas.T
        distance_scores[
            np.arange(len(chunk_deltas)), np.searchsorted(candidate_ids, ids[chunk])
        ] = np.inf
        n_neighbours = min(k, len(candidate_ids) - 1)
        top_idx = np.argpartition(distance_scores, n_neighbours, axis=1)[
            :, :n_neighbours
        ]
        distances = ((vectors[chunk][:, None] - candidates[top_idx]) ** 2).sum(axis=2)
        yield pa.record_batch(
            {
                "id": ids[chunk],
                "squared_distance": to_lists(distances),
                "neighbour_id": to_lists(candidate_ids[top_idx]),
            }
        )
