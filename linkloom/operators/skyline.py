"""Per-group skyline (Pareto frontier). A row dominates another if it is >= in all dimensions and > in at least one."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.functions.scalars import row_total
from linkloom.functions.vectors import to_matrix
from linkloom.operators.joins import lookup, skew_safe_join
from linkloom.storage.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_NUM_PIVOTS = 128

# Keep reshuffling the remaining points into new blocks while each pass retains at most this fraction of them.
_PRUNING_RATIO_THRESHOLD = 0.75


def skyline(
    df: DataFrame,
    group_col: str,
    vector_col: str,
    n_dims: int,
    block_rows: int = 20_000,
) -> DataFrame:
    """Return the non-dominated rows of each non-null group. ``vector_col`` must hold ``n_dims`` non-null integers.

    A locally dominated point cannot be in the skyline, so points are first pruned map-side and then in blocks of about
    ``block_rows``, until each group fits in one block. If too many points remain in a group, its blocks are compared
    with those whose bounds allow a dominating point. No task holds more than two blocks at a time.
    """
    points = df.select(
        F.col(group_col).alias("group"), F.col(vector_col).alias("vector")
    )
    points, n_points = materialize_with_count(
        points.mapInArrow(_prune_batches, points.schema).distinct()
    )
    for iteration in count():
        partitioned = _partition_into_blocks(points, n_points, block_rows, iteration)
        pruned = partitioned.groupBy("group", "block").applyInArrow(
            _prune_block, partitioned.schema
        )
        points, metrics = materialize_with_metrics(
            pruned, n=F.count("*"), split=F.count_if(F.col("n_blocks") > 1)
        )
        points = points.select("group", "vector")
        if not metrics["split"]:
            break
        if metrics["n"] > _PRUNING_RATIO_THRESHOLD * n_points:
            points = _prune_across_blocks(
                points, n_dims, math.ceil(metrics["n"] / block_rows)
            )
            break
        n_points = metrics["n"]
    return lookup(
        df, points.toDF(group_col, vector_col), [group_col, vector_col], "inner"
    )


def _partition_into_blocks(
    points: DataFrame, n_points: int, block_rows: int, seed: int
) -> DataFrame:
    if n_points <= block_rows:
        with_block_count = points.withColumn("n_blocks", F.lit(1))
    else:
        block_counts = points.groupBy("group").agg(
            F.ceil(F.count("*") / block_rows).alias("n_blocks")
        )
        with_block_count = lookup(points, block_counts, ["group"])
    with_block_id = with_block_count.withColumn(
        "block", F.pmod(F.xxhash64(F.lit(seed), "vector"), F.col("n_blocks"))
    )
    # Blocks are small in bytes but expensive to prune, so set the partition count to stop AQE from coalescing them.
    return with_block_id.repartition(2 * n_points // block_rows + 1, "group", "block")


def _prune_across_blocks(points: DataFrame, n_dims: int, n_blocks: int) -> DataFrame:
    """Range-partition points by coordinate sum and prune each block against only the blocks that could dominate it."""
    coordinates = [F.col("vector")[i] for i in range(n_dims)]
    with_total = points.withColumn("total", row_total(coordinates))
    partitioned = with_total.repartitionByRange(n_blocks, "group", "total", "vector")
    blocks = materialize(partitioned.withColumn("block", F.spark_partition_id()))
    per_block = blocks.groupBy("group", "block")
    lower_bounds = per_block.agg(F.min("total"), F.array(*map(F.min, coordinates)))
    upper_bounds = per_block.agg(F.max("total"), F.array(*map(F.max, coordinates)))
    block_pairs = skew_safe_join(
        lower_bounds.toDF("group", "defender", "lowest_total", "floor"),
        upper_bounds.toDF("group", "challenger", "highest_total", "ceiling"),
        ["group"],
    )
    may_dominate = F.forall(
        F.zip_with("ceiling", "floor", lambda upper, lower: upper >= lower), lambda x: x
    )
    block_pairs = block_pairs.filter(
        (F.col("highest_total") > F.col("lowest_total")) & may_dominate
    )

    pair_sides = block_pairs.select(
        "group",
        "defender",
        "challenger",
        F.explode(F.lit([True, False])).alias("defends"),
    )
    pair_sides = pair_sides.withColumn(
        "block",
        F.when(F.col("defends"), F.col("defender")).otherwise(F.col("challenger")),
    )
    pair_points = blocks.join(pair_sides, ["group", "block"]).select(
        "group", "defender", "challenger", "defends", "vector"
    )
    pair_keys = ["group", "defender", "challenger"]
    per_pair = pair_points.repartition(
        tuning.shuffle_partitions(points.sparkSession), *pair_keys
    ).groupBy(*pair_keys)
    dominated = per_pair.applyInArrow(_find_dominated_candidates, pair_points.schema)
    return blocks.select("group", "vector").join(
        dominated, ["group", "vector"], "left_anti"
    )


def _prune_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        group_ids = batch.column("group").dictionary_encode().indices.to_numpy()
        vectors = to_matrix(batch.column("vector"))
        by_group = np.split(
            np.argsort(group_ids), np.cumsum(np.bincount(group_ids))[:-1]
        )
        yield batch.take(
            np.concatenate(
                [
                    indices[_undominated_indices(vectors[indices])]
                    for indices in by_group
                ]
            )
        )


def _prune_block(block: pa.Table) -> pa.Table:
    return block.take(_undominated_indices(to_matrix(block.column("vector"))))


def _find_dominated_candidates(duel: pa.Table) -> pa.Table:
    vectors = to_matrix(duel.column("vector"))
    is_candidate = duel.column("defends").to_numpy()
    pivots = vectors[~is_candidate]
    remaining = np.flatnonzero(is_candidate)
    for start in range(0, len(pivots), _NUM_PIVOTS):
        remaining = remaining[
            ~_dominated_mask(vectors[remaining], pivots[start : start + _NUM_PIVOTS])
        ]
    return duel.take(np.setdiff1d(np.flatnonzero(is_candidate), remaining))


def _undominated_indices(vectors: np.ndarray) -> np.ndarray:
    """Return the row indices of the distinct non-dominated vectors.

    Vectors are processed by descending sum, since a vector can only be dominated by one with a higher sum.
    """
    _, remaining = np.unique(vectors, axis=0, return_index=True)
    remaining = remaining[np.argsort(-vectors[remaining].sum(axis=1, dtype=np.int64))]
    skyline_indices = []
    while len(remaining):
        pivots = remaining[:_NUM_PIVOTS]
        remaining = remaining[_NUM_PIVOTS:]
        pivots = pivots[~_dominated_mask(vectors[pivots], vectors[pivots])]
        remaining = remaining[~_dominated_mask(vectors[remaining], vectors[pivots])]
        skyline_indices.append(pivots)
    return np.concatenate(skyline_indices)


def _dominated_mask(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    is_dominated = vectors.sum(axis=1, dtype=np.int64)[:, None] < pivots.sum(
        axis=1, dtype=np.int64
    )
    for vector_coords, pivot_coords in zip(vectors.T, pivots.T):
        is_dominated &= vector_coords[:, None] <= pivot_coords
    return is_dominated.any(axis=1)
