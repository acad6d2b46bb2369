"""Find all pairs of 64-bit fingerprints within a Hamming radius using vantage-point trees.

The top levels of a tree are built in Spark. A node that is too large for one task is split by distance to a vantage
point. The two children overlap around the boundary, so every pair within the radius shares a leaf. Each leaf is a
shard that one task searches with a local tree.

The overlap replicates points at every level, which is too expensive for very deep trees. Large inputs are therefore
partitioned into a forest first: matching fingerprints are identical in at least one of ``radius + 1`` bit blocks, so
each block value gets its own tree.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.operators.joins import LookupTable, lookup
from linkloom.storage.workspace import (
    materialize,
    materialize_with_count,
    materialize_iteration,
)

_BITS = 64
_LEAF_SIZE = 64
_LEAVES_PER_BATCH = 32


def find_pairs_within_radius(
    fingerprints: DataFrame,
    radius: int,
    shard_size: int = 100_000,
    tree_size: int = 2_000_000,
    spanning: bool = False,
) -> DataFrame:
    """Return all pairs ``src < dst`` of ``fingerprint`` values with a Hamming distance of at most ``radius``.

    With ``spanning``, each shard instead emits at most one edge per fingerprint, preserving the connected components.
    ``shard_size`` and ``tree_size`` are approximate limits on the number of fingerprints per task and per tree.
    """
    if not 0 <= radius < _BITS:
        raise ValueError(f"radius must lie between 0 and {_BITS - 1}, not {radius}")

    def search_shard(shard: pa.Table) -> pa.Table:
        members = np.sort(shard["fingerprint"].to_numpy())
        matches = (
            pairs.view(np.int64)
            for pairs in _search_tree(
                members.view(np.uint64), members.view(np.uint64), radius
            )
        )
        src, dst = (
            (_label_components(members, matches), members)
            if spanning
            else np.concatenate(list(matches), axis=1)
        )
        return pa.table({"src": src[src < dst], "dst": dst[src < dst]})

    points, n_points = materialize_with_count(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    shards = _split_into_shards(
        materialize(_assign_root_nodes(points, radius, n_points / tree_size)),
        radius,
        shard_size,
    )
    return (
        shards.groupBy("node")
        .applyInArrow(search_shard, "src long, dst long")
        .distinct()
    )


def _assign_root_nodes(points: DataFrame, radius: int, n_trees: float) -> DataFrame:
    """Return one row per point and tree it belongs to, with the tree's root in ``node``."""
    if n_trees <= 1:
        return points.withColumn("node", F.lit(0).cast("long"))
    width = _BITS // (radius + 1)
    n_bits = min(width, math.ceil(math.log2(n_trees)))
    blocks = (
        F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(2**n_bits - 1)
        for i in range(radius + 1)
    )
    return points.withColumn(
        "node",
        F.explode(
            F.array(*(F.xxhash64(F.lit(i), bits) for i, bits in enumerate(blocks)))
        ),
    )


def _split_into_shards(points: DataFrame, radius: int, shard_size: int) -> DataFrame:
    """Split oversized nodes one tree level at a time and return the points with their leaf ``node``."""
    distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("vantage")))
    leaves = []
    while True:
        vantage = F.min_by("fingerprint", F.xxhash64("fingerprint", "node")).alias(
            "vantage"
        )
        nodes = points.groupBy("node").agg(F.count("*").alias("size"), vantage)
        oversized = LookupTable(
            nodes.filter(F.col("size") > shard_size).drop("size"), ["node"]
        )
        if oversized.is_empty:
            return reduce(DataFrame.unionByName, leaves, points)

        # Both children must shrink: the inner excludes the farthest point and the outer excludes the vantage point.
        # A node entirely within the radius of its vantage point cannot be split, but that also bounds its size.
        midpoint = F.median(distance).cast("int") + 1 - math.ceil(radius / 2)
        boundary = F.least(
            F.greatest(midpoint, F.lit(1)), F.max(distance) - radius
        ).alias("boundary")
        splits = (
            oversized.attach(points, "inner")
            .groupBy("node", "vantage")
            .agg(boundary)
            .filter("boundary > 0")
        )
        with_splits = lookup(points, splits, ["node"])
        leaves.append(
            with_splits.filter("boundary IS NULL").select("fingerprint", "node")
        )
        inner = F.when(
            distance < F.col("boundary") + radius, F.xxhash64("node", F.lit("inner"))
        )
        outer = F.when(
            distance >= F.col("boundary"), F.xxhash64("node", F.lit("outer"))
        )
        children = with_splits.select(
            "fingerprint",
            F.explode(F.array_compact(F.array(inner, outer))).alias("node"),
        )
        points, _ = materialize_iteration(children, len(leaves), n=F.count("*"))


def _search_tree(
    members: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    """Run a batched radius search for ``queries`` over ``members``, yielding matching pairs as ``(2, n)`` arrays."""
    if len(members) <= _LEAF_SIZE:
        query_idx, member_idx = np.nonzero(
            np.bitwise_count(queries[:, None] ^ members) <= radius
        )
        yield np.stack([queries[query_idx], members[member_idx]])
        return
    vantage = members[-1]
    distances = np.bitwise_count(members ^ vantage)
    query_distances = np.bitwise_count(queries ^ vantage).astype(np.int16)
    for branch in np.array_split(np.argsort(distances, kind="stable"), 2):
        min_distance = int(distances[branch[0]])
        max_distance = int(distances[branch[-1]])
        # By the triangle inequality, a matching pair's distances to the vantage point differ by at most the radius.
        in_range = (query_distances >= min_distance - radius) & (
            query_distances <= max_distance + radius
        )
        yield from _search_tree(members[branch], queries[in_range], radius)


def _label_components(members: np.ndarray, matches: Iterator[np.ndarray]) -> np.ndarray:
    """Label each of the sorted ``members`` with its connected component's minimum, batching pairs to bound memory."""
    root = np.arange(len(members))
    for batch in batched(matches, _LEAVES_PER_BATCH):
        pairs = np.searchsorted(members, np.concatenate(batch, axis=1))
        while (root[pairs[0]] != root[pairs[1]]).any():
            pair_roots = root[pairs]
            np.minimum.at(root, pair_roots.max(axis=0), pair_roots.min(axis=0))
            while (root[root] != root).any():
                root = root[root]
    return members[root]
