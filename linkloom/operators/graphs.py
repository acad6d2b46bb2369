"""Graph algorithms on ``(src, dst)`` edges. Each iteration is checkpointed, so executor loss recomputes at most one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.operators.joins import (
    LookupTable,
    join_link_lookup,
    lookup,
    skew_safe_join,
)
from linkloom.storage.workspace import (
    materialize_with_count,
    materialize_iteration,
    materialize_with_metrics,
)

# Extend paths by multiple hops per iteration only if that generates at most this many candidates per known path.
_CANDIDATES_PER_PATH = 4


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with its ``component``, identified by a member node.

    Each iteration contracts every node into its lowest-hash neighbour, using a new hash each time. This removes a
    constant fraction of the nodes regardless of topology, so long paths need few iterations and hubs need no
    adjacency lists (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    merges: list[LookupTable] = []
    remaining, metrics = materialize_with_metrics(
        _to_undirected_edges(edges), edges=F.count("*")
    )
    while metrics["edges"]:
        merge = LookupTable(_find_merge_targets(remaining, len(merges)), ["node"])
        merges.append(merge)
        contracted = join_link_lookup(remaining, ["src", "dst"], merge).select(
            "component_1", "component_2"
        )
        remaining, metrics = materialize_iteration(
            _to_undirected_edges(contracted.toDF("src", "dst")),
            len(merges),
            edges=F.count("*"),
        )

    labels = merges.pop().rows if merges else remaining.toDF("node", "component")
    for merge in reversed(merges):
        resolved = lookup(merge.rows, labels.toDF("component", "later"), ["component"])
        labels = resolved.select(
            "node", F.coalesce("later", "component").alias("component")
        )
    return labels


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    non_loops = edges.filter(F.col("src") != F.col("dst"))
    return non_loops.select(
        F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")
    ).distinct()


def _find_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into: itself or a neighbour, whichever has the lowest hash."""
    bidirectional = edges.select(
        F.explode(F.create_map("src", "dst", "dst", "src")).alias("node", "neighbour")
    )
    node_key, neighbour_key = (
        F.struct(
            F.xxhash64(name, F.lit(iteration)).alias("hash"), F.col(name).alias("name")
        )
        for name in bidirectional.columns
    )
    target = F.min(F.least(node_key, neighbour_key))["name"]
    if iteration % 2:
        # Hashing only halves a star. Merging leaves into their neighbour collapses it, but just swaps an isolated pair.
        target = F.when(F.count("*") == 1, F.min("neighbour")).otherwise(target)
    return bidirectional.groupBy("node").agg(target.alias("component"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length ``n_steps`` from each ``src`` to every other reachable node ``dst``.

    Once all distances up to a given depth are known, paths of exactly that length are extended by known paths. In
    sparse graphs this doubles the depth each iteration. Around hubs, where doubling would generate many duplicate
    pairs, the search falls back towards one hop per iteration.
    """
    one_hop_paths = edges.filter(F.col("src") != F.col("dst")).select(
        "src", "dst", F.lit(1).alias("n_steps")
    )
    paths, n_paths = materialize_with_count(one_hop_paths.distinct())
    depth = max_length = iteration = 1
    while n_paths and max_length == depth:
        candidates, depth = _extend_longest_paths(
            paths, depth, _CANDIDATES_PER_PATH * n_paths
        )
        shortest = (
            paths.union(candidates)
            .groupBy("src", "dst")
            .agg(F.min("n_steps").alias("n_steps"))
        )
        paths, metrics = materialize_iteration(
            shortest, iteration, n=F.count("*"), longest=F.max("n_steps")
        )
        n_paths = metrics["n"]
        max_length = metrics["longest"]
        iteration = iteration + 1
    return paths


def _extend_longest_paths(
    paths: DataFrame, reach: int, max_candidates: int
) -> tuple[DataFrame, int]:
    """Extend paths of length ``reach`` by as many hops as ``max_candidates`` allows, and by at least one.

    Returns the candidate paths and the new depth up to which the search is complete.
    """
    frontier = paths.filter(F.col("n_steps") == reach).select(
        "src", F.col("dst").alias("via")
    )
    extensions = paths.withColumnRenamed("src", "via")
    in_counts = frontier.groupBy("via").agg(
        F.count("*").cast("double").alias("arriving")
    )
    out_counts = extensions.groupBy("via", "n_steps").agg(F.count("*").alias("leaving"))
    per_length = (
        out_counts.join(in_counts, "via")
        .groupBy("n_steps")
        .agg(F.sum(F.col("arriving") * F.col("leaving")))
    )

    stride, total_candidates = reach, 0.0
    for length, n_candidates in sorted(per_length.collect()):
        if length > 1 and total_candidates + n_candidates > max_candidates:
            stride = length - 1
            break
        total_candidates += n_candidates

    extensions = extensions.filter(F.col("n_steps") <= stride)
    fits_one_task = max(total_candidates, max_candidates) <= tuning.rows_per_task(
        paths.sparkSession
    )
    extended = (
        frontier.join(extensions, "via")
        if fits_one_task
        else skew_safe_join(frontier, extensions, ["via"])
    )
    return (
        extended.filter(F.col("src") != F.col("dst")).select(
            "src", "dst", F.col("n_steps") + reach
        ),
        reach + stride,
    )
