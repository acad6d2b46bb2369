"""Deterministic k-means clustering that is independent of input partitioning."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from linkloom.functions.vectors import to_matrix
from linkloom.storage.workspace import materialize_with_count

_SEEDING_PASSES = 3
_SEEDS_PER_CLUSTER_AND_PASS = 16
_RESTARTS = 30
_MAX_ITERATIONS = 300

# Round centres to this many decimals so that floating-point summation order cannot affect tie-breaking.
_DECIMALS = 13


def k_means(
    points: DataFrame, k: int, width: int, tolerance: float = 0.005
) -> DataFrame:
    """Group ``points`` ``(id, vector)`` into ``k`` clusters, or one per distinct vector if there are fewer.

    Returns ``id``, ``cluster`` and the ``distance`` to the cluster mean. The points are summarised into a few hundred
    weighted means (Bahmani et al., "Scalable k-means++", 2012), which makes restarts cheap. The best run is refined
    on the full dataset until the fraction of points that would change cluster is at most ``tolerance``.
    """
    points, n_points = materialize_with_count(
        points.select("id", F.col("vector").cast("array<double>"))
    )
    if n_points == 0:
        return points.select(
            "id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    summary = _cluster_statistics(
        points, width, _sample_initial_centres(points, k * _SEEDS_PER_CLUSTER_AND_PASS)
    )
    centres = _fit_weighted_kmeans(
        _cluster_means(summary), np.array([cluster.n for cluster in summary]), k
    )
    assignment_centres, means = _run_lloyd_iterations(
        points, width, centres, k, tolerance * n_points
    )

    assigned = points.withColumn(
        "cluster", _nearest_centre(assignment_centres)["cluster"]
    )
    squared_diffs = F.zip_with(
        "vector",
        F.lit(means.tolist())[F.col("cluster")],
        lambda x, mean: (x - mean) ** 2,
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return assigned.select("id", "cluster", distance.alias("distance"))


def _run_lloyd_iterations(
    points: DataFrame, width: int, centres: np.ndarray, k: int, max_reassigned: float
) -> tuple[np.ndarray, ...]:
    """Run Lloyd's algorithm and return the centres used for assignment and the resulting cluster means."""
    prev_centres = None
    for _ in range(_MAX_ITERATIONS):
        clusters = _cluster_statistics(points, width, centres, prev_centres)
        split_candidates = [cluster.farthest for cluster in clusters if cluster.varied]
        if len(clusters) < k and split_candidates:
            nonempty_centres = centres[[cluster.cluster for cluster in clusters]]
            prev_centres = None
            centres = np.vstack([nonempty_centres, max(split_candidates).vector])
        elif len(clusters) < len(centres):
            prev_centres = None
            centres = _cluster_means(clusters)
        elif (
            prev_centres is not None
            and sum(cluster.moved for cluster in clusters) <= max_reassigned
        ):
            return prev_centres, centres
        else:
            prev_centres = centres
            centres = _cluster_means(clusters)
    raise RuntimeError(f"k-means did not settle in {_MAX_ITERATIONS} iterations")


def _sample_initial_centres(points: DataFrame, seeds_per_pass: int) -> np.ndarray:
    """Sample initial centres, weighting each point by its squared distance to the nearest seed from earlier passes."""
    seeds = None
    for pass_idx in range(_SEEDING_PASSES):
        weight = F.lit(1.0) if seeds is None else _nearest_centre(seeds)["squared"]
        uniform = (
            F.shiftrightunsigned(F.xxhash64("id", F.lit(pass_idx)), 12) + 0.5
        ) / 2.0**52
        sample = (
            points.withColumn("luck", weight / -F.log(uniform))
            .orderBy(F.desc("luck"), "id")
            .limit(seeds_per_pass)
        )
        vectors = np.array([row.vector for row in sample.collect()])
        seeds = np.unique(
            vectors if seeds is None else np.vstack([seeds, vectors]), axis=0
        )
    return seeds


def _cluster_statistics(
    points: DataFrame,
    width: int,
    centres: np.ndarray,
    prev_centres: np.ndarray | None = None,
) -> list[Row]:
    """Assign points to their nearest centre and collect one row of statistics per non-empty cluster."""
    assigned = points.withColumn("nearest", _nearest_centre(centres))
    prev_nearest = (
        F.col("nearest") if prev_centres is None else _nearest_centre(prev_centres)
    )
    assigned = assigned.select(
        "vector", "nearest.*", prev_nearest["cluster"].alias("before")
    )
    clusters = assigned.groupBy("cluster").agg(
        F.count("*").alias("n"),
        F.array(*(F.avg(F.col("vector")[i]) for i in range(width))).alias("mean"),
        F.count_if(F.col("cluster") != F.col("before")).alias("moved"),
        (F.min("vector") != F.max("vector")).alias("varied"),
        F.max(F.struct("squared", "vector")).alias("farthest"),
    )
    return sorted(clusters.collect())


def _cluster_means(clusters: list[Row]) -> np.ndarray:
    return np.round([cluster.mean for cluster in clusters], _DECIMALS)


def _nearest_centre(centres: np.ndarray) -> Column:
    def find_nearest(vectors):
        sq_distances = _squared_distances(to_matrix(vectors), centres)
        fields = [
            sq_distances.argmin(axis=1).astype(np.int32),
            sq_distances.min(axis=1),
        ]
        return pa.StructArray.from_arrays(fields, ["cluster", "squared"])

    return F.arrow_udf(find_nearest, "cluster int, squared double")("vector")


def _squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return sum((x[:, None] - y) ** 2 for x, y in zip(vectors.T, centres.T))


def _fit_weighted_kmeans(means: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Run weighted k-means++ on ``means`` several times and return the centres with the lowest inertia."""
    if len(means) <= k:
        return means
    rng = np.random.default_rng(0)
    runs = []
    for _ in range(_RESTARTS):
        centres = means[[rng.choice(len(means), p=weights / weights.sum())]]
        while len(centres) < k:
            seed_weights = weights * _squared_distances(means, centres).min(axis=1)
            centres = np.vstack(
                [
                    centres,
                    means[rng.choice(len(means), p=seed_weights / seed_weights.sum())],
                ]
            )
        for _ in range(_MAX_ITERATIONS):
            labels = _squared_distances(means, centres).argmin(axis=1)
            member_weights = weights * (labels == np.unique(labels)[:, None])
            prev_centres, centres = (
                centres,
                member_weights @ means / member_weights.sum(axis=1, keepdims=True),
            )
            if np.array_equal(prev_centres, centres):
                break
        runs.append(centres)
    return min(
        runs,
        key=lambda centres: weights @ _squared_distances(means, centres).min(axis=1),
    )
