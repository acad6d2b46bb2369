"""Linear models stored as ``(feature, target, weight)`` tables. Scores are weights summed over a row's features."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.functions.vectors import find_vocabulary_indices
from linkloom.operators.joins import lookup, skew_safe_join
from linkloom.operators.ranking import top_k_per_group
from linkloom.storage.workspace import materialize, materialize_with_metrics

# Weights are summed as fixed-point integers at this scale, so scores do not depend on summation order.
_WEIGHT_SCALE = 1e9

_CELLS_PER_CHUNK = 250_000
_EXCLUDED_SENTINEL = np.iinfo(np.int64).max

_PRIOR, _ANY_ITEM = "prior", "any item"


def tag_features(items: Column, tag: str) -> Column:
    """Prefix each string in ``items`` with ``tag`` so that features with different tags cannot collide."""
    return F.transform(items, lambda item: F.concat(F.lit(f"{tag}:"), item))


def naive_bayes_features(items: Column) -> Column:
    """Build the feature array that ``naive_bayes_weights`` expects from a set of ``items``."""
    return F.concat(
        tag_features(items, "item"),
        F.array_repeat(F.lit(_ANY_ITEM), F.size(items)),
        F.array(F.lit(_PRIOR)),
    )


def naive_bayes_weights(examples: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fit multinomial naive Bayes on ``examples`` ``(features, label)`` and return weights with labels as targets.

    Unseen item-label pairs need no row: every item contributes the label's log probability of an unseen item, and
    observed pairs store the difference from that baseline.
    """
    occurrences = examples.select(
        F.explode_outer("features").alias("feature"), F.col("label").alias("target")
    )
    counts = materialize(
        occurrences.groupBy("feature", "target").agg(F.count("*").alias("n"))
    )
    vocabulary_size = (
        counts.filter(~F.col("feature").isin(_PRIOR, _ANY_ITEM))
        .agg(F.count_distinct("feature"))
        .scalar()
    )
    weight = (
        F.when(F.col("feature") == _PRIOR, F.log("n"))
        .when(
            F.col("feature") == _ANY_ITEM,
            -F.log(F.col("n") / smoothing + vocabulary_size),
        )
        .otherwise(F.log1p(F.col("n") / smoothing))
    )
    return counts.select("feature", "target", weight.alias("weight"))


def association_weights(examples: DataFrame) -> DataFrame:
    """Compute association rule confidence, P(target | feature), from ``examples`` ``(features, targets)``."""
    per_feature = examples.select(
        F.explode(F.array_distinct("features")).alias("feature"), "targets"
    )
    # Append a null target to every row so that the same aggregation also counts the rows per feature.
    pairs = per_feature.select(
        "feature", F.explode(F.concat("targets", F.array(F.lit(None)))).alias("target")
    )
    counts = materialize(
        pairs.groupBy("feature", "target").agg(F.count("*").alias("n"))
    )
    feature_counts = counts.filter(F.col("target").isNull()).select(
        "feature", F.col("n").alias("holders")
    )
    pair_counts = lookup(
        counts.filter(F.col("target").isNotNull()), feature_counts, ["feature"]
    )
    return pair_counts.select(
        "feature", "target", (F.col("n") / F.col("holders")).alias("weight")
    )


def with_top_targets(
    df: DataFrame, weights: DataFrame, k: int, excluded_targets: Column | None = None
) -> DataFrame:
    """Add ``best``, each row's ``k`` top-scoring targets, to ``df`` ``(id, features, ...)``, breaking ties by name.

    A target is eligible if it has a weight for one of the row's features and is not in ``excluded_targets``. A model
    within the matrix size limit is shipped to the tasks for map-side scoring; a larger one is joined to the rows.
    """
    excluded_targets = (
        F.array().cast("array<string>")
        if excluded_targets is None
        else excluded_targets
    )
    scaled_weight = F.round(F.col("weight") * _WEIGHT_SCALE).cast("bigint")
    weights, metrics = materialize_with_metrics(
        weights.select("feature", "target", scaled_weight.alias("weight")),
        features=F.approx_count_distinct("feature"),
        targets=F.approx_count_distinct("target"),
        name_bytes=F.coalesce(
            F.max(F.greatest(F.octet_length("feature"), F.octet_length("target"))),
            F.lit(0),
        ),
    )
    model_bytes = 9 * metrics["features"] * metrics["targets"] + metrics[
        "name_bytes"
    ] * (metrics["features"] + metrics["targets"])
    if 0 < model_bytes <= tuning.matrix_limit(df.sparkSession):
        model = _DenseModel(weights.toArrow())
        top_targets_udf = F.arrow_udf(
            lambda features, excluded: model.best(features, excluded, k),
            "array<string>",
        )
        return df.withColumn("best", top_targets_udf("features", excluded_targets))
    return _with_top_targets_by_join(df, weights, k, excluded_targets)


def _with_top_targets_by_join(
    df: DataFrame, weights: DataFrame, k: int, excluded_targets: Column
) -> DataFrame:
    contributions = skew_safe_join(
        df.select("id", F.explode("features").alias("feature")), weights, ["feature"]
    )
    exclusions = df.select("id", F.explode(excluded_targets).alias("target"))
    scores = (
        contributions.unionByName(exclusions, allowMissingColumns=True)
        .groupBy("id", "target")
        .agg(
            F.sum("weight").alias("score"),
            F.bool_and(F.col("weight").isNotNull()).alias("allowed"),
        )
        .filter("allowed")
    )
    top_targets = top_k_per_group(scores, ["id"], [F.desc("score"), F.asc("target")], k)
    ranked_targets = F.sort_array(F.collect_list(F.struct("position", "target")))[
        "target"
    ]
    joined = df.join(
        top_targets.groupBy("id").agg(ranked_targets.alias("best")), "id", "left"
    )
    return joined.withColumn("best", F.coalesce("best", F.array()))


class _DenseModel:
    """A dense feature-by-target weight matrix, with targets in ascending order."""

    def __init__(self, weights: pa.Table):
        self.features = pc.unique(weights.column("feature"))
        self.targets = pc.unique(weights.column("target")).sort()
        cell_indices = (
            pc.index_in(weights.column("feature"), self.features).to_numpy(),
            pc.index_in(weights.column("target"), self.targets).to_numpy(),
        )
        self.weights = np.zeros((len(self.features), len(self.targets)), dtype=np.int64)
        self.weights[cell_indices] = weights.column("weight").to_numpy()
        self.present = np.zeros(self.weights.shape, dtype=bool)
        self.present[cell_indices] = True

    def best(
        self, features: pa.ListArray, excluded_targets: pa.ListArray, k: int
    ) -> pa.ListArray:
        step = max(_CELLS_PER_CHUNK // len(self.targets), 1)
        starts = range(0, len(features), step)
        return pa.concat_arrays(
            [
                self._best(features[i : i + step], excluded_targets[i : i + step], k)
                for i in starts
            ]
        )

    def _best(
        self, features: pa.ListArray, excluded_targets: pa.ListArray, k: int
    ) -> pa.ListArray:
        negated_scores = np.zeros((len(features), len(self.targets)), dtype=np.int64)
        is_eligible = np.zeros(negated_scores.shape, dtype=bool)
        row_indices, feature_indices = find_vocabulary_indices(features, self.features)
        positions = np.arange(len(row_indices)) - np.searchsorted(
            row_indices, row_indices
        )
        for position in np.unique(positions):
            position_mask = positions == position
            negated_scores[row_indices[position_mask]] -= self.weights[
                feature_indices[position_mask]
            ]
            is_eligible[row_indices[position_mask]] |= self.present[
                feature_indices[position_mask]
            ]
        is_eligible[find_vocabulary_indices(excluded_targets, self.targets)] = False
        negated_scores[~is_eligible] = _EXCLUDED_SENTINEL

        top_indices = _smallest_k_indices(negated_scores, min(k, len(self.targets)))
        valid_mask = np.take_along_axis(is_eligible, top_indices, axis=1)
        offsets = np.concatenate([[0], np.cumsum(valid_mask.sum(axis=1))]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, self.targets.take(top_indices[valid_mask])
        )


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each row's ``k`` smallest values, ordered by value then index, without a full sort."""
    cutoff = np.partition(values, k - 1, axis=1)[:, [k - 1]]
    below, tied = values < cutoff, values == cutoff
    selected = below | (
        tied
        & (tied.cumsum(axis=1, dtype=np.int32) <= k - below.sum(axis=1, keepdims=True))
    )
    column_indices = np.nonzero(selected)[1].reshape(-1, k)
    order = np.argsort(
        np.take_along_axis(values, column_indices, axis=1), axis=1, kind="stable"
    )
    return np.take_along_axis(column_indices, order, axis=1)
