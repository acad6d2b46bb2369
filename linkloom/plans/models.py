"""Deterministic models trained on the stored entities to impute missing values and identify suspect ones."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkloom.functions.arrays import to_sorted_set, coalesce_to_empty
from linkloom.operators import scoring
from linkloom.operators.clustering import k_means
from linkloom.operators.regression import fit_least_squares
from linkloom.plans import terms
from linkloom.sources.tables import read_default_forms, read_table
from linkloom.storage.workspace import materialize, materialize_with_metrics

logger = logging.getLogger(__name__)

_HOLDOUT_FRACTION = 0.2

# Minimum number of distinct moves an entity needs for one to be held out for evaluation.
_MIN_MOVES_TO_TEST = 5

# A feature shared by all entities, so its weights are the overall popularity of each move.
_GLOBAL_FEATURE = "everyone"

# Weight of the first category in move suggestions, relative to one known move.
_CATEGORY_WEIGHT = 3


def experience_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict base experience by least-squares linear regression on the six stats, and impute missing values."""
    entities = read_table(
        spark, data_dir, "entities", "id", "base_experience", terms.BASE_STATS
    )
    samples = entities.select("id", "base_experience", *terms.six_stats()).dropna(
        subset=terms.STAT_NAMES
    )
    model = fit_least_squares(samples, terms.STAT_NAMES, "base_experience")
    logger.info("Fitted base experience: %s", model)
    predicted = model.prediction() if model else F.lit(None).cast("double")
    return samples.select(
        "id",
        "base_experience",
        predicted.alias("predicted"),
        F.coalesce(F.col("base_experience").cast("double"), predicted).alias("filled"),
    )


def stat_archetypes(spark: SparkSession, data_dir: str, k: int = 6) -> DataFrame:
    """Cluster default forms with k-means on their six stats, normalized by the stat total."""
    total = terms.stat_total()
    forms = read_default_forms(spark, data_dir, "id", terms.BASE_STATS).filter(
        total > 0
    )
    normalized_stats = F.array(*(terms.stat(name) / total for name in terms.STAT_NAMES))
    return k_means(
        forms.select("id", normalized_stats.alias("vector")), k, len(terms.STAT_NAMES)
    )


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entity's first category from its moves with naive Bayes, and log the holdout accuracy."""
    entities = read_table(
        spark, data_dir, "entities", "id", terms.CATEGORY_NAMES, terms.MOVE_NAMES
    )
    predictions, metrics = classify_categories(entities)
    logger.info(
        "Category accuracy on %(n_held_out)s held-out entities: %(accuracy)s", metrics
    )
    return predictions


def classify_categories(entities: DataFrame) -> tuple[DataFrame, dict]:
    """Return category predictions and the holdout metrics ``n_held_out`` and ``accuracy``.

    About 20% of the labelled entities are held out from training, selected only by a hash of their id.
    """
    moves = to_sorted_set(F.col(terms.MOVE_NAMES))
    label = terms.first_category()
    in_holdout = F.shiftrightunsigned(F.xxhash64("id"), 1) < int(
        _HOLDOUT_FRACTION * 2**63
    )
    samples = entities.filter(
        F.exists(terms.MOVE_NAMES, lambda name: name.isNotNull())
    ).select(
        "id",
        label.alias("label"),
        (label.isNotNull() & in_holdout).alias("held_out"),
        scoring.naive_bayes_features(moves).alias("features"),
    )
    weights = scoring.naive_bayes_weights(
        samples.filter("label IS NOT NULL AND NOT held_out")
    )
    scored = scoring.with_top_targets(samples, weights, k=1)
    return materialize_with_metrics(
        scored.select("id", "label", "held_out", F.get("best", 0).alias("predicted")),
        n_held_out=F.count_if("held_out"),
        accuracy=_rate(
            F.when(F.col("held_out"), F.col("predicted").eqNullSafe(F.col("label")))
        ),
    )


def move_suggestions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Suggest additional moves per entity, evaluate them against one held-out move, and log the hit rates."""
    entities = read_table(
        spark, data_dir, "entities", "id", terms.CATEGORY_NAMES, terms.MOVE_NAMES
    )
    suggestions, metrics = suggest_moves(entities, k)
    logger.info(
        "Hit rate on %(n_tested)s entities: %(hit_rate)s, by popularity %(popularity_hit_rate)s",
        metrics,
    )
    return suggestions


def suggest_moves(entities: DataFrame, k: int) -> tuple[DataFrame, dict]:
    """Return move suggestions and the metrics ``n_tested``, ``hit_rate`` and ``popularity_hit_rate`` (the baseline).

    Each known move, and the first category, adds to a candidate move's score the fraction of entities with that
    feature that know the candidate.
    """
    samples = _hold_out_last_move(entities)
    weights = materialize(scoring.association_weights(samples))

    test_set = samples.filter(F.col("hidden_move").isNotNull())
    known_moves = F.col("targets")
    is_hit = F.array_contains("best", F.col("hidden_move"))
    baseline = scoring.with_top_targets(
        test_set, weights.filter(F.col("feature") == _GLOBAL_FEATURE), k, known_moves
    )
    predictions = scoring.with_top_targets(
        baseline.withColumn("popular", is_hit).drop("best"), weights, k, known_moves
    )
    scored, metrics = materialize_with_metrics(
        predictions.select("id", "hidden_move", "best", "popular"),
        n_tested=F.count("*"),
        hit_rate=_rate(is_hit),
        popularity_hit_rate=_rate(F.col("popular")),
    )
    ranked = scored.select(
        "id", F.posexplode("best").alias("at", "move"), "hidden_move"
    )
    return (
        ranked.select("id", (F.col("at") + 1).alias("position"), "move", "hidden_move"),
        metrics,
    )


def _hold_out_last_move(entities: DataFrame) -> DataFrame:
    """Return each entity's ``hidden_move`` (if it has enough moves), other moves as ``targets``, and ``features``."""
    moves = F.array_compact(terms.MOVE_NAMES)
    held_out_move = F.when(
        F.size(F.array_distinct(moves)) >= _MIN_MOVES_TO_TEST,
        F.try_element_at(moves, F.lit(-1)),
    )
    samples = entities.withColumn("hidden_move", held_out_move)
    samples = samples.withColumn(
        "targets", coalesce_to_empty(F.array_except(moves, F.array("hidden_move")))
    )
    features = F.concat(
        scoring.tag_features(F.col("targets"), "move"),
        scoring.tag_features(
            F.array_compact(F.array_repeat(terms.first_category(), _CATEGORY_WEIGHT)),
            "category",
        ),
        F.array(F.lit(_GLOBAL_FEATURE)),
    )
    return samples.select("id", "hidden_move", "targets", features.alias("features"))


def _rate(condition: Column) -> Column:
    return F.avg(condition.cast("int"))
