"""Test the ML models against NumPy reference implementations and on held-out data."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.operators.clustering import k_means
from linkloom.plans import models
from linkloom.sources.tables import read_table
from tests.support.building import entity, move, write_catalog
from tests.support.compare import run_sql_with_shared_definitions, tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        models.experience_model,
        models.stat_archetypes,
        models.category_classifier,
        models.move_suggestions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def assert_least_squares(spark, data_dir: str) -> None:
    rows = run_sql_with_shared_definitions(
        "SELECT * FROM stored_entities WHERE total IS NOT NULL ORDER BY id", data_dir
    )
    design = np.array([[1, *row["base_stats"][:6]] for row in rows], float)
    target = np.array([row["base_experience"] for row in rows], float)
    has_target = ~np.isnan(target)
    expected = design @ np.linalg.lstsq(design[has_target], target[has_target])[0]

    ids, _, predicted, imputed = map(
        np.array, zip(*tuples(models.experience_model(spark, data_dir)))
    )
    assert ids.tolist() == [row["id"] for row in rows]
    assert predicted == pytest.approx(expected, rel=1e-8, abs=1e-6)
    assert imputed == pytest.approx(
        np.where(has_target, target, expected), rel=1e-8, abs=1e-6
    )


def test_experience_model(spark, data_dir):
    assert_least_squares(spark, data_dir)


@pytest.mark.parametrize("n", [1, 3, 40])
def test_experience_model_with_constant_and_collinear_stats(spark, tmp_path, n):
    entities = [
        entity(k, stats=(k, 2 * k, 7, k % 3, k + k % 3, 7), base_experience=k * k)
        for k in range(n)
    ]
    assert_least_squares(spark, write_catalog(tmp_path, entities=entities))


def test_predictions_are_null_without_training_rows(spark, tmp_path):
    data_dir = write_catalog(
        tmp_path, entities=[entity(1, stats=range(6), moves=[move("zap")])]
    )
    assert tuples(models.experience_model(spark, data_dir)) == [(1, None, None, None)]
    assert tuples(models.category_classifier(spark, data_dir)) == [
        (1, None, False, None)
    ]


def squared_distances(vectors: np.ndarray, centroids) -> np.ndarray:
    return ((vectors[:, None] - np.array(centroids)) ** 2).sum(axis=2)


def reference_k_means_cost(vectors: np.ndarray, seed: int) -> float:
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(vectors)]
    while len(centroids) < 6:
        min_sq_distances = squared_distances(vectors, centroids).min(axis=1)
        centroids.append(
            rng.choice(vectors, p=min_sq_distances / min_sq_distances.sum())
        )
    for _ in range(100):
        assignments = squared_distances(vectors, centroids).argmin(axis=1)
        centroids = [
            vectors[assignments == cluster].mean(axis=0)
            for cluster in np.unique(assignments)
        ]
    return squared_distances(vectors, centroids).min(axis=1).sum()


def test_stat_archetypes(spark, data_dir):
    forms = run_sql_with_shared_definitions(
        "SELECT id, base_stats[1:6] AS stats, total FROM forms WHERE total > 0 ORDER BY id",
        data_dir,
    )
    profiles = np.array([np.array(form["stats"]) / form["total"] for form in forms])
    ids, clusters, distances = map(
        np.array, zip(*tuples(models.stat_archetypes(spark, data_dir)))
    )
    assert ids.tolist() == [form["id"] for form in forms]
    assert set(clusters) == set(range(6))

    sq_distances = squared_distances(
        profiles, [profiles[clusters == cluster].mean(axis=0) for cluster in range(6)]
    )
    assert distances == pytest.approx(
        np.sqrt(sq_distances[np.arange(len(ids)), clusters]), abs=1e-9
    )
    assert (sq_distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert (distances**2).sum() <= 1.05 * min(
        reference_k_means_cost(profiles, seed) for seed in range(10)
    )


@pytest.mark.parametrize("n_distinct", [1, 4, 6])
def test_k_means_assigns_rare_vectors_to_separate_clusters(spark, n_distinct):
    rows = [(n, [0.1 + (n if n < n_distinct else 0) / 7, 0.3]) for n in range(3000)]
    actual = tuples(
        k_means(
            spark.createDataFrame(rows, "id int, vector array<double>"), k=6, width=2
        )
    )
    assert {cluster for _, cluster, _ in actual} == set(range(n_distinct))
    assert max(distance for *_, distance in actual) < 1e-9


def test_clusters_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame(
        enumerate(np.random.default_rng(0).random((400, 2)).tolist()),
        "id int, vector array<double>",
    )
    expected, actual = (
        tuples(k_means(df.repartition(n), k=4, width=2).select("id", "cluster"))
        for n in (1, 5)
    )
    assert expected == actual


def test_category_classifier_matches_naive_bayes_fit_on_training_split(
    any_spark, data_dir
):
    entities = run_sql_with_shared_definitions(
        "SELECT id, type_names[1] AS label, list_distinct(move_names) AS moves FROM stored_entities",
        data_dir,
    )
    moves = {row["id"]: row["moves"] for row in entities if row["moves"]}
    predictions_df, report = models.classify_categories(
        read_table(any_spark, data_dir, "entities")
    )
    rows = predictions_df.collect()
    assert {row.id: row.label for row in rows} == {
        row["id"]: row["label"] for row in entities if row["moves"]
    }

    training = [row for row in rows if row.label is not None and not row.held_out]
    label_counts = Counter(row.label for row in training)
    move_counts = defaultdict(Counter)
    for row in training:
        move_counts[row.label].update(moves[row.id])
    vocab_size = len(set().union(*move_counts.values()))
    smoothed_totals = {
        label: move_counts[label].total() + vocab_size for label in label_counts
    }

    def score(label: str, entity_id: int) -> float:
        return math.log(label_counts[label]) + sum(
            math.log((move_counts[label][name] + 1) / smoothed_totals[label])
            for name in moves[entity_id]
        )

    assert all(
        score(row.predicted, row.id)
        > max(score(label, row.id) for label in label_counts) - 1e-6
        for row in rows
    )
    held_out = [row for row in rows if row.held_out]
    assert all(row.label is not None for row in held_out)
    assert (
        len(training) < 400
        or 0.15 <= len(held_out) / (len(held_out) + len(training)) <= 0.25
    )
    assert report["accuracy"] == pytest.approx(
        np.mean([row.predicted == row.label for row in held_out])
    )


def test_move_suggestions(spark, data_dir):
    known_moves, held_out = {}, {}
    for row in run_sql_with_shared_definitions(
        "SELECT id, [m FOR m IN move_names IF m IS NOT NULL] AS names FROM stored_entities",
        data_dir,
    ):
        if len(set(row["names"])) >= 5:
            held_out[row["id"]] = row["names"][-1]
        known_moves[row["id"]] = set(row["names"]) - {held_out.get(row["id"])}
    popularity = Counter(name for names in known_moves.values() for name in names)
    by_popularity = sorted(popularity, key=lambda name: (-popularity[name], name))

    suggestions_df, report = models.suggest_moves(
        read_table(spark, data_dir, "entities"), k=10
    )
    suggested = defaultdict(list)
    for entity_id, position, name, held_out_move in tuples(suggestions_df):
        suggested[entity_id].append(name)
        assert (position, held_out_move) == (
            len(suggested[entity_id]),
            held_out[entity_id],
        )

    hits = baseline_hits = 0
    for entity_id, name in held_out.items():
        eligible = [
            candidate
            for candidate in by_popularity
            if candidate not in known_moves[entity_id]
        ]
        assert (
            len(suggested[entity_id])
            == len(set(suggested[entity_id]) & set(eligible))
            == min(len(eligible), 10)
        )
        hits += name in suggested[entity_id]
        baseline_hits += name in eligible[:10]
    expected = {
        "n_tested": len(held_out),
        "hit_rate": hits / len(held_out),
        "popularity_hit_rate": baseline_hits / len(held_out),
    }
    assert report == pytest.approx(expected)
    assert len(held_out) < 500 or hits > 1.5 * baseline_hits


def test_suggestions_match_when_model_is_too_large_to_broadcast(
    spark, cramped_spark, awkward_dir
):
    broadcast_rows, shuffle_join_rows = (
        tuples(models.move_suggestions(session, awkward_dir, k=3))
        for session in (spark, cramped_spark)
    )
    assert broadcast_rows and broadcast_rows == shuffle_join_rows


def test_held_out_moves_do_not_leak_into_suggestions(spark, sample_dir):
    entities_df = read_table(spark, sample_dir, "entities").filter(
        "size(array_distinct(array_compact(moves.move.name))) >= 4"
    )

    def get_suggestions(held_out_name):
        last_move = F.get("moves", 0).withField(
            "move", F.struct(held_out_name.alias("name"), F.lit("").alias("url"))
        )
        suggestions_df, _ = models.suggest_moves(
            entities_df.withColumn("moves", F.array_append("moves", last_move)), k=10
        )
        return tuples(suggestions_df.drop("hidden_move"))

    assert get_suggestions(F.lit("shared secret move")) == get_suggestions(
        F.concat(F.lit("own move "), F.col("id"))
    )
