"""Test skyline, nearest neighbour, set similarity and co-occurrence operators against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from linkloom.functions.vectors import to_lists
from linkloom.operators.cooccurrence import cooccurrence
from linkloom.operators.neighbours import _scan_partition, nearest_neighbours
from linkloom.operators.set_similarity import find_similar_sets
from linkloom.operators.skyline import skyline
from linkloom.plans import similarity
from tests.support.compare import run_sql_with_shared_definitions, tuples


def make_vector_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(
        list(enumerate(vectors.tolist())), "id bigint, vector array<int>"
    )


def trade_offs(random: np.random.Generator, n: int) -> np.ndarray:
    """Generate anti-correlated vectors with nearly equal sums, so that most are non-dominated."""
    free_dims = random.integers(0, 40, (n, 2))
    return np.column_stack(
        [free_dims, 80 - free_dims.sum(axis=1) + random.integers(0, 2, n)]
    )


@pytest.mark.parametrize(
    "draw", [lambda random, n: random.integers(-5, 30, (n, 3)), trade_offs]
)
def test_skyline_of_groups_larger_than_a_block(spark, draw):
    vectors = draw(np.random.default_rng(0), 900)
    groups = np.minimum(np.arange(900) % 5, 2)
    weakly_dominated = (vectors[:, None] <= vectors).all(axis=2) & (
        groups[:, None] == groups
    )
    expected = np.flatnonzero(
        ~(weakly_dominated & (vectors[:, None] < vectors).any(axis=2)).any(axis=1)
    )

    df = make_vector_df(spark, vectors).selectExpr("*", "least(id % 5, 2) AS kind")
    assert [
        row_id
        for (row_id,) in tuples(
            skyline(df, "kind", "vector", 3, block_rows=60).select("id")
        )
    ] == list(expected)


def assert_knn_recall(
    result_df, ids: np.ndarray, vectors: np.ndarray, k: int = 5
) -> None:
    n_neighbours = min(k, max(len(ids) - 1, 0))
    rows = np.array(
        tuples(result_df.select("id", "position", "squared_distance", "neighbour_id")),
        int,
    )
    assert len(rows) == len(ids) * n_neighbours
    hits = 0
    for i, neighbours in enumerate(
        rows.reshape(len(ids), n_neighbours, 4) if n_neighbours else []
    ):
        distances = ((vectors - vectors[i]) ** 2).sum(axis=1)
        assert neighbours[:, :2].tolist() == [
            [ids[i], position] for position in range(1, n_neighbours + 1)
        ]
        assert neighbours[:, 2:].tolist() == sorted(neighbours[:, 2:].tolist())
        assert len({ids[i], *neighbours[:, 3]}) == n_neighbours + 1
        assert (
            neighbours[:, 2] == distances[np.searchsorted(ids, neighbours[:, 3])]
        ).all()
        hits += (
            neighbours[:, 2] <= np.partition(distances, n_neighbours)[n_neighbours]
        ).sum()
    assert hits >= 0.97 * len(rows)


@pytest.mark.parametrize("n", [0, 1, 2, 6, 9000])
def test_nearest_neighbours_with_many_duplicate_vectors(spark, n):
    vectors = np.random.default_rng(0).integers(-100, 200, (n, 6))
    vectors[::3] = 50
    vectors[1:2] = 10_000_000
    assert_knn_recall(
        nearest_neighbours(make_vector_df(spark, vectors), 5), np.arange(n), vectors
    )


@pytest.mark.parametrize("batch_rows", [1, 128, 700])
def test_scan_partition_streams_same_neighbours_for_any_batch_size(batch_rows):
    vectors = np.random.default_rng(0).integers(0, 20, (5000, 6))
    partition = pa.record_batch(
        {"id": np.arange(len(vectors)), "vector": to_lists(vectors)}
    )
    actual = []

    def iter_batches():
        for start in range(0, len(partition), batch_rows):
            assert start - len(actual) < 400
            yield partition.slice(start, batch_rows)

    for output_batch in _scan_partition(iter_batches(), k=5, reach=256):
        actual += output_batch.to_pylist()
    assert [row["id"] for row in actual] == list(range(len(vectors)))
    assert (
        actual
        == pa.Table.from_batches(
            _scan_partition(iter([partition]), k=5, reach=256)
        ).to_pylist()
    )


@pytest.mark.parametrize("catalog", ["awkward_dir", "sample_dir"])
def test_nearest_by_stats(spark, request, catalog):
    data_dir = request.getfixturevalue(catalog)
    forms = run_sql_with_shared_definitions(
        "SELECT id, base_stats[1:6] AS stats FROM forms WHERE total IS NOT NULL ORDER BY id",
        data_dir,
    )
    ids, vectors = (
        np.array([form[name] for form in forms]) for name in ("id", "stats")
    )
    assert_knn_recall(similarity.nearest_by_stats(spark, data_dir), ids, vectors)


def assert_all_similar_pairs(spark, sets: list[set], threshold: Fraction) -> None:
    expected = [
        (left_id, right_id, len(left & right), len(left & right) / len(left | right))
        for (left_id, left), (right_id, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= threshold * len(left | right)
    ]
    df = spark.createDataFrame(
        [(i, sorted(items)) for i, items in enumerate(sets)], "id int, items array<int>"
    )
    assert tuples(find_similar_sets(df, threshold)) == expected


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_sets_of_varying_sizes(spark, threshold):
    rng = random.Random(0)
    sets = [set(), set()]
    for size in [*range(1, 40), 120, 400]:
        base = rng.sample(range(900), size + size // 3 + 1)
        sets += [set(base[:size]), set(base[:size]), set(base[1:size])]
        sets += [set(base[: size + extra]) for extra in (1, size // 4, size // 4 + 1)]
        sets.append(set(base[size // 9 : size + size // 9]))
    assert_all_similar_pairs(spark, sets, threshold)


@pytest.mark.parametrize(
    ("threshold", "n_items"),
    [(Fraction(4, 5), 14), (Fraction(4, 5), 29), (Fraction(1, 2), 11)],
)
def test_finds_all_similar_pairs_of_small_sets(spark, threshold, n_items):
    rng = random.Random(0)
    sets = [
        set(rng.sample(range(n_items), rng.randint(0, n_items))) for _ in range(250)
    ]
    assert_all_similar_pairs(spark, sets, threshold)


def test_finds_all_pairs_of_large_sets_at_similarity_threshold(spark):
    n_pairs = 5000
    items_expr = (
        "sequence(id DIV 2 * 100 + 1, id DIV 2 * 100 + if(id % 2 = 0, 32, 40)) AS items"
    )
    result_df = find_similar_sets(
        spark.range(2 * n_pairs).selectExpr("id", items_expr), Fraction(4, 5)
    )
    assert result_df.count() == n_pairs


def test_cooccurrence_counts_are_exact_for_large_and_small_sets(any_spark):
    rng = random.Random(0)
    names = [
        "",
        "Z",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
        "\N{MATHEMATICAL SCRIPT CAPITAL A}",
        *map(str, range(90)),
    ]
    sets = [
        sorted(rng.sample(names, rng.choice([0, 1, 5, 32, 33, 90]))) for _ in range(60)
    ]
    sets += sets[:20]
    item_counts = Counter(name for items in sets for name in items)
    pair_counts = Counter(pair for items in sets for pair in combinations(items, 2))

    result_df = cooccurrence(
        any_spark.createDataFrame(zip(sets), "items array<string>"),
        F.col("items"),
        min_count=2,
    )
    expected = sorted(
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 2
    )
    assert tuples(result_df.drop("lift")) == expected
