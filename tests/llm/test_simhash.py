"""Tests for SimHash fingerprints, vantage-point search and clustering, checked against all-pairs comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.simhash import drop_near_duplicates, find_near_duplicates, simhash
from linkloom.llm.vantage_trees import find_pairs_within_radius
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    index_by_id,
    make_corpus,
    make_edge_case_corpus,
    read_sample_texts,
    table,
    words,
)
from tests.support.compare import tuples


def fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [
        tokens[start : start + 3] for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def brute_force_simhash_clusters(texts: dict) -> dict:
    fingerprints = np.array([fingerprint(text) for text in texts.values()], np.uint64)
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2
    labels = np.array(list(texts))
    while (
        labels != (min_labels := np.where(adjacency, labels, labels.max()).min(axis=1))
    ).any():
        labels = min_labels
    return {
        doc_id: (int(value), int(label))
        for doc_id, value, label in zip(texts, fingerprints, labels)
    }


def groups(df) -> dict:
    return {
        doc_id: (row.fingerprint % 2**64, row.component_id)
        for doc_id, row in index_by_id(df).items()
    }


@pytest.mark.parametrize(
    ("radius", "shard_size", "tree_size"),
    [(2, 500, 10**6), (3, 400, 100), (0, 500, 100)],
)
def test_finds_all_pairs_within_radius_across_shard_boundaries(
    spark, radius, shard_size, tree_size
):
    rng = random.Random(radius)
    centres = [rng.getrandbits(64) for _ in range(150)] + [0] * 75
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        for _ in range(1500)
    )
    points = np.array([rng.choice(centres) ^ mask for mask in flip_masks], np.uint64)
    signed = points.view(np.int64).tolist()
    near_pairs = np.argwhere(np.bitwise_count(points[:, None] ^ points) <= radius)
    df = table(spark, [(value,) for value in [*signed, None]], "fingerprint long")
    expected = sorted(
        {(signed[a], signed[b]) for a, b in near_pairs if signed[a] < signed[b]}
    )
    assert (
        tuples(find_pairs_within_radius(df, radius, shard_size, tree_size)) == expected
    )


def test_unsplittable_cluster_becomes_leaf(spark):
    df = table(spark, [(1 << bit,) for bit in range(20)], "fingerprint long")
    assert find_pairs_within_radius(df, 2, shard_size=3).count() == 190


def test_spanning_mode_returns_spanning_tree_per_dense_cluster(spark):
    clusters = [range(start, start + 4096) for start in (-(2**40), 2**20)]
    df = table(
        spark,
        [(value,) for cluster in clusters for value in cluster],
        "fingerprint long",
    )
    expected = [(cluster[0], value) for cluster in clusters for value in cluster[1:]]
    assert tuples(find_pairs_within_radius(df, 2, spanning=True)) == expected


def test_simhash_of_short_text_equals_xxhash64_of_single_shingle(spark):
    df = make_corpus(spark, [" Two\tWÖRDS "]).select(
        simhash(F.col("text")) == F.xxhash64(F.lit("two wÖrds"))
    )
    assert df.first()[0]


def test_near_duplicates_are_clustered_transitively(cramped_spark):
    tokens = words("drift", 3200)
    texts = [" ".join(tokens[start : start + 3000]) for start in range(0, 200, 2)] + [
        "a third of all rows"
    ] * 50
    expected = brute_force_simhash_clusters(dict(enumerate(texts)))
    assert any(
        (value ^ expected[label][0]).bit_count() > 2
        for value, label in expected.values()
    )
    assert groups(find_near_duplicates(make_corpus(cramped_spark, texts))) == expected


def test_handles_edge_cases_and_empty_input(spark):
    assert groups(
        find_near_duplicates(make_edge_case_corpus(spark))
    ) == brute_force_simhash_clusters(EDGE_CASE_TEXTS)
    deduped_df = drop_near_duplicates(make_edge_case_corpus(spark))
    assert sorted(index_by_id(deduped_df)) == [-5, 1, 5, 6, 7, 8]
    assert_columns_untouched(deduped_df)
    assert drop_near_duplicates(make_corpus(spark, [])).collect() == []


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_simhash_clusters(read_sample_texts(sample_dir))
    assert index_by_id(queries.near_copies(spark, sample_dir)) == {
        doc_id: (doc_id, f"{value:016x}", label)
        for doc_id, (value, label) in expected.items()
    }
