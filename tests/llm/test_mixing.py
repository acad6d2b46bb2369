"""Tests for source mixing, covering hand-computed targets and the guarantees of pivotal rounding."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest

from linkloom.llm import queries
from linkloom.llm.mixing import cyclic_weights, mix_sources, plan_mixture
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    index_by_id,
    make_corpus,
    make_edge_case_corpus,
    read_sample_texts,
    table,
)
from tests.support.compare import tuples


def make_sized_corpus(spark, sizes_by_source: dict):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return table(
        spark,
        [
            (doc_id, "word " * size, None, source)
            for doc_id, (source, size) in enumerate(pairs)
        ],
    )


def make_weights_df(spark, weights: dict):
    return spark.createDataFrame(list(weights.items()), "source string, weight int")


def assert_and_get_targets(plan) -> dict:
    """Validate the plan and return the target size of each source.

    Each target must be met to within half the source's largest document, with every
    document's copy count equal to the sampling rate rounded up or down.
    """
    rows_by_source = defaultdict(list)
    for row in plan.values():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        target = rows[0].target
        total = sum(row.size for row in rows)
        assert {(row.target, row.source_size) for row in rows} == {(target, total)}
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )
        rate = target / total if total else 0
        assert all(
            math.floor(rate) <= row.copies <= min(math.ceil(rate), 3) for row in rows
        )
        assert all(row.taken == row.copies * row.size for row in rows)
    return {source: rows[0].target for source, rows in rows_by_source.items()}


def test_cyclic_weights_follow_code_point_order_with_nulls_last(spark):
    docs = make_sized_corpus(spark, dict.fromkeys(["b", None, "é", "B", "a"], [1]))
    assert dict(tuples(cyclic_weights(docs))) == {
        "B": 5,
        "a": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_excess_from_capped_sources_is_fully_redistributed(any_spark):
    docs = make_sized_corpus(
        any_spark,
        {
            "tiny": [10],
            "small": [60, 40],
            "big": [7] * 100,
            None: [19] * 10,
            "blank": [0],
        },
    )
    weights = make_weights_df(
        any_spark, {"tiny": 5, "small": 2, "big": 1, None: 1, "blank": 9, "absent": 9}
    )
    targets = assert_and_get_targets(index_by_id(plan_mixture(docs, weights, fan_in=5)))
    assert targets == pytest.approx(
        {"tiny": 30, "small": 300, "big": 335, None: 335, "blank": 0}
    )


def test_unweighted_source_gets_zero_target_and_infeasible_share_is_capped(spark):
    plan = plan_mixture(
        make_sized_corpus(spark, {"a": [3, 4], "b": [5]}),
        make_weights_df(spark, {"a": 1}),
        share=10,
    )
    assert assert_and_get_targets(index_by_id(plan)) == {"a": 21, "b": 0}


def test_sampling_has_no_length_bias_and_is_deterministic_per_seed(spark):
    docs = make_sized_corpus(spark, {"only": random.Random(0).choices([1, 30], k=6000)})
    weights = make_weights_df(spark, {"only": 1})
    plan = index_by_id(plan_mixture(docs, weights, share=0.3, fan_in=20))
    assert_and_get_targets(plan)
    for size in (1, 30):
        copies = [row.copies for row in plan.values() if row.size == size]
        assert sum(copies) / len(copies) == pytest.approx(0.3, abs=0.03)
    assert (
        index_by_id(plan_mixture(docs.repartition(5), weights, share=0.3, fan_in=20))
        == plan
    )
    assert (
        index_by_id(plan_mixture(docs, weights, share=0.3, fan_in=20, seed=1)) != plan
    )


def test_handles_edge_cases_and_empty_input(spark):
    docs = make_edge_case_corpus(spark)
    weights = cyclic_weights(docs)
    plan = index_by_id(plan_mixture(docs, weights))
    assert_and_get_targets(plan)
    assert {key: row.size for key, row in plan.items()} == {
        doc_id: len((text or "").encode().split())
        for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    mixed_df = mix_sources(docs, weights)
    assert_columns_untouched(mixed_df)
    expected = sorted(
        (doc_id, copy + 1) for doc_id, row in plan.items() for copy in range(row.copies)
    )
    assert tuples(mixed_df.select("doc_id", "copy")) == expected
    assert mix_sources(make_corpus(spark, []), weights).collect() == []


def test_source_mix_query_targets_sum_to_corpus_word_count(spark, sample_dir):
    n_words = sum(
        len((text or "").encode().split())
        for text in read_sample_texts(sample_dir).values()
    )
    assert sum(
        assert_and_get_targets(
            index_by_id(queries.source_mix(spark, sample_dir))
        ).values()
    ) == pytest.approx(n_words)
