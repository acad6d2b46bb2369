"""Tests for the helpers shared by corpus operators, checked against naive reference implementations."""

from __future__ import annotations

import re

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from linkloom.llm.anchors import window_hashes, window_minima
from linkloom.llm.selection import hash_sample, top_k_by_weight, split_by_size_budget
from linkloom.llm.spans import SPANS_SCHEMA, merge_spans, merge_spans_column
from tests.support.compare import tuples


@pytest.mark.parametrize("limit", [1, 150, 5000])
def test_top_k_by_weight_matches_full_sort(spark, limit):
    df = spark.range(1, 1000).withColumn("n", F.expr("1000 DIV (1000 - id)"))
    expected = df.orderBy(F.desc("n"), "id").limit(limit)
    assert (
        top_k_by_weight(df, F.col("n"), limit, ["id"]).collect() == expected.collect()
    )


@pytest.mark.parametrize(("limit", "n_heavy"), [(0, 0), (7, 3), (20, 10)])
def test_split_respects_size_budget_and_preserves_all_rows(spark, limit, n_heavy):
    heavy_df, remaining_df = split_by_size_budget(
        spark.range(10), F.pow(2.0, -F.col("id")), F.lit(2), limit
    )
    assert tuples(heavy_df) == [(n,) for n in range(n_heavy)]
    assert ([] if remaining_df is None else tuples(remaining_df)) == [
        (n,) for n in range(n_heavy, 10)
    ]


def test_hash_sample_is_uniform_and_independent_of_duplicates_and_partitioning(spark):
    df = spark.range(10_000)
    sample = tuples(hash_sample(df, 500))
    assert len(set(sample)) == 500 and np.mean(sample) == pytest.approx(5000, abs=400)
    assert tuples(hash_sample(df.union(df).repartition(3), 500)) == sample


@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 11))
@example([0, 0, 1, 0, 0], 4)
@example([0] * 30 + [1] + [0] * 30, 25)
def test_window_minima_are_correct_and_window_hashes_do_not_collide(values, width):
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    symbols = np.array(values, np.uint8)
    assert window_minima(symbols, width).tolist() == list(map(min, windows))
    hashes = window_hashes(symbols, width).tolist()
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@settings(deadline=None, max_examples=5)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(0, 30), st.integers(1, 6)), max_size=8),
        min_size=30,
        max_size=30,
    )
)
def test_merge_spans_returns_interval_union_in_spark_and_numpy(spark, cases):
    rows = [([(start, start + length) for start, length in case],) for case in cases]
    df = spark.createDataFrame(rows, f"spans {SPANS_SCHEMA}")
    for spans, spark_merged in df.select(
        "spans", merge_spans_column(F.col("spans"))
    ).collect():
        covered = "".join(
            "x" if any(start <= pos < end for start, end in spans) else " "
            for pos in range(40)
        )
        numpy_merged = merge_spans(*np.array(spans, int).reshape(-1, 2).T)
        assert (
            spark_merged
            == list(zip(*numpy_merged))
            == [run.span() for run in re.finditer("x+", covered)]
        )
