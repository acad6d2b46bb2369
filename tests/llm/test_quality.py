"""Tests for the Bradley-Terry fit against known weights and the quality classifier against held-out labels."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.quality import fit_preferences, fit_quality_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    index_by_id,
    make_corpus,
    make_edge_case_corpus,
    make_text,
    read_sample_rows,
    table,
)

LABEL_SCHEMA = "doc_id long, quality int"


def make_labelled_corpus(spark):
    """Return a synthetic corpus and labels. Every fourth text is low quality: all caps or one repeated word."""
    low_quality_generators = [
        lambda n: make_text(n, 20 + n).upper().replace(" ", "!! "),
        lambda n: f"{make_text(n, 1)} " * (20 + n),
    ]
    texts = [
        make_text(n, 20 + n) if n % 4 else low_quality_generators[n // 4 % 2](n)
        for n in range(200)
    ]
    return make_corpus(spark, texts), [(n, int(n % 4 > 0)) for n in range(0, 200, 3)]


def test_fit_preferences_recovers_true_weights():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(50_000, 3))
    first_wins = rng.random(50_000) < 1 / (1 + np.exp(-differences @ weights))
    fitted = fit_preferences(
        np.where(first_wins[:, None], differences, -differences), penalty=1e-9
    )
    assert fitted == pytest.approx(weights, abs=0.06)


def test_filters_unlabelled_low_quality_docs_regardless_of_partitioning_and_dirty_labels(
    spark,
):
    docs, labels = make_labelled_corpus(spark)
    model = fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA), max_examples=50)
    assert sorted(index_by_id(model.keep(docs))) == [n for n in range(200) if n % 4]
    assert model.quantile == pytest.approx(0.25, abs=0.01)
    dirty_labels_df = table(
        spark, [*labels, *labels, (None, 1), (1, None), (999, 0)], LABEL_SCHEMA
    )
    assert (
        fit_quality_model(docs.repartition(5), dirty_labels_df, max_examples=50)
        == model
    )


def test_rejects_configured_fraction_of_corpus(spark):
    docs, labels = make_labelled_corpus(spark)
    model = fit_quality_model(
        docs, table(spark, labels, LABEL_SCHEMA), reject_share=0.6
    )
    assert model.keep(docs).count() == pytest.approx(80, abs=3)


def test_scores_edge_cases_and_treats_null_as_empty_text(spark):
    docs, labels = make_labelled_corpus(spark)
    model = fit_quality_model(
        docs.union(table(spark, EDGE_CASE_ROWS[-5:])),
        table(spark, labels[3:], LABEL_SCHEMA),
    )
    scores = dict(
        make_edge_case_corpus(spark)
        .select("text", model.score(F.col("text")))
        .collect()
    )
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[""]
    )
    assert_columns_untouched(model.keep(make_edge_case_corpus(spark)))


@pytest.mark.parametrize("labels", [[], [(4, 0), (5, 0)]])
def test_keeps_all_documents_without_preference_pairs(spark, labels):
    for docs in (make_edge_case_corpus(spark), make_corpus(spark, [])):
        assert (
            fit_quality_model(docs, table(spark, labels, LABEL_SCHEMA))
            .keep(docs)
            .count()
            == docs.count()
        )


def test_quality_query_is_accurate_on_held_out_labels_without_leakage(
    spark, sample_dir
):
    scored = index_by_id(queries.quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in scored.items()
    )
    assert all(row.predicted == (row.score >= 0.3) for row in scored.values())
    assert not any(
        scored[row.doc_id].held_out
        for row in queries.training_labels(spark, sample_dir).collect()
    )
    for label in (0, 1):
        class_rows = [
            scored[row["doc_id"]]
            for row in read_sample_rows(sample_dir, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            >= 0.9
        )
