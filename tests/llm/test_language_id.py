"""Tests for language identification, checked against a reference Kneser-Ney model and held-out labels."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkloom.llm import queries
from linkloom.llm.language_id import fit_language_models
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

N_CODE_POINTS = 0x110000


def predict_languages(spark, models, texts) -> list:
    predictions = index_by_id(
        models.identify(make_corpus(spark, texts)).select("doc_id", "guess")
    )
    return [predictions[doc_id].guess for doc_id in range(len(texts))]


def reference_entropy(
    training_texts: list[str], text: str, order: int, discount: float = 0.75
) -> float:
    def extract_ngrams(doc: str) -> list[str]:
        padded = "^" * (order - 1) + doc + " "
        return [padded[start : start + order] for start in range(len(doc) + 1)]

    counts = {
        order: Counter(ngram for doc in training_texts for ngram in extract_ngrams(doc))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])

    def probability(ngram: str) -> float:
        if not ngram:
            return 1 / N_CODE_POINTS
        successor_counts = [
            n for other, n in counts[len(ngram)].items() if other[:-1] == ngram[:-1]
        ]
        if not successor_counts:
            return probability(ngram[1:])
        discounted_count = max(counts[len(ngram)][ngram] - discount, 0)
        return (
            discounted_count + discount * len(successor_counts) * probability(ngram[1:])
        ) / sum(successor_counts)

    return np.mean([-math.log2(probability(ngram)) for ngram in extract_ngrams(text)])


@pytest.mark.parametrize("order", [1, 4])
def test_cross_entropy_matches_interpolated_kneser_ney(spark, order):
    training_texts = [make_text(n, 12, "abcé") for n in range(25)]
    texts = [training_texts[0], make_text("unseen", 15, "abcéz"), "a"]
    predictions = predict_languages(
        spark, fit_language_models(make_corpus(spark, training_texts), order), texts
    )
    expected = [reference_entropy(training_texts, text, order) for text in texts]
    assert [pred.cross_entropy for pred in predictions] == pytest.approx(expected)


@pytest.mark.parametrize("broadcast_terms", [0, 60])
def test_predictions_are_independent_of_broadcast_limit(
    spark, cramped_spark, broadcast_terms
):
    alphabets = {"aa": "abcé", "bb": "cdé"}
    rows = [
        (0, make_text((lang, n), 12, letters), lang, None)
        for lang, letters in alphabets.items()
        for n in range(70)
    ]
    texts = [
        make_text("unseen", 15, "abcéz"),
        None,
        "",
        "12",
        *[rows[-1][1]] * 30,
        *(row[1] for row in rows[::4]),
    ]
    models = fit_language_models(
        table(cramped_spark, rows), broadcast_terms=broadcast_terms
    )
    assert (
        broadcast_terms / 2
        <= sum(len(language.keys) for language in models.common.costs)
        <= broadcast_terms
    )
    predictions = predict_languages(cramped_spark, models, texts)
    assert predictions == predict_languages(
        spark, fit_language_models(table(spark, rows)), texts
    )
    assert predictions[0].cross_entropy == pytest.approx(
        reference_entropy([row[1] for row in rows[:70]], texts[0], 4)
    )


@pytest.mark.parametrize("broadcast_terms", [50, 1_000_000])
def test_identify_preserves_input_rows_and_columns(spark, broadcast_terms):
    docs = make_edge_case_corpus(spark).withColumns(
        {name: F.lit("mine") for name in ("digest", "measured", "guess")}
    )
    models = fit_language_models(docs, order=2, broadcast_terms=broadcast_terms)
    result_df = models.identify(docs).checkpoint()
    assert result_df.columns == docs.columns
    assert_columns_untouched(result_df)
    assert Counter(row.guess.lang for row in result_df.collect()) == {
        "und": 3,
        "yy": 1,
        "xx": len(EDGE_CASE_ROWS) - 4,
    }
    assert models.identify(make_corpus(spark, [])).collect() == []


def test_identifies_known_languages_and_rejects_unknown_language(spark):
    alphabets = {"aa": "abcdefgh", "bb": "efghijkl", "cc": "абвгдежз"}
    rows = [
        (0, make_text((lang, n), 10 + n, alphabets[lang]), lang, None)
        for lang in alphabets
        for n in range(150)
    ]
    models = fit_language_models(table(spark, rows), order=3)
    known_lang_texts = [
        make_text("unseen", 40, letters) for letters in alphabets.values()
    ]
    predictions = predict_languages(
        spark,
        models,
        [
            *known_lang_texts,
            known_lang_texts[0].upper().replace(" ", "!! 7 "),
            make_text("foreign", 40, "aeuvwxyz"),
        ],
    )
    assert [pred.lang for pred in predictions[:4]] == ["aa", "bb", "cc", "aa"]
    assert [pred.rejected for pred in predictions] == [False, False, False, False, True]
    assert predictions[3] == predictions[0]


def test_language_ties_are_broken_alphabetically(spark):
    models = fit_language_models(
        table(spark, [(0, "same text", lang, None) for lang in ("zz", "aa")])
    )
    assert predict_languages(spark, models, ["text"])[0][:2] == ("aa", 0.5)


def test_handles_edge_cases_and_empty_input(spark):
    texts = [
        None,
        "",
        " 12 ... \N{GRINNING FACE}",
        "\N{COMBINING ACUTE ACCENT}",
        "日本語",
        make_text("long", 300_000),
    ]
    predictions = predict_languages(
        spark, fit_language_models(make_edge_case_corpus(spark)), texts
    )
    assert [pred.lang for pred in predictions] == [
        "und",
        "und",
        "und",
        "und",
        "yy",
        "xx",
    ]
    assert [pred.score for pred in predictions] == pytest.approx(
        [0, 0, 0, 0, 1, 1], abs=0.01
    )
    assert {
        pred.lang
        for pred in predict_languages(
            spark, fit_language_models(make_corpus(spark, [])), texts
        )
    } == {"und"}


def test_language_query_is_accurate_on_held_out_documents(spark, sample_dir):
    predictions = index_by_id(queries.language_guesses(spark, sample_dir))
    pairs = [
        (predictions[row["doc_id"]], row["lang"])
        for row in read_sample_rows(sample_dir, "documents")
    ]
    assert (
        np.mean([pred.lang_pred == lang for pred, lang in pairs if pred.held_out])
        >= 0.98
    )
    assert np.mean([pred.rejected for pred, _ in pairs]) <= 0.03
