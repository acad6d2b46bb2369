"""Test the FM-index and benchmark contamination search against a brute-force phrase scan."""

from __future__ import annotations

import random
import re

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import queries, statements
from linkloom.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from linkloom.llm.fm_index import NO_SYMBOL, FmIndex
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_untouched,
    index_by_id,
    make_corpus,
    make_edge_case_corpus,
    table,
    words,
)
from tests.support.compare import assert_same_rows

ITEM_COLUMNS = "item_id long, text string"


@settings(deadline=None, max_examples=200)
@given(
    st.lists(st.integers(1, 4), max_size=200),
    st.lists(
        st.lists(st.integers(1, 5), min_size=1, max_size=4), min_size=1, max_size=6
    ),
    st.integers(1, 9),
)
def test_fm_index_finds_all_occurrences(text, phrases, sample_rate):
    padded_phrases = np.array(
        [[NO_SYMBOL] * (4 - len(phrase)) + phrase for phrase in phrases]
    )
    matches = FmIndex(np.array(text, np.int32), 6, sample_rate).find(padded_phrases)
    assert sorted(zip(*matches)) == [
        (phrase_index, start)
        for phrase_index, phrase in enumerate(phrases)
        for start in range(len(text))
        if text[start : start + len(phrase)] == phrase
    ]


def brute_force(text: str | None, items: list[tuple], window: int) -> tuple:
    def tokenize(raw_text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (raw_text or "").encode().lower()
        )

    doc_tokens, item_ids = tokenize(text), set()
    match_mask = bytearray(len(doc_tokens))
    for item_id, item_text in items:
        item_tokens = tokenize(item_text)
        ngram_size = min(window, len(item_tokens))
        ngrams = {
            tuple(item_tokens[start : start + ngram_size])
            for start in range(len(item_tokens) - ngram_size + 1)
        } - {()}
        for start in range(len(doc_tokens) - ngram_size + 1):
            if tuple(doc_tokens[start : start + ngram_size]) in ngrams:
                match_mask[start : start + ngram_size] = b"\1" * ngram_size
                item_ids.add(item_id)
    return (
        len(doc_tokens),
        [match.span() for match in re.finditer(b"\1+", match_mask)],
        sorted(item_ids - {None}),
    )


def assert_contamination_matches(docs_df, items, window=10, **options):
    rows = mark_contamination(
        docs_df, table(docs_df.sparkSession, items, ITEM_COLUMNS), window, **options
    ).collect()
    assert len(rows) == docs_df.count()
    assert [tuple(row.contamination) for row in rows] == [
        brute_force(row.text, items, window) for row in rows
    ]


@pytest.mark.parametrize(("shard_words", "block_bytes"), [(10**5, 10**6), (7, 700)])
def test_matches_are_independent_of_shard_and_block_size(
    spark, shard_words, block_bytes
):
    rng = random.Random(0)

    def make_random_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "b", "é", "É", "7"]) + rng.choice(" ,_\n")
            for _ in range(n_words)
        )

    items = [
        (item_id % 9, make_random_text(rng.choice([0, 2, 4, 9])))
        for item_id in range(14)
    ]
    docs_df = make_corpus(
        spark, [make_random_text(rng.choice([0, 1, 5, 60])) for _ in range(60)]
    )
    assert_contamination_matches(
        docs_df, items, window=4, shard_words=shard_words, block_bytes=block_bytes
    )


def test_removes_contaminated_spans_without_matching_across_documents(spark):
    benchmark_df = table(spark, [(1, "red, green blue")], ITEM_COLUMNS)
    docs_df = make_corpus(
        spark,
        [
            "- Say RED green-blue! Then stop.",
            "ends in red green",
            "blue starts this",
            None,
        ],
    )
    cleaned_by_id = index_by_id(
        remove_contaminated_spans(docs_df.orderBy("doc_id"), benchmark_df)
    )
    assert [cleaned_by_id[doc_id].text for doc_id in range(4)] == [
        "- Say Then stop.",
        "ends in red green",
        "blue starts this",
        None,
    ]


def test_handles_edge_cases_and_empty_input(spark):
    shared_phrase = " ".join(words("shared", 80)[30:45])
    items = [
        (1, shared_phrase),
        (1, shared_phrase),
        (2, None),
        (3, "..."),
        (None, "日本語"),
        (4, " ".join(words("long", 900)[-12:])),
    ]
    assert_contamination_matches(
        make_edge_case_corpus(spark), items, shard_words=20_000
    )
    assert_contamination_matches(make_edge_case_corpus(spark), [])
    assert_contamination_matches(make_corpus(spark, []), items)
    clean_df = drop_contaminated(
        make_edge_case_corpus(spark), table(spark, items, ITEM_COLUMNS)
    )
    assert clean_df.count() == len(EDGE_CASE_ROWS) - 7
    assert_columns_untouched(clean_df)


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        for table_name in ("documents", "benchmark"):
            conn.read_parquet(f"{sample_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = conn.sql(statements.BENCHMARK_CONTAMINATION_SQL).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_contamination(spark, sample_dir), expected)
