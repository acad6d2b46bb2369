"""Test exact deduplication (a tree merge of digest runs) against brute-force grouping by text."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import duckdb
import pytest

from linkloom.llm import queries, statements
from linkloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    index_by_id,
    make_corpus,
    make_edge_case_corpus,
)
from tests.support.compare import assert_same_rows


def brute_force(texts: dict) -> dict:
    groups = defaultdict(list)
    for doc_id, text in texts.items():
        groups[b"".join((text or "").encode().split())].append(
            (-len(text or ""), doc_id)
        )
    return {
        doc_id: (
            doc_id,
            min(group)[1],
            len(group),
            doc_id == min(group)[1],
            hashlib.sha256(normalized).hexdigest(),
        )
        for normalized, group in groups.items()
        for _, doc_id in group
    }


@pytest.mark.parametrize(
    ("lanes", "fan_in", "run_length"), [(1, 2, 1000), (11, 2, 7), (16, 4, 128)]
)
def test_result_is_independent_of_merge_tree_shape(
    cramped_spark, lanes, fan_in, run_length
):
    rng = random.Random(0)
    whitespace_variants = [
        rng.choice(["", " ", "\n\t"]).join(str(rng.randrange(10, 200)))
        for _ in range(400)
    ]
    texts = whitespace_variants + ["a third of all rows"] * 200
    result_df = find_exact_duplicates(
        make_corpus(cramped_spark, texts), lanes, fan_in, run_length
    )
    assert index_by_id(result_df) == brute_force(dict(enumerate(texts)))


def test_keeps_longest_text_and_ignores_only_ascii_whitespace(spark):
    texts = ["ab", "a  b", " ab ", "a\N{NO-BREAK SPACE}b", "AB"]
    rows_by_id = index_by_id(find_exact_duplicates(make_corpus(spark, texts)))
    assert [rows_by_id[doc_id].keep_id for doc_id in range(5)] == [1, 1, 1, 3, 4]


def test_handles_edge_cases_and_empty_input(spark):
    assert index_by_id(
        find_exact_duplicates(make_edge_case_corpus(spark))
    ) == brute_force(EDGE_CASE_TEXTS)
    deduplicated_df = drop_exact_duplicates(make_edge_case_corpus(spark))
    assert sorted(index_by_id(deduplicated_df)) == [-5, 3, 5, 6, 7, 8]
    assert_columns_untouched(deduplicated_df)
    assert drop_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(statements.EXACT_DUPLICATES_SQL).to_arrow_table()
    assert_same_rows(queries.exact_copies(spark, sample_dir), expected)
