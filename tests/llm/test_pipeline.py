"""End-to-end tests for the corpus pipeline on synthetic data, edge cases and empty input."""

from __future__ import annotations

import re

import pytest

import corpus_pipeline
from linkloom.llm import queries
from linkloom.storage.workspace import store
from tests.llm.corpora import (
    assert_columns_untouched,
    index_by_id,
    make_corpus,
    make_edge_case_corpus,
    make_text,
    table,
    words,
)
from tests.support.compare import tuples
from tests.support.plans import inspecting_intermediates, physical_plan
from tests.test_lost_executors import losing_shuffle_output


def write_tables(spark, data_dir, docs, labels=(), items=()) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean_texts = [make_text(n, 100 + 40 * n) for n in range(30)]
    low_quality_texts = [f"{word}!!! " * 50 for word in words("junk", 6)]
    docs = make_corpus(
        spark,
        [
            *clean_texts,
            *low_quality_texts,
            clean_texts[3].replace(" ", "\t", 2),
            clean_texts[4].capitalize(),
        ],
    )
    labels = [(n, int(n < 30)) for n in range(0, 36, 2)]
    data_dir = write_tables(
        spark, tmp_path, docs, labels, [(1, " ".join(words(7, 30)[15:]))]
    )

    removed_ids = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = store(stage(spark, docs, data_dir))
        assert filtered_df.dtypes == docs.dtypes
        removed_ids.append(
            sorted(index_by_id(docs).keys() - index_by_id(filtered_df).keys())
        )
        docs = filtered_df
    assert removed_ids == [list(range(30, 36)), [36], [37], [7]]
    assert tuples(corpus_pipeline.run(spark, data_dir)) == [
        (*row, 1) for row in tuples(docs)
    ]


def test_pipeline_handles_edge_cases(spark, tmp_path):
    mixed_df = corpus_pipeline.run(
        spark,
        write_tables(
            spark, tmp_path, make_edge_case_corpus(spark), items=[(1, "日本語")]
        ),
    )
    assert_columns_untouched(mixed_df)
    assert {-5, 6} <= {row.doc_id for row in mixed_df.collect()} <= {-5, 3, 5, 6, 7}


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, make_corpus(spark, []))
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.exact_copies, queries.url_verdicts]
)
def test_query_plans_contain_no_python_udfs(spark, sample_dir, query):
    plans = []
    with inspecting_intermediates(lambda df: plans.append(physical_plan(df))):
        plans.append(physical_plan(query(spark, sample_dir)))
    assert not [plan for plan in plans if re.search("Python|Arrow|Pandas", plan)]


@pytest.mark.parametrize("query", [queries.source_mix, queries.repeated_bytes])
def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir, query):
    expected = tuples(query(spark, sample_dir))
    with losing_shuffle_output(spark, first_pause=1.0):
        assert tuples(query(spark, sample_dir)) == expected
