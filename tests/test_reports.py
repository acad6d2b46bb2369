"""Test crawl and refresh reports against hand-computed results. The malformed bodies are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest

from linkloom import plain_sql, schemas
from linkloom.plans import (
    coverage,
    decoding,
    listings,
    publishing,
    questions,
    refreshes,
    snapshots,
)
from linkloom.storage.versioned import VersionedTable
from tests.support import awkward
from tests.support.building import (
    entity,
    fetch,
    index_page,
    node,
    response,
    url,
    write_catalog,
)
from tests.support.compare import (
    assert_same_rows,
    run_sql,
    run_sql_with_shared_definitions,
    tuples,
)


def test_coverage_counts_truncated_pages(spark, tmp_path):
    records = [{"url": entity_url} for entity_url in ("a", "a", "failed", None)]
    pages = [
        index_page("entity", records),
        {**index_page("entity", [], 4), "body": '{"results": [{"url": "b"}'},
    ]
    responses = [
        response("a", {}),
        response("b", {}),
        response("failed", {}, status=500),
        response("junk", []),
    ]
    data_dir = write_catalog(
        tmp_path,
        index_pages=pages,
        entity_docs=responses,
        chain_docs=[response("c", {})],
    )
    assert tuples(coverage.crawl_coverage(spark, data_dir)) == [
        ("chain", 0, 0, 0, 0, 0, 1, None),
        ("entity", 2, 1, 4, 1, 2, 1, 0.25),
    ]
    assert tuples(coverage.unlisted_documents(spark, data_dir)) == [
        ("chain", "c"),
        ("entity", "b"),
    ]


def test_unmatched_species_include_reason_and_suggested_name(spark, tmp_path):
    chain = {
        "url": "c",
        "chain": node("Mr Root", node("fine", node("variant")), node("ghost")),
    }
    entities = [
        entity(1, "mr-root"),
        entity(2, "fine"),
        entity(3, "variant", is_default=False),
    ]
    assert tuples(
        coverage.unmatched_species(
            spark, write_catalog(tmp_path, chains=[chain], entities=entities)
        )
    ) == [
        ("Mr Root", "no_entity", 2, "mr-root"),
        ("ghost", "no_entity", 1, None),
        ("variant", "not_default", 1, None),
    ]


def test_step_changes_only_include_fetched_or_deleted_chains(spark, tmp_path):
    stored = [
        {"url": chain_url, "chain": node("a", node("b"))}
        for chain_url in ("grown", "gone", "failed", "same")
    ]
    responses = [
        response("grown", {"chain": node("a", node("x", node("b")), node(None))}),
        response("gone", {}, status=404),
        response("failed", {}, status=503),
        response("same", {"chain": node("a", node("b"), node("b"))}),
    ]
    data_dir = write_catalog(tmp_path, chains=stored, chain_docs=responses)
    assert tuples(snapshots.evolution_step_changes(spark, data_dir)) == [
        ("gone", "a", "b", "removed"),
        ("grown", "a", "b", "removed"),
        ("grown", "a", "x", "added"),
        ("grown", "x", "b", "added"),
    ]


def test_refresh_priorities_ignore_reformatting_but_count_deletes_and_restores(
    spark, tmp_path
):
    day_seconds = 86_400
    fetch_log = [
        fetch(1, "rewritten", 0, {"a": {"x": 1, "y": "é"}, "b": 2}),
        fetch(2, "rewritten", day_seconds, status=304),
        fetch(3, "rewritten", 3 * day_seconds, body='{"b":2,\n"a":{"y":"é","x":1}}'),
        fetch(4, "flickering", 0, {}),
        fetch(5, "flickering", 10, status=404),
        fetch(6, "flickering", 20, status=503),
        fetch(7, "flickering", day_seconds, {}),
        fetch(8, "deleted", 0, status=410),
    ]
    priorities_df = refreshes.refresh_priorities(
        spark, write_catalog(tmp_path, fetch_log=fetch_log * 2)
    )
    assert tuples(priorities_df.drop("last_checked_at")) == [
        ("flickering", 3, 2, 2.5 / 8, pytest.approx(1 - math.exp(-2 * 2.5 / 8))),
        ("rewritten", 3, 0, 0.5 / 10, 0),
    ]


def test_partial_decode_keeps_opaque_fields_as_json_and_nulls_type_mismatches(
    spark, tmp_path
):
    body = '{"name": "a", "is_default": "yes", "base_experience": 7, "height": 1.50, "abilities": "7", "sprites": {}}'
    responses = [
        {"url": "whole", "status": 200, "body": body},
        {"url": "cut", "status": 200, "body": body[:-1]},
    ]
    assert tuples(
        decoding.json_partial_decode(
            spark, write_catalog(tmp_path, entity_docs=responses)
        )
    ) == [("whole", "a", None, 7, "1.50", '"7"', "{}")]


def test_records_as_map_preserves_number_formatting(spark, tmp_path):
    bodies = [
        '{"results": [{"a": 1e2, "b": 1e400, "c": [-0, "1.0"], "d": "1.0"}]}',
        '{"results": [{"a": 1.e2}]}',
    ]
    pages = [
        {**index_page("entity", [], offset), "body": body}
        for offset, body in enumerate(bodies)
    ]
    entries_df = listings.records_as_map(
        spark, write_catalog(tmp_path, index_pages=pages)
    )
    assert tuples(entries_df.select("entry_value")) == [
        ("1.0",),
        ("1e2",),
        ("1e400",),
        ('[-0,"1.0"]',),
    ]


def write_indexed_catalog(directory, entities, chains=(), **tables) -> str:
    chain_urls = [url("chain", chain_id) for chain_id in range(len(chains))]
    return write_catalog(
        directory,
        index_pages=[
            index_page("entity", entities),
            index_page("chain", [{"url": chain_url} for chain_url in chain_urls]),
        ],
        entity_docs=[response(row["url"], row) for row in entities],
        chain_docs=[
            response(chain_url, {"chain": chain})
            for chain_url, chain in zip(chain_urls, chains)
        ],
        **tables,
    )


@pytest.mark.parametrize(
    "values",
    [range(50), [1, 2], [None] * 40 + [1]],
    ids=["distinct", "tied", "mostly missing"],
)
def test_pruning_wide_chains_preserves_top_stat_gains(spark, tmp_path, values):
    rng = random.Random(0)
    entities = [
        entity(entity_id, f"n{entity_id % 50}", stats=rng.choices(values, k=6))
        for entity_id in range(70)
    ]
    children = [
        node(f"n{rng.randrange(30)}", node(f"n{rng.randrange(20, 55)}"))
        for _ in range(40)
    ]
    data_dir = write_indexed_catalog(tmp_path, entities, [node("n0", *children)])
    expected = run_sql(plain_sql.load_statements()["largest_stat_gains"], data_dir)
    assert_same_rows(questions.largest_stat_gains(spark, data_dir), expected)


def test_refresh_reports_changes_and_replaces_published_answers(spark, tmp_path):
    entities = [entity(1, "tall", height=9), entity(2, "short", height=5)]
    fetch_log = [
        fetch(1, url("entity", 1), 20, status=404),
        fetch(2, url("entity", 1), 10, entity(1, height=99)),
        fetch(3, url("entity", 2), 10, body='{"height": 7'),
    ]
    data_dir = write_indexed_catalog(tmp_path / "in", entities, fetch_log=fetch_log * 2)
    output_dir = f"{tmp_path}/out"
    publishing.answer_all_questions(spark, data_dir, output_dir, ["tallest_entities"])
    assert tuples(publishing.refresh_answer_changes(spark, data_dir, output_dir)) == [
        ("category_advantage_ranking", "tall", 0, 1, 0),
        ("level_up_moves", "tall", None, 1, 0),
        ("tallest_entities", "short", 5, 0, 1),
        ("tallest_entities", "tall", 9, 1, 0),
    ]
    assert tuples(
        VersionedTable(spark, f"{output_dir}/answers/tallest_entities").read()
    ) == [("short", 5)]
    assert tuples(questions.tallest_entities(spark, f"{output_dir}/crawl")) == [
        ("short", 5)
    ]


def compute_sql_answers(data_dir: str) -> Counter:
    statements = plain_sql.load_statements()
    summary_queries = (
        f"SELECT '{job}', ({question.label})::VARCHAR, {question.value} FROM ({statements[job]})"
        for job, question in publishing.QUESTIONS.items()
    )
    return Counter(
        row for query in summary_queries for row in tuples(run_sql(query, data_dir))
    )


def test_answer_changes_match_diff_of_original_and_refreshed_answers(
    spark, awkward_dir, tmp_path
):
    latest_responses_sql = """
        FROM responses
        WHERE kind = '{}' AND (origin = 'crawl' OR doc IS NOT NULL OR status IN (404, 410))
        QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC NULLS LAST, fetch_id DESC) = 1
    """
    refreshed = {
        f"{kind}_docs": run_sql_with_shared_definitions(
            latest_responses_sql.format(kind), awkward_dir
        )
        for kind in schemas.DOCUMENTS
    }
    before = compute_sql_answers(awkward_dir)
    after = compute_sql_answers(
        write_catalog(tmp_path, **awkward.tables(seed=1) | refreshed)
    )
    expected = {
        (*answer, before[answer], after[answer])
        for answer in (before - after) + (after - before)
    }
    assert (
        expected
        and set(tuples(publishing.refresh_answer_changes(spark, awkward_dir)))
        == expected
    )
