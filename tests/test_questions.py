"""Test the question jobs against hand-computed results, and the publishing of their answers."""

from __future__ import annotations

import random
from collections import Counter
from itertools import product

import pytest

from linkloom import plain_sql
from linkloom.plans import advantage, lineages, publishing, questions
from linkloom.plans.stat_gains import top_gains
from linkloom.plans.terms import STAT_NAMES
from linkloom.storage.versioned import VersionedTable
from tests.support.building import (
    entity,
    index_page,
    move,
    response,
    url,
    write_catalog,
)
from tests.support.compare import run_sql, tuples


def collect_ordered_rows(df) -> list[tuple]:
    return [tuple(row) for row in df.collect()]


def test_tallest_includes_ties_and_non_default_forms(spark, handmade_dir):
    assert tuples(questions.tallest_entities(spark, handmade_dir)) == [
        ("end2", 99),
        ("tip1", 99),
    ]


def test_branching_count_checks_two_positions_and_branching_nodes_checks_all(
    spark, handmade_dir
):
    assert tuples(questions.branching_chain_count(spark, handmade_dir)) == [(2,)]
    branching_df = lineages.branching_nodes(spark, handmade_dir).select(
        "species", "path", "n_leaves"
    )
    assert tuples(branching_df) == [
        ("fork", "", 3),
        ("left", "0", 2),
        ("lin2", "0.0", 2),
        ("mid", "0", 2),
    ]


def test_max_experience_only_considers_default_forms(spark, handmade_dir):
    result_df = questions.category_max_experience(
        spark, handmade_dir, url("category", "frost")
    )
    assert tuples(result_df) == [("tip1", 250), ("tip2", 250)]


def test_level_up_moves_repeat_per_version(spark, handmade_dir):
    rows = questions.level_up_moves(spark, handmade_dir).collect()
    assert len(rows) == 14
    assert {
        row.name: (row.stat_attack, row.moves, row.lvl_method_moves)
        for row in rows
        if row.moves
    } == {
        "solo": (30, "zap", "zap,zap,zap"),
        "lin0": (40, "bump,cut", "bump,bump"),
        "lin1": (60, "bump", "bump"),
    }


def test_most_learned_move_breaks_ties_by_first_occurrence(spark, handmade_dir):
    assert tuples(questions.most_learned_move(spark, handmade_dir)) == [("zap", 3)]


def test_moves_can_be_counted_once_per_entity(spark, handmade_dir):
    assert tuples(
        questions.most_learned_move(spark, handmade_dir, per_entity=True)
    ) == [("bump", 2)]


def test_ties_across_overlapping_pages_are_broken_by_move_position(spark, tmp_path):
    late = entity(1, "late", moves=[move("other", "scroll"), move("a", "level-up")])
    early = entity(2, "early", moves=[move("b", "level-up")])
    pages = [
        {**index_page("entity", [row]), "page_url": row["name"]}
        for row in (late, early)
    ]
    data_dir = write_catalog(
        tmp_path,
        index_pages=pages,
        entity_docs=[response(row["url"], row) for row in (late, early)],
    )
    assert tuples(questions.most_learned_move(spark, data_dir)) == [("b", 1)]


def test_stat_gains_by_level_include_children_of_siblings(spark, handmade_dir):
    assert collect_ordered_rows(questions.largest_stat_gains(spark, handmade_dir)) == [
        ("left", "right1", "hp", 75),
        ("right", "right1", "hp", 60),
        ("left", "left2", "special_defense", 55),
        ("right", "left2", "special_defense", 55),
        ("left", "left1", "attack", 50),
        ("right", "left1", "attack", 50),
        ("lin1", "lin2", "speed", 45),
    ]


def test_exact_stat_gains_use_parent_child_edges_at_any_depth(spark, handmade_dir):
    assert collect_ordered_rows(
        lineages.largest_stat_gains_exact(spark, handmade_dir, k=20)
    ) == [
        ("lin2", "tip1", "special_attack", 70),
        ("right", "right1", "hp", 60),
        ("left", "left2", "special_defense", 55),
        ("left", "left1", "attack", 50),
        ("lin1", "lin2", "speed", 45),
        ("mid", "end1", "defense", 40),
        ("fork", "left", "defense", 35),
        ("fork", "right", "hp", 25),
        ("lin0", "lin1", "attack", 20),
        ("lin2", "tip2", "special_defense", -2),
    ]


@pytest.mark.parametrize("spread", [2, 6, 100])
def test_top_gains_match_brute_force_with_many_duplicate_names(spark, spread):
    rng = random.Random(spread)
    forms = [
        (
            rng.choice("aaabbbc"),
            [rng.choice([None, *range(spread)]) for _ in STAT_NAMES],
        )
        for _ in range(150)
    ]
    steps = [("a", "b"), ("b", "b"), ("c", "a")]
    candidates = []
    for (parent, parent_stats), (child, child_stats) in product(forms, forms):
        gains = {
            name: b - a
            for name, a, b in zip(STAT_NAMES, parent_stats, child_stats)
            if None not in (a, b)
        }
        if gains and (parent, child) in steps:
            candidates.append(
                (parent, child, max(gains, key=gains.get), max(gains.values()))
            )

    result_df = top_gains(
        spark.createDataFrame(steps, "pre_evo string, evolve string"),
        spark.createDataFrame(forms, "name string, vector array<int>").checkpoint(),
        k=12,
    )
    assert (
        collect_ordered_rows(result_df)
        == sorted(candidates, key=lambda row: (-row[3], row))[:12]
    )


def test_advantage_scores_use_weighted_or_distinct_opponent_counts(spark, handmade_dir):
    weighted = collect_ordered_rows(
        questions.category_advantage_ranking(spark, handmade_dir)
    )
    assert weighted == [
        ("tip1", 16),
        ("lin2", 13),
        ("tip2", 13),
        ("left1", 11),
        ("fork", 9),
        ("lin0", 9),
        ("lin1", 9),
    ]
    distinct = dict(
        tuples(
            advantage.relation_score_distinct(spark, handmade_dir).select(
                "name", "beats"
            )
        )
    )
    assert [distinct[name] for name in ("lin2", "tip1", "fork", "tip2", "solo")] == [
        10,
        10,
        8,
        8,
        0,
    ]


def test_skipped_pages_and_links_are_reported(spark, tmp_path, caplog):
    records = [
        {"name": name, "url": name}
        for name in ("good", "cut", "cut", "gone", "busy", "unknown", None)
    ]
    # The truncated bodies are synthetic test data.
    data_dir = write_catalog(
        tmp_path / "crawl",
        index_pages=[
            index_page("entity", records),
            {**index_page("entity", [], 20), "body": '{"results": [{'},
        ],
        entity_docs=[
            response("good", {"height": 1}),
            {"url": "cut", "status": 200, "body": '{"height": 9, "na'},
            response("gone", {"height": 9}, status=404),
            response("busy", {"height": 9}, status=503),
        ],
    )
    assert tuples(
        questions.tallest_entities(spark, data_dir, report_dir=f"{tmp_path}/report")
    ) == [("good", 1)]
    assert tuples(VersionedTable(spark, f"{tmp_path}/report/entity_links").read()) == [
        (None, "no_url", 1),
        ("busy", "failed", 1),
        ("cut", "malformed", 2),
        ("gone", "deleted", 1),
        ("unknown", "absent", 1),
    ]
    assert VersionedTable(spark, f"{tmp_path}/report/entity_pages").read().count() == 1
    assert "Skipped entity_pages: 1 malformed" in caplog.text


def expected_summary(data_dir: str) -> Counter:
    statements = plain_sql.load_statements()
    return Counter(
        row
        for job, question in publishing.QUESTIONS.items()
        for row in tuples(
            run_sql(
                f"SELECT '{job}', {question.label}, {question.value} FROM ({statements[job]})",
                data_dir,
            )
        )
    )


def test_failed_run_resumes_without_recomputing_completed_tables(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def inject_failure(crawl):
        return crawl.spark.range(1).selectExpr(
            "CAST(raise_error('stopped') AS STRING) AS move"
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setitem(
            publishing.QUESTIONS,
            "most_learned_move",
            publishing.Question(inject_failure, ["entity"], "move", "0"),
        )
        publishing.answer_all_questions(spark, awkward_dir, str(tmp_path))

    resumed_df = publishing.answer_all_questions(spark, awkward_dir, str(tmp_path))
    assert Counter(tuples(resumed_df)) == expected_summary(awkward_dir)
    for table in ("answers/tallest_entities", "decoded/entity"):
        assert len(list((tmp_path / table).iterdir())) == 1


def test_empty_answers_are_published(spark, empty_dir, tmp_path):
    for _ in range(2):
        assert tuples(
            publishing.answer_all_questions(spark, empty_dir, str(tmp_path))
        ) == [("branching_chain_count", None, 0)]
    assert {path.name for path in (tmp_path / "answers").iterdir()} == set(
        publishing.QUESTIONS
    )


def test_unknown_question_raises_value_error(spark, empty_dir):
    with pytest.raises(ValueError, match="tallest_entities"):
        publishing.answer_all_questions(spark, empty_dir, jobs=["tallest"])
