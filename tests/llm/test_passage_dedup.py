"""Tests for chaining, alignment and passage deduplication, using synthetic duplicates and brute-force scans."""

from __future__ import annotations

import cProfile
import random
from difflib import SequenceMatcher
from itertools import pairwise
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkloom.llm import chaining, passage_dedup, queries
from linkloom.llm.chaining import align_chain, chain_matches
from linkloom.llm.passage_dedup import (
    PassageRule,
    find_passages,
    passage_spans,
    remove_passages,
)
from linkloom.llm.seeds import SeedIndex
from linkloom.storage.workspace import store_measured
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_columns_untouched,
    index_by_id,
    make_corpus,
    make_edge_case_corpus,
    read_sample_texts,
    words,
)
from tests.support.compare import tuples


@settings(deadline=None, max_examples=200)
@given(
    st.sets(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=25)
)
def test_first_chain_is_optimal_and_each_match_is_in_exactly_one_chain(matches):
    def gap_cost(earlier, later):
        return sum(later) - sum(earlier)

    best_scores = {}
    for match in sorted(matches):
        predecessors = [
            other
            for other in best_scores
            if other[0] < match[0] and other[1] < match[1]
        ]
        best_scores[match] = 60 + max(
            [
                0,
                *(
                    best_scores[other] - gap_cost(other, match)
                    for other in predecessors
                ),
            ]
        )
    chains = chain_matches(list(matches), max_gap=30)
    assert sorted(match for chain in chains for match in chain) == sorted(matches)
    assert all(
        a[0] < b[0] and a[1] < b[1] for chain in chains for a, b in pairwise(chain)
    )
    assert 60 * len(chains[0]) - gap_cost(chains[0][0], chains[0][-1]) == max(
        best_scores.values()
    )


def test_chain_breaks_at_large_gap_and_excludes_crossing_match():
    diagonal = [(pos, pos + 3) for pos in range(0, 40, 4)]
    assert sorted(chain_matches([*diagonal, (18, 0), (60, 63)], max_gap=10)) == [
        diagonal,
        [(18, 0)],
        [(60, 63)],
    ]


def test_alignment_tolerates_edits_but_splits_at_rewritten_section():
    source = words("source", 200)
    edited = [
        *source[:20],
        "new",
        *source[20:40],
        *source[42:70],
        "other",
        *source[71:90],
    ]
    (alignment,) = align_chain(
        edited, source, [(50, 51)], min_words=50, min_identity=0.8
    )
    assert alignment == (0, 89, 0, 90, 87, 4)
    rewritten = [*source[:60], *words("middle", 45), *source[105:165]]
    segments = align_chain(
        rewritten, source, [(10, 10), (120, 120)], min_words=50, min_identity=0.8
    )
    assert [segment[:2] for segment in segments] == [(0, 60), (105, 165)]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.integers(0, 4), max_size=30), st.lists(st.integers(0, 4), max_size=30)
)
def test_find_common_runs_matches_difflib(gap, source_gap):
    blocks = SequenceMatcher(
        None, gap, source_gap, autojunk=False
    ).get_matching_blocks()[:-1]
    assert chaining.find_common_runs(gap, source_gap, 0, 0) == list(map(tuple, blocks))


def test_aligning_repetitive_texts_avoids_quadratic_comparisons():
    target = ["first", "own", *["again"] * 100]
    source = ["first", "other", *["again"] * 100]
    with cProfile.Profile() as profile:
        assert align_chain(target, source, [(0, 0)], 50, 0.8) == [
            (0, 102, 0, 102, 101, 1)
        ]
    assert sum(entry.callcount for entry in profile.getstats()) < 1000


def collect_spans_by_doc(passages) -> dict:
    return {
        doc_id: list(map(tuple, row.spans))
        for doc_id, row in index_by_id(passage_spans(passages)).items()
    }


def corpus_from_word_lists(spark, word_lists):
    return make_corpus(spark, map(" ".join, word_lists))


def test_finds_duplicate_passages_with_exact_bounds(any_spark):
    source = words("source", 400)
    edited = [
        word if pos % 20 else "edit" for pos, word in enumerate(source[:120], start=1)
    ]
    texts = [
        source,
        words(1, 30) + source[100:150] + words(2, 30),
        words(3, 30) + source[100:149] + words(4, 30),
        words(5, 10) + edited,
        source[300:360] + words(6, 5) + [word.upper() for word in source[200:260]],
        words(7, 60) * 3,
    ]
    passages = find_passages(corpus_from_word_lists(any_spark, texts))
    assert collect_spans_by_doc(passages) == {
        1: [(30, 80)],
        3: [(10, 129)],
        4: [(0, 60), (65, 125)],
    }
    assert tuples(passages.filter("doc_id = 3")) == [
        (3, 10, 129, 0, 0, 119, pytest.approx(114 / 119))
    ]


def test_finds_passage_when_all_seeds_first_occur_in_other_documents(spark):
    passage = words("passage", 70)
    fragments = [
        words(start, 20) + passage[start : start + 24] for start in range(0, 56, 4)
    ]
    texts = [
        *fragments,
        words("a", 9) + passage,
        words("b", 5) + passage + words("c", 5),
    ]
    assert tuples(find_passages(corpus_from_word_lists(spark, texts))) == [
        (15, 5, 75, 14, 9, 79, 1.0)
    ]


def test_boilerplate_matches_scale_linearly_and_are_independent_of_partitioning(
    spark, cramped_spark
):
    texts = [[*words(i, 19), str(i), *words("stock", 55)] for i in range(300)]
    matches = tuples(
        find_passages(corpus_from_word_lists(cramped_spark, texts).repartition(7))
    )
    assert [row for row in matches if row[3] == 0] == [
        (doc_id, 20, 75, 0, 20, 75, 1.0) for doc_id in range(1, 300)
    ]
    assert {row[1:3] for row in matches} == {(20, 75)} and len(matches) < 2 * len(texts)
    assert tuples(find_passages(corpus_from_word_lists(spark, texts))) == matches


def test_duplicates_of_repetitive_texts_are_fully_matched(spark):
    repetitive_texts = [["again"] * 300, words("loop", 30) * 10]
    assert collect_spans_by_doc(
        find_passages(corpus_from_word_lists(spark, repetitive_texts * 2))
    ) == {2: [(0, 300)], 3: [(0, 300)]}


def test_find_passages_matches_brute_force_down_to_min_identity(spark):
    rng = random.Random(0)
    edits = [range(3, 59, step) for step in (5, 6, 7, 10) for _ in range(5)]
    edits += [
        rng.sample(range(3, 57), n_edits)
        for n_edits in (6, 9, 12, 13, 16)
        for _ in range(10)
    ]
    texts, expected = [], set()
    for i, edit_positions in enumerate(edits):
        source = [f"{word}{pos}" for pos, word in enumerate(words(i, 60))]
        texts += [
            source,
            [
                "edit" if pos in edit_positions else word
                for pos, word in enumerate(source)
            ],
        ]
        unchanged = [pos for pos in range(60) if pos not in edit_positions]
        sizes = [
            (end - start + 1, n)
            for first, start in enumerate(unchanged)
            for n, end in enumerate(unchanged[first:], 1)
        ]
        if any(
            length >= 50 and 5 * n_matches >= 4 * length for length, n_matches in sizes
        ):
            expected.add(len(texts) - 1)
    spans_by_doc = collect_spans_by_doc(
        find_passages(corpus_from_word_lists(spark, texts))
    )
    assert set(spans_by_doc) == expected
    assert all(spans_by_doc[doc_id] == [(0, 60)] for doc_id in range(1, 40, 2))
    with pytest.raises(ValueError):
        PassageRule(seed_words=5)


def test_finds_edited_passage_when_seeds_occur_before_and_after_source(any_spark):
    passage = words("passage", 70)
    fragments = [
        words(start, 20) + passage[start : start + 24] for start in range(0, 56, 4)
    ]
    edited = [*passage[:35], "edit", *passage[36:]]
    texts = [
        *fragments,
        words("a", 9) + passage,
        *(fragment[20:] for fragment in fragments),
        words("b", 5) + edited,
    ]
    assert tuples(find_passages(corpus_from_word_lists(any_spark, texts))) == [
        (29, 5, 75, 14, 9, 79, pytest.approx(69 / 70))
    ]


def test_near_duplicates_of_repetitive_texts_are_fully_matched(spark):
    repetitive_texts = [
        words("line", 12) * 30,
        ["again"] * 360,
        words("verse", 12) * 30,
    ]
    edited = [
        ["edit" if pos % 40 == 20 else word for pos, word in enumerate(text)]
        for text in repetitive_texts[:2]
    ]
    shortened = [word for pos, word in enumerate(repetitive_texts[2]) if pos % 40 != 20]
    passages = find_passages(
        corpus_from_word_lists(spark, [*repetitive_texts, *edited, shortened])
    )
    assert collect_spans_by_doc(passages) == {
        3: [(0, 360)],
        4: [(0, 360)],
        5: [(0, 351)],
    }
    assert (3, 0, 360, 0, 0, 360, pytest.approx(0.975)) in tuples(passages)


def test_seed_shuffle_does_not_write_one_row_per_word(spark):
    def count_shuffled_rows(job_ids):
        context = spark.sparkContext._jsc.sc()
        tracker = spark.sparkContext.statusTracker()
        context.listenerBus().waitUntilEmpty()
        stages = {
            stage for job_id in job_ids for stage in tracker.getJobInfo(job_id).stageIds
        }
        tracked_stages = (stage for stage in stages if tracker.getStageInfo(stage))
        return sum(
            context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in tracked_stages
        )

    docs = corpus_from_word_lists(spark, [words(i % 19, 2000) for i in range(20)])
    previous_job_ids = set(spark.sparkContext.statusTracker().getJobIdsForGroup())
    assert collect_spans_by_doc(find_passages(docs)) == {19: [(0, 2000)]}
    assert (
        0
        < count_shuffled_rows(
            set(spark.sparkContext.statusTracker().getJobIdsForGroup())
            - previous_job_ids
        )
        < 2000
    )


def test_avoids_all_pairs_alignment_when_seeds_first_occur_in_other_documents(
    spark, monkeypatch
):
    monkeypatch.setattr("linkloom.llm.seeds._BYTES_PER_SHARD", 8000)
    passage = words("passage", 70)
    fragments = [
        words(start, 20) + passage[start : start + 24] for start in range(0, 56, 4)
    ]
    duplicates = [[f"head{i}", *passage, f"tail{i}"] for i in range(60)]
    passages = find_passages(corpus_from_word_lists(spark, fragments + duplicates))
    assert collect_spans_by_doc(passages) == {
        doc_id: [(1, 71)] for doc_id in range(15, 74)
    }
    assert passages.count() < 4 * len(duplicates)


def test_finds_source_when_another_candidate_is_more_similar(spark):
    line = words("line", 40)
    tail = words("tail", 12)
    shared_suffix = words("aside", 14)
    distractors = [[f"head{i}", *line, f"tail{i}"] for i in range(30)]
    source = [*line, *(word if pos % 3 else "edit" for pos, word in enumerate(tail))]
    texts = [
        *distractors,
        line + words("a", 40) + shared_suffix,
        source,
        line + tail + words("b", 28) + shared_suffix,
    ]
    assert tuples(find_passages(corpus_from_word_lists(spark, texts))) == [
        (32, 0, 52, 31, 0, 52, pytest.approx(48 / 52))
    ]


def test_passage_with_unseeded_tail_matches_shorter_source(spark):
    line, tail = words("line", 40), words("tail", 6)
    padded = [word for tail_word in tail for word in ("edit", tail_word)]
    passages = find_passages(
        corpus_from_word_lists(spark, [line, line + tail, line + padded])
    )
    assert tuples(passages) == [(2, 0, 52, 1, 0, 46, pytest.approx(46 / 52))]


def test_long_repetition_is_fully_matched_when_earlier_run_meets_min_length(spark):
    repetitive_texts = [
        ["again"] * 10,
        ["again"] * 45,
        ["again"] * 20 + words("between", 60) + ["again"] * 70,
    ]
    passages = find_passages(
        corpus_from_word_lists(
            spark, [*repetitive_texts, ["again"] * 5000, ["again"] * 4000]
        )
    )
    assert collect_spans_by_doc(passages) == {3: [(0, 5000)], 4: [(0, 4000)]}


def test_sparse_seeds_do_not_trigger_source_lookup(spark):
    cells = [f"cell{i}" for i in range(100)]
    texts = [*(f"| {cell} |" for cell in cells), f"| {' | '.join(cells)} |"]
    with patch.object(
        SeedIndex, "to_holders", autospec=True, side_effect=SeedIndex.to_holders
    ) as lookup_spy:
        assert find_passages(make_corpus(spark, texts)).collect() == []
    assert lookup_spy.call_count == 0


def test_texts_are_not_reshuffled_per_context_batch(spark, monkeypatch):
    monkeypatch.setattr(passage_dedup, "_SMALLEST_PART", 1)
    passage = words("passage", 70)
    texts = [
        *(passage[start : start + 24] for start in range(0, 56, 14)),
        passage,
        passage,
    ]
    with (
        patch.object(
            SeedIndex, "map_shards", autospec=True, side_effect=SeedIndex.map_shards
        ) as text_shuffle_spy,
        patch.object(
            passage_dedup, "by_address", wraps=passage_dedup.by_address
        ) as batch_spy,
    ):
        assert tuples(find_passages(corpus_from_word_lists(spark, texts))) == [
            (5, 0, 70, 4, 0, 70, 1.0)
        ]
    assert batch_spy.call_count > 1
    assert text_shuffle_spy.call_count == 2


def test_context_is_not_materialized_for_seeds_that_cannot_be_rarest_in_source(spark):
    def count_stored_occurrences(n_repeats):
        passage = [f"word{pos}" for pos in range(70)]
        quotes = [passage[start : start + 6] for start in range(0, 68, 4)] * n_repeats
        quoting_texts = [
            [*(f"own{i}.{pos}" for pos in range(30)), *quote]
            for i, quote in enumerate(quotes)
        ] * 2
        totals = []

        def store_and_record_count(df, **metrics):
            stored_df, metric_values = store_measured(df, **metrics)
            totals.append(metric_values["n"])
            return stored_df, metric_values

        with patch.object(passage_dedup, "store_measured", store_and_record_count):
            passages = find_passages(
                corpus_from_word_lists(spark, [*quoting_texts, passage, passage])
            )
        assert collect_spans_by_doc(passages) == {len(quoting_texts) + 1: [(0, 70)]}
        return sum(totals)

    assert 0 < count_stored_occurrences(40) <= count_stored_occurrences(10)


def test_handles_edge_cases_and_empty_input(spark):
    deduped_df = remove_passages(make_edge_case_corpus(spark))
    assert {
        doc_id: row.text for doc_id, row in index_by_id(deduped_df).items()
    } == EDGE_CASE_TEXTS | {4: "", 2**62: ""}
    assert_columns_untouched(deduped_df)
    assert remove_passages(make_corpus(spark, [])).collect() == []
    assert find_passages(make_corpus(spark, [None, "two words"])).collect() == []


def test_rejects_rule_that_allows_unseeded_passages():
    with pytest.raises(ValueError):
        PassageRule(min_words=10, seed_window=12)


def test_passage_query_removes_cross_document_duplicates_and_preserves_unrelated_text(
    spark, sample_dir
):
    results = index_by_id(queries.repeated_passages(spark, sample_dir))
    kept_windows = set()
    seen_shingles = set()
    for doc_id, text in read_sample_texts(sample_dir).items():
        tokens = (text or "").encode().lower().split()
        removed = {
            pos for start, end in results[doc_id].spans for pos in range(start, end)
        }
        assert results[doc_id].n_removed == len(removed)
        starts = [
            pos
            for pos in range(len(tokens) - 49)
            if not removed.issuperset(range(pos, pos + 50))
        ]
        windows = {b" ".join(tokens[pos : pos + 50]) for pos in starts}
        assert kept_windows.isdisjoint(windows)
        kept_windows |= windows

        shingles = [tuple(tokens[pos : pos + 3]) for pos in range(len(tokens))]
        assert sum(shingles[pos] in seen_shingles for pos in removed) >= 0.35 * len(
            removed
        )
        seen_shingles.update(shingles)
