"""Tests for the filters that select candidate passage regions, checked against alignments with known edits."""

from __future__ import annotations

import random

import numpy as np
import pytest

from linkloom.llm.stretches import find_dense_windows, within_edits


@pytest.mark.parametrize(
    ("width", "min_identity"),
    [(1, 0.8), (2, 0.7), (3, 0.8), (4, 0.8), (5, 0.9), (8, 0.95)],
)
def test_edit_filter_keeps_all_passage_windows_despite_spurious_matches(
    width, min_identity
):
    rng = random.Random(width)
    for _ in range(1000):
        n_matches = rng.randint(40, 70)
        n_edits = int(n_matches * (1 - min_identity) / min_identity + 1e-9)
        inner_ops = ["match"] * (n_matches - 2) + rng.choices(
            ["change", "delete"], [rng.random(), 0.2], k=n_edits
        )
        run_ids, run_id = [], 1
        for op in ["match", *rng.sample(inner_ops, len(inner_ops)), "match"]:
            run_id += op != "match"
            run_ids += {"match": [run_id], "change": [0], "delete": []}[op]
        intact = [
            0 < run_ids[pos] == run_ids[pos + width - 1]
            for pos in range(len(run_ids) - width + 1)
        ]
        padding, noise_rate = rng.choice([0, 1, 2, 30]), rng.choice([0, 0.1, 0.5])
        is_shared = np.array(
            [flag or rng.random() < noise_rate for flag in np.pad(intact, padding)]
        )
        assert within_edits(is_shared, width, len(run_ids), min_identity)[
            padding : padding + len(intact)
        ].all()


@pytest.mark.parametrize("pattern", ["x.", "x.x..", "xxx...."])
def test_scattered_windows_pass_density_filter_but_fail_edit_filter(pattern):
    is_shared = np.array([char == "x" for char in pattern * 60])
    assert find_dense_windows(is_shared, is_shared, 3, 50, 0.8).all()
    assert not within_edits(is_shared, 3, 50, 0.8).any()


@pytest.mark.parametrize("width", [1, 3, 4])
def test_concatenated_texts_are_filtered_independently(width):
    rng = np.random.default_rng(width)
    masks = [
        rng.random(rng.choice([0, 1, 30, 60, 400])) < rng.choice([0.3, 0.5, 0.8, 1])
        for _ in range(300)
    ]
    concatenated = np.concatenate([[*mask, False] for mask in masks])
    boundaries = np.cumsum([len(mask) + 1 for mask in masks]) - 1
    for filter_fn in (
        within_edits,
        lambda is_shared, *args: find_dense_windows(is_shared, is_shared, *args),
    ):
        per_text_results = [[*filter_fn(mask, width, 50, 0.8), False] for mask in masks]
        assert (
            filter_fn(concatenated, width, 50, 0.8, boundaries).tolist()
            == np.concatenate(per_text_results).tolist()
        )


def test_edit_filter_handles_empty_input():
    assert within_edits(np.zeros(0, bool), 3, 50, 0.8).tolist() == []
