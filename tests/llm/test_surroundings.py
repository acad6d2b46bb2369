"""Tests for word hashing and the seed context filter, checked against whitespace splitting and full alignment."""

from __future__ import annotations

import random

import numpy as np

from linkloom.llm.chaining import align_chain
from linkloom.llm.seeds import SeededTexts
from linkloom.llm.surroundings import WORD_DTYPE, may_span
from tests.llm.corpora import EDGE_CASE_TEXTS


def test_word_hashes_are_consistent_and_do_not_collide():
    one_byte_variants = [
        b"a" * pos + byte + b"a" * n
        for pos in range(20)
        for byte in (b"A", b"b", b"\0")
        for n in range(20)
    ]
    texts = [
        b"\t".join(one_byte_variants),
        *((text or "").encode() for text in EDGE_CASE_TEXTS.values()),
    ]
    seeded = SeededTexts(texts, 3, 1)
    words = b" ".join(texts).lower().split()
    assert np.diff(seeded.offsets).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(words)) == len(set(seeded.words)) == len(set(zip(words, seeded.words)))
    )


def test_context_filter_rejects_short_matches_without_false_negatives():
    rng, pairs = random.Random(0), []
    for i in range(600):
        unique_words = iter(rng.sample(range(60_000), 1500))
        target = [next(unique_words) for _ in range(rng.randint(25, 45))]
        source = target.copy()
        for _ in range(i % 12):
            gap = rng.choice([1, 1, 2, 3, 6, 40])
            shared_words = [next(unique_words) for _ in range(rng.randint(1, 2 * gap))]
            for text in (target, source):
                text += [
                    next(unique_words) for _ in range(rng.randint(0, gap))
                ] + shared_words
        pairs.append((target, source))
    has_alignment = np.array(
        [
            any(
                alignment.start == 0
                for alignment in align_chain(*pair, [(0, 0)], 50, 0.8)
            )
            for pair in pairs
        ]
    )
    data = np.array(
        [word for pair in pairs for text in pair for word in text], WORD_DTYPE
    )
    offsets = np.cumsum([0, *(len(text) for pair in pairs for text in pair)])
    starts = offsets[:-1].reshape(-1, 2).T
    ends = offsets[1:].reshape(-1, 2).T
    reversed_args = (
        data[::-1],
        len(data) - ends,
        len(data) - starts - 3,
        len(data) - starts,
    )
    for is_candidate in (
        may_span(data, starts, starts, ends, 50),
        may_span(*reversed_args, 50),
    ):
        assert has_alignment.sum() > 100 and is_candidate[has_alignment].all()
        assert not is_candidate[::12].any()
