"""Matching criteria for duplicate passages."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from linkloom.llm.stretches import find_dense_windows, within_edits

_EPSILON = 1e-6


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds and seeding parameters for duplicate passage detection.

    A passage spans at least ``min_words`` words, of which a fraction ``min_identity`` must match the source. Seeds are
    shingles of ``seed_words`` words, sampled one per ``seed_window``, so any run of ``seed_words + seed_window - 1``
    matching words contains a seed. Raises ``ValueError`` if edits could break every such run in a passage. Chains
    allow gaps of up to ``max_gap`` words between two seeds.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 3
    seed_window: int = 1
    max_gap: int = 150

    def __post_init__(self) -> None:
        if (
            not 0 < self.seed_words <= self.seeded_words
            or self.intact_runs(self.seeded_words) < 1
        ):
            raise ValueError(
                "a passage of min_words at min_identity must be sure to keep a whole seed window"
            )

    @property
    def seeded_words(self) -> int:
        return self.seed_words + self.seed_window - 1

    def intact_runs(self, n_words: int) -> int:
        """Return the minimum number of n-grams of length ``n_words`` that a passage shares with its source.

        Each edit breaks at most ``n_words`` n-grams.
        """
        return math.ceil(
            self.min_words * (1 - n_words * (1 - self.min_identity))
            - n_words
            + 1
            - _EPSILON
        )

    def in_doubt(
        self, is_shared: np.ndarray, is_uncovered: np.ndarray, breaks: np.ndarray
    ) -> np.ndarray:
        """Flag regions where shared seed windows, at least one of them uncovered, are dense enough for a passage."""
        return find_dense_windows(
            is_shared,
            is_uncovered,
            self.seeded_words,
            self.min_words,
            self.min_identity,
            breaks,
        )

    def has_room(self, is_shared: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Flag regions where the gaps between shared seed windows fit within a passage's edit budget."""
        return within_edits(
            is_shared, self.seeded_words, self.min_words, self.min_identity, breaks
        )

    def has_room_for_source(
        self, is_shared: np.ndarray, breaks: np.ndarray
    ) -> np.ndarray:
        """Like ``has_room``, but for a passage's source, which may consist of only the matching words."""
        return within_edits(
            is_shared, self.seeded_words, self.intact_runs(1), self.min_identity, breaks
        )
