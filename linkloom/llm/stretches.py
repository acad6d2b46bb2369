"""Prefilters that use windows shared with other texts to find segments that may contain a matching passage.

A window is ``width`` consecutive words, and ``is_shared`` has one flag per window. A passage spans at least
``min_words`` words and aligns with its source at ``min_identity``. Neither filter drops any window of a passage.

Multiple texts can be concatenated into one batch. ``breaks`` are the sorted positions of the unshared windows that
separate them.
"""

from __future__ import annotations

import math

import numpy as np

from linkloom.llm.batches import expand_ranges, run_start_mask

# Scores are summed in fixed point so that rounding does not depend on the preceding values.
_FIXED_POINT_SCALE = 10**9
_EPSILON = 1e-6

_NO_BREAKS = np.zeros(0, int)


class TextLayout:
    """Layout of concatenated texts with the given ``sizes``, starting at ``offsets``, each followed by a padding slot.

    Every slot starts a window of ``width`` slots. Windows that extend past the end of their text are ``breaks``.
    """

    def __init__(self, sizes: np.ndarray, width: int):
        self.sizes = sizes
        self.offsets = np.concatenate([[0], np.cumsum(sizes + 1)])
        self._width = width
        n_breaks = np.minimum(sizes + 1, width)
        self.breaks = expand_ranges(self.offsets[1:] - n_breaks, n_breaks)

    def zeros(self, dtype: type) -> np.ndarray:
        """Return a zero-filled array that covers every slot of every window."""
        return np.zeros(self.offsets[-1] + self._width - 1, dtype)

    def any(self, mask: np.ndarray) -> np.ndarray:
        """Return, for each text, whether any of its windows is set in ``mask``."""
        return np.logical_or.reduceat(mask, self.offsets[:-1])


def find_dense_windows(
    is_shared: np.ndarray,
    is_unresolved: np.ndarray,
    width: int,
    min_words: int,
    min_identity: float,
    breaks: np.ndarray = _NO_BREAKS,
) -> np.ndarray:
    """Return a window mask of segments with enough shared windows for a passage, at least one of them unresolved."""
    max_miss_rate = width * (1 - min_identity)
    scores = is_shared * _FIXED_POINT_SCALE
    scores += _to_fixed_point(max_miss_rate - 1)
    return _qualifying_segment_mask(
        scores,
        (width - 1) * max_miss_rate,
        is_shared & is_unresolved,
        min_words - width + 1,
        breaks,
    )


def within_edits(
    is_shared: np.ndarray,
    width: int,
    min_words: int,
    min_identity: float,
    breaks: np.ndarray = _NO_BREAKS,
) -> np.ndarray:
    """Return a window mask of segments whose gaps fit within a passage's edit budget.

    In a large corpus, chance matches can be as numerous as a passage's shared windows, but they are scattered. Each
    gap between them costs at least one edit, plus one for every additional ``width`` windows. If a single edit could
    explain several gaps, it invalidates the shared windows between them.
    """
    gain = 1 - min_identity
    in_gap = np.zeros(len(is_shared) + 2, bool)
    cost, in_gap[1:-1], in_gap[breaks + 1] = 1 - width * gain, ~is_shared, False
    starts, ends = (in_gap[1:] != in_gap[:-1]).nonzero()[0].reshape(-1, 2).T
    n_edits = (ends - starts + (width - 1)) // width
    edit_offsets = n_edits.cumsum() - n_edits
    edit_positions = (starts - width * edit_offsets).repeat(n_edits)
    edit_positions += np.arange(0, width * len(edit_positions), width)
    is_close = np.zeros(len(edit_positions) + 1, bool)
    is_close[1:-1] = edit_positions[1:] - edit_positions[:-1] < width
    is_close[edit_positions.searchsorted(breaks)] = False
    close_indices = is_close.nonzero()[0]
    rank_in_run = close_indices - np.maximum.accumulate(
        (close_indices - 1) * ~is_close[close_indices - 1]
    )
    scores = is_shared * _to_fixed_point(gain)
    scores[edit_positions] = _to_fixed_point(-cost)
    scores[edit_positions[close_indices[rank_in_run % ((width + 1) // 2) > 0]]] = (
        _to_fixed_point(-min(gain, cost))
    )
    return _qualifying_segment_mask(
        scores, (width - 1) * gain, is_shared, max(min_words - width + 1, 1), breaks
    )


def compact_segments(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of the segments in ``mask``, each with one trailing window, and the new break indices."""
    positions = (mask | np.concatenate([[False], mask[:-1]])).nonzero()[0]
    return positions, (~mask[positions]).nonzero()[0]


def _to_fixed_point(value: float) -> int:
    return math.ceil(round(value * _FIXED_POINT_SCALE, 3))


def _qualifying_segment_mask(
    scores: np.ndarray,
    slack: float,
    is_target: np.ndarray,
    min_length: int,
    breaks: np.ndarray,
) -> np.ndarray:
    """Flag segments of at least ``min_length`` windows that contain a target and score at least ``-slack`` in total."""
    tolerance = _to_fixed_point(slack + _EPSILON)
    padded_breaks = np.concatenate([[-1], breaks, [len(scores)]])
    scores[breaks] = (
        padded_breaks[:-2] - padded_breaks[2:]
    ) * _FIXED_POINT_SCALE - tolerance
    prefix_sums = np.empty(len(scores) + 1, np.int64)
    prefix_sums[0] = 0
    scores.cumsum(out=prefix_sums[1:])
    reverse_cummax = np.maximum.accumulate(prefix_sums[::-1])
    reverse_cummax += tolerance
    starts = (reverse_cummax[::-1][min_length:] >= prefix_sums[:-min_length]).nonzero()[
        0
    ]
    if not len(starts):
        return np.zeros(len(scores), bool)
    # A segment whose starting prefix sum is no lower than an earlier segment's is contained in that segment.
    starts = starts[run_start_mask(np.minimum.accumulate(prefix_sums[starts]))]
    ends = len(scores) - reverse_cummax.searchsorted(prefix_sums[starts])
    targets = is_target.nonzero()[0]
    has_target = targets.searchsorted(starts) < targets.searchsorted(ends)
    boundaries = np.concatenate(
        [
            [0],
            np.stack([starts[has_target], ends[has_target]], 1).ravel(),
            [len(scores)],
        ]
    )
    np.maximum.accumulate(boundaries, out=boundaries)
    return (
        (np.arange(len(boundaries) - 1) & 1)
        .astype(bool)
        .repeat(boundaries[1:] - boundaries[:-1])
    )
