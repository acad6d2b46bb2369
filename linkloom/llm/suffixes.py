"""Vectorized NumPy construction of a shard's suffix array and longest common prefix (LCP) array."""

from __future__ import annotations

import numpy as np

from linkloom.llm.batches import run_start_mask

_KEY_BITS = 63

# Target number of machine words compared per step. The stride grows as fewer comparisons remain active.
_WORDS_PER_STEP = 1 << 14


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of ``symbols`` (small non-negative integers) in lexicographic order.

    Uses Larsson-Sadakane prefix doubling: suffixes that share their first ``depth`` symbols form a group. Each pass
    sorts only the non-singleton groups, by the rank of the suffix ``depth`` positions later, which doubles the depth.
    """
    size = len(symbols)
    if size < 2:
        return np.arange(size)
    # Compact the alphabet so that more symbols fit into the initial sort key.
    symbol_codes = np.cumsum(np.bincount(symbols) > 0)
    position_bits = size.bit_length()
    symbol_bits = int(symbol_codes[-1]).bit_length()
    depth = max(1, (_KEY_BITS - position_bits) // symbol_bits)
    padded = np.zeros(size + depth, np.int64)
    symbol_codes.take(symbols, out=padded[:size], mode="clip")
    keys = padded[:size].copy()
    for step in range(1, depth):
        keys <<= symbol_bits
        keys |= padded[step : step + size]

    # A group's rank is its first slot plus one; rank 0 is reserved for the empty suffix.
    ranks = np.zeros(size + 1, np.int32)
    slots = suffixes = np.arange(size)
    while len(slots):
        keys, suffixes = _sort_by_key(keys, suffixes, position_bits)
        is_group_start = run_start_mask(keys)
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        group_ranks += 1
        ranks[suffixes] = group_ranks
        is_group_start[:-1] &= is_group_start[1:]
        unsorted = np.flatnonzero(~is_group_start)
        slots = slots.take(unsorted)
        suffixes = suffixes.take(unsorted)
        keys = group_ranks.take(unsorted)
        keys <<= position_bits
        keys |= ranks.take(suffixes + depth, mode="clip")
        depth *= 2
    order = np.empty(size + 1, np.int64)
    order[ranks] = np.arange(size + 1)
    return order[1:]


def _sort_by_key(
    keys: np.ndarray, positions: np.ndarray, position_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort both arrays by key; may overwrite ``keys``. Bit-packs them if they fit, which is several times faster."""
    if int(keys.max()).bit_length() + position_bits > _KEY_BITS:
        order = np.argsort(keys)
        return keys[order], positions[order]
    keys <<= position_bits
    keys |= positions
    keys.sort()
    positions = keys & ((1 << position_bits) - 1)
    keys >>= position_bits
    return keys, positions


def permuted_lcp_array(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each byte position in ``data``, the LCP length of its suffix and the preceding suffix in ``order``.

    Uses Kasai's invariant: in text order, a match never ends before the previous position's match. When a suffix and
    its predecessor both continue the previous pair, the LCP is reducible and follows from the previous value. Only
    irreducible positions are compared.
    """
    size = len(data)
    if size == 0:
        return np.zeros(0, np.int32)
    predecessors = np.empty(size, np.int32)
    predecessors[order[1:]], predecessors[order[0]] = order[:-1], size
    reducible = (predecessors[1:] == predecessors[:-1] + 1) & (
        data[:-1] == data.take(predecessors[:-1], mode="clip")
    )
    to_compare = np.flatnonzero(np.r_[True, ~reducible])
    match_ends = np.zeros(size, np.int32)
    match_ends[to_compare] = to_compare + _match_lengths(
        data, to_compare, predecessors.take(to_compare).astype(np.int64)
    )
    return np.maximum.accumulate(match_ends) - np.arange(size, dtype=np.int32)


def _match_lengths(data: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length for each pair of positions, comparing eight bytes at a time."""
    size = len(data)
    words = np.ndarray(
        size + 1, "<u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,)
    ).copy()
    max_lengths = size - np.maximum(left, right)
    lengths = _count_matching_bytes(words.take(left), words.take(right)).astype(
        np.int64
    )
    pairs, offset = np.flatnonzero(lengths == 8), 8
    left = left.take(pairs) + offset
    right = right.take(pairs) + offset
    while len(pairs):
        stride = 8 * max(1, min(_WORDS_PER_STEP // len(pairs), size // 8))
        steps = np.arange(0, stride, 8, dtype=np.int32)[:, None]
        n_matched = _count_matching_bytes(
            words.take(left + steps, mode="clip"),
            words.take(right + steps, mode="clip"),
        )
        advance = np.where(n_matched < 8, steps + n_matched, stride).min(axis=0)
        lengths[pairs] = offset + advance
        offset += stride
        active = np.flatnonzero(advance == stride)
        active = active[max_lengths.take(pairs.take(active)) > offset]
        pairs = pairs.take(active)
        left = left.take(active) + stride
        right = right.take(active) + stride
    return np.minimum(lengths, max_lengths)


def _count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Count the consecutive matching bytes of two machine words, starting from the least significant byte."""
    diff_bits = left ^ right
    return np.bitwise_count((diff_bits - 1) & ~diff_bits) >> 3
