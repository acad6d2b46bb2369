"""An FM-index over one shard of word ids. All search operations are vectorized across phrases."""

from __future__ import annotations

import numpy as np

from linkloom.llm.batches import expand_ranges
from linkloom.llm.suffixes import suffix_array

# Padding symbol used to left-pad phrases to a common length.
NO_SYMBOL = -1


class RankBitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.zeros(8 * (len(bits) // 64 + 1), np.uint8)
        packed[: (len(bits) + 7) // 8] = np.packbits(bits, bitorder="little")
        self._words = packed.view("<u8")
        popcounts = np.bitwise_count(self._words)
        self._ones_before = np.cumsum(popcounts, dtype=np.int64) - popcounts
        self.n_zeros = len(bits) - int(popcounts.sum())

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64)
            & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each of ``positions``."""
        word_indices = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & mask
        )


class WaveletTree:
    """A level-wise wavelet tree that partitions symbols starting from the least significant bit.

    This puts the leaves in sorted order, so descending from position ``i`` with symbol ``c`` yields the number of
    smaller symbols plus ``rank(c, i)``. This is the LF mapping used by backward search.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        symbols = symbols.astype(np.min_scalar_type(alphabet_size))
        self._levels = []
        for level in range((alphabet_size - 1).bit_length()):
            bits = (symbols & (1 << level)) != 0
            self._levels.append(RankBitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def descend(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map ``positions`` to leaf positions for ``symbols``, which default to the symbols stored at ``positions``."""
        for level, bits in enumerate(self._levels):
            goes_right = bits[positions] if symbols is None else symbols >> level & 1
            ranks = bits.rank(positions)
            positions = np.where(goes_right, bits.n_zeros + ranks, positions - ranks)
        return positions


class FmIndex:
    """An index for phrase search over ``symbols``, whose values must be between 1 and ``alphabet_size - 1``.

    Stores the Burrows-Wheeler transform in a wavelet tree, and a suffix array sampled every ``sample_rate`` text
    positions.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int, sample_rate: int = 8):
        text = np.append(symbols, 0)
        suffix_order = suffix_array(text)
        self._size = len(text)
        self._last_column = WaveletTree(text.take(suffix_order - 1), alphabet_size)
        is_sampled = np.zeros(len(text), bool)
        is_sampled[::sample_rate] = True
        is_sampled = is_sampled.take(suffix_order)
        self._is_sampled = RankBitVector(is_sampled)
        self._samples = suffix_order.compress(is_sampled)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start position of every occurrence of each row of ``phrases``."""
        phrase_ids = np.arange(len(phrases))
        bounds = np.repeat([[0], [self._size]], len(phrases), axis=1)
        for column in reversed(phrases.T):
            symbols = column[phrase_ids]
            bounds = np.where(
                symbols == NO_SYMBOL, bounds, self._last_column.descend(bounds, symbols)
            )
            has_match = bounds[0] < bounds[1]
            phrase_ids = phrase_ids[has_match]
            bounds = bounds[:, has_match]
        counts = bounds[1] - bounds[0]
        return np.repeat(phrase_ids, counts), self._locate(
            expand_ranges(bounds[0], counts)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array ``rows`` to text positions by applying the LF mapping until a sampled row is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            is_sampled = self._is_sampled[rows]
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._last_column.descend(rows[~is_sampled])
            steps = steps + 1
        return positions
