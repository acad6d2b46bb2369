"""Find the passages shared by document pairs. Matching is vectorised across pairs; alignment runs per pair."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from linkloom.llm.anchors import window_hashes
from linkloom.llm.batches import chunk_records, expand_ranges, run_start_mask
from linkloom.llm.chaining import (
    Alignment,
    Match,
    Words,
    align_chain,
    chain_matches,
    extend_chain,
)
from linkloom.llm.passage_rule import PassageRule
from linkloom.llm.seeds import SeededTexts, ascending, lookup_indices, split_words
from linkloom.llm.stretches import TextLayout

# Word positions are serialised as bytes, which are much cheaper than arrays to store, shuffle and deserialise.
POSITION_DTYPE = np.dtype("<i4")

_MATCHES_PER_LOOP = 256
_SKETCH_BITS = 20
_MAX_ALIGNMENTS = 64
_BYTES_PER_BATCH = 1 << 19


def split_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> list[np.ndarray]:
    """Split ``values`` into one array per group. ``group_ids`` must be sorted in ascending order."""
    return [
        values[start:end]
        for start, end in pairwise(
            group_ids.searchsorted(np.arange(n_groups + 1)).tolist()
        )
    ]


class Diagonals:
    """Deduplicated matches for ``pairs``, sorted by pair, diagonal and start so that consecutive matches form runs."""

    def __init__(
        self, pairs: np.ndarray, starts: np.ndarray, source_starts: np.ndarray
    ):
        sort_keys = ((source_starts - starts) << 32) + starts
        order = sort_keys.argsort()
        order = order[ascending(pairs[order])]
        order = order.compress(
            run_start_mask(sort_keys[order]) | run_start_mask(pairs[order])
        )
        self.pairs = pairs[order]
        self.starts = starts[order]
        self.source_starts = source_starts[order]
        self.opens = run_start_mask(
            sort_keys[order] - np.arange(len(order))
        ) | run_start_mask(self.pairs)
        self.is_outer = self.opens | np.roll(self.opens, -1)

    def chained(self, rule: PassageRule) -> np.ndarray:
        """Return a mask of run endpoints plus enough interior matches to chain them. Alignment recovers the rest."""
        step = max(rule.max_gap // 16, 1)
        return self.is_outer | (self.starts // step * step == self.starts)

    def by_pair(
        self, mask: np.ndarray, n_pairs: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Return each pair's target and source start positions for the matches selected by ``mask``."""
        pairs = self.pairs[mask]
        sides = (self.starts[mask], self.source_starts[mask])
        return zip(
            *(
                split_by_group(pairs, side.astype(POSITION_DTYPE), n_pairs)
                for side in sides
            )
        )


class _PairedTexts:
    """The deduplicated, concatenated texts of a batch of pairs, with dictionary-encoded ``words``.

    ``lows`` (offsets) and ``sizes`` have one row for the targets and one for the sources. ``sketch`` holds a truncated
    hash per seed window, so collisions can cause false positives but not false negatives.
    """

    def __init__(self, pairs: list[dict], rule: PassageRule):
        text_ids: dict[bytes, int] = {}
        sides = [
            [text_ids.setdefault(pair[side], len(text_ids)) for pair in pairs]
            for side in ("text", "source_text")
        ]
        self._texts = list(text_ids)
        self._rule = rule
        self._is_held = np.zeros(1 << _SKETCH_BITS, bool)
        joined, edges, offsets = split_words(self._texts)
        buffers = [
            None,
            pa.py_buffer(np.append(edges, len(joined))),
            pa.py_buffer(joined),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(edges), buffers).take(
            np.arange(0, len(edges), 2)
        )
        self.words = words.dictionary_encode().indices.to_numpy().view(np.uint32)
        self.lows = offsets[np.array(sides)]
        self.sizes = np.diff(offsets)[np.array(sides)]
        hashes = window_hashes(self.words, rule.seeded_words)
        self.sketch = (hashes.view(np.uint64) >> (64 - _SKETCH_BITS)).view(np.int64)
        self.shingles = (
            hashes
            if rule.seed_window == 1
            else window_hashes(self.words, rule.seed_words)
        )

    @cached_property
    def spelled(self) -> Words:
        """The words encoded as one character each, or as a tuple of ids if the vocabulary exceeds the Unicode range."""
        if self.words.max() >= sys.maxunicode:
            return tuple(self.words.tolist())
        return (self.words + np.uint32(1)).view(f"U{len(self.words)}").item()

    @cached_property
    def word_pairs(self) -> np.ndarray:
        """The dictionary-encoded id of each word bigram."""
        bigrams = self.words[:-1].astype(np.int64) << 32 | self.words[1:]
        return pa.array(bigrams).dictionary_encode().indices.to_numpy().astype(np.int64)

    def are_seeds(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the shingles at ``positions`` that are seeds."""
        if self._rule.seed_window == 1:
            return np.ones(len(positions), bool)
        return np.isin(
            positions,
            SeededTexts(
                self._texts, self._rule.seed_words, self._rule.seed_window
            ).seeds,
        )

    def windows(self, low: int, size: int) -> np.ndarray:
        """Return the sketches of the seed windows in the ``size`` words starting at offset ``low``."""
        return self.sketch[low : low + max(size - self._rule.seeded_words + 1, 0)]

    def shared(self, sketches: np.ndarray, other_sketches: np.ndarray) -> np.ndarray:
        """Return a mask of the ``sketches`` that also occur in ``other_sketches``."""
        self._is_held[other_sketches] = True
        is_shared = self._is_held[sketches]
        self._is_held[other_sketches] = False
        return is_shared


def align_pairs(pairs: list[dict], rule: PassageRule) -> Iterator[dict]:
    """Yield the aligned passages of each document pair, using precomputed matches if present, or else probe matches."""
    for batch in chunk_records(
        pairs,
        lambda pair: len(pair["text"]) + len(pair["source_text"]),
        _BYTES_PER_BATCH,
    ):
        texts = _PairedTexts(batch, rule)
        candidates = _find_candidate_windows(texts, rule)
        starts = [np.frombuffer(pair["starts"], POSITION_DTYPE) for pair in batch]
        if "source_starts" in batch[0]:
            matches = [
                ([], pos, np.frombuffer(pair["source_starts"], POSITION_DTYPE))
                for pos, pair in zip(starts, batch)
            ]
        elif candidates:
            matches = _find_probe_matches(
                {i: starts[i] for i in candidates}, texts, rule
            )
        for i, is_candidate in candidates.items():
            ids = {"doc_id": batch[i]["doc_id"], "source_id": batch[i]["source_id"]}
            yield from (
                passage | ids
                for passage in _PairAligner(texts, i, is_candidate, rule).passages(
                    *matches[i]
                )
            )


def _find_candidate_windows(
    texts: _PairedTexts, rule: PassageRule
) -> dict[int, np.ndarray]:
    """Map each pair that shares enough shingles for a passage to a mask of its target's candidate seed windows."""
    offsets = texts.lows.tolist()
    sizes = texts.sizes.tolist()
    windows = [list(map(texts.windows, *side)) for side in zip(offsets, sizes)]

    def filter_pairs(
        masks: dict[int, np.ndarray], predicate: Callable
    ) -> dict[int, np.ndarray]:
        layout = TextLayout(np.array(list(map(len, masks.values())), int), 1)
        is_shared = layout.zeros(bool)
        spans = list(map(slice, layout.offsets.tolist(), layout.breaks.tolist()))
        for span, mask in zip(spans, masks.values()):
            is_shared[span] = mask
        is_candidate = predicate(is_shared, layout.breaks)
        return {
            i: is_candidate[span]
            for i, span, has_any in zip(masks, spans, layout.any(is_candidate))
            if has_any
        }

    # Fast path: most sources share either too few windows (reject) or enough consecutive ones (accept).
    min_shared = rule.intact_runs(rule.seeded_words)
    min_run = b"\1" * rule.intact_runs(1)
    accepted = []
    ambiguous = {}
    for i, (target_windows, source_windows) in enumerate(zip(*windows)):
        is_shared = texts.shared(source_windows, target_windows)
        if min_run in is_shared.tobytes():
            accepted.append(i)
        elif np.count_nonzero(is_shared) >= min_shared:
            ambiguous[i] = is_shared
    candidates = sorted([*accepted, *filter_pairs(ambiguous, rule.has_room_for_source)])
    return filter_pairs(
        {i: texts.shared(windows[0][i], windows[1][i]) for i in candidates},
        rule.has_room,
    )


def _find_probe_matches(
    probes_by_pair: dict[int, np.ndarray], texts: _PairedTexts, rule: PassageRule
) -> list[tuple[list[Match], np.ndarray, np.ndarray]]:
    """Match the probes in each pair's target against all their occurrences in its source.

    Two repetitive regions produce quadratically many matches, nearly all of them shifts of the same alignment. Such
    regions are therefore only matched start to start, end to end, and by tiling the source's longest run across the
    target's. Each result holds these matches first, to be aligned individually, followed by the target and source
    start positions of the matches to chain.
    """
    pair_ids = np.array(list(probes_by_pair))
    n_pairs = texts.lows.shape[1]
    pairs = pair_ids.repeat(list(map(len, probes_by_pair.values())))
    probes = np.concatenate(list(probes_by_pair.values())).astype(np.int64)
    sizes = texts.sizes[1, pair_ids] - rule.seed_words + 1
    source_pos, source_pairs = expand_ranges(
        texts.lows[1, pair_ids], sizes
    ), pair_ids.repeat(sizes)

    # The id of each (pair, shingle) key is the index of its first probe.
    hashes = texts.shingles[texts.lows[0, pairs] + probes]
    keys = pairs << 32 | lookup_indices(hashes, hashes)
    probe_idx = lookup_indices(texts.shingles[source_pos], hashes)
    hits = np.flatnonzero((probe_idx >= 0) & texts.are_seeds(source_pos))
    hit_ids = lookup_indices(source_pairs[hits] << 32 | probe_idx[hits], keys).astype(
        np.int64
    )
    hits, hit_ids = hits[hit_ids >= 0], hit_ids[hit_ids >= 0]
    source_pos, ids = source_pos[hits] - texts.lows[
        1, source_pairs[hits]
    ], lookup_indices(keys, keys).astype(np.int64)
    n_hits = np.bincount(hit_ids, minlength=len(keys))[ids]
    is_repetitive = (
        np.bincount(pairs, n_hits * (n_hits > 1), n_pairs) > _MATCHES_PER_LOOP
    )[pairs]
    (firsts, lasts), (source_firsts, source_lasts) = (
        _find_repeat_boundaries(*seeds, is_repetitive, rule)
        for seeds in ((ids[n_hits > 0], probes[n_hits > 0]), (hit_ids, source_pos))
    )

    def join_seeds(target: np.ndarray, source: np.ndarray) -> np.ndarray:
        offsets = source[0].searchsorted(target[0])
        sizes = source[0].searchsorted(target[0], "right") - offsets
        joined = Diagonals(
            pairs[target[0]].repeat(sizes),
            target[1].repeat(sizes),
            source[1, expand_ranges(offsets, sizes)],
        )
        return np.stack([joined.pairs, joined.starts, joined.source_starts])[
            :, _has_similar_context(joined, texts, rule)
        ]

    lengths = source_lasts[1] - source_firsts[1] + 1
    longest = np.zeros((2, len(keys)), int)
    order = np.lexsort((-lengths, source_firsts[0]))
    order = order[run_start_mask(source_firsts[0, order])]
    longest[:, source_firsts[0, order]] = source_firsts[1, order], lengths[order]
    tiled = np.flatnonzero(longest[1, ids] > 1)
    tiles = [[] for _ in range(n_pairs)]
    tile_ends = [0] * n_pairs
    for pair, start, source_start, length in zip(
        *np.vstack([pairs[tiled], probes[tiled], longest[:, ids[tiled]]]).tolist()
    ):
        if start >= tile_ends[pair]:
            tile_ends[pair] = start + length
            tiles[pair].append((start, source_start))

    matches = Diagonals(
        *np.hstack(
            [
                join_seeds(firsts, source_firsts),
                join_seeds(lasts[:, is_repetitive[lasts[0]]], source_lasts),
            ]
        )
    )
    endpoints = matches.by_pair(
        matches.is_outer & np.isin(matches.pairs, pairs[is_repetitive]), n_pairs
    )
    chained = matches.by_pair(matches.chained(rule), n_pairs)
    return [
        (pair_tiles + _as_matches(*ends), *starts)
        for pair_tiles, ends, starts in zip(tiles, endpoints, chained)
    ]


def _as_matches(starts: np.ndarray, source_starts: np.ndarray) -> list[Match]:
    return list(zip(starts.tolist(), source_starts.tolist()))


def _find_repeat_boundaries(
    ids: np.ndarray, starts: np.ndarray, is_repetitive: np.ndarray, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the id and start of the first and last seed in each run of repeats, sorted by id. An edit ends a run."""
    order = ascending(ids)
    ids, starts = seeds = np.stack([ids[order], starts[order]])
    gaps = np.where(run_start_mask(ids), rule.min_words, np.diff(starts, prepend=0))
    is_first = (
        (gaps >= rule.min_words)
        | (gaps > np.roll(gaps, 1))
        | (gaps > np.roll(gaps, -1))
        | ~is_repetitive[ids]
    )
    return seeds.compress(is_first, axis=1), seeds.compress(
        np.roll(is_first, -1), axis=1
    )


def _has_similar_context(
    matches: Diagonals, texts: _PairedTexts, rule: PassageRule
) -> np.ndarray:
    """Return a mask of the ``matches`` whose target and source contexts share enough bigrams for a passage."""
    min_shared = rule.intact_runs(2)
    margin = 2 * rule.min_words
    run_lengths = np.diff(np.flatnonzero(matches.opens), append=len(matches.opens))
    is_similar = np.repeat(run_lengths > min_shared, run_lengths)
    ambiguous = np.flatnonzero(~is_similar)
    if not len(ambiguous):
        return is_similar
    pairs = matches.pairs[ambiguous]
    centres = np.stack([matches.starts[ambiguous], matches.source_starts[ambiguous]])
    lows = texts.lows[:, pairs] + np.maximum(centres - margin, 0)
    highs = texts.lows[:, pairs] + np.minimum(
        centres + margin, texts.sizes[:, pairs] - 1
    )
    order = np.lexsort((highs[1], lows[1]))
    bigrams = texts.word_pairs
    in_context = np.zeros(len(bigrams), bool)
    context = bigrams[:0]
    counts = []
    lows, highs = lows[:, order], highs[:, order]
    context_changes = (run_start_mask(lows[1]) | run_start_mask(highs[1])).tolist()
    for low, source_low, high, source_high, is_new_context in zip(
        *lows.tolist(), *highs.tolist(), context_changes
    ):
        if is_new_context:
            in_context[context] = False
            context = bigrams[source_low:source_high]
            in_context[context] = True
        counts.append(np.count_nonzero(in_context[bigrams[low:high]]))
    is_similar[ambiguous[order]] = np.array(counts) >= min_shared
    return is_similar


class _PairAligner:
    """Aligns one target text with its source and tracks the passages found so far."""

    def __init__(
        self,
        texts: _PairedTexts,
        number: int,
        is_candidate: np.ndarray,
        rule: PassageRule,
    ):
        sides = list(
            zip(texts.lows[:, number].tolist(), texts.sizes[:, number].tolist())
        )
        self._words, self._source = (
            texts.spelled[low : low + size] for low, size in sides
        )
        self._numbered = [texts.words[low : low + size] for low, size in sides]
        self._has_room = is_candidate.tobytes()
        self._rule = rule
        self._max_edits = rule.min_words - rule.intact_runs(1)
        self._aligned: dict[tuple, list[Alignment]] = {}
        self._spans: list[tuple[int, int]] = []
        self._tried: dict[int, list[tuple[int, int]]] = {}

    def passages(
        self, unchained: list[Match], starts: np.ndarray, source_starts: np.ndarray
    ) -> Iterator[dict]:
        """Yield passages by aligning each ``unchained`` match individually, then chaining and aligning the rest."""
        chains = [[match] for match in unchained]
        # Each repeat of a seed creates a chain, so check the overall overlap first when there are repeats.
        if (
            unchained or len(source_starts) > 2 * len(set(source_starts.tolist()))
        ) and not self._share_enough():
            return
        for chain in chains + chain_matches(
            _as_matches(starts, source_starts), self._rule.max_gap
        ):
            # Skip chains already covered by a passage, as happens in repetitive text.
            if not self._lies_within(chain[0][0], chain[-1][0] + self._rule.seed_words):
                new_passages = [
                    p
                    for p in self._along(chain)
                    if not self._lies_within(p["start"], p["end"])
                ]
                self._spans += [(p["start"], p["end"]) for p in new_passages]
                yield from new_passages

    def _share_enough(self) -> bool:
        """Return whether the multiset overlap of the texts' unigrams and bigrams may be large enough for a passage."""
        n_bits = min(map(len, self._numbered)).bit_length() + 3
        for width in (1, 2):
            counts, source_counts = (
                np.bincount(
                    window_hashes(words, width) >> (64 - n_bits) & ((1 << n_bits) - 1),
                    minlength=1 << n_bits,
                )
                for words in self._numbered
            )
            if np.minimum(
                counts, source_counts, out=counts
            ).sum() < self._rule.intact_runs(width):
                return False
        return True

    def _lies_within(self, start: int, end: int) -> bool:
        for low, high in reversed(self._spans):
            if low <= start and end <= high:
                return True
        return False

    def _is_one_run(self, chain: list[Match]) -> bool:
        (first, source_first), (last, source_last) = chain[0], chain[-1]
        is_equal = (
            self._words[first : last + 1]
            == self._source[source_first : source_last + 1]
        )
        return is_equal and all(
            source_start - start == source_first - first
            for start, source_start in chain
        )

    def _along(self, chain: list[Match]) -> list[dict]:
        rule, (first, source_first), last = self._rule, chain[0], chain[-1][0]
        # All chains within an exact-match run that cannot be extended produce the same alignment.
        visited_runs = self._tried.setdefault(source_first - first, [])
        if (
            visited_runs
            and any(low <= first and last <= high for low, high in visited_runs)
            and self._is_one_run(chain)
        ):
            return []
        chain = extend_chain(
            self._words, self._source, chain, rule.seed_words, self._max_edits
        )
        (first, source_first), (last, source_last) = chain[0], chain[-1]
        if self._is_one_run(chain):
            visited_runs.append((first, last))

        # The alignment may extend up to `margin` words on either side of the chain.
        margin, width = rule.min_words, rule.seeded_words
        low = max(first - margin, 0)
        source_low = max(source_first - margin, 0)
        high = last + rule.seed_words + margin
        source_high = source_last + rule.seed_words + margin
        if self._has_room.count(1, low, high) <= rule.min_words - width:
            return []
        seeds = tuple(
            [(start - low, source_start - source_low) for start, source_start in chain]
        )
        # Cache alignments, since each repeat in a repetitive region has the same context.
        cache_key = self._words[low:high], self._source[source_low:source_high], seeds
        if (alignments := self._aligned.get(cache_key)) is None:
            if len(self._aligned) >= _MAX_ALIGNMENTS:
                self._aligned.clear()
            alignments = self._aligned[cache_key] = align_chain(
                *cache_key, rule.min_words, rule.min_identity
            )
        return [
            {
                "start": low + alignment.start,
                "end": low + alignment.end,
                "source_start": source_low + alignment.source_start,
                "source_end": source_low + alignment.source_end,
                "identity": alignment.identity,
            }
            for alignment in alignments
        ]
