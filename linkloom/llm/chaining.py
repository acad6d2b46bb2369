"""Collinear chaining of seed matches between two texts, and local alignment along a chain.

A text is any sequence of words. Encoding it as one character per word is fastest, as it allows native string search.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Hashable, Iterator, Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

# The (target, source) word positions of a seed match.
Match = tuple[int, int]
Words = Sequence[Hashable]

# Penalty per edit, high enough to exclude chance matches at the edges of a passage.
_FRINGE_EDIT_COST = 1.0

_WORDS_PER_STEP = (48, 6)


class Alignment(NamedTuple):
    """An alignment of target words ``[start, end)`` to a source span, with its match and edit counts."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int

    @property
    def identity(self) -> float:
        return self.matches / (self.matches + self.edits)

    def extended_by(self, other: Alignment) -> Alignment:
        edits = (
            self.edits
            + max(other.start - self.end, other.source_start - self.source_end)
            + other.edits
        )
        matches = self.matches + other.matches
        return Alignment(
            self.start, other.end, self.source_start, other.source_end, matches, edits
        )


def chain_matches(matches: Sequence[Match], max_gap: int) -> list[list[Match]]:
    """Partition ``matches`` into chains whose positions increase in both texts, highest-scoring chain first.

    Each match scores ``2 * max_gap``, with a gap penalty of 1 per word in either text. The penalty separates into one
    term per match, so the best predecessor is a prefix maximum, found by binary search. Chains are split at gaps
    longer than ``max_gap`` words, which bounds the cost of aligning them.
    """
    ordered = sorted(set(matches), key=lambda match: (match[0], -match[1]))
    if ordered and all(
        0 < c - a < max_gap and 0 < d - b < max_gap
        for (a, b), (c, d) in pairwise(ordered)
    ):
        return [ordered]
    # Pareto frontier of chains, sorted by source end. Chains that end later without a higher adjusted score are pruned.
    ends = [-1]
    adjusted_scores = [-1]
    tails = [None]
    scores = []
    predecessors = []
    for index, (target_pos, source_pos) in enumerate(ordered):
        insert_at = bisect_left(ends, source_pos)
        prefix_score = adjusted_scores[insert_at - 1] - target_pos - source_pos
        scores.append(2 * max_gap + prefix_score if prefix_score > 0 else 2 * max_gap)
        predecessors.append(tails[insert_at - 1] if prefix_score >= 0 else None)
        adjusted_score = scores[-1] + target_pos + source_pos
        dominated = slice(
            insert_at, bisect_right(adjusted_scores, adjusted_score, insert_at)
        )
        ends[dominated], adjusted_scores[dominated], tails[dominated] = (
            (source_pos,),
            (adjusted_score,),
            (index,),
        )

    chains, visited = [], set()
    for index in sorted(range(len(ordered)), key=scores.__getitem__, reverse=True):
        successor = None
        while index is not None and index not in visited:
            visited.add(index)
            match = ordered[index]
            if (
                successor is None
                or max(successor[0] - match[0], successor[1] - match[1]) > max_gap
            ):
                chains.append([])
            chains[-1].append(match)
            successor, index = match, predecessors[index]
    return [chain[::-1] for chain in chains]


def extend_chain(
    target: Words, source: Words, chain: Sequence[Match], run_words: int, max_edits: int
) -> list[Match]:
    """Extend ``chain`` at both ends while a run of ``run_words`` matching words starts within ``max_edits`` words."""
    (first, source_first), (last, source_last) = chain[0], chain[-1]
    before = _extend_forward(
        target[first::-1], source[source_first::-1], run_words, max_edits
    )
    after = _extend_forward(target[last:], source[source_last:], run_words, max_edits)
    before = [(first - a, source_first - b) for a, b in reversed(before)]
    return [*before, *chain, *[(last + a, source_last + b) for a, b in after]]


def _extend_forward(
    target: Words, source: Words, run_words: int, max_edits: int
) -> list[Match]:
    """Greedily collect matches from the start of both texts, preferring the fewest edits, then the nearest diagonal."""
    i = 0
    j = 0
    lookahead = max_edits + run_words
    matches = []
    while True:
        n_equal = _match_length(target, source, i, j)
        i, j = i + n_equal, j + n_equal
        if i > 1 and j > 1:
            matches.append((i - 1, j - 1))
        (window, source_window), best = (
            _encode_words_as_chars(
                target[i : i + lookahead], source[j : j + lookahead]
            ),
            None,
        )
        for offset in range(len(window) - run_words + 1):
            if best and offset > best[0]:
                break
            if (run := window[offset : offset + run_words]) in source_window:
                for source_offset in (
                    source_window.rfind(run, 0, offset + run_words),
                    source_window.find(run, offset),
                ):
                    candidate = (
                        max(offset, source_offset),
                        abs(offset - source_offset),
                        source_offset,
                        offset,
                    )
                    if source_offset >= 0 and (not best or candidate < best):
                        best = candidate
        if not best:
            return matches
        i, j = i + best[3], j + best[2]
        matches.append((i, j))


def _encode_words_as_chars(target: Words, source: Words) -> tuple[str, str]:
    """Encode two short texts as strings with one character per word, using a shared vocabulary."""
    if isinstance(target, str):
        return target, source
    word_to_char = {word: chr(index) for index, word in enumerate({*target, *source})}
    return "".join(map(word_to_char.get, target)), "".join(
        map(word_to_char.get, source)
    )


def _match_length(target: Words, source: Words, start: int, source_start: int) -> int:
    """Return the length of the longest common prefix of ``target[start:]`` and ``source[source_start:]``."""
    end = start
    offset = source_start - start
    limit = min(len(target), len(source) - source_start + start)
    for n_words in _WORDS_PER_STEP:
        while (next_end := end + n_words) <= limit and target[end:next_end] == source[
            end + offset : next_end + offset
        ]:
            end = next_end
    while end < limit and target[end] == source[end + offset]:
        end += 1
    return end - start


def align_chain(
    target: Words,
    source: Words,
    chain: Sequence[Match],
    min_words: int,
    min_identity: float,
) -> list[Alignment]:
    """Return local alignments along ``chain`` with at least ``min_words`` target words and ``min_identity``."""
    runs = _find_matching_blocks(target, source, chain)
    if not runs or runs[-1][0] + runs[-1][2] - runs[0][0] < min_words:
        return []
    if sum([size for _, _, size in runs]) < int(min_words * min_identity):
        return []
    blocks = [Alignment(i, i + size, j, j + size, size, 0) for i, j, size in runs]
    alignments = []
    for segment in _find_max_scoring_segments(blocks, _FRINGE_EDIT_COST):
        if segment.identity >= min_identity:
            alignments.append(segment)
        else:
            segment_blocks = [
                block for block in blocks if segment.start <= block.start < segment.end
            ]
            alignments += _find_longest_segments(segment_blocks, min_identity)
    return [
        alignment
        for alignment in alignments
        if alignment.end - alignment.start >= min_words
    ]


def _find_matching_blocks(
    target: Words, source: Words, chain: Sequence[Match]
) -> list[tuple[int, int, int]]:
    """Find runs of matching words by maximally extending each seed match and aligning the surrounding gaps.

    Returns ``(target_start, source_start, length)`` tuples in text order.
    """
    prev_end = 0
    prev_source_end = 0
    prev_offset = None
    runs = []
    for position, source_position in chain:
        offset = source_position - position
        if position <= prev_end and offset == prev_offset:
            continue
        min_start = max(prev_end, prev_source_end - offset)
        start = max(position, min_start)
        end = start + _match_length(target, source, start, start + offset)
        if end == start:
            continue
        while start > min_start and target[start - 1] == source[start - 1 + offset]:
            start -= 1
        runs += find_common_runs(
            target[prev_end:start],
            source[prev_source_end : start + offset],
            prev_end,
            prev_source_end,
        )
        runs.append((start, start + offset, end - start))
        prev_end = end
        prev_source_end = end + offset
        prev_offset = offset
    return runs + find_common_runs(
        target[prev_end:], source[prev_source_end:], prev_end, prev_source_end
    )


def find_common_runs(
    gap: Words, source_gap: Words, start: int, source_start: int
) -> list[tuple[int, int, int]]:
    """Find the first longest common run of two gaps, repeat on each side, and return sorted runs in text positions."""
    runs = []
    stack = [(*_encode_words_as_chars(gap, source_gap), start, source_start)]
    while stack:
        target, source, start, source_start = stack.pop()
        i = size = low = 0
        for high in range(1, len(target) + 1):
            if target[low:high] in source:
                i, size = low, size + 1
            else:
                low += 1
        if size:
            j = source.find(target[i : i + size])
            end, source_end = i + size, j + size
            runs.append((start + i, source_start + j, size))
            if i and j:
                stack.append((target[:i], source[:j], start, source_start))
            if end < len(target) and source_end < len(source):
                stack.append(
                    (
                        target[end:],
                        source[source_end:],
                        start + end,
                        source_start + source_end,
                    )
                )
    return sorted(runs)


def _find_longest_segments(
    blocks: Sequence[Alignment], min_identity: float
) -> Iterator[Alignment]:
    """Yield the segments of ``blocks`` that meet ``min_identity`` and are not contained in a longer one that does."""
    totals = list(accumulate(blocks, Alignment.extended_by))
    prefix_scores = [
        total.matches - min_identity * (total.matches + total.edits) for total in totals
    ]
    suffix_maxima = list(accumulate(reversed(prefix_scores), max))
    prev_last = -1
    for first, block in enumerate(blocks):
        start_score = prefix_scores[first] - (1 - min_identity) * block.matches
        last = len(blocks) - 1 - bisect_left(suffix_maxima, start_score - 1e-9)
        if last > prev_last:
            prev_last, prefix = last, totals[last]
            matches = prefix.matches - totals[first].matches + block.matches
            edits = prefix.edits - totals[first].edits
            yield Alignment(
                block.start,
                prefix.end,
                block.source_start,
                prefix.source_end,
                matches,
                edits,
            )


def _find_max_scoring_segments(
    blocks: Sequence[Alignment], edit_cost: float
) -> list[Alignment]:
    """Return all maximal scoring segments, merging ``blocks`` where the result scores at least as high as any part."""
    segments: list[Alignment] = []
    scores: list[float] = []
    for segment in blocks:
        merged = segment
        index = len(segments) - 1
        score = segment.matches - edit_cost * segment.edits
        while index >= 0:
            merged = segments[index].extended_by(merged)
            merged_score = merged.matches - edit_cost * merged.edits
            if merged_score < scores[index]:
                break
            if merged_score >= score:
                segment, score = merged, merged_score
                del segments[index:], scores[index:]
            index -= 1
        segments.append(segment)
        scores.append(score)
    return segments
