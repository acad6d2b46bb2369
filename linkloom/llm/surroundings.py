"""Prune candidate pairs whose context words rule out a shared passage through both occurrences of a seed.

Context words are encoded in two bytes each. Equal words have equal codes, so collisions can only overstate similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom import tuning
from linkloom.llm.anchors import window_hashes
from linkloom.llm.batches import (
    slice_by_bytes,
    concat_text_bytes,
    iter_text_bytes,
    expand_ranges,
    run_start_mask,
)
from linkloom.llm.parcels import as_records, deserialize_records, serialize_records
from linkloom.llm.seeds import REQUEST_DTYPE, Shard, constant_run_values
from linkloom.llm.spans import merge_spans

EXCERPT_SCHEMA = (
    "places binary, words binary, n_places long, n_bytes long, offered array<long>"
)
OCCURRENCE_SCHEMA = "anchor long, cell long, is_probe boolean, doc_id long, before int, at int, words binary"
CANDIDATE_SCHEMA = "doc_id long, source_id long, is_crowded boolean"

# Above this many sources, all-pairs alignment of a text's copies costs more than prefiltering them.
HIGH_FANOUT_THRESHOLD = 16

# One byte per candidate seed stores its highest level as a source, plus a flag set if the next seed is no rarer.
ANY_LEVEL, AS_RARE_AS_NEXT = 0x7F, 0x80

# Aligning two repetitive regions is many times slower, so they get a lower threshold.
_REPEAT_FANOUT_THRESHOLD = 2

_OCCURRENCES_PER_BLOCK = 4096
_BYTES_PER_SLICE = 1 << 18
_WORDS_PER_BATCH = 1 << 18
_PAIRS_PER_BATCH = 1024
_EPSILON = 1e-6

# Each shift selects a bit field of the anchor, and each field sets one bit in the same Bloom filter word.
_FILTER_SHIFTS = (14, 20, 26)
_ANCHORS_PER_WORD = 8

WORD_DTYPE = np.dtype("<u2")

# An occurrence's context is the range [``low``, ``high``) of its excerpt's words.
_OCCURRENCE_FIELDS = [
    ("anchor", "i8"),
    ("cell", "i8"),
    ("is_probe", "?"),
    ("doc_id", "i8"),
    ("before", "i4"),
    ("at", "i4"),
]
_EXCERPT_DTYPE = np.dtype([*_OCCURRENCE_FIELDS, ("low", "i4"), ("high", "i4")])

# Sentinel codes for out-of-bounds positions in the target and source texts; never assigned to a word.
_NO_WORD, _NO_SOURCE_WORD = 0xFFFE, 0xFFFF

# Odd hash multipliers that spread the codes of bigrams and of their repeats.
_PAIR_STEP, _REPEAT_STEP = 0x79B9, 0x9E37


def excerpt(shard: Shard, rows: pa.Table, margin: int, run_on: int) -> pa.Table:
    """Extract occurrences of the requested seeds with ``margin`` context words per side and ``run_on`` more after.

    Returns a single row with the occurrences in ``places`` and their context in ``words``, storing overlaps only once.
    ``n_bytes`` is the size of the contexts after ``surround`` expands them.

    Each of ``rows`` holds a ``parcel`` of seed requests, the probe ``starts`` of a ``doc_id``, or the ``in_doubt``
    bitmap with one bit per word of the shard; only flagged positions produce occurrences. An occurrence is ``offered``
    as a source only if it meets the level requested for its seed. Repeats of a seed, as in repetitive text, collapse
    into one occurrence; for a single seed, ``at`` is its position in the context. Occurrences of a frequent seed are
    split into blocks, and each pair of probe block and source block is assigned one ``cell``.
    """
    requests = deserialize_records(
        iter_text_bytes(rows["parcel"].drop_null()), REQUEST_DTYPE
    )
    probe_rows = rows.filter(rows["starts"].is_valid())
    offsets = shard.offsets[np.searchsorted(shard.ids, probe_rows["doc_id"].to_numpy())]
    probes = np.repeat(offsets, pc.list_value_length(probe_rows["starts"]).to_numpy())
    probes += pc.list_flatten(probe_rows["starts"]).to_numpy()

    (bits,) = iter_text_bytes(rows["in_doubt"].drop_null())
    bits, levels = np.split(np.frombuffer(bits, np.uint8), [-(-len(shard.words) // 8)])
    is_candidate = np.unpackbits(bits, count=len(shard.words)).view(bool)
    flags = np.zeros(len(shard.words), np.uint8)
    flags[np.flatnonzero(is_candidate)] = levels
    seeds, request_idx, is_first = shard.places(
        *shard.occurrences(shard.anchors_at(requests), is_candidate)
    )
    is_eligible = shard.marked(
        seeds[(flags[seeds] & ANY_LEVEL) >= requests["level"][request_idx]]
    )
    run_starts = np.flatnonzero(is_first)
    firsts, lasts, requests = (
        seeds[run_starts],
        seeds[np.roll(is_first, -1)],
        requests.take(request_idx[run_starts]),
    )
    doc_idx = shard.owners[firsts]
    ids = shard.ids[doc_idx]
    lows = np.maximum(firsts - margin, shard.offsets[doc_idx])
    highs = np.minimum(lasts + margin + run_on + 1, shard.offsets[doc_idx + 1])

    n_rows, n_cols = (
        -(-requests[name] // _OCCURRENCES_PER_BLOCK)
        for name in ("n_probes", "n_places")
    )
    salts = window_hashes(ids.view(np.uint64), 1) >> 32
    is_probe = shard.marked(probes)
    is_source = np.logical_or.reduceat(is_eligible[seeds], run_starts)
    probe_idx = np.flatnonzero(is_probe[firsts])
    src_idx = np.flatnonzero(is_source & (ids < requests["last_id"]))
    all_cols = expand_ranges(0 * probe_idx, n_cols[probe_idx])
    all_rows = expand_ranges(0 * src_idx, n_rows[src_idx])
    probe_idx = np.repeat(probe_idx, n_cols[probe_idx])
    src_idx = np.repeat(src_idx, n_rows[src_idx])
    output_idx = np.r_[probe_idx, src_idx]
    row = np.r_[(salts % n_rows)[probe_idx], all_rows]
    col = np.r_[all_cols, (salts % n_cols)[src_idx]]
    # A seed that is eligible as a source defers to a more frequent preceding seed only if that one is eligible too.
    may_lead = shard.marked(shard.seeds) & (
        is_eligible | ~np.roll(is_eligible, -1) | (flags >= ANY_LEVEL)
    )
    prev_probe, prev_seed = (
        constant_run_values(shard.before(seeds, mask), run_starts)
        for mask in (is_probe, may_lead)
    )
    starts, ends = merge_spans(lows[output_idx], highs[output_idx])
    context_idx = expand_ranges(starts, ends - starts)
    words = (
        (shard.words[context_idx] >> np.uint64(32)) * np.uint64(_NO_WORD)
        >> np.uint64(32)
    ).astype(WORD_DTYPE)
    low = np.searchsorted(context_idx, lows[output_idx])
    sizes = (highs - lows)[output_idx]
    occurrences = as_records(
        _EXCERPT_DTYPE,
        anchor=shard.shingles[firsts[output_idx]],
        cell=row * n_cols[output_idx] + col,
        is_probe=np.arange(len(output_idx)) < len(probe_idx),
        doc_id=ids[output_idx],
        before=np.r_[prev_probe[probe_idx], prev_seed[src_idx]].view(np.int32),
        at=np.where(firsts == lasts, firsts - lows, -1)[output_idx],
        low=low,
        high=low + sizes,
    )
    totals = {
        "n_places": [len(occurrences)],
        "n_bytes": [int(sizes.sum()) * WORD_DTYPE.itemsize],
    }
    offered = pa.array(
        [np.unique(occurrences["anchor"][len(probe_idx) :])], pa.list_(pa.int64())
    )
    return pa.table(
        {
            "places": [serialize_records(occurrences)],
            "words": [words.tobytes()],
            **totals,
            "offered": offered,
        }
    )


def build_anchor_bloom_filter(excerpts: DataFrame, n_anchors: int) -> Broadcast:
    """Broadcast a Bloom filter of the source anchors in ``excerpts``. The size cap only adds false positives."""
    spark = excerpts.sparkSession
    bitset = np.zeros(
        max(min(n_anchors // _ANCHORS_PER_WORD, tuning.matrix_limit(spark) // 8), 1),
        np.int64,
    )
    word_idx = (
        F.pmod(F.shiftright("anchor", 32), F.lit(len(bitset))).cast("int").alias("word")
    )
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(anchor, {shift}) & 63))"
            for shift in _FILTER_SHIFTS
        )
    )
    anchors = excerpts.select(F.explode("offered").alias("anchor"))
    word_masks = anchors.groupBy(word_idx).agg(F.bit_or(mask).alias("bits")).toArrow()
    bitset[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
    return spark.sparkContext.broadcast(bitset)


def _bloom_might_contain(anchors: np.ndarray, bitset: np.ndarray) -> np.ndarray:
    masks = np.bitwise_or.reduce(
        [1 << (anchors >> shift & 63) for shift in _FILTER_SHIFTS]
    )
    return (bitset[(anchors >> 32) % len(bitset)] & masks) == masks


def surround(
    excerpts: Iterator[pa.RecordBatch], offered: Broadcast, part: int, n_parts: int
) -> Iterator[pa.RecordBatch]:
    """Emit a row with context ``words`` per occurrence in partition ``part`` that passes the ``offered`` filter."""
    for batch in excerpts:
        for payload, words in zip(
            iter_text_bytes(batch["places"]), iter_text_bytes(batch["words"])
        ):
            occurrences = deserialize_records([payload], _EXCERPT_DTYPE)
            occurrences = occurrences[(occurrences["anchor"] >> 32) % n_parts == part]
            occurrences = occurrences[
                _bloom_might_contain(occurrences["anchor"], offered.value)
            ]
            for start in range(0, len(occurrences), _OCCURRENCES_PER_BLOCK):
                block = occurrences[start : start + _OCCURRENCES_PER_BLOCK]
                bounds = (
                    (block[name] * WORD_DTYPE.itemsize).tolist()
                    for name in ("low", "high")
                )
                contexts = pa.array(
                    [words[low:high] for low, high in zip(*bounds)], pa.binary()
                )
                yield pa.record_batch(
                    {name: block[name].copy() for name, _ in _OCCURRENCE_FIELDS}
                    | {"words": contexts}
                )


def find_candidate_pairs(
    occurrences: pa.Table,
    min_bigrams: int,
    min_words: int,
    min_identity: float,
    defer_high_fanout: bool,
) -> pa.Table:
    """Pair each probe with the earlier documents in its cell that share at least ``min_bigrams`` word bigrams.

    High-fanout probes keep only the sources whose alignment could span ``min_words``. With ``defer_high_fanout``, they
    keep only the most similar source and are flagged ``is_crowded`` so that the caller can process the rest later.
    """
    occurrences = _drop_unpaired_occurrences(occurrences)
    ids = occurrences["doc_id"].to_numpy()
    seed_pos = occurrences["at"].to_numpy()
    data, offsets = _concat_words(occurrences["words"].combine_chunks())
    candidates = [np.empty((2, 0), int)]
    is_high_fanout = np.zeros(len(ids), bool)
    pending = candidates[0]

    def filter_by_span(pairs: np.ndarray) -> np.ndarray:
        return pairs[
            :,
            may_span(
                data,
                offsets[pairs],
                offsets[pairs] + seed_pos[pairs],
                offsets[pairs + 1],
                min_words,
            ),
        ]

    def filter_by_overlap(repeat_probe: int, similar: np.ndarray) -> np.ndarray:
        probe_words = data[offsets[repeat_probe] : offsets[repeat_probe + 1]]
        matches = similar[:0]
        start = 0
        # A few matches are enough to detect a high-fanout probe and defer it.
        while start < len(similar) and len(matches) <= _REPEAT_FANOUT_THRESHOLD:
            batch = (
                similar[start : 3 * start + HIGH_FANOUT_THRESHOLD]
                if defer_high_fanout
                else similar
            )
            overlaps = _has_word_overlap(
                probe_words,
                data,
                offsets[batch],
                offsets[batch + 1],
                min_words,
                min_identity,
            )
            matches = np.concatenate([matches, batch[overlaps]])
            start = start + len(batch)
        return matches

    for probe, similar in _find_similar_occurrences(occurrences, min_bigrams):
        if seed_pos[probe] < 0:
            similar = filter_by_overlap(probe, similar)
        pairs = np.stack([np.full(len(similar), probe), similar])
        if defer_high_fanout and len(similar) > (
            HIGH_FANOUT_THRESHOLD if seed_pos[probe] >= 0 else _REPEAT_FANOUT_THRESHOLD
        ):
            pairs, is_high_fanout[probe] = pairs[:, [0]], True
        elif len(similar) > HIGH_FANOUT_THRESHOLD and seed_pos[probe] >= 0:
            pairs, pending = pairs[:, seed_pos[similar] < 0], np.hstack(
                [pending, pairs[:, seed_pos[similar] >= 0]]
            )
            while pending.shape[1] >= _PAIRS_PER_BATCH:
                candidates.append(filter_by_span(pending[:, :_PAIRS_PER_BATCH]))
                pending = pending[:, _PAIRS_PER_BATCH:]
        candidates.append(pairs)
    probes, sources = np.hstack(
        [*candidates, filter_by_span(pending) if pending.size else pending]
    )
    return pa.table(
        {
            "doc_id": ids[probes],
            "source_id": ids[sources],
            "is_crowded": is_high_fanout[probes],
        }
    )


def _drop_unpaired_occurrences(occurrences: pa.Table) -> pa.Table:
    """Sort ``occurrences``, dropping probes with no earlier source and sources with no later probe."""
    names = ("anchor", "cell", "is_probe", "doc_id")
    order = pc.sort_indices(
        occurrences, [(name, "ascending") for name in names]
    ).to_numpy()
    anchors, cells, is_probe, ids = (
        occurrences[name].to_numpy()[order] for name in names
    )
    is_first = run_start_mask(anchors) | run_start_mask(cells)
    first, last = (
        np.flatnonzero(flags)[np.cumsum(is_first) - 1]
        for flags in (is_first, np.roll(is_first, -1))
    )
    return occurrences.take(
        order[
            ~is_probe[first]
            & is_probe[last]
            & np.where(is_probe, ids[first] < ids, ids < ids[last])
        ]
    )


def _concat_words(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = concat_text_bytes(words)
    return data.view(WORD_DTYPE), offsets // WORD_DTYPE.itemsize


def _find_similar_occurrences(
    occurrences: pa.Table, min_bigrams: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each probe with the earlier sources sharing at least ``min_bigrams`` bigrams, most similar first.

    ``occurrences`` must be sorted.
    """
    if not len(occurrences):
        return
    names = ("anchor", "cell", "is_probe", "doc_id", "before")
    anchors, cells, is_probe, ids, prev = (
        occurrences[name].to_numpy() for name in names
    )
    words = occurrences["words"].combine_chunks()
    _, offsets = _concat_words(words)
    bigrams = np.concatenate(
        [
            _encode_bigrams(words[rows])
            for rows in slice_by_bytes(words, _BYTES_PER_SLICE)
        ]
    )
    in_probe = np.zeros(1 << 16, bool)
    n_probes = np.r_[0, np.cumsum(is_probe)].tolist()
    rows = np.arange(len(ids))
    lengths = np.diff(offsets)
    for first, stop in pairwise(
        [
            *np.flatnonzero(run_start_mask(anchors) | run_start_mask(cells)).tolist(),
            len(ids),
        ]
    ):
        split = stop - (n_probes[stop] - n_probes[first])
        for probe, end in enumerate(
            (first + ids[first:split].searchsorted(ids[split:stop])).tolist(), split
        ):
            if end - first == 1:
                # Fast path: most probes have a single source, which needs no gathering or ranking.
                if not prev[probe] or prev[first] != prev[probe]:
                    probe_bigrams = bigrams[offsets[probe] : offsets[probe + 1]].astype(
                        np.intp
                    )
                    in_probe[probe_bigrams] = True
                    n_shared = np.count_nonzero(
                        in_probe.take(bigrams[offsets[first] : offsets[end]])
                    )
                    in_probe[probe_bigrams] = False
                    if n_shared >= min_bigrams:
                        yield probe, np.array([first])
                continue
            # Skip sources that also match the probe one word earlier, since that probe will find them.
            sources = (
                first + (prev[first:end] != prev[probe]).nonzero()[0]
                if prev[probe]
                else rows[first:end]
            )
            if not len(sources):
                continue
            probe_bigrams = bigrams[offsets[probe] : offsets[probe + 1]].astype(np.intp)
            sizes = lengths[sources]
            is_full_range = len(sources) == end - first
            src_idx = (
                slice(offsets[first], offsets[end])
                if is_full_range
                else expand_ranges(offsets[sources], sizes)
            )
            in_probe[probe_bigrams] = True
            n_shared = np.add.reduceat(
                in_probe.take(bigrams[src_idx]), sizes.cumsum() - sizes, dtype=np.int32
            )
            in_probe[probe_bigrams] = False
            matches = (n_shared >= min_bigrams).nonzero()[0]
            if len(matches):
                yield probe, sources[
                    matches[np.argsort(-n_shared[matches], kind="stable")]
                ]


def _encode_bigrams(words: pa.Array) -> np.ndarray:
    """Hash each word with its successor, if any. Repeated bigrams get separate codes, as alignments use each once."""
    data, offsets = _concat_words(words)
    next_words = np.roll(data, -1)
    next_words[offsets[1:] - 1] = _NO_WORD
    row_keys = np.arange(len(words), dtype=np.min_scalar_type(len(words) << 16)) << 16
    bigrams = np.sort(
        np.repeat(row_keys, np.diff(offsets)) | (data * _PAIR_STEP + next_words)
    )
    codes = bigrams.astype(WORD_DTYPE)
    repeats = np.flatnonzero(~run_start_mask(bigrams))
    run_starts = (
        np.maximum.accumulate(np.where(run_start_mask(bigrams[repeats]), repeats, 0))
        - 1
    )
    codes[repeats] += (_REPEAT_STEP * (repeats - run_starts)).astype(WORD_DTYPE)
    return codes


def _has_word_overlap(
    probe_words: np.ndarray,
    data: np.ndarray,
    lows: np.ndarray,
    highs: np.ndarray,
    min_words: int,
    min_identity: float,
) -> np.ndarray:
    """Return a mask of the ``data`` ranges that contain enough words of a passage in ``probe_words``, in any order.

    The passage's first and last words must both be present.
    """
    vocab, probe_word_ids = np.unique(probe_words, return_inverse=True)
    vocab_index = np.full(1 << 16, len(vocab), WORD_DTYPE)
    vocab_index[vocab] = np.arange(len(vocab))
    has_overlap = np.zeros(len(lows), bool)
    batch_size = max(_WORDS_PER_BATCH // len(probe_words), 1)
    for rows in (
        slice(start, start + batch_size) for start in range(0, len(lows), batch_size)
    ):
        sizes = highs[rows] - lows[rows]
        word_ids = vocab_index[data[expand_ranges(lows[rows], sizes)]]
        n_shared = np.add.reduceat(
            word_ids < len(vocab), np.cumsum(sizes) - sizes, dtype=np.int32
        )
        in_source = np.zeros((len(sizes), len(vocab) + 1), bool)
        in_source[np.repeat(np.arange(len(sizes)), sizes), word_ids] = True
        in_source = in_source[:, probe_word_ids]
        scores = np.cumsum(in_source, axis=1) - min_identity * np.arange(
            len(probe_words)
        )
        end_scores = np.where(in_source, scores, -np.inf)[:, min_words - 1 :]
        start_scores = np.minimum.accumulate(
            np.where(in_source, scores, np.inf), axis=1
        )[:, : end_scores.shape[1]]
        has_span = (end_scores - start_scores > min_identity - 1 - _EPSILON).any(axis=1)
        has_overlap[rows] = has_span & (n_shared > min_words * min_identity - _EPSILON)
    return has_overlap


def may_span(
    data: np.ndarray,
    lows: np.ndarray,
    seeds: np.ndarray,
    highs: np.ndarray,
    min_words: int,
) -> np.ndarray:
    """Check whether an alignment through each pair of ``seeds`` could span ``min_words``.

    Neither end of the alignment may have more edits than matches. The position arrays index into ``data``, with one
    row for targets and one for sources, whose words lie in [``lows``, ``highs``). An alignment that is still extending
    twice ``min_words`` from the seeds counts as long enough.
    """
    spans, best_scores, edge_scores = [], [], []
    for steps in (np.arange(2 * min_words), ~np.arange(2 * min_words)):
        positions = seeds[:, None] + steps[:, None]
        in_bounds = (lows[:, None] <= positions) & (positions < highs[:, None])
        padding = np.array([_NO_WORD, _NO_SOURCE_WORD], WORD_DTYPE)[:, None, None]
        target, source = np.where(in_bounds, data.take(positions, mode="clip"), padding)
        prefix_length = np.logical_and.accumulate(target == source).sum(axis=0)
        max_scores, edge_score = _extension_scores(target, source)
        n_words = (
            len(max_scores) - 1 - (max_scores >= prefix_length)[::-1].argmax(axis=0)
        )
        # With one match per edit, at most two thirds of the words after the common prefix belong to the target.
        spans.append(prefix_length + 2 * (n_words - 2 * prefix_length) // 3)
        best_scores.append(max_scores.max(axis=0))
        edge_scores.append(edge_score)
    return (
        (sum(spans) >= min_words)
        | (edge_scores[0] + best_scores[1] >= 0)
        | (edge_scores[1] + best_scores[0] >= 0)
    )


def _extension_scores(
    target: np.ndarray, source: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute prefix alignment scores (matches minus edits) for each column.

    Returns the best score per anti-diagonal (total words consumed from both sequences), and the best score that
    consumes all of either sequence.
    """
    width, n_pairs = target.shape
    dtype = np.min_scalar_type(-width - 3)
    prev2, prev, curr = np.zeros((3, width + 1, n_pairs), dtype)
    max_scores = np.zeros((2 * width + 1, n_pairs), dtype)
    edge_score = np.full(n_pairs, -width, dtype)
    reversed_source = source[::-1].copy()
    for n_words in range(1, 2 * width + 1):
        low = max(n_words - width, 1)
        high = min(n_words, width + 1)
        is_equal = (
            target[low - 1 : high - 1]
            == reversed_source[width - n_words + low : width - n_words + high]
        )
        scores = curr[low:high]
        gain = is_equal.view(np.int8)
        np.add(prev2[low - 1 : high - 1], gain + gain, out=scores)
        np.maximum(scores, prev[low - 1 : high - 1], out=scores)
        np.maximum(scores, prev[low:high], out=scores)
        scores -= 1
        if n_words <= width:
            curr[0] = curr[n_words] = -n_words
        else:
            edge_score = np.maximum(edge_score, np.maximum(scores[0], scores[-1]))
        max_scores[n_words] = scores.max(axis=0, initial=-width)
        prev2, prev, curr = prev, curr, prev2
    return max_scores, edge_score
