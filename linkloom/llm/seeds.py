"""Find shingles shared between documents without shuffling one row per word.

Documents are partitioned into shards, and their seed hashes (anchors) into buckets. Each shard pre-aggregates its
anchors, sends one record per distinct anchor to that anchor's bucket, and gets back only those found in at least two
documents. This bounds skew: no task receives more records for an anchor than there are shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from linkloom.llm.anchors import window_hashes, window_maxima, window_minima
from linkloom.llm.batches import iter_text_bytes, run_start_mask
from linkloom.llm.parcels import (
    serialize_by_key,
    as_records,
    by_address,
    deserialize_with_counts,
)
from linkloom.storage.workspace import store

_BYTES_PER_SHARD = 2 << 20

# Anchors take more space than the corpus text, so they are shuffled in this many separate passes.
_PASSES = 3

# A seed's total occurrences and its number of locations, where a run of nearby repeats counts as one location.
_COUNT_FIELDS = [("count", "i8"), ("n_places", "i8")]
_SUMMARY_FIELDS = [
    *_COUNT_FIELDS,
    ("source_id", "i8"),
    ("source_start", "i4"),
    ("is_implied", "?"),
]

# ``before`` is a hash of the seed one word earlier, or 0 unless all the occurrences follow the same seed.
_ANCHOR_COUNT_DTYPE = np.dtype(
    [
        ("anchor", "i8"),
        ("before", "u4"),
        ("doc_id", "i8"),
        ("start", "i4"),
        ("is_shared", "?"),
    ]
    + [(name, "i4") for name, _ in _COUNT_FIELDS]
)
_SHARED_SEED_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), *_SUMMARY_FIELDS])

# A seed also found in an earlier document: its counts, first occurrence, and whether it always follows the same seed.
SEED_HIT_DTYPE = np.dtype([("start", "i4"), ("bucket", "i4"), *_SUMMARY_FIELDS])

# A seed requested by probes, identified by its first occurrence in the target shard.
_REQUEST_FIELDS = [
    ("n_places", "i8"),
    ("n_probes", "i8"),
    ("last_id", "i8"),
    ("level", "u1"),
]
REQUEST_DTYPE = np.dtype([("doc_id", "i8"), ("start", "i4"), *_REQUEST_FIELDS])

_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_WORDS_IN_CACHE = 1 << 14


class SeededTexts:
    """Hashed ``words`` and ``shingles`` of concatenated texts, with the positions of their ``seeds``.

    Seeds are minimizers: shingles with the smallest hash in some window of their text. Texts start at ``offsets``.
    """

    def __init__(self, texts: list[bytes], seed_words: int, seed_window: int):
        self.words, self.offsets = _word_hashes(texts)
        self.shingles = window_hashes(self.words, seed_words)
        self.owners = np.repeat(
            np.arange(len(texts), dtype=np.int32), np.diff(self.offsets)
        )
        end_text_indices = self.owners[seed_words + seed_window - 2 :]
        self.seeds = np.flatnonzero(
            self.owners[: len(end_text_indices)] == end_text_indices
        )
        if seed_window > 1 and len(self.seeds):
            self.seeds = self._least_in(self.seeds, seed_window)

    def _least_in(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        minima = np.full(len(self.shingles) + width - 1, np.iinfo(np.int64).min)
        minima[window_starts + width - 1] = window_minima(self.shingles, width)[
            window_starts
        ]
        minimizers = np.flatnonzero(window_maxima(minima, width) == self.shingles)
        # For equal seeds less than a window apart, the first and last cover every window that the others do.
        is_first = run_start_mask(self.shingles[minimizers]) | run_start_mask(
            minimizers - self.starts(minimizers) % width
        )
        return minimizers[is_first | np.roll(is_first, -1)]

    def starts(self, positions: np.ndarray) -> np.ndarray:
        """Convert global ``positions`` to offsets within their own texts."""
        return positions - self.offsets[self.owners[positions]]

    def marked(self, positions: np.ndarray) -> np.ndarray:
        """Return a boolean mask over all words that is true at ``positions``."""
        mask = np.zeros(len(self.words), bool)
        mask[positions] = True
        return mask

    def before(self, seeds: np.ndarray, is_known: np.ndarray) -> np.ndarray:
        """Return a hash of the shingle one word before each seed, or 0 if that shingle is not set in ``is_known``."""
        has_predecessor = np.concatenate([[False], is_known])
        has_predecessor[self.offsets] = False
        return (
            (self.shingles[seeds - 1] >> 32).astype(np.uint32) | 1
        ) * has_predecessor[seeds]

    def occurrences(
        self, anchors: np.ndarray, word_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the seeds that match ``anchors`` and their anchor indices, optionally filtered by ``word_mask``."""
        seeds = (
            self.seeds
            if word_mask is None
            else self.seeds.compress(word_mask[self.seeds])
        )
        # A Bloom-style prefilter rejects most seeds at a fraction of the cost of a full lookup.
        n_bits = len(anchors).bit_length() + 3
        prefilter = np.zeros(1 << n_bits, bool)
        shift = 64 - n_bits
        prefilter[(anchors.view(np.uint64) >> shift).view(np.int64)] = True
        seeds = seeds.compress(
            prefilter[(self.shingles[seeds].view(np.uint64) >> shift).view(np.int64)]
        )
        anchor_indices = lookup_indices(self.shingles[seeds], anchors)
        return seeds.compress(anchor_indices >= 0), anchor_indices.compress(
            anchor_indices >= 0
        )


class Shard(SeededTexts):
    """The documents of one shard, sorted by their ``ids``."""

    def __init__(
        self, docs: pa.Table, seed_words: int, seed_window: int, echo_words: int
    ):
        docs = docs.sort_by("doc_id")
        super().__init__(list(iter_text_bytes(docs["text"])), seed_words, seed_window)
        self.ids = docs["doc_id"].to_numpy()
        self._echo_words = echo_words

    def places(
        self, seeds: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``seeds`` and ``group_ids`` sorted by group and position, and a mask that excludes nearby repeats."""
        sort_keys = np.sort(group_ids.astype(np.int64) << 32 | seeds)
        seeds = sort_keys & 0xFFFFFFFF
        return (
            seeds,
            sort_keys >> 32,
            run_start_mask(sort_keys >> 32) | self.are_apart(seeds),
        )

    def are_apart(self, seeds: np.ndarray) -> np.ndarray:
        """Return a mask of the ``seeds`` in a new document or at least ``echo_words`` after the previous seed."""
        return run_start_mask(self.owners[seeds]) | (
            np.diff(seeds, prepend=0) >= self._echo_words
        )

    def anchors_at(self, records: np.ndarray) -> np.ndarray:
        """Return the anchor at each record's ``doc_id`` and ``start``."""
        return self.shingles[
            self.offsets[np.searchsorted(self.ids, records["doc_id"])]
            + records["start"]
        ]

    def leads(self, parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build seed hits from this shard's rows of ``SeedIndex.shared``.

        Returns the hits in position order, the offset of each document's hits, and for each word the occurrence count
        of the shared seed that starts there, or 0.
        """
        shared, buckets = _deserialize_with_column(
            parcels, _SHARED_SEED_DTYPE, "bucket"
        )
        positions, anchor_indices = self.occurrences(self.anchors_at(shared))
        counts = np.zeros(len(self.words), np.int64)
        counts[positions] = shared["count"][anchor_indices]
        has_earlier_source = (
            shared["source_id"][anchor_indices] < self.ids[self.owners[positions]]
        )
        summaries = as_records(
            SEED_HIT_DTYPE,
            bucket=buckets,
            start=0,
            **{name: shared[name] for name, _ in _SUMMARY_FIELDS},
        )
        positions = positions[has_earlier_source]
        hits = summaries.take(anchor_indices[has_earlier_source])
        hits["start"] = self.starts(positions)
        return hits, np.searchsorted(positions, self.offsets), counts


class SeedIndex:
    """Index of seeds found in two or more ``texts``. ``shared`` has one serialized batch per bucket and shard.

    A seed that repeats in its document after fewer than ``echo_words`` words counts as the same location.
    """

    def __init__(
        self, texts: DataFrame, seed_words: int, seed_window: int, echo_words: int
    ):
        self.n_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1
        self._texts, self._n_shards = texts, math.ceil(self.n_bytes / _BYTES_PER_SHARD)
        self._read = load_shard = partial(
            Shard, seed_words=seed_words, seed_window=seed_window, echo_words=echo_words
        )
        n_buckets = self._n_shards

        def find_shared_seeds(buckets: range) -> DataFrame:
            def count_anchors(key: tuple, docs: pa.Table) -> pa.Table:
                return _append_group_key(
                    _count_shard_anchors(load_shard(docs), buckets, n_buckets),
                    "shard",
                    key,
                )

            partial_counts = self._shards().applyInArrow(
                count_anchors, "bucket int, parcel binary, shard int"
            )
            return store(
                by_address(partial_counts, "bucket").applyInArrow(
                    _merge_anchor_counts, "shard int, parcel binary, bucket int"
                )
            )

        step = math.ceil(n_buckets / _PASSES)
        self.shared = reduce(
            DataFrame.union,
            [find_shared_seeds(range(i, i + step)) for i in range(0, n_buckets, step)],
        )

    def shard_of(self, id_column: str) -> Column:
        """Return the ``shard`` assigned to the document ID in ``id_column``."""
        return (
            F.pmod(F.xxhash64(id_column), F.lit(self._n_shards))
            .cast("int")
            .alias("shard")
        )

    def _shards(self) -> GroupedData:
        return by_address(
            self._texts.select(self.shard_of("doc_id"), "doc_id", "text"), "shard"
        )

    def map_shards(
        self, df: DataFrame, func: Callable[[Shard, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the documents with ``df`` on ``shard`` and apply ``func`` to each shard and its rows."""
        load_shard = self._read
        cogrouped = self._shards().cogroup(by_address(df, "shard"))
        return cogrouped.applyInArrow(
            lambda docs, shard_rows: func(load_shard(docs), shard_rows), schema
        )

    def to_holders(self, wanted: DataFrame) -> DataFrame:
        """Route the seed requests in ``wanted``, as serialized batches, to each ``shard`` that contains the seeds.

        ``wanted`` has the ``bucket``, ``source_id``, ``source_start`` and ``n_places`` of the seed hits, the number of
        documents requesting each seed (``n_probes``), the ``last_id`` among them, and their minimum ``level``.
        """
        cogrouped = by_address(self.shared, "bucket").cogroup(
            by_address(wanted, "bucket")
        )
        return cogrouped.applyInArrow(
            _route_requests_to_shards, "shard int, parcel binary"
        )


def lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the first index of each of ``values`` in ``value_set``, or -1 if it is absent."""
    return pc.index_in(pa.array(values), pa.array(value_set)).fill_null(-1).to_numpy()


def constant_run_values(values: np.ndarray, run_starts: np.ndarray) -> np.ndarray:
    """Return the value of each run that begins at ``run_starts``, or 0 if the run is not constant."""
    run_values = values[run_starts]
    changes = run_start_mask(values)
    changes[run_starts] = False
    run_values[np.searchsorted(run_starts, np.flatnonzero(changes)) - 1] = 0
    return run_values


def split_words(texts: list[bytes]) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return the lowercased, concatenated ``texts``, interleaved word starts and ends, and each text's word offset.

    The last array ends with an extra entry holding the total word count.
    """
    joined = b" ".join([b"", *texts, b" " * 16]).lower()
    data = np.frombuffer(joined, np.uint8)
    is_space = (data == 32) | (data - np.uint8(9) < 5)
    boundaries = np.flatnonzero(run_start_mask(is_space))[1:]
    return (
        joined,
        boundaries,
        np.searchsorted(boundaries, np.cumsum([1, *(len(text) + 1 for text in texts)]))
        // 2,
    )


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each lowercased word, and each text's word offset followed by the total word count."""
    joined, boundaries, offsets = split_words(texts)
    starts, ends = boundaries[::2], boundaries[1::2]
    lengths = ends - starts
    uint64_view = np.ndarray(len(joined) - 7, "<u8", joined, strides=1)

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, n_remaining: np.ndarray
    ) -> np.ndarray:
        for block in (
            slice(start, start + _WORDS_IN_CACHE)
            for start in range(0, len(positions), _WORDS_IN_CACHE)
        ):
            state = hashes[block]
            state ^= uint64_view[positions[block]] & _BYTE_PREFIX_MASKS.take(
                np.minimum(n_remaining[block], 8)
            )
            state *= _HASH_MULTIPLIER
            state ^= state >> np.uint64(32)
            state *= _HASH_MULTIPLIER
        return hashes

    # Hashing is vectorized for words of up to 16 bytes; the few longer words are hashed individually.
    hashes = update_hashes(lengths.view(np.uint64) * _HASH_MULTIPLIER, starts, lengths)
    over_8_bytes = np.flatnonzero(lengths > 8)
    hashes[over_8_bytes] = update_hashes(
        hashes[over_8_bytes], starts[over_8_bytes] + 8, lengths[over_8_bytes] - 8
    )
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    words = map(
        joined.__getitem__,
        map(slice, starts[over_16_bytes].tolist(), ends[over_16_bytes].tolist()),
    )
    hashes[over_16_bytes] = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)
    return hashes, offsets


def _assign_buckets(anchors: np.ndarray, n_buckets: int) -> np.ndarray:
    """Compute ``anchors % n_buckets`` using floor division, which is several times faster in NumPy."""
    floored = anchors // n_buckets
    floored *= n_buckets
    return np.subtract(anchors, floored, out=floored).astype(
        np.min_scalar_type(n_buckets)
    )


def ascending(positions: np.ndarray) -> np.ndarray:
    """Compute ``argsort`` for 31-bit integers at the speed of a plain sort."""
    return np.sort(positions << 32 | np.arange(len(positions))) & 0xFFFFFFFF


def _group_by_anchor(anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of ``anchors`` and a mask of the group starts in that order."""
    # A plain sort is faster, and is correct unless two anchors differ only in the low bits used to pack the index.
    n_bits = len(anchors).bit_length()
    order = np.sort(anchors >> n_bits << n_bits | np.arange(len(anchors))) & (
        (1 << n_bits) - 1
    )
    sorted_anchors = anchors[order]
    if (sorted_anchors[1:] < sorted_anchors[:-1]).any():
        order = np.argsort(anchors, kind="stable")
        sorted_anchors = anchors[order]
    return order, run_start_mask(sorted_anchors)


def _argsort_positions(positions: np.ndarray) -> np.ndarray:
    """Compute ``argsort`` for distinct ``positions`` that are dense in their range."""
    indices = np.full(positions.max(initial=0) + 1, -1, np.int32)
    indices[positions] = np.arange(len(positions), dtype=np.int32)
    return indices.compress(indices >= 0).astype(np.intp)


def _append_group_key(parcels: pa.Table, name: str, key: tuple) -> pa.Table:
    return parcels.append_column(name, pa.repeat(key[0], len(parcels)))


def _count_shard_anchors(shard: Shard, buckets: range, n_buckets: int) -> pa.Table:
    """Serialize the counts and first occurrences of the shard's anchors for each of ``buckets``."""
    is_seed = shard.marked(shard.seeds)
    bucket = _assign_buckets(shard.shingles, n_buckets)
    seeds = np.flatnonzero(
        (buckets.start <= bucket) & (bucket < buckets.stop) & is_seed[: len(bucket)]
    )
    order, is_first = _group_by_anchor(shard.shingles[seeds])
    seeds = seeds[order]
    run_starts = np.flatnonzero(is_first)
    first_seeds = seeds[run_starts]
    counts = np.diff(run_starts, append=len(seeds))
    doc_indices = shard.owners[first_seeds].astype(np.intp)
    repeats = np.flatnonzero(~(is_first | shard.are_apart(seeds)))
    partial_counts = as_records(
        _ANCHOR_COUNT_DTYPE,
        anchor=shard.shingles[first_seeds],
        before=constant_run_values(shard.before(seeds, is_seed), run_starts),
        count=counts,
        n_places=counts
        - np.bincount(run_starts.searchsorted(repeats) - 1, minlength=len(run_starts)),
        doc_id=shard.ids[doc_indices],
        start=first_seeds - shard.offsets[doc_indices],
        is_shared=doc_indices != shard.owners[seeds[run_starts + counts - 1]],
    )
    return serialize_by_key(
        partial_counts, bucket[first_seeds], "bucket", _argsort_positions(first_seeds)
    )


def _deserialize_with_column(
    parcels: pa.Table, dtype: np.dtype, name: str
) -> tuple[np.ndarray, np.ndarray]:
    records, sizes = deserialize_with_counts(parcels["parcel"].to_pylist(), dtype)
    return records, np.repeat(parcels[name].to_numpy(), sizes)


def _merge_anchor_counts(key: tuple, parcels: pa.Table) -> pa.Table:
    """Merge a bucket's partial counts and return, per shard, its anchors that occur in two or more documents."""
    partial_counts, shards = _deserialize_with_column(
        parcels, _ANCHOR_COUNT_DTYPE, "shard"
    )
    order, is_first = _group_by_anchor(partial_counts["anchor"].copy())
    is_shared = (
        ~(is_first & np.roll(is_first, -1)) | partial_counts["is_shared"].copy()[order]
    )
    order = order.compress(is_shared)
    is_first = is_first.compress(is_shared)
    records = partial_counts.take(order)
    run_starts = np.flatnonzero(is_first)
    group_ids = np.cumsum(is_first) - 1
    source_ids = np.minimum.reduceat(records["doc_id"], run_starts)[group_ids]
    shared = as_records(
        _SHARED_SEED_DTYPE,
        doc_id=records["doc_id"],
        start=records["start"],
        source_id=source_ids,
        source_start=records["start"][records["doc_id"] == source_ids][group_ids],
        is_implied=(constant_run_values(records["before"], run_starts) != 0)[group_ids],
        **{
            name: np.add.reduceat(records[name], run_starts, dtype=np.int64)[group_ids]
            for name, _ in _COUNT_FIELDS
        },
    )
    return _append_group_key(
        serialize_by_key(shared, shards[order], "shard", _argsort_positions(order)),
        "bucket",
        key,
    )


def _route_requests_to_shards(parcels: pa.Table, wanted: pa.Table) -> pa.Table:
    shared, shards = _deserialize_with_column(parcels, _SHARED_SEED_DTYPE, "shard")
    source_ids = wanted["source_id"].to_numpy()

    def build_join_keys(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return lookup_indices(ids, source_ids).astype(np.int64) << 32 | starts

    request_keys = build_join_keys(source_ids, wanted["source_start"].to_numpy())
    request_indices = lookup_indices(
        build_join_keys(shared["source_id"], shared["source_start"]), request_keys
    )
    matched = np.flatnonzero(request_indices >= 0)
    fields = {
        name: wanted[name].to_numpy()[request_indices[matched]]
        for name, _ in _REQUEST_FIELDS
    }
    records = as_records(
        REQUEST_DTYPE,
        doc_id=shared["doc_id"][matched],
        start=shared["start"][matched],
        **fields,
    )
    return serialize_by_key(records, shards[matched], "shard")
