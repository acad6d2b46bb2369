"""Exact substring deduplication using per-shard suffix arrays merged by binary search.

A window is a substring of ``length`` bytes within one document. Only the first occurrence of each window is retained.

1. Each task splits its documents into shards and uses a suffix array and longest common prefix (LCP) array to find
   duplicates within each shard. The remaining windows are grouped into runs by anchor, their minimum substring hash.
2. Equal windows have equal anchors, so a run whose anchor occurs once is unique. The bytes of all other runs are
   shuffled into buckets by anchor, which avoids an all-pairs comparison of shards.
3. Each bucket suffix-sorts its input in corpus order and merges it into the windows seen so far by binary search.
   Windows that are not found are first occurrences. Hashes are only used for partitioning; equality is byte-exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.llm.anchors import find_repeated_anchors, window_hashes, window_minima
from linkloom.llm.batches import (
    slice_by_bytes,
    concat_text_bytes,
    expand_ranges,
    run_start_mask,
)
from linkloom.llm.corpus import deduplicate_by_id
from linkloom.llm.spans import SPANS_SCHEMA, merge_spans
from linkloom.llm.suffixes import permuted_lcp_array, suffix_array
from linkloom.operators.joins import LookupTable
from linkloom.storage.workspace import releasing_shuffles, store_measured

# Anchor substring length as a fraction of the window. Shorter substrings give longer runs but more chance matches.
_ANCHOR_SHARE = 0.25


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 100,
    shard_bytes: int = 125_000,
    bucket_windows: int = 250_000,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs earlier in the corpus.

    The corpus is ordered by document id, then by offset. Duplicates are detected on the original input and may
    overlap, but never cross document boundaries. Returns one row per document with ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` and the ``kept`` bytes, which may end in the middle of a UTF-8 character.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Ids are handled by
    ``corpus.deduplicate_by_id``, other columns are ignored, and empty input returns no rows. ``shard_bytes`` and
    ``bucket_windows`` limit how much is sorted and merged at once, even for very long texts, and do not affect the
    result.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    content = F.coalesce("text", F.lit("")).cast("binary").alias("content")
    texts = deduplicate_by_id(docs).select(F.col("doc_id").cast("long"), content)

    def compute_shard_runs(segments: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for rows in slice_by_bytes(segments["content"], shard_bytes):
            yield _Shard(segments[rows], length).anchored_runs()

    def deduplicate_bucket(segments: pa.Table) -> pa.Table:
        return pa.Table.from_batches(_merge_bucket(segments, length, shard_bytes))

    def remove_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["content"], shard_bytes):
                yield _remove_duplicate_windows(batch[rows], length)

    # A run is ``n`` windows from ``start``: duplicates within a shard if the anchor is null, otherwise candidates.
    run_schema = "doc_id long, start int, n int"
    with releasing_shuffles(docs.sparkSession):
        runs, metrics = store_measured(
            find_repeated_anchors(
                _split_into_segments(texts, length, shard_bytes),
                compute_shard_runs,
                run_schema,
            ),
            in_doubt=F.sum(F.when(F.col("anchor").isNotNull(), F.col("n"))),
        )
    sizes = (
        runs.filter("anchor IS NOT NULL")
        .groupBy("anchor")
        .agg(F.ceil(F.sum("n") / bucket_windows).alias("n_parts"))
    )
    skewed_anchors = LookupTable(sizes.filter("n_parts > 1"), ["anchor"])
    runs_agg = F.collect_list(F.struct("start", "n", "anchor", "n_parts")).alias("runs")
    # All downstream steps share this join, so Spark shuffles the texts once and reuses the exchange.
    doc_runs = texts.join(
        skewed_anchors.attach(runs).groupBy("doc_id").agg(runs_agg), "doc_id", "left"
    )

    def hash_to_bucket(*columns: str) -> Column:
        return F.pmod(
            F.xxhash64(*columns),
            F.lit(math.ceil((metrics["in_doubt"] or 1) / bucket_windows)),
        )

    unsplit = _extract_runs(
        doc_runs,
        lambda run: run["anchor"].isNotNull() & run["n_parts"].isNull(),
        length,
    )
    bucketed = unsplit.select(
        hash_to_bucket("anchor"),
        "doc_id",
        "start",
        "content",
        F.array().cast("array<int>"),
    )
    if not skewed_anchors.is_empty:
        split = _split_skewed_anchors(
            _extract_runs(doc_runs, lambda run: run["n_parts"].isNotNull(), length),
            length,
        )
        bucketed = bucketed.union(
            split.select(hash_to_bucket("anchor", "part"), "place.*", "content", "owns")
        )
    buckets = bucketed.toDF("bucket", "doc_id", "start", "content", "owns").groupBy(
        "bucket"
    )
    retained = buckets.applyInArrow(deduplicate_bucket, run_schema).groupBy("doc_id")
    resolved = doc_runs.join(
        retained.agg(F.collect_list(F.struct("start", "n")).alias("survivors")),
        "doc_id",
        "left",
    )
    return resolved.mapInArrow(
        remove_duplicates,
        f"doc_id long, n_bytes long, spans {SPANS_SCHEMA}, kept binary",
    )


def _split_into_segments(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Split texts so that each window lies in exactly one segment, dropping texts shorter than a window."""
    starts = F.sequence(F.lit(0), F.length("content") - length, F.lit(shard_bytes))

    def build_segment(start: Column) -> Column:
        content = F.substring("content", start + 1, F.lit(shard_bytes + length - 1))
        return F.struct(start.alias("start"), content.alias("content"))

    return texts.filter(F.length("content") >= length).select(
        "doc_id", F.inline(F.transform(starts, build_segment))
    )


def _extract_runs(
    doc_runs: DataFrame, predicate: Callable[[Column], Column], length: int
) -> DataFrame:
    """Return one row per run matching ``predicate``, with the ``content`` covered by its windows."""

    def add_content(run: Column) -> Column:
        return run.withField(
            "content", F.substring("content", run["start"] + 1, run["n"] + length - 1)
        )

    return doc_runs.select(
        "doc_id", F.inline(F.transform(F.filter("runs", predicate), add_content))
    )


def _split_skewed_anchors(segments: DataFrame, length: int) -> DataFrame:
    """Hash-partition the windows of each skewed anchor (e.g. boilerplate) into ``n_parts`` to limit bucket size.

    Each partition receives the segment trimmed to its assigned windows. Among identical trimmed segments, only the
    earliest can contain first occurrences, so the rest are dropped map-side before the shuffle. This prevents skew
    even when a window occurs in every shard.
    """

    def assign_partition(offset: Column) -> Column:
        return F.pmod(
            F.xxhash64(F.substring("content", offset + 1, F.lit(length))),
            F.col("n_parts"),
        )

    offsets = F.sequence(F.lit(0), F.col("n") - 1)
    assigned = segments.withColumn("parts", F.transform(offsets, assign_partition))
    assigned = assigned.withColumn("part", F.explode(F.array_distinct("parts")))
    assigned = assigned.withColumn(
        "owned",
        F.filter(offsets, lambda offset: F.col("parts")[offset] == F.col("part")),
    )
    first = F.element_at("owned", 1)
    last = F.element_at("owned", -1)
    grouped = assigned.groupBy(
        "anchor",
        "part",
        F.substring("content", first + 1, last - first + length).alias("content"),
        F.transform("owned", lambda offset: offset - first).alias("owns"),
    )
    return grouped.agg(
        F.min(F.struct("doc_id", (F.col("start") + first).alias("start"))).alias(
            "place"
        )
    )


class _Shard:
    """Document segments (``doc_id``, ``start``, ``content``) concatenated in corpus order."""

    def __init__(self, segments: pa.RecordBatch, length: int):
        self.pieces = _sort_in_corpus_order(segments)
        self.length = length
        self.data, self.offsets = concat_text_bytes(self.pieces["content"])
        self.n_windows = np.diff(self.offsets) - length + 1

    def earliest_windows(self, windows: np.ndarray) -> np.ndarray:
        """Return the first position of each distinct substring among ``windows``, in lexicographic order."""
        order = suffix_array(self.data)
        group_ids = np.cumsum(
            (permuted_lcp_array(self.data, order) < self.length).take(order)
        )
        sentinel = len(order)
        positions = np.full(sentinel, sentinel, np.int32)
        positions[windows] = windows
        earliest = np.full(group_ids[-1] + 1, sentinel, np.int32)
        np.minimum.at(earliest, group_ids, positions.take(order))
        return earliest[earliest < sentinel]

    def anchored_runs(self) -> pa.RecordBatch:
        """Group all windows into runs by anchor. Duplicates of an earlier window in the shard get a null anchor."""
        windows = expand_ranges(self.offsets[:-1], self.n_windows)
        earliest = self.earliest_windows(windows)
        width = math.ceil(self.length * _ANCHOR_SHARE)
        minima = window_minima(window_hashes(self.data, width), self.length - width + 1)
        is_earliest = np.zeros(len(minima), bool)
        is_earliest[earliest] = True
        anchors = ((minima | 1) * is_earliest).take(windows)
        run_starts, runs = self.runs(windows, run_start_mask(anchors))
        return runs.add_column(
            0, "anchor", pa.array(anchors[run_starts], mask=anchors[run_starts] == 0)
        )

    def owned_windows(self) -> np.ndarray:
        """Return the windows at each segment's ``owns`` offsets, or all of its windows if ``owns`` is empty."""
        owned = self.pieces["owns"]
        unsplit = np.flatnonzero(owned.value_lengths().to_numpy() == 0)
        explicit_windows = (
            self.offsets[owned.value_parent_indices().to_numpy()]
            + owned.flatten().to_numpy()
        )
        return np.r_[
            expand_ranges(self.offsets[unsplit], self.n_windows[unsplit]),
            explicit_windows,
        ]

    def runs(
        self, windows: np.ndarray, breaks: np.ndarray | bool = False
    ) -> tuple[np.ndarray, pa.RecordBatch]:
        """Merge sorted ``windows`` into runs, splitting at ``breaks``. Return the run start indices and the runs."""
        is_segment_start = np.zeros(len(self.data), bool)
        is_segment_start[self.offsets[:-1]] = True
        run_starts = np.flatnonzero(
            breaks
            | is_segment_start.take(windows)
            | (np.diff(windows, prepend=-2) != 1)
        )
        segment_idx = (
            np.searchsorted(self.offsets, windows[run_starts], side="right") - 1
        )
        starts = (
            self.pieces["start"].to_numpy()[segment_idx]
            + windows[run_starts]
            - self.offsets[segment_idx]
        )
        sizes = np.diff(run_starts, append=len(windows))
        columns = [
            self.pieces["doc_id"].take(segment_idx),
            starts.astype(np.int32),
            sizes.astype(np.int32),
        ]
        return run_starts, pa.record_batch(columns, names=["doc_id", "start", "n"])


def _sort_in_corpus_order(segments: pa.RecordBatch) -> pa.RecordBatch:
    return segments.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def _merge_bucket(
    bucket: pa.Table, length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs of windows that do not occur in any earlier segment of ``bucket``."""
    batch = _sort_in_corpus_order(pa.concat_batches(bucket.to_batches()))
    # Dictionary codes follow order of first appearance. Unsplit segments that duplicate an earlier one skip the sort.
    codes = batch["content"].dictionary_encode().indices.to_numpy()
    batch = batch.filter(
        run_start_mask(np.maximum.accumulate(codes))
        | (batch["owns"].value_lengths().to_numpy() > 0)
    )
    seen = np.empty(0, f"S{length}")
    for rows in slice_by_bytes(batch["content"], shard_bytes):
        shard = _Shard(batch[rows], length)
        positions = shard.earliest_windows(shard.owned_windows())
        substrings = np.ndarray(
            len(shard.data) - length + 1, seen.dtype, shard.data, strides=(1,)
        )[positions]
        insert_idx = np.searchsorted(seen, substrings)
        is_new = (
            seen.take(insert_idx, mode="clip") != substrings
            if len(seen)
            else np.ones(len(substrings), bool)
        )
        seen = np.insert(seen, insert_idx[is_new], substrings[is_new])
        yield shard.runs(np.sort(positions[is_new]))[1]


def _remove_duplicate_windows(docs: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Remove the windows that are in a document's ``runs`` but not in its ``survivors``."""
    data, offsets = concat_text_bytes(docs["content"])
    # Pad each document by one position so that spans from adjacent documents are not merged.
    doc_starts = offsets + np.arange(len(offsets))

    def get_bounds(column: str) -> tuple[np.ndarray, np.ndarray]:
        runs = docs[column].flatten()
        first = (
            runs.field("start").to_numpy()
            + doc_starts[docs[column].value_parent_indices().to_numpy()]
        )
        return first, first + runs.field("n").to_numpy()

    (run_start, run_end), (retained_start, retained_end) = get_bounds(
        "runs"
    ), get_bounds("survivors")
    edges, edge_idx = np.unique(
        np.r_[run_start, retained_end, run_end, retained_start], return_inverse=True
    )
    duplicate_idx = np.flatnonzero(
        np.cumsum(np.bincount(edge_idx, np.repeat([1, -1], len(edge_idx) // 2))) > 0
    )
    starts, ends = merge_spans(
        edges[duplicate_idx], edges[duplicate_idx + 1] + length - 1
    )

    rows = np.searchsorted(doc_starts, starts, side="right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts[rows], ends - doc_starts[rows]], ["start", "end"]
    )
    first_span = np.searchsorted(starts, doc_starts)
    kept_offsets = (offsets - np.r_[0, np.cumsum(ends - starts)][first_span]).astype(
        np.int32
    )
    kept_data = np.delete(data, expand_ranges(starts - rows, ends - starts))
    kept = pa.Array.from_buffers(
        pa.binary(),
        len(docs),
        [None, pa.py_buffer(kept_offsets), pa.py_buffer(kept_data)],
    )
    columns = [
        docs["doc_id"],
        np.diff(offsets),
        pa.ListArray.from_arrays(first_span.astype(np.int32), spans),
        kept,
    ]
    return pa.record_batch(columns, names=["doc_id", "n_bytes", "spans", "kept"])
