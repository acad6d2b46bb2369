"""Utilities for text spans, represented as zero-based, half-open intervals ``[start, end)``."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from linkloom.functions.binding import let

SPANS_SCHEMA = "array<struct<start: long, end: long>>"


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans and return their sorted starts and ends."""
    if len(starts) == 0:
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = starts[1:] > ends[:-1]
    return starts[np.r_[True, has_gap]], ends[np.r_[has_gap, True]]


def merge_spans_column(spans: Column) -> Column:
    """Merge overlapping or adjacent spans in an array column, like ``merge_spans``."""

    def merge_sorted(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts, merged_ends, lambda start, end: F.struct(start, end)
        ).cast(SPANS_SCHEMA)

    return let(
        F.struct(
            F.sort_array(spans["start"]).alias("starts"),
            F.sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted,
    )


def covered_length(spans: Column) -> Column:
    """Return the total length of disjoint ``spans``."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def replace_spans(tokens: Column, spans: Column, replacement: str = "") -> Column:
    """Concatenate a text's ``tokens``, substituting ``replacement`` for each of the sorted ``spans``."""

    def join_segments(token_array: Column) -> Column:
        segments = F.zip_with(
            F.array_prepend(spans["end"], 0).cast("array<int>"),
            F.array_append(spans["start"], F.size(token_array).cast("long")).cast(
                "array<int>"
            ),
            lambda start, end: F.array_join(
                F.slice(token_array, start + 1, end - start), ""
            ),
        )
        return F.array_join(segments, replacement)

    return let(tokens, join_segments)


def remove_word_spans(text: Column, spans: Column, separators: str) -> Column:
    """Remove the words in ``spans`` and their trailing ``separators`` (a regex character class) from ``text``."""
    prefix = F.regexp_extract(text, f"^[{separators}]*", 0)
    words = F.regexp_extract_all(text, F.lit(f"[^{separators}]+[{separators}]*"), 0)
    return F.when(
        F.size(spans) > 0, F.concat(prefix, replace_spans(words, spans))
    ).otherwise(text)
