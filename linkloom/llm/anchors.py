"""Content-defined anchor hashes. Identical passages produce the same anchors regardless of their position."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkloom.llm.batches import run_start_mask

# Odd multipliers with well-distributed bits.
_BASE = 0x9E3779B97F4A7C15
_MIXER = 0xBF58476D1CE4E5B9

_ROWS_PER_BLOCK = 1 << 19


def window_hashes(symbols: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a signed 64-bit hash for each sliding window over the unsigned ``symbols``."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * np.uint64(_BASE)
        mixed ^= mixed >> np.uint64(29)
        mixed += right
        return mixed

    # Zero is a fixed point of the mixing step, so reordering the symbols after a zero could cause hash collisions.
    nonzero = np.add(symbols, np.uint64(_MIXER), dtype=np.uint64)
    return (_reduce_windows(nonzero, window_size, combine) * np.uint64(_MIXER)).view(
        np.int64
    )


def window_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window over ``values``."""
    return _reduce_windows(values, window_size, np.minimum)


def window_maxima(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the maximum of each sliding window over ``values``."""
    return _reduce_windows(values, window_size, np.maximum)


def _reduce_windows(
    values: np.ndarray, window_size: int, combine: Callable[..., np.ndarray]
) -> np.ndarray:
    """Reduce each sliding window by combining two smaller, possibly overlapping ones, in O(log window_size) passes."""
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = combine(values[:-step], values[step:])
        current_size += step
    return values


def find_repeated_anchors(
    df: DataFrame,
    extract_anchors: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    columns_ddl: str,
) -> DataFrame:
    """Apply ``extract_anchors`` to each batch of ``df`` and drop rows whose ``anchor`` is unique in the corpus.

    ``extract_anchors`` outputs a 64-bit ``anchor`` plus the columns in ``columns_ddl``. Rows with a null anchor are
    always kept. An anchor repeated within one block of a task is already a known duplicate, so only one representative
    row is partitioned with those of other blocks. The remaining rows are salted to avoid skew, so no task receives
    more rows for an anchor than there are blocks.
    """

    def flag_local_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _coalesce_batches(
            anchor_batch for batch in batches for anchor_batch in extract_anchors(batch)
        ):
            anchors = block["anchor"].fill_null(0).to_numpy()
            order = np.flatnonzero(block["anchor"].is_valid())
            order = order[np.argsort(anchors[order])]
            is_run_start = run_start_mask(anchors[order])
            is_representative = np.zeros(len(block), bool)
            keep_mask = np.ones(len(block), bool)
            is_representative[order[is_run_start]] = True
            keep_mask[order[is_run_start & np.roll(is_run_start, -1)]] = False
            yield block.append_column(
                "is_delegate", pa.array(is_representative)
            ).append_column("stays", pa.array(keep_mask))

    # A row's shuffle partition depends on its block, so row order must be deterministic across task retries.
    sorted_df = df.sortWithinPartitions(*df.columns)
    anchors_df = sorted_df.mapInArrow(
        flag_local_duplicates,
        f"anchor long, {columns_ddl}, is_delegate boolean, stays boolean",
    )
    output_columns = anchors_df.columns[:-2]
    salted_window = Window.partitionBy(
        "anchor", F.when(~F.col("is_delegate"), F.hash(*output_columns))
    )
    return (
        anchors_df.withColumn("n_met", F.count("*").over(salted_window))
        .filter("stays OR n_met > 1")
        .select(*output_columns)
    )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= _ROWS_PER_BLOCK:
            yield pa.concat_batches(buffer)
            buffer, n_rows = [], 0
    if n_rows:
        yield pa.concat_batches(buffer)
