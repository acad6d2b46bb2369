"""Batch many small records into binary payloads, so each task shuffles one row per partition key."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from linkloom import tuning
from linkloom.llm.batches import run_start_mask

_ROWS_PER_FOLD = 64
_ROWS_IN_CACHE = 8192


def serialize_records(records: np.ndarray) -> bytes:
    """Serialize ``records`` as byte planes: the first byte of every record, then the second, and so on.

    This layout compresses well when bytes rarely vary. A header with one flag per byte position marks which planes
    are stored; all-zero planes are omitted.
    """
    return serialize_chunks(records, [0, len(records)])[0]


def serialize_chunks(records: np.ndarray, bounds: Iterable[int]) -> list[bytes]:
    """Serialize ``records`` into one payload per pair of consecutive ``bounds``."""
    rows = records.view(np.uint8).reshape(len(records), records.itemsize)
    n_aligned = len(rows) // _ROWS_PER_FOLD * _ROWS_PER_FOLD
    reduced = np.bitwise_or.reduce(
        rows[:n_aligned].reshape(-1, _ROWS_PER_FOLD * records.itemsize)
    )
    is_used = np.concatenate(
        [reduced.reshape(_ROWS_PER_FOLD, -1), rows[n_aligned:]]
    ).any(axis=0)
    # Always store the first plane so the record count can be derived from the payload length.
    is_used[0] = True
    used_offsets = is_used.nonzero()[0].tolist()
    flags = is_used.tobytes()
    planes = np.empty((len(used_offsets), len(rows)), np.uint8)
    for block in _block_slices(len(rows)):
        for plane, offset in zip(planes, used_offsets):
            plane[block] = rows[block, offset]
    return [
        flags + planes[:, start:end].copy().tobytes() for start, end in pairwise(bounds)
    ]


def deserialize_records(payloads: Iterable[bytes], dtype: np.dtype) -> np.ndarray:
    """Deserialize ``payloads`` into a single record array, preserving order."""
    return deserialize_with_counts(payloads, dtype)[0]


def deserialize_with_counts(
    payloads: Iterable[bytes], dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``payloads`` in order, returning the records and the record count of each payload."""
    width = dtype.itemsize
    parts = [
        (payload[:width], np.frombuffer(payload, np.uint8, offset=width))
        for payload in payloads
    ]
    used_offsets = {
        flags: np.frombuffer(flags, bool).nonzero()[0]
        for flags in {flags for flags, _ in parts}
    }
    sizes = [len(data) // len(used_offsets[flags]) for flags, data in parts]
    planes = np.zeros((width, sum(sizes)), np.uint8)
    records = np.zeros(sum(sizes), dtype)
    for (flags, data), size, end in zip(parts, sizes, accumulate(sizes)):
        planes[used_offsets[flags], end - size : end] = data.reshape(
            len(used_offsets[flags]), size
        )
    rows = records.view(np.uint8).reshape(len(records), width)
    all_used_offsets = set().union(*used_offsets.values())
    for block in _block_slices(len(rows)):
        for offset in all_used_offsets:
            rows[block, offset] = planes[offset, block]
    return records, np.array(sizes, int)


def _block_slices(n_rows: int) -> list[slice]:
    return [
        slice(start, start + _ROWS_IN_CACHE)
        for start in range(0, n_rows, _ROWS_IN_CACHE)
    ]


def as_records(dtype: np.dtype, **fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``. The first field must be an array, as it determines the length."""
    records = np.empty(len(next(iter(fields.values()))), dtype)
    for name in dtype.names:
        records[name] = fields[name]
    return records


def serialize_by_key(
    records: np.ndarray, keys: np.ndarray, name: str, order: np.ndarray | None = None
) -> pa.Table:
    """Return one row per distinct key, with the key in column ``name`` and its serialized records in ``parcel``.

    Records within a key follow ``order`` if given, otherwise their input order.
    """
    order = np.arange(len(records)) if order is None else order
    keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = order[np.argsort(keys[order], kind="stable")]
    group_starts = np.flatnonzero(run_start_mask(keys[order]))
    payloads = serialize_chunks(
        records.take(order), [*group_starts.tolist(), len(order)]
    )
    return pa.table(
        {
            name: keys[order[group_starts]].astype(np.int32),
            "parcel": pa.array(payloads, pa.binary()),
        }
    )


def by_address(rows: DataFrame, name: str) -> GroupedData:
    """Group ``rows`` by the integer key column ``name``, assigning keys to partitions round-robin."""
    return rows.repartitionById(
        tuning.shuffle_partitions(rows.sparkSession), name
    ).groupBy(name)
