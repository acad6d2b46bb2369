"""Convert between Arrow batches and NumPy arrays inside tasks, in slices of bounded size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Python objects use far more memory than Arrow data, so only this many rows are deserialized at a time.
_RECORDS_PER_BATCH = 256


class _PickleByValue:
    """Pickles a value together with this package's classes, so executors don't need the package installed."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast_object(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object defined in this package. The caller is responsible for limiting its size."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def map_records(
    df: DataFrame, func: Callable[[list[dict]], Iterable[dict]], schema_ddl: str
) -> DataFrame:
    """Process nested rows with ``mapInArrow``. ``func`` maps a small batch of records to any number of records."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _RECORDS_PER_BATCH):
                for records in batched(
                    func(batch.slice(start, _RECORDS_PER_BATCH).to_pylist()),
                    _RECORDS_PER_BATCH,
                ):
                    yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return df.mapInArrow(map_partition, schema)


def map_texts(
    text: Column, func: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int
) -> Column:
    """Compute one value per text by applying ``func`` to slices of about ``max_bytes`` in an Arrow UDF."""

    def apply_to_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in slice_by_bytes(texts, max_bytes)]
        )

    return F.arrow_udf(apply_to_batch, return_type)(text)


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split ``texts`` into consecutive slices of at most ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(end_offsets):
        start_offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, start_offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def chunk_records(
    records: list[dict], get_size: Callable[[dict], int], max_size: int
) -> Iterator[list[dict]]:
    """Split ``records`` into consecutive chunks of at most ``max_size``. An oversized record gets its own chunk."""
    chunk, chunk_size = [], 0
    for record in records:
        if chunk and chunk_size + get_size(record) > max_size:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append(record)
        chunk_size += get_size(record)
    if chunk:
        yield chunk


def iter_text_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating nulls as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def concat_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their ``n + 1`` boundary offsets, treating nulls as empty."""
    binary_texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offsets, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal ``values``."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def lists_by_row(
    row_indices: np.ndarray, values: pa.Array, n_rows: int
) -> pa.ListArray:
    """Group ``values`` into one list per row using ``row_indices``, which must be in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )
