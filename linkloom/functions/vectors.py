"""Convert list columns between Arrow and NumPy inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as the rows of a matrix. Requires at least one vector."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def find_vocabulary_indices(
    lists: pa.ListArray, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and vocabulary index of each list element found in ``vocabulary``."""
    vocab_indices = pc.index_in(lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    row_indices = np.repeat(
        np.arange(len(lists)), lists.value_lengths().fill_null(0).to_numpy()
    )
    return row_indices[vocab_indices >= 0], vocab_indices[vocab_indices >= 0]
