"""Moving vector columns between Arrow batches and NumPy inside a task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """An ``array<double>`` column whose arrays all have ``width`` entries, as a matrix with one row each."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """A matrix as an ``array<double>`` column."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        pa.array(np.arange(rows + 1) * width, pa.int32()), matrix.ravel()
    )
