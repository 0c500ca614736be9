"""Conversions between Arrow list arrays and NumPy, and offset helpers for ragged arrays."""

import numpy as np
import pyarrow as pa

# Vectors per chunk, sized to stay in one core's cache between computation steps.
CHUNK_ROWS = 256


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """View one or more lists of equal length as the rows of a matrix."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    n_rows, n_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * n_cols, matrix.ravel()
    )


def pieces(count: int, chunk_size: int = CHUNK_ROWS) -> list[slice]:
    """Split ``count`` indices into slices of ``chunk_size``; the last may be shorter."""
    return [
        slice(start, min(start + chunk_size, count))
        for start in range(0, count, chunk_size)
    ]


def get_list_offsets(list_array: pa.Array) -> np.ndarray:
    """Return the start offset of each list in ``list_array.flatten()``, followed by the final end offset."""
    offsets = list_array.offsets.to_numpy()
    return offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to start offsets, followed by the final end offset."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def get_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
