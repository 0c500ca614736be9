"""Serialize NumPy arrays and Arrow batches to compact binary values, so entire columns can be shuffled in one row."""

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def serialize_arrays(*arrays: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def deserialize_arrays(serialized: pa.Scalar) -> Iterator[np.ndarray]:
    payload = serialized.as_py()
    buffer = io.BytesIO(payload)
    while buffer.tell() < len(payload):
        yield np.load(buffer)


def serialize_table(batch: pa.RecordBatch) -> bytes:
    buffer = io.BytesIO()
    with pa.ipc.new_stream(buffer, batch.schema) as writer:
        writer.write_batch(batch)
    return buffer.getvalue()


def deserialize_table(serialized: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(serialized.as_buffer()).read_all()


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


def compress_columns(matrix: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """Compress each column of a byte matrix separately. Return the row count, column end offsets and payload."""
    columns = [
        pa.compress(column, "zstd", asbytes=True)
        for column in np.ascontiguousarray(matrix.T)
    ]
    return (
        len(matrix),
        downcast_counts(np.cumsum([*map(len, columns)])),
        np.frombuffer(b"".join(columns), np.uint8),
    )


def decompress_columns(
    n_rows: int, end_offsets: np.ndarray, payload: np.ndarray
) -> np.ndarray:
    columns = [
        pa.decompress(column, int(n_rows), "zstd")
        for column in np.split(payload, end_offsets[:-1])
    ]
    return np.stack([np.frombuffer(column, np.uint8) for column in columns]).T


def serialize_compressed(*columns: np.ndarray) -> bytes:
    """Like ``serialize_arrays`` for 1-D arrays, but losslessly compress each byte plane with ``compress_columns``."""
    parts = [np.array([column.dtype.str for column in columns], "S")]
    for column in columns:
        parts += compress_columns(
            np.ascontiguousarray(column).view(np.uint8).reshape(-1, column.itemsize)
        )
    return serialize_arrays(*parts)


def deserialize_compressed(serialized: pa.Scalar) -> Iterator[np.ndarray]:
    dtypes, *parts = deserialize_arrays(serialized)
    for i, dtype in enumerate(dtypes):
        yield decompress_columns(*parts[3 * i : 3 * i + 3]).ravel().view(dtype.decode())
