"""Executor-side helpers for converting and processing Arrow batches and NumPy arrays."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# Small enough for a chain of NumPy operations to stay in the CPU cache.
CACHE_BLOCK_ROWS = 8_000


def columns_to_numpy(batch: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    """Return the named columns as NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix. Null elements become NaN; null lists are dropped."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unpack(payloads: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialize a binary column of ``ndarray.tobytes`` payloads into a single array.

    Small records shuffle much faster when packed into one payload than as individual Spark rows.
    """
    return np.frombuffer(b"".join(payloads.to_pylist()), dtype=dtype)


def rebatch(batches: Batches, target_rows: int) -> Iterator[pa.Table]:
    """Combine a task's small batches into tables of about ``target_rows`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def chunks(length: int, chunk_size: int) -> Iterator[slice]:
    """Split ``range(length)`` into consecutive slices of at most ``chunk_size`` elements."""
    return (slice(start, start + chunk_size) for start in range(0, length, chunk_size))


def accumulate_rows(total: np.ndarray, table: np.ndarray, indices: np.ndarray) -> None:
    """Compute ``total += table[indices]`` in chunks so temporary copies fit in the CPU cache."""
    for chunk in chunks(len(indices), 1 + 16_000 // max(table.shape[1], 1)):
        total[chunk] += table.take(indices[chunk], axis=0)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), dtype=bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def group_indices(labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each distinct label with its indices, both in ascending order."""
    order = np.argsort(labels, kind="stable")
    starts = run_starts(labels[order])
    return zip(labels[order[starts]].tolist(), np.split(order, starts[1:]))
