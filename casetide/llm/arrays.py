"""NumPy helpers for ragged arrays (one list per row), with conversion to and from Arrow.

Lists are stored as flat values plus offsets (``bounds``); row ``i`` is ``values[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 20
ROW_BYTES = 128


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Batches:
    """Split batches at row boundaries into chunks of about ``chunk_bytes`` of text to limit task memory."""
    for batch in batches:
        sizes = np.full(batch.num_rows, ROW_BYTES)
        for column in batch.columns:
            if column.type in (pa.string(), pa.large_string()):
                sizes += pc.binary_length(column).fill_null(0).to_numpy()
        for start, end in pairwise(
            run_bounds(counts_to_bounds(sizes)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, end - start)


def counts_to_bounds(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the parent row index of each flattened value."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    bounds = counts_to_bounds(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def segment_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each list; empty lists sum to 0."""
    totals = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    totals[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return totals


def sum_selected_rows(
    table: np.ndarray, indices: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Sum the rows of ``table`` selected by each list of ``indices`` (a sparse-dense matrix product).

    Lists of equal length are summed together, which is several times faster than ``np.add.reduceat``.
    """
    counts = np.diff(bounds)
    totals = np.empty((len(counts), table.shape[1]), table.dtype)
    by_length = np.argsort(counts)
    for start, end in pairwise(run_bounds(counts[by_length])):
        group = by_length[start:end]
        totals[group] = table.take(
            indices[bounds[group] + np.arange(counts[group[0]])[:, None]], axis=0
        ).sum(axis=0)
    return totals


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, gap: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping half-open ranges, which must be sorted by start. ``gap=1`` also merges adjacent ones."""
    max_ends = np.maximum.accumulate(ends)
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] >= max_ends[:-1] + gap
    return starts[is_boundary[:-1]], max_ends[is_boundary[1:]]


def to_lists(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_lists(column: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened values and offsets of a list column, treating null lists as empty."""
    return column.flatten(), counts_to_bounds(
        pc.list_value_length(column).fill_null(0).to_numpy()
    )


def list_views(column: pa.ChunkedArray) -> list[np.ndarray]:
    """Return a zero-copy NumPy view of each list in a numeric list column."""
    flat = [
        (values.to_numpy(), bounds.tolist())
        for values, bounds in map(from_lists, column.chunks)
    ]
    return [
        values[start:end] for values, bounds in flat for start, end in pairwise(bounds)
    ]


def to_binaries(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each list as a binary column that shares memory with ``values``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets.buffers()[1], pa.py_buffer(values)]
    )


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_structs(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
