"""Convert between variable-length Arrow arrays and flat NumPy buffers with offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 512 * 1024


def iter_row_slices(*columns: pa.Array) -> Iterator[tuple[pa.Array, ...]]:
    """Yield small row slices of a batch's columns, for operations that need far more memory than their input."""
    n_rows = len(columns[0])
    rows_per_slice = max(
        1, n_rows * SLICE_BYTES // max(1, sum(column.nbytes for column in columns))
    )
    for start in range(0, n_rows, rows_per_slice):
        yield tuple(column.slice(start, rows_per_slice) for column in columns)
    # Arrow would otherwise keep the batch's memory while the worker waits for its next task.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into ``lists.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def as_lists(values, offsets: np.ndarray) -> pa.Array:
    """Build a list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def concatenate_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return as_lists(lists.flatten(), list_offsets(lists)[offsets])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, starts, data = values.buffers()
    return (
        np.frombuffer(
            data, np.uint8, offsets[-1], np.frombuffer(starts, np.int64)[values.offset]
        ),
        offsets,
    )


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a buffer and byte offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def encode_varints(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode each list of non-negative integers as a binary of base-128 varints, so small values take one byte."""
    values = values.astype(np.uint32)
    sizes = 1 + sum((values >= 1 << bits).view(np.uint8) for bits in (7, 14, 21, 28))
    starts = lengths_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = values & 127 | has_more.view(np.uint8) << 7
        values, positions = values[has_more] >> 7, positions[has_more] + 1
    return as_binaries(data, starts[offsets])


def decode_varints(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`encode_varints` into the original values and offsets."""
    data, offsets = flatten_bytes(encoded)
    starts = np.append(0, np.flatnonzero(data < 128) + 1)
    current_bytes = data[starts[:-1]]
    values = (current_bytes & 127).astype(np.uint32)
    pending = np.flatnonzero(current_bytes > 127)
    byte_index = 1
    while len(pending):
        current_bytes = data[starts[pending] + byte_index]
        values[pending] |= (current_bytes & 127).astype(np.uint32) << 7 * byte_index
        pending = pending[current_bytes > 127]
        byte_index = byte_index + 1
    return values, np.searchsorted(starts, offsets)
