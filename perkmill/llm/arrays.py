"""Utilities for ragged arrays: many short segments stored in one flat array.

Segment `i` is `values[bounds[i]:bounds[i + 1]]`, and `bounds` starts at zero.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def unpack_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the bytes of non-null strings, and their bounds."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.binary())
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_strings(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and bounds. Inverse of `unpack_strings`."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per segment."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def bounds_from_sizes(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to segment bounds."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_edge)


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def segment_positions(bounds: np.ndarray) -> np.ndarray:
    """Return the position of each value within its segment."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    bounds = bounds_from_sizes(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment along the last axis. Empty segments sum to zero."""
    non_empty = np.flatnonzero(np.diff(bounds))
    totals = np.zeros((*values.shape[:-1], len(bounds) - 1), values.dtype)
    totals[..., non_empty] = np.add.reduceat(values, bounds[non_empty], axis=-1)
    return totals


def segment_value_counts(
    values: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each segment's distinct values in ascending order, their counts and their bounds."""
    values = values.copy()
    for segment in np.split(values, bounds[1:-1]):
        segment.sort()
    is_edge = np.ones(len(values) + 1, bool)
    is_edge[1:-1] = values[1:] != values[:-1]
    is_edge[bounds] = True
    edges = np.flatnonzero(is_edge)
    return values[edges[:-1]], np.diff(edges), np.searchsorted(edges, bounds)


def slice_by_bytes(strings: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield one or more slices of at most `max_bytes`. An oversized string gets its own slice."""
    _, bounds = unpack_strings(strings)
    start = 0
    while True:
        stop = max(
            start + 1, np.searchsorted(bounds, bounds[start] + max_bytes, "right") - 1
        )
        yield slice(start, stop)
        if (start := stop) >= len(strings):
            return
