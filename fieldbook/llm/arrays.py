"""NumPy helpers for ragged arrays, stored as a flat array of values plus row `offsets`."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_windows(values: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `width` values."""
    hashes, size = mix(values + np.uint64(seed)), 1
    while size < width:
        step = min(size, width - size)
        hashes = mix(hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:])
        size += step
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of integers, returning 0 for empty rows."""
    return np.diff(np.insert(np.cumsum(values), 0, 0)[offsets])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the records that differ from their predecessor in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def distinct(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct record's first index, in sort order, and every record's group ID."""
    order = np.lexsort(columns[::-1])
    is_run_start = run_start_mask(*(column[order] for column in columns))
    group_ids = np.empty(len(order), np.int64)
    group_ids[order] = np.cumsum(is_run_start) - 1
    return order[is_run_start], group_ids


def merge_windows(
    starts: np.ndarray, width: int, rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge sorted windows that overlap or touch, and return the spans' starts, ends and rows."""
    is_span_start = run_start_mask(rows)
    is_span_start[1:] |= np.diff(starts) > width
    return (
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + width,
        rows[is_span_start],
    )


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split rows into consecutive slices that exceed `target_size` by less than their last row."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // target_size))
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def to_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    return to_lists(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array, treating null lists as empty."""
    return np.asarray(lists.flatten()), sizes_to_offsets(
        np.asarray(lists.value_lengths().fill_null(0))
    )
