"""NumPy hashing and ragged array helpers for vectorised processing of text batches within a task.

A ragged array is a flat array plus the row offsets `bounds`: row i is `values[bounds[i]:bounds[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Hash integers to uint64 with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_pairs(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Hash each ordered (hash, integer) pair."""
    return hash_integers(hashes * GOLDEN + values.astype(np.uint64, copy=False))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete sliding window of `n` items."""
    window_size = 1
    while window_size < n:
        step = min(window_size, n - window_size)
        hashes = hash_pairs(hashes[:-step], hashes[step:])
        window_size += step
    return hashes


def ngram_starts(bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and flat start offset of every n-gram that doesn't cross a row boundary."""
    return expand_ranges(bounds[:-1], np.maximum(np.diff(bounds) - n + 1, 0))


def sizes_to_bounds(sizes) -> np.ndarray:
    """Convert row sizes to row offsets."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def owners(bounds: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def group_bounds(sorted_rows: np.ndarray, n_rows: int) -> np.ndarray:
    """Convert sorted row indices to row offsets. This is the inverse of `owners`."""
    return np.searchsorted(sorted_rows, np.arange(n_rows + 1))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges defined by `starts` and `sizes`, returning each element's range index and value."""
    bounds = sizes_to_bounds(sizes)
    range_indices = owners(bounds)
    return range_indices, np.arange(bounds[-1]) + (starts - bounds[:-1])[range_indices]


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, bounds: np.ndarray, dtype=None) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to 0."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), dtype or values.dtype)
    non_empty_rows = np.flatnonzero(np.diff(bounds))
    sums[non_empty_rows] = np.add.reduceat(
        values, bounds[non_empty_rows], dtype=sums.dtype
    )
    return sums


def coverage(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    """Count how many of the half-open ranges cover each of the `size` positions."""
    return np.cumsum(
        np.bincount(starts, minlength=size + 1) - np.bincount(stops, minlength=size + 1)
    )[:size]


def to_list_array(values, bounds: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def from_list_array(
    list_array: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and row offsets of an Arrow list array. Null lists are treated as empty."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten(), sizes_to_bounds(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )
