"""Hashing, grouping and ragged indexing utilities for task-local NumPy arrays."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def hash_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash each ordered pair to 64 bits. Equals ``mix64(second)`` where ``first`` is 0."""
    return mix64(first.astype(np.uint64, copy=False) * GOLDEN_GAMMA + second)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by their total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start:start + length`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indexes and lengths of the runs marked by ``is_run_start``."""
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def make_index_lookup(keys: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function mapping each value to its index in the unique ``keys``, or -1 if absent."""
    return pd.Index(keys).get_indexer


def lookup_indexes(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the unique ``keys``, or -1 if absent."""
    return make_index_lookup(keys)(values)


def take_or_zero(values: np.ndarray, indexes: np.ndarray) -> np.ndarray:
    """Take the rows at the indexes from :func:`lookup_indexes`, using zeros for missing keys."""
    zero_row = np.zeros((1, *values.shape[1:]), values.dtype)
    return np.concatenate([values, zero_row]).take(indexes, axis=0)


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from consecutive slices of ``values``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


class Groups:
    """Rows grouped by an integer key, with groups indexed in ascending key order."""

    def __init__(self, keys: np.ndarray) -> None:
        self._order = np.argsort(keys)
        self._starts, self.sizes = find_runs(mark_run_starts(keys[self._order]))
        self.first = np.minimum.reduceat(self._order, self._starts)
        self.keys = keys[self.first]

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum per-row values within each group."""
        return np.add.reduceat(values[self._order], self._starts)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Broadcast each group's value to its rows, in the original row order."""
        row_values = np.empty(len(self._order), values.dtype)
        row_values[self._order] = np.repeat(values, self.sizes)
        return row_values
