"""NumPy helpers for vectorised operations on many short runs."""

from __future__ import annotations

from itertools import pairwise

import numpy as np


def split_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding the last item, is below `limit`."""
    offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(run_start_mask(offsets // limit)).tolist()
    return [slice(start, end) for start, end in pairwise([*boundaries, len(sizes)])]


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and value of every element in the given ranges."""
    lengths = lengths.astype(np.int64)
    range_indices = np.repeat(np.arange(len(lengths)), lengths)
    offsets = starts - (np.cumsum(lengths) - lengths)
    return range_indices, np.arange(len(range_indices)) + offsets[range_indices]
