"""NumPy utilities for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# 2^64 divided by the golden ratio. It is odd, so multiplying by it is invertible modulo 2^64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash mixer in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64, copy=False) * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    mixed *= GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def portions(sizes: np.ndarray, max_batch_size: int) -> Iterator[slice]:
    """Yield consecutive row slices whose sizes sum to at most `max_batch_size`. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_batch_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def find(sorted_array: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `values` found in `sorted_array`, and the position of each one's first occurrence."""
    if not len(sorted_array):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    positions = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    matched_indices = np.flatnonzero(sorted_array[positions] == values)
    return matched_indices, positions[matched_indices]


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in sorted order."""
    order = np.argsort(starts)
    starts = starts[order]
    running_max_end = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]


def spans_to_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length `size` that is true inside the spans, which must be sorted and disjoint."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def extend_window_hashes(
    hashes: np.ndarray, width: int, target_width: int
) -> np.ndarray:
    """Extend sliding-window hashes from `width` symbols to `target_width` symbols by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        width += step
    return mix64(hashes)


def sliding_window_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window of `width` hashes.

    Only the upper 32 bits are compared, and ties resolve to the lowest index.
    """
    index_mask = np.uint64(0xFFFFFFFF)
    packed_minima = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        packed_minima = np.minimum(packed_minima[:-step], packed_minima[step:])
        current_width += step
    return (packed_minima & index_mask).view(np.int64)
