"""Internal pattern matching: find the next occurrence of a block of a text in that text, at or after a given position.

The suffixes that start with a block form one suffix array interval. The block's next occurrence is therefore the
smallest value in that interval that is at least the given position. A wavelet tree answers this range successor query
in one step per bit (Keller et al., "Generalized substring compression", 2014).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shiftdesk.llm.arrays import runs

# Sentinel greater than any valid text position.
NO_POSITION = 1 << 60


class Blocks(NamedTuple):
    """Blocks of a text, each with its half-open suffix array interval [`low`, `high`)."""

    start: np.ndarray
    width: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def where(self, selector: np.ndarray) -> Blocks:
        """Return the blocks selected by a boolean mask or index array."""
        return self._make(field[selector] for field in self)


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, Blocks]:
    """Return the suffix array and the dyadic blocks that occur more than once.

    A dyadic block has a power-of-two width and starts at a multiple of that width. Suffixes are sorted by prefix
    doubling, re-sorting only those that are still tied. Each group of ties is a block's suffix array interval.
    """
    size = len(symbols)
    width = 1
    suffixes = np.argsort(symbols)
    slots = np.arange(size)
    keys = symbols[suffixes]
    ranks = np.full(size + 1, -1)
    blocks = [np.zeros((4, 0), np.int64)]
    while len(slots):
        starts, sizes = runs(keys)
        low = np.repeat(slots[starts], sizes)
        counts = np.repeat(sizes, sizes)
        ranks[suffixes[slots]] = low
        tied = np.flatnonzero(counts > 1)
        slots = slots[tied]
        low = low[tied]
        counts = counts[tied]
        positions = suffixes[slots]
        dyadic = np.flatnonzero(positions & (width - 1) == 0)
        blocks.append(
            [
                positions[dyadic],
                np.full(len(dyadic), width),
                low[dyadic],
                low[dyadic] + counts[dyadic],
            ]
        )
        keys = low * (size + 1) + ranks[positions + width]
        order = np.argsort(keys)
        keys, suffixes[slots], width = keys[order], positions[order], 2 * width
    return suffixes, Blocks(*np.concatenate(blocks, axis=1))


class WaveletTree:
    """Wavelet tree over a permutation, most significant bit first. Each level stores prefix counts of zero bits."""

    def __init__(self, values: np.ndarray):
        self._size = len(values)
        self._levels = []
        values = values.astype(np.int32)
        for bit in reversed(range(self._size.bit_length())):
            is_zero = values & (1 << bit) == 0
            zeros_before = np.zeros(self._size + 1, np.int32)
            np.cumsum(is_zero, out=zeros_before[1:])
            self._levels.append((1 << bit, zeros_before))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, low: np.ndarray, high: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest value >= `min_value` in each interval, or `NO_POSITION` if there is none."""
        rank = self._count_below(low, high, np.minimum(min_value, self._size))
        successors = np.full(len(low), NO_POSITION)
        found_idx = np.flatnonzero(rank < high - low)
        successors[found_idx] = self._select(
            low[found_idx], high[found_idx], rank[found_idx]
        )
        return successors

    def _count_below(
        self, low: np.ndarray, high: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        bounds = np.array([low, high])
        count = np.zeros(len(low), np.int64)
        for bit, zeros_before in self._levels:
            zeros = zeros_before[bounds]
            go_right = limit & bit > 0
            count += go_right * (zeros[1] - zeros[0])
            bounds = np.where(go_right, zeros_before[-1] + bounds - zeros, zeros)
        return count

    def _select(
        self, low: np.ndarray, high: np.ndarray, rank: np.ndarray
    ) -> np.ndarray:
        bounds = np.array([low, high])
        value = np.zeros(len(low), np.int64)
        for bit, zeros_before in self._levels:
            zeros = zeros_before[bounds]
            go_right = rank >= zeros[1] - zeros[0]
            value = value + go_right * bit
            rank = rank - go_right * (zeros[1] - zeros[0])
            bounds = np.where(go_right, zeros_before[-1] + bounds - zeros, zeros)
        return value
