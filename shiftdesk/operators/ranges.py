"""Express point-in-range joins as equi-joins, so that ranges can be aggregated before the join.

Integers are bucketed into aligned blocks of size 1, 8, 64 and so on. A range is decomposed into the largest blocks that
cover it exactly, and a point belongs to one block of each size. A range contains a point if and only if they share a
block, and they never share more than one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS_PER_LEVEL = 3
_FAN_OUT = 1 << _BITS_PER_LEVEL


def block_levels(max_range_length: int) -> range:
    """Return the block levels needed to decompose ranges of up to `max_range_length` integers."""
    return range(0, max(max_range_length, 1).bit_length(), _BITS_PER_LEVEL)


def point_blocks(point: Column, levels: Sequence[int]) -> Column:
    """Return the array of block IDs that contain an integer, one per level."""
    return F.array(*(_block(level, F.shiftright(point, level)) for level in levels))


def range_blocks(first: Column, last: Column, levels: Sequence[int]) -> Column:
    """Return the array of block IDs that cover `first` to `last` inclusive, with at most 14 per level."""

    def is_contained(index: Column, level: int) -> Column:
        return (F.shiftleft(index, level) >= first) & (
            F.shiftleft(index + 1, level) <= last + 1
        )

    def is_maximal(index: Column, level: int) -> Column:
        return is_contained(index, level) & ~is_contained(
            F.shiftright(index, _BITS_PER_LEVEL), level + _BITS_PER_LEVEL
        )

    def blocks_at_level(level: int) -> Column:
        low = F.shiftright(first, level)
        high = F.shiftright(last, level)
        candidates = F.array_union(
            F.sequence(low, low + _FAN_OUT), F.sequence(high - _FAN_OUT, high)
        )
        return F.transform(
            F.filter(candidates, lambda index: is_maximal(index, level)),
            lambda index: _block(level, index),
        )

    return F.concat(*map(blocks_at_level, levels))


def _block(level: int, index: Column) -> Column:
    """Encode a block ID as a long, with the level in the lowest six bits."""
    return F.shiftleft(index.cast("long"), 6) + level
