"""Skew-tolerant running aggregates and lag/lead per key, without sorting a whole key in one task.

A plain window sends all rows of a key to one task. Here each key's rows are split into consecutive blocks, such
as clock hours. Each block is aggregated to one row, a window over those few rows gives every block the aggregate of
the preceding blocks, and the blocks are then scanned in parallel, each seeded with that carry-in value.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.functions.clock import HOUR_S, period_index
from shiftdesk.session import materialize

# An aggregate function that can also merge its own partial results (sum, min or max), and its input column.
Fold = tuple[Callable[[str], Column], Column]


@dataclass(frozen=True)
class Ordering:
    """Partitions rows by `keys` and sorts them by the `by` columns. `block` must be non-decreasing in that order."""

    keys: Sequence[str]
    by: Sequence[str]
    block: Column
    backwards: bool = False

    def reversed(self) -> Ordering:
        """Return this ordering with the sort direction reversed."""
        return replace(self, backwards=not self.backwards)


def build_time_ordering(
    keys: Sequence[str], time_col: str, *tiebreakers: str
) -> Ordering:
    """Build an ordering by timestamp, with one-hour blocks."""
    return Ordering(
        keys, [time_col, *tiebreakers], period_index(F.col(time_col), HOUR_S)
    )


def build_range_ordering(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame, Ordering]:
    """Range-partition by columns of any type into similarly sized blocks. Return the rows and their ordering.

    Range boundaries are sampled, so the rows are materialized with their block id to keep it stable across retries.
    """
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(partitioned), Ordering(keys, order_by, F.col("range_no"))


def with_running_aggregates(
    df: DataFrame, ordering: Ordering, *, inclusive: bool = True, **aggs: Fold
) -> DataFrame:
    """Add one column per aggregate, computed over the group's preceding rows and, if `inclusive`, the current row.

    `df` is read twice, so materialize it first if it is expensive to compute.
    """
    direction = F.desc if ordering.backwards else F.asc
    block_window = (
        Window.partitionBy(*ordering.keys)
        .orderBy(direction("_block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    row_window = (
        Window.partitionBy(*ordering.keys, "_block")
        .orderBy(F.desc("_carried"), *map(direction, ordering.by))
        .rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )
    inputs = df.withColumns(
        {"_block": ordering.block} | {name: value for name, (_, value) in aggs.items()}
    )
    carry_in = (
        inputs.groupBy(*ordering.keys, "_block")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()))
        .withColumns(
            {
                name: agg_fn(name).over(block_window)
                for name, (agg_fn, _) in aggs.items()
            }
        )
        .dropna(how="all", subset=list(aggs))
    )
    return (
        inputs.withColumn("_carried", F.lit(False))
        .unionByName(
            carry_in.withColumn("_carried", F.lit(True)), allowMissingColumns=True
        )
        .withColumns(
            {name: agg_fn(name).over(row_window) for name, (agg_fn, _) in aggs.items()}
        )
        .where(~F.col("_carried"))
        .drop("_block", "_carried")
    )


def with_previous_row(
    df: DataFrame, ordering: Ordering, name: str, columns: Sequence[str] = ()
) -> DataFrame:
    """Add struct column `name` with the previous row's sort columns and `columns`; null for a group's first row.

    The sort key must be unique within a group. Reverse the ordering to get the next row instead.
    """
    agg_fn = F.min if ordering.backwards else F.max
    return with_running_aggregates(
        df,
        ordering,
        inclusive=False,
        **{name: (agg_fn, F.struct(*ordering.by, *columns))},
    )
