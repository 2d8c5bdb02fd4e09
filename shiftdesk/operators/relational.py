"""Relational helpers for deduplicating, filtering, upserting and repartitioning rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shiftdesk.operators.joins import join_lookup
from shiftdesk.session import get_shuffle_partitions

# Maximum number of integer keys to broadcast.
MAX_BROADCAST_KEYS = 1_000_000


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Partial aggregation reduces a hot key to one row per task before the shuffle."""
    return _pick_per_key(rows, keys, order, F.max_by)


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the earliest row per key; see `latest_per_key`."""
    return _pick_per_key(rows, keys, order, F.min_by)


def _pick_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(values, F.struct(*order)).alias("_picked"))
        .select(*keys, "_picked.*")
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `other`."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi").select(
        *rows.columns
    )


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in `other`."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_anti").select(
        *rows.columns
    )


def prune_by_key_range(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter rows to the min/max range of each key in `other`, so that the scan can skip the remaining data."""
    return filter_by_key_ranges(rows, other.agg(key_ranges(keys)).first()[0])


def key_ranges(keys: Sequence[str]) -> Column:
    """Build an aggregate expression with the min and max of each key, for use with `filter_by_key_ranges`."""
    return F.struct(
        *(
            F.array(F.min(key), F.max(key)).cast("array<string>").alias(key)
            for key in keys
        )
    )


def filter_by_key_ranges(rows: DataFrame, ranges: Row) -> DataFrame:
    """Return the rows whose keys fall within the bounds computed by `key_ranges`."""
    for key, bounds in ranges.asDict().items():
        rows = rows.where(
            F.col(key).between(
                *(F.lit(bound).cast(rows.schema[key].dataType) for bound in bounds)
            )
        )
    return rows


def prune_by_keys(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Prune rows by the integer keys in `other` without a shuffle.

    Uses a broadcast semi-join, or a key range filter if `other` is too large. The latter may keep unmatched rows.
    """
    if other.count() > MAX_BROADCAST_KEYS:
        return prune_by_key_range(rows, other, [key])
    return rows.join(F.broadcast(other.select(key)), key, "left_semi")


def upsert_by_key(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `target`, replacing all existing rows for each changed key."""
    return anti_join(target, changes, keys).unionByName(changes.select(*target.columns))


def replace_where(target: DataFrame, batch: DataFrame, replaced: Column) -> DataFrame:
    """Drop the target rows matching `replaced` and append `batch`. Rows where the predicate is null are kept."""
    return target.where(~F.coalesce(replaced, F.lit(False))).unionByName(
        batch.select(*target.columns)
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Spark inlines a regular column's expression into every downstream filter that references it, but does not do so
    for generator output.
    """
    return rows.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def spread(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all shuffle partitions by evenly distributed keys, before a step that multiplies rows.

    Spark sizes tasks by their input, so a small table would otherwise be exploded in a single task.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)
