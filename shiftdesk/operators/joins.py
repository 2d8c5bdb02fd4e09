"""Joins that tolerate key skew on the large side."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.session import enable_skew_join_optimization, get_bypass_merge_threshold

# Within these limits on links per key and total link bytes, facts are broadcast-joined without pre-aggregation.
MAX_DIRECT_FAN_OUT = 16
BROADCAST_BYTES = 64 << 20
# Target number of groups that one task aggregates or sorts, assuming every possible group occurs.
GROUPS_PER_TASK = 1_000_000
# A task may take up to this multiple of the target if that avoids a second shuffle.
MAX_SHARES = 4

_BYTES_PER_VALUE = 8


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join `rows`, whose join keys may be skewed, to a `lookup` of any size.

    Spark broadcasts the lookup if its size is under the session's threshold, and otherwise splits the skewed
    partitions of `rows` across many tasks. Splitting requires both sides to come directly from a shuffle, which is
    not the case for a lookup that was just grouped by the join key. The rebalance hint forces that shuffle.
    """
    enable_skew_join_optimization(rows.sparkSession)
    return rows.join(
        lookup.hint("rebalance"), [on] if isinstance(on, str) else list(on), how
    )


def repartition_for_groups(rows: DataFrame, max_groups: int, *keys: str) -> DataFrame:
    """Repartition rows that form up to `max_groups` groups by `keys`, keeping the groups per task bounded.

    Spark's implicit shuffle has a fixed partition count, and each map task first holds all the groups it has read in
    memory. That is cheaper as long as every group fits in one task, so such inputs are returned unchanged.

    A shuffle with very many partitions makes each map task buffer all its rows, and one split of a highly compressed
    file can expand to gigabytes. Such a shuffle is therefore preceded by a rebalance with fewer partitions, which
    Spark splits into small ones.
    """
    if max_groups <= GROUPS_PER_TASK:
        return rows
    spark = rows.sparkSession
    num_partitions = math.ceil(max_groups / GROUPS_PER_TASK)
    bypass_threshold = get_bypass_merge_threshold(spark)
    if num_partitions <= bypass_threshold * MAX_SHARES:
        num_partitions = min(num_partitions, bypass_threshold)
    else:
        rows = rows.hint("rebalance", bypass_threshold, *keys)
    return rows.repartition(
        max(num_partitions, spark.sparkContext.defaultParallelism), *keys
    )


def estimate_row_bytes(columns: Sequence[str]) -> Column:
    """Estimate the per-row broadcast size of the given columns, in bytes."""
    return F.octet_length(F.concat_ws("", *columns)) + _BYTES_PER_VALUE * (
        len(columns) + 1
    )


def sum_over_links(
    facts: DataFrame,
    links: DataFrame,
    key: str,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    periods: int = 1,
    partitioner: Callable[[DataFrame], DataFrame] | None = None,
    beside: DataFrame | None = None,
) -> DataFrame:
    """Join `facts` to `links` on `key` and sum the measures by `group_cols` and all non-key columns of `links`.

    A fact counts once per matching link, and a sum with no values is null. Duplicate links are collapsed into a
    weight. If any key has a high fan-out, or the links are too large to broadcast, facts are pre-aggregated per key
    before the join, so that a hot key neither explodes the row count nor is joined in a single task.

    `periods` is the maximum cardinality of `group_cols` and is used to size `repartition_for_groups`. For a specific
    output partitioning, pass a `partitioner` that repartitions the joined facts by any of the grouping columns.
    To avoid a join, pass other `build_weighted_facts` rows with the same grouping columns and their own measures as
    `beside`; they are summed in the same aggregation.
    """
    keys = [*group_cols, *(name for name in links.columns if name != key)]
    weighted_facts, max_groups = build_weighted_facts(
        facts, links, key, group_cols, measures, periods
    )
    if beside is not None:
        weighted_facts = weighted_facts.unionByName(beside, allowMissingColumns=True)
    partitioned = (
        partitioner(weighted_facts)
        if partitioner
        else repartition_for_groups(weighted_facts, max_groups, *keys)
    )
    return partitioned.groupBy(*keys).agg(
        *(
            F.sum(name).alias(name)
            for name in weighted_facts.columns
            if name not in keys
        )
    )


def build_weighted_facts(
    facts: DataFrame,
    links: DataFrame,
    key: str,
    group_cols: Sequence[str],
    measures: Mapping[str, Column],
    periods: int,
) -> tuple[DataFrame, int]:
    """Return the weighted rows that `sum_over_links` aggregates, and an upper bound on their number of groups."""
    links, label_cols = links.dropna(subset=key), [
        name for name in links.columns if name != key
    ]
    weighted_links = links.groupBy(key, *label_cols).agg(F.count("*").alias("_weight"))
    facts = facts.select(
        key, *group_cols, *(value.alias(name) for name, value in measures.items())
    )
    key_stats = links.groupBy(key).agg(
        F.count("*").alias("_links"),
        F.sum(estimate_row_bytes(links.columns)).alias("_bytes"),
    )
    link_stats = key_stats.agg(F.max("_links"), F.sum("_links"), F.sum("_bytes"))
    max_fan_out, num_links, link_bytes = link_stats.fillna(0).first()
    max_groups = periods * num_links
    can_broadcast = link_bytes <= BROADCAST_BYTES
    if max_fan_out > MAX_DIRECT_FAN_OUT or not can_broadcast:
        facts = (
            repartition_for_groups(facts, max_groups, key, *group_cols)
            .groupBy(key, *group_cols)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )
    joined = (
        facts.join(F.broadcast(weighted_links), key)
        if can_broadcast
        else repartition_for_groups(facts, max_groups, key).join(weighted_links, key)
    )
    joined = joined.select(
        *group_cols,
        *label_cols,
        *((F.col(name) * F.col("_weight")).alias(name) for name in measures),
    )
    return joined, max_groups
