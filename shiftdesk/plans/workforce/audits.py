"""Data quality checks for the mart: dropped, late-arriving and double-counted facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import null_to_zero, total
from shiftdesk.operators.components import find_component_roots
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.workforce.star import (
    LAST_GRID_INTERVAL,
    STORED_TIME_KEY,
    StarSchema,
)

# The refresh reloads the as-of date and this many days before it.
RELOAD_LOOKBACK_DAYS = 2


def count_facts_by_join_status(star: StarSchema) -> DataFrame:
    """Count the rows of both fact tables by stored date and outcome of the mart's dimension lookups."""
    queue_counts = _group_by_join_status(
        star, star.queue_facts, "queue_id", shared=F.col("targets") > 1
    ).agg(F.count("*").alias("fact_rows"), total("answered").alias("answered"))
    plan_counts = _group_by_join_status(
        star, star.plan_facts, "skill_id", shared=F.lit(False)
    ).agg(F.count("*").alias("fact_rows"))
    return queue_counts.select(
        F.lit("fact_queue").alias("fact_table"), "*"
    ).unionByName(
        plan_counts.select(F.lit("fact_plan").alias("fact_table"), "*"),
        allowMissingColumns=True,
    )


def _group_by_join_status(
    star: StarSchema, facts: DataFrame, join_key: str, shared: Column
) -> GroupedData:
    target_counts = star.queue_skills.groupBy(join_key).agg(
        F.count("target_skill_id").alias("targets")
    )
    join_status = (
        F.when(F.col("local_date").isNull(), "no_time")
        .when(F.col("targets").isNull(), "no_skill")
        .when(F.col("targets") == 0, "unmapped")
        .when(F.col("local_interval") > LAST_GRID_INTERVAL, "off_spine")
        .when(shared, "shared")
        .otherwise("ok")
    )
    joined_facts = join_lookup(
        facts.join(star.calendar, STORED_TIME_KEY, "left"),
        target_counts,
        join_key,
        "left",
    )
    return joined_facts.groupBy("date_id", join_status.alias("verdict"))


def is_past_reload_window(lookback_days: int = RELOAD_LOOKBACK_DAYS) -> Column:
    """Return whether a call fact arrived after its `local_date` had left the rolling reload window."""
    return _delay_days() > lookback_days


def _delay_days() -> Column:
    return F.datediff(F.col("loaded_at").cast("date"), "local_date")


def count_late_facts(
    star: StarSchema, lookback_days: int = RELOAD_LOOKBACK_DAYS
) -> DataFrame:
    """Count the facts that arrived too late for the rolling reload window, per switch and local date."""
    is_late = is_past_reload_window(lookback_days)
    return (
        star.queue_facts.join(star.calendar, STORED_TIME_KEY)
        .groupBy("switch_id", "local_date")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(is_late).alias("missed_rows"),
            total(F.when(is_late, F.col("answered"))).alias("missed_answered"),
            F.max(_delay_days()).alias("max_delay_days"),
        )
    )


def find_skill_pools(queue_skills: DataFrame) -> DataFrame:
    """Group skills into pools, the connected components of shared queues. Summing calls within a pool double-counts.

    Linking each skill of a queue to that queue's minimum skill ID gives the same components as linking all pairs.
    """
    queue_anchors = (
        queue_skills.dropna(subset="queue_id")
        .groupBy("queue_id")
        .agg(F.min("skill_id").alias("anchor"))
    )
    component_roots = find_component_roots(
        join_lookup(queue_skills, queue_anchors, "queue_id"), "skill_id", "anchor"
    )
    queue_counts = queue_anchors.groupBy(F.col("anchor").alias("skill_id")).agg(
        F.count("*").alias("queues")
    )
    pool_members = (
        queue_skills.select("skill_id")
        .distinct()
        .join(component_roots.withColumnRenamed("node", "skill_id"), "skill_id", "left")
        .join(queue_counts, "skill_id", "left")
        .select(
            "skill_id",
            F.coalesce("root", "skill_id").alias("pool_id"),
            null_to_zero("queues").alias("queues"),
        )
    )
    pool_sizes = pool_members.groupBy("pool_id").agg(
        F.count("*").alias("pool_skills"), F.sum("queues").alias("pool_queues")
    )
    return join_lookup(pool_members, pool_sizes, "pool_id").select(
        "skill_id", "pool_id", "pool_skills", "pool_queues"
    )
