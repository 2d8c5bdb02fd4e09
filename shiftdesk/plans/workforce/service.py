"""Call volume and service level metrics: daily totals, worst intervals and volume anomalies.

Window functions here run over one skill's half-hourly totals, so partition size is bounded by the calendar
regardless of the number of facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.functions.clock import is_weekend, week_start
from shiftdesk.functions.numbers import floor_div, safe_ratio, total
from shiftdesk.plans.workforce.intervals import service_level
from shiftdesk.plans.workforce.star import (
    LOCAL_TIME_KEY,
    MART_IDS,
    SKILL_COLUMNS,
    STORED_TIME_KEY,
    StarSchema,
)


def count_daily_calls_by_zone(queue_facts: DataFrame, bridge: DataFrame) -> DataFrame:
    """Count calls per queue, time zone and local date. An interval repeated by a DST change is one interval.

    Distinct intervals are tracked in 64-bit bitmaps, so facts are partially aggregated to days before the shuffle.
    A distinct count would shuffle every interval.
    """
    interval = F.col("local_interval").cast("long")
    daily_key = ["time_zone_code", "local_date", "queue_id"]
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(interval, 64).cast("int")
    )
    aggregations = {
        "fact_rows": F.count("*"),
        "intervals": F.bit_count(F.bit_or(bitmask)),
        "answered": total("answered"),
        "abandoned": total("abandoned"),
    }
    return (
        queue_facts.join(bridge, STORED_TIME_KEY)
        .groupBy(*daily_key, floor_div(interval, 64))
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .groupBy(*daily_key)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )


def service_rollup(star: StarSchema) -> DataFrame:
    """Roll up daily calls, service level and handle time by target skill, group, region and company."""
    rollup_level = (
        F.when(F.grouping("region_id") == 1, "all")
        .when(F.grouping("group_id") == 1, "region")
        .when(F.grouping("target_skill_id") == 1, "group")
        .otherwise("skill")
    )
    grouping_sets = [
        ["local_date", *MART_IDS[:depth]] for depth in range(len(MART_IDS) + 1)
    ]
    call_cols = ["offered", "answered", "abandoned"]
    return (
        star.call_totals(["local_date"], MART_IDS)
        .groupingSets(grouping_sets, "local_date", *MART_IDS)
        .agg(
            rollup_level.alias("level"),
            *(total(name).alias(name) for name in call_cols),
            safe_ratio(total("answered_in_target"), total("offered")).alias(
                "service_level"
            ),
            safe_ratio(
                total("talk_s") + total("after_call_s"), total("answered")
            ).alias("handle_s"),
        )
        .select(
            "local_date", "level", *MART_IDS, *call_cols, "service_level", "handle_s"
        )
    )


def find_worst_intervals(
    star: StarSchema, places: int = 5, min_offered: int = 10
) -> DataFrame:
    """Return the bottom `places` intervals by service level per skill and week, ignoring low-volume intervals."""
    rank_window = Window.partitionBy(*SKILL_COLUMNS, "week_start").orderBy(
        "service_level", F.desc("offered"), *LOCAL_TIME_KEY
    )
    return (
        service_level(star.without_day_level())
        .where(F.col("offered") >= min_offered)
        .withColumn("week_start", week_start(F.col("local_date")))
        .transform(star.dealt, *SKILL_COLUMNS, "week_start")
        .withColumn("place", F.row_number().over(rank_window))
        .where(F.col("place") <= places)
        .select(
            *SKILL_COLUMNS,
            "week_start",
            "place",
            *LOCAL_TIME_KEY,
            "offered",
            "service_level",
        )
    )


def detect_volume_anomalies(
    star: StarSchema, least_peers: int = 8, mad_threshold: float = 5
) -> DataFrame:
    """Find intervals whose volume is far from the median for the skill, time of day and day type (weekday/weekend).

    Deviation is measured in median absolute deviations (MAD), which is robust to the outliers themselves.
    """
    peer_window = Window.partitionBy(*SKILL_COLUMNS, "interval_name", "weekend")
    abs_deviation = F.abs(F.col("offered") - F.col("usual"))
    return (
        service_level(star.without_day_level())
        .dropna(subset="offered")
        .withColumn("weekend", is_weekend(F.col("local_date")))
        .transform(star.dealt, *SKILL_COLUMNS, "interval_name")
        .withColumns(
            {
                "peers": F.count("*").over(peer_window),
                "usual": F.percentile("offered", 0.5).over(peer_window),
            }
        )
        .where(F.col("peers") >= least_peers)
        .withColumn("spread", F.percentile(abs_deviation, 0.5).over(peer_window))
        .where(abs_deviation > mad_threshold * F.greatest("spread", F.lit(1.0)))
        .select(*SKILL_COLUMNS, *LOCAL_TIME_KEY, "offered", "peers", "usual", "spread")
    )


def estimate_handle_time_quantiles(
    queue_facts: DataFrame, accuracy: int = 1_000
) -> DataFrame:
    """Estimate p50, p90 and p99 of each queue's half-hourly seconds per call, with rank error up to `1 / accuracy`.

    Quantile sketches are built per task and merged, which avoids sorting the busiest queue in a single partition.
    """
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    handle_s = (F.col("talk_s") + F.col("after_call_s")) / F.col("answered")
    return (
        queue_facts.where(
            (F.col("answered") > 0)
            & F.col("talk_s").isNotNull()
            & F.col("after_call_s").isNotNull()
        )
        .groupBy("queue_id")
        .agg(
            F.count("*").alias("fact_rows"),
            F.percentile_approx(handle_s, list(quantiles.values()), accuracy).alias(
                "values"
            ),
        )
        .select(
            "queue_id",
            "fact_rows",
            *(F.col("values")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
