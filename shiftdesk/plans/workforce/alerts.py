"""Alerts for queues with a low service level over a sliding window. Supports both batch and streaming input."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import (
    HALF_HOUR_S,
    HOUR_S,
    from_event_time,
    add_seconds,
    to_event_time,
)
from shiftdesk.functions.numbers import total
from shiftdesk.plans.workforce.star import (
    STORED_TIME_KEY,
    add_slot_numbers,
    offered_calls,
    slot_start,
)


@dataclass(frozen=True)
class AlertRule:
    """Alert when a window has at least `least_offered` calls and less than `target_percent` are answered in target.

    Only facts loaded within `lateness_s` seconds of the start of their half-hour are counted.
    """

    target_percent: int = 60
    least_offered: int = 50
    window_s: int = 2 * HOUR_S
    lateness_s: int = 6 * HOUR_S


ALERT_RULE = AlertRule()


def get_on_time_calls(
    queue_facts: DataFrame, calendar: DataFrame, rule: AlertRule = ALERT_RULE
) -> DataFrame:
    """Return call counts for facts loaded within the allowed lateness. `at` is the half-hour's local start time."""
    interval_start = F.col("at")
    return (
        queue_facts.join(
            add_slot_numbers(calendar).withColumn("at", slot_start(F.col("slot_no"))),
            STORED_TIME_KEY,
        )
        .where(
            F.col("loaded_at").between(
                interval_start, add_seconds(interval_start, rule.lateness_s)
            )
        )
        .select(
            interval_start,
            "queue_id",
            offered_calls().alias("offered"),
            "answered_in_target",
        )
    )


def service_alerts(calls: DataFrame, rule: AlertRule = ALERT_RULE) -> DataFrame:
    """Return one row per queue and window that triggers the alert rule. Windows slide every half-hour."""
    offered = F.col("offered")
    answered_in_target = F.col("answered_in_target")
    window_start = from_event_time(F.col("window.start")).alias("window_start")
    return (
        calls.withColumn("at", to_event_time(F.col("at")))
        .withWatermark("at", f"{rule.lateness_s} seconds")
        .groupBy(
            "queue_id",
            F.window("at", f"{rule.window_s} seconds", f"{HALF_HOUR_S} seconds"),
        )
        .agg(
            F.sum(offered).alias("offered"),
            total(answered_in_target).alias("answered_in_target"),
        )
        .where(
            (offered >= rule.least_offered)
            & (answered_in_target * 100 < offered * rule.target_percent)
        )
        .select(
            "queue_id",
            window_start,
            offered,
            answered_in_target,
            (answered_in_target / offered).alias("service_level"),
        )
    )
