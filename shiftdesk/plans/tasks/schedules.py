"""Recurrence rules: the dates they cover and the times of day (slots) at which they fire.

A rule's slots form an arithmetic sequence, so their counts and positions are computed in closed form. Only
`explode_schedule_slots` produces a row per slot; in the other reports, a rule that fires every second costs no more
than one that fires every minute.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.functions.clock import (
    DAY_S,
    MINUTE_S,
    timestamp_literal,
    add_seconds,
    second_of_day,
)
from shiftdesk.functions.json_text import is_json, parse_json_fields
from shiftdesk.functions.numbers import floor_div
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import spread
from shiftdesk.plans.tasks.handlers import DONE

# Supported values of the `recurrence` column.
DAILY = "Every day"
WEEKLY = "Every week"
MONTHLY = "Every month"


def notifications_enabled(params: Column) -> Column:
    """Check whether a task's parameters are a JSON object with `"push_it": true`."""
    return parse_json_fields(params, "push_it boolean").push_it.eqNullSafe(
        True
    ) & is_json(params)


def unusable_rules(schedules: DataFrame) -> DataFrame:
    """Return the rules with an invalid start, end or frequency, with the validation error in `problem`."""
    return schedules.withColumn("problem", _rule_validation_error()).dropna(
        subset="problem"
    )


def get_timed_rules(schedules: DataFrame) -> DataFrame:
    """Return the valid rules with their daily slot count (`slots`) and the interval between slots (`step_s`).

    An end time between two steps is rounded up to the next slot, unless that slot would be at or after midnight.
    """
    start = F.col("start_s").cast("long")
    end = F.col("end_s").cast("long")
    step = F.col("step_s")
    step_count = F.least(
        floor_div(end - start + step - 1, step), floor_div(DAY_S - 1 - start, step)
    )
    return (
        schedules.where(_rule_validation_error().isNull())
        .withColumn("step_s", F.greatest(F.col("freq_s").cast("long"), F.lit(1)))
        .withColumn("slots", F.when(start < end, step_count).otherwise(0) + 1)
    )


def slot_second(slot_index: Column) -> Column:
    """Return the second of the day at which a timed rule fires for the zero-based `slot_index`."""
    return F.col("start_s") + slot_index * F.col("step_s")


def count_slots_before(second: Column) -> Column:
    """Count a timed rule's slots strictly before a second of the day. This is also the index of the next slot."""
    unclamped_count = floor_div(second - 1 - F.col("start_s"), F.col("step_s")) + 1
    return F.greatest(F.least(unclamped_count, "slots"), F.lit(0))


def slot_blocks(width_s: Column, delay_s: int = 0) -> Column:
    """Return the indices of the `width_s`-second blocks that contain a timed rule's slots, shifted by `delay_s`."""
    first_s = F.col("start_s").cast("long") + delay_s
    last_s = slot_second(F.col("slots") - 1) + delay_s
    dense_blocks = F.sequence(floor_div(first_s, width_s), floor_div(last_s, width_s))
    sparse_blocks = F.transform(
        F.sequence(first_s, last_s, "step_s"), lambda second: floor_div(second, width_s)
    )
    return F.when(F.col("step_s") <= width_s, dense_blocks).otherwise(sparse_blocks)


def explode_schedule_slots(schedules: DataFrame) -> DataFrame:
    """Explode each valid rule into one row per time of day at which it fires."""
    return (
        spread(get_timed_rules(schedules), "schedule_id")
        .withColumn(
            "slot_no", F.explode(F.sequence(F.lit(0), F.col("slots").cast("int") - 1))
        )
        .select(
            "schedule_id",
            "task_name",
            "slot_no",
            slot_second(F.col("slot_no")).cast("int").alias("slot_s"),
        )
    )


def explode_covered_dates(rules: DataFrame, date_range: DateRange) -> DataFrame:
    """Explode each rule into one row per `date` in the range that matches its recurrence."""
    day = F.col("date")
    recurrence = F.col("recurrence")
    is_covered = (
        (recurrence == DAILY)
        | (
            (recurrence == WEEKLY)
            & F.array_contains("weekdays", F.date_format(day, "EEEE"))
        )
        | (
            (recurrence == MONTHLY)
            & F.array_contains("days_of_month", F.dayofmonth(day))
        )
    )
    return rules.withColumn("date", F.explode(F.sequence(*date_range.bounds()))).where(
        is_covered
    )


def find_due_tasks(
    schedules: DataFrame,
    run_log: DataFrame,
    now: datetime,
    *,
    retry_errors: bool = False,
) -> DataFrame:
    """Return the rules with a slot today that is after their task's last run and at or before `now`.

    Multiple missed slots produce a single row. Failed runs count as runs unless `retry_errors` is set.
    """
    runs = run_log.where(
        F.col("logged_at").between(
            timestamp_literal(now.date()), timestamp_literal(now)
        )
    )
    if retry_errors:
        runs = runs.where(F.col("status") == DONE)
    last_runs = runs.groupBy("task_name").agg(
        second_of_day(F.max("logged_at")).alias("last_run_s")
    )
    served_count = F.when(F.col("last_run_s").isNull(), 0).otherwise(
        count_slots_before(F.col("last_run_s") + 1)
    )
    return (
        explode_covered_dates(
            get_timed_rules(schedules), DateRange(now.date(), now.date())
        )
        .transform(join_lookup, last_runs, "task_name", "left")
        .select(
            "schedule_id",
            "task_name",
            add_seconds(F.col("date"), F.col("last_run_s")).alias("last_run"),
            add_seconds(F.col("date"), slot_second(served_count)).alias(
                "first_slot_at"
            ),
            (
                count_slots_before(second_of_day(timestamp_literal(now)) + 1)
                - served_count
            ).alias("waiting_slots"),
        )
        .where(F.col("waiting_slots") > 0)
    )


def compute_load_profile(schedules: DataFrame, date_range: DateRange) -> DataFrame:
    """Count the scheduled starts and distinct tasks per system and minute in the date range."""
    minute_start_s = F.col("minute") * MINUTE_S
    return (
        explode_covered_dates(
            spread(get_timed_rules(schedules), "schedule_id"), date_range
        )
        .withColumn("minute", F.explode(slot_blocks(F.lit(MINUTE_S))))
        .groupBy(
            "system_name",
            add_seconds(F.col("date"), minute_start_s).alias("minute_start"),
        )
        .agg(
            F.sum(
                count_slots_before(minute_start_s + MINUTE_S)
                - count_slots_before(minute_start_s)
            ).alias("starts"),
            F.count_distinct("task_name").alias("tasks"),
        )
    )


def _rule_validation_error() -> Column:
    def is_invalid_time(col_name: str) -> Column:
        return ~F.col(col_name).between(0, DAY_S - 1).eqNullSafe(True)

    return (
        F.when(is_invalid_time("start_s"), "bad_start")
        .when(is_invalid_time("end_s"), "bad_end")
        .when(
            (F.col("start_s") < F.col("end_s"))
            & ~(F.col("freq_s") > 0).eqNullSafe(True),
            "bad_step",
        )
    )
