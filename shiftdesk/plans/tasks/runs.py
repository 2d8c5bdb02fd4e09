"""Run log reports: latest runs, notifications, schedule adherence and failure streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.functions.clock import DAY_S, add_seconds, second_of_day
from shiftdesk.functions.numbers import floor_div, total
from shiftdesk.functions.text import null_to_empty
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.ordered import build_time_ordering, with_running_aggregates
from shiftdesk.operators.relational import spread
from shiftdesk.plans.tasks.handlers import DONE, ERROR
from shiftdesk.plans.tasks.schedules import (
    notifications_enabled,
    explode_covered_dates,
    slot_blocks,
    slot_second,
    count_slots_before,
    get_timed_rules,
)
from shiftdesk.settings import DESK, Desk

MIN_STREAK_FAILURES = 3

_TASK_DAY_KEYS = ["task_name", "date"]


def get_last_run_per_day(run_log: DataFrame) -> DataFrame:
    """Return the latest run, latest success, and run and error counts per task and day, ignoring duplicate rows."""
    logged_at = F.col("logged_at")
    return (
        run_log.distinct()
        .groupBy("task_name", logged_at.cast("date").alias("date"))
        .agg(
            F.max(logged_at).alias("last_run"),
            F.max(F.when(F.col("status") == DONE, logged_at)).alias("last_done"),
            F.count("*").alias("runs"),
            F.count_if(F.col("status") == ERROR).alias("errors"),
        )
    )


def get_runs_to_notify(run_log: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return the distinct successful and failed runs of tasks that have notifications enabled in any rule."""
    enabled_tasks = (
        schedules.where(notifications_enabled(F.col("params")))
        .select("task_name")
        .distinct()
    )
    return join_lookup(
        run_log.where(F.col("status").isin(DONE, ERROR)), enabled_tasks, "task_name"
    ).distinct()


def with_notice(runs: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Add the `recipient` and `body` of each run's chat notification, and a `run_id` hashed from all input columns."""
    status_text = F.when(F.col("status") == DONE, " done").otherwise(
        F.concat(F.lit(" error: "), null_to_empty("error_text"))
    )
    row_json = F.to_json(
        F.array(*(F.col(name).cast("string") for name in runs.columns))
    )
    return runs.withColumns(
        {
            "run_id": F.sha2(row_json, 256),
            "recipient": F.lit(desk.chat_group),
            "body": F.concat("task_name", status_text),
        }
    )


def compute_schedule_adherence(
    schedules: DataFrame, run_log: DataFrame, date_range: DateRange, grace_s: int = 300
) -> DataFrame:
    """Count the on-time, late and missed slots per rule and day, based on the task's next run after each slot.

    A run serves all slots since the previous run. They are matched with a binned range join: each task's day is
    split into as many blocks as it has runs, and the block number is part of the join key. The cost per rule thus
    scales with the smaller of its slot count and its task's run count, even if a rule fires every second or one
    task accounts for a third of all runs.
    """
    intervals = _get_run_intervals(
        run_log.where(date_range.holds(F.col("logged_at"))), grace_s
    )
    width, block = F.col("width_s"), F.col("block")
    block_widths = intervals.select(*_TASK_DAY_KEYS, "width_s").distinct()
    blocks = F.sequence(
        floor_div(F.col("from_s"), width), floor_div(F.col("run_s"), width)
    )
    binned_intervals = (
        intervals.withColumn("block", F.explode(blocks))
        .withColumn("from_s", F.greatest("from_s", block * width))
        .withColumn("until_s", F.least(F.col("run_s") + 1, (block + 1) * width))
        .drop("width_s")
    )
    start_slot = count_slots_before(F.col("from_s"))
    end_slot = count_slots_before(F.col("until_s"))
    is_match = F.col("run_s").isNotNull() & (end_slot > start_slot)
    served_count = total(F.when(is_match, end_slot - start_slot))
    late_count = total(
        F.when(
            is_match,
            F.greatest(
                F.least(count_slots_before(F.col("on_time_from_s")), end_slot),
                start_slot,
            )
            - start_slot,
        )
    )
    return (
        explode_covered_dates(
            spread(get_timed_rules(schedules), "schedule_id"), date_range
        )
        .transform(join_lookup, block_widths, _TASK_DAY_KEYS, "left")
        .withColumn("block", F.explode(slot_blocks(F.coalesce(width, F.lit(DAY_S)))))
        .join(binned_intervals, [*_TASK_DAY_KEYS, "block"], "left")
        .groupBy("schedule_id", "date", "slots")
        .agg(
            (served_count - late_count).alias("on_time"),
            late_count.alias("late"),
            (F.col("slots") - served_count).alias("missed"),
            F.max(F.when(is_match, F.col("run_s") - slot_second(start_slot))).alias(
                "max_delay_s"
            ),
        )
    )


def _get_run_intervals(run_log: DataFrame, grace_s: int) -> DataFrame:
    """Return the interval of the day that each run serves.

    Runs are aggregated per task and second, which caps each task-day window partition at 86,400 rows.
    """
    logged_at = F.col("logged_at")
    day_window = Window.partitionBy(*_TASK_DAY_KEYS)
    round_up_s = (F.min(logged_at) > add_seconds(F.col("date"), F.col("run_s"))).cast(
        "int"
    )
    return (
        run_log.withColumns(
            {"date": logged_at.cast("date"), "run_s": second_of_day(logged_at)}
        )
        .groupBy(*_TASK_DAY_KEYS, "run_s")
        .agg((F.col("run_s") + round_up_s - grace_s).alias("on_time_from_s"))
        .withColumn(
            "from_s", F.lag("run_s", default=-1).over(day_window.orderBy("run_s")) + 1
        )
        .withColumn("width_s", F.ceil(DAY_S / F.count("*").over(day_window)))
    )


def find_failure_sequences(
    run_log: DataFrame, open_sequences: DataFrame | None = None
) -> DataFrame:
    """Find each task's sequences of consecutive failed runs, of any length. `recovered_at` is null while one is open.

    Log rows with the same task and timestamp count as one run. Failures are grouped by the next run that did not
    fail. `open_sequences` carries over the open sequences from earlier log rows, which these rows may extend or close.
    """
    logged_at = F.col("logged_at")
    is_failure = F.col("failures") > 0
    runs = (
        run_log.groupBy("task_name", "logged_at")
        .agg(F.bool_or(F.col("status") == ERROR).cast("long").alias("failures"))
        .withColumns({"first_failed_at": logged_at, "last_failed_at": logged_at})
    )
    if open_sequences is not None:
        runs = runs.union(
            open_sequences.withColumn("logged_at", F.col("last_failed_at")).select(
                *runs.columns
            )
        )
    latest_first = build_time_ordering(["task_name"], "logged_at").reversed()
    return (
        with_running_aggregates(
            runs, latest_first, recovered_at=(F.min, F.when(~is_failure, logged_at))
        )
        .where(is_failure)
        .groupBy("task_name", "recovered_at")
        .agg(
            F.min("first_failed_at").alias("first_failed_at"),
            F.max("last_failed_at").alias("last_failed_at"),
            F.sum("failures").alias("failures"),
        )
        .select(
            "task_name", "first_failed_at", "last_failed_at", "failures", "recovered_at"
        )
    )


def filter_failure_streaks(
    sequences: DataFrame, min_failures: int = MIN_STREAK_FAILURES
) -> DataFrame:
    """Keep the failure sequences with at least `min_failures` failures."""
    return sequences.where(F.col("failures") >= min_failures)
