"""Entry points that run task jobs and reports against a folder of source tables."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from shiftdesk.dates import DateRange
from shiftdesk.plans.tasks import commands, jobs, runs, schedules
from shiftdesk.plans.tasks.handlers import DRY_RUN
from shiftdesk.session import materialize
from shiftdesk.settings import REPORT_TIME
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.chat import parse_chat_updates, get_latest_update
from shiftdesk.sources.tables import FileSource

# Default date ranges for the schedule reports, relative to the report date.
THIS_MONTH = DateRange(date(2025, 1, 1), date(2025, 1, 31))
THIS_QUARTER = DateRange(date(2025, 1, 1), date(2025, 3, 31))
COMING_WEEK = DateRange(date(2025, 2, 1), date(2025, 2, 7))


def task_intake(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Write and return the work list of tasks requested by mail or chat or due by schedule."""
    warehouse = Warehouse.scratch(spark)
    jobs.take_in_tasks(FileSource(spark, folder), warehouse, as_of)
    return warehouse.read(jobs.WORK_LIST).drop("as_of", "params")


def task_run_cycle(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME
) -> DataFrame:
    """Return the run log of a single dry-run tick, which validates tasks without executing them."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_task_cycle(FileSource(spark, folder), warehouse, as_of, DRY_RUN)
    return warehouse.read(jobs.RUN_LOG)


def mail_task_routing(spark: SparkSession, folder: str) -> DataFrame:
    """Route allowlisted mail to tasks by subject and return the queued requests."""
    warehouse = Warehouse.scratch(spark)
    jobs.queue_mail_requests(FileSource(spark, folder), warehouse)
    return warehouse.read(jobs.MAIL_REQUESTS).drop("params")


def chat_command_desk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chat commands that received a reply: task requests, help requests and unknown commands."""
    source = FileSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    jobs.answer_chat(source, warehouse)
    return commands.expand_commands_by_rule(
        warehouse.read(jobs.CHAT_LOG), source["schedules"]
    )


def task_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chat notification queued for each successful or failed run of tasks with notifications enabled."""
    notified_runs = jobs.announce_runs(
        FileSource(spark, folder), Warehouse.scratch(spark)
    )
    return notified_runs.select("task_name", "logged_at", "worker", "recipient", "body")


def chat_update_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the bot's raw poll responses into one row per chat update, quarantining malformed ones."""
    source = FileSource(spark, folder)
    jobs.check_polls(source, Warehouse.scratch(spark))
    return parse_chat_updates(source["messages"])


def latest_chat_update(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest chat update, from which polling resumes."""
    return get_latest_update(parse_chat_updates(FileSource(spark, folder)["messages"]))


def schedule_slots(spark: SparkSession, folder: str) -> DataFrame:
    """Return the times of day at which each rule fires, quarantining invalid rules."""
    source = FileSource(spark, folder)
    jobs.check_rules(source, Warehouse.scratch(spark))
    return schedules.explode_schedule_slots(source["schedules"])


def recurrence_days(
    spark: SparkSession, folder: str, date_range: DateRange = THIS_QUARTER
) -> DataFrame:
    """Return the dates covered by each daily, weekly or monthly rule."""
    rule_dates = schedules.explode_covered_dates(
        FileSource(spark, folder)["schedules"], date_range
    )
    return rule_dates.select("schedule_id", "task_name", "date")


def due_tasks(
    spark: SparkSession, folder: str, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the recurring tasks that are due, based on their rules and today's run log."""
    source = FileSource(spark, folder)
    return schedules.find_due_tasks(source["schedules"], source["run_log"], now)


def schedule_load_profile(
    spark: SparkSession, folder: str, date_range: DateRange = COMING_WEEK
) -> DataFrame:
    """Count the scheduled task starts per system and minute, by default for the coming week."""
    return schedules.compute_load_profile(
        FileSource(spark, folder)["schedules"], date_range
    )


def last_run_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest run, latest success and error count per task and day."""
    return runs.get_last_run_per_day(FileSource(spark, folder)["run_log"])


def schedule_adherence(
    spark: SparkSession, folder: str, date_range: DateRange = THIS_MONTH
) -> DataFrame:
    """Count the on-time, late and missed slots per rule and day."""
    source = FileSource(spark, folder)
    return runs.compute_schedule_adherence(
        source["schedules"], source["run_log"], date_range
    )


def failure_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each streak of three or more consecutive failures of a task, with its recovery time."""
    return runs.filter_failure_streaks(
        runs.find_failure_sequences(FileSource(spark, folder)["run_log"])
    )


def request_waits(spark: SparkSession, folder: str) -> DataFrame:
    """Return how long each chat request waited for its task to run, or null if it did not run within ten minutes."""
    source = FileSource(spark, folder)
    classified = commands.classify_updates(
        parse_chat_updates(source["messages"]),
        source["desk_rules"],
        source["schedules"],
    )
    requests = materialize(
        commands.get_requested_task_names(classified, source["schedules"])
    )
    return commands.with_wait_times(requests, source["run_log"])
