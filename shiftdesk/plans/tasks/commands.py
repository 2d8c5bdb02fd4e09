"""Classify chat commands from authorized users, build replies, and measure request wait times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE_S,
    micros_between,
    add_seconds,
)
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.ordered import build_time_ordering, with_running_aggregates
from shiftdesk.operators.relational import spread
from shiftdesk.plans.mail.rules import build_rule_lookup
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.outbox import build_chat_notifications

IGNORED = "ignored"
HELP = "help"
REQUEST = "request"
UNKNOWN = "unknown"
# Maximum delay between a request and a run for the two to be matched.
MAX_WAIT_S = 10 * MINUTE_S


def with_command(schedules: DataFrame) -> DataFrame:
    """Add the chat `command` that triggers each rule, which is its lowercased task name."""
    return schedules.withColumn("command", F.lower("task_name"))


def classify_updates(
    updates: DataFrame, rules: DataFrame, schedules: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Return one row per chat update, classified by `kind`. `command` is set only for task requests."""
    known_commands = (
        with_command(schedules)
        .select("command")
        .distinct()
        .withColumn("known", F.lit(True))
    )
    kind = (
        F.when(F.col("trusted").isNull() | F.col("command").isNull(), IGNORED)
        .when(F.col("command").contains(desk.help_word), HELP)
        .when(F.col("known"), REQUEST)
        .otherwise(UNKNOWN)
    )
    return (
        updates.withColumns(
            {"user": F.col("user_id").cast("string"), "command": F.lower("text")}
        )
        .transform(
            join_lookup,
            build_rule_lookup(rules, "chat_user", "user", "trusted"),
            "user",
            "left",
        )
        .transform(join_lookup, known_commands, "command", "left")
        .withColumn("kind", kind)
        .withColumn("command", F.when(F.col("kind") == REQUEST, F.col("command")))
        .select("update_id", "chat_id", "received_at", "kind", "command")
    )


def expand_commands_by_rule(commands: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return the commands that need a reply, expanding each request to one row per matching rule."""
    rules = with_command(schedules).select("command", "schedule_id", "task_name")
    actionable_commands = spread(commands.where(F.col("kind") != IGNORED), "update_id")
    return join_lookup(actionable_commands, rules, "command", "left").drop("command")


def build_command_replies(
    commands: DataFrame, schedules: DataFrame, help_table: str, desk: Desk = DESK
) -> DataFrame:
    """Build outbox replies to commands. Help replies attach `help_table` by name, so the list is stored only once."""
    kind = F.col("kind")
    body = (
        F.when(
            kind == HELP,
            "Send the name of a task to run it. The attached list has them all.",
        )
        .when(kind == REQUEST, F.format_string("%s is queued.", "task_name"))
        .otherwise(f'No task has that name. Send "{desk.help_word}" for a list.')
    )
    return build_chat_notifications(
        expand_commands_by_rule(commands, schedules),
        "chat_answer",
        source_id=F.col("update_id"),
        detail_id=F.col("schedule_id"),
        recipient=F.col("chat_id"),
        body=body,
        attachments=F.when(kind == HELP, F.lit([help_table])),
    )


def get_requested_task_names(commands: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return one row per request and matching task name, including each case variant found in the rules."""
    task_names = with_command(schedules).select("command", "task_name").distinct()
    return join_lookup(commands, task_names, "command").select(
        "update_id", "task_name", "received_at"
    )


def with_wait_times(
    requests: DataFrame, runs: DataFrame, max_wait_s: int = MAX_WAIT_S
) -> DataFrame:
    """Match each request to the next run of its task within `max_wait_s`, adding `served_at` and `wait_s`.

    Requests and runs are unioned and scanned in time order to avoid a many-to-many join on frequently run tasks.
    """
    received_at = F.col("received_at")
    served_at = F.col("served_at")
    events = requests.withColumns(
        {"at": received_at, "is_run": F.lit(False)}
    ).unionByName(
        runs.select(
            "task_name", F.col("logged_at").alias("at"), F.lit(True).alias("is_run")
        ),
        allowMissingColumns=True,
    )
    latest_first = build_time_ordering(["task_name"], "at", "is_run").reversed()
    return (
        with_running_aggregates(
            events, latest_first, next_run=(F.min, F.when(F.col("is_run"), F.col("at")))
        )
        .where(~F.col("is_run"))
        .withColumn(
            "served_at",
            F.when(
                F.col("next_run") <= add_seconds(received_at, max_wait_s),
                F.col("next_run"),
            ),
        )
        .select(
            *requests.columns,
            served_at,
            (micros_between(received_at, served_at) / MICROS_PER_SECOND).alias(
                "wait_s"
            ),
        )
    )
