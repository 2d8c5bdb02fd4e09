"""Jobs that queue task requests, combine them with due rules into a work list, and run the tasks."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.functions.clock import to_inclusive_end, timestamp_literal
from shiftdesk.plans.tasks import commands
from shiftdesk.plans.tasks.handlers import HandlerRegistry, apply_handlers
from shiftdesk.plans.tasks.intake import BY_MAIL, route_mail, work_list
from shiftdesk.plans.tasks.runs import get_runs_to_notify, with_notice
from shiftdesk.plans.tasks.schedules import (
    notifications_enabled,
    find_due_tasks,
    unusable_rules,
)
from shiftdesk.plans.tasks.ticks import TickRange, find_due_rules_per_tick
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.outbox import OUTBOX, build_chat_notifications
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.sources.chat import parse_chat_updates, unreadable_polls
from shiftdesk.sources.schemas import SCHEMAS
from shiftdesk.sources.tables import Source

# CHAT_REQUESTS and MAIL_REQUESTS queue requests until intake. CHAT_LOG and CONSUMED_MAIL prevent reprocessing.
CHAT_LOG = Table(
    "chat_log",
    "update_id bigint, chat_id bigint, received_at timestamp_ntz, kind string, command string",
    stamped=True,
)
CHAT_REQUESTS = Table(
    "chat_requests", "update_id bigint, received_at timestamp_ntz, command string"
)
MAIL_REQUESTS = Table(
    "mail_requests",
    """message_id bigint, task_name string, customer string, system_name string,
    sent_at timestamp_ntz, subject string, attachment_count int, params string""",
)
CONSUMED_MAIL = Table(
    "consumed_mail",
    "message_id bigint, sent_at timestamp_ntz",
    dated_by="sent_at",
    period="month",
)
WORK_LIST = Table(
    "work_list",
    """as_of timestamp_ntz, origin string, source_id bigint,
    task_name string, customer string, system_name string, params string""",
    dated_by="as_of",
)
RUN_LOG = Table(
    "run_log",
    """origin string, source_id bigint, task_name string, logged_at timestamp_ntz, worker string, status string,
    customer string, system_name string, error_text string, notified boolean""",
    dated_by="logged_at",
)
HELP_LIST = Table("help_list", "task_name string", order=("task_name",))
UNREADABLE_POLLS = Table(
    "unreadable_polls", "message_id bigint, sent_at timestamp_ntz, body string"
)
UNUSABLE_RULES = Table("unusable_rules", f"{SCHEMAS['schedules']}, problem string")

_TASK_KEYS = ["origin", "source_id"]


def check_rules(source: Source, warehouse: Warehouse) -> None:
    """Record the invalid rules, which can never fire, with their validation errors."""
    with warehouse.update() as txn:
        txn.replace(UNUSABLE_RULES, unusable_rules(source["schedules"]))


def check_polls(source: Source, warehouse: Warehouse, desk: Desk = DESK) -> None:
    """Quarantine chat polls that are not valid JSON."""
    with warehouse.update() as txn:
        txn.append_new(
            UNREADABLE_POLLS, unreadable_polls(source["messages"], desk), ["message_id"]
        )


def queue_mail_requests(
    source: Source, warehouse: Warehouse, desk: Desk = DESK
) -> None:
    """Queue task requests from mail. Unrouted mail stays unconsumed, so a route added later can still match it."""
    with warehouse.update() as txn:
        _queue_mail(txn, source["messages"], source, desk)


def answer_chat(source: Source, warehouse: Warehouse, desk: Desk = DESK) -> None:
    """Queue task requests from chat, reply to each command once, and refresh the help list."""
    with warehouse.update() as txn:
        _queue_chat(txn, source["messages"], source, desk)
        unanswered = txn.added_since(CHAT_LOG, txn.marks.get("chat_answered", 0))
        txn.append(
            OUTBOX,
            commands.build_command_replies(
                unanswered, source["schedules"], HELP_LIST.name, desk
            ),
        )
        txn.marks["chat_answered"] = txn.number
        txn.replace(HELP_LIST, source["schedules"])


def take_in_tasks(
    source: Source, warehouse: Warehouse, as_of: datetime, desk: Desk = DESK
) -> None:
    """Write the work list for `as_of` from the unconsumed requests and the rules that are due.

    No tasks are executed. The list can be used by an external runner or by a task cycle with the same `as_of`.
    """
    with warehouse.update() as txn:
        queue_requests(txn, source["messages"], source, desk)
        _record_work_list(txn, source, as_of)


def run_task_cycle(
    source: Source,
    warehouse: Warehouse,
    as_of: datetime,
    handlers: HandlerRegistry,
    desk: Desk = DESK,
) -> None:
    """Process one tick: build the work list, run it, log the runs and queue notifications. Reruns log no duplicates."""
    with warehouse.update() as txn:
        queue_requests(txn, source["messages"], source, desk)
        _record_work_list(txn, source, as_of)
        tasks = txn.read(WORK_LIST, _single_day_span(as_of)).where(
            F.col("as_of") == timestamp_literal(as_of)
        )
        pending_tasks = txn.unseen(
            RUN_LOG,
            tasks.withColumnRenamed("as_of", "logged_at"),
            ["logged_at", *_TASK_KEYS],
        )
        _run_tasks(txn, pending_tasks, handlers, desk)


def announce_runs(source: Source, warehouse: Warehouse, desk: Desk = DESK) -> DataFrame:
    """Queue any missing chat notifications for the source's run log.

    Returns all runs with notifications enabled, including those that were already notified.
    """
    runs = materialize(
        with_notice(get_runs_to_notify(source["run_log"], source["schedules"]), desk)
    )
    with warehouse.update() as txn:
        txn.append_new(OUTBOX, _build_run_notices(runs), ["kind", "source_id"])
    return runs


def queue_requests(
    txn: Transaction, messages: DataFrame, lookups: Source, desk: Desk = DESK
) -> None:
    """Queue new mail and chat requests in a transaction. Each stays queued until the first tick after it was sent."""
    _queue_mail(txn, messages, lookups, desk)
    _queue_chat(txn, messages, lookups, desk)


def record_ticks(
    txn: Transaction,
    lookups: Source,
    ticks: TickRange,
    handlers: HandlerRegistry,
    desk: Desk = DESK,
) -> None:
    """Process a range of ticks in a transaction, writing their work lists, runs and notifications."""
    schedules = lookups["schedules"]
    mail_requests, chat_requests = _dequeue_requests(
        txn, schedules, ticks.after, to_inclusive_end(timestamp_literal(ticks.last))
    )
    due_rules = find_due_rules_per_tick(
        schedules, _read_known_runs(txn, lookups, ticks.dates), ticks
    )
    tasks = materialize(work_list(mail_requests, chat_requests, due_rules, schedules))
    txn.append(WORK_LIST, tasks)
    _run_tasks(txn, tasks.withColumnRenamed("as_of", "logged_at"), handlers, desk)


def _record_work_list(txn: Transaction, lookups: Source, as_of: datetime) -> None:
    schedules = lookups["schedules"]
    now = timestamp_literal(as_of)
    mail_requests, chat_requests = _dequeue_requests(txn, schedules, lambda _: now, now)
    due_rules = find_due_tasks(
        schedules, _read_known_runs(txn, lookups, _single_day_span(as_of)), as_of
    ).withColumn("as_of", now)
    txn.append_new(
        WORK_LIST,
        work_list(mail_requests, chat_requests, due_rules, schedules),
        ["as_of", *_TASK_KEYS],
    )


def _dequeue_requests(
    txn: Transaction,
    schedules: DataFrame,
    assign_tick: Callable[[Column], Column],
    cutoff: Column,
) -> tuple[DataFrame, DataFrame]:
    """Dequeue mail and chat requests up to `cutoff` and assign each its tick. Also refreshes `UNUSABLE_RULES`."""
    txn.replace(UNUSABLE_RULES, unusable_rules(schedules))
    sent_at = F.col("sent_at")
    received_at = F.col("received_at")
    mail_df = _dequeue(txn, MAIL_REQUESTS, sent_at <= cutoff)
    chat_df = _dequeue(txn, CHAT_REQUESTS, received_at <= cutoff)
    txn.append(CONSUMED_MAIL, mail_df)
    return mail_df.withColumn("as_of", assign_tick(sent_at)), chat_df.withColumn(
        "as_of", assign_tick(received_at)
    )


def _read_known_runs(
    txn: Transaction, lookups: Source, date_range: DateRange
) -> DataFrame:
    return lookups["run_log"].unionByName(
        txn.read(RUN_LOG, date_range), allowMissingColumns=True
    )


def _run_tasks(
    txn: Transaction, tasks: DataFrame, handlers: HandlerRegistry, desk: Desk
) -> None:
    should_notify = (F.col("origin") != BY_MAIL) & notifications_enabled(
        F.col("params")
    )
    runs = materialize(
        apply_handlers(tasks.withColumn("notified", should_notify), handlers)
    )
    txn.append(RUN_LOG, runs)
    txn.append(OUTBOX, _build_run_notices(with_notice(runs.where("notified"), desk)))


def _dequeue(txn: Transaction, queue: Table, condition: Column) -> DataFrame:
    """Remove and return the queued requests that match `condition`, so later ticks do not reread them."""
    requests = txn.read(queue)
    txn.replace(queue, requests.where(~condition))
    return requests.where(condition)


def _queue_mail(
    txn: Transaction, messages: DataFrame, lookups: Source, desk: Desk
) -> None:
    requests = txn.unseen(
        CONSUMED_MAIL, route_mail(messages, lookups["desk_rules"], desk), ["message_id"]
    )
    txn.append_new(MAIL_REQUESTS, requests, ["message_id"])


def _queue_chat(
    txn: Transaction, messages: DataFrame, lookups: Source, desk: Desk
) -> None:
    """Log new chat updates and queue their task requests.

    Each update is processed once, so adding a rule or user later does not trigger old commands.
    """
    classified = commands.classify_updates(
        parse_chat_updates(messages, desk),
        lookups["desk_rules"],
        lookups["schedules"],
        desk,
    )
    new_updates = materialize(txn.unseen(CHAT_LOG, classified, ["update_id"]))
    txn.append(CHAT_LOG, new_updates)
    txn.append(CHAT_REQUESTS, new_updates.where(F.col("kind") == commands.REQUEST))
    txn.append_new(UNREADABLE_POLLS, unreadable_polls(messages, desk), ["message_id"])


def _build_run_notices(runs: DataFrame) -> DataFrame:
    return build_chat_notifications(
        runs,
        "task_result",
        source_id=runs.run_id,
        recipient=runs.recipient,
        body=runs.body,
    )


def _single_day_span(timestamp: datetime) -> DateRange:
    return DateRange(timestamp.date(), timestamp.date())
