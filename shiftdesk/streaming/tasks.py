"""Streaming jobs that dispatch tasks and monitor their runs."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shiftdesk.dates import DateRange
from shiftdesk.functions.clock import MINUTE_S, timestamp_literal, to_event_time
from shiftdesk.plans.tasks.commands import (
    MAX_WAIT_S,
    classify_updates,
    get_requested_task_names,
    with_wait_times,
)
from shiftdesk.plans.tasks.handlers import DONE, HandlerRegistry
from shiftdesk.plans.tasks.jobs import queue_requests, record_ticks
from shiftdesk.plans.tasks.runs import (
    MIN_STREAK_FAILURES,
    find_failure_sequences,
    filter_failure_streaks,
)
from shiftdesk.plans.tasks.ticks import TickRange
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.sources.chat import parse_chat_updates
from shiftdesk.sources.tables import Source
from shiftdesk.streaming.batches import part, multiplex_streams, write_batches
from shiftdesk.streaming.clock import ArrivalClock

TICK_INTERVAL_S = 5 * MINUTE_S

LAST_SUCCESSES = Table(
    "last_successes",
    "task_name string, date date, last_done timestamp_ntz",
    "date",
    period="month",
)
FAILURE_STREAKS = Table(
    "failure_streaks",
    """task_name string, first_failed_at timestamp_ntz, last_failed_at timestamp_ntz,
    failures bigint, recovered_at timestamp_ntz""",
    dated_by="first_failed_at",
    period="month",
)
ONGOING_FAILURES = Table("ongoing_failures", FAILURE_STREAKS.schema)
REQUEST_WAITS = Table(
    "request_waits",
    "update_id bigint, task_name string, received_at timestamp_ntz, served_at timestamp_ntz, wait_s double",
    dated_by="received_at",
    period="month",
)
TIMED_UPDATES = Table("timed_updates", "update_id bigint")
RECENT_RUNS = Table("recent_runs", "task_name string, logged_at timestamp_ntz")


def keep_last_successes(
    run_log: DataFrame, warehouse: Warehouse, lateness_days: int = 2
) -> DataStreamWriter:
    """Upsert each task's latest successful run per day. A day's state expires after a `lateness_days` watermark delay."""
    latest_df = (
        run_log.where(F.col("status") == DONE)
        .withColumn("at", to_event_time(F.col("logged_at")))
        .withWatermark("at", f"{lateness_days} days")
        .groupBy("task_name", F.window("at", "1 day"))
        .agg(F.max("logged_at").alias("last_done"))
        .select("task_name", F.col("last_done").cast("date").alias("date"), "last_done")
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(LAST_SUCCESSES, materialize(batch_df), ["task_name", "date"])

    return write_batches(
        latest_df, warehouse, LAST_SUCCESSES.name, process_batch
    ).outputMode("update")


def track_failure_streaks(
    run_log: DataFrame, warehouse: Warehouse, least_failures: int = MIN_STREAK_FAILURES
) -> DataStreamWriter:
    """Upsert one row per streak of failed runs until the task recovers. Batches must arrive in event-time order.

    State is limited to one row for each task whose latest run failed.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        sequences_df = materialize(
            find_failure_sequences(batch_df, txn.read(ONGOING_FAILURES))
        )
        txn.upsert(
            FAILURE_STREAKS,
            filter_failure_streaks(sequences_df, least_failures),
            ["task_name", "first_failed_at"],
        )
        txn.replace(
            ONGOING_FAILURES, sequences_df.where(F.col("recovered_at").isNull())
        )

    return write_batches(run_log, warehouse, FAILURE_STREAKS.name, process_batch)


def time_requests(
    messages: DataFrame,
    run_log: DataFrame,
    lookups: Source,
    warehouse: Warehouse,
    desk: Desk = DESK,
    patience_s: int = MAX_WAIT_S,
) -> DataStreamWriter:
    """Upsert one row per chat request, setting `served_at` if its task runs within `patience_s` seconds.

    Each stream must be in event-time order, but either may lag the other. A pending request is rematched only until
    the run log watermark passes its deadline, and a run is buffered only until the message watermark passes it.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        polls_df = part(batch_df, "messages")
        runs_df = part(batch_df, "run_log").select("task_name", "logged_at")
        updates_df = txn.unseen(
            TIMED_UPDATES, parse_chat_updates(polls_df, desk), ["update_id"]
        )
        commands_df = materialize(
            classify_updates(
                updates_df, lookups["desk_rules"], lookups["schedules"], desk
            )
        )
        txn.append(TIMED_UPDATES, commands_df)
        new_requests_df = get_requested_task_names(commands_df, lookups["schedules"])
        requests_df = new_requests_df.union(
            _get_pending_requests(txn, patience_s).select(*new_requests_df.columns)
        )
        buffered_runs_df = runs_df.union(txn.read(RECENT_RUNS))
        waits_df = materialize(
            with_wait_times(requests_df, buffered_runs_df, patience_s)
        )
        txn.upsert(REQUEST_WAITS, waits_df, ["update_id", "task_name"])

        _advance_watermark(txn, "runs_until", runs_df, "logged_at")
        if polls_watermark := _advance_watermark(
            txn, "polls_until", polls_df, "sent_at"
        ):
            buffered_runs_df = buffered_runs_df.where(
                F.col("logged_at") >= timestamp_literal(polls_watermark)
            )
        txn.replace(RECENT_RUNS, buffered_runs_df)

    return write_batches(
        multiplex_streams(messages=messages, run_log=run_log),
        warehouse,
        REQUEST_WAITS.name,
        process_batch,
    )


def dispatch_tasks(
    messages: DataFrame,
    lookups: Source,
    warehouse: Warehouse,
    handlers: HandlerRegistry,
    clock: DataFrame | None = None,
    desk: Desk = DESK,
    tick_s: int = TICK_INTERVAL_S,
    clock_ticks: DataFrame | None = None,
    arrivals: ArrivalClock = ArrivalClock(),
) -> DataStreamWriter:
    """Run intake and handlers at every fixed-interval tick, regardless of how many ticks a batch spans.

    A request runs once, at the first tick after it was sent. A rule runs at each tick for which it has a pending slot.
    The current time comes from `clock`, a stream with the local time in `at`, or else from `clock_ticks`; with either,
    ticks continue when no messages arrive. With neither, it is the latest timestamp corroborated by `arrivals`. A
    message with a bad timestamp therefore cannot advance the clock, and a future-dated request stays queued until it
    is due. If messages arrive in event-time order, the runs are independent of batch boundaries.
    """
    if clock is None and clock_ticks is not None:
        clock = clock_ticks.select(F.col("tick_at").alias("at"))

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        queue_requests(txn, part(batch_df, "messages"), lookups, desk)
        if clock is None:
            earliest, latest = arrivals.advance(txn, part(batch_df, "messages"))
        else:
            earliest, latest = (
                part(batch_df, "times").agg(F.min("at"), F.max("at")).first()
            )
        previous_tick = (
            datetime.fromisoformat(txn.marks["last_tick"])
            if "last_tick" in txn.marks
            else None
        )
        if (
            latest
            and (
                ticks := TickRange.up_to(latest, tick_s, earliest, previous_tick)
            ).first
            <= ticks.last
        ):
            txn.marks["last_tick"] = ticks.last.isoformat()
            record_ticks(txn, lookups, ticks, handlers, desk)

    input_df = (
        multiplex_streams(messages=messages)
        if clock is None
        else multiplex_streams(messages=messages, times=clock)
    )
    return write_batches(input_df, warehouse, "task_dispatch", process_batch)


def _get_pending_requests(txn: Transaction, patience_s: int) -> DataFrame:
    """Return the unserved requests that a future run could still serve."""
    is_unserved = F.col("served_at").isNull()
    if "runs_until" not in txn.marks:
        return txn.read(REQUEST_WAITS).where(is_unserved)
    cutoff = datetime.fromisoformat(txn.marks["runs_until"]) - timedelta(
        seconds=patience_s
    )
    return txn.read(REQUEST_WAITS, DateRange(cutoff.date())).where(
        is_unserved & (F.col("received_at") >= timestamp_literal(cutoff))
    )


def _advance_watermark(
    txn: Transaction, watermark_key: str, df: DataFrame, time_col: str
) -> datetime | None:
    """Advance a watermark to the latest timestamp in `df` and return it, or None if no row has arrived yet."""
    timestamps = (
        [datetime.fromisoformat(txn.marks[watermark_key])]
        if watermark_key in txn.marks
        else []
    )
    timestamps += filter(None, df.agg(F.max(time_col)).first())
    if timestamps:
        txn.marks[watermark_key] = max(timestamps).isoformat()
    return max(timestamps, default=None)
