"""Tests for schedules, task intake and task execution. All mail and chat messages are synthetic."""

import json
import random
import sys

import duckdb
import pytest
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.plans.statements import statement
from shiftdesk.plans.tasks import jobs, runs, schedules
from shiftdesk.plans.tasks.handlers import DRY_RUN, HandlerRegistry
from shiftdesk.plans.tasks.queries import THIS_MONTH, task_run_cycle
from shiftdesk.sinks.outbox import OUTBOX
from tests.support.frames import (
    InMemorySource,
    make_arrow_table,
    assert_matches_sql,
    at,
    database,
    day,
    frame,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import RULES, mail, poll, make_raw_poll, rule, run

HOUR_S = 3_600


def test_slots_may_exceed_end_time_but_not_midnight():
    cases = {
        (1, 86_115, 300): (288, 86_101),
        (5 * HOUR_S, 23 * HOUR_S, 1): (64_801, 23 * HOUR_S),
        (10 * HOUR_S, 10 * HOUR_S, 0): (1, 10 * HOUR_S),
        (10 * HOUR_S, 10 * HOUR_S + 3_000, 1_200): (4, 11 * HOUR_S),
        (23 * HOUR_S, 86_340, 2_400): (2, 23 * HOUR_S + 2_400),
        (11 * HOUR_S, 10 * HOUR_S, None): (1, 11 * HOUR_S),
        (0, 86_399, 2**31 - 1): (1, 0),
    }
    slots = schedules.explode_schedule_slots(
        frame("schedules", [rule(n, "Load", *times) for n, times in enumerate(cases)])
    )
    slot_stats = slots.groupBy("schedule_id").agg(
        F.count("*").alias("slots"), F.max("slot_s").alias("last")
    )
    assert lookup(slot_stats, "schedule_id", "slots", "last") == dict(
        enumerate(cases.values())
    )


def test_invalid_rules_produce_no_slots_and_are_quarantined(warehouse):
    rules = [
        rule(1, start_s=None),
        rule(2, end_s=86_400),
        rule(3, freq_s=0),
        rule(4, freq_s=None),
    ]
    jobs.check_rules(InMemorySource(schedules=rules), warehouse)
    problems = lookup(warehouse.read(jobs.UNUSABLE_RULES), "schedule_id", "problem")
    assert problems == {1: "bad_start", 2: "bad_end", 3: "bad_step", 4: "bad_step"}
    assert schedules.explode_schedule_slots(frame("schedules", rules)).count() == 0


def test_recurrence_days_require_exact_match():
    rules = [
        rule(1, recurrence="Every month", days_of_month=[19, 31, 31, None]),
        rule(2, recurrence="Every week", weekdays=["monday", "Sunday"]),
        rule(3, recurrence="Every week", days_of_month=[1]),
    ]
    covered_dates = schedules.explode_covered_dates(
        frame("schedules", rules), DateRange(day("2025-01-31"), day("2025-02-28"))
    )
    assert collect_sorted_rows(covered_dates, "schedule_id", F.day("date")) == [
        (1, 19),
        (1, 31),
        (2, 2),
        (2, 9),
        (2, 16),
        (2, 23),
    ]


@pytest.mark.parametrize("retry_errors", [False, True])
def test_slot_is_pending_only_if_later_than_todays_last_run(retry_errors):
    run_log = [
        run("2025-01-10 07:00:00.5", task_name="ran"),
        run("2025-01-10 06:59:59.9", task_name="early"),
        run("2025-01-10 07:10", "Error", task_name="failed"),
        run("2025-01-09 23:59", task_name="idle"),
        run("2025-01-10 07:31", task_name="idle"),
    ]
    rules = frame(
        "schedules",
        [
            rule(*id_and_name)
            for id_and_name in enumerate(["ran", "early", "failed", "idle"])
        ],
    )
    due_tasks = schedules.find_due_tasks(
        rules,
        frame("run_log", run_log),
        at("2025-01-10 07:30"),
        retry_errors=retry_errors,
    )
    expected_retries = {"failed": 8} if retry_errors else {}
    assert (
        lookup(due_tasks, "task_name", "waiting_slots")
        == {"early": 1, "idle": 8} | expected_retries
    )


def test_schedule_adherence_matches_per_slot_reference_sql():
    rng = random.Random(3)
    first_of_month = {"recurrence": "Every month", "days_of_month": [1]}
    steps = [1, 7, 60, 300, 301, 5_000, 90_000]
    rules = [
        rule(
            n,
            "abcd"[n % 4],
            rng.randrange(3) * 300,
            80_000,
            steps[n % 7],
            **first_of_month,
        )
        for n in range(28)
    ]
    run_log = [
        run(
            f"2025-01-01 {rng.randrange(20):02}:{rng.randrange(12) * 5:02}:{second}",
            task_name=name,
        )
        for name, count in {"a": 1, "b": 30, "c": 900}.items()
        for second in rng.choices(["00", "00.000001", "59.9"], k=count)
    ]
    connection = duckdb.connect()
    connection.register("schedules", make_arrow_table("schedules", rules))
    connection.register("run_log", make_arrow_table("run_log", run_log))
    result = runs.compute_schedule_adherence(
        frame("schedules", rules), frame("run_log", run_log), THIS_MONTH
    )
    assert_matches_sql(result, connection, statement("schedule_adherence"))


def test_chat_commands_are_answered_and_queued_once(warehouse):
    texts = {1: "ОТЧЁТ", 2: "Help desk", 3: "отчёт ", 4: None}
    messages = [
        poll(1, texts),
        poll(2, {5: "отчёт"}, user=8),
        make_raw_poll(3, '{"resu'),
    ]
    rules = [rule(1, "Отчёт"), rule(2, "отчёт"), rule(3, "Help desk")]
    jobs.answer_chat(
        InMemorySource(messages=messages, desk_rules=RULES, schedules=rules), warehouse
    )
    jobs.answer_chat(
        InMemorySource(
            messages=messages, desk_rules=RULES, schedules=[*rules, rule(4, "отчёт ")]
        ),
        warehouse,
    )
    replies = collect_sorted_rows(
        warehouse.read(OUTBOX), "source_id", "detail_id", "recipient", "attachments"
    )
    assert replies == [
        ("1", 1, "70", None),
        ("1", 2, "70", None),
        ("2", None, "70", ["help_list"]),
        ("3", None, "70", None),
    ]
    assert collect_sorted_rows(
        warehouse.read(jobs.CHAT_REQUESTS), "update_id", "command"
    ) == [(1, "отчёт")]
    assert warehouse.read(jobs.HELP_LIST).count() == 4
    assert collect_sorted_rows(warehouse.read(jobs.UNREADABLE_POLLS), "message_id") == [
        (3,)
    ]


def test_mail_uses_first_matching_route_and_stays_pending_if_unmatched(warehouse):
    messages = [
        mail(
            1, "Outage, WEEKLY outage", folder="Reports", attachments=[("a", b"\0\1\2")]
        ),
        mail(2, "Roster", folder="Reports"),
        mail(
            3,
            "Outage",
            folder="Reports",
            sender_type="EX",
            sender_address="/O=X",
            sender_smtp="bo@corp.example",
        ),
    ]
    jobs.queue_mail_requests(
        InMemorySource(messages=messages, desk_rules=RULES), warehouse
    )
    jobs.queue_mail_requests(
        InMemorySource(messages=messages, desk_rules=[*RULES, (0, "route", "o", None)]),
        warehouse,
    )
    queued_df = warehouse.read(jobs.MAIL_REQUESTS)
    assert lookup(queued_df, "message_id", "task_name") == {1: "weekly outage", 2: "o"}
    assert json.loads(lookup(queued_df, "message_id", "params")[1]) == {
        "subject": "Outage, WEEKLY outage",
        "body": "report report",
        "sent_at": "2025-01-10T09:00:00.000000",
        "attachments": [{"filename": "a", "content": "AAEC"}],
    }


def test_incremental_intake_ingests_only_new_requests(warehouse):
    messages = [
        mail(1, "outage", folder="Reports"),
        mail(2, "outage", sent_at="2025-01-10 13:00", folder="Reports"),
        poll(3, {1: "load", 2: "LOAD", 3: "broken"}),
    ]
    source = InMemorySource(
        messages=messages,
        desk_rules=RULES,
        schedules=[rule(5), rule(6, "Broken", freq_s=0)],
    )
    for as_of in ("2025-01-10 12:00", "2025-01-10 12:00", "2025-01-10 14:00"):
        jobs.take_in_tasks(source, warehouse, at(as_of))
    assert collect_sorted_rows(
        warehouse.read(jobs.WORK_LIST), F.hour("as_of"), "origin", "source_id"
    ) == [
        (12, "chat", 5),
        (12, "chat", 6),
        (12, "mail", 1),
        (12, "schedule", 5),
        (14, "mail", 2),
        (14, "schedule", 5),
    ]


def test_task_cycle_isolates_handler_failures_and_is_idempotent(warehouse):
    notify_params = '{"push_it": true}'
    rules = [
        rule(1, params=notify_params),
        rule(2, "Divide", params=notify_params),
        rule(3, "Quit"),
        rule(2**60 + 1, "Unknown"),
    ]
    handlers = HandlerRegistry(
        {
            "Load": lambda *_: None,
            "Divide": lambda *_: 1 / 0,
            "Quit": lambda _, customer: sys.exit(customer),
        }
    )
    for _ in range(2):
        jobs.run_task_cycle(
            InMemorySource(schedules=rules), warehouse, at("2025-03-09 02:30"), handlers
        )
    assert collect_sorted_rows(
        warehouse.read(jobs.RUN_LOG).select("logged_at").distinct()
    ) == [(at("2025-03-09 02:30"),)]
    assert lookup(
        warehouse.read(jobs.RUN_LOG), "source_id", "status", "error_text"
    ) == {
        1: ("Done", None),
        2: ("Error", "ZeroDivisionError: division by zero"),
        3: ("Error", "SystemExit: desk"),
        2**60 + 1: ("Error", "No handler is registered for 'Unknown'."),
    }
    notifications = collect_sorted_rows(warehouse.read(OUTBOX), "body")
    assert notifications == [
        ("Divide error: ZeroDivisionError: division by zero",),
        ("Load done",),
    ]


def test_dry_run_cycle_validates_every_sample_task(spark, data_dir):
    run_log_df = task_run_cycle(spark, data_dir).select(
        "origin", "source_id", "status", "notified"
    )
    assert_matches_sql(run_log_df, database(data_dir), statement("checked_tasks"))


def test_dry_run_validates_customer_and_parameters():
    assert not any(
        DRY_RUN.error_of("Load", *task)
        for task in [(None, "a"), ("", ""), ("[3]", "a")]
    )
    assert all(
        DRY_RUN.error_of("Load", *task)
        for task in [("{}", None), ("{", "a"), ("NaN", "a")]
    )


def test_notifications_require_true_flag_in_valid_json_and_are_queued_once(warehouse):
    non_notifying_params = [
        '{"push_it": "true"}',
        '{"push_it": 1}',
        '{"push_it": true',
        '[{"push_it": true}]',
        "",
        None,
    ]
    rules = [
        rule(n, "Quiet", params=params) for n, params in enumerate(non_notifying_params)
    ]
    rules += [rule(n, params='{"a": [], "push_it": true}') for n in (10, 11)]
    run_log = [
        run("2025-01-10", task_name="Quiet"),
        run("2025-01-10", "Error"),
        run("2025-01-10", "Skipped"),
    ]
    run_log += [
        run("2025-01-10"),
        run("2025-01-10"),
        run("2025-01-10", customer="other"),
    ]
    for _ in range(2):
        jobs.announce_runs(InMemorySource(schedules=rules, run_log=run_log), warehouse)
    assert collect_sorted_rows(warehouse.read(OUTBOX), "body") == [
        ("Load done",),
        ("Load done",),
        ("Load error: ",),
    ]
