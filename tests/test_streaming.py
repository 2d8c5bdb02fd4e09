"""Streaming job tests. Jobs restart for each batch and replay one after a simulated crash. All input is synthetic."""

import random
from datetime import timedelta
from functools import partial
from itertools import pairwise, starmap
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shiftdesk.plans.mail.jobs import LANDED_MESSAGES, NEW_TICKETS, TRIAGE_LOG
from shiftdesk.plans.tasks.handlers import DRY_RUN
from shiftdesk.plans.tasks.jobs import MAIL_REQUESTS, RUN_LOG
from shiftdesk.plans.tickets.archive import TICKET_ARCHIVE
from shiftdesk.plans.tickets.jobs import TICKET_CHANGES
from shiftdesk.plans.workbooks.jobs import WORKBOOK_REJECTS, read_loaded_rows
from shiftdesk.sinks.outbox import OUTBOX
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.streaming import calls, desk, tasks, workbooks
from shiftdesk.streaming.batches import drain
from shiftdesk.streaming.clock import ArrivalClock
from tests.support import one_by_one, samples
from tests.support.frames import (
    FileStreamSource,
    InMemorySource,
    at,
    day,
    sort_rows,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import (
    BRIDGE,
    RULES,
    make_archived_ticket,
    make_queue_fact,
    make_staff_cells,
    link,
    mail,
    poll,
    rule,
    run,
    sheet,
    make_snapshot,
)


@pytest.fixture
def feed(tmp_path):
    return lambda name: FileStreamSource(tmp_path, name)


def drain_with_crash(job, published=True):
    """Crash the job just after its batch is published (just before if `published` is false), then restart it."""
    original_publish = Transaction.publish

    def failing_publish(transaction):
        if published:
            original_publish(transaction)
        raise RuntimeError("made-up crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up crash"
    ):
        patch.setattr(Transaction, "publish", failing_publish)
        drain(job)
    drain(job)


def run_batches_with_crash(job, source, *batches):
    for batch_index, rows in enumerate(batches):
        source.add(rows)
        (drain_with_crash if batch_index == 1 else drain)(job)


def borne_out(*messages):
    """Follow each message with two filler messages that confirm its timestamp for the arrival clock."""
    return [
        message
        for row in messages
        for message in (
            row,
            *(
                mail(row["message_id"] + n, sent_at=str(row["sent_at"]), folder="Junk")
                for n in (1, 2)
            ),
        )
    ]


def read_state_store(warehouse, query_name):
    return warehouse.spark.read.format("statestore").load(
        f"{warehouse.root.path}/_checkpoints/{query_name}"
    )


@pytest.mark.parametrize("published", [True, False])
def test_messages_are_ingested_exactly_once(warehouse, feed, published):
    messages = feed("messages")
    job = desk.land_messages(messages.stream, warehouse)
    messages.add([mail(1), mail(1)])
    drain(job)
    messages.add([mail(1), mail(2, sent_at="2020-01-01")])
    drain_with_crash(job, published)
    drain(job)
    assert lookup(warehouse.read(LANDED_MESSAGES), "message_id", "batch_no") == {
        1: 0,
        2: 1,
    }
    assert len(list(messages.path.iterdir())) == 2


def test_late_arriving_facts_update_existing_totals(warehouse, feed):
    facts = feed("fact_queue")
    job = calls.keep_call_totals(
        facts.stream,
        InMemorySource(queue_skills=[link()], bridge_time_zone=BRIDGE),
        warehouse,
    )
    run_batches_with_crash(
        job,
        facts,
        [make_queue_fact(27), make_queue_fact(29)],
        [make_queue_fact(31, answered=2)] * 2,
        [make_queue_fact(27, answered=1, talk_s=5)],
    )
    totals = lookup(
        warehouse.read(calls.CALL_TOTALS), F.day("local_date"), "answered", "talk_s"
    )
    assert totals == {27: (1, 5), 29: (None, 0), 31: (4, 0)}


def test_service_alert_is_evaluated_once_on_window_close(warehouse, feed):
    def make_interval_fact(interval_id, in_target, loaded_at):
        return make_queue_fact(
            30,
            interval_id,
            offered=50,
            overflow_in=0,
            answered_in_target=in_target,
            loaded_at=at(loaded_at),
        )

    facts, ticks = feed("fact_queue"), feed("run_log")
    clock_df = ticks.stream.select(F.col("logged_at").alias("at"))
    job = calls.raise_service_alerts(
        facts.stream, InMemorySource(bridge_time_zone=BRIDGE), warehouse, clock_df
    )
    late_fact = make_interval_fact(0, 50, "2025-01-30 06:00:01")
    on_time_fact = make_interval_fact(1, 50, "2025-01-30 06:30")
    run_batches_with_crash(
        job,
        facts,
        [make_interval_fact(0, 10, "2025-01-30 00:35")],
        [late_fact, on_time_fact],
    )
    assert warehouse.read(calls.SERVICE_ALERTS).count() == 0
    ticks.add([run("2025-01-31")])
    drain_with_crash(job)
    assert collect_sorted_rows(warehouse.read(calls.SERVICE_ALERTS)) == [
        (1, at("2025-01-29 22:30"), 50, 10, 0.2)
    ]
    assert (
        read_state_store(warehouse, calls.SERVICE_ALERTS.name)
        .where("key.queue_id = 1")
        .count()
        == 0
    )


def test_last_successes_accept_late_rows_and_evict_old_state(warehouse, feed):
    log = feed("run_log")
    run_batches_with_crash(
        tasks.keep_last_successes(log.stream, warehouse),
        log,
        [
            run("1900-01-01"),
            run("2025-01-10 08:00"),
            run("2025-01-11 00:00"),
            run("2025-01-12 23:59:59.5"),
        ],
        [
            run("2025-01-10 23:59:59.5"),
            run("2025-01-11 09:00", "Error"),
            run("2025-01-12 01:00"),
        ],
        [run("2025-01-20 10:00")],
    )
    times = [
        "1900-01-01",
        "2025-01-10 23:59:59.5",
        "2025-01-11 00:00",
        "2025-01-12 23:59:59.5",
        "2025-01-20 10:00",
    ]
    assert collect_sorted_rows(warehouse.read(tasks.LAST_SUCCESSES)) == [
        ("Load", at(time).date(), at(time)) for time in times
    ]
    assert read_state_store(warehouse, tasks.LAST_SUCCESSES.name).count() == 1


def test_failure_streak_spans_batches_until_task_recovers(warehouse, feed):
    log = feed("run_log")
    run_batches_with_crash(
        tasks.track_failure_streaks(log.stream, warehouse),
        log,
        [run("2025-01-30", "Error"), run("2025-01-31", "Error"), run("2025-01-31")],
        [run("2025-02-01", "Error")],
        [
            run("2025-02-02", "Error"),
            run("2025-02-03"),
            *(run(f"2025-02-0{n}", "Error") for n in (4, 5, 6)),
        ],
    )
    assert collect_sorted_rows(warehouse.read(tasks.FAILURE_STREAKS)) == [
        ("Load", at("2025-01-30"), at("2025-02-02"), 4, at("2025-02-03")),
        ("Load", at("2025-02-04"), at("2025-02-06"), 3, None),
    ]


@pytest.mark.parametrize("runs_first", [True, False])
def test_request_wait_times_are_independent_of_stream_arrival_order(
    warehouse, feed, runs_first
):
    messages, log = feed("messages"), feed("run_log")
    lookups = InMemorySource(desk_rules=RULES, schedules=[rule(1), rule(2)])
    job = tasks.time_requests(messages.stream, log.stream, lookups, warehouse)
    later_polls = [
        poll(2, {1: "load", 2: "load"}, "2025-01-10 10:00"),
        poll(3, {3: "load"}, "2025-01-10 11:00"),
    ]
    inputs = [
        (messages, [poll(1, {1: "load"})], later_polls),
        (
            log,
            [run("2025-01-10 09:00"), run("2025-01-10 09:01")],
            [run("2025-01-10 10:10"), run("2025-01-10 11:11")],
        ),
    ]
    for source, *batches in reversed(inputs) if runs_first else inputs:
        run_batches_with_crash(job, source, *batches)
    assert lookup(warehouse.read(tasks.REQUEST_WAITS), "update_id", "wait_s") == {
        1: 0.0,
        2: 600.0,
        3: None,
    }
    assert collect_sorted_rows(warehouse.read(tasks.RECENT_RUNS)) == [
        ("Load", at("2025-01-10 11:11"))
    ]


def test_each_tick_consumes_new_requests_and_accounts_for_previous_runs(
    warehouse, feed
):
    messages = feed("messages")
    request = mail(1, "outage", sent_at="2025-01-10 09:10", folder="Reports")
    run_batches_with_crash(
        tasks.dispatch_tasks(
            messages.stream,
            InMemorySource(desk_rules=RULES, schedules=[rule(5)]),
            warehouse,
            DRY_RUN,
        ),
        messages,
        borne_out(request),
        borne_out(request, poll(4, {1: "load"}, "2025-01-10 09:20")),
        borne_out(poll(7, {1: "load"}, "2025-01-10 10:30")),
    )
    runs = collect_sorted_rows(warehouse.read(RUN_LOG), F.minute("logged_at"), "origin")
    assert runs == [(0, "schedule"), (10, "schedule"), (15, "mail"), (25, "chat")]


@pytest.mark.parametrize("batches", [1, 3, 7])
def test_one_week_backlog_processes_every_tick_regardless_of_batching(
    warehouse, feed, batches
):
    days = [at("2025-01-06") + timedelta(offset) for offset in range(7)]
    rules = [
        rule(1, "Daily", 30_000, 0),
        rule(2, "Late", 86_000, 0),
        rule(3, "Often", 100, 9_000, 700),
    ]
    rules.append(
        rule(
            4,
            "Often",
            0,
            80_000,
            20_000,
            recurrence="Every week",
            weekdays=["Monday", "Friday"],
        )
    )
    slot_offsets_s = {
        1: [30_000],
        2: [86_000],
        3: range(100, 9_700, 700),
        4: range(0, 80_001, 20_000),
    }
    slots = {
        (rule_id, schedule["task_name"]): [
            date + timedelta(seconds=s)
            for date in dates
            for s in slot_offsets_s[rule_id]
        ]
        for rule_id, (schedule, dates) in enumerate(
            zip(rules, [days, days, days, days[::4]]), start=1
        )
    }
    external_runs = [
        ("Daily", at("2025-01-08 08:21")),
        ("Daily", at("2025-01-09 08:19:59.5")),
    ]
    requests = [
        mail(3 * n, "outage", sent_at=f"{date:%F} 09:10", folder="Reports")
        for n, date in enumerate(days)
    ]
    log = [run(str(time), task_name=task) for task, time in external_runs]
    messages = feed("messages")
    lookups = InMemorySource(desk_rules=RULES, schedules=rules, run_log=log)
    job = tasks.dispatch_tasks(
        messages.stream, lookups, warehouse, DRY_RUN, tick_s=1_800
    )
    for batch in range(batches):
        messages.add(
            borne_out(*requests[7 * batch // batches : 7 * (batch + 1) // batches])
        )
        drain(job)
    ticks = [
        at("2025-01-06 09:00") + timedelta(minutes=30 * i) for i in range(6 * 48 + 1)
    ]
    runs_df = warehouse.read(RUN_LOG).select("source_id", "logged_at", "origin")
    expected = one_by_one.simulate_scheduled_runs(slots, external_runs, ticks)
    assert (
        collect_sorted_rows(runs_df.where("origin = 'schedule'").drop("origin"))
        == expected
    )
    assert collect_sorted_rows(runs_df.where("origin = 'mail'").drop("origin")) == list(
        zip(range(0, 21, 3), ticks[1::48])
    )


def test_early_request_is_deferred_until_first_clock_tick(warehouse, feed):
    messages = feed("messages")
    ticks = feed("run_log")
    clock_df = ticks.stream.select(F.col("logged_at").alias("at"))
    job = tasks.dispatch_tasks(
        messages.stream, InMemorySource(desk_rules=RULES), warehouse, DRY_RUN, clock_df
    )
    run_batches_with_crash(job, messages, [mail(1, "outage", folder="Reports")])
    run_batches_with_crash(job, ticks, [run("2025-01-10 12:00")])
    assert collect_sorted_rows(warehouse.read(RUN_LOG), "source_id", "logged_at") == [
        (1, at("2025-01-10 12:00"))
    ]


@pytest.mark.parametrize(
    "wrong", ["1900-01-01", "2024-01-10", "2026-01-10", "9999-12-31"]
)
def test_arrival_clock_ignores_up_to_two_outlier_timestamps_at_any_position(wrong):
    timestamps = [at("2025-01-10 09:00") + timedelta(minutes=7 * i) for i in range(9)]
    clock = ArrivalClock()
    for position in range(len(timestamps) + 1):
        for count in (1, 2):
            assert (
                clock.borne_out(
                    [
                        *timestamps[:position],
                        *[at(wrong)] * count,
                        *timestamps[position:],
                    ]
                )
                == timestamps[:-2]
            )


def test_arrival_clock_handles_late_mail_clock_skew_and_long_gaps():
    def get_max_confirmed_hour(*hours):
        start = at("2025-01-10")
        times = ArrivalClock().borne_out(
            [start + timedelta(hours=hour) for hour in hours]
        )
        return (max(times) - start) / timedelta(hours=1)

    assert get_max_confirmed_hour(1, 2, -70, 3, 4) == 2
    assert get_max_confirmed_hour(1, 2, 3, 9) == 2
    assert get_max_confirmed_hour(1, 9, 9, 9, 2, 3, 4) == 2
    assert get_max_confirmed_hour(1, 2, 3, 900, 901, 902) == 900


def test_outlier_timestamp_does_not_add_runs_or_block_later_ticks(warehouse, feed):
    messages = feed("messages")
    make_request = partial(mail, subject="outage", folder="Reports")
    job = tasks.dispatch_tasks(
        messages.stream,
        InMemorySource(desk_rules=RULES, schedules=[rule(5)]),
        warehouse,
        DRY_RUN,
    )
    initial_messages = [
        mail(1, sent_at="1999-01-01"),
        *borne_out(make_request(2, sent_at="2025-01-10 09:10")),
    ]
    future_requests = [
        make_request(5, sent_at="2025-01-10 10:20"),
        make_request(6, sent_at="2026-01-10"),
    ]
    run_batches_with_crash(
        job,
        messages,
        initial_messages + future_requests,
        borne_out(mail(7, sent_at="2025-01-10 11:00")),
    )
    runs = collect_sorted_rows(warehouse.read(RUN_LOG), "logged_at", "source_id")
    source_id_by_time = {"09:10": 5, "09:15": 2, "10:00": 5, "10:25": 5, "11:00": 5}
    assert runs == [
        (at(f"2025-01-10 {time}"), source_id)
        for time, source_id in source_id_by_time.items()
    ]
    assert collect_sorted_rows(warehouse.read(MAIL_REQUESTS), "message_id") == [(6,)]


def test_clock_ticks_advance_independently_of_messages(warehouse, feed):
    messages = feed("messages")
    ticks = feed("clock_ticks")
    lookups = InMemorySource(schedules=[rule(5)])
    messages.add(borne_out(mail(1, sent_at="2026-01-10")))
    ticks.add([(1, at("2025-01-10 09:00")), (2, at("2025-01-10 10:03:59.5"))])
    drain(
        tasks.dispatch_tasks(
            messages.stream, lookups, warehouse, DRY_RUN, clock_ticks=ticks.stream
        )
    )
    assert collect_sorted_rows(warehouse.read(RUN_LOG), "logged_at") == [
        (at("2025-01-10 09:00"),),
        (at("2025-01-10 10:00"),),
    ]


def test_multi_cycle_triage_matches_sequential_reference(warehouse, feed):
    rng = random.Random(4)
    start = at("2025-01-10 09:00")
    prefixes = ["", "RE: ", "RRE:E:", "RRRE:E:E:", "RRRRE:E:E:E:"]
    mails = [
        mail(
            n,
            rng.choice(prefixes) + rng.choice("abcdefghijkl"),
            rng.choice(["report report", "hi"]),
            str(time),
        )
        for n in range(200)
        for time in [start + timedelta(seconds=rng.randrange(3_600))]
    ]
    messages = feed("messages")
    job = desk.triage_mail(messages.stream, InMemorySource(desk_rules=RULES), warehouse)
    run_batches_with_crash(
        job,
        messages,
        *(
            [row for row in mails if row["sent_at"].minute // 30 == half]
            for half in (0, 1)
        ),
    )
    outcomes = {"report report": "new_ticket", "hi": "low_score"}
    expected = one_by_one.triage_in_cycles(
        (
            row["message_id"],
            row["sent_at"],
            one_by_one.clean_subject(row["subject"]),
            outcomes[row["body"]],
        )
        for row in mails
    )
    assert (
        lookup(warehouse.read(TRIAGE_LOG), "message_id", "outcome", "opened_by")
        == expected
    )
    assert warehouse.read(NEW_TICKETS).count() == list(expected.values()).count(
        ("new_ticket", None)
    )


def test_batched_change_detection_matches_per_snapshot_sync(warehouse, feed):
    rng, digests = random.Random(5), {
        "": "",
        "#S a": "Bo: #S a\n",
        "#S b": "Bo: #S b\n",
    }
    archived_states = {
        f"T{n}": set(rng.choices([None, *digests.values()], k=1 + n % 2))
        for n in range(25)
    }
    archive = [
        make_archived_ticket(ticket, comments=state)
        for ticket, states in archived_states.items()
        for state in states
    ]
    statuses = ["Open"] * 12 + ["Done", "Closed", None]
    rows = [
        (
            n,
            f"T{rng.randrange(27)}",
            f"2025-01-{10 + n // 30 + rng.randrange(3)}",
            rng.choice(statuses),
            comment,
        )
        for n, comment in enumerate(rng.choices(list(digests), k=300))
    ]
    issues = feed("issues")
    job = desk.follow_tickets(
        issues.stream,
        InMemorySource(ticket_archive=[*archive, make_archived_ticket("T25", "Done")]),
        warehouse,
    )
    run_batches_with_crash(
        job,
        issues,
        *(
            [make_snapshot(*row[:4], says=row[4:]) for row in batch]
            for batch in (rows[:140], rows[140:])
        ),
    )
    expected = one_by_one.find_changed_snapshots(
        archived_states, [(*row[:4], digests[row[4]]) for row in rows]
    )
    assert (
        list(lookup(warehouse.read(TICKET_CHANGES), "snapshot_id", "ticket_id"))
        == expected
    )
    assert list(lookup(warehouse.read(OUTBOX), "detail_id", "source_id")) == expected


def test_reply_opens_new_ticket_starting_one_cycle_after_tracker_closes_original(
    warehouse, feed
):
    messages = feed("messages")
    tracker = feed("mail_issues")
    lookups = InMemorySource(desk_rules=RULES)
    job = desk.run_service_desk(
        messages.stream,
        feed("issues").stream,
        lookups,
        warehouse,
        mail_issues=tracker.stream,
    )
    messages.add([mail(1)])
    drain(job)
    assert collect_sorted_rows(warehouse.read(TICKET_ARCHIVE), "ticket_id") == [
        ("BI-MAIL-1",)
    ]
    lookups.rows["desk_rules"] = [*RULES, (9, "lexicon", "again", 12)]
    status_by_time = {"2025-01-10 09:45": "Open", "2025-01-10 10:00": "Done"}
    tracker.add(
        make_snapshot(
            snapshot_id, "BI-77", time, status, [f"#S {status}"], summary="Figures"
        )
        | {"message_id": 1}
        for snapshot_id, (time, status) in enumerate(status_by_time.items())
    )
    reply_times = {2: "09:30", 3: "10:04:59", 4: "10:05", 5: "10:10"}
    messages.add(
        [
            mail(message_id, "RE: Figures", "again", f"2025-01-10 {time}")
            for message_id, time in reply_times.items()
        ]
    )
    drain_with_crash(job)
    replies = lookup(warehouse.read(TRIAGE_LOG), "message_id", "reply_to")
    assert replies == {1: None, 2: "BI-77", 3: "BI-77", 4: None, 5: "BI-MAIL-4"}
    assert lookup(warehouse.read(TICKET_ARCHIVE), "ticket_id", "status") == {
        "BI-77": "Done",
        "BI-MAIL-4": "Open",
    }
    updates = collect_sorted_rows(
        warehouse.read(OUTBOX).where("kind = 'update'"),
        "ticket_id",
        "recipient",
        "cycle_start",
    )
    assert updates == [
        ("BI-77", "ann@corp.example", at(time)) for time in status_by_time
    ]
    assert warehouse.read(OUTBOX).count() == 9


def test_service_desk_matches_sequential_reference_regardless_of_batching(
    spark, tmp_path
):
    def get_cycle_start(cycle):
        return at("2025-01-10") + timedelta(minutes=5 * cycle)

    def make_snapshots(rows, cycles=range(-9, 200)):
        return [
            make_snapshot(
                n,
                ticket,
                str(get_cycle_start(cycle)),
                status,
                [comment],
                summary=summary,
            )
            | {"message_id": message_id}
            for cycle, n, ticket, message_id, status, summary, comment in rows
            if cycle in cycles
        ]

    rng = random.Random(6)
    archive = {"T0": "a", "T1": "b", "BI-5": "b"}
    requester = "ann@corp.example"
    subjects = [
        prefix + letter for prefix in ("", "", "RE: ", "RRE:E:") for letter in "abcdef"
    ]
    mails = [
        (rng.randrange(90), n, rng.choice(subjects), rng.random() < 0.7)
        for n in range(240)
    ]
    tracker_tickets = [(ticket, 20 * n, None) for n, ticket in enumerate(archive)]
    tracker_tickets += [(f"BI-{n}", *rng.choice(mails)[:2]) for n in range(900)]
    mail_issue_rows = [
        (
            cycle + delay,
            4 * n + step,
            ticket,
            linked_message_id,
            status,
            summary,
            f"#S {step // 2}",
        )
        for n, (ticket, cycle, message_id) in enumerate(tracker_tickets)
        for step, delay in enumerate(sorted(rng.choices(range(-2, 9), k=4)))
        for linked_message_id in rng.choices(
            [message_id, None, rng.randrange(240)], [27, 2, 1]
        )
        for status in [
            "Open" if step < 2 else rng.choice(["Done"] * 30 + ["Closed", None])
        ]
        for summary in [
            (
                rng.choice("abcdef")
                if message_id is None or rng.random() < 0.2
                else mails[message_id][2][-1]
            )
        ]
    ]
    # `issues` reuses some snapshot IDs from `mail_issues`, for the same ticket and timestamp or for another ticket.
    issue_rows = [
        (*row[:2], rng.choice([row[2], "T1"]), None, "Open", row[5], "#S other")
        for row in mail_issue_rows[::7]
    ]
    ordered_rows = sorted(issue_rows + mail_issue_rows, key=lambda row: row[:2])
    expected_notifications, expected_tickets = one_by_one.service_desk(
        [
            (ticket, "Open", summary, (None, ""), requester)
            for ticket, summary in archive.items()
        ],
        [
            (
                get_cycle_start(cycle),
                n,
                one_by_one.clean_subject(subject),
                accepted,
                requester,
            )
            for cycle, n, subject, accepted in mails
        ],
        [
            (get_cycle_start(row[0]), *row[1:3], *row[4:6], (None, row[6]))
            for row in ordered_rows
        ],
        one_by_one.resolve_tracker_ids((row[1:4] for row in mail_issue_rows), archive),
    )
    assert len(expected_tickets) > 40
    archived_tickets = [
        make_archived_ticket(ticket, summary=summary)
        for ticket, summary in archive.items()
    ]
    lookups = InMemorySource(
        desk_rules=RULES,
        ticket_archive=archived_tickets,
        mail_issues=make_snapshots(mail_issue_rows),
    )
    outboxes = []
    for batch_bounds in ([-9, 200], [-9, 31, 58, 200]):
        warehouse, input_dir = Warehouse.scratch(spark), tmp_path / str(
            len(batch_bounds)
        )
        messages, issues, tracker = (
            FileStreamSource(input_dir, name)
            for name in ("messages", "issues", "mail_issues")
        )
        job = desk.run_service_desk(
            messages.stream,
            issues.stream,
            lookups,
            warehouse,
            mail_issues=tracker.stream,
        )
        for cycles in starmap(range, pairwise(batch_bounds)):
            messages.add(
                mail(
                    n, subject, "report report" * accepted, str(get_cycle_start(cycle))
                )
                for cycle, n, subject, accepted in mails
                if cycle in cycles
            )
            issues.add(make_snapshots(issue_rows, cycles))
            tracker.add(make_snapshots(mail_issue_rows, cycles))
            drain(job)
        outbox_df = warehouse.read(OUTBOX)
        assert collect_sorted_rows(
            outbox_df, *one_by_one.NOTIFICATION_COLUMNS
        ) == sort_rows(expected_notifications)
        actual_tickets = collect_sorted_rows(
            warehouse.read(TICKET_ARCHIVE), "ticket_id", "status", "summary"
        )
        assert actual_tickets == sort_rows(row[:3] for row in expected_tickets)
        outboxes.append(collect_sorted_rows(outbox_df))
    assert outboxes[0] == outboxes[1]


def test_later_sheet_batches_overwrite_matching_rows(warehouse, feed):
    sheet_rows = feed("sheet_rows")
    first_batch = sheet(
        "a",
        make_staff_cells(["A", "2024-12-31", "P", "C"], ["A", "2025-01-01", "P", "C"]),
    )
    run_batches_with_crash(
        workbooks.load_sheets(sheet_rows.stream, warehouse),
        sheet_rows,
        first_batch,
        sheet("b", make_staff_cells(["A", "2025-01-01", "P", "C"])),
    )
    file_by_date = lookup(read_loaded_rows(warehouse.latest()), "date", "file_path")
    assert file_by_date == {day("2024-12-31"): "a", day("2025-01-01"): "b"}


def test_drop_folder_loads_workbooks_in_arrival_order(warehouse, tmp_path):
    drop_dir = Path(tmp_path, "drop")
    drop_dir.mkdir()
    job = workbooks.watch_drop_folder(str(drop_dir), warehouse)
    for name, hours in {"b.xlsx": "1", "a.xlsx": "2"}.items():
        staff_xml = samples.make_sheet_xml(
            make_staff_cells(["A", "2025-01-01", "P", "C", hours])
        )
        (drop_dir / name).write_bytes(samples.make_workbook({"staff": staff_xml}))
        drain(job)
    assert collect_sorted_rows(
        read_loaded_rows(warehouse.latest()), F.col("measures")[0]
    ) == [(2.0,)]


def test_drop_folder_loads_hidden_and_initially_empty_files(warehouse, tmp_path):
    def make_staff_workbook(site):
        return samples.make_workbook(
            {
                "staff": samples.make_sheet_xml(
                    make_staff_cells([site, "2025-01-01", "P", "C"])
                )
            }
        )

    drop_dir = Path(tmp_path, "drop")
    drop_dir.mkdir()
    job = workbooks.watch_drop_folder(str(drop_dir), warehouse)
    (drop_dir / "upload.xlsx").touch()
    drain(job)
    assert collect_sorted_rows(warehouse.read(WORKBOOK_REJECTS), "problem") == [
        ("unreadable_file: the file is empty",)
    ]
    (drop_dir / "upload.xlsx").write_bytes(make_staff_workbook("A"))
    (drop_dir / "_north.xlsx").write_bytes(make_staff_workbook("B"))
    drain(job)
    assert collect_sorted_rows(
        read_loaded_rows(warehouse.latest()), F.col("scope_keys")[0]
    ) == [("A",), ("B",)]
    listing_before = warehouse.latest().listing()
    drain(job)
    assert warehouse.latest().listing() == listing_before
