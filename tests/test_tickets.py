"""Tests for ticket sync and ticket reports. All tickets and comments are synthetic."""

import pytest

from shiftdesk.dates import DateRange
from shiftdesk.plans.tickets import history, jobs, times
from shiftdesk.plans.tickets.archive import TICKET_ARCHIVE, find_shadowed_tickets
from shiftdesk.plans.tickets.snapshots import get_latest_snapshots
from shiftdesk.plans.tickets.sync import find_changed_tickets
from shiftdesk.sinks.outbox import OUTBOX
from tests.support.frames import (
    InMemorySource,
    at,
    day,
    frame,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import make_archived_ticket, make_snapshot


def test_latest_snapshot_supplies_all_fields_without_timezone_conversion():
    issues = [
        make_snapshot(3, "A", "2025-01-09", assignee="late arrival"),
        make_snapshot(1, "A", assignee="tied"),
        make_snapshot(
            2,
            "A",
            created="2025-01-17T01:00:00.000+0300",
            resolutiondate="2025-02-30T01:00",
        ),
    ]
    latest_df = get_latest_snapshots(
        frame("issues", issues), ["assignee", "created", "resolutiondate"]
    )
    assert collect_sorted_rows(latest_df) == [("A", None, day("2025-01-17"), None)]


def test_digest_contains_tagged_comments_and_omits_bot_name():
    comments = [
        ("Desk Bot", "Customer writes: #Shello"),
        (None, "#SQL"),
        ("Bo", "#s private"),
        ("Bo", None),
        None,
    ]
    issues = [
        make_snapshot(1, "A") | {"comments": comments},
        make_snapshot(2, "B") | {"comments": None},
    ]
    digests = lookup(
        get_latest_snapshots(frame("issues", issues), ["comments", "tagged"]),
        "ticket_id",
        "comments",
        "tagged",
    )
    assert digests == {"A": ("Customer writes: #Shello\nNone: #SQL\n", 2), "B": ("", 0)}


def test_keeps_only_attachments_whose_reference_is_an_entire_comment():
    files = [
        ("a.png", b"1"),
        ("b.png", b"2"),
        ("c.png", b"3"),
        ("a.png", None),
        (None, b"5"),
    ]
    issues = frame(
        "issues",
        [
            make_snapshot(
                1, "A", says=["!a.png!", "[^b.png]", "see !c.png!", None], files=files
            )
        ],
    )
    assert collect_sorted_rows(
        get_latest_snapshots(issues, ["attachments"]), "attachments.attachment_no"
    ) == [([1, 2, 4],)]


def test_status_change_is_detected_only_when_status_is_watched():
    archive = frame(
        "ticket_archive",
        [
            make_archived_ticket("A"),
            make_archived_ticket("B", "Waiting", comments=None),
        ],
    )
    issues = frame(
        "issues",
        [
            make_snapshot(1, "A", status="Waiting"),
            make_snapshot(2, "B", status="Waiting"),
        ],
    )
    tickets = get_latest_snapshots(issues, ["status", "resolutiondate", "comments"])
    assert collect_sorted_rows(find_changed_tickets(archive, tickets), "ticket_id") == [
        ("B",)
    ]
    assert collect_sorted_rows(
        find_changed_tickets(archive, tickets, watched=["status"]), "ticket_id"
    ) == [("A",)]


def test_sync_replaces_all_rows_of_changed_ticket_and_queues_one_email(warehouse):
    archive = [
        make_archived_ticket("A"),
        make_archived_ticket("A", "Done"),
        make_archived_ticket("B", "Closed"),
        make_archived_ticket("B", "Closed"),
        make_archived_ticket("C"),
    ]
    issues = [
        make_snapshot(n, ticket_id, says=["#S see", "!a!"], files=[("a", b"1")])
        for n, ticket_id in enumerate("ABD")
    ]
    for _ in range(2):
        jobs.sync_tickets(
            InMemorySource(ticket_archive=archive, issues=issues), warehouse
        )
    archived_rows = collect_sorted_rows(
        warehouse.read(TICKET_ARCHIVE), "ticket_id", "comments"
    )
    assert archived_rows == [("A", "Bo: #S see\n"), ("B", ""), ("B", ""), ("C", "")]
    assert collect_sorted_rows(warehouse.read(jobs.MAIL_ATTACHMENTS)) == [
        ("A", 0, 1, "a", b"1")
    ]
    expected_body = (
        "Update on ticket: A\nID: A\nissuetype: None\nstatus: Open\nsummary: None\ndescription: None\ncreated: None\n"
        "resolutiondate: None\nassignee: None\ncustomer: ann@corp.example\ncomments: Bo:  see\n\n\n\nReporting desk"
    )
    assert collect_sorted_rows(
        warehouse.read(OUTBOX), "source_id", "detail_id", "body", "attachments"
    ) == [("A", 0, expected_body, ["a"])]


def test_single_ticket_sync_does_not_rewrite_archive_files(warehouse):
    source = InMemorySource(
        ticket_archive=[make_archived_ticket(f"T{n}") for n in range(20)]
    )
    jobs.sync_tickets(source, warehouse)
    initial_paths = warehouse.latest().paths(TICKET_ARCHIVE)
    jobs.sync_tickets(
        InMemorySource(
            issues=[make_snapshot(1, "T3", says=["#S new"]), make_snapshot(2, "T4")]
        ),
        warehouse,
    )
    assert (
        warehouse.latest().paths(TICKET_ARCHIVE) == initial_paths
        and warehouse.read(TICKET_ARCHIVE.changes).count() == 1
    )
    assert collect_sorted_rows(
        warehouse.read(TICKET_ARCHIVE).groupBy("comments").count()
    ) == [("", 19), ("Bo: #S new\n", 1)]


def test_unparseable_timestamps_are_quarantined_or_raise_in_strict_mode(warehouse):
    issues = [
        make_snapshot(1, "A", created="17.01.2025 13:05"),
        make_snapshot(2, "A", resolutiondate="soon"),
    ]
    with pytest.raises(
        times.TimeParseError, match="resolutiondate of issues row 2 is 'soon'"
    ):
        times.parse_table_times(
            InMemorySource(issues=issues), warehouse, "issues", strict=True
        )
    assert warehouse.latest().listing() == {}
    times.parse_table_times(
        InMemorySource(issues=issues[:1]), warehouse, "issues", strict=True
    )
    parsed_df = warehouse.read(times.parsed_times("issues"))
    assert collect_sorted_rows(parsed_df, "format_no", "parsed_at") == [
        (3, at("2025-01-17 13:05"))
    ]
    times.parse_table_times(InMemorySource(issues=issues), warehouse, "issues")
    assert collect_sorted_rows(warehouse.read(times.unfit_times("issues"))) == [
        ("2", "resolutiondate", "soon")
    ]


def test_reverting_to_earlier_status_starts_new_period():
    status_by_time = {
        "01:00": "Open",
        "05:00": "Open",
        "05:10": None,
        "09:00": None,
        "12:00": "Open",
    }
    issues = [
        make_snapshot(-n, "A", f"2025-01-10 {time}", status)
        for n, (time, status) in enumerate(status_by_time.items())
    ]
    periods = history.build_status_history(
        frame("issues", [*issues, make_snapshot(-9, "A", "2025-01-10 05:00", "Done")])
    )
    assert collect_sorted_rows(
        periods, "valid_from", "valid_to", "status", "snapshots"
    ) == [
        (at("2025-01-10 01:00"), at("2025-01-10 05:10"), "Open", 2),
        (at("2025-01-10 05:10"), at("2025-01-10 12:00"), None, 2),
        (at("2025-01-10 12:00"), None, "Open", 1),
    ]


def test_backlog_includes_inactive_days_and_tickets_created_before_date_range():
    issues = [
        make_snapshot(1, "A", created="2020-01-01", resolutiondate="2025-01-03"),
        make_snapshot(2, "B", created="2025-01-02", resolutiondate="2025-01-01"),
        make_snapshot(3, "C", created="2030-01-01", assignee="Bo"),
    ]
    backlog = history.compute_daily_backlog(
        frame("issues", issues), DateRange(day("2025-01-01"), day("2025-01-04"))
    )
    assert [row[2:] for row in collect_sorted_rows(backlog)] == [
        (0, 0, 1),
        (0, 0, 1),
        (0, 1, 0),
    ] + [(0, 0, 0)] * 5


def test_shadowed_tickets_flag_whether_receiver_has_same_customer():
    ticket_customers = [
        ("BI-10", "a"),
        ("BI-10", "b"),
        ("BI-10", None),
        ("BI-9", "b"),
        ("BI-8", None),
        ("BI-7", "c"),
    ]
    archive = frame(
        "ticket_archive",
        [
            make_archived_ticket(ticket_id, summary="S", customer=customer)
            for ticket_id, customer in ticket_customers
        ],
    )
    assert lookup(
        find_shadowed_tickets(archive),
        "ticket_id",
        "receiver",
        "tickets",
        "same_customer",
    ) == {
        "BI-7": ("BI-10", 4, False),
        "BI-8": ("BI-10", 4, False),
        "BI-9": ("BI-10", 4, True),
    }
