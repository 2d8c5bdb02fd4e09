"""Tests for mail triage, the desk cycle and the mail reports. All mail is synthetic."""

import pytest

from shiftdesk.plans.mail import jobs, queries, scoring, traffic
from shiftdesk.plans.mail.screening import get_inbox_mail
from shiftdesk.plans.mail.triage import reply_comments, triage
from shiftdesk.plans.tickets.archive import TICKET_ARCHIVE
from shiftdesk.settings import Desk
from shiftdesk.sinks.outbox import OUTBOX
from tests.support.frames import (
    InMemorySource,
    database,
    frame,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import RULES, make_archived_ticket, mail, make_snapshot


def run_triage(messages, archive=(), **settings):
    desk_config = Desk(**settings)
    rules_df = frame("desk_rules", RULES)
    tickets_df = frame("ticket_archive", archive)
    return triage(
        get_inbox_mail(frame("messages", messages), desk_config),
        rules_df,
        tickets_df,
        desk_config,
    )


def test_triage_assigns_first_matching_outcome():
    messages = [
        mail(1, sender_address="ann@other.example", recipients=None),
        mail(2, sender_type="EX"),
        mail(3, sender_address="robot@corp.example", recipients="Reports@desk.example"),
        mail(4, "Old", sender_address="robot@corp.example"),
        mail(5, "RRE:E: Old", body=None),
        mail(6, "Finished"),
        mail(7, "Finished", sender_address="ann@corp.example.evil.test"),
        mail(8, body="report report!"),
        mail(9, body=None),
        mail(10, folder="Junk"),
    ]
    archive = [
        make_archived_ticket("BI-9", summary="Old"),
        make_archived_ticket("BI-10", "Closed", summary="Old"),
    ]
    archive += [
        make_archived_ticket("BI-1", "Done", summary="Finished"),
        make_archived_ticket("BI-2", None, summary="Finished"),
    ]
    assert lookup(
        run_triage(messages * 3, archive), "message_id", "outcome", "reply_to", "score"
    ) == {
        1: ("untrusted", None, None),
        2: ("untrusted", None, None),
        3: ("misaddressed", None, None),
        4: ("ignored", None, None),
        5: ("reply", "BI-10", None),
        6: ("new_ticket", None, 12),
        7: ("new_ticket", None, 12),
        8: ("low_score", None, 6),
        9: ("low_score", None, 0),
    }


def test_sign_off_and_score_threshold_are_configurable():
    result_df = run_triage(
        [mail(1, body="report Пока report")], sign_off="пока", minimum_score=5
    )
    assert collect_sorted_rows(result_df, "outcome", "score") == [("new_ticket", 6)]


def test_reply_is_truncated_at_earlier_of_two_sign_offs():
    reply = mail(1, body="a BEST REGARDS b Best regards c best regards")
    replies_df = run_triage([reply], [make_archived_ticket("BI-1", summary="Figures")])
    assert collect_sorted_rows(reply_comments(replies_df), "comment_text") == [
        ("Customer writes: #Sa BEST REGARDS b ",)
    ]


def test_triage_is_idempotent_and_later_run_matches_new_ticket(warehouse, tmp_path):
    source = InMemorySource(
        messages=[mail(10), mail(9)],
        desk_rules=RULES,
        ticket_archive=[make_archived_ticket("BI-1")],
    )
    tables = (
        jobs.TRIAGE_LOG,
        jobs.NEW_TICKETS,
        jobs.REPLY_COMMENTS,
        TICKET_ARCHIVE,
        OUTBOX,
    )
    jobs.triage_mail(source, warehouse)
    first_run_rows = [collect_sorted_rows(warehouse.read(table)) for table in tables]
    files = set(tmp_path.rglob("*.*"))
    jobs.triage_mail(source, warehouse)
    assert [
        collect_sorted_rows(warehouse.read(table)) for table in tables
    ] == first_run_rows and set(tmp_path.rglob("*.*")) == files
    comments = lookup(warehouse.read(TICKET_ARCHIVE), "ticket_id", "comments")
    assert comments == {"BI-1": "", "BI-MAIL-9": None, "BI-MAIL-10": None}

    source.rows["messages"].append(mail(11, "RE: Figures"))
    jobs.triage_mail(source, warehouse)
    assert collect_sorted_rows(
        warehouse.read(jobs.REPLY_COMMENTS), "message_id", "ticket_id"
    ) == [(11, "BI-MAIL-10")]


def test_reply_matches_lowest_ticket_id_including_tickets_created_from_mail():
    archive = [
        make_archived_ticket(ticket_id, summary="Figures")
        for ticket_id in ("OPS-1", "BI-MAIL-3")
    ]
    assert collect_sorted_rows(run_triage([mail(1)], archive), "reply_to") == [
        ("BI-MAIL-3",)
    ]


def test_mail_ticket_is_linked_to_tracker_id_and_synced_until_closed(warehouse):
    def make_mail_issue(message_id, *args, **kwargs):
        return make_snapshot(*args, **kwargs) | {"message_id": message_id}

    mail_issues = [
        make_mail_issue(1, 2, "BI-20"),
        make_mail_issue(1, 3, "BI-10"),
        make_mail_issue(1, 1, "BI-1"),
        make_mail_issue(3, 4, "BI-30"),
    ]
    source = InMemorySource(
        messages=[mail(1), mail(1), mail(2, "Other"), mail(3, body="hi")],
        desk_rules=RULES,
        ticket_archive=[
            make_archived_ticket("BI-1", "Done"),
            make_archived_ticket("BI-MAIL-2", "Done"),
        ],
        mail_issues=mail_issues,
    )
    for _ in range(2):
        jobs.link_tickets(source, warehouse)
        assert collect_sorted_rows(warehouse.read(TICKET_ARCHIVE), "ticket_id") == [
            ("BI-1",),
            ("BI-20",),
            ("BI-MAIL-2",),
        ]
        assert lookup(
            warehouse.read(jobs.TICKET_LINKS), "ticket_id", "message_id", "state"
        ) == {
            "BI-20": (1, "linked"),
            "BI-10": (1, "duplicate"),
            "BI-1": (1, "duplicate"),
            None: (2, "pending"),
            "BI-30": (3, "unmatched"),
        }
    mail_issues += [
        make_mail_issue(2, 5, "BI-40"),
        make_mail_issue(1, 6, "BI-20", "2025-01-11", "Done"),
    ]
    jobs.link_tickets(source, warehouse)
    jobs.sync_tickets(source, warehouse, tables=["issues", "mail_issues"])
    statuses = lookup(warehouse.read(TICKET_ARCHIVE), "ticket_id", "status")
    assert statuses == dict.fromkeys(["BI-1", "BI-20", "BI-40"], "Done")
    updates_df = warehouse.read(OUTBOX).where("kind = 'update'")
    assert collect_sorted_rows(updates_df, "source_id", "recipient") == [
        ("BI-20", "ann@corp.example")
    ]


def test_desk_cycle_recovers_from_failure_between_steps_without_loss_or_duplicates(
    warehouse,
):
    source = InMemorySource(
        messages=[mail(1), mail(2, "RE: Old", "Any news?")],
        desk_rules=RULES,
        ticket_archive=[make_archived_ticket("BI-1", summary="Old")],
        issues=[{"snapshot_id": "made-up damage"}],
    )
    with pytest.raises(ValueError):
        jobs.run_desk_cycle(source, warehouse)
    assert warehouse.read(OUTBOX).count() == 3
    source.rows["issues"] = [make_snapshot(1, "BI-1", says=["#S ready"], summary="Old")]
    jobs.run_desk_cycle(source, warehouse)
    assert lookup(
        warehouse.read(OUTBOX),
        "kind",
        "source_id",
        "channel",
        "recipient",
        "cc",
        "subject",
    ) == {
        "new_ticket": ("1", "chat", "desk-group", None, None),
        "acknowledgement": (
            "1",
            "mail",
            "ann@corp.example",
            "reports@desk.example",
            "Figures",
        ),
        "customer_reply": ("2", "chat", "desk-group", None, None),
        "update": ("BI-1", "mail", "ann@corp.example", "reports@desk.example", "Old"),
    }
    comments = lookup(warehouse.read(TICKET_ARCHIVE), "ticket_id", "comments")
    assert comments == {"BI-1": "Bo: #S ready\n", "BI-MAIL-1": None}


def test_gap_of_exactly_72_hours_does_not_split_thread():
    timestamps = [
        "2025-01-04 09:00",
        "2025-01-01 09:00",
        "2025-01-07 09:00",
        "2025-01-10 09:00:00.000001",
    ]
    messages = [
        mail(i, "RE: " * i + "Figures", sent_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ] + [mail(9, "RE: ")]
    threads_df = traffic.group_into_threads(
        get_inbox_mail(frame("messages", messages * 2))
    )
    assert lookup(threads_df, "first_message_id", "mails", "senders") == {
        1: (3, 1),
        3: (1, 1),
    }


def test_threshold_sweep_returns_all_thresholds_for_unlabelled_mail():
    sweep_df = scoring.evaluate_thresholds(
        get_inbox_mail(frame("messages", [mail(1)])), frame("desk_rules", RULES)
    )
    assert collect_sorted_rows(sweep_df) == [
        (threshold, 0, 0, 0, 0, 0.0, 0.0) for threshold in range(31)
    ]


def test_approx_distinct_senders_is_within_tolerance(spark, data_dir):
    exact_counts = database(data_dir).sql("""WITH mail AS (
            SELECT DISTINCT message_id, folder, sent_at::DATE AS date,
                   lower(if(sender_type = 'EX', sender_smtp, sender_address)) AS sender
            FROM messages WHERE folder IN ('Inbox', 'Reports') AND sender IS NOT NULL
        )
        SELECT DISTINCT folder, date, count(*) OVER day, count(DISTINCT sender) OVER day,
               count(DISTINCT sender) OVER (PARTITION BY folder ORDER BY date RANGE INTERVAL 6 DAY PRECEDING)
        FROM mail WINDOW day AS (PARTITION BY folder, date) ORDER BY ALL""")
    estimates = collect_sorted_rows(queries.distinct_senders_approx(spark, data_dir))
    for estimate, expected in zip(estimates, exact_counts.fetchall(), strict=True):
        assert estimate[:3] == expected[:3]
        assert estimate[3:] == pytest.approx(expected[3:], rel=0.03)


def test_approx_distinct_senders_is_within_tolerance_at_high_cardinality(spark):
    messages_df = spark.range(140_000).selectExpr(
        "id AS message_id",
        "'Inbox' AS folder",
        "date_add(DATE '2025-01-01', int(id % 7)) AS sent_at",
        "'EX' AS sender_type",
        "string(id div 2) AS sender_smtp",
        "'' AS sender_address",
    )
    assert collect_sorted_rows(traffic.estimate_distinct_senders(messages_df))[-1][
        2:
    ] == pytest.approx((20_000, 20_000, 70_000), rel=0.03)


def test_single_desk_cycle_triages_links_and_closes_mail_ticket(warehouse):
    def make_mail_issue(message_id, *args, **kwargs):
        return make_snapshot(*args, **kwargs) | {"message_id": message_id}

    source = InMemorySource(
        desk_rules=RULES,
        messages=[mail(1, "First"), mail(2, "Second")],
        ticket_archive=[make_archived_ticket("BI-5"), make_archived_ticket("BI-6")],
        issues=[
            make_snapshot(1, "BI-5", says=["#S own"]),
            make_snapshot(2, "BI-6", says=["#S loses the tie"]),
        ],
        mail_issues=[
            make_mail_issue(1, 1, "BI-71", status="Done"),
            make_mail_issue(None, 2, "BI-6", says=["#S wins the tie"]),
        ],
    )
    jobs.run_desk_cycle(source, warehouse, link=True)
    tickets_df = jobs.read_archive_with_origins(warehouse.latest())
    assert lookup(
        tickets_df,
        "ticket_id",
        "message_id",
        "status",
        "created",
        "comments",
        "updated",
    ) == {
        "BI-5": (None, "Open", None, "Bo: #S own\n", True),
        "BI-6": (None, "Open", None, "Bo: #S wins the tie\n", True),
        "BI-71": (1, "Done", None, "", True),
        "BI-MAIL-2": (2, "Open", None, None, False),
    }
    source.rows["messages"].append(mail(3, "RE: Second"))
    source.rows["mail_issues"].append(make_mail_issue(2, 3, "BI-72", status="Closed"))
    for _ in range(2):
        jobs.run_desk_cycle(source, warehouse, link=True)
    statuses = lookup(warehouse.read(TICKET_ARCHIVE), "ticket_id", "status")
    assert statuses == {
        "BI-5": "Open",
        "BI-6": "Open",
        "BI-71": "Done",
        "BI-72": "Closed",
    }
    assert collect_sorted_rows(
        warehouse.read(jobs.REPLY_COMMENTS), "message_id", "ticket_id"
    ) == [(3, "BI-72")]
    notifications = collect_sorted_rows(
        warehouse.read(OUTBOX), "kind", "ticket_id", "body"
    )
    assert all(ticket_id in body for _, ticket_id, body in notifications)
    assert [notification[:2] for notification in notifications] == [
        *(("acknowledgement", ticket_id) for ticket_id in ("BI-71", "BI-MAIL-2")),
        ("customer_reply", "BI-72"),
        *(("new_ticket", ticket_id) for ticket_id in ("BI-71", "BI-MAIL-2")),
        *(("update", ticket_id) for ticket_id in statuses),
    ]
