"""Tests for the cost of one micro-batch of the streaming service desk. Mail and snapshots are synthetic."""

from shiftdesk.plans.mail.continuous import record_desk_cycles
from shiftdesk.plans.tickets.jobs import MAIL_ATTACHMENTS
from shiftdesk.sinks.outbox import OUTBOX
from tests.support.frames import frame, collect_sorted_rows
from tests.support.samples import RULES, mail, make_snapshot
from tests.support.work import recorded_work


def test_batch_scans_mail_input_once(spark, warehouse, tmp_path):
    path = str(tmp_path / "arrived")
    frame("messages", [mail(1)]).write.parquet(path)
    snapshot = make_snapshot(
        5,
        "BI-7",
        "2025-01-10 10:00",
        says=["#S done", "[^a.txt]"],
        files=[("a.txt", b"text")],
    )
    snapshots_df = frame("mail_issues", [snapshot | {"message_id": 1}])
    with recorded_work() as metrics, warehouse.update() as transaction:
        record_desk_cycles(
            transaction,
            spark.read.parquet(path),
            snapshots_df,
            frame("desk_rules", RULES),
            300,
        )
    assert sum(plan.count("/arrived]") for plan in metrics.plans) == 1
    kinds = ("acknowledgement", "new_ticket", "update")
    assert collect_sorted_rows(warehouse.read(OUTBOX), "kind", "ticket_id") == [
        (kind, "BI-7") for kind in kinds
    ]
    assert collect_sorted_rows(warehouse.read(MAIL_ATTACHMENTS)) == [
        ("BI-7", 5, 1, "a.txt", b"text")
    ]
