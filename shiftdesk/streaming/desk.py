"""Streaming jobs for the service desk: message ingestion, mail triage and ticket change tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shiftdesk.functions.clock import MINUTE_S
from shiftdesk.plans.mail.continuous import record_desk_cycles, record_mail_cycles
from shiftdesk.plans.mail.jobs import LANDED_MESSAGES
from shiftdesk.plans.mail.screening import deduplicate_messages
from shiftdesk.plans.tickets.archive import TICKET_ARCHIVE
from shiftdesk.plans.tickets.jobs import record_snapshots
from shiftdesk.plans.tickets.snapshots import union_snapshots
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.sources.tables import Source
from shiftdesk.streaming.batches import part, multiplex_streams, write_batches

TRIAGE_CYCLE_S = 5 * MINUTE_S


def land_messages(messages: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append each message to the landing table once, tagged with the ID of the batch it first arrived in.

    Messages are deduplicated against the landing table itself, within the weeks present in the batch, so they can
    arrive arbitrarily late and no streaming state accumulates.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_messages = deduplicate_messages(
            txn.unseen(LANDED_MESSAGES, batch, ["message_id"])
        )
        txn.append(
            LANDED_MESSAGES,
            new_messages.withColumn("batch_no", F.lit(txn.marks[LANDED_MESSAGES.name])),
        )

    return write_batches(messages, warehouse, LANDED_MESSAGES.name, process_batch)


def triage_mail(
    messages: DataFrame,
    lookups: Source,
    warehouse: Warehouse,
    desk: Desk = DESK,
    cycle_s: int = TRIAGE_CYCLE_S,
) -> DataStreamWriter:
    """Triage incoming mail, reloading the desk rules and ticket archive for each batch.

    Replies are matched to a new ticket from the next cycle onward. As long as batches contain complete cycles in
    chronological order, the results do not depend on the number of cycles per batch.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.seed(TICKET_ARCHIVE, lookups["ticket_archive"])
        record_mail_cycles(txn, batch, lookups["desk_rules"], cycle_s, desk)

    return write_batches(messages, warehouse, "mail_triage", process_batch)


def follow_tickets(
    issues: DataFrame, lookups: Source, warehouse: Warehouse, desk: Desk = DESK
) -> DataStreamWriter:
    """Persist each change detected in incoming snapshots and emit a notification, until the ticket is stored as closed."""

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.seed(TICKET_ARCHIVE, lookups["ticket_archive"])
        record_snapshots(txn, batch, desk)

    return write_batches(issues, warehouse, "ticket_changes", process_batch)


def run_service_desk(
    messages: DataFrame,
    issues: DataFrame,
    lookups: Source,
    warehouse: Warehouse,
    desk: Desk = DESK,
    cycle_s: int = TRIAGE_CYCLE_S,
    mail_issues: DataFrame | None = None,
) -> DataStreamWriter:
    """Triage mail and track ticket changes against a shared archive.

    A snapshot that closes or renames a ticket affects triage from the next cycle onward. A ticket opened by mail gets
    its tracker ID immediately if the `mail_issues` lookup has it, and otherwise from the batch that delivers it. As long
    as batches contain complete cycles in chronological order, nothing else depends on the number of cycles per batch.
    """
    snapshots = issues if mail_issues is None else union_snapshots(issues, mail_issues)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.seed(TICKET_ARCHIVE, lookups["ticket_archive"])
        rules = lookups["desk_rules"]
        tracker_export = None if mail_issues is None else lookups["mail_issues"]
        record_desk_cycles(
            txn,
            part(batch, "mail"),
            part(batch, "snapshots"),
            rules,
            cycle_s,
            desk,
            tracker_export,
        )

    return write_batches(
        multiplex_streams(mail=messages, snapshots=snapshots),
        warehouse,
        "service_desk",
        process_batch,
    )
