"""Jobs that update the stored ticket archive and queue an email for each change."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.operators.pruning import Keys
from shiftdesk.operators.relational import latest_per_key, semi_join
from shiftdesk.plans.tickets.archive import TICKET_ARCHIVE, filter_open_tickets
from shiftdesk.plans.tickets.snapshots import (
    SNAPSHOT_ORDER,
    get_latest_snapshots,
    fetch_order_columns,
)
from shiftdesk.plans.tickets.sync import (
    WATCHED_COLUMNS,
    find_changed_tickets,
    find_successive_changes,
    build_update_mails,
    join_changes_to_snapshots,
)
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.outbox import OUTBOX
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.sources.tables import Source

TICKET_CHANGES = Table(
    "ticket_changes",
    """snapshot_id bigint, ticket_id string, fetched_at timestamp_ntz,
    status string, resolutiondate date, comments string""",
)
MAIL_ATTACHMENTS = Table(
    "mail_attachments",
    "ticket_id string, snapshot_id bigint, attachment_no int, filename string, content binary",
)
LAST_FETCHED = Table(
    "last_fetched",
    "ticket_id string, fetched_at timestamp_ntz",
    key="ticket_id",
    lookups=("ticket_id",),
)


def sync_tickets(
    source: Source,
    warehouse: Warehouse,
    desk: Desk = DESK,
    tables: Sequence[str] = ("issues",),
) -> None:
    """Sync the archive with each ticket's latest snapshot. The first run seeds the archive from the source.

    The archive and the emails are committed atomically, so a restart never loses or duplicates an email. Add
    `mail_issues` to the snapshot `tables` to sync linked tickets too; if two snapshots tie, the later table wins.
    Subsequent runs read only the tickets in the snapshots, so a small export is cheap regardless of archive size.
    """
    exports = [source[name] for name in tables]
    ticket_keys = Keys(
        reduce(DataFrame.union, (issues.select("ticket_id") for issues in exports)),
        "ticket_id",
    )
    with warehouse.update() as txn:
        archive = txn.seeded(TICKET_ARCHIVE, source["ticket_archive"], ticket_keys)
        changes = materialize(_get_latest_changes(archive, exports, desk))
        txn.amend(TICKET_ARCHIVE, changes)
        _queue_update_mails(txn, changes, desk, "ticket_id")


def record_snapshots(txn: Transaction, issues: DataFrame, desk: Desk = DESK) -> None:
    """Record every change in a batch of new snapshots. Only the tickets in the batch are read."""
    ticket_keys = Keys(issues, "ticket_id")
    tickets = materialize(txn.lookup(TICKET_ARCHIVE, ticket_keys))
    last_fetched = txn.lookup(LAST_FETCHED, ticket_keys)
    record_changes(
        txn,
        materialize(find_successive_changes(tickets, issues, last_fetched, desk)),
        desk,
    )
    record_fetches(txn, last_fetched, issues, tickets, desk)


def record_changes(txn: Transaction, changes: DataFrame, desk: Desk) -> None:
    """Append successive changes to the change log, update the archive and queue an email for each change."""
    txn.append(TICKET_CHANGES, changes)
    # Out-of-order snapshots never count as changes, so the last change is also the most recently fetched.
    txn.amend(
        TICKET_ARCHIVE,
        latest_per_key(
            changes.drop("attachments"), ["ticket_id"], fetch_order_columns(changes)
        ),
    )
    _queue_update_mails(txn, changes, desk, "snapshot_id")


def record_fetches(
    txn: Transaction,
    last_fetched: DataFrame,
    issues: DataFrame,
    tickets: DataFrame,
    desk: Desk,
) -> None:
    """Store the latest fetch time of each open ticket in `tickets`, so that stale snapshots can be skipped."""
    fetches = last_fetched.unionByName(issues.select("ticket_id", "fetched_at"))
    fetches = semi_join(
        fetches, filter_open_tickets(tickets, desk.closed_to_sync), ["ticket_id"]
    )
    txn.amend(
        LAST_FETCHED,
        fetches.groupBy("ticket_id").agg(F.max("fetched_at").alias("fetched_at")),
    )


def _get_latest_changes(
    archive: DataFrame, tables: Sequence[DataFrame], desk: Desk
) -> DataFrame:
    """Return the changed tickets with their latest snapshots. Snapshot ids are unique only within a table."""
    latest_per_table = (
        get_latest_snapshots(
            issues, [*SNAPSHOT_ORDER, *WATCHED_COLUMNS], desk
        ).withColumn("table_no", F.lit(table_no))
        for table_no, issues in enumerate(tables)
    )
    if len(tables) == 1:
        return join_changes_to_snapshots(
            find_changed_tickets(archive, next(latest_per_table), desk), tables[0], desk
        )
    latest = latest_per_key(
        reduce(DataFrame.union, latest_per_table),
        ["ticket_id"],
        [*SNAPSHOT_ORDER, "table_no"],
    )
    changed = materialize(
        find_changed_tickets(archive, latest, desk).select(
            "table_no", "snapshot_id", "customer"
        )
    )
    changes_per_table = (
        join_changes_to_snapshots(
            changed.where(changed.table_no == table_no), issues, desk
        )
        for table_no, issues in enumerate(tables)
    )
    return reduce(DataFrame.union, changes_per_table)


def _queue_update_mails(
    txn: Transaction, changes: DataFrame, desk: Desk, source_id_column: str
) -> None:
    txn.append(OUTBOX, build_update_mails(changes, desk, source_id_column))
    txn.append(
        MAIL_ATTACHMENTS,
        changes.select("ticket_id", "snapshot_id", F.inline("attachments")),
    )
