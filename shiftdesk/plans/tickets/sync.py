"""Detect tickets that changed since the customer was last notified, and build the update emails."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import null_to_zero
from shiftdesk.functions.text import render_record
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.ordered import (
    build_range_ordering,
    with_running_aggregates,
    with_previous_row,
)
from shiftdesk.operators.relational import prune_by_keys
from shiftdesk.plans.tickets.archive import is_open, filter_open_tickets
from shiftdesk.plans.tickets.snapshots import (
    ISSUE_FIELDS,
    get_latest_snapshots,
    fetch_order_columns,
    flatten,
    table_no_columns,
)
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.outbox import build_mail_notifications

# A change in any of these columns notifies the customer. A status or assignee change alone does not.
WATCHED_COLUMNS = ("resolutiondate", "comments")
# The snapshot fields that a sync stores or sends.
SYNCED_FIELDS = ["snapshot_id", *ISSUE_FIELDS, "comments", "attachments"]


def find_changed_tickets(
    archive: DataFrame,
    tickets: DataFrame,
    desk: Desk = DESK,
    watched: Sequence[str] = WATCHED_COLUMNS,
) -> DataFrame:
    """Return the `tickets` (one row per ticket) that differ from any of their open archive rows in a watched column.

    Adds the archived `customer`, and a flag such as `comments_changed` for each watched column.
    """
    change_flags = (
        F.bool_or(~F.col("stored")[name].eqNullSafe(F.col(name))).alias(
            f"{name}_changed"
        )
        for name in watched
    )
    stored_states = (
        filter_open_tickets(archive, desk.closed_to_sync)
        .groupBy("ticket_id", F.struct(*watched).alias("stored"))
        .agg(F.min("customer").alias("customer"))
    )
    return (
        join_lookup(stored_states, tickets.select("ticket_id", *watched), "ticket_id")
        .where(F.col("stored") != F.struct(*watched))
        .groupBy("ticket_id")
        .agg(F.min("customer").alias("customer"), *change_flags)
        .join(tickets, "ticket_id")
    )


def find_successive_changes(
    archive: DataFrame,
    issues: DataFrame,
    last_fetched: DataFrame | None = None,
    desk: Desk = DESK,
    order_by: Sequence[str] = ("snapshot_id",),
) -> DataFrame:
    """Return every change that syncing after each snapshot would detect, with its `customer`.

    Snapshots are processed in arrival order by default. A snapshot is skipped as stale if one with a later fetch time
    preceded it, either in this batch or in an earlier one according to `last_fetched`.
    After a snapshot is processed, the stored watched values equal its own, whether or not it was a change. Only a
    ticket's first snapshot is therefore compared with the archive and the rest with their predecessor, which avoids a
    row-by-row replay. Changes after the first one that closes a ticket are dropped.
    """
    return join_changes_to_snapshots(
        find_changed_snapshots(
            archive, flatten(issues, desk), last_fetched, desk, order_by
        ),
        issues,
        desk,
    )


def find_changed_snapshots(
    archive: DataFrame,
    snapshots: DataFrame,
    last_fetched: DataFrame | None,
    desk: Desk,
    order_by: Sequence[str],
    passthrough_columns: Sequence[str] = (),
) -> DataFrame:
    """Find the flattened snapshots that count as changes, as defined by `find_successive_changes`.

    Returns their ticket id, fetch order columns, status, `passthrough_columns` and `customer`.
    """
    customer = F.col("customer")
    output_columns = [
        "ticket_id",
        *fetch_order_columns(snapshots),
        "status",
        *passthrough_columns,
    ]
    open_tickets = (
        filter_open_tickets(archive, desk.closed_to_sync)
        .groupBy("ticket_id")
        .agg(F.min(customer).alias("customer"))
    )
    known_fetches = snapshots.limit(0) if last_fetched is None else last_fetched
    open_tickets = open_tickets.join(
        known_fetches.select("ticket_id", F.col("fetched_at").alias("known_fetch")),
        "ticket_id",
        "left",
    )
    states = snapshots.select(
        *output_columns, F.struct(*WATCHED_COLUMNS).alias("state")
    )
    fresh_states = _drop_stale_snapshots(
        join_lookup(states, open_tickets, "ticket_id"), order_by
    )

    is_first = F.col("previous").isNull()
    initial_changes = find_changed_tickets(
        archive, fresh_states.where(is_first).select("ticket_id", "state.*"), desk
    ).select("ticket_id", F.lit(True).alias("at_once"), customer.alias("first_told"))
    changes = (
        join_lookup(fresh_states, initial_changes, "ticket_id", "left")
        .where(
            F.when(is_first, F.col("at_once")).otherwise(
                F.col("state") != F.col("previous.state")
            )
        )
        .withColumn(
            "customer",
            F.when(F.col("at_once"), F.col("first_told")).otherwise(customer),
        )
    )
    sort_key = F.struct(*order_by)
    first_closures = (
        changes.where(~is_open(desk.closed_to_sync))
        .groupBy("ticket_id")
        .agg(F.min(sort_key).alias("last"))
    )
    changes_until_closed = join_lookup(
        changes, first_closures, "ticket_id", "left"
    ).where(F.col("last").isNull() | (sort_key <= F.col("last")))
    return changes_until_closed.select(*output_columns, "customer")


def join_changes_to_snapshots(
    changes: DataFrame, issues: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Return each change's `customer` with the synced fields of the snapshot it references.

    The changes are materialized first so that the attachments of other snapshots are pruned at scan time.
    """
    changes = materialize(
        changes.select("snapshot_id", *table_no_columns(issues), "customer")
    )
    return with_synced_fields(
        changes, flatten(prune_by_keys(issues, changes, "snapshot_id"), desk)
    )


def with_synced_fields(changes: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Add the synced fields from the flattened `snapshots` to changes that only reference a snapshot by key."""
    table_keys = table_no_columns(snapshots)
    return snapshots.select(
        "ticket_id", "fetched_at", *table_keys, *SYNCED_FIELDS
    ).join(changes, ["snapshot_id", *table_keys])


def _drop_stale_snapshots(states: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Drop snapshots preceded by a more recently fetched one, and add the `previous` remaining snapshot to each row."""
    states, ordering = build_range_ordering(states, ["ticket_id"], order_by)
    with_watermark = with_running_aggregates(
        states, ordering, newest=(F.max, F.greatest("fetched_at", "known_fetch"))
    )
    fresh_states = materialize(
        with_watermark.where(F.col("fetched_at") == F.col("newest"))
    )
    return materialize(with_previous_row(fresh_states, ordering, "previous", ["state"]))


def build_update_mails(
    changes: DataFrame, desk: Desk = DESK, source_id_column: str = "ticket_id"
) -> DataFrame:
    """Build one outbox row per change with the ticket's full state. `source_id_column` identifies what triggered it."""
    fields = {"ID": F.col("ticket_id")} | {
        name: F.col(name) for name in (*ISSUE_FIELDS, "customer", "comments")
    }
    heading = F.format_string("Update on ticket: %s\n", "ticket_id")
    return build_mail_notifications(
        changes,
        "update",
        desk,
        source_id=F.col(source_id_column),
        detail_id=F.col("snapshot_id"),
        recipient=F.col("customer"),
        subject=F.col("summary"),
        body=F.concat(heading, render_record(fields, desk.customer_tag)),
        attachments=F.col("attachments.filename"),
    )


def compute_archive_drift(
    archive: DataFrame, issues: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Reconcile each ticket's archive rows with the tracker, including differences that a sync will not fix."""
    row = F.struct(*archive.columns)
    open_state = F.when(is_open(desk.closed_to_sync), F.struct(*WATCHED_COLUMNS))
    # Values are all equal if their min equals their max, so each ticket can be aggregated to one row before the join.
    archived = archive.groupBy("ticket_id").agg(
        F.count("*").alias("archive_rows"),
        F.min(row).alias("stored"),
        (F.min(row) != F.max(row)).alias("conflicting"),
        F.array(F.min(open_state), F.max(open_state)).alias("open_states"),
    )
    verdict = (
        F.when(F.col("archive_rows").isNull(), "not_archived")
        .when(F.col("snapshot_id").isNull(), "not_in_tracker")
        .when(
            F.exists("open_states", lambda state: state != F.struct(*WATCHED_COLUMNS)),
            "pending",
        )
        .when(F.col("conflicting"), "conflicting")
        .when(~F.col("stored.status").eqNullSafe(F.col("status")), "status_drift")
        .when(~F.col("stored.assignee").eqNullSafe(F.col("assignee")), "assignee_drift")
        .otherwise("in_step")
    )
    tickets = get_latest_snapshots(
        issues, ["snapshot_id", "status", "assignee", *WATCHED_COLUMNS], desk
    )
    return archived.join(tickets, "ticket_id", "full").select(
        "ticket_id",
        verdict.alias("verdict"),
        null_to_zero("archive_rows").alias("archive_rows"),
        F.col("status").alias("current_status"),
    )
