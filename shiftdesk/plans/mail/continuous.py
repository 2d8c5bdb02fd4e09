"""Process multiple cycles of mail and snapshots in one batch, with the same result as processing them sequentially.

In each cycle, mail is first triaged against the archive as of the previous cycle, and its new tickets are archived.
That cycle's snapshots are then applied in fetch order. Snapshots with no matching open ticket are dropped.

A new ticket uses the tracker ID from the start if it is already in the tracker export. Otherwise it uses a provisional
ID derived from its message ID until the batch that contains its first snapshot.

A batch looks up only the tickets it references by subject or ID, so its cost does not grow with the archive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import period_index, period_start
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.ordered import build_time_ordering, with_previous_row
from shiftdesk.operators.pruning import Keys
from shiftdesk.operators.relational import semi_join, anti_join
from shiftdesk.plans.mail.cycles import match_replies, mail_group_key
from shiftdesk.plans.mail.jobs import (
    NEW_TICKETS,
    record_triage,
    get_subject_keys,
    get_untriaged_mail,
)
from shiftdesk.plans.mail.links import (
    get_first_unarchived_tickets,
    get_tracker_tickets,
    apply_tracker_ids,
)
from shiftdesk.plans.mail.screening import get_inbox_mail
from shiftdesk.plans.mail.triage import NEW_TICKET, new_tickets, ticket_id_for, triage
from shiftdesk.plans.tickets.archive import (
    TICKET_ARCHIVE,
    build_initial_archive_rows,
    is_open,
    filter_open_tickets,
)
from shiftdesk.plans.tickets.jobs import LAST_FETCHED, record_changes, record_fetches
from shiftdesk.plans.tickets.snapshots import (
    fetch_order_columns,
    flatten,
    table_no_columns,
)
from shiftdesk.plans.tickets.sync import (
    WATCHED_COLUMNS,
    find_changed_snapshots,
    with_synced_fields,
)
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.warehouse import Transaction

_ORIGIN_COLUMNS = ["ticket_id", "message_id", "snapshot_id"]
_PERIOD_COLUMNS = ["summary", "since", "until", "ticket_id", "group"]


def record_mail_cycles(
    txn: Transaction,
    messages: DataFrame,
    rules: DataFrame,
    cycle_s: int,
    desk: Desk = DESK,
) -> None:
    """Triage unprocessed mail and write it to the transaction. New tickets accept replies from the next cycle on."""
    mail = get_untriaged_mail(txn, messages, desk)
    subject_keys = get_subject_keys(get_inbox_mail(messages, desk))
    open_tickets = txn.lookup(
        TICKET_ARCHIVE, subject_keys, is_open(desk.closed_to_replies)
    )
    archive = _with_opened_by(open_tickets, txn.lookup(NEW_TICKETS, subject_keys))
    triaged = _triage_against_archive(mail, rules, archive, cycle_s, desk)
    record_triage(
        txn,
        materialize(match_replies(triaged, _build_candidate_tickets(triaged, desk))),
        desk,
    )


def record_desk_cycles(
    txn: Transaction,
    messages: DataFrame,
    snapshots: DataFrame,
    rules: DataFrame,
    cycle_s: int,
    desk: Desk = DESK,
    export: DataFrame | None = None,
) -> None:
    """Write the triage of unprocessed mail and new snapshot changes to the transaction, resolving their dependencies.

    Every accepted message is first assumed to open a candidate ticket, whose changes are computed with all the others.
    The changes define the periods in which each ticket accepts replies, which determine the candidates actually opened.

    `snapshots` may combine several tables via `union_snapshots`. `export` holds any additional snapshots, earlier or
    later, of tickets created from mail. It is used only to map messages to tracker IDs.

    The mail and the snapshots are each read once. Later steps use only the columns they need, and the remaining
    snapshot columns are joined back only for confirmed changes.
    """
    missing_columns = (
        {}
        if "message_id" in snapshots.columns
        else {"message_id": F.lit(None).cast("long")}
    )
    messages = materialize(get_inbox_mail(messages, desk).drop("attachments"))
    snapshots = materialize(
        flatten(snapshots.withColumns(missing_columns), desk, ["message_id"]).drop(
            "details", "tagged"
        )
    )
    origins = materialize(snapshots.select(*_ORIGIN_COLUMNS))
    tracker_ids = _resolve_tracker_ids(txn, messages, origins, export, desk)
    _link_pending_tickets(txn, tracker_ids)

    ticket_keys = Keys(origins, "ticket_id")
    open_tickets = txn.lookup(
        TICKET_ARCHIVE, get_subject_keys(messages), is_open(desk.closed_to_replies)
    )
    unchanged_tickets = anti_join(open_tickets, origins, ["ticket_id"])
    triaged = _triage_against_archive(
        get_untriaged_mail(txn, messages, desk), rules, unchanged_tickets, cycle_s, desk
    )
    candidates = apply_tracker_ids(_build_candidate_tickets(triaged, desk), tracker_ids)
    tickets = materialize(
        txn.lookup(TICKET_ARCHIVE, ticket_keys).unionByName(
            candidates, allowMissingColumns=True
        )
    )
    tracked_snapshots = _get_tracked_snapshots(snapshots, tickets)
    last_fetched = txn.lookup(LAST_FETCHED, ticket_keys)
    changes = find_changed_snapshots(
        tickets,
        tracked_snapshots,
        last_fetched,
        desk,
        fetch_order_columns(tracked_snapshots),
        ["summary"],
    )
    changes = join_lookup(
        changes,
        tickets.select("ticket_id", "opened_by", "group").distinct(),
        "ticket_id",
    )
    changes = materialize(changes.withColumns(_cycle_columns("fetched_at", cycle_s)))
    triaged = materialize(
        match_replies(triaged, materialize(_periods(tickets, changes, desk)))
    )

    record_triage(txn, triaged, desk, tracker_ids)
    not_opened = triaged.where(F.col("outcome") != NEW_TICKET).select(
        F.col("message_id").alias("opened_by")
    )
    confirmed_changes = anti_join(changes, not_opened, ["opened_by"])
    confirmed_changes = confirmed_changes.select(
        "snapshot_id", *table_no_columns(confirmed_changes), "customer", "cycle_start"
    ).distinct()
    record_changes(
        txn, materialize(with_synced_fields(confirmed_changes, snapshots)), desk
    )
    record_fetches(
        txn,
        last_fetched,
        tracked_snapshots,
        anti_join(tickets, not_opened, ["opened_by"]),
        desk,
    )


def _with_opened_by(tickets: DataFrame, opened_tickets: DataFrame) -> DataFrame:
    """Add `opened_by`, the ID of the originating message, for tickets that have no tracker ID yet."""
    return tickets.join(
        opened_tickets.select("ticket_id", F.col("message_id").alias("opened_by")),
        "ticket_id",
        "left",
    )


def _triage_against_archive(
    mail: DataFrame, rules: DataFrame, archive: DataFrame, cycle_s: int, desk: Desk
) -> DataFrame:
    """Triage mail against tickets that do not change during these cycles."""
    triaged = triage(mail, rules, archive, desk)
    return materialize(triaged.withColumns(_cycle_columns("sent_at", cycle_s)))


def _cycle_columns(time_column: str, cycle_s: int) -> dict[str, Column]:
    cycle = period_index(F.col(time_column), cycle_s)
    return {"cycle": cycle, "cycle_start": period_start(cycle, cycle_s)}


def _build_candidate_tickets(triaged: DataFrame, desk: Desk) -> DataFrame:
    """Build the archive rows that accepted mail would create, each tagged with its originating message."""
    origin_columns = {
        "opened_by": F.col("message_id"),
        "since": F.col("cycle"),
        "group": mail_group_key(),
    }
    return build_initial_archive_rows(new_tickets(triaged, desk), desk).withColumns(
        origin_columns
    )


def _resolve_tracker_ids(
    txn: Transaction,
    mail: DataFrame,
    origins: DataFrame,
    export: DataFrame | None,
    desk: Desk,
) -> DataFrame:
    """Map the `own_id` of each message in or referenced by the batch to its tracker `ticket_id`, unless archived.

    The export is queried twice: for the tickets that reference those messages, then for all rows of those tickets.
    """
    message_ids = materialize(
        mail.select("message_id").union(origins.select("message_id")).distinct()
    )
    origins = (
        origins if export is None else origins.union(export.select(*_ORIGIN_COLUMNS))
    )
    ticket_keys = Keys(
        materialize(Keys(message_ids, "message_id").keep(origins).select("ticket_id")),
        "ticket_id",
    )
    links = get_first_unarchived_tickets(
        get_tracker_tickets(ticket_keys.keep(origins)),
        txn.lookup(TICKET_ARCHIVE, ticket_keys),
    )
    provisional_id = ticket_id_for(F.col("message_id"), desk).alias("own_id")
    return materialize(
        semi_join(links, message_ids, ["message_id"]).select(
            provisional_id, "ticket_id"
        )
    )


def _link_pending_tickets(txn: Transaction, tracker_ids: DataFrame) -> None:
    """Rekey tickets opened by earlier batches from their provisional ID to their newly resolved tracker ID."""
    provisional_id = F.col("own_id").alias("ticket_id")
    provisional_keys = Keys(tracker_ids.select(provisional_id), "ticket_id")
    archived = txn.lookup(TICKET_ARCHIVE, provisional_keys)
    if not archived.isEmpty():
        pending = semi_join(
            archived, txn.lookup(NEW_TICKETS, provisional_keys), ["ticket_id"]
        )
        rekeyed = materialize(apply_tracker_ids(pending, tracker_ids))
        txn.amend(TICKET_ARCHIVE, rekeyed, removed=rekeyed.select(provisional_id))


def _get_tracked_snapshots(snapshots: DataFrame, tickets: DataFrame) -> DataFrame:
    """Return the tickets' snapshots, excluding any fetched before the cycle in which the ticket would be opened."""
    cycle_starts = tickets.select("ticket_id", "cycle_start").distinct()
    is_tracked = F.isnull("cycle_start") | (F.col("fetched_at") >= F.col("cycle_start"))
    states = snapshots.select(
        "ticket_id",
        *fetch_order_columns(snapshots),
        "status",
        "summary",
        *WATCHED_COLUMNS,
    )
    return materialize(
        join_lookup(states, cycle_starts, "ticket_id")
        .where(is_tracked)
        .select(*states.columns)
    )


def _periods(tickets: DataFrame, changes: DataFrame, desk: Desk) -> DataFrame:
    """Build the periods in which each ticket accepts replies, with the summary in effect during each.

    The stored state applies until the ticket's first change, after which each change starts a new period.
    `opened_by` is always null, so when several tickets share a summary, the lowest ticket ID receives the reply.
    """
    first_changes = changes.groupBy("ticket_id").agg(F.min("cycle").alias("until"))
    order_columns = fetch_order_columns(changes)
    stored = join_lookup(tickets, first_changes, "ticket_id", "left")
    states = changes.select(
        "ticket_id", *order_columns, "summary", "status", "group", "cycle"
    )
    changed = with_previous_row(
        states,
        build_time_ordering(["ticket_id"], *order_columns).reversed(),
        "next",
        ["cycle"],
    )
    changed = changed.withColumns(
        {"since": F.col("cycle"), "until": F.col("next.cycle")}
    )
    stored, changed = (
        filter_open_tickets(df, desk.closed_to_replies).select(*_PERIOD_COLUMNS)
        for df in (stored, changed)
    )
    return stored.union(changed).withColumn("opened_by", F.lit(None).cast("long"))
