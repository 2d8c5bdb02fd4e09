"""Mail ingestion jobs: export import, triage, ticket linking, and the combined triage and sync cycle."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.pruning import Keys
from shiftdesk.operators.relational import earliest_per_key, anti_join
from shiftdesk.plans.mail.links import LINKED, ticket_links, apply_tracker_ids
from shiftdesk.plans.mail.models import learn_word_weights
from shiftdesk.plans.mail.screening import get_inbox_mail, deduplicate_messages
from shiftdesk.plans.mail.triage import (
    new_tickets,
    reply_comments,
    reply_key,
    triage,
    build_triage_notices,
)
from shiftdesk.plans.tickets.archive import (
    TICKET_ARCHIVE,
    build_initial_archive_rows,
    is_open,
)
from shiftdesk.plans.tickets.jobs import sync_tickets
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.outbox import OUTBOX
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Transaction, Version, Warehouse
from shiftdesk.sources.mail_export import read_mail_export
from shiftdesk.sources.schemas import SCHEMAS
from shiftdesk.sources.tables import Source

LANDED_MESSAGES = Table(
    "landed_messages",
    f"{SCHEMAS['messages']}, batch_no bigint",
    "sent_at",
    period="week",
)
BROKEN_EXPORT_LINES = Table("broken_export_lines", "file_path string, line string")
TRIAGE_LOG = Table(
    "triage_log",
    """message_id bigint, sent_at timestamp_ntz, sender string, summary string,
    outcome string, reply_to string, opened_by bigint, score bigint""",
    dated_by="sent_at",
    period="month",
)
NEW_TICKETS = Table(
    "new_tickets",
    """message_id bigint, ticket_id string, project string, issuetype string,
    summary string, description string, customer string""",
    lookups=("summary", "ticket_id"),
)
REPLY_COMMENTS = Table(
    "reply_comments",
    "message_id bigint, ticket_id string, sender string, comment_text string",
)
TICKET_LINKS = Table(
    "ticket_links",
    "message_id bigint, ticket_id string, state string, customer string, status string",
)
LEARNED_WEIGHTS = Table("learned_weights", "token string, weight double")


def import_mail_export(
    export: str, warehouse: Warehouse, mail_folder: str | None = None
) -> None:
    """Append new messages from an export, optionally from one mail folder only, and quarantine malformed lines."""
    messages, malformed_lines = read_mail_export(warehouse.spark, export, mail_folder)
    with warehouse.update() as txn:
        txn.append_new(
            LANDED_MESSAGES,
            deduplicate_messages(messages).withColumn("batch_no", F.lit(None)),
            ["message_id"],
        )
        txn.append_new(BROKEN_EXPORT_LINES, malformed_lines, ["file_path", "line"])


def triage_mail(source: Source, warehouse: Warehouse, desk: Desk = DESK) -> None:
    """Triage unprocessed inbox mail. The first run seeds the ticket archive from the source."""
    with warehouse.update() as txn:
        record_triage(txn, _triage_new_mail(txn, source, desk), desk)


def link_tickets(source: Source, warehouse: Warehouse, desk: Desk = DESK) -> None:
    """Triage new mail, then link each ticket opened by mail to its tracker id.

    Linked tickets are archived under the tracker id so that a sync with `mail_issues` can update and close them. This
    run's comments and notifications use that id too. Unlinked tickets stay pending for a later run, and existing links
    are never changed.
    """
    with warehouse.update() as txn:
        triaged = _triage_new_mail(txn, source, desk)
        is_linked = F.col("state") == LINKED
        archive = txn.read(TICKET_ARCHIVE)
        existing_tickets = txn.read(NEW_TICKETS)
        mail_tickets = existing_tickets.union(
            new_tickets(triaged, desk).select(*existing_tickets.columns)
        )
        mail_tickets = mail_tickets.select(
            "message_id", "customer", F.col("ticket_id").alias("own_id")
        )
        existing_links = (
            txn.read(TICKET_LINKS).where(is_linked).select("message_id", "ticket_id")
        )
        links = ticket_links(
            mail_tickets.join(existing_links, "message_id", "left"),
            source["mail_issues"],
            archive,
        )
        txn.replace(TICKET_LINKS, links)
        id_mapping = (
            txn.read(TICKET_LINKS).where(is_linked).join(mail_tickets, "message_id")
        )
        id_mapping = materialize(id_mapping.select("message_id", "own_id", "ticket_id"))
        record_triage(txn, triaged, desk, id_mapping.drop("message_id"))
        ids_to_rekey = id_mapping.join(
            existing_tickets, "message_id", "left_semi"
        ).drop("message_id")
        rekeyed = join_lookup(
            archive.withColumnRenamed("ticket_id", "own_id"), ids_to_rekey, "own_id"
        )
        rekeyed = materialize(earliest_per_key(rekeyed, ["own_id"], archive.columns))
        txn.amend(
            TICKET_ARCHIVE,
            rekeyed,
            removed=rekeyed.select(F.col("own_id").alias("ticket_id")),
        )


def run_desk_cycle(
    source: Source, warehouse: Warehouse, desk: Desk = DESK, link: bool = False
) -> None:
    """Triage mail, then sync tickets. Each step is atomic and idempotent.

    With `link`, tickets opened by mail get their tracker ids between the two steps and are included in the sync, so
    this job covers a request's full lifecycle from inbox to closure.
    """
    (link_tickets if link else triage_mail)(source, warehouse, desk)
    sync_tickets(
        source, warehouse, desk, ("issues", "mail_issues") if link else ("issues",)
    )


def read_archive_with_origins(version: Version) -> DataFrame:
    """Read the archive, adding each ticket's originating `message_id` and whether a sync has `updated` it."""
    linked = (
        version.read(TICKET_LINKS)
        .where(F.col("state") == LINKED)
        .select("ticket_id", "message_id")
    )
    origins = linked.union(
        anti_join(
            version.read(NEW_TICKETS).select(*linked.columns), linked, ["message_id"]
        )
    )
    updates = (
        version.read(OUTBOX)
        .where(F.col("kind") == "update")
        .select("ticket_id", F.lit(True).alias("updated"))
    )
    archive = version.read(TICKET_ARCHIVE)
    enriched = join_lookup(
        join_lookup(archive, origins, "ticket_id", "left"),
        updates.distinct(),
        "ticket_id",
        "left",
    )
    return enriched.select(
        "ticket_id",
        "message_id",
        *archive.columns[1:],
        F.isnotnull("updated").alias("updated"),
    )


def train_request_model(
    source: Source, warehouse: Warehouse, learn_before: date, desk: Desk = DESK
) -> None:
    """Train word weights on manually labelled mail sent before `learn_before`, and store them."""
    with warehouse.update() as txn:
        txn.replace(
            LEARNED_WEIGHTS,
            learn_word_weights(
                get_inbox_mail(source["messages"], desk), learn_before, desk
            ),
        )


def get_untriaged_mail(txn: Transaction, messages: DataFrame, desk: Desk) -> DataFrame:
    """Return the inbox mail that has not been triaged yet."""
    return txn.unseen(TRIAGE_LOG, get_inbox_mail(messages, desk), ["message_id"])


def get_subject_keys(mail: DataFrame) -> Keys:
    """Return lookup keys for the ticket summaries that the given inbox mail could reply to."""
    return Keys(mail.select(reply_key().alias("summary")), "summary")


def record_triage(
    txn: Transaction,
    triaged: DataFrame,
    desk: Desk,
    tracker_ids: DataFrame | None = None,
) -> None:
    """Write triage outcomes and the resulting tickets, comments and notifications to a transaction.

    `tracker_ids` maps a ticket's `own_id` to the `ticket_id` to use instead.
    """
    tickets, comments = new_tickets(triaged, desk), reply_comments(triaged, desk)
    txn.append(TRIAGE_LOG, triaged)
    txn.append(NEW_TICKETS, tickets)
    if tracker_ids is not None:
        tickets, comments = (
            apply_tracker_ids(df, tracker_ids) for df in (tickets, comments)
        )
    txn.append(REPLY_COMMENTS, comments)
    txn.append(OUTBOX, build_triage_notices(tickets, comments, desk))
    # Skip ids already in the archive: an earlier run created those tickets from the same messages.
    archived = txn.lookup(TICKET_ARCHIVE, Keys(tickets, "ticket_id"))
    txn.append(
        TICKET_ARCHIVE,
        build_initial_archive_rows(anti_join(tickets, archived, ["ticket_id"]), desk),
    )


def _triage_new_mail(txn: Transaction, source: Source, desk: Desk) -> DataFrame:
    mail = get_untriaged_mail(txn, source["messages"], desk)
    archive = txn.seeded(
        TICKET_ARCHIVE,
        source["ticket_archive"],
        get_subject_keys(mail),
        is_open(desk.closed_to_replies),
    )
    return materialize(triage(mail, source["desk_rules"], archive, desk))
