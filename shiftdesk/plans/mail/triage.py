"""Classify inbox mail as replies, new tickets or noise, and build the resulting tickets, comments and notifications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.text import normalize_subject, null_to_empty, strip_signature
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.mail.scoring import with_scores
from shiftdesk.plans.mail.screening import PASSED, screen_mail
from shiftdesk.plans.tickets.archive import filter_open_tickets
from shiftdesk.settings import DESK, Desk
from shiftdesk.sinks.outbox import build_chat_notifications, build_mail_notifications

REPLY = "reply"
NEW_TICKET = "new_ticket"
LOW_SCORE = "low_score"

_MAIL_COLUMNS = ("message_id", "sent_at", "sender", "fragment", "summary", "body")


def ticket_id_for(message_id: Column, desk: Desk) -> Column:
    """Derive a ticket id from the message id. It is deterministic, so retries produce the same id."""
    return F.concat(F.lit(f"{desk.project}-MAIL-"), message_id.cast("string"))


def reply_key() -> Column:
    """Return the join key against ticket summaries. Normalising again strips markers exposed by the first pass."""
    return normalize_subject(F.col("summary"))


def triage(
    mail: DataFrame, rules: DataFrame, archive: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Return one row per inbox message with its triage `outcome`.

    A message that passes screening is a reply if its subject matches an open ticket; `reply_to` is the lowest matching
    id. Other passing messages get a `score` that determines whether they open a ticket. Messages are matched only
    against the given archive, never against tickets opened in the same batch. If the archive has an `opened_by` column,
    tickets where it is null take precedence, followed by the ticket opened by the earliest message.
    """
    passed = F.col("verdict") == PASSED
    matched = (
        screen_mail(mail, rules, desk)
        .withColumns(
            {
                "body": F.when(passed, F.col("body")),
                "reply_key": F.when(passed, reply_key()),
            }
        )
        .transform(join_lookup, _get_reply_targets(archive, desk), "reply_key", "left")
        .select(*_MAIL_COLUMNS, "verdict", "reply_to", "opened_by")
    )
    scored = with_scores(matched, rules, passed & F.isnull("reply_to"), desk)
    outcome = (
        F.when(~passed, F.col("verdict"))
        .when(F.col("reply_to").isNotNull(), REPLY)
        .when(F.col("score") >= desk.minimum_score, NEW_TICKET)
        .otherwise(LOW_SCORE)
    )
    return scored.select(
        *_MAIL_COLUMNS, outcome.alias("outcome"), "reply_to", "opened_by", "score"
    )


def reply_comments(triaged: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Convert each reply into a tagged comment on its ticket, with the signature stripped."""
    text = strip_signature(
        null_to_empty("body"), [desk.sign_off, desk.sign_off.capitalize()]
    )
    return triaged.dropna(subset="reply_to").select(
        "message_id",
        F.col("reply_to").alias("ticket_id"),
        "sender",
        F.concat(F.lit(f"{desk.relay_phrase}: {desk.customer_tag}"), text).alias(
            "comment_text"
        ),
        *_cycle_columns(triaged),
    )


def new_tickets(triaged: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Build one tracker ticket per accepted message."""
    return triaged.where(F.col("outcome") == NEW_TICKET).select(
        "message_id",
        ticket_id_for(F.col("message_id"), desk).alias("ticket_id"),
        F.lit(desk.project).alias("project"),
        F.lit(desk.issue_type).alias("issuetype"),
        "summary",
        F.col("body").alias("description"),
        F.col("sender").alias("customer"),
        *_cycle_columns(triaged),
    )


def build_triage_notices(
    tickets: DataFrame, comments: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Build outbox rows: a chat notification per new ticket and reply, and a customer acknowledgement per new ticket."""
    chat_fields = {
        "source_id": F.col("message_id"),
        "recipient": F.lit(desk.chat_group),
    }
    mail_fields = {
        "source_id": F.col("message_id"),
        "recipient": F.col("customer"),
        "subject": F.col("summary"),
    }
    new_ticket_body = F.format_string(
        "New ticket %s: %s\n%s writes: %s",
        "ticket_id",
        "summary",
        "customer",
        null_to_empty("description"),
    )
    ack_body = F.format_string(
        "Your request has been registered as ticket %s.", "ticket_id"
    )
    reply_body = F.format_string("%s\nTicket: %s", "comment_text", "ticket_id")
    return (
        build_chat_notifications(
            tickets, NEW_TICKET, body=new_ticket_body, **chat_fields
        )
        .union(
            build_mail_notifications(
                tickets, "acknowledgement", desk, body=ack_body, **mail_fields
            )
        )
        .union(
            build_chat_notifications(
                comments, "customer_reply", body=reply_body, **chat_fields
            )
        )
    )


def _get_reply_targets(archive: DataFrame, desk: Desk) -> DataFrame:
    opened_by = (
        F.col("opened_by")
        if "opened_by" in archive.columns
        else F.lit(None).cast("long")
    )
    return (
        filter_open_tickets(archive, desk.closed_to_replies)
        .groupBy(F.col("summary").alias("reply_key"))
        .agg(
            F.min(
                F.struct(
                    opened_by.alias("opened_by"), F.col("ticket_id").alias("reply_to")
                )
            ).alias("receiver")
        )
        .select("reply_key", "receiver.*")
    )


def _cycle_columns(triaged: DataFrame) -> list[str]:
    """Return the cycle columns present in `triaged`, so that they propagate to derived rows."""
    return [name for name in ("cycle", "cycle_start") if name in triaged.columns]
