"""Link tickets opened by mail to their tracker ids and compute turnaround times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import duration_minutes
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.ordered import build_time_ordering, with_previous_row
from shiftdesk.operators.relational import latest_per_key, anti_join
from shiftdesk.plans.tickets.snapshots import SNAPSHOT_ORDER
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk

LINKED = "linked"
PENDING = "pending"
DUPLICATE = "duplicate"
UNMATCHED = "unmatched"


def ticket_links(
    mail_tickets: DataFrame, mail_issues: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return one row per message that opened a ticket, plus one per tracker ticket not linked to such a message.

    `mail_tickets` has `message_id`, `customer` and `ticket_id`, which holds any existing link. Existing links are
    preserved. Any other message is linked to the first tracker ticket created from it that is not in the archive, and
    stays pending until there is one.
    """
    status = F.max_by("issue.status.name", F.struct(*SNAPSHOT_ORDER)).alias("status")
    tracker_tickets = materialize(get_tracker_tickets(mail_issues, status))
    first_tickets = get_first_unarchived_tickets(
        tracker_tickets, archive
    ).withColumnRenamed("ticket_id", "first_ticket")
    mail_links = materialize(
        mail_tickets.join(first_tickets, "message_id", "left").select(
            "message_id",
            F.coalesce("ticket_id", "first_ticket").alias("ticket_id"),
            "customer",
        )
    )
    linked = mail_links.dropna(subset="ticket_id")
    pending = mail_links.where(F.isnull("ticket_id"))
    unlinked_tickets = (
        anti_join(tracker_tickets, linked, ["ticket_id"])
        .transform(
            join_lookup,
            linked.select("message_id", F.lit(DUPLICATE).alias("state")),
            "message_id",
            "left",
        )
        .fillna(UNMATCHED, "state")
    )
    return (
        linked.join(tracker_tickets.select("ticket_id", "status"), "ticket_id", "left")
        .withColumn("state", F.lit(LINKED))
        .unionByName(
            pending.withColumn("state", F.lit(PENDING)), allowMissingColumns=True
        )
        .unionByName(unlinked_tickets, allowMissingColumns=True)
        .select("message_id", "ticket_id", "state", "customer", "status")
    )


def get_tracker_tickets(mail_issues: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate snapshots per ticket: the lowest `message_id`, the first snapshot id as `arrival`, and `extra_aggs`."""
    base_aggs = F.min("message_id").alias("message_id"), F.min("snapshot_id").alias(
        "arrival"
    )
    return mail_issues.groupBy("ticket_id").agg(*base_aggs, *extra_aggs)


def get_first_unarchived_tickets(
    tracker_tickets: DataFrame, archive: DataFrame
) -> DataFrame:
    """Return, for each message, the `ticket_id` of its earliest tracker ticket that is not in the archive."""
    unarchived = anti_join(
        tracker_tickets.dropna(subset="message_id"), archive, ["ticket_id"]
    )
    return unarchived.groupBy("message_id").agg(
        F.min_by("ticket_id", "arrival").alias("ticket_id")
    )


def apply_tracker_ids(df: DataFrame, tracker_ids: DataFrame) -> DataFrame:
    """Replace `ticket_id` with its mapping in `tracker_ids`, if any, keeping the original value as `own_id`."""
    joined = join_lookup(
        df.withColumnRenamed("ticket_id", "own_id"), tracker_ids, "own_id", "left"
    )
    return joined.withColumn("ticket_id", F.coalesce("ticket_id", "own_id"))


def with_turnaround_times(
    requests: DataFrame, mail_issues: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Add the minutes to assignment, first answer and closure to `requests`, which must have `ticket_id` and `sent_at`.

    An answer is a customer-facing comment that was not relayed by the desk's bot. Only the final closure counts, so a
    ticket that is open again has no time to closure. `reopenings` is the number of times the ticket was reopened.
    """

    def is_answer(comment: Column) -> Column:
        return comment.body.contains(desk.customer_tag) & ~comment.author.eqNullSafe(
            desk.bot_account
        )

    def minutes_until(timestamp: Column) -> Column:
        return duration_minutes(F.col("sent_at"), timestamp)

    snapshots = mail_issues.select(
        "ticket_id",
        *SNAPSHOT_ORDER,
        F.col("issue.assignee").isNotNull().alias("assigned"),
        F.exists("comments", is_answer).alias("answered"),
        F.col("issue.status.name")
        .isin(*desk.closed_to_sync)
        .eqNullSafe(True)
        .alias("closed"),
    )
    history = latest_per_key(
        join_lookup(snapshots, requests, "ticket_id"),
        ["ticket_id", "fetched_at"],
        ["snapshot_id"],
    )
    history = with_previous_row(
        materialize(history),
        build_time_ordering(["ticket_id"], "fetched_at"),
        "previous",
        ["closed"],
    )
    fetched_at = F.col("fetched_at")
    is_closed = F.col("closed")
    was_closed = F.col("previous.closed").eqNullSafe(True)
    closed_at = F.when(
        F.max_by(is_closed, fetched_at),
        F.max(F.when(is_closed & ~was_closed, fetched_at)),
    )
    return history.groupBy(*requests.columns).agg(
        minutes_until(F.min(F.when(F.col("assigned"), fetched_at))).alias(
            "assign_minutes"
        ),
        minutes_until(F.min(F.when(F.col("answered"), fetched_at))).alias(
            "answer_minutes"
        ),
        minutes_until(closed_at).alias("close_minutes"),
        F.count_if(was_closed & ~is_closed).alias("reopenings"),
    )
