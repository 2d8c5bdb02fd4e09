"""Assignee suggestions based on the text of previously assigned tickets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.tickets.snapshots import get_latest_snapshots
from shiftdesk.session import materialize

# Smoothing prior: a word that appears in this many tickets has its lift halved.
_PRIOR_TICKETS = 5


def suggest_assignees(issues: DataFrame, start_date: date) -> DataFrame:
    """Return a `suggested` analyst for each ticket created on or after `start_date`.

    A word's lift for an analyst is the increase in the probability that a ticket is theirs given that word, floored at
    zero. All lifts contribute, so a word shared by a large team still points to that team. The analyst with the highest
    sum of squared lifts is chosen; squaring dampens noise from common words. Tickets with no known words fall back to
    the analyst with the most tickets.
    """
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "summary", "details")), F.lit(r"\p{L}+"), 0
    )
    tickets = get_latest_snapshots(
        issues, ["created", "assignee", "summary", "details"]
    )
    tickets = materialize(
        tickets.select(
            "ticket_id", "created", "assignee", F.array_distinct(words).alias("words")
        )
    )
    is_recent = DateRange(start_date).holds(F.col("created"))
    recent_tickets = tickets.where(is_recent)
    training_tickets = tickets.where(~is_recent).dropna(subset="assignee")
    predictions = (
        recent_tickets.select("ticket_id", F.explode("words").alias("word"))
        .transform(join_lookup, _compute_word_lifts(training_tickets), "word")
        .groupBy("ticket_id", "assignee")
        .agg(
            F.sum((F.col("lift") ** 2).cast("decimal(18,17)")).alias("evidence"),
            F.max("share").alias("share"),
        )
        .groupBy("ticket_id")
        .agg(
            F.max_by("assignee", F.struct("evidence", "share", "assignee")).alias(
                "best"
            )
        )
    )
    fallback_assignee = (
        training_tickets.groupBy("assignee")
        .count()
        .agg(F.max_by("assignee", F.struct("count", "assignee")))
    )
    suggested = F.coalesce("best", fallback_assignee.scalar()).alias("suggested")
    return recent_tickets.join(predictions, "ticket_id", "left").select(
        "ticket_id", "assignee", suggested
    )


def _compute_word_lifts(tickets: DataFrame) -> DataFrame:
    assignee_shares = tickets.groupBy("assignee").agg(
        (F.count("*") / tickets.count()).alias("share")
    )
    pair_counts = (
        tickets.select("assignee", F.explode("words").alias("word"))
        .groupBy("word", "assignee")
        .count()
    )
    lift = (F.col("count") - F.col("uses") * F.col("share")) / (
        F.col("uses") + _PRIOR_TICKETS
    )
    return (
        join_lookup(
            pair_counts,
            pair_counts.groupBy("word").agg(F.sum("count").alias("uses")),
            "word",
        )
        .transform(join_lookup, assignee_shares, "assignee")
        .select("word", "assignee", "share", F.greatest(lift, F.lit(0.0)).alias("lift"))
    )
