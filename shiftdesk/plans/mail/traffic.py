"""Mail traffic reports on senders and threads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.functions.clock import HOUR_S, period_index, add_seconds
from shiftdesk.functions.numbers import null_to_zero
from shiftdesk.operators.fragments import with_first_fragment
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.mail.rules import build_rule_lookup, get_rule_list
from shiftdesk.plans.mail.screening import resolved_sender, deduplicate_messages
from shiftdesk.plans.mail.triage import NEW_TICKET, REPLY, triage
from shiftdesk.session import materialize
from shiftdesk.settings import DESK, Desk

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
_SKETCH_BITS = 14


def flatten_messages(messages: DataFrame) -> DataFrame:
    """Return one flat row per message, with the resolved sender, attachment names and total attachment size in bytes."""
    attachments = F.coalesce("attachments", F.array())
    total_bytes = F.aggregate(
        attachments.content,
        F.lit(0).cast("long"),
        lambda acc, x: acc + null_to_zero(F.length(x)),
    )
    return deduplicate_messages(
        messages.select(
            "message_id",
            "folder",
            "sent_at",
            resolved_sender().alias("sender"),
            "recipients",
            "subject",
            "body",
            attachments.filename.alias("attachment_names"),
            total_bytes.alias("attachment_bytes"),
        )
    )


def group_into_threads(mail: DataFrame, max_gap_h: int = 72) -> DataFrame:
    """Sessionise inbox mail into threads by summary, starting a new thread after a gap of more than `max_gap_h` hours.

    Time is bucketed into blocks of that length. A thread boundary cannot fall between two messages in the same block, so
    mail is pre-aggregated per block and only the aggregates are sorted. This avoids skew from automated senders that
    repeat one subject.
    """
    gap_s = max_gap_h * HOUR_S
    by_sender = materialize(
        deduplicate_messages(mail.where(F.col("summary") != ""))
        .groupBy(
            "summary", period_index(F.col("sent_at"), gap_s).alias("block"), "sender"
        )
        .agg(
            F.min(F.struct("sent_at", "message_id")).alias("first"),
            F.max("sent_at").alias("last"),
            F.count("*").alias("mails"),
        )
    )
    block_window = Window.partitionBy("summary").orderBy("block")
    continues_thread = F.col("start") <= add_seconds(
        F.lag("end").over(block_window), gap_s
    )
    blocks = (
        by_sender.groupBy("summary", "block")
        .agg(F.min("first.sent_at").alias("start"), F.max("last").alias("end"))
        .withColumn("opens", ~continues_thread.eqNullSafe(True))
        .select(
            "summary", "block", F.count_if("opens").over(block_window).alias("thread")
        )
    )
    return (
        join_lookup(by_sender, blocks, ["summary", "block"])
        .groupBy("summary", "thread")
        .agg(
            F.min("first").message_id.alias("first_message_id"),
            F.min("first").sent_at.alias("started_at"),
            F.max("last").alias("ended_at"),
            F.sum("mails").alias("mails"),
            F.count_distinct("sender").alias("senders"),
        )
        .select(
            "first_message_id", "summary", "started_at", "ended_at", "mails", "senders"
        )
    )


def find_lookalike_senders(
    mail: DataFrame, rules: DataFrame, archive: DataFrame, desk: Desk = DESK
) -> DataFrame:
    """Find senders whose address contains an allow list entry but does not end with any.

    These senders are identified first, so that only their mail is triaged to count the resulting tickets and replies.
    """
    suffixes = F.transform(
        F.sequence(F.lit(0), F.length("sender")),
        lambda length: F.right("sender", length),
    )
    lookalikes = materialize(
        with_first_fragment(
            mail.select("sender").distinct(),
            F.col("sender"),
            get_rule_list(rules, "allow"),
            "fragment",
        )
        .dropna()
        .withColumn("ending", F.explode(suffixes))
        .transform(
            join_lookup,
            build_rule_lookup(rules, "allow", "ending", "genuine"),
            "ending",
            "left",
        )
        .groupBy("sender")
        .agg(F.count("genuine").alias("genuine_endings"))
        .where(F.col("genuine_endings") == 0)
    )
    return (
        triage(
            join_lookup(mail, lookalikes, "sender", "left_semi"), rules, archive, desk
        )
        .groupBy("sender", "fragment")
        .agg(
            F.count("*").alias("mails"),
            F.count_if(F.col("outcome") == NEW_TICKET).alias("tickets"),
            F.count_if(F.col("outcome") == REPLY).alias("replies"),
            F.min("sent_at").alias("first_sent_at"),
        )
    )


def estimate_distinct_senders(messages: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Estimate distinct senders per folder and day, and over a trailing 7-day window by merging daily HLL sketches."""
    trailing_week = (
        Window.partitionBy("folder").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    mail = messages.where(
        F.col("folder").isin(desk.inbox_folder, desk.requests_folder)
        & resolved_sender().isNotNull()
    )
    sent_date = F.col("sent_at").cast("date")
    sender_hash = F.xxhash64(F.lower(resolved_sender()))
    return (
        mail.select(
            "message_id", "folder", sent_date.alias("date"), sender_hash.alias("sender")
        )
        .distinct()
        .groupBy("folder", "date")
        .agg(
            F.count("*").alias("mails"),
            F.hll_sketch_agg("sender", _SKETCH_BITS).alias("sketch"),
        )
        .withColumn("senders", F.hll_sketch_estimate("sketch"))
        .withColumn(
            "senders_7d",
            F.hll_sketch_estimate(F.hll_union_agg("sketch").over(trailing_week)),
        )
        .drop("sketch")
    )
