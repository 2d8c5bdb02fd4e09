"""Resolve sender addresses and screen inbox mail against the allow and ignore lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.text import normalize_subject
from shiftdesk.operators.fragments import with_first_fragment
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.mail.rules import build_rule_lookup, get_rule_list
from shiftdesk.settings import DESK, Desk

# The sender type of directory users, whose raw address is a directory path.
DIRECTORY_SENDER = "EX"
PASSED = "passed"


def resolved_sender() -> Column:
    """Return the sender's SMTP address for directory users, and the raw address otherwise."""
    return F.when(
        F.col("sender_type") == DIRECTORY_SENDER, F.col("sender_smtp")
    ).otherwise(F.col("sender_address"))


def get_inbox_mail(messages: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Return inbox messages, duplicates included, with the resolved `sender` and the normalised subject as `summary`."""
    derived_columns = {
        "sender": resolved_sender(),
        "summary": normalize_subject(F.col("subject")),
    }
    return messages.where(F.col("folder") == desk.inbox_folder).withColumns(
        derived_columns
    )


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per `message_id`; rows that share an id are copies of the same message."""
    return messages.dropDuplicates(["message_id"])


def screen_mail(mail: DataFrame, rules: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Add a screening `verdict` to inbox mail, and the allow list entry that matched the sender as `fragment`.

    The allow list uses substring matching, so it filters out noise but does not authenticate the sender.
    """
    verdict = (
        F.when(F.col("fragment").isNull(), "untrusted")
        .when(
            ~F.col("recipients").contains(desk.address).eqNullSafe(True), "misaddressed"
        )
        .when(F.col("ignored"), "ignored")
        .otherwise(PASSED)
    )
    return (
        with_first_fragment(
            mail, F.col("sender"), get_rule_list(rules, "allow"), "fragment"
        )
        .transform(
            join_lookup,
            build_rule_lookup(rules, "ignore", "sender", "ignored"),
            "sender",
            "left",
        )
        .withColumn("verdict", verdict)
        .drop("ignored")
    )
