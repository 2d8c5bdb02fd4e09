"""Predefined mail jobs and reports that run against a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftdesk.functions.clock import timestamp_literal
from shiftdesk.plans.mail import jobs, links, scoring, traffic, triage
from shiftdesk.plans.mail.models import predict_request_probabilities
from shiftdesk.plans.mail.screening import (
    get_inbox_mail,
    screen_mail,
    deduplicate_messages,
)
from shiftdesk.session import materialize
from shiftdesk.sinks.outbox import OUTBOX
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.tables import FileSource

# The request model is trained on mail sent before this date and scores the rest.
HOLDOUT_START_DATE = date(2025, 1, 20)


def mail_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Run triage, which also stores tickets, comments and notifications, and return each inbox message's outcome."""
    warehouse = Warehouse.scratch(spark)
    jobs.triage_mail(FileSource(spark, folder), warehouse)
    return warehouse.read(jobs.TRIAGE_LOG).drop("sent_at", "opened_by")


def service_desk_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Run mail triage and ticket sync, and return every notification in the outbox."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_desk_cycle(FileSource(spark, folder), warehouse)
    return warehouse.read(OUTBOX).select(
        "kind", "source_id", "channel", "recipient", "cc", "subject", "body"
    )


def mail_to_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Run triage, ticket linking and sync end to end, and return the resulting archive."""
    warehouse = Warehouse.scratch(spark)
    jobs.run_desk_cycle(FileSource(spark, folder), warehouse, link=True)
    return jobs.read_archive_with_origins(warehouse.latest())


def mail_ticket_links(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket opened by mail with its tracker id, plus the unmatched records from both sides."""
    warehouse = Warehouse.scratch(spark)
    jobs.link_tickets(FileSource(spark, folder), warehouse)
    return warehouse.read(jobs.TICKET_LINKS)


def mail_request_turnaround(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time to assignment, first answer and closure for each ticket opened by mail."""
    source = FileSource(spark, folder)
    accepted = _load_triaged_mail(spark, folder).where(
        F.col("outcome") == triage.NEW_TICKET
    )
    mail_tickets = materialize(
        accepted.select("message_id", F.col("sender").alias("customer"), "sent_at")
    )
    unlinked = mail_tickets.withColumn("ticket_id", F.lit(None))
    mail_links = links.ticket_links(
        unlinked, source["mail_issues"], source["ticket_archive"]
    )
    requests = (
        mail_links.where(F.col("state") == links.LINKED)
        .select("message_id", "ticket_id")
        .join(mail_tickets, "message_id")
    )
    return links.with_turnaround_times(requests, source["mail_issues"])


def mail_screening(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inbox message's sender, normalised subject and screening verdict."""
    return deduplicate_messages(
        screen_mail(*_load_mail_and_rules(spark, folder)).select(
            "message_id", "sender", "summary", "verdict"
        )
    )


def keyword_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each inbox message against the weighted lexicon."""
    return scoring.compute_keyword_scores(*_load_mail_and_rules(spark, folder))


def reply_comments(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer reply as a comment on the open ticket that matches its subject."""
    return triage.reply_comments(_load_triaged_mail(spark, folder))


def new_ticket_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return one ticket per accepted message, with a deterministic id that is stable across retries."""
    return triage.new_tickets(_load_triaged_mail(spark, folder)).drop("created")


def lexicon_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each lexicon word's weight, match count and the number of acceptances that depend on it."""
    return scoring.compute_lexicon_usage(*_load_mail_and_rules(spark, folder))


def score_threshold_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Return precision and recall for every acceptance threshold from 0 to 30."""
    return scoring.evaluate_thresholds(*_load_mail_and_rules(spark, folder))


def frequent_unscored_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return frequent inbox words that are missing from the lexicon, as candidates to add."""
    return scoring.find_frequent_unscored_words(*_load_mail_and_rules(spark, folder))


def mail_threads(spark: SparkSession, folder: str) -> DataFrame:
    """Group inbox mail into threads to show which requests get repeated follow-ups."""
    return traffic.group_into_threads(
        get_inbox_mail(FileSource(spark, folder)["messages"])
    )


def lookalike_senders(spark: SparkSession, folder: str) -> DataFrame:
    """Return senders that pass the allow list only because a trusted substring appears inside an unrelated address."""
    return traffic.find_lookalike_senders(
        *_load_mail_and_rules(spark, folder),
        FileSource(spark, folder)["ticket_archive"],
    )


def distinct_senders_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate number of distinct senders per day and per trailing week."""
    return traffic.estimate_distinct_senders(FileSource(spark, folder)["messages"])


def learned_request_scores(
    spark: SparkSession, folder: str, holdout_start: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Train on mail before `holdout_start`, and return the request probability and keyword score of the remaining mail."""
    warehouse = Warehouse.scratch(spark)
    jobs.train_request_model(FileSource(spark, folder), warehouse, holdout_start)
    mail, rules = _load_mail_and_rules(spark, folder)
    holdout = mail.where(F.col("sent_at") >= timestamp_literal(holdout_start))
    return (
        scoring.compute_keyword_scores(holdout, rules, "is_request")
        .join(
            predict_request_probabilities(
                holdout, warehouse.read(jobs.LEARNED_WEIGHTS)
            ),
            "message_id",
        )
        .select(
            "message_id",
            "is_request",
            F.col("score").alias("lexicon_score"),
            "probability",
        )
    )


def _load_mail_and_rules(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    source = FileSource(spark, folder)
    return get_inbox_mail(source["messages"]), source["desk_rules"]


def _load_triaged_mail(spark: SparkSession, folder: str) -> DataFrame:
    return triage.triage(
        *_load_mail_and_rules(spark, folder),
        FileSource(spark, folder)["ticket_archive"],
    )
