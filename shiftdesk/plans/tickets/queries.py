"""Predefined ticket jobs and reports that run on a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.plans.tickets import history, sync, times
from shiftdesk.plans.tickets.archive import TICKET_ARCHIVE, find_shadowed_tickets
from shiftdesk.plans.tickets.jobs import sync_tickets
from shiftdesk.plans.tickets.models import suggest_assignees
from shiftdesk.plans.tickets.snapshots import get_latest_snapshots
from shiftdesk.settings import REPORT_DATE
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.tables import FileSource

BACKLOG_DATES = DateRange(date(2024, 12, 1), REPORT_DATE)
# The assignee model trains on tickets created before this date and makes suggestions for the rest.
HOLDOUT_START_DATE = date(2025, 1, 15)


def ticket_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Run one sync with the tracker and return the full stored archive."""
    warehouse = Warehouse.scratch(spark)
    sync_tickets(FileSource(spark, folder), warehouse)
    return warehouse.read(TICKET_ARCHIVE)


def current_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's latest snapshot as a flattened row."""
    return get_latest_snapshots(FileSource(spark, folder)["issues"])


def comment_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticket's customer-facing comments, concatenated into the digest sent to the customer."""
    return get_latest_snapshots(
        FileSource(spark, folder)["issues"], ["comments", "tagged"]
    ).withColumnRenamed("comments", "digest")


def referenced_attachments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the attachments referenced by a comment, which are the ones sent to the customer."""
    attachments = get_latest_snapshots(
        FileSource(spark, folder)["issues"], ["attachments"]
    ).select("ticket_id", F.inline("attachments"))
    return attachments.withColumn("size_bytes", F.length("content").cast("long")).drop(
        "content"
    )


def ticket_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return open tickets whose resolution date or customer-facing comments differ from the archive."""
    source = FileSource(spark, folder)
    changes = sync.find_changed_tickets(
        source["ticket_archive"],
        get_latest_snapshots(source["issues"], ["status", *sync.WATCHED_COLUMNS]),
    )
    resolution_changed = F.col("resolutiondate_changed").alias("resolution_changed")
    return changes.select(
        "ticket_id",
        "customer",
        "status",
        *sync.WATCHED_COLUMNS,
        resolution_changed,
        "comments_changed",
    )


def ticket_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return every change that would trigger a notification if the archive were synced after each snapshot."""
    source = FileSource(spark, folder)
    changes = sync.find_successive_changes(source["ticket_archive"], source["issues"])
    return changes.select(
        "snapshot_id", "ticket_id", "fetched_at", "status", *sync.WATCHED_COLUMNS
    )


def ticket_update_mails(spark: SparkSession, folder: str) -> DataFrame:
    """Return the customer update email for each changed ticket, including attachment names."""
    source = FileSource(spark, folder)
    changes = sync.find_changed_tickets(
        source["ticket_archive"],
        get_latest_snapshots(source["issues"], sync.SYNCED_FIELDS),
    )
    mails = sync.build_update_mails(changes)
    return mails.select(
        F.col("source_id").alias("ticket_id"),
        "recipient",
        "cc",
        "subject",
        "body",
        "attachments",
    )


def archive_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the archive with the tracker, returning one row per ticket."""
    source = FileSource(spark, folder)
    return sync.compute_archive_drift(source["ticket_archive"], source["issues"])


def duplicate_open_tickets(spark: SparkSession, folder: str) -> DataFrame:
    """Return open tickets whose customer replies are routed to another open ticket with the same summary."""
    return find_shadowed_tickets(FileSource(spark, folder)["ticket_archive"])


def ticket_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the status and assignee history from snapshots, since the archive does not store it."""
    return history.build_status_history(FileSource(spark, folder)["issues"])


def ticket_backlog_daily(
    spark: SparkSession, folder: str, date_range: DateRange = BACKLOG_DATES
) -> DataFrame:
    """Return daily counts of opened, resolved and outstanding tickets per assignee."""
    return history.compute_daily_backlog(
        FileSource(spark, folder)["issues"], date_range
    )


def ticket_resolution_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return days to resolution by ticket type and assignee, with subtotals."""
    return history.compute_resolution_times(FileSource(spark, folder)["issues"])


def tracker_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the tracker's timestamp strings into head-office time. Unparseable values are also quarantined."""
    warehouse = Warehouse.scratch(spark)

    def parse_table(table: str) -> DataFrame:
        times.parse_table_times(FileSource(spark, folder), warehouse, table)
        origin_columns = F.lit(table).alias("table_name"), F.col("row_id").cast(
            "long"
        ).alias("snapshot_id")
        return (
            warehouse.read(times.parsed_times(table))
            .select(*origin_columns, "*")
            .drop("row_id")
        )

    return parse_table("issues").union(parse_table("mail_issues"))


def assignee_suggestion(
    spark: SparkSession, folder: str, start_date: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Suggest an analyst for each recent ticket, based on the text of previously assigned tickets."""
    return suggest_assignees(FileSource(spark, folder)["issues"], start_date)
