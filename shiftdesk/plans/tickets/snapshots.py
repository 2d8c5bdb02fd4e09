"""Flatten the tracker's nested issue snapshots."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.clock import parse_iso_date
from shiftdesk.functions.text import to_display_string, strip_markup
from shiftdesk.operators.relational import latest_per_key
from shiftdesk.settings import DESK, Desk

SNAPSHOT_ORDER = ["fetched_at", "snapshot_id"]
ISSUE_FIELDS = [
    "issuetype",
    "status",
    "summary",
    "description",
    "created",
    "resolutiondate",
    "assignee",
]


def union_snapshots(*tables: DataFrame) -> DataFrame:
    """Union snapshot tables, adding `table_no` because snapshot ids are unique only within a table."""
    numbered_tables = (
        table.withColumn("table_no", F.lit(table_no))
        for table_no, table in enumerate(tables)
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), numbered_tables
    )


def table_no_columns(df: DataFrame) -> list[str]:
    """Return the column that disambiguates ids after `union_snapshots`, or an empty list for a single table."""
    return ["table_no"] if "table_no" in df.columns else []


def fetch_order_columns(df: DataFrame) -> list[str]:
    """Return the columns that sort snapshots in fetch order, including tie-breakers."""
    return [*SNAPSHOT_ORDER, *table_no_columns(df)]


def flatten(
    issues: DataFrame, desk: Desk = DESK, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Flatten each snapshot into one row, keeping `passthrough_columns` unchanged.

    `description` is the status description, matching the archive; the ticket's own text is in `details`.
    `comments` is the customer-facing digest, `tagged` counts its comments, and `attachments` holds the customer's files.
    """
    issue = F.col("issue")
    tagged_comments = F.filter(
        F.coalesce(issues.comments, F.array()),
        lambda comment: comment.body.contains(desk.customer_tag),
    )
    return issues.select(
        "ticket_id",
        *fetch_order_columns(issues),
        issue.issuetype["name"].alias("issuetype"),
        issue.status["name"].alias("status"),
        "issue.summary",
        "issue.status.description",
        _local_date(issue.created).alias("created"),
        _local_date(issue.resolutiondate).alias("resolutiondate"),
        "issue.assignee",
        issue.description.alias("details"),
        _comment_digest(tagged_comments, desk).alias("comments"),
        F.array_size(tagged_comments).alias("tagged"),
        _referenced_attachments(issues.attachments, issues.comments).alias(
            "attachments"
        ),
        *passthrough_columns,
    )


def get_latest_snapshots(
    issues: DataFrame, columns: Sequence[str] = ISSUE_FIELDS, desk: Desk = DESK
) -> DataFrame:
    """Return `columns` from each ticket's latest snapshot. Only the required columns are read and shuffled."""
    required_columns = dict.fromkeys(["ticket_id", *SNAPSHOT_ORDER, *columns])
    latest = latest_per_key(
        flatten(issues, desk).select(*required_columns), ["ticket_id"], SNAPSHOT_ORDER
    )
    return latest.select("ticket_id", *columns)


def _local_date(timestamp_str: Column) -> Column:
    """Parse the date as written by the tracker; parsing the full timestamp would shift it by the time zone offset."""
    return parse_iso_date(F.substring(timestamp_str, 1, len("yyyy-MM-dd")))


def _comment_digest(comments: Column, desk: Desk) -> Column:
    """Concatenate comments, one per line, removing the bot's name from those it relayed for the customer."""
    lines = F.transform(
        comments,
        lambda comment: F.concat(
            to_display_string(comment.author), F.lit(": "), comment.body, F.lit("\n")
        ),
    )
    relay_prefix = f"{desk.bot_account}: {desk.relay_phrase}"
    return F.replace(
        F.array_join(lines, ""), F.lit(relay_prefix), F.lit(desk.relay_phrase)
    )


def _referenced_attachments(attachments: Column, comments: Column) -> Column:
    """Number the attachments from 1 and keep those whose filename is the entire text of a comment, ignoring markup."""

    def with_attachment_no(file: Column, index: Column) -> Column:
        return F.struct(
            (index + 1).alias("attachment_no"),
            file.filename.alias("filename"),
            file.content.alias("content"),
        )

    def filter_referenced(comment_texts: Column) -> Column:
        return F.filter(
            F.transform(attachments, with_attachment_no),
            lambda file: F.array_contains(comment_texts, file.filename),
        )

    # Wrap the comment texts in a single-element array so they are evaluated once rather than once per attachment.
    referenced = F.transform(
        F.array(F.transform(comments.body, strip_markup)), filter_referenced
    )[0]
    return F.when(F.array_size(attachments) > 0, referenced).otherwise(F.array())
