"""Extract workbooks from email attachments and generate the file names they are saved under."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.plans.mail.screening import resolved_sender
from shiftdesk.settings import DESK, Desk
from shiftdesk.sources.workbooks import WORKBOOK_SUFFIX

# This offset maps any 64-bit message id to a positive number of at most 20 digits, so file names sort in id order.
_ID_OFFSET = Decimal(10**19)
_FILE_NAME_PATTERN = r"([0-9]{20})-([0-9]{10})\.xlsx\z"


def extract_attached_workbooks(messages: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Return the `content` of each workbook in the requests folder, with a unique `name` that sorts by arrival.

    Each row also includes the `sender` and the `site` derived from the original file name.
    """
    padded_id = F.lpad(
        (F.col("message_id") + F.lit(_ID_OFFSET)).cast("string"), 20, "0"
    )
    return (
        _explode_attachments(messages, desk)
        .where(F.lower("attachment.filename").endswith(WORKBOOK_SUFFIX))
        .select(
            F.format_string("%s-%010d.xlsx", padded_id, F.col("position") + 1).alias(
                "name"
            ),
            site_from_file_name(F.col("attachment.filename")).alias("site"),
            resolved_sender().alias("sender"),
            "attachment.content",
        )
        .dropDuplicates(["name"])
    )


def extract_attached_files(messages: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Return the `content` of every attachment in the requests folder, regardless of file name.

    `name` combines the sent time, message id and attachment number, e.g. `2025-01-17 10:30:00 42-1`.
    """
    sent_at = F.substring_index(F.col("sent_at").cast("string"), ".", 1)
    name = F.format_string("%s %d-%d", sent_at, "message_id", F.col("position") + 1)
    return (
        _explode_attachments(messages, desk)
        .select(name.alias("name"), "attachment.content")
        .dropDuplicates(["name"])
    )


def site_from_file_name(file_name: Column) -> Column:
    """Return the site name, which is the workbook's file name without its extension."""
    return F.left(file_name, F.length(file_name) - len(WORKBOOK_SUFFIX))


def with_attachment_keys(df: DataFrame) -> DataFrame:
    """Replace the `file_path` of saved workbook rows with the `message_id` and `attachment_no` parsed from it."""
    padded_id, attachment_no = (
        F.regexp_extract("file_path", _FILE_NAME_PATTERN, group) for group in (1, 2)
    )
    return df.select(
        (padded_id.cast("decimal(20,0)") - F.lit(_ID_OFFSET))
        .cast("long")
        .alias("message_id"),
        attachment_no.cast("int").alias("attachment_no"),
        "*",
    ).drop("file_path")


def _explode_attachments(messages: DataFrame, desk: Desk) -> DataFrame:
    request_messages = messages.where(F.col("folder") == desk.requests_folder)
    return request_messages.select(
        "*", F.posexplode("attachments").alias("position", "attachment")
    )
