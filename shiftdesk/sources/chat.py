"""Parse chat updates from the bot service's raw poll responses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.json_text import is_json, parse_json_fields
from shiftdesk.operators.relational import earliest_per_key, with_columns_once
from shiftdesk.settings import DESK, Desk

# Read elements as raw strings and parse them individually, so one malformed element does not invalidate the rest.
_POLL_SCHEMA = "result array<string>"
# That strips the quotes from string elements, which could then be mistaken for objects. To tell them apart, the
# response is parsed again with escaped quotes removed, so no string element can contain a quoted field name.
_ESCAPED_QUOTE = r'(?<!\\)((?:\\\\)*+)\\(?:"|u0022)'
_UPDATE_SCHEMA = """
    update_id bigint,
    message struct<`from`: struct<id: string, first_name: string>, chat: struct<id: string>, text: string>
"""


def parse_chat_updates(messages_df: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Parse updates and deduplicate by `update_id`, keeping the earliest. Responses with invalid JSON are skipped."""
    body = F.col("body")
    elements = parse_json_fields(F.col("body"), _POLL_SCHEMA).result
    stripped_elements = parse_json_fields(
        F.regexp_replace(body, _ESCAPED_QUOTE, "$1"), _POLL_SCHEMA
    ).result
    json_objects = F.zip_with(
        elements,
        stripped_elements,
        lambda element, stripped: F.when(stripped.contains('"'), element),
    )
    updates_df = (
        messages_df.where(F.col("folder") == desk.chat_folder)
        .select(
            "sent_at", "message_id", F.posexplode(F.when(is_json(body), json_objects))
        )
        .transform(
            with_columns_once, update=parse_json_fields(F.col("col"), _UPDATE_SCHEMA)
        )
        .select("sent_at", "message_id", "pos", "update.*")
        .dropna(subset="update_id")
    )
    return earliest_per_key(
        updates_df, ["update_id"], ["sent_at", "message_id", "pos"]
    ).select(
        "update_id",
        F.col("sent_at").alias("received_at"),
        F.col("message.from.id").try_cast("long").alias("user_id"),
        "message.from.first_name",
        F.col("message.chat.id").try_cast("long").alias("chat_id"),
        "message.text",
    )


def unreadable_polls(messages_df: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Return the poll responses whose body is missing or is not valid JSON."""
    is_malformed = (F.col("folder") == desk.chat_folder) & ~is_json(F.col("body"))
    return (
        messages_df.where(is_malformed)
        .select("message_id", "sent_at", "body")
        .distinct()
    )


def get_latest_update(updates_df: DataFrame) -> DataFrame:
    """Return the update with the highest ID, if any, and the offset from which to resume polling."""
    return (
        updates_df.orderBy(F.desc("update_id"))
        .limit(1)
        .withColumn("next_offset", F.col("update_id") + 1)
    )
