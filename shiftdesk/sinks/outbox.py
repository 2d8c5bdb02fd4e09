"""Outbox table with one row per notification. Jobs only enqueue; a sender per channel fetches and delivers them.

`source_id` identifies the mail, ticket, snapshot, chat update or run that triggered a notification. When one source
triggers several of the same kind, `detail_id` distinguishes them by ticket snapshot or requested rule. Desk
notifications also carry their ticket ID, and those from the continuous desk carry the cycle that produced them.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftdesk.settings import Desk
from shiftdesk.sinks.table import VERSION_COLUMN, Table
from shiftdesk.sinks.warehouse import Warehouse

CHANNELS = CHAT, MAIL = ("chat", "mail")
OUTBOX = Table(
    "outbox",
    """kind string, source_id string, detail_id bigint, ticket_id string, cycle_start timestamp_ntz, channel string,
    recipient string, cc string, subject string, body string, attachments array<string>""",
    stamped=True,
)


class NotificationBatch(NamedTuple):
    """Pending notifications (`notices`) and the `receipt` a sender uses to acknowledge the whole batch."""

    notices: DataFrame
    receipt: int


def build_chat_notifications(
    events_df: DataFrame, kind: str, **columns: Column
) -> DataFrame:
    """Build one chat notification per event. `columns` sets outbox columns by name; the rest are null."""
    return _build_notifications(
        events_df, kind=F.lit(kind), channel=F.lit(CHAT), **columns
    )


def build_mail_notifications(
    events_df: DataFrame, kind: str, desk: Desk, body: Column, **columns: Column
) -> DataFrame:
    """Build one mail per event, like `build_chat_notifications`, with the desk's footer and its address in CC."""
    full_body = F.concat(body, F.lit(f"\n\n{desk.footer}"))
    return _build_notifications(
        events_df,
        kind=F.lit(kind),
        channel=F.lit(MAIL),
        cc=F.lit(desk.address),
        body=full_body,
        **columns,
    )


def fetch_notices(warehouse: Warehouse, channel: str) -> NotificationBatch:
    """Fetch a channel's unacknowledged notifications. Acknowledged ones are not read again.

    Each has a `notice_id`, which lets a sender deduplicate redeliveries after a partial failure.
    """
    acked_version = (
        _get_receipt_warehouse(warehouse, channel).latest().marks.get("confirmed", 0)
    )
    snapshot = warehouse.latest()
    pending_df = snapshot.added_since(OUTBOX, acked_version).where(
        F.col("channel") == channel
    )
    notice_id = F.concat_ws(
        ":", VERSION_COLUMN, "kind", "source_id", "detail_id", "ticket_id"
    ).alias("notice_id")
    return NotificationBatch(
        pending_df.select(notice_id, "*").drop(VERSION_COLUMN), snapshot.number
    )


def confirm_notices(warehouse: Warehouse, channel: str, receipt: int) -> None:
    """Acknowledge delivery of all of a channel's notifications in the batch identified by `receipt`.

    Notifications enqueued after that batch was fetched are returned by the next fetch.
    """
    if receipt > warehouse.latest().number:
        raise ValueError(f"No fetch can have given the receipt {receipt}.")
    with _get_receipt_warehouse(warehouse, channel).update() as txn:
        txn.marks["confirmed"] = max(receipt, txn.marks.get("confirmed", 0))


def _get_receipt_warehouse(warehouse: Warehouse, channel: str) -> Warehouse:
    """Return the channel's own warehouse for receipts, which avoids write conflicts with jobs and the other sender."""
    if channel not in CHANNELS:
        raise ValueError(f"The channels are {' and '.join(CHANNELS)}.")
    return Warehouse(warehouse.spark, f"{warehouse.root.path}/_senders/{channel}")


def _build_notifications(events_df: DataFrame, **columns: Column) -> DataFrame:
    context_columns = (
        name for name in ("ticket_id", "cycle_start") if name in events_df.columns
    )
    notifications_df = events_df.select(
        *context_columns, *(value.alias(name) for name, value in columns.items())
    )
    return notifications_df.to(StructType.fromDDL(OUTBOX.schema))
