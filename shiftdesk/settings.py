"""Per-desk configuration: keywords, addresses and reporting dates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

# Default reporting time and time zone for the built-in queries.
REPORT_TIME = datetime(2025, 1, 31, 12)
REPORT_DATE = REPORT_TIME.date()
HEAD_OFFICE_ZONE = "MSK"
HEAD_OFFICE_UTC_OFFSET_S = 3 * 3_600


@dataclass(frozen=True)
class Desk:
    """Configuration of a service desk: its addresses and the phrases used to parse and compose messages."""

    address: str = "reports@desk.example"
    chat_group: str = "desk-group"
    footer: str = "Reporting desk"

    inbox_folder: str = "Inbox"
    requests_folder: str = "Reports"
    chat_folder: str = "Chat"

    sign_off: str = "best regards"
    minimum_score: int = 12
    help_word: str = "help"

    customer_tag: str = "#S"
    relay_phrase: str = "Customer writes"
    bot_account: str = "Desk Bot"

    project: str = "BI"
    issue_type: str = "Task"
    first_status: str = "Open"
    closed_to_replies: tuple[str, ...] = ("Done",)
    closed_to_sync: tuple[str, ...] = ("Done", "Closed")


DESK = Desk()
