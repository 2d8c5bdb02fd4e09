"""Task intake from mail, chat and schedules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import null_to_zero
from shiftdesk.operators.fragments import with_first_fragment
from shiftdesk.operators.joins import join_lookup
from shiftdesk.plans.mail.rules import get_rule_list
from shiftdesk.plans.mail.screening import resolved_sender, deduplicate_messages
from shiftdesk.plans.tasks.commands import with_command
from shiftdesk.settings import DESK, Desk

BY_MAIL = "mail"
BY_CHAT = "chat"
BY_SCHEDULE = "schedule"
MAIL_SYSTEM = "Mail"

_TASK_COLUMNS = ["task_name", "customer", "system_name", "params"]
_PARAMS_JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": "false",
}


def route_mail(messages: DataFrame, rules: DataFrame, desk: Desk = DESK) -> DataFrame:
    """Convert allowlisted mail in the requests folder to task requests, named by the first route matching the subject.

    The allowlist is matched against the raw sender address. `params` holds the mail as JSON, with base64 attachments.
    """
    params = F.to_json(
        F.struct("subject", "body", "sent_at", "attachments"), _PARAMS_JSON_OPTIONS
    )
    return deduplicate_messages(
        messages.where(F.col("folder") == desk.requests_folder)
        .transform(
            with_first_fragment,
            F.col("sender_address"),
            get_rule_list(rules, "allow"),
            "fragment",
        )
        .transform(
            with_first_fragment,
            F.lower("subject"),
            get_rule_list(rules, "route"),
            "task_name",
        )
        .dropna(subset=["fragment", "task_name"])
        .select(
            "message_id",
            "task_name",
            resolved_sender().alias("customer"),
            F.lit(MAIL_SYSTEM).alias("system_name"),
            "sent_at",
            "subject",
            null_to_zero(F.array_size("attachments")).alias("attachment_count"),
            params.alias("params"),
        )
    )


def work_list(
    mail_requests: DataFrame,
    chat_requests: DataFrame,
    due_rules: DataFrame,
    schedules: DataFrame,
) -> DataFrame:
    """Union requests and due rules into one list of tasks to run, each with its `origin` and its tick, `as_of`.

    Chat requests are deduplicated within a tick. A rule that is both requested and due appears twice.
    """

    def select_tasks(df: DataFrame, origin: str, id_col: str) -> DataFrame:
        return df.select(
            "as_of",
            F.lit(origin).alias("origin"),
            F.col(id_col).alias("source_id"),
            *_TASK_COLUMNS,
        )

    requested_rules = join_lookup(
        with_command(schedules),
        chat_requests.select("as_of", "command").distinct(),
        "command",
    )
    return (
        select_tasks(mail_requests, BY_MAIL, "message_id")
        .union(select_tasks(requested_rules, BY_CHAT, "schedule_id"))
        .union(
            select_tasks(
                due_rules.select("as_of", "schedule_id").join(schedules, "schedule_id"),
                BY_SCHEDULE,
                "schedule_id",
            )
        )
    )
