"""Tests for the single-pass reply matching that decides which mail opens a ticket across cycles. Data is synthetic."""

from shiftdesk.plans.mail.cycles import match_replies
from tests.support.frames import frame, lookup
from tests.support.work import recorded_work

MAIL_SCHEMA = """message_id bigint, summary string, cycle bigint,
    outcome string, reply_to string, opened_by bigint, score bigint"""
PERIOD_SCHEMA = """summary string, since bigint, until bigint, ticket_id string, opened_by bigint,
    group struct<reply_key: string, cycle: bigint>"""


def make_receiver_chain(length):
    """Match replies for one mail per cycle, and return each mail's `reply_to` and the shuffled row count.

    If a mail opens a ticket, that ticket changes one cycle later and closes two cycles after that.
    """
    mail_df = frame(
        MAIL_SCHEMA,
        [(n, "Figures", n, "new_ticket", None, None, 12) for n in range(length)],
    )
    spans = [(n, *span) for n in range(length) for span in ((n, n + 1), (n + 1, n + 3))]
    periods_df = frame(
        PERIOD_SCHEMA,
        [
            ("Figures", since, until, f"T{n}", None, ("Figures", n))
            for n, since, until in spans
        ],
    )
    with recorded_work() as metrics:
        reply_targets = lookup(
            match_replies(mail_df, periods_df), "message_id", "reply_to"
        )
    return reply_targets, metrics.shuffled_rows


def test_long_ticket_chain_with_same_subject_resolves_in_one_pass():
    reply_targets, shuffled_rows = make_receiver_chain(2_000)
    assert reply_targets == {
        n: f"T{n - n % 4}" if n % 4 else None for n in range(2_000)
    }
    assert shuffled_rows < 12 * len(reply_targets)
