"""Triage many polling cycles in one batch, with the same outcomes as processing them sequentially.

A cycle is a fixed time window. A ticket receives the replies matching one summary during a *period*: the cycle range
(`since`, `until`]. Whether an accepted message opens a ticket depends on earlier periods, and that ticket's own periods
apply only if it does. This dependency chain is resolved by one sweep over the cycles of each summary. Messages are
reduced to one row per summary and cycle for the sweep, which limits skew from common subjects.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import semi_join, anti_join
from shiftdesk.plans.mail.triage import LOW_SCORE, NEW_TICKET, REPLY, reply_key
from shiftdesk.session import materialize, register_pickle_by_value

OPEN_ENDED_CYCLE = 2**62

# Event order within a cycle: period starts, ticket lookups, then periods that apply only if the lookup found no match.
_BEGINS, _ASKS, _MAY_BEGIN = range(3)
_GROUP_KEYS = ["reply_key", "cycle"]


def match_replies(triaged: DataFrame, periods: DataFrame) -> DataFrame:
    """Reclassify messages that passed screening and fall within a period as replies to the highest-precedence ticket.

    `triaged` must have a `cycle` column and is read several times. `periods` has `summary`, `since`, `ticket_id` and
    `opened_by`, plus `until` if any period is bounded. Periods of tickets that a message in `triaged` would open carry
    that message's `group`.
    """
    mail = triaged.withColumn(
        "reply_key",
        F.when(F.col("outcome").isin(REPLY, NEW_TICKET, LOW_SCORE), reply_key()),
    )
    matches = _match_groups_to_tickets(
        mail.select(*_GROUP_KEYS).dropna(), periods.dropna(subset="summary")
    ).dropna(subset="offer")
    is_matched = F.col("offer").isNotNull()
    target = F.least(
        "offer", F.when(F.col("outcome") == REPLY, F.struct("opened_by", "reply_to"))
    )
    reply_values = {
        "outcome": REPLY,
        "reply_to": target.reply_to,
        "opened_by": target.opened_by,
        "score": None,
    }
    return (
        join_lookup(mail, matches, _GROUP_KEYS, "left")
        .withColumns(
            {
                name: F.when(is_matched, value).otherwise(F.col(name))
                for name, value in reply_values.items()
            }
        )
        .select(*triaged.columns)
    )


def mail_group_key() -> Column:
    """Return the key for matching messages to tickets. Either all accepted messages in a group open a ticket or none do."""
    return F.struct(reply_key().alias("reply_key"), "cycle")


def _match_groups_to_tickets(groups: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the matching ticket, if any, for each group.

    A ticket's periods under the summary of its originating message are all emitted in that message's cycle, so a single
    sweep resolves them, however long the chain of closed and newly opened tickets is.

    Tickets can be renamed, so a period's summary may differ from that of the message it depends on. If any message looks
    up that summary, the sweep is iterated to a fixed point over the summaries linked by such periods. This converges
    because each period depends only on earlier cycles, so every iteration corrects at least the earliest incorrect one.
    All other summaries are swept once.
    """
    since = F.coalesce("since", F.lit(-OPEN_ENDED_CYCLE))
    until = F.lit(OPEN_ENDED_CYCLE)
    sweep = _sweep_unbounded_periods
    if "until" in periods.columns:
        until = F.coalesce("until", until)
        sweep = _sweep_bounded_periods
    same_summary = F.col("group.reply_key").eqNullSafe(F.col("summary"))
    events = periods.where(since < until).select(
        F.col("summary").alias("reply_key"),
        F.when(same_summary, F.col("group.cycle")).otherwise(since + 1).alias("cycle"),
        F.when(same_summary, _MAY_BEGIN).otherwise(_BEGINS).alias("step"),
        since.alias("since"),
        until.alias("until"),
        F.struct("opened_by", F.col("ticket_id").alias("reply_to")).alias("offer"),
        F.when(~same_summary, F.col("group")).alias("needs"),
    )
    independent = events.where(F.isnull("needs")).unionByName(
        groups.withColumn("step", F.lit(_ASKS)), True
    )
    dependent = events.dropna(subset="needs")
    if (
        dependent.isEmpty()
        or (
            dependent := materialize(semi_join(dependent, groups, ["reply_key"]))
        ).isEmpty()
    ):
        return sweep(_merged(independent))
    linked_keys = dependent.select(
        F.explode(F.array("reply_key", "needs.reply_key")).alias("reply_key")
    )
    linked_events = materialize(semi_join(independent, linked_keys, ["reply_key"]))
    active = dependent.limit(0)
    while True:
        matches = materialize(sweep(_merged(linked_events.unionByName(active))))
        unmatched_groups = matches.where(F.isnull("offer")).select(
            F.struct(*_GROUP_KEYS).alias("needs")
        )
        next_active = materialize(
            join_lookup(dependent, unmatched_groups, "needs")
            .select(*events.columns)
            .distinct()
        )
        if (
            next_active.union(active)
            .groupBy(*events.columns)
            .count()
            .where("count = 1")
            .isEmpty()
        ):
            return matches.union(
                sweep(_merged(anti_join(independent, linked_keys, ["reply_key"])))
            )
        active = next_active


def _merged(events: DataFrame) -> DataFrame:
    return events.groupBy(*_GROUP_KEYS, "step", "since", "until").agg(
        F.min("offer").alias("offer")
    )


def _sweep_unbounded_periods(events: DataFrame) -> DataFrame:
    """Match groups to tickets using window functions.

    When no period ends, a message opens a ticket only if its period is the summary's first, so no stateful scan is needed.
    """
    preceding = (
        Window.partitionBy("reply_key")
        .orderBy("cycle", "step")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_period = (F.col("step") == _BEGINS) | (F.count("offer").over(preceding) == 0)
    return (
        events.withColumn("offer", F.when(starts_period, F.col("offer")))
        .withColumn("offer", F.min("offer").over(preceding))
        .where(F.col("step") == _ASKS)
        .select(*_GROUP_KEYS, "offer")
    )


def _sweep_bounded_periods(events: DataFrame) -> DataFrame:
    register_pickle_by_value(__name__)
    sorted_events = events.repartition("reply_key").sortWithinPartitions(
        *_GROUP_KEYS, "step"
    )
    return sorted_events.mapInArrow(
        _sweep_batches, events.select(*_GROUP_KEYS, "offer").schema
    )


def _sweep_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match sorted events using two heaps per summary: pending periods by start, and active periods by precedence.

    Expired periods are removed lazily when they reach the top of the active heap.
    """
    summary = None
    pending = []
    active = []
    is_matched = False
    for batch in batches:
        results = []
        for event in batch.to_pylist():
            if event["reply_key"] != summary:
                summary = event["reply_key"]
                pending = []
                active = []
            if event["step"] == _ASKS:
                while pending and pending[0][0] < event["cycle"]:
                    heapq.heappush(active, heapq.heappop(pending)[1:])
                while active and active[0][-1] < event["cycle"]:
                    heapq.heappop(active)
                is_matched = bool(active)
                results.append(
                    event | {"offer": active[0][1:3] if is_matched else None}
                )
            elif event["step"] == _BEGINS or not is_matched:
                opened_by, ticket_id = event["offer"].values()
                heapq.heappush(
                    pending,
                    (
                        event["since"],
                        opened_by is not None,
                        opened_by,
                        ticket_id,
                        event["until"],
                    ),
                )
        yield pa.RecordBatch.from_pylist(
            results, batch.select([*_GROUP_KEYS, "offer"]).schema
        )
