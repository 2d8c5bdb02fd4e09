"""Scheduler tick ranges and the rules due at each tick, computed for all ticks in one batch."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.functions.clock import (
    DAY_S,
    to_inclusive_end,
    timestamp_literal,
    period_index,
    period_start,
    add_seconds,
)
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import spread
from shiftdesk.plans.tasks.schedules import (
    explode_covered_dates,
    slot_blocks,
    slot_second,
    count_slots_before,
    get_timed_rules,
)


@dataclass(frozen=True)
class TickRange:
    """Scheduler ticks from `first` to `last`, spaced `step_s` seconds apart and aligned to midnight.

    The range covers slots from `since` onward; earlier slots were handled by previous ticks.
    """

    since: datetime
    first: datetime
    last: datetime
    step_s: int

    @classmethod
    def up_to(
        cls,
        latest: datetime,
        step_s: int,
        earliest: datetime,
        previous: datetime | None,
    ) -> TickRange:
        """Build the range of ticks after the `previous` tick, up to `latest`.

        Without a previous tick, start at the last tick at or before `earliest` and cover slots from that day's midnight.
        """
        if step_s <= 0 or DAY_S % step_s:
            raise ValueError("The seconds between ticks must divide a day.")
        step = timedelta(seconds=step_s)
        first, last = (ts - (ts - datetime.min) % step for ts in (earliest, latest))
        if previous is None:
            return cls(datetime.combine(first.date(), time()), first, last, step_s)
        return cls(previous + timedelta(seconds=1), previous + step, last, step_s)

    @property
    def dates(self) -> DateRange:
        """The date range of the slots covered by these ticks."""
        return DateRange(self.since.date(), self.last.date())

    def after(self, timestamp: Column) -> Column:
        """Return the first tick strictly after `timestamp`, but no earlier than `first`."""
        return F.greatest(
            period_start(period_index(timestamp, self.step_s) + 1, self.step_s),
            timestamp_literal(self.first),
        )


def find_due_rules_per_tick(
    schedules: DataFrame, run_log: DataFrame, ticks: TickRange
) -> DataFrame:
    """Return `schedule_id` and `as_of` for each tick at which a rule has a slot with no subsequent run of its task.

    After each tick, every slot up to it is covered by a run, whether or not that tick triggered it. A tick therefore
    only needs the slots and logged runs since the previous tick, so all ticks can be evaluated independently.
    """
    tick_s = F.col("tick_no") * ticks.step_s
    slot = add_seconds(F.col("date"), slot_second(count_slots_before(tick_s + 1) - 1))
    last_slots = (
        explode_covered_dates(
            spread(get_timed_rules(schedules), "schedule_id"), ticks.dates
        )
        .withColumn(
            "tick_no",
            F.explode(slot_blocks(F.lit(ticks.step_s), delay_s=ticks.step_s - 1)),
        )
        .where(
            slot.between(timestamp_literal(ticks.since), timestamp_literal(ticks.last))
        )
        .groupBy(
            "schedule_id",
            "task_name",
            ticks.after(to_inclusive_end(slot)).alias("as_of"),
        )
        .agg(F.max(slot).alias("last_slot"))
    )
    last_runs = (
        run_log.where(
            F.col("logged_at").between(
                timestamp_literal(ticks.since), timestamp_literal(ticks.last)
            )
        )
        .groupBy(
            "task_name",
            ticks.after(to_inclusive_end(F.col("logged_at"))).alias("as_of"),
        )
        .agg(F.max("logged_at").alias("last_run"))
    )
    is_due = F.isnull("last_run") | (F.col("last_run") < F.col("last_slot"))
    due_rules = join_lookup(
        last_slots, last_runs, ["task_name", "as_of"], "left"
    ).where(is_due)
    return due_rules.select("schedule_id", "as_of")
