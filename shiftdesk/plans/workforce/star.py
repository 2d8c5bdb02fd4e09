"""The workforce star schema and the joins that map its call and plan facts to skills and local time."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.functions.clock import HALF_HOUR_S, period_start
from shiftdesk.functions.numbers import total
from shiftdesk.operators.joins import (
    repartition_for_groups,
    join_lookup,
    build_weighted_facts,
    sum_over_links,
)
from shiftdesk.operators.relational import MAX_BROADCAST_KEYS
from shiftdesk.settings import HEAD_OFFICE_ZONE
from shiftdesk.sources.tables import Source

STORED_TIME_KEY = ["date_id", "interval_id"]
LOCAL_TIME_KEY = ["local_date", "interval_name"]
SKILL_COLUMNS = ["skill_id", "skill_name"]
SLOT_SKILL_NAME_KEY = [*LOCAL_TIME_KEY, "skill_name"]
MART_IDS = ["region_id", "group_id", "target_skill_id"]
ACTUAL_MEASURES = [
    "answered",
    "abandoned",
    "answered_in_target",
    "talk_s",
    "after_call_s",
]

HALF_HOURS_PER_DAY = 48
# Higher interval numbers hold day-level corrections, which use the interval name below.
LAST_GRID_INTERVAL = 1000
DAY_LEVEL_INTERVAL = "Unassigned"
# A skill's plan is replicated to all skills with the same name only if the average fan-out is within this limit.
MAX_PLAN_COPIES = 2


@dataclass(frozen=True)
class StarSchema:
    """The two fact tables and their lookup tables.

    `calendar` is the time zone `bridge` filtered to one zone and, optionally, a subset of its dates or
    intervals. Facts with no matching calendar row are excluded from all aggregates.
    """

    queue_facts: DataFrame
    plan_facts: DataFrame
    queue_skills: DataFrame
    bridge: DataFrame
    calendar: DataFrame

    @classmethod
    def read(cls, source: Source, zone: str = HEAD_OFFICE_ZONE) -> StarSchema:
        """Read the full history, using the local calendar of the given time zone."""
        bridge = source["bridge_time_zone"]
        calendar = get_zone_calendar(bridge, zone)
        return cls(
            source["fact_queue"],
            source["fact_plan"],
            source["queue_skills"],
            bridge,
            calendar,
        )

    def within(self, date_range: DateRange) -> StarSchema:
        """Filter to the given local dates. Facts are also filtered on `date_id` so their scans can be pruned."""
        calendar = self.calendar.where(date_range.holds(F.col("local_date")))
        date_id_filter = F.col("date_id").between(
            *calendar.agg(F.min("date_id"), F.max("date_id")).first()
        )
        queue_facts = self.queue_facts.where(date_id_filter)
        plan_facts = self.plan_facts.where(date_id_filter)
        return replace(
            self, queue_facts=queue_facts, plan_facts=plan_facts, calendar=calendar
        )

    def named_in(self, regions: Sequence[int]) -> StarSchema:
        """Filter to skills whose name occurs in the given regions; those regions' mart rows depend on no others."""
        skill_names = (
            self.mart_skills()
            .where(F.col("region_id").isin(*regions))
            .select("skill_name")
            .distinct()
        )
        return replace(
            self,
            queue_skills=join_lookup(
                self.queue_skills, skill_names, "skill_name", "left_semi"
            ),
        )

    def on_grid(self) -> StarSchema:
        """Filter to intervals on the intraday grid."""
        return replace(
            self,
            calendar=self.calendar.join(
                self.grid_intervals(), "interval_name", "left_semi"
            ),
        )

    def off_grid(self) -> StarSchema:
        """Filter to the intervals excluded by `on_grid`."""
        return replace(
            self,
            calendar=self.calendar.join(
                self.grid_intervals(), "interval_name", "left_anti"
            ),
        )

    def without_day_level(self) -> StarSchema:
        """Exclude the day-level correction interval, matched by name."""
        return replace(
            self,
            calendar=self.calendar.where(F.col("interval_name") != DAY_LEVEL_INTERVAL),
        )

    def in_slots(self) -> StarSchema:
        """Filter to the 48 regular half-hour intervals and add a `slot_no` that is sequential across days."""
        return replace(self, calendar=add_slot_numbers(self.calendar))

    def grid_intervals(self) -> DataFrame:
        """Return the distinct intraday interval names."""
        return (
            self.bridge.where(F.col("local_interval") <= LAST_GRID_INTERVAL)
            .select("interval_name")
            .distinct()
        )

    def mart_skills(self) -> DataFrame:
        """Return the queue-to-skill mappings that have a target skill in the mart."""
        return self.queue_skills.where(F.col("target_skill_id").isNotNull())

    def call_totals(
        self,
        time: Sequence[str] = LOCAL_TIME_KEY,
        skill_cols: Sequence[str] = SKILL_COLUMNS,
    ) -> DataFrame:
        """Sum the call measures by the given calendar and skill columns. A sum is null if all its inputs are null.

        A fact is counted in full once for each row that maps its queue to a mart skill.
        """
        return self._totals(
            self.queue_facts,
            self.mart_skills().select("queue_id", *skill_cols),
            time,
            _call_measures(),
        )

    def plan_totals(
        self, plan_filter: Column, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Sum the plan facts matching `plan_filter` by local interval and skill name, combining same-name skills."""
        skills = self.mart_skills().select(*SKILL_COLUMNS).distinct()
        return self._totals(
            self.plan_facts.where(plan_filter), skills, LOCAL_TIME_KEY, measures
        )

    def call_and_plan_totals(
        self, plan_filter: Column, measures: Mapping[str, Column]
    ) -> DataFrame:
        """Return the equivalent of `call_totals` left-joined to `plan_totals` on local interval and skill name.

        Both are aggregated in one pass, since a join task would have to hold each side's sums plus a sorted copy.
        This replicates each plan fact to all skills with the same name, so a join is used when the fan-out is high.
        """
        skills = self.mart_skills().select(*SKILL_COLUMNS).distinct()
        skills_per_name = F.col("count")
        num_skills, num_copies = (
            skills.groupBy("skill_name")
            .count()
            .agg(total(skills_per_name), total(skills_per_name * skills_per_name))
            .first()
        )
        if num_copies > MAX_PLAN_COPIES * num_skills:
            return self.call_totals().join(
                self.plan_totals(plan_filter, measures), SLOT_SKILL_NAME_KEY, "left"
            )
        same_name_skills = skills.withColumnRenamed("skill_id", "planned_id").join(
            skills, "skill_name"
        )
        facts = self.plan_facts.where(plan_filter).withColumnRenamed(
            "skill_id", "planned_id"
        )
        localized_facts = facts.join(
            self.calendar.dropna(subset=LOCAL_TIME_KEY), STORED_TIME_KEY
        )
        weighted_plans, _ = build_weighted_facts(
            localized_facts,
            same_name_skills,
            "planned_id",
            LOCAL_TIME_KEY,
            measures,
            self._periods(LOCAL_TIME_KEY),
        )
        links = self.mart_skills().select("queue_id", *SKILL_COLUMNS)
        measures_with_count = _call_measures() | {"_facts": F.lit(1)}
        totals = self._totals(
            self.queue_facts,
            links,
            LOCAL_TIME_KEY,
            measures_with_count,
            beside=weighted_plans,
        )
        return totals.where(F.col("_facts") > 0).drop("_facts")

    def placed(self, totals: DataFrame, hierarchy_filter: Column) -> DataFrame:
        """Join each skill's half-hourly totals to all of its mart hierarchy entries that match `hierarchy_filter`."""
        hierarchy = (
            self.mart_skills()
            .where(hierarchy_filter)
            .select("skill_id", *MART_IDS)
            .distinct()
        )
        if self._extent.skills <= MAX_BROADCAST_KEYS:
            return totals.join(F.broadcast(hierarchy), "skill_id")
        return self.dealt(totals, "skill_id").join(hierarchy, "skill_id")

    def dealt(
        self, df: DataFrame, *keys: str, time: Sequence[str] = LOCAL_TIME_KEY
    ) -> DataFrame:
        """Repartition rows at skill and `time` grain by `keys`, scaling the partition count with the lookup sizes."""
        return repartition_for_groups(df, self.possible_totals(time), *keys)

    def possible_totals(self, time: Sequence[str]) -> int:
        """Return an upper bound on the number of groups: one per skill and distinct value of the `time` columns."""
        return self._periods(time) * self._extent.skills

    def _totals(
        self,
        facts: DataFrame,
        links: DataFrame,
        time: Sequence[str],
        measures: Mapping[str, Column],
        beside: DataFrame | None = None,
    ) -> DataFrame:
        """Sum measures over `links`. Calls and plans are co-partitioned by time and skill name to join without a shuffle."""
        join_key, *group_cols = links.columns
        partition_keys = [
            *time,
            *(["skill_name"] if "skill_name" in group_cols else group_cols),
        ]
        localized_facts = facts.join(self.calendar, STORED_TIME_KEY)
        num_periods = self._periods(time)
        return sum_over_links(
            localized_facts,
            links,
            join_key,
            time,
            measures,
            num_periods,
            lambda df: self.dealt(df, *partition_keys, time=time),
            beside,
        )

    def _periods(self, time: Sequence[str]) -> int:
        """Return an upper bound on the combined cardinality of the given calendar columns."""
        calendar_stats = self._extent.calendar
        return min(
            calendar_stats.half_hours, math.prod(calendar_stats[name] for name in time)
        )

    @cached_property
    def _extent(self) -> Row:
        """Lookup table cardinalities, used to bound the number of groups without scanning the facts."""
        distinct_counts = (
            F.size(F.collect_set(name)).alias(name) for name in self.calendar.columns
        )
        calendar_stats = self.calendar.agg(
            F.struct(F.count("*").alias("half_hours"), *distinct_counts)
        ).scalar()
        skill_stats = (
            self.mart_skills()
            .select(*SKILL_COLUMNS, *MART_IDS)
            .distinct()
            .agg(F.count("*").alias("skills"))
        )
        return skill_stats.withColumn("calendar", calendar_stats).first()


def get_zone_calendar(bridge: DataFrame, zone: str) -> DataFrame:
    """Return the mapping from stored time keys to local date and interval for one time zone."""
    return bridge.where(F.col("time_zone_code") == zone).drop("time_zone_code")


def add_slot_numbers(calendar: DataFrame) -> DataFrame:
    """Filter a calendar to the 48 regular half-hour intervals and add `slot_no`, the half-hours since 1970-01-01."""
    slot_no = F.unix_date("local_date").cast("long") * HALF_HOURS_PER_DAY + F.col(
        "local_interval"
    )
    return calendar.where(
        F.col("local_interval").between(0, HALF_HOURS_PER_DAY - 1)
    ).withColumn("slot_no", slot_no)


def slot_start(slot_no: Column) -> Column:
    """Return the local start time of a half-hour slot."""
    return period_start(slot_no, HALF_HOUR_S)


def offered_calls() -> Column:
    """Return offered calls including overflow into the queue, or null if either input is null."""
    return F.col("offered") + F.col("overflow_in")


def _call_measures() -> dict[str, Column]:
    return {"offered": offered_calls()} | {
        name: F.col(name) for name in ACTUAL_MEASURES
    }
