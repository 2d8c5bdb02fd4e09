"""Downtime metrics: weekly trends, merged outage windows, peak staff affected and abandoned calls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.functions.clock import (
    HALF_HOUR_S,
    duration_minutes,
    to_inclusive_end,
    period_index,
    week_start,
)
from shiftdesk.functions.numbers import null_to_zero, total
from shiftdesk.operators.joins import repartition_for_groups
from shiftdesk.operators.ordered import (
    build_time_ordering,
    with_running_aggregates,
    with_previous_row,
)
from shiftdesk.plans.workforce.star import StarSchema
from shiftdesk.session import materialize

SEVERE_IMPACTS = ("high", "maximum")
# Explode long intervals in chunks of this many days, so that a mistyped year cannot create a huge array.
_DAYS_PER_CHUNK = 1_000


def deduplicate_incidents(incidents: DataFrame) -> DataFrame:
    """Return one row per incident. Rows with the same ID are assumed to be identical."""
    return incidents.dropDuplicates(["incident_id"])


def compute_weekly_trend(incidents: DataFrame) -> DataFrame:
    """Aggregate incidents and staff minutes lost by region and start week, alongside the previous week's loss."""
    start = F.col("started_at")
    end = F.col("ended_at")
    staff_minutes_lost = F.when(
        end >= start, duration_minutes(start, end) * F.col("affected_staff")
    )
    previous_week_window = (
        Window.partitionBy("region")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        deduplicate_incidents(incidents.where(start.isNotNull()))
        .groupBy("region", week_start(start).alias("week_start"))
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(F.col("impact").isin(*SEVERE_IMPACTS)).alias("severe"),
            F.count_if(end.isNull()).alias("unfinished"),
            total(staff_minutes_lost).alias("staff_minutes_lost"),
        )
        .withColumn(
            "previous_lost", F.max("staff_minutes_lost").over(previous_week_window)
        )
    )


def merge_outage_windows(incidents: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent incidents into outage windows for each region and service.

    An incident opens a new window if it starts after all earlier incidents for its region and service have ended.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    ordering = build_time_ordering(["region", "service"], "started_at")
    intervals = (
        deduplicate_incidents(incidents.where(end >= start))
        .groupBy("region", "service", "started_at")
        .agg(
            F.max(end).alias("ended_at"),
            F.count("*").alias("incidents"),
            F.min("incident_id").alias("incident_id"),
        )
    )
    with_max_end = materialize(
        with_running_aggregates(
            intervals, ordering, inclusive=False, reach=(F.max, end)
        )
    )
    outage_start = F.when(F.col("reach").isNull() | (start > F.col("reach")), start)
    return (
        with_running_aggregates(with_max_end, ordering, outage=(F.max, outage_start))
        .groupBy("region", "service", "outage")
        .agg(
            F.max(end).alias("ended_at"),
            duration_minutes(F.col("outage"), F.max(end)).alias("duration_minutes"),
            F.sum("incidents").alias("incidents"),
            F.min("incident_id").alias("first_incident_id"),
        )
        .withColumnRenamed("outage", "started_at")
    )


def compute_peak_staff_affected(incidents: DataFrame) -> DataFrame:
    """Compute the peak number of staff affected by concurrent incidents, and its time, per region and day.

    Each incident emits a positive staff delta at its start and a negative one at its end; a running sum gives the
    total. Each total is forward-filled across days until the next change, so carrying it over adds only one row per
    region and day.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    staff = F.col("affected_staff")

    def build_delta(timestamp: Column, sign: int) -> Column:
        return F.struct(
            timestamp.alias("at"),
            (staff * sign).alias("staff"),
            F.lit(sign).alias("incidents"),
        )

    deltas = (
        deduplicate_incidents(incidents.where((end > start) & (staff > 0)))
        .select(
            "region", F.inline(F.array(build_delta(start, 1), build_delta(end, -1)))
        )
        .groupBy("region", "at")
        .agg(F.sum("staff").alias("staff"), F.sum("incidents").alias("incidents"))
    )
    ordering = build_time_ordering(["region"], "at")
    running_totals = with_running_aggregates(
        deltas,
        ordering,
        level=(F.sum, F.col("staff")),
        active=(F.sum, F.col("incidents")),
    )
    intervals = with_previous_row(
        materialize(running_totals), ordering.reversed(), "next"
    ).where(F.col("active") > 0)
    first_day, last_day = (
        F.unix_date(time.cast("date"))
        for time in (F.col("at"), to_inclusive_end(F.col("next.at")))
    )
    clipped_start = F.greatest(F.col("date").cast("timestamp_ntz"), "at")
    peak = F.struct(
        F.col("level").alias("peak_staff"),
        clipped_start.alias("peak_at"),
        F.col("active").alias("active_incidents"),
    )
    return (
        intervals.withColumn(
            "from_day",
            F.explode(F.sequence(first_day, last_day, F.lit(_DAYS_PER_CHUNK))),
        )
        .withColumn(
            "day",
            F.explode(
                F.sequence(
                    "from_day",
                    F.least(F.col("from_day") + _DAYS_PER_CHUNK - 1, last_day),
                )
            ),
        )
        .withColumn("date", F.date_from_unix_date("day"))
        .groupBy("region", "date")
        .agg(F.min_by(peak, F.struct(-F.col("level"), clipped_start)).alias("peak"))
        .select("region", "date", "peak.*")
    )


def compute_call_impact(incidents: DataFrame, star: StarSchema) -> DataFrame:
    """Aggregate offered and abandoned calls for each incident's service over the half-hour slots it overlaps.

    Each incident is exploded to one row per slot, which turns the range join into an equi-join. Slots are clipped to
    the calendar, so a mistyped end date cannot inflate the row count. The exploded size is estimated up front, so that
    more or longer incidents increase the number of partitions rather than their size.
    """
    start = F.col("started_at")
    end = F.col("ended_at")
    slotted_star = star.in_slots()
    calls = slotted_star.call_totals(["slot_no"], ["skill_name"]).select(
        F.col("skill_name").alias("service"),
        "slot_no",
        F.lit(True).alias("has_facts"),
        "offered",
        "abandoned",
        F.when(
            F.col("offered") > 0, null_to_zero("answered_in_target") / F.col("offered")
        ).alias("level"),
    )
    slot_bounds = slotted_star.calendar.agg(
        F.array(null_to_zero(F.min("slot_no")), null_to_zero(F.max("slot_no")))
    ).scalar()
    first_slot = F.greatest(period_index(start, HALF_HOUR_S), F.array_min("known"))
    last_slot = F.least(
        period_index(to_inclusive_end(end), HALF_HOUR_S), F.array_max("known")
    )
    valid_incidents = incidents.where(end > start).withColumn("known", slot_bounds)
    estimated_rows = valid_incidents.agg(
        total(F.greatest(last_slot - first_slot + 1, F.lit(1)))
    ).first()[0]
    slot_no = F.explode_outer(
        F.when(first_slot <= last_slot, F.sequence(first_slot, last_slot))
    )
    incident_slots = deduplicate_incidents(
        repartition_for_groups(valid_incidents, estimated_rows, "incident_id")
    ).withColumn("slot_no", slot_no)
    if estimated_rows > slotted_star.possible_totals(["slot_no"]):
        incident_slots, calls = (
            repartition_for_groups(df, estimated_rows, "slot_no", "service")
            for df in (incident_slots, calls)
        )
    return (
        repartition_for_groups(
            incident_slots.join(calls, ["service", "slot_no"], "left"),
            estimated_rows,
            "incident_id",
        )
        .groupBy("incident_id")
        .agg(
            F.count("has_facts").alias("slots"),
            total("offered").alias("offered"),
            total("abandoned").alias("abandoned"),
            F.min("level").alias("worst_level"),
        )
    )
