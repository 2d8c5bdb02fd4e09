"""Plan quality metrics: forecast accuracy, understaffed periods and Erlang C staffing requirements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.functions.clock import HALF_HOUR_S, week_start
from shiftdesk.functions.numbers import is_finite, total
from shiftdesk.functions.queueing import erlang_staffing
from shiftdesk.plans.workforce.intervals import (
    AS_WORKED_SCENARIO,
    PLAN_SCENARIO,
    get_forecast_workload,
    is_staffing,
    get_combined_plan,
)
from shiftdesk.plans.workforce.star import (
    LOCAL_TIME_KEY,
    SLOT_SKILL_NAME_KEY,
    STORED_TIME_KEY,
    StarSchema,
    slot_start,
)


def forecast_accuracy(star: StarSchema) -> DataFrame:
    """Compute weekly forecast error per skill name. If an interval lacks a forecast or actual, that side is 0."""
    intraday = star.without_day_level()
    slot_totals = (
        intraday.call_totals(LOCAL_TIME_KEY, ["skill_name"])
        .unionByName(get_forecast_workload(intraday), allowMissingColumns=True)
        .groupBy(*SLOT_SKILL_NAME_KEY)
        .agg(
            (total("answered") + total("abandoned")).alias("actual"),
            total("calls").alias("forecast"),
        )
    )
    return slot_totals.groupBy(
        "skill_name", week_start(F.col("local_date")).alias("week_start")
    ).agg(
        F.count("*").alias("slots"),
        F.sum("actual").alias("actual_calls"),
        F.sum("forecast").alias("forecast_calls"),
        F.try_divide(
            F.sum(F.abs(F.col("forecast") - F.col("actual"))), F.sum("actual")
        ).alias("error_share"),
        F.try_divide(F.sum("forecast"), F.sum("actual")).alias("forecast_ratio"),
    )


def find_understaffed_periods(star: StarSchema) -> DataFrame:
    """Find runs of consecutive intervals in which a skill had fewer staff minutes worked than required."""
    worked_minutes = F.sum(
        F.when(F.col("scenario") == AS_WORKED_SCENARIO, F.col("scheduled_m"))
    )
    required_minutes = F.sum(
        F.when(F.col("scenario") == PLAN_SCENARIO, F.col("required_m"))
    )
    understaffed_slots = (
        star.plan_facts.where(is_staffing())
        .join(star.in_slots().calendar, STORED_TIME_KEY)
        .groupBy("skill_id", "slot_no")
        .agg(worked_minutes.alias("worked"), required_minutes.alias("needed"))
        .where(F.col("worked") < F.col("needed"))
    )
    # Gaps and islands: slot_no - row_number is constant across consecutive slots. A skill has at most one row per slot.
    island_id = F.col("slot_no") - F.row_number().over(
        Window.partitionBy("skill_id").orderBy("slot_no")
    )
    return (
        understaffed_slots.withColumn("spell", island_id)
        .groupBy("skill_id", "spell")
        .agg(
            slot_start(F.min("slot_no")).alias("started_at"),
            slot_start(F.max("slot_no") + 1).alias("ended_at"),
            F.count("*").alias("slots"),
            F.sum(F.col("needed") - F.col("worked")).alias("shortfall_m"),
        )
        .drop("spell")
    )


def compute_required_agents(
    star: StarSchema, target_level: float = 0.8, target_wait_s: float = 20
) -> DataFrame:
    """Return the Erlang C agent requirement and the planned requirement for each forecast interval."""
    calls = F.col("calls")
    handle_s = F.col("handle_s")
    return (
        get_combined_plan(star.without_day_level())
        .withColumnRenamed("required", "planned")
        .withColumn(
            "handle_s", F.col("talk_s_per_call") + F.col("after_call_s_per_call")
        )
        .where((calls > 0) & is_finite(calls) & (handle_s > 0) & is_finite(handle_s))
        .withColumn("traffic", calls * handle_s / HALF_HOUR_S)
        .withColumn(
            "erlang",
            erlang_staffing(F.col("traffic"), handle_s, target_level, target_wait_s),
        )
        .select(
            *SLOT_SKILL_NAME_KEY,
            "traffic",
            "erlang.agents",
            F.col("erlang.level").alias("expected_level"),
            "planned",
        )
    )
