"""Metrics per local half-hour interval: call actuals, service level, forecast and staffing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import null_to_zero, safe_ratio
from shiftdesk.plans.workforce.star import (
    ACTUAL_MEASURES,
    LOCAL_TIME_KEY,
    SLOT_SKILL_NAME_KEY,
    SKILL_COLUMNS,
    StarSchema,
)

AS_WORKED_SCENARIO = 2
PLAN_SCENARIO = 3
# Divisors that convert staff minutes to headcount. The mart has always used different ones for worked and planned time.
WORKED_MINUTES_PER_HEAD = 15
PLANNED_MINUTES_PER_HEAD = 30

_DURATION_COLUMNS = ("talk_s", "after_call_s")
_PLANNED_HEADCOUNT_COLUMNS = ("required", "required_with_shrinkage", "scheduled")


def is_forecast() -> Column:
    """Return whether a plan fact is a call forecast."""
    return (F.col("kind") == "workload") & (F.col("scenario") == PLAN_SCENARIO)


def is_staffing(*scenarios: int) -> Column:
    """Return whether a plan fact holds staff minutes for one of the scenarios (as-worked or planned by default)."""
    return (F.col("kind") == "staffing") & F.col("scenario").isin(
        *(scenarios or (AS_WORKED_SCENARIO, PLAN_SCENARIO))
    )


def get_queue_actuals(star: StarSchema) -> DataFrame:
    """Return calls and handling time per half-hour and skill. Null counts stay null; null durations become 0."""
    return _fill_null_durations(star.call_totals()).select(
        *LOCAL_TIME_KEY, *SKILL_COLUMNS, *ACTUAL_MEASURES
    )


def service_level(star: StarSchema) -> DataFrame:
    """Return offered calls and the share answered in target, per half-hour and skill."""
    in_target_ratio = safe_ratio("answered_in_target", "offered").alias("service_level")
    return star.call_totals().select(
        *LOCAL_TIME_KEY,
        *SKILL_COLUMNS,
        "offered",
        "answered_in_target",
        in_target_ratio,
    )


def get_forecast_workload(star: StarSchema) -> DataFrame:
    """Return forecast calls and seconds per call for each half-hour and skill name."""
    return _aggregate_plan(star, is_forecast()).select(
        *SLOT_SKILL_NAME_KEY, "calls", "talk_s_per_call", "after_call_s_per_call"
    )


def get_staffing_levels(star: StarSchema) -> DataFrame:
    """Return on-shift, required and scheduled headcount for each half-hour and skill name."""
    return _aggregate_plan(star, is_staffing()).select(
        *SLOT_SKILL_NAME_KEY, "on_shift", *_PLANNED_HEADCOUNT_COLUMNS
    )


def get_combined_plan(star: StarSchema) -> DataFrame:
    """Return the equivalent of a full outer join of `get_forecast_workload` and `get_staffing_levels`, in one scan."""
    return _aggregate_plan(star, is_forecast() | is_staffing())


def join_actuals_with_plan(star: StarSchema) -> DataFrame:
    """Return `get_queue_actuals` plus offered calls, left-joined to `get_combined_plan`."""
    totals = star.call_and_plan_totals(is_forecast() | is_staffing(), _plan_measures())
    return _fill_null_durations(totals).select(
        *SLOT_SKILL_NAME_KEY,
        "skill_id",
        "offered",
        *ACTUAL_MEASURES,
        *_derived_plan_columns(),
    )


def _fill_null_durations(totals: DataFrame) -> DataFrame:
    return totals.withColumns({name: null_to_zero(name) for name in _DURATION_COLUMNS})


def _aggregate_plan(star: StarSchema, condition: Column) -> DataFrame:
    return star.plan_totals(condition, _plan_measures()).select(
        *SLOT_SKILL_NAME_KEY, *_derived_plan_columns()
    )


def _plan_measures() -> dict[str, Column]:
    forecast_filter = is_forecast()
    planned_staffing_filter = is_staffing(PLAN_SCENARIO)
    return (
        {
            "forecasts": F.when(forecast_filter, 1),
            "on_shift": F.when(is_staffing(AS_WORKED_SCENARIO), F.col("scheduled_m")),
        }
        | {
            f"forecast_{name}": F.when(forecast_filter, F.col(name))
            for name in ("calls", *_DURATION_COLUMNS)
        }
        | {
            name: F.when(planned_staffing_filter, F.col(f"{name}_m"))
            for name in _PLANNED_HEADCOUNT_COLUMNS
        }
    )


def _derived_plan_columns() -> list[Column]:
    """Derive calls, seconds per call and headcount from the summed `_plan_measures`."""
    has_forecast = F.col("forecasts") > 0
    calls = F.col("forecast_calls")
    return [
        calls.alias("calls"),
        *(
            F.when(has_forecast, safe_ratio(f"forecast_{name}", calls)).alias(
                f"{name}_per_call"
            )
            for name in _DURATION_COLUMNS
        ),
        (F.col("on_shift") / WORKED_MINUTES_PER_HEAD).alias("on_shift"),
        *(
            (F.col(name) / PLANNED_MINUTES_PER_HEAD).alias(name)
            for name in _PLANNED_HEADCOUNT_COLUMNS
        ),
    ]
