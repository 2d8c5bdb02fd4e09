"""Transformations for the interval mart (forecast vs. actual calls and staffing) and its calendar spine."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.operators.relational import spread
from shiftdesk.plans.workforce.intervals import (
    join_actuals_with_plan,
    get_forecast_workload,
    get_queue_actuals,
    get_staffing_levels,
    get_combined_plan,
)
from shiftdesk.plans.workforce.star import (
    ACTUAL_MEASURES,
    LOCAL_TIME_KEY,
    MART_IDS,
    SLOT_SKILL_NAME_KEY,
    SKILL_COLUMNS,
    StarSchema,
)

_LABEL_LENGTH = len("09:30")


def in_regions(regions: Sequence[int] | None) -> Column:
    """Return a predicate for rows in the given regions. `None` matches all rows, including null regions."""
    return F.lit(True) if regions is None else F.col("region_id").isin(*regions)


def join_actuals_to_hierarchy(
    star: StarSchema, regions: Sequence[int] | None = None
) -> DataFrame:
    """Join actuals to the mart hierarchy, repeating each row per (region, group, target skill) its skill maps to."""
    joined_df = star.placed(get_queue_actuals(star), in_regions(regions))
    return joined_df.select(
        *MART_IDS, *LOCAL_TIME_KEY, *SKILL_COLUMNS, *ACTUAL_MEASURES
    )


def get_actuals_with_plan(
    star: StarSchema, regions: Sequence[int] | None = None
) -> DataFrame:
    """Return the rows of `join_actuals_to_hierarchy` with nullable plan columns and an `on_grid` interval flag."""
    return (
        join_actuals_with_plan(star)
        .drop("offered")
        .transform(star.placed, in_regions(regions))
        .join(
            F.broadcast(star.grid_intervals().withColumn("on_grid", F.lit(True))),
            "interval_name",
            "left",
        )
        .fillna(False, "on_grid")
    )


def rejected_actuals(planned: DataFrame) -> DataFrame:
    """Return the `get_actuals_with_plan` rows excluded from the mart because they are off the intraday grid."""
    return planned.where(~F.col("on_grid"))


def interval_mart(planned: DataFrame, *, uncross_after_call: bool = False) -> DataFrame:
    """Map on-grid `get_actuals_with_plan` rows to the mart schema. Plan columns are null if there is no plan.

    Downstream consumers expect the two after-call columns to be swapped: the "forecasted" column holds actual
    seconds, and the "fact" column holds forecast seconds per call. Set `uncross_after_call` to disable the swap.
    """
    after_call_cols = ("after_call_s_per_call", "after_call_s")
    forecast_acw, fact_acw = (
        after_call_cols if uncross_after_call else reversed(after_call_cols)
    )
    columns = {
        "date": F.col("local_date"),
        "interval": F.substring("interval_name", 1, _LABEL_LENGTH),
        "answered_fact_calls": F.col("answered"),
        "forecasted_calls": F.col("calls"),
        "fact_calls": F.col("abandoned") + F.col("answered"),
        "forecasted_talk_time_att_s": F.col("talk_s_per_call"),
        "forecasted_calls_att": F.col("calls"),
        "fact_talk_time_att_s": F.col("talk_s"),
        "fact_answered_calls_att_s": F.col("answered"),
        "forecasted_talk_time_acw_s": F.col(forecast_acw),
        "forecasted_calls_acw": F.col("calls"),
        "fact_talk_time_acw_s": F.col(fact_acw),
        "fact_answered_calls_acw": F.col("answered"),
        "forecasted_resources_rm": F.col("required"),
        "forecasted_resources_rm_incl_shrinkage": F.col("required_with_shrinkage"),
        "scheduled_resources_rm_plan_mc": F.col("scheduled"),
        "scheduled_resources_rm_default": F.col("on_shift"),
        "forecasted_resources_absents": F.col("required"),
        "forecasted_resources_absents_incl_shrinkage": F.col("required_with_shrinkage"),
        "answered_calls_within_sl": F.col("answered_in_target"),
    }
    return planned.where("on_grid").select(
        *MART_IDS, *(expr.alias(name) for name, expr in columns.items())
    )


def build_calendar_spine(star: StarSchema) -> DataFrame:
    """Return every (local date, intraday interval, skill name). The calendar bounds both collected arrays."""
    return (
        spread(star.mart_skills().select("skill_name"), "skill_name")
        .distinct()
        .withColumn("dates", star.calendar.agg(F.collect_set("local_date")).scalar())
        .withColumn(
            "intervals",
            star.grid_intervals().agg(F.collect_set("interval_name")).scalar(),
        )
        .withColumn("local_date", F.explode("dates"))
        .withColumn("interval_name", F.explode("intervals"))
        .select(*SLOT_SKILL_NAME_KEY)
    )


def align_on_spine(star: StarSchema) -> DataFrame:
    """Left-join actuals, forecast and staffing onto the calendar spine so that empty intervals are included.

    Off-grid rows are appended as separate rows and are never joined to each other.
    """
    on_grid_star = star.on_grid()
    off_grid_star = star.off_grid()
    aligned_df = (
        build_calendar_spine(star)
        .join(get_queue_actuals(on_grid_star), SLOT_SKILL_NAME_KEY, "left")
        .join(get_combined_plan(on_grid_star), SLOT_SKILL_NAME_KEY, "left")
        .withColumn("on_spine", F.lit(True))
    )
    for off_grid_df in (
        get_queue_actuals(off_grid_star),
        get_forecast_workload(off_grid_star),
        get_staffing_levels(off_grid_star),
    ):
        aligned_df = aligned_df.unionByName(
            off_grid_df.withColumn("on_spine", F.lit(False)), allowMissingColumns=True
        )
    forecast_calls = F.col("calls").alias("forecast_calls")
    return aligned_df.select(
        *SLOT_SKILL_NAME_KEY,
        "on_spine",
        "skill_id",
        "answered",
        forecast_calls,
        "on_shift",
        "required",
    )
