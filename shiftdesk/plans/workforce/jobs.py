"""Jobs that backfill the interval mart and incrementally refresh its most recent days."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import functions as F

from shiftdesk.dates import DateRange, trailing_window
from shiftdesk.functions.clock import timestamp_literal
from shiftdesk.operators.relational import replace_where
from shiftdesk.plans.workforce.audits import RELOAD_LOOKBACK_DAYS
from shiftdesk.plans.workforce.mart import (
    in_regions,
    interval_mart,
    get_actuals_with_plan,
    rejected_actuals,
)
from shiftdesk.plans.workforce.star import StarSchema
from shiftdesk.session import materialize
from shiftdesk.settings import HEAD_OFFICE_ZONE
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.tables import Source

INTERVAL_MART = Table(
    "interval_mart",
    """region_id bigint, group_id bigint, target_skill_id bigint, date date, interval string,
    answered_fact_calls bigint, forecasted_calls double, fact_calls bigint,
    forecasted_talk_time_att_s double, forecasted_calls_att double,
    fact_talk_time_att_s bigint, fact_answered_calls_att_s bigint,
    forecasted_talk_time_acw_s bigint, forecasted_calls_acw double,
    fact_talk_time_acw_s double, fact_answered_calls_acw bigint,
    forecasted_resources_rm double, forecasted_resources_rm_incl_shrinkage double,
    scheduled_resources_rm_plan_mc double, scheduled_resources_rm_default double,
    forecasted_resources_absents double, forecasted_resources_absents_incl_shrinkage double,
    answered_calls_within_sl bigint""",
    dated_by="date",
)
REJECTED_ACTUALS = Table(
    "rejected_actuals",
    """region_id bigint, group_id bigint, target_skill_id bigint, local_date date, interval_name string,
    skill_id bigint, skill_name string,
    answered bigint, abandoned bigint, answered_in_target bigint, talk_s bigint, after_call_s bigint""",
    dated_by="local_date",
    period="month",
)


def refresh_mart(
    source: Source,
    warehouse: Warehouse,
    as_of: date,
    zone: str = HEAD_OFFICE_ZONE,
    regions: Sequence[int] | None = None,
) -> None:
    """Reload the three days ending on `as_of` for the given regions (all regions by default).

    All rows for those regions from the start of the window onward are deleted, even if no new row replaces them.
    Rows for other regions are preserved, and files for earlier days are not rewritten.
    """
    window = trailing_window(as_of, RELOAD_LOOKBACK_DAYS)
    overwrite_range = DateRange(window.first)
    star = StarSchema.read(source, zone).within(window)
    if regions is not None:
        star = star.named_in(regions)
    actuals_with_plan = materialize(get_actuals_with_plan(star, regions))
    with warehouse.update() as txn:
        for table, build_fn in (
            (REJECTED_ACTUALS, rejected_actuals),
            (INTERVAL_MART, interval_mart),
        ):
            predicate = in_regions(regions) & overwrite_range.holds(
                F.col(table.dated_by)
            )
            txn.rewrite(
                table,
                partial(
                    replace_where, batch=build_fn(actuals_with_plan), replaced=predicate
                ),
                overwrite_range,
            )


def backfill_mart(
    source: Source,
    warehouse: Warehouse,
    zone: str = HEAD_OFFICE_ZONE,
    loaded_before: datetime | None = None,
) -> None:
    """Build the mart for the full history, optionally using only call facts loaded before `loaded_before`."""
    star = StarSchema.read(source, zone)
    if loaded_before is not None:
        star = replace(
            star,
            queue_facts=star.queue_facts.where(
                F.col("loaded_at") < timestamp_literal(loaded_before)
            ),
        )
    overwrite_mart(star, warehouse)


def overwrite_mart(star: StarSchema, warehouse: Warehouse) -> None:
    """Fully overwrite the mart and rejected actuals tables with data built from `star`."""
    actuals_with_plan = materialize(get_actuals_with_plan(star))
    with warehouse.update() as txn:
        txn.replace(REJECTED_ACTUALS, rejected_actuals(actuals_with_plan))
        txn.replace(INTERVAL_MART, interval_mart(actuals_with_plan))
