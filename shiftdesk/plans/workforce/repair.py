"""Repair the stored mart with late-arriving call facts that fell outside the rolling reload window."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.functions.clock import timestamp_literal
from shiftdesk.operators.relational import replace_where
from shiftdesk.plans.workforce.audits import is_past_reload_window
from shiftdesk.plans.workforce.jobs import INTERVAL_MART, REJECTED_ACTUALS
from shiftdesk.plans.workforce.mart import (
    interval_mart,
    get_actuals_with_plan,
    rejected_actuals,
)
from shiftdesk.plans.workforce.star import MART_IDS, STORED_TIME_KEY, StarSchema
from shiftdesk.session import materialize
from shiftdesk.settings import HEAD_OFFICE_ZONE
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.sources.tables import Source

# The change log is version-stamped, so consumers can read only the changes since the last version they saw.
MART_CHANGES = Table(
    "mart_changes",
    """region_id bigint, group_id bigint, target_skill_id bigint, date date, interval string,
    measure string, old_value bigint, new_value bigint, new_cell boolean""",
    stamped=True,
)
CELL_KEY = [*MART_IDS, "date", "interval"]
# Mart columns derived from call facts, excluding those that duplicate another column.
LOGGED_MEASURES = (
    "answered_fact_calls",
    "fact_calls",
    "answered_calls_within_sl",
    "fact_talk_time_att_s",
    "forecasted_talk_time_acw_s",
)


def repair_mart(
    source: Source,
    warehouse: Warehouse,
    zone: str = HEAD_OFFICE_ZONE,
    loaded_since: datetime = datetime.min,
) -> None:
    """Rebuild mart dates made stale by late-arriving facts and log every changed measure.

    Only dates with facts missed by the rolling reload are recomputed, and only those that differ from the stored
    data are rewritten. The change log is committed in the same transaction as the mart, and the job is idempotent.
    Use `loaded_since` to skip late facts already processed by an earlier repair.
    """
    star = StarSchema.read(source, zone)
    new_facts = star.queue_facts.where(
        F.col("loaded_at") >= timestamp_literal(loaded_since)
    ).join(star.calendar, STORED_TIME_KEY)
    affected_dates = _collect_dates(
        new_facts.where(is_past_reload_window()), "local_date"
    )
    if not affected_dates:
        return
    star = replace(
        star, calendar=star.calendar.where(F.col("local_date").isin(affected_dates))
    )
    star = star.within(DateRange(min(affected_dates), max(affected_dates)))
    actuals_with_plan = materialize(get_actuals_with_plan(star))
    rejected_df = rejected_actuals(actuals_with_plan)
    mart_df = interval_mart(actuals_with_plan)
    with warehouse.update() as txn:
        _overwrite_stale_dates(
            txn,
            REJECTED_ACTUALS,
            rejected_df,
            _find_changed_dates(
                txn, REJECTED_ACTUALS, rejected_df, affected_dates, star
            ),
        )
        changes = materialize(
            diff_mart_measures(
                _stored(txn, INTERVAL_MART, affected_dates), mart_df, star
            )
        )
        # A date with a changed measure is already known to be stale, so only the rest need a full-row comparison.
        stale_dates = _collect_dates(changes, "date")
        stale_dates += _find_changed_dates(
            txn,
            INTERVAL_MART,
            mart_df,
            sorted(set(affected_dates) - set(stale_dates)),
            star,
        )
        _overwrite_stale_dates(txn, INTERVAL_MART, mart_df, stale_dates)
        if stale_dates:
            txn.append(MART_CHANGES, changes)


def diff_mart_measures(
    old_df: DataFrame, new_df: DataFrame, star: StarSchema
) -> DataFrame:
    """Return one row per `CELL_KEY` and measure whose total differs between two snapshots of the mart."""
    is_old = F.col("is_old")
    measure_totals = (
        F.struct(
            F.lit(name).alias("measure"),
            F.sum(F.when(is_old, F.col(name))).alias("old_value"),
            F.sum(F.when(~is_old, F.col(name))).alias("new_value"),
        )
        for name in LOGGED_MEASURES
    )
    combined_df = star.dealt(_union_old_and_new(old_df, new_df), *CELL_KEY)
    cell_totals = combined_df.groupBy(*CELL_KEY).agg(
        F.array(*measure_totals).alias("totals"), (~F.bool_or(is_old)).alias("new_cell")
    )
    return cell_totals.select(*CELL_KEY, F.inline("totals"), "new_cell").where(
        "old_value IS DISTINCT FROM new_value"
    )


def _find_changed_dates(
    txn: Transaction,
    table: Table,
    new_df: DataFrame,
    dates: Sequence[date],
    star: StarSchema,
) -> list[date]:
    """Return the subset of `dates` on which `new_df` differs from the stored table."""
    if not dates:
        return []
    stored_df = _stored(txn, table, dates)
    new_df = new_df.where(F.col(table.dated_by).isin(dates)).select(*stored_df.columns)
    # Compare doubles at float precision so that rounding differences from summation order do not mark a date stale.
    compare_cols = (
        F.col(name).cast("float").alias(name) if dtype == "double" else name
        for name, dtype in stored_df.dtypes
    )
    combined_df = star.dealt(
        _union_old_and_new(stored_df, new_df),
        *(name for name, dtype in stored_df.dtypes if dtype != "double"),
    )
    count_deltas = combined_df.groupBy(*compare_cols).agg(
        F.sum(F.when(F.col("is_old"), -1).otherwise(1)).alias("gain")
    )
    return _collect_dates(count_deltas.where("gain <> 0"), table.dated_by)


def _overwrite_stale_dates(
    txn: Transaction, table: Table, new_df: DataFrame, stale_dates: Sequence[date]
) -> None:
    """Overwrite the table's rows for `stale_dates` with the rows of `new_df` for those dates."""
    if not stale_dates:
        return
    is_stale = F.col(table.dated_by).isin(stale_dates)
    txn.rewrite(
        table,
        partial(replace_where, batch=new_df.where(is_stale), replaced=is_stale),
        table.periods_at(stale_dates),
    )


def _stored(txn: Transaction, table: Table, dates: Sequence[date]) -> DataFrame:
    return txn.read(table, table.periods_at(dates)).where(
        F.col(table.dated_by).isin(dates)
    )


def _union_old_and_new(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    return old_df.withColumn("is_old", F.lit(True)).unionByName(
        new_df.withColumn("is_old", F.lit(False))
    )


def _collect_dates(df: DataFrame, date_col: str) -> list[date]:
    """Collect the distinct dates to the driver. The result size is bounded by the calendar."""
    return [day for (day,) in df.select(date_col).distinct().collect()]
