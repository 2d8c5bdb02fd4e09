"""Reports on the metrics submitted by the sites."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.functions.clock import week_start
from shiftdesk.functions.numbers import safe_ratio, total
from shiftdesk.operators.ordered import build_range_ordering, with_previous_row
from shiftdesk.operators.relational import latest_per_key
from shiftdesk.plans.workbooks.scopes import SERIES_DATE_KEYS
from shiftdesk.plans.workbooks.sheets import ORIGIN_COLUMNS
from shiftdesk.plans.workbooks.template import SITE_COLUMN, Layout


def find_restatements(loadable_rows: DataFrame, layout: Layout) -> DataFrame:
    """Find measure values that differ from those in the previous sheet with the same keys and date."""
    versions = latest_per_key(
        loadable_rows.where(F.col("layout") == layout.name),
        [*SERIES_DATE_KEYS, "sheet"],
        ["row_no"],
    )
    versions, sheet_ordering = build_range_ordering(
        versions, SERIES_DATE_KEYS, ["sheet"]
    )
    measure_pairs = F.arrays_zip(
        F.lit(list(layout.measures)).alias("measure"),
        F.col("previous.measures").alias("old_value"),
        F.col("measures").alias("new_value"),
    )
    return (
        with_previous_row(versions, sheet_ordering, "previous", ["measures"])
        .dropna(subset="previous")
        .select("*", F.inline(measure_pairs))
        .where(~F.col("old_value").eqNullSafe(F.col("new_value")))
        .select(
            *ORIGIN_COLUMNS,
            "measure",
            F.col("scope_keys")[layout.keys.index(SITE_COLUMN)].alias("site"),
            "date",
            F.col("previous.sheet.file_path").alias("previous_file"),
            "old_value",
            "new_value",
        )
    )


def compute_staff_utilisation(staff_time: DataFrame) -> DataFrame:
    """Compute weekly paid hours, occupancy and overtime per site and project. Nulls are treated as 0."""
    paid_hours = total("timesheet_plus_overtime")
    handling_hours = total("talk") + total("hold") + total("wrap_up")
    return staff_time.groupBy(
        "site", "project", week_start(F.col("date")).alias("week_start")
    ).agg(
        paid_hours.alias("paid_hours"),
        handling_hours.alias("handling_hours"),
        safe_ratio(handling_hours, handling_hours + total("waiting")).alias(
            "occupancy"
        ),
        safe_ratio(total("logged_in"), paid_hours).alias("logged_in_share"),
        safe_ratio(total("overtime"), paid_hours).alias("overtime_share"),
    )


def compute_site_productivity(
    service_kpis: DataFrame, staff_time: DataFrame
) -> DataFrame:
    """Compute daily calls handled and paid hours per site, and their rolling 7-day ratio over days that have both."""
    window_7d = (
        Window.partitionBy("site").orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    )
    is_complete = F.col("handled").isNotNull() & F.col("paid_hours").isNotNull()
    calls_7d, hours_7d = (
        F.sum(F.when(is_complete, F.col(name))).over(window_7d)
        for name in ("handled", "paid_hours")
    )
    return (
        service_kpis.unionByName(staff_time, allowMissingColumns=True)
        .groupBy("site", "date")
        .agg(
            F.sum("handled").alias("handled"),
            F.sum("timesheet_plus_overtime").alias("paid_hours"),
        )
        .withColumn("calls_per_hour_7d", F.try_divide(calls_7d, hours_7d))
    )
