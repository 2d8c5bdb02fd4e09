"""Historical ticket reports: status history, daily backlog and resolution times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.dates import DateRange
from shiftdesk.operators.ordered import (
    build_time_ordering,
    with_running_aggregates,
    with_previous_row,
)
from shiftdesk.operators.relational import latest_per_key
from shiftdesk.plans.tickets.snapshots import (
    SNAPSHOT_ORDER,
    get_latest_snapshots,
    flatten,
)
from shiftdesk.session import materialize


def build_status_history(issues: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each ticket's status and assignee. The current row has a null `valid_to`."""
    latest_first = build_time_ordering(["ticket_id"], "fetched_at").reversed()
    states = latest_per_key(
        flatten(issues).select(
            "ticket_id", *SNAPSHOT_ORDER, F.struct("status", "assignee").alias("state")
        ),
        ["ticket_id", "fetched_at"],
        ["snapshot_id"],
    )
    states_with_next = materialize(
        with_previous_row(states, latest_first, "next", ["state"])
    )
    next_change = F.when(
        F.col("next.state") != F.col("state"), F.col("next.fetched_at")
    )
    return (
        with_running_aggregates(
            states_with_next, latest_first, valid_to=(F.min, next_change)
        )
        .groupBy("ticket_id", "valid_to", "state")
        .agg(F.min("fetched_at").alias("valid_from"), F.count("*").alias("snapshots"))
        .select("ticket_id", "valid_from", "valid_to", "state.*", "snapshots")
    )


def compute_daily_backlog(issues: DataFrame, date_range: DateRange) -> DataFrame:
    """Count opened, resolved and outstanding tickets per assignee for every date in `date_range`."""
    start_date, end_date = date_range.bounds()
    created = F.col("created")
    resolved = F.col("resolutiondate")
    day = F.col("day")

    def build_event(event_date: Column, opened: int, resolved: int) -> Column:
        return F.struct(
            event_date.alias("day"),
            F.lit(opened).alias("opened"),
            F.lit(resolved).alias("resolved"),
        )

    def zero_fill_count(name: str) -> Column:
        return F.when(F.col("date") == day, F.col(name)).otherwise(0).alias(name)

    # The windows run over one row per assignee and day. The zero-count event guarantees a row for the start date.
    assignee_window = Window.partitionBy("assignee").orderBy("day")
    return (
        get_latest_snapshots(issues, ["assignee", "created", "resolutiondate"])
        .where(created <= F.coalesce(resolved, created))
        .select(
            "assignee",
            F.inline(
                F.array(
                    build_event(created, 1, 0),
                    build_event(resolved, 0, 1),
                    build_event(start_date, 0, 0),
                )
            ),
        )
        .where(day <= end_date)
        .groupBy("assignee", "day")
        .agg(F.sum("opened").alias("opened"), F.sum("resolved").alias("resolved"))
        .withColumn(
            "backlog", F.sum(F.col("opened") - F.col("resolved")).over(assignee_window)
        )
        .withColumn(
            "quiet_until",
            F.coalesce(F.date_sub(F.lead(day).over(assignee_window), 1), end_date),
        )
        .where(day >= start_date)
        .withColumn("date", F.explode(F.sequence(day, "quiet_until")))
        .select(
            "assignee",
            "date",
            zero_fill_count("opened"),
            zero_fill_count("resolved"),
            "backlog",
        )
    )


def compute_resolution_times(issues: DataFrame) -> DataFrame:
    """Compute the mean and exact quantiles of days to resolution by issue type, by assignee, by both and overall.

    Quantiles come from a histogram of ticket counts per number of days, which avoids sorting individual tickets.
    """
    level = F.element_at(
        F.lit(["both", "issuetype", "assignee", "all"]), F.grouping_id().cast("int") + 1
    )
    grouping_sets = [
        ["days", "issuetype", "assignee"],
        ["days", "issuetype"],
        ["days", "assignee"],
        ["days"],
    ]
    window = Window.partitionBy("level", "issuetype", "assignee")

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("up_to_here") * 100 >= F.col("in_group") * percent, F.col("days")
            )
        )

    return (
        get_latest_snapshots(
            issues, ["issuetype", "assignee", "created", "resolutiondate"]
        )
        .withColumn("days", F.datediff("resolutiondate", "created"))
        .where(F.col("days") >= 0)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level.alias("level"), F.count("*").alias("count"))
        .withColumns(
            {
                "up_to_here": F.sum("count").over(window.orderBy("days")),
                "in_group": F.sum("count").over(window),
            }
        )
        .groupBy("level", "issuetype", "assignee")
        .agg(
            F.sum("count").alias("tickets"),
            (F.sum(F.col("count") * F.col("days")) / F.sum("count")).alias("mean_days"),
            percentile(50).alias("median_days"),
            percentile(90).alias("p90_days"),
        )
    )
