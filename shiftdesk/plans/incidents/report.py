"""Build the incident report, listing each outage with its duration, staff minutes lost and severity colour."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.dates import trailing_window
from shiftdesk.functions.clock import duration_minutes, timestamp_literal

# Display colour for each impact level; unlisted levels are not highlighted.
SEVERITY_COLOURS = {"maximum": "red", "high": "orange", "medium": "yellow"}


@dataclass(frozen=True)
class ReportStyle:
    """Display settings for the report. Headings default to the column name unless overridden in `headings`."""

    colours: Mapping[str, str] = field(default_factory=SEVERITY_COLOURS.copy)
    headings: Mapping[str, str] = field(default_factory=dict)
    widest_column: int = 33


DEFAULT_STYLE = ReportStyle()


def filter_last_week(incidents: DataFrame, as_of: date) -> DataFrame:
    """Return incidents that started in the seven days before yesterday or at exactly 00:00 yesterday."""
    week = trailing_window(as_of, days=7, lag=1)
    return incidents.where(
        F.col("started_at").between(
            timestamp_literal(week.first), timestamp_literal(week.last)
        )
    )


def incident_report(
    incidents: DataFrame, style: ReportStyle = DEFAULT_STYLE
) -> DataFrame:
    """Build one report row per input row. Negative durations are reported as is."""
    minutes = duration_minutes(F.col("started_at"), F.col("ended_at"))
    start_date = F.col("started_at").cast("date")
    colour_map = F.create_map(
        *(F.lit(text) for pair in style.colours.items() for text in pair)
    )
    return incidents.select(
        start_date.alias("date"),
        F.weekofyear(start_date).alias("iso_week"),
        "region",
        "description",
        "started_at",
        "ended_at",
        (minutes * F.col("affected_staff")).alias("staff_minutes_lost"),
        minutes.alias("duration_minutes"),
        "contact_count",
        "affected_staff",
        "incident_id",
        "impact",
        "worst_sl",
        "worst_lcr",
        "notes",
        "corrective_actions",
        F.try_element_at(colour_map, "impact").alias("severity"),
    )


def column_widths(df: DataFrame, style: ReportStyle = DEFAULT_STYLE) -> DataFrame:
    """Compute each column's width from its longest formatted value or heading, capped at `style.widest_column`."""
    headings = {name: style.headings.get(name, name) for name in df.columns}
    width_exprs = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.greatest(
                F.max(_display_length(df[name], dtype)), F.lit(len(headings[name]))
            ).alias("width"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    widths_df = df.agg(F.array(*width_exprs).alias("widths")).select(F.inline("widths"))
    return widths_df.withColumn("width", F.least("width", F.lit(style.widest_column)))


def _display_length(value: Column, kind: str) -> Column:
    if kind == "double":
        return F.when(value.isNotNull(), F.length(F.format_string("%.2f", value)))
    if kind == "timestamp_ntz":
        return F.length(F.substring_index(value.cast("string"), ".", 1))
    return F.length(value.cast("string"))
