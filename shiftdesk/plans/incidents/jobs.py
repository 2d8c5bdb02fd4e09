"""Jobs that publish the incident report as CSV."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

from pyspark.sql import functions as F

from shiftdesk.functions.clock import week_start
from shiftdesk.plans.incidents.report import (
    DEFAULT_STYLE,
    ReportStyle,
    column_widths,
    incident_report,
    filter_last_week,
)
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.schemas import SCHEMAS
from shiftdesk.sources.tables import Source

_REPORT_SCHEMA = """
    date date, iso_week int, region string, description string, started_at timestamp_ntz, ended_at timestamp_ntz,
    staff_minutes_lost double, duration_minutes double, contact_count bigint, affected_staff bigint,
    incident_id bigint, impact string, worst_sl double, worst_lcr double, notes string, corrective_actions string,
    severity string
"""
_NEWEST_FIRST = ("-started_at", "incident_id")

INCIDENT_HISTORY = Table(
    "incident_history",
    f"week_start date, {_REPORT_SCHEMA}",
    "date",
    period="week",
    order=_NEWEST_FIRST,
    format="csv",
)
UNDATED_INCIDENTS = Table("undated_incidents", SCHEMAS["incidents"])


def get_weekly_report_table(as_of: date) -> Table:
    """Return the weekly report's table definition for an as-of date."""
    return Table(
        f"weekly_incidents/{as_of}/report",
        _REPORT_SCHEMA,
        order=_NEWEST_FIRST,
        format="csv",
    )


def get_weekly_widths_table(as_of: date) -> Table:
    """Return the table definition for the weekly report's column display widths."""
    schema = "column_name string, column_no int, width int"
    return Table(f"weekly_incidents/{as_of}/column_widths", schema, format="csv")


def publish_weekly_report(
    source: Source,
    warehouse: Warehouse,
    as_of: date,
    style: ReportStyle = DEFAULT_STYLE,
) -> None:
    """Write last week's report, newest first, with its column widths. A rerun overwrites only that report."""
    table = replace(get_weekly_report_table(as_of), headings=style.headings)
    with warehouse.update() as txn:
        txn.replace(
            table, incident_report(filter_last_week(source["incidents"], as_of), style)
        )
        txn.replace(
            get_weekly_widths_table(as_of),
            column_widths(txn.read(table).drop("severity"), style),
        )


def export_history(source: Source, warehouse: Warehouse) -> None:
    """Write the full incident history, partitioned by week. Incidents with no start time go to a separate table."""
    incidents = source["incidents"]
    is_undated = F.col("started_at").isNull()
    report = incident_report(incidents.where(~is_undated)).withColumn(
        "week_start", week_start(F.col("date"))
    )
    with warehouse.update() as txn:
        txn.replace(INCIDENT_HISTORY, report)
        txn.replace(UNDATED_INCIDENTS, incidents.where(is_undated))
