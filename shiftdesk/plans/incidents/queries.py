"""Predefined incident reports over a folder of tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shiftdesk.plans.incidents import downtime
from shiftdesk.plans.incidents.jobs import (
    INCIDENT_HISTORY,
    export_history,
    publish_weekly_report,
    get_weekly_report_table,
)
from shiftdesk.plans.incidents.models import predict_impact
from shiftdesk.plans.incidents.report import (
    column_widths,
    incident_report,
    filter_last_week,
)
from shiftdesk.plans.workforce.star import StarSchema
from shiftdesk.settings import REPORT_DATE
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.tables import FileSource

# The impact model is trained on incidents that started before this date.
HOLDOUT_START_DATE = date(2025, 1, 20)


def weekly_incident_report(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Publish and read back last week's incidents with duration, staff minutes lost and severity."""
    warehouse = Warehouse.scratch(spark)
    publish_weekly_report(FileSource(spark, folder), warehouse, as_of)
    return warehouse.read(get_weekly_report_table(as_of))


def incident_history_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full incident history and read it back from its weekly CSV partitions."""
    warehouse = Warehouse.scratch(spark)
    export_history(FileSource(spark, folder), warehouse)
    return warehouse.read(INCIDENT_HISTORY)


def report_column_widths(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the display width of each weekly report column except severity, which is rendered as a colour."""
    return column_widths(
        incident_report(
            filter_last_week(FileSource(spark, folder)["incidents"], as_of)
        ).drop("severity")
    )


def weekly_downtime_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return incident counts and staff minutes lost per region and week."""
    return downtime.compute_weekly_trend(FileSource(spark, folder)["incidents"])


def outage_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Merge overlapping incidents into outage windows to avoid double-counting downtime."""
    return downtime.merge_outage_windows(FileSource(spark, folder)["incidents"])


def peak_staff_affected(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrently affected staff per region and day."""
    return downtime.compute_peak_staff_affected(FileSource(spark, folder)["incidents"])


def incident_call_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the offered and abandoned calls for the affected service during each incident."""
    source = FileSource(spark, folder)
    return downtime.compute_call_impact(source["incidents"], StarSchema.read(source))


def incident_impact_model(
    spark: SparkSession, folder: str, train_cutoff: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict the impact level of recent or unlabelled incidents with a model trained on earlier ones."""
    return predict_impact(FileSource(spark, folder)["incidents"], train_cutoff)
