"""Predefined workforce reports that read from a folder of source tables."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shiftdesk.plans.workforce import (
    alerts,
    audits,
    intervals,
    mart,
    models,
    planning,
    service,
)
from shiftdesk.plans.workforce.jobs import INTERVAL_MART, backfill_mart, refresh_mart
from shiftdesk.plans.workforce.star import StarSchema
from shiftdesk.settings import REPORT_DATE, REPORT_TIME
from shiftdesk.sinks.warehouse import Warehouse
from shiftdesk.sources.tables import FileSource

# Models are trained on data before this date and evaluated on the week starting on it.
HOLDOUT_START_DATE = date(2025, 1, 25)


def _read_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    return StarSchema.read(FileSource(spark, folder))


def interval_mart_refresh(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Refresh the last three days of the forecast vs. actual mart and return the stored rows."""
    warehouse = Warehouse.scratch(spark)
    refresh_mart(FileSource(spark, folder), warehouse, as_of)
    return warehouse.read(INTERVAL_MART)


def interval_mart_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the mart for all dates and regions and return the stored rows."""
    warehouse = Warehouse.scratch(spark)
    backfill_mart(FileSource(spark, folder), warehouse)
    return warehouse.read(INTERVAL_MART)


def mart_rolling_reload(
    spark: SparkSession, folder: str, as_of: datetime = REPORT_TIME, region: int = 2
) -> DataFrame:
    """Backfill the mart as of one day before `as_of`, reload one region's recent days and return the result."""
    source = FileSource(spark, folder)
    warehouse = Warehouse.scratch(spark)
    backfill_mart(source, warehouse, loaded_before=as_of - timedelta(days=1))
    refresh_mart(source, warehouse, as_of.date(), regions=[region])
    return warehouse.read(INTERVAL_MART)


def queue_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual calls and handle time per local interval and skill."""
    return intervals.get_queue_actuals(_read_star_schema(spark, folder))


def interval_service_level(spark: SparkSession, folder: str) -> DataFrame:
    """Return offered calls and service level (share answered within target) per local interval and skill."""
    return intervals.service_level(_read_star_schema(spark, folder))


def forecast_workload(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast calls and seconds per call for each local interval and skill name."""
    return intervals.get_forecast_workload(_read_star_schema(spark, folder))


def staffing_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Return on-shift, required and scheduled staff per local interval and skill name."""
    return intervals.get_staffing_levels(_read_star_schema(spark, folder))


def spine_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Return actuals, forecast and staffing aligned to the calendar spine, plus any off-grid rows."""
    return mart.align_on_spine(_read_star_schema(spark, folder))


def daily_calls_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return call counts per queue, time zone and local date."""
    source = FileSource(spark, folder)
    return service.count_daily_calls_by_zone(
        source["fact_queue"], source["bridge_time_zone"]
    )


def service_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily call and service metrics rolled up from target skill to company level."""
    return service.service_rollup(_read_star_schema(spark, folder))


def worst_service_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five busy intervals with the lowest service level per skill and week."""
    return service.find_worst_intervals(_read_star_schema(spark, folder))


def call_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Return intervals whose call volume is unusually high or low for the skill."""
    return service.detect_volume_anomalies(_read_star_schema(spark, folder))


def service_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical two-hour windows in which a queue's service level fell below 60%, for tuning live alerts."""
    star = _read_star_schema(spark, folder)
    return alerts.service_alerts(
        alerts.get_on_time_calls(star.queue_facts, star.calendar)
    )


def handle_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate p50, p90 and p99 handle time per queue."""
    return service.estimate_handle_time_quantiles(
        FileSource(spark, folder)["fact_queue"]
    )


def mart_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the off-grid actuals excluded from the mart, with their region, group and target skill."""
    return mart.join_actuals_to_hierarchy(_read_star_schema(spark, folder).off_grid())


def fact_orphan_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count all facts by whether the mart's joins keep, drop or duplicate them."""
    return audits.count_facts_by_join_status(_read_star_schema(spark, folder))


def late_fact_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the call facts per switch that arrived too late for the rolling reload."""
    return audits.count_late_facts(_read_star_schema(spark, folder))


def skill_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of skills connected through shared queues."""
    return audits.find_skill_pools(FileSource(spark, folder)["queue_skills"])


def forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return each skill's weekly forecast error against actual calls."""
    return planning.forecast_accuracy(_read_star_schema(spark, folder))


def understaffed_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Return contiguous periods in which a skill was understaffed."""
    return planning.find_understaffed_periods(_read_star_schema(spark, folder))


def required_agents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the agents needed to answer 80% of forecast calls within 20 seconds, and the planned requirement."""
    return planning.compute_required_agents(_read_star_schema(spark, folder))


def call_volume_forecast(
    spark: SparkSession, folder: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Forecast one week of offered calls per skill and interval from historical actuals."""
    return models.forecast_calls(_read_star_schema(spark, folder), first_day)


def abandon_rate_model(
    spark: SparkSession, folder: str, first_day: date = HOLDOUT_START_DATE
) -> DataFrame:
    """Predict abandon rates with a model trained on historical load and staffing."""
    return models.predict_abandon_rates(_read_star_schema(spark, folder), first_day)


def intraday_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster skills by intraday call profile to find those that can share shift patterns."""
    return models.cluster_profiles(_read_star_schema(spark, folder))
