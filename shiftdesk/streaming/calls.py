"""Streaming jobs over call facts: running half-hourly totals and service level alerts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shiftdesk.plans.workforce.alerts import (
    ALERT_RULE,
    AlertRule,
    service_alerts,
    get_on_time_calls,
)
from shiftdesk.plans.workforce.intervals import get_queue_actuals
from shiftdesk.plans.workforce.star import (
    ACTUAL_MEASURES,
    LOCAL_TIME_KEY,
    SKILL_COLUMNS,
    StarSchema,
    get_zone_calendar,
)
from shiftdesk.session import materialize
from shiftdesk.settings import HEAD_OFFICE_ZONE
from shiftdesk.sinks.table import Table
from shiftdesk.sinks.warehouse import Transaction, Warehouse
from shiftdesk.sources.tables import Source
from shiftdesk.streaming.batches import write_batches

CALL_TOTALS = Table(
    "call_totals",
    """local_date date, interval_name string, skill_id bigint, skill_name string,
    answered bigint, abandoned bigint, answered_in_target bigint, talk_s bigint, after_call_s bigint""",
    dated_by="local_date",
)
SERVICE_ALERTS = Table(
    "service_alerts",
    "queue_id bigint, window_start timestamp_ntz, offered bigint, answered_in_target bigint, service_level double",
)


def keep_call_totals(
    fact_queue: DataFrame,
    lookups: Source,
    warehouse: Warehouse,
    zone: str = HEAD_OFFICE_ZONE,
) -> DataStreamWriter:
    """Incrementally aggregate incoming facts into the stored totals per half-hour and skill.

    The table is the only state, so late data is never dropped. Only the dates present in a batch are rewritten.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        new_actuals = materialize(
            get_queue_actuals(
                replace(StarSchema.read(lookups, zone), queue_facts=batch)
            )
        )

        def merge_totals(existing_totals: DataFrame) -> DataFrame:
            sums = (F.sum(name).alias(name) for name in ACTUAL_MEASURES)
            return (
                existing_totals.unionByName(new_actuals)
                .groupBy(*LOCAL_TIME_KEY, *SKILL_COLUMNS)
                .agg(*sums)
            )

        txn.rewrite(CALL_TOTALS, merge_totals, txn.reached(CALL_TOTALS, new_actuals))

    return write_batches(fact_queue, warehouse, CALL_TOTALS.name, process_batch)


def raise_service_alerts(
    fact_queue: DataFrame,
    lookups: Source,
    warehouse: Warehouse,
    clock: DataFrame | None = None,
    zone: str = HEAD_OFFICE_ZONE,
    rule: AlertRule = ALERT_RULE,
) -> DataStreamWriter:
    """Write one alert for each queue and sliding window whose service level missed the target.

    A window is evaluated and its state evicted once the watermark passes it. Newer facts advance the watermark, as does
    `clock`, a heartbeat stream of the local time `at`, which closes the last windows when the phone switches are idle.
    """
    calls = get_on_time_calls(
        fact_queue, get_zone_calendar(lookups["bridge_time_zone"], zone), rule
    )
    alerts = service_alerts(
        calls if clock is None else calls.unionByName(clock, allowMissingColumns=True),
        rule,
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(SERVICE_ALERTS, batch)

    return write_batches(alerts, warehouse, SERVICE_ALERTS.name, process_batch)
