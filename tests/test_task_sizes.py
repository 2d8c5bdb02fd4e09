"""Tests that task count, not task size, grows with the number of skills, and that results are unchanged."""

import re

import pytest
from pyspark.sql import functions as F

from shiftdesk.operators import joins
from shiftdesk.plans.incidents.downtime import compute_call_impact
from shiftdesk.plans.workforce import intervals, mart, models, planning, service
from shiftdesk.plans.workforce.jobs import INTERVAL_MART, backfill_mart, refresh_mart
from shiftdesk.plans.workforce.star import SLOT_SKILL_NAME_KEY, StarSchema
from shiftdesk.sinks.warehouse import Warehouse
from tests.support.frames import InMemorySource, at, frame, collect_sorted_rows
from tests.support.samples import (
    BRIDGE,
    make_queue_fact,
    make_incident,
    link,
    make_plan_fact,
)
from tests.support.work import recorded_work

# By default, Spark buffers and sorts a task's rows for any shuffle with more partitions than this.
BYPASS_MERGE_THRESHOLD = 200


def tables(num_skills):
    """Build a source with, per skill, one queue, four days of facts and plans, a last-day spike and one late fact."""
    ids = range(num_skills)
    days = {27: 10, 28: 11, 29: 12, 30: 90}
    calls = {"overflow_in": 0, "answered": 8, "abandoned": 2, "answered_in_target": 5}
    facts = [
        make_queue_fact(day, 0, n, offered=offered + n, **calls)
        for n in ids
        for day, offered in days.items()
    ]
    facts += [
        make_queue_fact(27, 0, n, answered=1, loaded_at=at("2025-02-05")) for n in ids
    ]
    plans = [
        make_plan_fact(
            "workload", 3, n, day, calls=10.0, talk_s=600.0, after_call_s=60.0
        )
        for n in ids
        for day in days
    ]
    plans += [
        make_plan_fact("staffing", 2, n, day, scheduled_m=30.0)
        for n in ids
        for day in days
    ]
    links = [link(n, n, f"Skill {n}") for n in ids]
    return InMemorySource(
        fact_queue=facts, fact_plan=plans, queue_skills=links, bridge_time_zone=BRIDGE
    )


def get_sliced_shuffle_partitions(metrics):
    """Return the partition count of each shuffle that splits dates into slices by skill and time."""
    return re.findall(
        r"Arguments: shufflepartitionidpassthrough\(.*turn.*, (\d+)\), [A-Z]",
        "\n".join(metrics.plans),
    )


def get_min_shuffle_partitions(metrics):
    """Return the smallest partition count among shuffles keyed by skill and time."""
    shuffles = re.findall(
        r"Arguments: hashpartitioning\((.*), (\d+)\), [A-Z]", "\n".join(metrics.plans)
    )
    time_shuffles = (
        shuffle
        for shuffle in shuffles
        if re.search("date|interval|slot|week", shuffle[0])
    )
    return min(
        map(
            int,
            [partitions for keys, partitions in time_shuffles if "skill" in keys]
            + get_sliced_shuffle_partitions(metrics),
        )
    )


@pytest.fixture
def assert_tasks_follow_skills(spark, monkeypatch):
    def check(build_report):
        num_skills = spark.sparkContext.defaultParallelism
        expected = collect_sorted_rows(build_report(tables(2 * num_skills)))
        partition_counts = []
        monkeypatch.setattr(joins, "GROUPS_PER_TASK", 10)
        for count in (num_skills, 2 * num_skills):
            with recorded_work() as metrics:
                rows = collect_sorted_rows(build_report(tables(count)))
            partition_counts.append(get_min_shuffle_partitions(metrics))
        assert rows and rows == expected
        assert partition_counts[1] >= 2 * partition_counts[0] - 1

    return check


def test_service_level_task_count_scales_with_skills(assert_tasks_follow_skills):
    assert_tasks_follow_skills(
        lambda source: intervals.service_level(StarSchema.read(source))
    )


@pytest.mark.parametrize(
    "report", [planning.forecast_accuracy, service.service_rollup, mart.align_on_spine]
)
def test_aggregate_reports_are_independent_of_partitioning(monkeypatch, report):
    expected = collect_sorted_rows(report(StarSchema.read(tables(3))))
    monkeypatch.setattr(joins, "GROUPS_PER_TASK", 10)
    assert collect_sorted_rows(report(StarSchema.read(tables(3)))) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, joins.BROADCAST_BYTES])
@pytest.mark.parametrize("fan_out", [2, joins.MAX_DIRECT_FAN_OUT + 5])
def test_partitioned_sum_over_links_matches_plain_join(
    monkeypatch, fan_out, broadcast_bytes
):
    monkeypatch.setattr(joins, "GROUPS_PER_TASK", 4)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    links = frame(
        "key int, label int",
        [(0, label // 2) for label in range(fan_out)] + [(1, None), (None, 0)],
    )
    facts = frame(
        "key int, hour int, value bigint",
        [(n % 3, n % 4, n if n % 4 else None) for n in range(60)],
    )
    sums = joins.sum_over_links(
        facts, links, "key", ["hour"], {"value": F.col("value")}, periods=4
    )
    assert collect_sorted_rows(sums) == collect_sorted_rows(
        facts.join(links, "key").groupBy("hour", "label").sum("value")
    )


def test_worst_intervals_task_count_scales_with_skills(assert_tasks_follow_skills):
    assert_tasks_follow_skills(
        lambda source: service.find_worst_intervals(StarSchema.read(source), places=2)
    )


def test_volume_anomalies_task_count_scales_with_skills(assert_tasks_follow_skills):
    assert_tasks_follow_skills(
        lambda source: service.detect_volume_anomalies(
            StarSchema.read(source), least_peers=4
        )
    )


def test_queue_actuals_task_count_scales_with_skills(assert_tasks_follow_skills):
    assert_tasks_follow_skills(
        lambda source: intervals.get_queue_actuals(StarSchema.read(source))
    )


def test_abandon_model_task_count_scales_with_skills(assert_tasks_follow_skills):
    def predict_rounded_rates(source):
        predictions = models.predict_abandon_rates(
            StarSchema.read(source), at("2025-01-30").date()
        )
        return predictions.withColumn("predicted", F.round("predicted", 9))

    assert_tasks_follow_skills(predict_rounded_rates)


def test_call_impact_task_count_scales_with_skills(assert_tasks_follow_skills):
    incidents = frame(
        "incidents",
        [make_incident(1, "2025-01-27 00:10", "2025-01-29 12:00", service="Skill 0")],
    )
    assert_tasks_follow_skills(
        lambda source: compute_call_impact(incidents, StarSchema.read(source))
    )


def test_mart_backfill_task_count_scales_with_skills(spark, assert_tasks_follow_skills):
    def backfill_and_read_mart(source):
        warehouse = Warehouse.scratch(spark)
        backfill_mart(source, warehouse, loaded_before=at("2025-01-30 12:00"))
        return warehouse.read(INTERVAL_MART)

    assert_tasks_follow_skills(backfill_and_read_mart)


@pytest.mark.parametrize(
    ("shares", "tasks"), [(200, 200), (201, 200), (800, 200), (801, 801)]
)
def test_scan_tasks_do_not_buffer_rows_regardless_of_group_count(spark, shares, tasks):
    df = spark.range(0, 3_000, numPartitions=2).withColumn(
        "key", F.nullif(F.col("id") % 1_000, F.lit(0))
    )
    repartitioned_df = joins.repartition_for_groups(
        df, shares * joins.GROUPS_PER_TASK, "key"
    )
    with recorded_work() as metrics:
        sums = collect_sorted_rows(repartitioned_df.groupBy("key").sum("id"))
    assert (metrics.read_rows, metrics.reader_bytes) == (3_000, 0)
    assert sums == collect_sorted_rows(df.groupBy("key").sum("id"))
    assert repartitioned_df.rdd.getNumPartitions() == tasks


@pytest.fixture
def assert_facts_are_streamed(monkeypatch):
    def check(build_report):
        num_intervals = StarSchema.read(tables(1)).calendar.count()
        source = tables(3 * BYPASS_MERGE_THRESHOLD // num_intervals)
        expected = collect_sorted_rows(build_report(source))
        monkeypatch.setattr(joins, "GROUPS_PER_TASK", 1)
        with recorded_work() as metrics:
            rows = collect_sorted_rows(build_report(source))
        partition_counts = re.findall(
            r"Arguments: hashpartitioning\(.*, (\d+)\), [A-Z]", "\n".join(metrics.plans)
        )
        assert rows and rows == expected
        assert (
            max(map(int, partition_counts + get_sliced_shuffle_partitions(metrics)))
            == BYPASS_MERGE_THRESHOLD
        )

    return check


def test_queue_actuals_caps_shuffle_partitions_at_bypass_threshold(
    assert_facts_are_streamed,
):
    assert_facts_are_streamed(
        lambda source: intervals.get_queue_actuals(StarSchema.read(source))
    )


def test_abandon_model_caps_shuffle_partitions_at_bypass_threshold(
    assert_facts_are_streamed,
):
    def predict_rounded_rates(source):
        predictions = models.predict_abandon_rates(
            StarSchema.read(source), at("2025-01-30").date()
        )
        return predictions.withColumn("predicted", F.round("predicted", 9))

    assert_facts_are_streamed(predict_rounded_rates)


def test_call_impact_caps_shuffle_partitions_at_bypass_threshold(
    assert_facts_are_streamed,
):
    incidents = frame(
        "incidents",
        [make_incident(1, "2025-01-27 00:10", "2025-01-29 12:00", service="Skill 0")],
    )
    assert_facts_are_streamed(
        lambda source: compute_call_impact(incidents, StarSchema.read(source))
    )


def test_mart_refresh_caps_shuffle_partitions_at_bypass_threshold(
    spark, assert_facts_are_streamed
):
    def refresh_and_read_mart(source):
        warehouse = Warehouse.scratch(spark)
        backfill_mart(source, warehouse, loaded_before=at("2025-01-30 12:00"))
        refresh_mart(
            source,
            warehouse,
            at("2025-01-29").date(),
            regions=[source["queue_skills"].first().region_id],
        )
        return warehouse.read(INTERVAL_MART)

    assert_facts_are_streamed(refresh_and_read_mart)


@pytest.fixture
def as_with_large_tables(monkeypatch, configure):
    monkeypatch.setattr(joins, "GROUPS_PER_TASK", 50)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_abandon_model_combines_calls_and_plans_in_one_aggregation(
    as_with_large_tables,
):
    source = tables(20)
    with recorded_work() as metrics:
        assert collect_sorted_rows(
            models.predict_abandon_rates(
                StarSchema.read(source), at("2025-01-30").date()
            )
        )
    # Spark runs a partial and a final aggregation, then sorts the training rows.
    assert (
        dict(metrics.buffers)[
            source["fact_queue"].count() + source["fact_plan"].count()
        ]
        == 3
    )


@pytest.mark.parametrize("groups_per_task", [10, joins.GROUPS_PER_TASK])
@pytest.mark.parametrize("sharing", [2, 12])
def test_join_actuals_with_plan_matches_plain_join(
    monkeypatch, sharing, groups_per_task
):
    monkeypatch.setattr(joins, "GROUPS_PER_TASK", groups_per_task)
    links = [link(n, n) for n in range(sharing)] + [
        link(0, 0),
        link(0, 20, region_id=2),
        link(21, None),
    ]
    links += [
        link(22, 22, "No plan"),
        link(23, 23, "No calls"),
        link(24, 24, None),
        link(25, 25, "No figures"),
    ]
    links += [
        link(26, 26, target_skill_id=None),
        link(27, 27, "No figures") | {"skill_id": None},
    ]
    slots = [(30, 0), (30, 2)]
    queues = [*range(sharing), 20, 22, 24, 26, 27]
    skills = [*range(sharing), 0, 21, 23, 24, 25, 26]
    facts = [
        make_queue_fact(*slot, n, offered=n, overflow_in=1, answered=n, talk_s=9)
        for n in queues
        for slot in slots
    ]
    facts += [make_queue_fact(30, 0, 25), make_queue_fact(29, 0, 0, abandoned=1)]
    plans = [
        make_plan_fact("workload", 3, n, *slot, calls=n + 1.0, talk_s=64.0)
        for n in skills
        for slot in slots
    ]
    plans += [
        make_plan_fact("staffing", scenario, n, day, scheduled_m=30.0)
        for n in skills
        for scenario in (2, 3)
        for day in (28, 29)
    ]
    bridge = [*BRIDGE, (30, 2, "MSK", None, 2, "01:00-01:30")]
    star = StarSchema.read(
        InMemorySource(
            fact_queue=facts,
            fact_plan=plans,
            queue_skills=links,
            bridge_time_zone=bridge,
        )
    )
    expected_df = intervals.get_queue_actuals(star).join(
        intervals.get_combined_plan(star), SLOT_SKILL_NAME_KEY, "left"
    )
    assert collect_sorted_rows(
        intervals.join_actuals_with_plan(star), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


def test_plan_rows_do_not_fan_out_when_many_skills_share_a_name(configure):
    # Disable AQE: with it on, the shuffled row count depends on which stage finishes first.
    configure({"spark.sql.adaptive.enabled": "false"})
    shuffled_row_counts = []
    for count in (100, 200):
        source = InMemorySource(
            fact_queue=[make_queue_fact(30, 0, n, answered=1) for n in range(count)],
            fact_plan=[
                make_plan_fact("workload", 3, n, calls=1.0) for n in range(count)
            ],
            queue_skills=[link(n, n) for n in range(count)],
            bridge_time_zone=BRIDGE,
        )
        with recorded_work() as metrics:
            assert (
                collect_sorted_rows(
                    intervals.join_actuals_with_plan(StarSchema.read(source)), "calls"
                )
                == [(count,)] * count
            )
        shuffled_row_counts.append(metrics.shuffled_rows)
    assert shuffled_row_counts[1] <= 2 * shuffled_row_counts[0]


def test_call_impact_task_size_stays_bounded_as_incidents_grow(
    spark, monkeypatch, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "GROUPS_PER_TASK", 1_000)
    rows_per_task = []
    base_count = 20 * spark.sparkContext.defaultParallelism
    for count in (base_count, 3 * base_count):
        incidents = [
            make_incident(n, "2025-01-27 00:10", "2025-01-28 12:00", service="Skill 0")
            for n in range(count)
        ]
        incidents += [
            incidents[0],
            make_incident(
                count, "2024-01-01 00:00", "2024-01-01 01:00", service="Skill 0"
            ),
        ]
        with recorded_work() as metrics:
            rows = collect_sorted_rows(
                compute_call_impact(
                    frame("incidents", incidents), StarSchema.read(tables(2))
                )
            )
        assert sorted(rows) == [
            *((n, 2, 21, 4, 5 / 11) for n in range(count)),
            (count, 0, 0, 0, None),
        ]
        rows_per_task.append(metrics.task_rows)
    assert rows_per_task[1] <= 1.2 * rows_per_task[0]


def test_mart_backfill_and_refresh_combine_calls_and_plans_in_one_aggregation(
    warehouse, as_with_large_tables
):
    source = tables(20)
    with recorded_work() as backfill_metrics:
        backfill_mart(source, warehouse, loaded_before=at("2025-01-30 00:00"))
    with recorded_work() as refresh_metrics:
        refresh_mart(source, warehouse, at("2025-01-30").date(), regions=[1])
    assert warehouse.read(INTERVAL_MART).count() == 80
    # The backfill aggregates 60 call facts and 160 plan facts; the refresh aggregates 60 and 120.
    assert (
        dict(backfill_metrics.buffers)[60 + 160],
        dict(refresh_metrics.buffers)[60 + 120],
    ) == (2, 2)
