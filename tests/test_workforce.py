"""Tests for the interval mart, its refresh and repair jobs, and related workforce analyses."""

import math

from shiftdesk.dates import trailing_window
from shiftdesk.plans.statements import statement
from shiftdesk.plans.workforce import audits, intervals, mart, planning, queries
from shiftdesk.plans.workforce.jobs import (
    INTERVAL_MART,
    REJECTED_ACTUALS,
    backfill_mart,
    refresh_mart,
)
from shiftdesk.plans.workforce.repair import MART_CHANGES, repair_mart
from shiftdesk.plans.workforce.star import StarSchema
from shiftdesk.sources.tables import FileSource
from tests.support.frames import (
    InMemorySource,
    assert_same_rows,
    at,
    database,
    day,
    frame,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import BRIDGE, make_queue_fact, link, make_plan_fact
from tests.support.work import recorded_work


def tables(facts=(), plans=(), links=(link(),)):
    return InMemorySource(
        fact_queue=facts, fact_plan=plans, queue_skills=links, bridge_time_zone=BRIDGE
    )


def test_actuals_count_each_fact_once_per_link_and_preserve_null_counts():
    links = [link(), link(), link(2, skill_name="Help"), link(3, target_skill_id=None)]
    actuals_df = intervals.get_queue_actuals(
        StarSchema.read(
            tables(
                [make_queue_fact(answered=5), make_queue_fact(queue_id=9, answered=1)],
                links=links,
            )
        )
    )
    assert lookup(actuals_df, "skill_id", "answered", "abandoned", "talk_s") == {
        1: (10, None, 0),
        2: (5, None, 0),
    }


def test_mart_has_rows_only_for_actuals_and_nulls_only_for_missing_plans():
    facts = [
        make_queue_fact(answered=5, after_call_s=50),
        make_queue_fact(interval_id=1, answered=1),
        make_queue_fact(interval_id=47, answered=2),
    ]
    plans = [
        make_plan_fact("workload", 3, calls=4.0, after_call_s=80.0),
        make_plan_fact("workload", 1, calls=99.0),
        make_plan_fact("workload", 3, interval_id=47, calls=0.0, after_call_s=5.0),
        make_plan_fact("workload", 3, date_id=31, calls=7.0),
        make_plan_fact("staffing", 2, interval_id=1, scheduled_m=60.0),
        make_plan_fact("staffing", 3, interval_id=1, scheduled_m=60.0),
    ]
    star = StarSchema.read(tables(facts, plans))
    after_call_columns = ("forecasted_talk_time_acw_s", "fact_talk_time_acw_s")
    headcount_columns = (
        "scheduled_resources_rm_default",
        "scheduled_resources_rm_plan_mc",
    )
    actuals_with_plan_df = mart.get_actuals_with_plan(star)
    assert lookup(
        mart.interval_mart(actuals_with_plan_df),
        "interval",
        "forecasted_calls",
        *after_call_columns,
        *headcount_columns,
    ) == {
        "00:00": (4.0, 50, 20.0, None, None),
        "00:30": (None, 0, None, 4.0, 2.0),
        "23:30": (0.0, 0, 0.0, None, None),
    }
    unswapped_df = mart.interval_mart(actuals_with_plan_df, uncross_after_call=True)
    assert lookup(unswapped_df, "interval", *after_call_columns)["00:00"] == (20.0, 50)


def test_rows_outside_time_spine_are_not_merged():
    plans = [make_plan_fact("workload", 3, interval_id=1001, calls=2.0)]
    aligned_df = mart.align_on_spine(
        StarSchema.read(tables([make_queue_fact(interval_id=1001, answered=1)], plans))
    )
    assert aligned_df.where("on_spine").count() == 15
    assert collect_sorted_rows(
        aligned_df.where("NOT on_spine"), "answered", "forecast_calls"
    ) == [(None, 2.0), (1, None)]


def test_refresh_overwrites_only_selected_regions_from_window_start(warehouse):
    links = [link(region_id=1), link(2, region_id=2), link(3, region_id=None)]
    initial_facts = [
        make_queue_fact(27, answered=1),
        make_queue_fact(29, answered=1),
        make_queue_fact(31, answered=1),
        make_queue_fact(27, 1001, answered=1),
    ]
    backfill_mart(tables(initial_facts, links=links), warehouse)
    updated_source = tables(
        [
            make_queue_fact(27, answered=9),
            make_queue_fact(30, answered=9),
            make_queue_fact(30, 1001, answered=9),
        ],
        links=links,
    )
    unchanged_rows = [
        (region, date_id, 1) for region in (None, 1) for date_id in (27, 29, 31)
    ]
    for _ in range(2):
        refresh_mart(updated_source, warehouse, day("2025-01-30"), regions=[2])
        stored_df = warehouse.read(INTERVAL_MART).selectExpr(
            "region_id", "day(date) AS day", "answered_fact_calls"
        )
        assert collect_sorted_rows(stored_df) == [
            *unchanged_rows,
            (2, 27, 1),
            (2, 30, 9),
        ]
        rejected_rows = collect_sorted_rows(
            warehouse.read(REJECTED_ACTUALS), "region_id", "answered"
        )
        assert rejected_rows == [(None, 1), (1, 1), (2, 1), (2, 9)]


def test_region_refresh_sums_forecasts_of_same_named_skills_across_regions(warehouse):
    plans = [make_plan_fact("workload", 3, skill_id, calls=1.0) for skill_id in (1, 2)]
    source = tables(
        [make_queue_fact(answered=1)],
        plans,
        [link(region_id=1), link(2, 2, region_id=2)],
    )
    refresh_mart(source, warehouse, day("2025-01-30"), regions=[1])
    assert collect_sorted_rows(
        warehouse.read(INTERVAL_MART), "region_id", "forecasted_calls"
    ) == [(1, 2.0)]


def test_rolling_reload_includes_late_arriving_facts_only_for_selected_region(
    spark, data_dir
):
    connection = database(data_dir)
    reload_predicate = "coalesce(region_id = 2 AND date >= '2025-01-29', false)"
    refreshed_rows = (
        connection.sql(statement("interval_mart_refresh"))
        .filter(reload_predicate)
        .fetchall()
    )
    initial_facts = connection.read_parquet(f"{data_dir}/fact_queue.parquet").filter(
        "loaded_at < '2025-01-30 12:00:00'"
    )
    initial_facts.create_view("fact_queue")
    unchanged_rows = (
        connection.sql(statement("interval_mart_backfill"))
        .filter(f"NOT {reload_predicate}")
        .fetchall()
    )
    assert refreshed_rows and unchanged_rows
    assert_same_rows(
        collect_sorted_rows(queries.mart_rolling_reload(spark, data_dir)),
        unchanged_rows + refreshed_rows,
    )


def test_date_window_is_pushed_down_to_fact_scan(spark, data_dir, capsys):
    star = StarSchema.read(FileSource(spark, data_dir))
    intervals.service_level(star.within(trailing_window(day("2025-01-31"), 2))).explain(
        "formatted"
    )
    (scan,) = (
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "fact_queue.parquet" in node
    )
    assert "GreaterThanOrEqual(date_id" in scan and "talk_s" not in scan
    assert (
        intervals.service_level(
            star.within(trailing_window(day("1999-01-01"), 2))
        ).count()
        == 0
    )


def test_understaffed_period_spans_midnight_and_ends_at_null_value():
    scheduled_by_interval = {
        (29, 47): 10.0,
        (30, 0): 20.0,
        (30, 1): None,
        (30, 47): 29.0,
    }
    plans = [
        make_plan_fact("staffing", 2, 1, *interval_key, scheduled_m=minutes)
        for interval_key, minutes in scheduled_by_interval.items()
    ]
    plans += [
        make_plan_fact("staffing", 3, 1, *interval_key, required_m=30.0)
        for interval_key in scheduled_by_interval
    ]
    assert collect_sorted_rows(
        planning.find_understaffed_periods(StarSchema.read(tables(plans=plans)))
    ) == [
        (1, at("2025-01-29 23:30"), at("2025-01-30 00:30"), 2, 30.0),
        (1, at("2025-01-30 23:30"), at("2025-01-31 00:00"), 1, 1.0),
    ]


def test_required_agents_are_computed_only_for_finite_positive_workloads():
    workloads = [
        (180.0, 32_400.0),
        (math.nan, 1.0),
        (math.inf, 1.0),
        (-1.0, -5.0),
        (1.0, math.inf),
    ]
    plans = [
        make_plan_fact("workload", 3, 1, 27 + i, calls=calls, talk_s=talk_s)
        for i, (calls, talk_s) in enumerate(workloads)
    ]
    assert collect_sorted_rows(
        planning.compute_required_agents(StarSchema.read(tables(plans=plans))),
        "traffic",
        "agents",
    ) == [(18.0, 22)]


def test_skills_without_queues_form_singleton_pools():
    links = [
        link(5, 1),
        link(4, 1),
        link(4, 2),
        link(6, 2),
        link(6, 2),
        link(7, None),
        link(8, None),
    ]
    pools = collect_sorted_rows(audits.find_skill_pools(frame("queue_skills", links)))
    assert pools == [
        (4, 4, 3, 2),
        (5, 4, 3, 2),
        (6, 4, 3, 2),
        (7, 7, 1, 0),
        (8, 8, 1, 0),
    ]


def test_handle_time_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    exact_handle_times = database(data_dir).sql(
        """SELECT queue_id, list(seconds ORDER BY seconds)
        FROM (SELECT queue_id, (talk_s + after_call_s) / answered AS seconds FROM fact_queue WHERE answered > 0)
        WHERE seconds IS NOT NULL GROUP BY ALL"""
    )
    estimates = lookup(
        queries.handle_time_quantiles(spark, data_dir),
        "queue_id",
        "fact_rows",
        "p50",
        "p90",
        "p99",
    )
    assert len(estimates) == len(exact_handle_times)
    for queue_id, values in exact_handle_times.fetchall():
        count, *quantiles = estimates[queue_id]
        assert count == len(values)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                estimate
                in values[
                    max(int((probability - 0.002) * count) - 1, 0) : int(
                        (probability + 0.002) * count
                    )
                    + 2
                ]
            )


def test_backfill_scans_queue_facts_once(spark, warehouse, data_dir):
    with recorded_work() as metrics:
        backfill_mart(FileSource(spark, data_dir), warehouse)
    assert sum(plan.count("fact_queue.parquet") for plan in metrics.plans) == 1


def test_repair_rewrites_only_stale_dates_logs_changes_and_is_idempotent(warehouse):
    plans = [make_plan_fact("workload", 3, date_id=27, calls=0.1)]
    late_arrival = {"loaded_at": at("2025-02-05")}
    initial_facts = [
        make_queue_fact(27, answered=1),
        make_queue_fact(28, answered=2),
        make_queue_fact(29, answered=3, **late_arrival),
    ]
    missed_facts = [
        make_queue_fact(27, answered=4, **late_arrival),
        make_queue_fact(27, 1, **late_arrival),
        make_queue_fact(30, 1001, answered=9, **late_arrival),
    ]
    backfill_mart(tables(initial_facts, plans), warehouse)
    paths_before = warehouse.latest().paths(INTERVAL_MART)
    source = tables(initial_facts + missed_facts, plans)
    repair_mart(source, warehouse)
    assert len(set(paths_before) & set(warehouse.latest().paths(INTERVAL_MART))) == 2
    rebuilt_df = mart.interval_mart(mart.get_actuals_with_plan(StarSchema.read(source)))
    assert collect_sorted_rows(warehouse.read(INTERVAL_MART)) == collect_sorted_rows(
        rebuilt_df
    )
    assert collect_sorted_rows(warehouse.read(REJECTED_ACTUALS), "answered") == [(9,)]
    assert collect_sorted_rows(
        warehouse.read(MART_CHANGES),
        "interval",
        "measure",
        "old_value",
        "new_value",
        "new_cell",
    ) == [
        ("00:00", "answered_fact_calls", 1, 5, False),
        ("00:30", "fact_talk_time_att_s", None, 0, True),
        ("00:30", "forecasted_talk_time_acw_s", None, 0, True),
    ]
    version = warehouse.latest().number
    repair_mart(source, warehouse)
    assert warehouse.latest().number == version


def test_repair_compares_full_rows_only_on_dates_without_changed_measures(warehouse):
    def repair_and_detect_full_row_diff(calls):
        with recorded_work() as metrics:
            repair_mart(
                tables(facts, [make_plan_fact("workload", 3, date_id=27, calls=calls)]),
                warehouse,
            )
        return any("Keys [23]" in plan for plan in metrics.plans)

    facts = [
        make_queue_fact(27, answered=1),
        make_queue_fact(27, answered=4, loaded_at=at("2025-02-05")),
    ]
    backfill_mart(tables(facts[:1]), warehouse)
    assert not repair_and_detect_full_row_diff(calls=1.0)
    assert repair_and_detect_full_row_diff(calls=2.0)
    assert collect_sorted_rows(
        warehouse.read(INTERVAL_MART), "answered_fact_calls", "forecasted_calls"
    ) == [(5, 2.0)]
    assert collect_sorted_rows(
        warehouse.read(MART_CHANGES), "measure", "old_value", "new_value"
    ) == [("answered_fact_calls", 1, 5)]
