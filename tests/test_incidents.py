"""Tests for the incident report and downtime analyses."""

import csv
from pathlib import Path

from pyspark.sql import functions as F

from shiftdesk.plans.incidents import downtime, jobs, report
from shiftdesk.plans.workforce.star import StarSchema
from tests.support.frames import (
    InMemorySource,
    at,
    day,
    frame,
    lookup,
    collect_sorted_rows,
)
from tests.support.samples import BRIDGE, make_queue_fact, make_incident, link


def read_csv_rows(folder):
    files = sorted(Path(folder.removeprefix("file:")).glob("*.csv"))
    return [
        row
        for file in files
        for row in csv.DictReader(file.read_text(encoding="utf-8").splitlines())
    ]


def read_incident_ids(folder):
    return [int(row["incident_id"]) for row in read_csv_rows(folder)]


def test_weekly_report_ends_at_previous_day_midnight_and_rerun_overwrites_it(warehouse):
    as_of = day("2024-01-15")
    week_before = day("2024-01-08")
    incidents = [
        make_incident(
            1,
            "2024-01-07 00:00",
            "2024-01-07 00:01:30",
            affected_staff=4,
            impact="high",
        ),
        make_incident(3, "2024-01-14 00:00", impact="High"),
        make_incident(2, "2024-01-14 00:00", "2024-01-13 23:59", affected_staff=2),
        make_incident(4, "2024-01-14 00:00:01"),
        make_incident(5, "2024-01-06 23:59:59"),
    ]
    jobs.publish_weekly_report(
        InMemorySource(incidents=incidents), warehouse, week_before
    )
    jobs.publish_weekly_report(
        InMemorySource(incidents=incidents[:1]), warehouse, as_of
    )
    jobs.publish_weekly_report(InMemorySource(incidents=incidents), warehouse, as_of)
    table = jobs.get_weekly_report_table(as_of)
    assert [
        read_incident_ids(folder) for folder in warehouse.latest().paths(table)
    ] == [[2, 3, 1]]
    assert lookup(
        warehouse.read(table),
        "incident_id",
        "duration_minutes",
        "staff_minutes_lost",
        "severity",
    ) == {
        1: (1.5, 6.0, "orange"),
        2: (-1.0, -2.0, None),
        3: (None, None, None),
    }
    assert warehouse.read(jobs.get_weekly_widths_table(as_of)).count() == 16
    assert collect_sorted_rows(
        warehouse.read(jobs.get_weekly_report_table(week_before)), "incident_id"
    ) == [(1,), (5,)]


def test_report_style_sets_headers_and_colours(warehouse):
    as_of = day("2024-01-15")
    style = report.ReportStyle({"сильный": "pink"}, {"date": "День, мес. и год"})
    jobs.publish_weekly_report(
        InMemorySource(incidents=[make_incident(1, "2024-01-10", impact="сильный")]),
        warehouse,
        as_of,
        style,
    )
    (row,) = read_csv_rows(
        warehouse.latest().paths(jobs.get_weekly_report_table(as_of))[0]
    )
    assert (row["День, мес. и год"], row["severity"]) == ("2024-01-10", "pink")
    assert collect_sorted_rows(
        warehouse.read(jobs.get_weekly_report_table(as_of)), "date"
    ) == [(day("2024-01-10"),)]
    assert (
        lookup(
            warehouse.read(jobs.get_weekly_widths_table(as_of)), "column_name", "width"
        )["date"]
        == 16
    )


def test_history_export_writes_one_sorted_partition_per_week_across_year_boundary(
    warehouse,
):
    start_times = ["2024-12-29 10:00", "2024-12-30 10:00", "2025-01-05 10:00", None]
    jobs.export_history(
        InMemorySource(
            incidents=[
                make_incident(*id_and_start) for id_and_start in enumerate(start_times)
            ]
        ),
        warehouse,
    )
    assert [
        read_incident_ids(folder)
        for folder in warehouse.latest().paths(jobs.INCIDENT_HISTORY)
    ] == [[0], [2, 1]]
    assert lookup(warehouse.read(jobs.INCIDENT_HISTORY), "incident_id", "iso_week") == {
        0: 52,
        1: 1,
        2: 1,
    }
    assert collect_sorted_rows(
        warehouse.read(jobs.UNDATED_INCIDENTS), "incident_id"
    ) == [(3,)]


def test_column_widths_include_header_and_are_capped():
    schema = "id int, text string, x double, y double, time timestamp_ntz"
    rows = [
        (7, "я" * 50, 1e7, None, at("2025-01-01 10:00:00.5")),
        (None, None, None, None, None),
    ]
    widths = lookup(report.column_widths(frame(schema, rows)), "column_name", "width")
    assert widths == {"id": 2, "text": 33, "x": 11, "y": 1, "time": 19}
    assert report.column_widths(frame(schema)).count() == 5


def test_merges_adjacent_and_nested_outage_windows():
    intervals = [
        ("08:00", "14:00"),
        ("09:00", "09:10"),
        ("14:00", "14:30"),
        ("14:30:01", "14:30:01"),
        ("16:00", "15:00"),
    ]
    incidents = [
        make_incident(i, f"2025-01-10 {start}", f"2025-01-10 {end}")
        for i, (start, end) in enumerate(intervals)
    ]
    outages_df = downtime.merge_outage_windows(frame("incidents", incidents * 2))
    assert lookup(outages_df, "first_incident_id", "incidents", "duration_minutes") == {
        0: (3, 390.0),
        3: (1, 0.0),
    }


def test_peak_staff_carries_over_midnight_and_excludes_end_time():
    incidents = [
        make_incident(1, "2025-01-10 22:00", "2025-01-13 00:00", affected_staff=5),
        make_incident(2, "2025-01-12 08:00", "2025-01-12 09:00", affected_staff=2),
        make_incident(3, "2025-01-12 09:00", "2025-01-12 10:00", affected_staff=2),
    ]
    peaks_df = downtime.compute_peak_staff_affected(frame("incidents", incidents))
    assert lookup(peaks_df, "peak_at", "peak_staff", "active_incidents") == {
        at("2025-01-10 22:00"): (5, 1),
        at("2025-01-11 00:00"): (5, 1),
        at("2025-01-12 08:00"): (7, 2),
    }


def test_mistyped_end_years_produce_one_row_per_day_regardless_of_incident_count():
    incidents = [
        make_incident(i, "2025-01-01", "2125-01-01", affected_staff=1)
        for i in range(2_000)
    ]
    peaks_df = downtime.compute_peak_staff_affected(frame("incidents", incidents))
    assert collect_sorted_rows(
        peaks_df.groupBy("peak_staff").agg(F.count_distinct("peak_at"))
    ) == [(2_000, 36_524)]


def test_call_impact_covers_overlapping_half_hour_intervals_for_any_duration():
    facts = [
        make_queue_fact(offered=10, overflow_in=0, answered_in_target=5),
        make_queue_fact(interval_id=1, offered=4, overflow_in=0),
    ]
    star = StarSchema.read(
        InMemorySource(fact_queue=facts, queue_skills=[link()], bridge_time_zone=BRIDGE)
    )
    incidents = [
        make_incident(1, "2025-01-30 00:29", "2025-01-30 00:30", service="Sales"),
        make_incident(2, "1900-01-01", "9999-01-01", service="Sales"),
        make_incident(3, "2020-01-01", "2020-01-02", service="Sales"),
    ]
    impact_df = downtime.compute_call_impact(frame("incidents", incidents), star)
    assert collect_sorted_rows(impact_df.drop("abandoned")) == [
        (1, 1, 10, 0.5),
        (2, 2, 14, 0.0),
        (3, 0, 0, None),
    ]
