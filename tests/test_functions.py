"""Edge case tests for column expressions."""

import math

import pytest
from pyspark.sql import functions as F

from shiftdesk.functions import clock, numbers, text
from shiftdesk.functions.json_text import is_json
from shiftdesk.functions.queueing import erlang_staffing
from shiftdesk.functions.time_formats import parse_time
from shiftdesk.plans.tickets.times import TRACKER_TIME_FORMATS
from tests.support.frames import at, day, frame, lookup, collect_sorted_rows


def assert_maps(function, expected, kind="string"):
    df = frame(f"value {kind}", [(value,) for value in expected])
    assert lookup(df, "value", function(F.col("value"))) == expected


def test_normalize_subject_removes_uppercase_markers_anywhere_in_one_pass():
    expected = {
        "RE: FW:Report": "Report",
        "Re: Report": "Re: Report",
        "SCORE: low": "SCOlow",
        "FRE:W: x": "FW: x",
    }
    assert_maps(text.normalize_subject, expected | {None: ""})


def test_tokenize_splits_on_spaces_only():
    expected = {
        "Need\nreport, now.": ["needreport", "now"],
        "ОТЧЁТ  a\tb c!\r_x000D_ BEST REGARDS me": ["отчёт", "a\tb", "c!\r"],
        "_x0.00d_": ["_x000d_"],
        " . ": [],
        None: [],
    }
    assert_maps(lambda body: text.tokenize(body, "best regards"), expected)


def test_parse_number_accepts_only_plain_decimals():
    invalid = dict.fromkeys(
        [
            "12,5",
            "NaN",
            "Infinity",
            "1d",
            "0x10",
            "",
            " ",
            "1\n",
            "\t1",
            ".",
            "1e",
            None,
        ]
    )
    assert_maps(
        numbers.parse_number, {" -1.5E2 ": -150.0, "+7.": 7.0, ".5": 0.5} | invalid
    )


def test_parse_sheet_date_accepts_three_exact_formats():
    invalid = [
        "2025-02-30",
        "31.04.2025",
        "2025-1-5",
        " 2025-01-05",
        "2025-01-05 10:00",
        "4566",
        "0000-01-01",
        None,
    ]
    valid = dict.fromkeys(["2025-01-05", "05.01.2025", "45662"], day("2025-01-05"))
    assert_maps(clock.parse_sheet_date, valid | dict.fromkeys(invalid))


def test_is_json_requires_complete_strict_json():
    valid = ['{"a": [1, {"b": null}]}', " [3, 7]\n", "null", '"text"', "12"]
    # Synthetic malformed inputs.
    malformed = [
        '{"a": tru',
        "{'a': 1}",
        '{"a": 1} x',
        "{}, {}",
        "{}]",
        '{}, "0"]',
        '{"a": NaN}',
        "[1,]",
        "",
        " ",
        None,
    ]
    assert_maps(is_json, dict.fromkeys(valid, True) | dict.fromkeys(malformed, False))


def test_safe_ratio_returns_zero_for_zero_or_null_divisor():
    assert_maps(
        lambda divisor: numbers.safe_ratio(F.lit(3), divisor),
        {2: 1.5, 0: 0.0, None: 0.0},
        "int",
    )


def test_floor_div_is_exact_for_negative_and_large_numbers():
    values = [-7, -6, 0, 7, 2**62 + 1]
    assert_maps(
        lambda value: numbers.floor_div(value, 3),
        {value: value // 3 for value in values},
        "bigint",
    )


def test_wall_clock_arithmetic_ignores_session_dst_transition():
    start = clock.timestamp_literal(at("2025-03-09 01:59"))
    in_dst_gap = clock.timestamp_literal(at("2025-03-09 02:00:30"))
    result_df = frame("id int", [(1,)]).select(
        clock.duration_minutes(start, in_dst_gap).alias("minutes"),
        clock.add_seconds(start, 90).alias("later"),
        clock.second_of_day(in_dst_gap).alias("second"),
        clock.from_event_time(clock.to_event_time(in_dst_gap)).alias("restored"),
        clock.period_start(
            clock.period_index(in_dst_gap, clock.HOUR_S), clock.HOUR_S
        ).alias("hour"),
    )
    assert collect_sorted_rows(result_df) == [
        (
            1.5,
            at("2025-03-09 02:00:30"),
            7230,
            at("2025-03-09 02:00:30"),
            at("2025-03-09 02"),
        )
    ]


TRAFFIC_INTENSITIES = (1e-9, 0.4, 1.0, 9.99, 120.0, 9_999.5, 10_000.0, 300_000.5)


def service_level(traffic, handle_s, agents):
    """Compute the Erlang C service level directly from the Poisson terms."""
    log_terms = [k * math.log(traffic) - math.lgamma(k + 1) for k in range(agents + 1)]
    queue_factor = agents / (agents - traffic)
    wait_prob = queue_factor / (
        queue_factor
        + math.fsum(math.exp(term - log_terms[-1]) for term in log_terms[:-1])
    )
    return 1 - wait_prob * math.exp(-(agents - traffic) * 20 / handle_s)


@pytest.mark.parametrize("target", [0.1, 0.8, 0.9999])
def test_erlang_staffing_finds_minimum_agent_count(target):
    loads = [
        (traffic, handle_s)
        for traffic in TRAFFIC_INTENSITIES
        for handle_s in (180.0, 1e9)
    ]
    staffing = erlang_staffing(F.col("traffic"), F.col("handle_s"), target, 20)
    loads_df = frame("traffic double, handle_s double", loads)
    for traffic, handle_s, agents, level in collect_sorted_rows(
        loads_df, "*", staffing.agents, staffing.level
    ):
        assert level >= target
        assert level == pytest.approx(
            service_level(traffic, handle_s, agents), abs=1e-8
        )
        assert (
            agents - 1 <= traffic
            or service_level(traffic, handle_s, agents - 1) < target
        )


def test_erlang_staffing_handles_extreme_loads_alongside_typical_ones():
    loads_df = frame(
        "traffic double, handle_s double",
        [(9.99, 180.0), (4e12, 180.0), (1e18, 1e30), (1e300, 180.0)],
    )
    staffing = erlang_staffing(F.col("traffic"), F.col("handle_s"), 0.8, 20)
    typical, heavy, long_handle, overflow = collect_sorted_rows(
        loads_df, "traffic", staffing.agents, staffing.level
    )
    # Under such a heavy load nearly every call waits, so the service level depends only on the surplus agents.
    assert (typical[1], heavy[1]) == (14, 4 * 10**12 + math.ceil(9 * math.log(5)))
    # If no queued call is answered in time, the square-root staffing rule applies: 20% of calls wait at a surplus
    # of 1.0615 standard deviations.
    assert (long_handle[1] - 10**18) / 1e9 == pytest.approx(1.0615, abs=1e-4)
    assert overflow[1] is None and overflow[2] == pytest.approx(heavy[2], abs=1e-4)


def test_parse_time_requires_exact_format_and_valid_datetime():
    valid = {
        "2025-03-09T02:30:09.250+0300": (1, at("2025-03-09 02:30:09.25")),
        "2025-01-01T23:00:00.000-0930": (1, at("2025-01-02 11:30")),
        "2025-01-01T00:00:00.001+1800": (1, at("2024-12-31 09:00:00.001")),
        "2025-03-09 02:30:59": (2, at("2025-03-09 02:30:59")),
        "29.02.2024 23:59": (3, at("2024-02-29 23:59")),
        "0001-01-01": (4, at("0001-01-01")),
    }
    invalid = [
        "",
        None,
        " 2025-01-17",
        "2025-01-17\n",
        "2025-1-17",
        "٢٠٢٥-01-17",
        "0000-01-01",
        "29.02.2025 10:00",
    ]
    invalid += [
        "2025-01-17 24:00:00",
        "2025-01-17 23:59:60",
        "17x01x2025 13:05",
        "2025-01-17T13:05:09+0300",
    ]
    invalid += ["2025-01-17T13:05:09.250+1801", "2025-01-17T13:05:09.250+0360"]
    assert_maps(
        lambda value: parse_time(value, TRACKER_TIME_FORMATS, 3 * 3_600),
        valid | dict.fromkeys(invalid),
    )
