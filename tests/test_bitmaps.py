"""Tests for the bitmap index of bounding boxes, checked against a brute-force search."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shiftdesk.operators.bitmaps import SegmentBitmapIndex, BoxIndex
from tests.support.frames import frame, lookup, collect_sorted_rows
from tests.support.work import recorded_work

BOX_SCHEMA = "box string, values array<string>, first int, last int"
POINT_SCHEMA = "number int, values array<string>, at int, own string"


def made_up(seed, count, cardinality, drift=0.1):
    """Generate random boxes whose ranges drift upwards, and points with one to three values.

    Each point's `own` is the box that it comes after, or None if it comes before all boxes.
    """
    rng = random.Random(seed)

    def random_values(max_count):
        return sorted(
            {str(rng.randrange(cardinality)) for _ in range(rng.randint(1, max_count))}
        )

    starts = [int(drift * n) + rng.randrange(-20, 20) for n in range(count)]
    boxes = [
        (f"{n:06}", random_values(9), start, start + rng.choice([0, 3, 40]))
        for n, start in enumerate(starts)
    ]
    owners = [None, None, *(box[0] for box in boxes)]
    return boxes, [
        (n, random_values(3), rng.choice(starts) + 1, rng.choice(owners[: n + 1]))
        for n in range(count)
    ]


def find_containing_boxes(boxes, values, at):
    return [
        box
        for box, box_values, first, last in boxes
        if first <= at <= last and set(values) <= set(box_values)
    ]


@pytest.mark.parametrize(
    "count, kinds", [(1, 2), (64, 3), (65, 10), (1_000, 25), (1_000, 400)]
)
def test_bitmap_search_finds_last_and_next_containing_box(count, kinds):
    boxes, points = made_up(count, count, kinds)
    _, values, first, last = zip(*boxes)
    index = SegmentBitmapIndex(pa.array(values), np.array(first), np.array(last))
    _, point_values, at, owners = zip(*points)
    min_ids = np.array([int(box or -1) + 1 for box in owners])
    candidates = [
        [int(box) for box in find_containing_boxes(boxes, *point) if int(box) >= min_id]
        for *point, min_id in zip(point_values, at, min_ids)
    ]
    for backwards, select in ((True, max), (False, min)):
        actual = index.find(pa.array(point_values), np.array(at), min_ids, backwards)
        assert actual.tolist() == [
            select(box_ids, default=-1) for box_ids in candidates
        ]


@pytest.mark.parametrize("segment_values", [10_000, 150])
def test_segmenting_and_tiling_do_not_affect_results(segment_values):
    boxes, points = made_up(1, 400, 20)
    points.append((400, ["0", "unknown"], 5, None))
    index = BoxIndex(frame(BOX_SCHEMA, boxes), segment_values, tile_points=50)
    points_df = frame(POINT_SCHEMA, points)
    matches = {
        number: (find_containing_boxes(boxes, values, at), own or "")
        for number, values, at, own in points
    }
    expected_last = {
        number: found[-1] for number, (found, _) in matches.items() if found
    }
    expected_next = {
        number: box
        for number, (found, own) in matches.items()
        for box in reversed(found)
        if box > own
    }
    assert len(expected_last) > len(expected_next) > 100
    assert (
        lookup(index.last_holding(points_df.drop("own")), "number", "found")
        == expected_last
    )
    assert (
        lookup(index.next_holding(points_df, "own"), "number", "found") == expected_next
    )


def test_point_matching_every_segment_is_not_replicated_to_all_segments():
    def count_shuffled_rows(count):
        index = BoxIndex(
            frame(BOX_SCHEMA, [(f"{n:06}", ["a", "b"], 0, 9) for n in range(count)]),
            segment_values=100,
        )
        points_df = frame(
            POINT_SCHEMA, [(n, ["a"], 5, None) for n in range(count)]
        ).drop("own")
        with recorded_work() as metrics:
            assert (
                collect_sorted_rows(index.last_holding(points_df), "found")
                == [(f"{count - 1:06}",)] * count
            )
        return metrics.shuffled_rows

    assert 0 < count_shuffled_rows(2_000) < 2.2 * count_shuffled_rows(1_000)


def test_multiple_segments_add_one_shuffle_per_point():
    def search(segment_values):
        boxes = [
            (f"{week:02}-{site}", [site], 7 * week, 7 * week + 6)
            for week in range(40)
            for site in "abcde"
        ]
        index = BoxIndex(frame(BOX_SCHEMA, boxes), segment_values)
        points_df = frame(
            POINT_SCHEMA,
            [(0, [site], at, None) for site in "abcde" for at in range(280)],
        ).drop("own")
        with recorded_work() as metrics:
            return collect_sorted_rows(index.last_holding(points_df)), metrics

    (expected, single_segment), (actual, multi_segment) = search(1_000), search(20)
    assert len(actual) == 1_400 and actual == expected
    assert multi_segment.shuffled_rows - single_segment.shuffled_rows < 2 * len(actual)


def test_search_skips_false_positive_segments():
    spans = [(-70, 200), *[(-70, -65), (190, 200)] * 30]
    boxes = [
        (f"{n:02}", ["a", "b", "a"], *span)
        for n, span in enumerate([*spans, (128, 128)])
    ]
    points = [
        (at, ["a", "b"], at, None) for at in (-71, -70, -64, 0, 127, 128, 200, 201)
    ] + [(1, ["a", "c"], 0, None)]
    index = BoxIndex(frame(BOX_SCHEMA, boxes), segment_values=12)
    points_df = frame(POINT_SCHEMA, points)
    expected_last = {-70: "59", -64: "00", 0: "00", 127: "00", 128: "61", 200: "60"}
    assert (
        lookup(index.last_holding(points_df.drop("own")), "number", "found")
        == expected_last
    )
    assert lookup(
        index.next_holding(points_df, "own"), "number", "found"
    ) == dict.fromkeys(expected_last, "00")
    assert (
        collect_sorted_rows(index.last_holding(frame(POINT_SCHEMA).drop("own"))) == []
    )


def test_empty_index_returns_no_matches():
    assert (
        collect_sorted_rows(
            BoxIndex(frame(BOX_SCHEMA)).next_holding(
                frame(POINT_SCHEMA, [(1, ["a"], 0, None)]), "own"
            )
        )
        == []
    )
