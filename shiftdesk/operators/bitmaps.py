"""Bitmap index for finding the last or next ordered box that contains a point, without joining points to boxes.

A *box* has a set of values and an integer range. It contains a *point* if it has all of the point's values and the
point's integer falls within its range.

Consecutive boxes form a *segment* of bounded size. A task builds an inverted index of one segment, with a bitmap per
value and a bit per box, and intersects the bitmaps of a point's values 64 boxes at a time. The highest remaining bit
is the last matching box. A point is therefore shuffled once per segment it probes, however many boxes contain it. It
probes only segments that have its rarest value near its integer, nearest first, and stops at the first match. These
candidate segments are looked up once for all points with the same values in a range bucket (the `stretch` column), and
only points with segments left to probe are checked against the results for another pass.
"""

from __future__ import annotations

import json
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.ordered import build_range_ordering, with_running_aggregates
from shiftdesk.operators.ranges import block_levels, point_blocks, range_blocks
from shiftdesk.operators.relational import earliest_per_key, latest_per_key, anti_join
from shiftdesk.session import materialize, register_pickle_by_value

# Total box values per segment, and the number of points that one task probes a segment with.
VALUES_PER_SEGMENT = 1 << 19
POINTS_PER_TILE = 1 << 18
WORDS_PER_BATCH = 1 << 18

# A box's global position (`place`) is its segment shifted left by this many bits, plus its row number in the segment.
_SEGMENT_SHIFT = 32
_MIN_POSITION = 0
# Integers that differ only in this many low bits share a range bucket.
_BUCKET_SHIFT = 6
# Each search pass multiplies the total number of segments probed by this factor.
_SEARCH_GROWTH_FACTOR = 8
_ONE = np.uint64(1)


class BoxIndex:
    """Index of boxes, each with a string array `values`, a range from `first` to `last`, and a unique sort key `box`.

    Points have a non-empty `values` array and an integer `at`. They must be distinct rows without nulls. Any other
    point columns are passed through.
    """

    def __init__(
        self,
        boxes: DataFrame,
        segment_values: int = VALUES_PER_SEGMENT,
        tile_points: int = POINTS_PER_TILE,
    ):
        boxes = materialize(boxes.select("box", "values", "first", "last"))
        self._segments = (
            boxes.agg(F.sum(F.size("values"))).first()[0] or 0
        ) // segment_values + 1
        self._tile_points = tile_points
        if self._segments == 1:
            self._boxes = _assign_positions(boxes, F.lit(0))
        else:
            cumulative = with_running_aggregates(
                *build_range_ordering(boxes, [], ["box"]),
                filled=(F.sum, F.size("values")),
            )
            self._boxes = materialize(
                _assign_positions(cumulative, F.floor(F.col("filled") / segment_values))
            )

    def last_holding(self, points: DataFrame) -> DataFrame:
        """Return the points contained in any box, with the last matching box as `found`."""
        return self._search(
            points.withColumn("after", F.lit(_MIN_POSITION)), backwards=True
        ).drop("after")

    def next_holding(self, points: DataFrame, box_col: str) -> DataFrame:
        """Return the points contained in a box after their own, with the first such box as `found`.

        The `box_col` column references a box in the index, or is null for a point that precedes all boxes.
        """
        positions = self._boxes.select(
            F.col("box").alias(box_col), F.col("place").alias("after")
        )
        positioned = (
            join_lookup(points, positions, box_col, "left")
            .drop(box_col)
            .fillna(_MIN_POSITION, "after")
        )
        matches = self._search(positioned, backwards=False)
        return join_lookup(matches, positions, "after", "left").select(
            *points.columns, "found"
        )

    def _search(self, points: DataFrame, backwards: bool) -> DataFrame:
        keys, points = points.columns, materialize(points)
        if self._segments == 1:
            return self._ask(points.withColumn("segment", F.lit(0)), backwards).select(
                *keys, "found"
            )
        nearest_per_key = latest_per_key if backwards else earliest_per_key
        routes = materialize(self._routes(points))
        pending, results, num_probed = points, [], 0
        while not results or not pending.isEmpty():
            probe_limit = max(1, _SEARCH_GROWTH_FACTOR * num_probed)
            routed = materialize(
                _route_to_segments(
                    pending, routes, range(num_probed, probe_limit), backwards
                )
            )
            matches = self._ask(routed, backwards)
            # The first pass probes one segment per point, so its matches need no deduplication.
            results.append(
                materialize(
                    nearest_per_key(matches, keys, ["place"]) if num_probed else matches
                )
            )
            retryable = routed.where("more").select(*keys).distinct()
            pending = materialize(anti_join(retryable, results[-1].where("more"), keys))
            num_probed = probe_limit
        return reduce(DataFrame.unionByName, results).select(*keys, "found")

    def _routes(self, points: DataFrame) -> DataFrame:
        """For each distinct (`values`, `stretch`) of the points, collect the nearby `spans` of the rarest value."""
        directory, levels = self._directory()
        buckets = _with_rarest_value(
            points.select("values", _range_bucket("at").alias("stretch")).distinct(),
            directory,
        )
        bucket_blocks = buckets.withColumn(
            "block", F.explode(point_blocks(F.col("stretch"), levels))
        )
        spans = F.collect_list(F.struct("segment", "first", "last")).alias("spans")
        return (
            join_lookup(bucket_blocks, directory, ["value", "block"])
            .groupBy("values", "stretch")
            .agg(spans)
        )

    def _directory(self) -> tuple[DataFrame, range]:
        """Return each `value`'s span per segment, exploded by the `block`s covering its buckets, and their levels."""
        spans = materialize(
            self._boxes.withColumn("value", F.explode("values"))
            .groupBy("value", "segment")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        )
        first_bucket = _range_bucket("first")
        last_bucket = _range_bucket("last")
        levels = block_levels(
            spans.agg(F.max(last_bucket - first_bucket + 1)).first()[0]
        )
        return (
            spans.withColumn(
                "block", F.explode(range_blocks(first_bucket, last_bucket, levels))
            ),
            levels,
        )

    def _ask(self, points: DataFrame, backwards: bool) -> DataFrame:
        """Probe each point's `segment` for a match. Hot segments are replicated across as many tasks as needed."""
        columns = points.drop("segment").columns
        point_counts = dict(points.groupBy("segment").count().collect())
        tile_counts = json.dumps(
            [
                -(-point_counts.get(segment, 0) // self._tile_points)
                for segment in range(self._segments)
            ]
        )
        num_tiles = F.from_json(F.lit(tile_counts), "array<int>")[
            F.col("segment").cast("int")
        ]

        def group_by_tile(df: DataFrame, tile_index: Column, *cols: str) -> GroupedData:
            tile = F.shiftleft(F.col("segment").cast("long"), _SEGMENT_SHIFT) + F.col(
                "tile"
            )
            return (
                df.withColumn("tile", tile_index)
                .select(tile.alias("tile"), *cols)
                .groupBy("tile")
            )

        point_tiles = group_by_tile(
            points, F.pmod(F.xxhash64(*columns), num_tiles), *columns
        )
        all_tiles = F.explode(
            F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))
        )
        box_tiles = group_by_tile(
            self._boxes, all_tiles, *self._boxes.drop("segment").columns
        )
        match_fields = self._boxes.select("place", F.col("box").alias("found"))
        schema = StructType([*points.select(*columns).schema, *match_fields.schema])
        register_pickle_by_value(__name__)
        cogrouped = point_tiles.cogroup(box_tiles)
        return cogrouped.applyInArrow(
            lambda point_table, box_table: _intersect(
                point_table, box_table, backwards
            ),
            schema,
        )


def _assign_positions(boxes: DataFrame, segment: Column) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy("segment").orderBy("box"))
    segmented = boxes.select(
        "box", "values", "first", "last", segment.cast("long").alias("segment")
    )
    return segmented.withColumn(
        "place", F.shiftleft("segment", _SEGMENT_SHIFT) + row_number
    )


def _range_bucket(col_name: str) -> Column:
    return F.shiftright(col_name, _BUCKET_SHIFT)


def _route_to_segments(
    points: DataFrame, routes: DataFrame, ranks: range, backwards: bool
) -> DataFrame:
    """Emit a row per point and candidate `segment` in `ranks` (nearest first), flagging whether `more` remain."""

    def may_contain(span: Column) -> Column:
        is_ahead = span["segment"] >= F.shiftright("after", _SEGMENT_SHIFT)
        return is_ahead & F.col("at").between(span["first"], span["last"])

    segments = F.sort_array(
        F.filter("spans", may_contain)["segment"], asc=not backwards
    )
    return join_lookup(
        points.withColumn("stretch", _range_bucket("at")), routes, ["values", "stretch"]
    ).select(
        *points.columns,
        (F.size(segments) > ranks.stop).alias("more"),
        F.explode(F.slice(segments, ranks.start + 1, len(ranks))).alias("segment"),
    )


def _with_rarest_value(points: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each point's `value` that occurs in the fewest segments. Points with an unindexed value are dropped."""
    segment_counts = directory.groupBy("value").agg(
        F.count_distinct("segment").alias("segments")
    )
    indexed = join_lookup(
        points.select("values").distinct().withColumn("value", F.explode("values")),
        segment_counts,
        "value",
    )
    rarest = indexed.groupBy("values").agg(
        F.min(F.struct("segments", "value")).alias("rarest"), F.count("*").alias("n")
    )
    return join_lookup(
        points,
        rarest.where(F.col("n") == F.size("values")).select("values", "rarest.value"),
        "values",
    )


def _intersect(points: pa.Table, boxes: pa.Table, backwards: bool) -> pa.Table:
    boxes = boxes.sort_by("place")
    box_indices = np.full(len(points), -1)
    if len(points) and len(boxes):
        index = SegmentBitmapIndex(
            boxes["values"].combine_chunks(),
            boxes["first"].to_numpy(),
            boxes["last"].to_numpy(),
        )
        min_box = np.searchsorted(
            boxes["place"].to_numpy(), points["after"].to_numpy(), "right"
        )
        box_indices = index.find(
            points["values"].combine_chunks(),
            points["at"].to_numpy(),
            min_box,
            backwards,
        )
    matched_points = points.drop_columns("tile").filter(box_indices >= 0)
    matched_boxes = boxes.select(["place", "box"]).take(box_indices[box_indices >= 0])
    return matched_points.append_column("place", matched_boxes["place"]).append_column(
        "found", matched_boxes["box"]
    )


class SegmentBitmapIndex:
    """Inverted index of one segment: box i is bit i in the bitmaps of its values. Only non-zero words are stored."""

    def __init__(self, values: pa.ListArray, first: np.ndarray, last: np.ndarray):
        encoded = values.flatten().dictionary_encode()
        box_indices = pc.list_parent_indices(values).to_numpy()
        self._values = encoded.dictionary
        self._width = -(-len(values) // 64)
        # A word's key is value code * width + word index, so each bitmap is a contiguous run of the sorted keys.
        codes = encoded.indices.to_numpy().astype(np.int64)
        self._keys, slots = np.unique(
            codes * self._width + box_indices // 64, return_inverse=True
        )
        self._words = np.zeros(len(self._keys), np.uint64)
        np.bitwise_or.at(
            self._words, slots, _ONE << (box_indices % 64).astype(np.uint64)
        )
        self._first, self._last = (
            np.pad(bounds, (0, -len(bounds) % 64), "edge").reshape(-1, 64)
            for bounds in (first, last)
        )

    def find(
        self, values: pa.ListArray, at: np.ndarray, min_box: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Return each point's first (last if `backwards`) matching box index at or after `min_box`, or -1 if none.

        Each point scans the words of its sparsest bitmap in growing strides and stops at the first word with a match.
        """
        codes = self._codes(values)
        matches = np.full(len(at), -1)
        starts, ends = self._sparsest(codes, at, min_box)
        active, scanned = np.flatnonzero(starts < ends), 0
        while len(active):
            stride = max(1, min(scanned, WORDS_PER_BATCH // len(active)))
            rows, offsets = np.nonzero(
                scanned + np.arange(stride) < (ends - starts)[active, None]
            )
            points, offsets = active[rows], scanned + offsets
            word_indices = (
                self._keys[
                    (
                        ends[points] - 1 - offsets
                        if backwards
                        else starts[points] + offsets
                    )
                ]
                % self._width
            )
            words = ~np.uint64(0) << np.maximum(
                min_box[points] - 64 * word_indices, 0
            ).astype(np.uint64)
            for code in codes:
                words &= self._word(code[points], word_indices)
            nonzero = np.flatnonzero(words)
            words[nonzero] &= self._spanning(at[points[nonzero]], word_indices[nonzero])
            nonzero = np.flatnonzero(words)
            first_hits = nonzero[np.unique(points[nonzero], return_index=True)[1]]
            matches[points[first_hits]] = 64 * word_indices[first_hits] + (
                _highest_bit if backwards else _lowest_bit
            )(words[first_hits])
            scanned += stride
            active = active[(matches[active] < 0) & (scanned < (ends - starts)[active])]
        return matches

    def _codes(self, values: pa.ListArray) -> np.ndarray:
        """Return dictionary codes with one row per list position. Shorter lists are padded with their last value."""
        codes = (
            pc.index_in(values.flatten(), self._values)
            .fill_null(len(self._values))
            .to_numpy()
            .astype(np.int64)
        )
        lengths = values.value_lengths().to_numpy()
        return codes[
            np.cumsum(lengths)
            - lengths
            + np.minimum(np.arange(lengths.max())[:, None], lengths - 1)
        ]

    def _sparsest(
        self, codes: np.ndarray, at: np.ndarray, min_box: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the slot range of each point's sparsest bitmap, trimmed to the first and last words that can match."""
        latest_end = np.maximum.accumulate(self._last.max(axis=1))
        earliest_start = np.minimum.accumulate(self._first.min(axis=1)[::-1])[::-1]
        bounds = np.maximum(
            np.searchsorted(latest_end, at), min_box // 64
        ), np.searchsorted(earliest_start, at, "right")
        starts, ends = (
            np.searchsorted(self._keys, codes * self._width + bound) for bound in bounds
        )
        sparsest = (ends - starts).argmin(axis=0), np.arange(len(at))
        return starts[sparsest], ends[sparsest]

    def _word(self, codes: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        keys = codes * self._width + word_indices
        slots = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._words[slots] * (self._keys[slots] == keys)

    def _spanning(self, at: np.ndarray, word_indices: np.ndarray) -> np.ndarray:
        """For each integer, return a bitmask of the boxes in the corresponding word whose range contains it."""
        in_range = (self._first[word_indices] <= at[:, None]) & (
            at[:, None] <= self._last[word_indices]
        )
        return np.packbits(in_range.ravel(), bitorder="little").view("<u8")


def _lowest_bit(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(~words & (words - _ONE))


def _highest_bit(words: np.ndarray) -> np.ndarray:
    for shift in (1, 2, 4, 8, 16, 32):
        words = words | words >> np.uint64(shift)
    return np.bitwise_count(words) - 1
