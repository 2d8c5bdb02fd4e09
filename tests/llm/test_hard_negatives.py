"""Tests for hard negative mining with angle-based pruning."""

import math
import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shiftdesk.llm.angles import AngleIndexedVectors, fit_reference_vectors, with_angles
from shiftdesk.llm.hard_negatives import MiningConfig, mine_hard_negatives
from shiftdesk.llm.top_k import quantize_vector
from tests.support.frames import frame, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, label int, vector array<long>, angles string, is_anchor string, tile string, group string"


def brute_force_triplets(rows, is_anchor, mining=MiningConfig()):
    triplets = []
    for anchor_id, anchor_label, anchor in sorted(
        row for row in rows if is_anchor(row[0])
    ):
        dot_products = (
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        ranked = sorted(
            (-min(max(score, -(2**63)), 2**63 - 1), vec_id, label)
            for score, vec_id, label in dot_products
        )
        positives = [
            (vec_id, -score)
            for score, vec_id, label in ranked
            if label == anchor_label and vec_id != anchor_id
        ]
        for positive_id, positive_score in sorted(positives[: mining.positives]):
            window = range(
                mining.lowest_percent * positive_score,
                mining.highest_percent * positive_score + 1,
            )
            negatives = [
                (vec_id, -score)
                for score, vec_id, label in ranked
                if label != anchor_label and -100 * score in window
            ]
            for rank, (vec_id, score) in enumerate(
                negatives[: mining.negatives], start=1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, vec_id, positive_score, score)
                )
    return triplets


def make_angled_vectors(vectors, num_references):
    table = pa.table({"vec_id": np.arange(len(vectors)), "vector": vectors.tolist()})
    return AngleIndexedVectors(
        with_angles(table, fit_reference_vectors(vectors, num_references)),
        vectors.shape[1],
    )


@pytest.mark.parametrize(
    "dimensions, largest", [(1, 9), (2, 3), (2, 2**28), (3, 2**20), (64, 256)]
)
def test_bounds_contain_all_scores_including_parallel_opposite_and_zero_vectors(
    dimensions, largest
):
    base_vectors = np.random.default_rng(largest).integers(
        -largest, largest + 1, (40, dimensions)
    )
    vectors = np.vstack(
        [
            base_vectors,
            -base_vectors,
            3 * base_vectors,
            base_vectors + 1,
            0 * base_vectors[:1],
        ]
    )
    block = make_angled_vectors(vectors, 60)
    for i, vector in enumerate(vectors):
        low, high = (bound.astype(np.int64) for bound in block.bounds(block, i))
        assert (low <= vectors @ vector).all() and (vectors @ vector <= high).all()


def test_scores_are_exact_within_and_across_blocks_of_varying_magnitude():
    blocks = [
        np.array([[magnitude, magnitude], [-magnitude, -magnitude], [magnitude, 1]])
        for magnitude in (5, 23_170, 23_171, 32_768, 2**30)
    ]
    for left, right in product(blocks, repeat=2):
        assert (
            make_angled_vectors(left, 2)
            .scores(np.arange(3), make_angled_vectors(right, 2), 0)
            .tolist()
            == (left @ right[0]).tolist()
        )


def test_bounds_prune_most_clustered_vectors_before_scoring():
    rng = np.random.default_rng(1)
    vectors = (
        rng.normal(0, 30, (16, 64))[np.arange(2_000) % 16]
        + rng.normal(0, 4, (2_000, 64))
    ).astype(np.int64)
    block = make_angled_vectors(vectors, 16)
    num_scored = 0
    for i in range(50):
        (low, high), (min_score, max_score) = block.bounds(
            block, i
        ), MiningConfig().window(vectors[i] @ vectors[i])
        num_scored += ((high >= min_score) & (low <= max_score)).sum()
    assert num_scored < 0.15 * 50 * len(vectors)


@pytest.mark.parametrize(
    "dimensions, largest, mining",
    [
        (3, 2, MiningConfig()),
        (2, 500, MiningConfig(block_components=40)),
        (
            24,
            100,
            MiningConfig(
                2, 4, 0, 100, references=1, sample_components=1, block_components=2_400
            ),
        ),
        (4, 2**32, MiningConfig()),
    ],
)
def test_matches_brute_force_with_ties_label_skew_multiple_blocks_and_huge_values(
    dimensions, largest, mining
):
    rng = random.Random(largest)
    vectors = [
        [rng.randint(-largest, largest) for _ in range(dimensions)] for _ in range(300)
    ]
    vectors += [vectors[0]] * 60 + [[0] * dimensions] * 10 + [[], [1]]
    rows = [
        (i - 40, rng.choice([0, 0, 0, 1, 2, i]), vector)
        for i, vector in enumerate(vectors)
    ]
    expected = brute_force_triplets(rows, lambda vec_id: vec_id % 5 == 0, mining)
    assert len(expected) > 300
    assert (
        collect_sorted_rows(
            mine_hard_negatives(
                frame(VECTOR_SCHEMA, rows), F.col("vec_id") % 5 == 0, mining
            )
        )
        == expected
    )


def test_score_window_is_inclusive_and_empty_when_positive_score_is_below_zero():
    scores = {1: 100, 2: -100, 3: 0, 10: 96, 11: 95, 12: 50, 13: 49, 14: 0, 15: -60}
    vectors_df = frame(
        VECTOR_SCHEMA,
        [
            (0, 1, [1]),
            *((vec_id, int(vec_id < 10), [score]) for vec_id, score in scores.items()),
        ],
    )
    expected = [(0, 1, 1, 11, 100, 95), (0, 1, 2, 12, 100, 50), (0, 3, 1, 14, 0, 0)]
    assert (
        collect_sorted_rows(mine_hard_negatives(vectors_df, F.col("vec_id") == 0))
        == expected
    )
    with pytest.raises(ValueError, match="At least one"):
        mine_hard_negatives(
            vectors_df, F.lit(True), replace(MiningConfig(), negatives=0)
        )


def test_ignores_invalid_rows_and_deduplicates_input():
    rows = [(0, 1, [1.0]), (1, 1, [1.0]), (2, 2, [0.75])] * 2 + [
        (2, 3, [0.8]),
        (None, 2, [0.9]),
        (3, None, [0.9]),
    ]
    rows += [
        (4, 2, None),
        (5, 2, [0.9, None]),
        (6, 2, [0.9, math.nan]),
        (7, 1, [math.inf]),
    ]
    vectors_df = frame(
        "vec_id long, label int, embedding array<float>", rows
    ).withColumn("vector", quantize_vector("embedding"))
    assert collect_sorted_rows(
        mine_hard_negatives(vectors_df, F.col("vec_id") != 1)
    ) == [(0, 1, 1, 2, 256 * 256, 192 * 256)]
    assert collect_sorted_rows(mine_hard_negatives(vectors_df, F.lit(False))) == []
    assert (
        collect_sorted_rows(mine_hard_negatives(frame(VECTOR_SCHEMA), F.lit(True)))
        == []
    )
