"""Tests for exact top-k maximum inner product search."""

import math
import random

import pyarrow.parquet as pq
import pytest

from shiftdesk.llm import queries
from shiftdesk.llm.top_k import quantize_vector, top_inner_products
from tests.support.frames import frame, collect_sorted_rows

VECTOR_SCHEMA = "vec_id long, vector array<long>, score string, tile string"


def brute_force_top_k(query_rows, candidates, k):
    results = []
    for query_id in sorted({key for key, _ in query_rows}):
        scores = sorted(
            (
                -min(
                    max(sum(x * y for x, y in zip(query, vector)), -(2**63)), 2**63 - 1
                ),
                vec_id,
            )
            for key, query in query_rows
            if key == query_id
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        best_scores = {}
        for score, vec_id in scores:
            best_scores.setdefault(vec_id, -score)
        results += [
            (query_id, rank, *pair)
            for rank, pair in enumerate(list(best_scores.items())[:k], 1)
        ]
    return results


@pytest.mark.parametrize(
    "largest, block_components",
    [(1, 1 << 20), (100, 6000), (2**29, 1 << 20), (2**40, 9000)],
)
def test_pruning_is_exact_with_ties_multiple_blocks_and_large_values(
    largest, block_components
):
    rng = random.Random(largest)
    rows = [
        (rng.randrange(-50, 900), [rng.randint(-largest, largest) for _ in range(40)])
        for _ in range(500)
    ]
    rows += [(1000 + i, rows[0][1]) for i in range(100)] + [
        (2000, [0] * 40),
        (2001, []),
        (2002, [1, 2]),
    ]
    query_rows = rows[:15] + rows[-4:]
    result = top_inner_products(
        frame(VECTOR_SCHEMA, query_rows),
        frame(VECTOR_SCHEMA, rows),
        5,
        block_components=block_components,
    )
    assert collect_sorted_rows(result) == brute_force_top_k(query_rows, rows, 5)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k():
    embeddings = [
        (0, [0.5, -0.001]),
        (1, None),
        (2, [None, 1.0]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
    ]
    embeddings += [(5, [1.0, 1.0]), (5, [1.0, 1.0]), (None, [1.0, 1.0])]
    vectors_df = frame("vec_id long, embedding array<float>", embeddings).withColumn(
        "vector", quantize_vector("embedding")
    )
    assert collect_sorted_rows(top_inner_products(vectors_df, vectors_df)) == [
        (0, 1, 5, 127 * 256),
        (5, 1, 0, 127 * 256),
    ]
    assert collect_sorted_rows(
        top_inner_products(vectors_df, vectors_df, 1, skip_own_id=False), "vec_id"
    ) == [(5,), (5,)]
    for queries_df, candidates_df in (
        (vectors_df, frame(VECTOR_SCHEMA)),
        (frame(VECTOR_SCHEMA), vectors_df),
        (frame(VECTOR_SCHEMA), frame(VECTOR_SCHEMA)),
    ):
        assert collect_sorted_rows(top_inner_products(queries_df, candidates_df)) == []


def test_query_matches_brute_force_on_sample_data(spark, data_dir):
    records = pq.read_table(f"{data_dir}/embeddings.parquet").to_pylist()
    rows = [
        (row["vec_id"], [math.floor(256 * x) for x in row["embedding"]])
        for row in records
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert collect_sorted_rows(
        queries.exact_top_k(spark, data_dir)
    ) == brute_force_top_k(query_rows, rows, 5)
