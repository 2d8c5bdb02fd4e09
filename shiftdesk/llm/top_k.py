"""Exact top-k maximum inner product search, using branch and bound on a columnar layout.

Queries and candidates are each hash-partitioned into blocks of bounded size, and each task searches one tile (a query
block paired with a candidate block). It stores the candidates by dimension and accumulates their scores a few
dimensions at a time. The remaining dimensions contribute at most the product of the two suffix norms, so after each
step the candidates that cannot reach the k-th best score are pruned and the rest compacted (de Vries et al.,
"Efficient k-NN Search on Vertically Decomposed Data", 2002).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftdesk.llm.arrays import lengths_to_row_indices
from shiftdesk.llm.texts import column
from shiftdesk.llm.vectors import to_padded_matrix

DEFAULT_K = 5
# Vector components per candidate block and per query block. Higher dimensionality means fewer vectors per block.
BLOCK_COMPONENTS = 1 << 20
QUERY_BLOCK_COMPONENTS = 1 << 18
DIMENSIONS_PER_STEP = 16

_INT64_INFO = np.iinfo(np.int64)
# Doubles represent every integer up to this value exactly.
_MAX_EXACT_FLOAT_INT = 2.0**53


def quantize_vector(vector: Column | str, scale: int = 256) -> Column:
    """Quantize each component to the long floor(scale * x). Null if the vector or a component is null or not finite."""
    doubles = (F.col(vector) if isinstance(vector, str) else vector).cast(
        "array<double>"
    )
    all_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.when(all_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = DEFAULT_K,
    skip_own_id: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return the top k candidates per query as `query_id`, 1-based `rank`, `vec_id` and `score` (the inner product).

    Both inputs need a `vec_id` and an integer `vector`. Ties are broken by the smaller id, and if there are fewer than
    k candidates, all are returned. With `skip_own_id`, the candidate with the same id as the query is excluded.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate ids are
    deduplicated, keeping the highest score. Scores are clamped to the range of a long. Other columns are ignored, and
    an empty input produces no rows.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    queries = _filter_valid_vectors(queries)
    candidates = _filter_valid_vectors(candidates)
    combined = queries.withColumn("is_query", F.lit(True)).union(
        candidates.withColumn("is_query", F.lit(False))
    )
    num_queries, num_rows, max_size = combined.agg(
        F.count_if("is_query"), F.count("*"), F.max(F.size("vector"))
    ).first()
    dimensions = max_size or 1
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    candidate_blocks = (num_rows - num_queries) * dimensions // block_components + 1
    query_blocks = (
        num_queries * dimensions // min(block_components, QUERY_BLOCK_COMPONENTS) + 1
    )
    query_blocks = max(
        query_blocks, min(num_queries, -(-parallelism // candidate_blocks))
    )

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ):
        vectors = vectors.withColumn(
            block_col, F.pmod(F.hash("vec_id"), F.lit(num_blocks))
        )
        vectors = vectors.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
        )
        tile = F.col("query_block").cast("long") * candidate_blocks + F.col(
            "candidate_block"
        )
        return vectors.select(tile.alias("tile"), "vec_id", "vector").groupBy("tile")

    def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        block = ColumnarBlock(
            column(tile_candidates, "vec_id"),
            to_padded_matrix(tile_candidates, dimensions),
        )
        ids = column(tile_queries, "vec_id")
        results = [
            block.best(vector, k, query_id if skip_own_id else None)
            for query_id, vector in zip(ids, to_padded_matrix(tile_queries, dimensions))
        ]
        vec_id, score = np.concatenate([np.zeros((2, 0), np.int64), *results], axis=1)
        pairs = pa.table(
            {
                "query_id": ids[
                    lengths_to_row_indices([top_k.shape[1] for top_k in results])
                ],
                "vec_id": vec_id,
                "score": score,
            }
        )
        return (
            pairs.group_by(["query_id", "vec_id"])
            .aggregate([("score", "max")])
            .rename_columns(pairs.column_names)
        )

    query_tiles = group_by_tile(
        queries, "query_block", query_blocks, "candidate_block", candidate_blocks
    )
    candidate_tiles = group_by_tile(
        candidates, "candidate_block", candidate_blocks, "query_block", query_blocks
    )
    tile_top_k = query_tiles.cogroup(candidate_tiles).applyInArrow(
        search_tile, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return tile_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


class ColumnarBlock:
    """Candidate vectors stored with one row per dimension, plus their suffix norms at each search step."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._ids, self._vectors = ids, vectors
        self._dimensions = np.ascontiguousarray(vectors.T, np.float64)
        self._steps = np.arange(0, vectors.shape[1], DIMENSIONS_PER_STEP)
        self._remaining = self._remaining_lengths(self._dimensions)
        self._longest = self._remaining[0].max(initial=0)

    def best(self, query: np.ndarray, k: int, excluded_id: int | None) -> np.ndarray:
        """Return the top k candidates as a two-row array of ids and scores."""
        active = np.flatnonzero(self._ids != excluded_id)
        weights = query.astype(np.float64)
        partial_scores = np.zeros(len(active))
        threshold = -np.inf
        suffix_norms = self._remaining_lengths(weights)
        score_bound = suffix_norms[0] * self._longest
        for step, start in enumerate(self._steps):
            dim_slice = slice(start, start + DIMENSIONS_PER_STEP)
            # Gathering the active candidates before multiplying is only faster once few remain.
            if 4 * len(active) > len(self._ids):
                partial_scores += (weights[dim_slice] @ self._dimensions[dim_slice])[
                    active
                ]
            else:
                partial_scores += weights[dim_slice] @ self._dimensions[dim_slice].take(
                    active, axis=1
                )
            upper_bounds = (
                partial_scores
                + suffix_norms[step + 1] * self._remaining[step + 1][active]
            )
            if len(active) > 8 * k:
                shortlist = self._ranked(
                    active[np.argpartition(partial_scores, -8 * k)[-8 * k :]],
                    query,
                    score_bound,
                )
                if shortlist.shape[1] >= k and shortlist[1, k - 1] > _INT64_INFO.min:
                    threshold = max(threshold, float(shortlist[1, k - 1]))
            # The tolerance absorbs floating-point error, so tied candidates are never pruned.
            keep_mask = upper_bounds >= threshold - 1e-9 * score_bound
            active = active[keep_mask]
            partial_scores = partial_scores[keep_mask]
        return self._ranked(active, query, score_bound)[:, :k]

    def _ranked(
        self, row_indices: np.ndarray, query: np.ndarray, score_bound: float
    ) -> np.ndarray:
        """Return the distinct ids of the given rows and their exact scores, sorted by descending score."""
        if score_bound < _MAX_EXACT_FLOAT_INT:
            scores = self._vectors[row_indices] @ query
        else:
            scores = (
                self._vectors[row_indices].astype(object) @ query.astype(object)
            ).clip(_INT64_INFO.min, _INT64_INFO.max)
        ranked = np.array([self._ids[row_indices], scores], np.int64)
        ranked = ranked[:, np.lexsort((ranked[0], ~ranked[1]))]
        return ranked[:, np.sort(np.unique(ranked[0], return_index=True)[1])]

    def _remaining_lengths(self, components: np.ndarray) -> np.ndarray:
        squared_norms = np.add.reduceat(components**2, self._steps)
        return np.sqrt(
            np.concatenate(
                [
                    np.cumsum(squared_norms[::-1], axis=0)[::-1],
                    np.zeros_like(squared_norms[:1]),
                ]
            )
        )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return vectors.where(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )
