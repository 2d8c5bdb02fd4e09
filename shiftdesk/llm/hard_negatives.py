"""Hard negative mining for contrastive training: find rows with other labels that score close to an anchor's positives.

Each vector's norm and angles to a few reference vectors are precomputed. They bound its score against any anchor
without reading its components (see `angles`), so a row is scored only if its bounds overlap a target score window.
The bounds are conservative, so the choice of references affects only how many rows are pruned, never the result.

Anchors and candidates are hash-partitioned into blocks of bounded size, and each task searches one pair of blocks
(a tile). A skewed label is split across as many blocks as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from shiftdesk.llm.angles import AngleIndexedVectors, fit_reference_vectors, with_angles
from shiftdesk.llm.documents import hash_sample
from shiftdesk.llm.vectors import to_padded_matrix
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import earliest_per_key
from shiftdesk.session import materialize

_POSITIVE_COLUMNS = ("anchor_id", "positive_id", "positive_score")
_NEGATIVE_COLUMNS = (*_POSITIVE_COLUMNS, "negative_id", "negative_score")


@dataclass(frozen=True)
class MiningConfig:
    """Mining settings. A negative scores `lowest_percent` to `highest_percent` (inclusive) of its positive's score.

    `references`, `sample_components` and `block_components` affect only performance. They set the number of reference
    vectors, the total vector components in the sample used to fit them, and the total vector components per block.
    """

    positives: int = 5
    negatives: int = 3
    lowest_percent: int = 50
    highest_percent: int = 95
    references: int = 16
    sample_components: int = 1 << 18
    block_components: int = 1 << 19

    def window(self, positive_score: int) -> tuple[int, int]:
        """Return the minimum and maximum score for a negative. The range is empty if `positive_score` is below zero."""
        return (
            -(-self.lowest_percent * positive_score // 100),
            self.highest_percent * positive_score // 100,
        )


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Return (`anchor_id`, `positive_id`, `negative_id`) triplets with both scores and the negative's 1-based `rank`.

    `vectors` must have `vec_id`, `label` and an integer `vector`. Rows are ranked by descending inner product with
    the anchor, with ties broken by the smaller id. An anchor's positives are the top-ranked other rows with its label.
    Each positive gets up to `config.negatives` top-ranked rows with other labels within its score window.

    Rows with a null id, label, vector or component are dropped. Rows are deduplicated by id, keeping the smallest label
    and vector. Shorter vectors are zero-padded, and scores are clamped to the range of a long. Other columns are
    ignored, and empty input returns no rows.
    """
    if min(config.positives, config.negatives, config.references) < 1:
        raise ValueError(
            "At least one positive, one negative and one reference are needed."
        )
    indexed, dimensions = _build_index(vectors, is_anchor, config)
    anchors = indexed.where("is_anchor")
    search = _NegativeSearch(config, dimensions)
    counts = F.count_if("is_anchor").alias("anchors"), F.count("*").alias("candidates")
    labelled = join_lookup(
        indexed, indexed.groupBy("label").agg(*counts).where("anchors > 0"), "label"
    )
    positives = search.in_tiles(
        labelled.where("is_anchor"),
        labelled,
        ["label"],
        search.positives,
        _POSITIVE_COLUMNS,
    )
    positives = _ranked(positives, ["anchor_id"], "positive", config.positives)
    pairs_agg = F.collect_list(F.array("positive_id", "positive_score")).alias(
        "positives"
    )
    anchors = materialize(
        anchors.join(
            positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(pairs_agg),
            "vec_id",
        )
    )
    totals = {
        name: F.lit(max(count, 1))
        for name, count in indexed.agg(*counts).first().asDict().items()
    }
    anchors = anchors.withColumns(totals)
    candidates = indexed.withColumns(totals)
    negatives = search.in_tiles(
        anchors, candidates, [], search.negatives, _NEGATIVE_COLUMNS
    )
    return _ranked(
        negatives, ["anchor_id", "positive_id"], "negative", config.negatives
    ).select(
        "anchor_id",
        "positive_id",
        "rank",
        "negative_id",
        "positive_score",
        "negative_score",
    )


def _build_index(
    vectors: DataFrame, is_anchor: Column, config: MiningConfig
) -> tuple[DataFrame, int]:
    """Return the valid, deduplicated rows, materialized with their norms and angles, and the maximum vector size."""
    dtypes = {"vec_id": "long", "label": "string", "vector": "array<long>"}
    df = vectors.select(
        *(F.col(name).cast(dtype) for name, dtype in dtypes.items()),
        is_anchor.alias("is_anchor"),
    )
    df = df.dropna(subset=list(dtypes)).where(F.forall("vector", F.isnotnull))
    row_count, max_size = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    dimensions = max_size or 1
    sample = hash_sample(
        df, "vec_id", max(1, config.sample_components // dimensions), row_count
    ).select("vector")
    references = fit_reference_vectors(
        to_padded_matrix(sample.toArrow(), dimensions), config.references
    )

    def add_angles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from with_angles(pa.table(batch), references).to_batches()

    df = earliest_per_key(df, ["vec_id"], ["label", "vector", "is_anchor"])
    schema_df = df.withColumns(
        {"norm": F.lit(None).cast("double"), "angles": F.lit(None).cast("array<float>")}
    )
    return materialize(df.mapInArrow(add_angles, schema_df.schema)), dimensions


def _ranked(df: DataFrame, keys: list[str], role: str, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(f"{role}_score"), f"{role}_id")
    )
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


@dataclass(frozen=True)
class _NegativeSearch:
    mining: MiningConfig
    dimensions: int

    def in_tiles(
        self,
        anchors: DataFrame,
        candidates: DataFrame,
        group_cols: list[str],
        search_fn: Callable[[pa.Table, pa.Table], Iterable[tuple[int, ...]]],
        output_cols: tuple[str, ...],
    ) -> DataFrame:
        """Apply `search_fn` to every pair of anchor block and candidate block within each group.

        Both inputs must have `anchors` and `candidates` columns holding the row counts of the group.
        """
        block_size = max(1, self.mining.block_components // self.dimensions)

        def group_by_tile(df: DataFrame, own_col: str, other_col: str) -> GroupedData:
            df = df.withColumn(
                own_col,
                F.pmod(F.xxhash64("vec_id"), F.ceil(F.col(own_col) / block_size)),
            )
            df = df.withColumn(
                other_col,
                F.explode(
                    F.sequence(F.lit(0), F.ceil(F.col(other_col) / block_size) - 1)
                ),
            )
            tile = F.concat_ws(":", "anchors", "candidates", *group_cols).alias("tile")
            return df.select(
                tile, *(F.col(name).alias(name) for name in df.columns)
            ).groupBy("tile")

        def search_tile(anchor_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
            matches = (
                list(search_fn(anchor_rows, candidate_rows))
                if len(anchor_rows) and len(candidate_rows)
                else []
            )
            return pa.table(
                dict(
                    zip(
                        output_cols,
                        np.array(matches, np.int64).reshape(-1, len(output_cols)).T,
                    )
                )
            )

        tiles = group_by_tile(anchors, "anchors", "candidates").cogroup(
            group_by_tile(candidates, "candidates", "anchors")
        )
        return tiles.applyInArrow(
            search_tile, ", ".join(f"{name} bigint" for name in output_cols)
        )

    def positives(
        self, anchor_rows: pa.Table, candidate_rows: pa.Table
    ) -> Iterator[tuple[int, ...]]:
        """Yield each anchor's top-k positives in a tile.

        The score window has no upper limit. It starts at the lowest exact score among the k rows with the highest
        bound midpoints.
        """
        anchors, block = (
            AngleIndexedVectors(rows, self.dimensions)
            for rows in (anchor_rows, candidate_rows)
        )
        k = self.mining.positives
        for anchor_idx, anchor_id in enumerate(anchors.ids):
            (low, high), rows = block.bounds(anchors, anchor_idx), np.flatnonzero(
                block.ids != anchor_id
            )
            if len(rows) > k:
                seed_rows = rows[np.argpartition((low + high)[rows], -k)[-k:]]
                rows = rows[
                    high[rows]
                    >= float(block.scores(seed_rows, anchors, anchor_idx).min())
                ]
            for positive in _first(
                block.ids[rows], block.scores(rows, anchors, anchor_idx), k
            ):
                yield anchor_id, *positive

    def negatives(
        self, anchor_rows: pa.Table, candidate_rows: pa.Table
    ) -> Iterator[tuple[int, ...]]:
        """Yield the top-k negatives in a tile for each anchor-positive pair.

        A candidate is scored once per anchor, and only if its bounds overlap the score window of any positive.
        """
        anchors, block = (
            AngleIndexedVectors(rows, self.dimensions)
            for rows in (anchor_rows, candidate_rows)
        )
        labels = (
            pc.index_in(candidate_rows["label"], anchor_rows["label"].combine_chunks())
            .fill_null(-1)
            .to_numpy()
        )
        anchor_labels = pc.index_in(
            anchor_rows["label"], anchor_rows["label"].combine_chunks()
        ).to_numpy()
        for anchor_idx, positives in enumerate(anchor_rows["positives"].to_pylist()):
            (low, high), overlaps_window = block.bounds(anchors, anchor_idx), np.zeros(
                len(labels), bool
            )
            windows = [self.mining.window(score) for _, score in positives]
            for min_score, max_score in (
                window for window in windows if window[0] <= window[1]
            ):
                overlaps_window |= (high >= float(min_score)) & (
                    low <= float(max_score)
                )
            rows = np.flatnonzero(
                overlaps_window & (labels != anchor_labels[anchor_idx])
            )
            ids = block.ids[rows]
            scores = block.scores(rows, anchors, anchor_idx)
            for positive, (min_score, max_score) in zip(positives, windows):
                in_window = (scores >= min_score) & (scores <= max_score)
                for negative in _first(
                    ids[in_window], scores[in_window], self.mining.negatives
                ):
                    yield anchors.ids[anchor_idx], *positive, *negative


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> Iterable[tuple[int, int]]:
    """Return the top `k` (id, score) pairs by descending score, breaking ties by the smaller id."""
    if len(scores) > k:
        meets_cutoff = scores >= np.partition(scores, -k)[-k]
        ids = ids[meets_cutoff]
        scores = scores[meets_cutoff]
    order = np.lexsort((ids, ~scores))[:k]
    return zip(ids[order], scores[order])
