"""Near-duplicate detection with SimHash, using a meet-in-the-middle search over fingerprints.

Two fingerprints are within a given Hamming distance if and only if their Hamming balls of half that radius intersect.
Each distinct fingerprint therefore emits the variants in its ball, the variants are shuffled, and fingerprints that
collide on a variant are verified and linked. Fingerprints are deduplicated first, and the number that can emit any one
variant is bounded by the ball size, so there are no hot keys however similar the documents are.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_row_indices,
    portions,
    concat_ranges,
    runs,
)
from shiftdesk.llm.documents import document_key, select_id_and_text
from shiftdesk.llm.exchange import pack_records, unpack_field
from shiftdesk.llm.texts import TextBatch, WordBatch, column
from shiftdesk.operators.components import find_component_roots
from shiftdesk.operators.joins import join_lookup
from shiftdesk.session import materialize, get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
VARIANT_BATCH_SIZE = 1 << 20
SHINGLE_BATCH_SIZE = 1 << 18

_GOLDEN_RATIO_64_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit SimHash, setting each bit that is set in more than half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, and shingles are weighted by frequency. A text shorter than `shingle_words` words
    forms a single shingle. Null text and text without words have fingerprint zero.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = np.zeros(len(texts), np.int64)
        for rows, chunk in TextBatch.of(texts).portions():
            fingerprints[rows] = _compute_simhashes(
                WordBatch.of(pc.ascii_lower(chunk.to_arrow().view(pa.string()))),
                shingle_words,
            )
        return pa.array(fingerprints)

    return simhash(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are linked if their Hamming distance is at most `max_distance`. Null and empty texts are linked like
    any other, and texts are never truncated. Duplicate rows are preserved. A row with a null id can connect other rows
    but never supplies the `component_id`, which is null if all ids in the component are null. Other columns are
    ignored, and empty input returns no rows.
    """
    fingerprints = select_id_and_text(documents).select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _with_connected_components(fingerprints, max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Rows with the same id and text are deduplicated. Rows with a null id are dropped if their group contains a non-null
    id, and are otherwise deduplicated by text.
    """
    text = F.col("text").cast("string")
    fingerprints = documents.select(
        "doc_id", document_key(), fingerprint(text, shingle_words).alias("fingerprint")
    )
    representatives = _with_connected_components(fingerprints, max_distance).where(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    rows = documents.select(document_key(), F.struct("*").alias("row")).join(
        representatives, "key", "left_semi"
    )
    return rows.dropDuplicates(["key"]).select("row.*")


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return distinct pairs (`low`, `high`) of fingerprints within Hamming distance `max_distance`.

    The input fingerprints must be distinct. Those that collide on a variant are paired with one representative rather
    than with each other, so two close fingerprints are either paired directly or both paired with a third.
    """
    ball = _HammingBall(max_distance)
    parallelism = fingerprints.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(
        parallelism, fingerprints.count() * ball.usual_size // VARIANT_BATCH_SIZE
    )

    def emit_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            centres = column(batch, "fingerprint").view(np.uint64)
            for chunk in portions(
                np.full(len(centres), len(ball.flips)), VARIANT_BATCH_SIZE
            ):
                variants, flip_indices = ball.variants(centres[chunk])
                keys = variants * GOLDEN_RATIO_64
                bucket_ids = (keys >> np.uint64(32)) * np.uint64(
                    n_buckets
                ) >> np.uint64(32)
                yield from pack_records(
                    "bucket", bucket_ids, variant=keys, flip=flip_indices
                ).to_batches()

    def find_bucket_pairs(rows: pa.Table) -> pa.Table:
        return ball.pairs(
            unpack_field(rows, "variant", np.uint64) * _GOLDEN_RATIO_64_INVERSE,
            unpack_field(rows, "flip", np.uint16),
        )

    n_partitions = min(n_buckets, get_shuffle_partitions(fingerprints.sparkSession))
    variants = fingerprints.select("fingerprint").repartition(
        n_partitions, "fingerprint"
    )
    variants = variants.mapInArrow(
        emit_variants, "bucket long, variant binary, flip binary"
    )
    return (
        variants.groupBy("bucket")
        .applyInArrow(find_bucket_pairs, "low long, high long")
        .distinct()
    )


class _HammingBall:
    """The XOR masks that flip up to half of `max_distance` bits (rounded up), ordered by popcount.

    For an odd distance, one fingerprint must flip one more bit than the other. More than half of the differing bits
    are set in one of the two, so that one can reach the shared variant by clearing bits only. The outermost shell
    therefore needs only bit-clearing variants: about 570 in total instead of 2,081 at distance three, with no loss of
    recall.
    """

    def __init__(self, max_distance: int):
        if not 0 <= max_distance <= 6:
            raise ValueError(
                "Balls are small enough to list only for distances from 0 to 6."
            )
        bits = [1 << position for position in range(64)]
        shells = (
            combinations(bits, radius) for radius in range((max_distance + 1) // 2 + 1)
        )
        self.flips = np.array(
            [sum(flipped_bits) for shell in shells for flipped_bits in shell], np.uint64
        )
        self.max_distance = max_distance
        self.inner = int((np.bitwise_count(self.flips) <= max_distance // 2).sum())
        self.usual_size = self.inner + (
            len(self.flips) - self.inner >> (max_distance + 1) // 2
        )

    def variants(self, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the fingerprints' variants, each with the index of the XOR mask that recovers its fingerprint."""
        should_emit = centres[:, None] & self.flips == self.flips
        should_emit[:, : self.inner] = True
        centre_indices, flip_indices = np.nonzero(should_emit)
        return centres[centre_indices] ^ self.flips[flip_indices], flip_indices.astype(
            np.uint16
        )

    def pairs(self, variants: np.ndarray, flip_indices: np.ndarray) -> pa.Table:
        """Pair fingerprints that collide on a variant with the one nearest to it, if within `max_distance`."""
        order = np.argsort(variants)
        _, sizes = runs(variants[order])
        collisions = order[np.repeat(sizes > 1, sizes)]
        collisions = collisions[
            np.lexsort((flip_indices[collisions], variants[collisions]))
        ]
        starts, sizes = runs(variants[collisions])
        candidates = variants[collisions] ^ self.flips[flip_indices[collisions]]
        nearest = np.repeat(candidates[starts], sizes)
        is_match = (candidates != nearest) & (
            np.bitwise_count(candidates ^ nearest) <= self.max_distance
        )
        candidates = candidates[is_match].view(np.int64)
        nearest = nearest[is_match].view(np.int64)
        return pa.table(
            {
                "low": np.minimum(candidates, nearest),
                "high": np.maximum(candidates, nearest),
            }
        )


def _with_connected_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    fingerprints = materialize(fingerprints)
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = find_component_roots(
        find_near_duplicate_pairs(distinct, max_distance), "low", "high"
    ).withColumnRenamed("node", "fingerprint")
    with_roots = distinct.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = join_lookup(
        with_roots,
        with_roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        "root",
    )
    labelled = join_lookup(
        fingerprints, components.select("fingerprint", "component_id"), "fingerprint"
    )
    return labelled.select(*fingerprints.columns, "component_id")


def _compute_simhashes(words: WordBatch, shingle_words: int) -> np.ndarray:
    widths = np.minimum(words.lengths, shingle_words)
    shingle_counts = np.where(widths > 0, words.lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    row_indices = lengths_to_row_indices(shingle_counts)
    bit_counts = np.zeros((len(shingle_counts), 64), np.int64)
    for offset in range(0, len(starts), SHINGLE_BATCH_SIZE):
        chunk = slice(offset, offset + SHINGLE_BATCH_SIZE)
        shingles = words.cut(starts[chunk], starts[chunk] + widths[row_indices[chunk]])
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(shingles)
        )
        bits = np.unpackbits(
            hashes.view(np.uint8).reshape(-1, 8).T.copy(), axis=0, bitorder="little"
        )
        text_starts, _ = runs(row_indices[chunk])
        for position, bit_plane in enumerate(bits):
            bit_counts[row_indices[chunk][text_starts], position] += np.add.reduceat(
                bit_plane, text_starts, dtype=np.int32
            )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
