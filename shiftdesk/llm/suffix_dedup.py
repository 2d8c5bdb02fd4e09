"""Exact substring deduplication, using maximal repeats in enhanced suffix arrays.

A suffix array of the full corpus is never built. Suffixes with a common prefix are shuffled to the same bucket
(see `minimisers`), each truncated at the end of its fragment. Each bucket sorts its suffixes, computes the longest
common prefix (LCP) of adjacent ones, and traverses the LCP interval tree with a stack. An interval whose suffixes are
not all preceded by the same byte is a maximal repeat, and its suffixes are all its occurrences (Abouelhoda, Kurtz and
Ohlebusch, "Replacing Suffix Trees with Enhanced Suffix Arrays", 2004).

The maximal repeats of the fragments cover the same bytes as those of the full texts, which is sufficient for removal.
To list the repeats of the full texts, the few suffixes that start one are fetched in full and traversed again, in
subtrees of bounded size (see `subtrees`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm.arrays import lengths_to_offsets, portions, concat_ranges, runs
from shiftdesk.llm.minimisers import (
    BUCKET_LIMIT,
    SPANS_SCHEMA,
    WindowedCorpus,
    WindowConfig,
    to_corpus_spans,
    process_buckets,
    partition_by_bucket,
    sort_by_corpus_order,
)
from shiftdesk.llm.subtrees import (
    find_left_diverse_subtrees,
    assign_subtrees,
    split_subtrees,
)
from shiftdesk.llm.texts import TextBatch, column, common_prefix, window_starts
from shiftdesk.operators.joins import join_lookup
from shiftdesk.session import materialize

MIN_BYTES = 100
# Sentinel for the preceding byte: the suffixes are preceded by different bytes, or one has no preceding byte.
LEFT_DIVERSE = 256
OCCURRENCE_BATCH_SIZE = 1 << 19
# Maximum total bytes of full suffixes with a common prefix that are shuffled to the same task.
MAX_SUBTREE_BYTES = 1 << 26
# Matches the seed of Spark's xxhash64, so a repeat gets the same id whether it is hashed in Spark or in Python.
_SEED = 42


def remove_repeats(
    documents: DataFrame, min_bytes: int = MIN_BYTES, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document. Occurrences may overlap,
    never span documents, and are matched against the original input. Returns one row per document: `doc_id`, `n_bytes`,
    the maximal `removed` spans (zero-based `start`, `length`), and the `kept` bytes, which may split a UTF-8 character.

    Null texts are treated as empty, and long texts are never truncated. Duplicate rows count as one document. Different
    texts with the same id are separate documents, ordered by their bytes. Rows with a null id are excluded from matching
    and returned in full. Other columns are ignored, and empty input returns no rows.
    """

    def find_duplicate_spans(fragments: pa.Table) -> Iterator[pa.RecordBatch]:
        index = SuffixArray.of_all_windows(fragments, min_bytes)
        yield to_corpus_spans(
            index.fragments,
            index.texts.offsets,
            *index.repeated_spans(skip_earliest=True),
        )

    corpus = _build_windowed_corpus(documents, min_bytes, bucket_limit)
    return corpus.without(
        corpus.examine(find_duplicate_spans, SPANS_SCHEMA)
    ).withColumnRenamed("size", "n_bytes")


def repeat_groups(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    bucket_limit: int = BUCKET_LIMIT,
    subtree_bytes: int = MAX_SUBTREE_BYTES,
) -> DataFrame:
    """Return one row per occurrence of every maximal repeat of at least `min_bytes`, with no cap on occurrences.

    A repeat is maximal if extending it by one byte at either end would lose an occurrence. The columns are `group_id`
    (the `xxhash64` of the repeated bytes), `length`, `doc_id` and `start`. `bucket_limit` and `subtree_bytes` bound
    the data per task and do not affect the result. Nulls and duplicate rows are handled as in `remove_repeats`.
    """

    def find_repeated_spans(fragments: pa.Table) -> Iterator[pa.RecordBatch]:
        index = SuffixArray.of_all_windows(fragments, min_bytes)
        starts, ends = index.repeated_spans(skip_earliest=False)
        yield pa.record_batch({**index.in_corpus(starts), "length": ends - starts})

    def find_repeat_groups(suffixes: pa.Table) -> Iterator[pa.RecordBatch]:
        index = SuffixArray.of_whole_suffixes(suffixes)
        for ranks, lengths, counts in index.maximal_repeats():
            spans = zip(index.places[ranks[lengths_to_offsets(counts)[:-1]]], lengths)
            ids = (
                xxhash.xxh64_intdigest(index.texts.data[start : start + length], _SEED)
                for start, length in spans
            )
            ids = np.fromiter(ids, np.uint64).view(np.int64)
            repeats = {
                "group_id": np.repeat(ids, counts),
                "length": np.repeat(lengths, counts),
            }
            yield pa.record_batch(repeats | index.in_corpus(index.places[ranks]))

    def fetch_suffixes(spans: DataFrame, max_bytes: int | None = None) -> DataFrame:
        return assign_subtrees(
            corpus.suffixes(spans.select("doc_id", "start", "length"), max_bytes),
            F.lit(min_bytes),
        )

    corpus = _build_windowed_corpus(documents, min_bytes, bucket_limit)
    spans_df = materialize(corpus.examine(find_repeated_spans, SPANS_SCHEMA))
    # At this point a split bucket has reported every byte that precedes a window, but not every occurrence of it.
    diverse_subtrees = materialize(
        find_left_diverse_subtrees(fetch_suffixes(spans_df, min_bytes))
    )
    spans_df = spans_df.union(
        corpus.copies_in_parts(diverse_subtrees.withColumnRenamed("subtree", "digest"))
    )
    prefixes_df = join_lookup(
        fetch_suffixes(spans_df, min_bytes), diverse_subtrees, "subtree"
    )
    bounded_df, ancestor_repeat_dfs = split_subtrees(
        fetch_suffixes(prefixes_df), subtree_bytes
    )
    buckets = partition_by_bucket(bounded_df.withColumnRenamed("subtree", "bucket"))
    subtree_repeats = process_buckets(
        buckets,
        find_repeat_groups,
        "group_id long, length long, doc_id long, start long",
    )
    return reduce(DataFrame.union, ancestor_repeat_dfs, subtree_repeats)


class SuffixArray:
    """Lexicographically sorted suffixes of a set of fragments, with their preceding bytes (`left`) and LCP array.

    An LCP shorter than the suffix's root depth is stored as 0. `root_depths` is a scalar or one value per suffix.
    """

    def __init__(
        self,
        fragments: pa.Table,
        texts: TextBatch,
        places: np.ndarray,
        left: np.ndarray,
        root_depths: ArrayLike,
    ):
        suffixes = texts.cut(
            places, texts.offsets[np.searchsorted(texts.offsets, places, "right")]
        )
        order = sorted(range(len(suffixes)), key=suffixes.__getitem__)
        self.fragments = fragments
        self.texts = texts
        self.places = places[order]
        self.left = left[order]
        lcp = np.zeros(len(order), np.int64)
        lcp[:-1] = [common_prefix(suffixes[i], suffixes[j]) for i, j in pairwise(order)]
        self.common_prefixes = np.where(
            lcp >= np.broadcast_to(root_depths, len(order))[order], lcp, 0
        ).tolist()

    @classmethod
    def of_all_windows(cls, fragments: pa.Table, min_bytes: int) -> SuffixArray:
        """Build a suffix array of every suffix that can start a maximal repeat of the fragments."""
        fragments = sort_by_corpus_order(fragments)
        texts = TextBatch.of(fragments["packed"])
        positions, counts = window_starts(texts, min_bytes)
        left = texts.data[positions - 1].astype(np.int16)
        left[lengths_to_offsets(counts)[:-1]] = LEFT_DIVERSE
        candidates = _filter_candidate_suffixes(
            texts.gram_hashes(min_bytes)[positions], left
        )
        return cls(fragments, texts, positions[candidates], left[candidates], min_bytes)

    @classmethod
    def of_whole_suffixes(cls, suffixes: pa.Table) -> SuffixArray:
        """Build a suffix array from one row per suffix, with its `root_depth` and preceding byte (`before`), if any."""
        texts = TextBatch.of(suffixes["packed"])
        preceding_bytes = TextBatch.of(suffixes["before"])
        left = np.full(len(texts), LEFT_DIVERSE)
        left[preceding_bytes.lengths > 0] = preceding_bytes.data
        return cls(
            suffixes, texts, texts.offsets[:-1], left, column(suffixes, "root_depth")
        )

    def maximal_repeats(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of maximal repeats as (ranks of all occurrences, repeat lengths, occurrence counts)."""
        intervals = left_diverse_intervals(self.common_prefixes, self.left.tolist())
        lengths, first_ranks, counts = np.fromiter(intervals, np.dtype((np.int64, 3))).T
        for batch in portions(counts + lengths // 8, OCCURRENCE_BATCH_SIZE):
            yield concat_ranges(first_ranks[batch], counts[batch]), lengths[
                batch
            ], counts[batch]

    def repeated_spans(self, skip_earliest: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions of maximal repeat occurrences, and the end of the longest one at each start."""
        max_lengths = np.zeros(len(self.places), np.int64)
        for ranks, lengths, counts in self.maximal_repeats():
            positions = self.places[ranks]
            lengths = np.repeat(lengths, counts)
            if skip_earliest:
                lengths[
                    positions
                    == np.repeat(
                        np.minimum.reduceat(positions, lengths_to_offsets(counts)[:-1]),
                        counts,
                    )
                ] = 0
            np.maximum.at(max_lengths, ranks, lengths)
        return (
            self.places[max_lengths > 0],
            (self.places + max_lengths)[max_lengths > 0],
        )

    def in_corpus(self, places: np.ndarray) -> dict[str, np.ndarray]:
        """Map positions in the fragments to their `doc_id` and `start` in the corpus."""
        fragment_idx = np.searchsorted(self.texts.offsets, places, "right") - 1
        start = (
            column(self.fragments, "start")[fragment_idx]
            + places
            - self.texts.offsets[fragment_idx]
        )
        return {
            "doc_id": column(self.fragments, "doc_id")[fragment_idx],
            "start": start,
        }


def left_diverse_intervals(
    lcp_array: Iterable[int], left: Iterable[int]
) -> Iterator[tuple[int, int, int]]:
    """Traverse the LCP interval tree bottom-up, yielding (length, first rank, size) for each left-diverse interval.

    For each rank, `lcp_array` holds the LCP length with the next suffix, and `left` the byte preceding the suffix.
    """
    stack: list[tuple[int, int, int]] = []
    for rank, (depth, left_byte) in enumerate(zip(lcp_array, left)):
        first_rank = rank
        while stack and stack[-1][0] >= depth:
            length, first_rank, interval_left_byte = stack.pop()
            if left_byte != interval_left_byte:
                left_byte = LEFT_DIVERSE
            if length > depth and left_byte == LEFT_DIVERSE:
                yield length, first_rank, rank - first_rank + 1
        if depth:
            stack.append((depth, first_rank, left_byte))


def _build_windowed_corpus(
    documents: DataFrame, min_bytes: int, bucket_limit: int
) -> WindowedCorpus:
    # A shorter minimiser produces fewer records to count, but more false positives where no full window repeats.
    config = WindowConfig(
        TextBatch.of,
        min_bytes,
        max(1, min_bytes * 2 // 5),
        chained=True,
        bucket_limit=bucket_limit,
    )
    return WindowedCorpus(documents, config)


def _filter_candidate_suffixes(
    prefix_hashes: np.ndarray, left: np.ndarray
) -> np.ndarray:
    """Return the indices of suffixes in left-diverse subtrees of size two or more; no others contain a maximal repeat.

    A hash collision merges two subtrees, which can add candidates but never drops any.
    """
    order = np.argsort(prefix_hashes)
    starts, sizes = runs(prefix_hashes[order])
    min_left = np.minimum.reduceat(left[order], starts)
    max_left = np.maximum.reduceat(left[order], starts)
    return order[
        np.repeat(
            (sizes > 1) & ((min_left != max_left) | (max_left == LEFT_DIVERSE)), sizes
        )
    ]
