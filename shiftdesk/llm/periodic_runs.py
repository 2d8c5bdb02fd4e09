"""Detect and collapse periodic runs (tandem repeats) of words, as produced by a looping model or a broken crawler.

A run of at least three periods contains a dyadic block about as wide as its period, and that block recurs one period
later. Each dyadic block is therefore searched for in the adjacent window (see `internal_matching`). The window is no
wider than the block, so the occurrences form an arithmetic progression, which two successor queries determine. In a
long progression only two terms can be a run's period: those that align the end of the progression's own, shorter
periodicity with that of the block, on the left or on the right (Kociumaka et al., "Internal Pattern Matching Queries
in a Text and Applications", 2015). Each candidate period is then extended in both directions. Words are compared
exactly, not by hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shiftdesk.llm.arrays import merge_spans, lengths_to_row_indices, runs
from shiftdesk.llm.documents import select_id_and_text
from shiftdesk.llm.internal_matching import WaveletTree, build_suffix_array
from shiftdesk.llm.texts import TextBatch, WordBatch

MIN_REPEATS = 4
MIN_WORDS = 6
COMPARISON_BATCH_SIZE = 1 << 20

_SCHEMA = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string"


def collapse_runs(
    documents: DataFrame, min_repeats: int = MIN_REPEATS, min_words: int = MIN_WORDS
) -> DataFrame:
    """Collapse each periodic run to its first period, returning `doc_id`, `n_words`, `runs` and the cleaned `text`.

    Each run has a `start` and `length` in words and its smallest `period`. Runs are maximal and span at least
    `min_repeats` periods and `min_words` words. They may overlap or nest, and are sorted by start, then period. The
    remaining words are joined by single spaces.

    Rows are processed independently, so there is no shuffle, and duplicate rows and null ids are preserved. Null or
    blank text has no words and yields an empty string. Texts are never truncated and need about 250 bytes of memory
    per word. Other columns are ignored, and empty input returns no rows.
    """
    if min_repeats < 3:
        raise ValueError("A run must have at least three repeats.")

    def collapse_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in TextBatch.of(batch["text"]).portions():
                columns = _collapse_batch(WordBatch(texts), min_repeats, min_words)
                yield pa.record_batch({"doc_id": batch["doc_id"][rows], **columns})

    return select_id_and_text(documents).mapInArrow(collapse_partition, _SCHEMA)


def find_runs(
    symbols: np.ndarray, min_repeats: int, min_length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and periods of all runs in non-negative integers, sorted by start, then period."""
    padded = np.concatenate([[-1], symbols, [-2]])
    start, width, period = _candidate_periods(symbols, padded, min_repeats)
    left_extension = _matching(padded, start - 1, period, -1, width)
    # Keep only the first block of each run, so that a run is scanned to its end only once.
    is_first_block = left_extension < width
    start = start[is_first_block]
    period = period[is_first_block]
    left_extension = left_extension[is_first_block]
    end = start + period + _matching(padded, start, period, 1, len(symbols) - start)
    spans = np.array([start - left_extension, end, period])
    spans = spans[
        :, spans[1] - spans[0] >= np.maximum(min_length, min_repeats * period)
    ]
    # Multiples of a run's period produce the same span, so deduplicate and keep the smallest period.
    spans = spans[:, np.lexsort(spans[::-1])]
    spans = spans[:, runs(spans[0], spans[1])[0]]
    return tuple(spans[:, np.lexsort((spans[2], spans[0]))])


def _candidate_periods(
    symbols: np.ndarray, padded: np.ndarray, min_repeats: int
) -> np.ndarray:
    """Return rows of candidate block starts, widths and periods that include every run's first block and period."""

    def min_period(width: np.ndarray) -> np.ndarray:
        """Return the smallest period at which a run must contain a block of this width and its next occurrence."""
        return -(-(2 * width - 1) // (min_repeats - 1))

    suffixes, blocks = build_suffix_array(symbols)
    tree = WaveletTree(suffixes)
    blocks = blocks.where(min_period(blocks.width) < min_period(2 * blocks.width))
    first = (
        tree.successor(blocks.low, blocks.high, blocks.start + min_period(blocks.width))
        - blocks.start
    )
    in_window = first < min_period(2 * blocks.width)
    blocks, first = blocks.where(in_window), first[in_window]
    candidates = [[blocks.start, blocks.width, first]]

    second = (
        tree.successor(blocks.low, blocks.high, blocks.start + first + 1) - blocks.start
    )
    in_window = second < min_period(2 * blocks.width)
    start, width, first, step = (
        blocks.start[in_window],
        blocks.width[in_window],
        first[in_window],
        (second - first)[in_window],
    )
    candidates.append([start, width, first + step])
    for direction, origin in ((1, start), (-1, start - 1)):
        block_extension, match_extension = (
            _matching(padded, pos, step, direction, 4 * width)
            for pos in (origin, origin + first)
        )
        aligned_period = first + direction * (match_extension - block_extension)
        is_later_term = (aligned_period > first + step) & (
            aligned_period < min_period(2 * width)
        )
        candidates.append(np.array([start, width, aligned_period])[:, is_later_term])
    return np.concatenate(candidates, axis=1)


def _matching(
    padded: np.ndarray,
    positions: np.ndarray,
    shift: np.ndarray,
    direction: int,
    limit: np.ndarray,
) -> np.ndarray:
    """Return the longest common extension of `positions` and `positions + shift` in `direction`, capped at `limit`."""
    lengths = np.zeros(len(positions), np.int64)
    active = np.arange(len(positions))
    n_compared = 0
    while len(active):
        stride = max(2, min(n_compared, COMPARISON_BATCH_SIZE // len(active)))
        indices = (
            1
            + positions[active, None]
            + direction * np.arange(n_compared, n_compared + stride)
        )
        mismatches = padded.take(indices, mode="clip") != padded.take(
            indices + shift[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        lengths[active] = n_compared + np.where(
            has_mismatch, mismatches.argmax(axis=1), stride
        )
        n_compared += stride
        active = active[~has_mismatch & (n_compared < limit[active])]
    return np.minimum(lengths, limit)


def _collapse_batch(
    words: WordBatch, min_repeats: int, min_words: int
) -> dict[str, pa.Array]:
    encoded = TextBatch(words.spaced.data, words.bounds).to_arrow().dictionary_encode()
    # Give each text a disjoint symbol range, so one index serves the whole batch and no run crosses a text boundary.
    row_indices = lengths_to_row_indices(words.lengths)
    start, end, period = find_runs(
        row_indices * len(encoded.dictionary) + encoded.indices.to_numpy(),
        min_repeats,
        min_words,
    )
    fields = {
        "start": start - words.offsets[row_indices[start]],
        "length": end - start,
        "period": period,
    }
    run_structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "n_words": pa.array(words.lengths),
        "runs": pa.ListArray.from_arrays(
            np.searchsorted(start, words.offsets), run_structs
        ),
        "text": words.without(*merge_spans(start + period, end))
        .to_arrow()
        .view(pa.string()),
    }
