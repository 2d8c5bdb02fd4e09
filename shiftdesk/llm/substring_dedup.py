"""Exact substring deduplication of word sequences, using super-k-mer partitioning.

Consecutive windows that share a minimiser are packed into one string and shuffled to that minimiser's bucket (see
`minimisers`). Within each bucket, the windows are sorted by their words to get exact occurrence counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm.minimisers import (
    BUCKET_LIMIT,
    SPANS_SCHEMA,
    WindowedCorpus,
    WindowConfig,
    to_corpus_spans,
)
from shiftdesk.llm.texts import TextBatch, WordBatch, window_starts

WINDOW_WORDS = 35


def remove_repeated_windows(
    documents: DataFrame,
    window_words: int = WINDOW_WORDS,
    bucket_limit: int = BUCKET_LIMIT,
) -> DataFrame:
    """Remove every word covered by a window of `window_words` words that occurs more than once in the corpus.

    All occurrences are removed, including the first and those within the same document. Words are compared without
    normalisation, the whitespace between them is ignored, and duplicates are detected on the original input. Returns
    one row per document: `doc_id`, `n_words`, the maximal `removed` spans in words (zero-based `start`, `length`), and
    `text`, the remaining words joined by single spaces.

    Null text has no words, and texts are never truncated. Duplicate rows count as one document, while different texts
    with the same id count as separate documents. Rows with a null id are excluded from matching and keep all their
    words. Other columns are ignored, and empty input returns no rows.
    """

    def find_duplicate_windows(super_kmers: pa.Table) -> Iterator[pa.RecordBatch]:
        words = WordBatch.of(super_kmers["packed"])
        starts, _ = window_starts(words, window_words)
        ranks = _window_ranks(words, window_words)[starts]
        duplicate_starts = starts[np.bincount(ranks)[ranks] > 1]
        yield to_corpus_spans(
            super_kmers,
            words.offsets,
            duplicate_starts,
            duplicate_starts + window_words,
        )

    window_config = WindowConfig(
        WordBatch.of, window_words, max(1, window_words // 5), bucket_limit=bucket_limit
    )
    corpus = WindowedCorpus(documents, window_config)
    return corpus.without(corpus.examine(find_duplicate_windows, SPANS_SCHEMA)).select(
        "doc_id",
        F.col("size").alias("n_words"),
        "removed",
        F.col("kept").cast("string").alias("text"),
    )


def _window_ranks(words: WordBatch, window_words: int) -> np.ndarray:
    """Rank every window of `window_words` words, so that two windows share a rank if and only if their words match.

    As in prefix doubling, each pass ranks wider windows by packing as many narrower ranks as fit into one integer key.
    """
    ranks = (
        TextBatch(words.spaced.data, words.bounds)
        .to_arrow()
        .dictionary_encode()
        .indices.to_numpy()
    )
    width = 1
    while width < window_words:
        rank_bits = max(1, int(ranks.max()).bit_length())
        next_width = min(window_words, width * (63 // rank_bits))
        keys = np.zeros(len(ranks) - (next_width - width), np.int64)
        for offset in [*range(0, next_width - width, width), next_width - width]:
            keys = keys << rank_bits | ranks[offset : offset + len(keys)]
        ranks = np.unique(keys, return_inverse=True)[1]
        width = next_width
    return ranks
