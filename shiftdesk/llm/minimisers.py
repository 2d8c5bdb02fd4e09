"""Co-locate identical windows of a corpus without shuffling every window.

A window's minimiser is its short substring with the smallest hash, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser, and each such run (a super-k-mer) is shuffled to the minimiser's bucket
as one packed string (Li et al., "Memory Efficient Minimum Substring Partitioning", 2013). Hashes are used only for
partitioning: equality is always checked on the text itself, within the bucket.

1. Documents are shuffled once into blocks of a few megabytes. All later steps reuse that shuffle.
2. Minimisers are counted per block, then aggregated to find those that occur more than once in the corpus. The rest
   cannot belong to a duplicate window, so their text is not shuffled again. A hot minimiser costs one record per block.
3. The remaining super-k-mers are shuffled to their buckets. Oversized buckets are salted into parts. Each part is
   processed independently and also forwards its first copy of each window to a second pass, keyed by the whole window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shiftdesk.llm.arrays import (
    find,
    merge_spans,
    mix64,
    lengths_to_offsets,
    lengths_to_row_indices,
    portions,
    concat_ranges,
    runs,
    sliding_window_argmin,
)
from shiftdesk.llm.documents import select_id_and_text
from shiftdesk.llm.exchange import pack_records, unpack_field, rebatch_by_key
from shiftdesk.llm.texts import TextBatch, WordBatch, column, window_starts
from shiftdesk.operators.relational import semi_join
from shiftdesk.session import materialize

BLOCK_BYTES = 1 << 21
# Maximum number of super-k-mers per minimiser before its bucket is split.
BUCKET_LIMIT = 1 << 14
# Small buckets are batched together, up to this many bytes.
BUCKET_BATCH_BYTES = 1 << 20
WINDOW_BATCH_SIZE = 1 << 16

FRAGMENTS_SCHEMA = (
    "bucket long, doc_id long, start long, packed binary, is_part boolean"
)
SPANS_SCHEMA = "doc_id long, start long, length long"

BucketProcessor = Callable[[pa.Table], Iterable[pa.RecordBatch]]

_SUPER_KMER_DTYPE = np.dtype(
    [
        ("start", "i8"),
        ("windows", "i8"),
        ("minimiser", "u8"),
        ("before", "u8"),
        ("count", "u4"),
    ]
)
# Marks a preceding minimiser that is missing or differs between occurrences.
_MIXED_SENTINEL = np.uint64(0)


@dataclass(frozen=True)
class WindowConfig:
    """Settings for how windows are defined and partitioned.

    With `chained`, a super-k-mer is merged with its predecessor if its minimiser always follows the same minimiser.
    Identical windows are still co-located, and long duplicates are shuffled as fewer fragments.
    """

    symbols_of: Callable[[pa.Array | pa.ChunkedArray], TextBatch | WordBatch]
    length: int
    minimiser_length: int
    chained: bool = False
    bucket_limit: int = BUCKET_LIMIT

    def __post_init__(self):
        if not 1 <= self.minimiser_length <= self.length:
            raise ValueError(
                "A window must hold at least one symbol, and its minimiser."
            )


class WindowedCorpus:
    """A corpus partitioned into blocks for finding duplicate windows and removing spans."""

    def __init__(self, documents: DataFrame, config: WindowConfig):
        texts_df = select_id_and_text(documents)
        # Add per-row overhead, since even an empty text needs space for its id and offsets.
        total_bytes = texts_df.agg(F.sum(F.octet_length("text") + 32)).first()[0] or 0
        self._block_count = max(
            total_bytes // BLOCK_BYTES + 1,
            documents.sparkSession.sparkContext.defaultParallelism,
        )
        self._windows = config
        # Rows with a null id are partitioned by the hash of their text.
        self._blocks = self._by_block(
            texts_df, F.coalesce("doc_id", F.xxhash64("text"))
        )

    def examine(self, processor: BucketProcessor, schema: str) -> DataFrame:
        """Apply `processor` to tables of fragments (`doc_id`, `start`, `packed`) and return the combined output.

        Every window with an earlier copy shares at least one table with an earlier copy, and the earliest copy
        shares a table with a later one. No table contains the same document position twice.
        """
        config = self._windows

        def deduplicate_parts(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in rebatch_by_key(
                (batch.filter(batch["is_part"]) for batch in batches),
                "bucket",
                "packed",
                0,
            ):
                yield from _deduplicate_windows(part, config)

        first_pass = partition_by_bucket(self._fragments())
        deduped_df = first_pass.mapInArrow(
            deduplicate_parts, "doc_id long, start long, packed binary"
        )
        second_pass = partition_by_bucket(
            deduped_df.withColumn("bucket", F.xxhash64("packed"))
        )
        return process_buckets(first_pass, processor, schema).union(
            process_buckets(second_pass, processor, schema)
        )

    def copies_in_parts(self, digests_df: DataFrame) -> DataFrame:
        """Return `SPANS_SCHEMA` rows for all windows in split buckets whose `digest` (XXH64) is in `digests_df`.

        `examine` never puts all of these copies in one table. Each part receives only the requested windows that it
        contains.
        """
        config = self._windows
        parts = materialize(self._fragments().where("is_part")).groupBy("bucket")

        def get_distinct_windows(part: pa.Table) -> pa.Table:
            packed = pa.Table.from_batches(_deduplicate_windows(part, config))["packed"]
            return pa.table(
                {"bucket": pa.repeat(part["bucket"][0], len(packed)), "packed": packed}
            )

        def find_copies(part: pa.Table, requested: pa.Table) -> pa.Table:
            exploded = _explode_windows(part, config)
            matches = pa.concat_tables(
                batch.filter(pc.is_in(batch["packed"], requested["packed"]))
                for batch in exploded
            )
            return matches.drop_columns("packed").append_column(
                "length", pa.repeat(config.length, len(matches))
            )

        windows_df = parts.applyInArrow(
            get_distinct_windows, "bucket long, packed binary"
        )
        windows_df = semi_join(
            windows_df.withColumn("digest", F.xxhash64("packed")),
            digests_df,
            ["digest"],
        )
        return parts.cogroup(windows_df.groupBy("bucket")).applyInArrow(
            find_copies, SPANS_SCHEMA
        )

    def without(self, spans: DataFrame) -> DataFrame:
        """Remove possibly overlapping spans (`doc_id`, `start`, `length`) from their documents.

        Returns each document's `doc_id`, its `size` in symbols, the merged `removed` spans, and the `kept` bytes.
        """
        config = self._windows
        return self._blocks.cogroup(
            self._by_block(spans, F.col("doc_id"))
        ).applyInArrow(
            lambda rows, block_spans: _Block(rows, config).without(block_spans),
            "doc_id long, size long, removed array<struct<start: long, length: long>>, kept binary",
        )

    def suffixes(self, spans: DataFrame, limit: int | None = None) -> DataFrame:
        """Extract the suffix from each distinct span start to the end of the merged span that contains it.

        Returns `doc_id`, `start`, `length`, the preceding symbol (`before`, empty if there is none) and the first
        `limit` symbols (`packed`).
        """
        config = self._windows
        return self._blocks.cogroup(
            self._by_block(spans, F.col("doc_id"))
        ).applyInArrow(
            lambda rows, block_spans: _Block(rows, config).suffixes(block_spans, limit),
            f"{SPANS_SCHEMA}, before binary, packed binary",
        )

    def _by_block(self, df: DataFrame, key: Column) -> GroupedData:
        return df.withColumn(
            "block", F.pmod(F.xxhash64(key), F.lit(self._block_count))
        ).groupBy("block")

    def _fragments(self) -> DataFrame:
        config = self._windows
        num_shards = self._block_count
        counts_df = self._blocks.applyInArrow(
            lambda rows: _Block(rows, config).tally(num_shards),
            "shard long, minimiser binary, before binary, count binary, block long",
        )
        repeated_df = counts_df.groupBy("shard").applyInArrow(
            lambda rows: _find_repeated_minimisers(rows, config.bucket_limit),
            "block long, minimiser binary, parts binary",
        )
        return self._blocks.cogroup(repeated_df.groupBy("block")).applyInArrow(
            lambda rows, repeated: _Block(rows, config).fragments(repeated),
            FRAGMENTS_SCHEMA,
        )


def partition_by_bucket(fragments: DataFrame) -> DataFrame:
    """Repartition and sort fragments by `bucket` so that each bucket's rows are contiguous."""
    return fragments.repartition("bucket").sortWithinPartitions("bucket")


def process_buckets(
    buckets: DataFrame, processor: BucketProcessor, schema: str
) -> DataFrame:
    """Apply `processor` to the output of `partition_by_bucket`, one large bucket or several small ones at a time."""

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for fragments in rebatch_by_key(
            batches, "bucket", "packed", BUCKET_BATCH_BYTES
        ):
            yield from processor(fragments)

    return buckets.mapInArrow(process_partition, schema)


def sort_by_corpus_order(fragments: pa.Table) -> pa.Table:
    """Sort fragments so that their windows appear in corpus order."""
    return fragments.sort_by([("doc_id", "ascending"), ("start", "ascending")])


def to_corpus_spans(
    fragments: pa.Table, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.RecordBatch:
    """Convert spans over fragments concatenated at `offsets` into merged, document-relative `SPANS_SCHEMA` rows."""
    fragment_idx, starts, ends = _merge_within_texts(offsets, starts, ends)
    doc_starts = (
        column(fragments, "start")[fragment_idx] + starts - offsets[fragment_idx]
    )
    return pa.record_batch(
        {
            "doc_id": column(fragments, "doc_id")[fragment_idx],
            "start": doc_starts,
            "length": ends - starts,
        }
    )


class _Block:
    """The deduplicated rows of one block, in a deterministic order.

    Positions are relative to the start of a document. If different texts share an id, positions continue across them.
    """

    def __init__(self, rows: pa.Table, config: WindowConfig):
        if pc.count_distinct(rows["doc_id"]).as_py() < len(rows):
            rows = rows.group_by(rows.column_names, use_threads=False).aggregate([])
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.ids = self.rows["doc_id"].drop_null().to_numpy()
        self.symbols = config.symbols_of(self.rows["text"])
        self.windows = config

    def tally(self, num_shards: int) -> pa.Table:
        """Return each distinct minimiser with its count and predecessor, packed by shard for global aggregation."""
        super_kmers = self._super_kmers()
        order = np.argsort(super_kmers["minimiser"])
        starts, _ = runs(super_kmers["minimiser"][order])
        minimiser = super_kmers["minimiser"][order[starts]]
        previous = _common_value_per_group(super_kmers["before"][order], starts)
        count = np.add.reduceat(super_kmers["count"][order], starts, dtype=np.uint32)
        packed = pack_records(
            "shard",
            mix64(minimiser) % np.uint64(num_shards),
            minimiser=minimiser,
            before=previous,
            count=count,
        )
        return packed.append_column(
            "block", pa.repeat(self.rows["block"][0], len(packed))
        )

    def fragments(self, repeated: pa.Table) -> pa.Table:
        """Return `FRAGMENTS_SCHEMA` rows for the super-k-mers whose minimisers are listed in `repeated`."""
        minimisers = unpack_field(repeated, "minimiser", np.uint64)
        order = np.argsort(minimisers)
        super_kmers = self._super_kmers()
        matched, lookup_idx = find(minimisers[order], super_kmers["minimiser"])
        super_kmers = super_kmers[matched]
        num_parts = unpack_field(repeated, "parts", np.uint32)[order[lookup_idx]]
        chain_heads = np.flatnonzero(num_parts)
        starts = super_kmers["start"][chain_heads]
        num_parts = num_parts[chain_heads]
        ends = (
            starts
            + np.add.reduceat(super_kmers["windows"], chain_heads)
            + self.windows.length
            - 1
        )
        ids = self.ids[np.searchsorted(self.symbols.offsets, starts, "right") - 1]
        doc_starts = starts - self._origins(ids)
        bucket = (
            super_kmers["minimiser"][chain_heads]
            + mix64(mix64(ids) + doc_starts.view(np.uint64)) % num_parts
        )
        packed = pa.array(self.symbols.cut(starts, ends), pa.binary())
        return pa.table(
            {
                "bucket": bucket.view(np.int64),
                "doc_id": ids,
                "start": doc_starts,
                "packed": packed,
                "is_part": num_parts > 1,
            }
        )

    def without(self, spans: pa.Table) -> pa.Table:
        """Compute the output of `WindowedCorpus.without` for this block."""
        offsets = self.symbols.offsets
        starts = self._origins(column(spans, "doc_id")) + column(spans, "start")
        text_idx, starts, ends = _merge_within_texts(
            offsets, starts, starts + column(spans, "length")
        )
        removed = pa.StructArray.from_arrays(
            [starts - offsets[text_idx], ends - starts], ["start", "length"]
        )
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "size": self.symbols.lengths,
                "removed": pa.ListArray.from_arrays(
                    np.searchsorted(text_idx, np.arange(len(offsets))), removed
                ),
                "kept": self.symbols.without(starts, ends).to_arrow(),
            }
        )

    def suffixes(self, spans: pa.Table, limit: int | None) -> pa.Table:
        """Compute the output of `WindowedCorpus.suffixes` for this block."""
        offsets = self.symbols.offsets
        starts = self._origins(column(spans, "doc_id")) + column(spans, "start")
        text_idx, run_starts, run_ends = _merge_within_texts(
            offsets, starts, starts + column(spans, "length")
        )
        starts = np.unique(starts)
        run_idx = np.searchsorted(run_starts, starts, "right") - 1
        ids = self.ids[text_idx[run_idx]]
        lengths = run_ends[run_idx] - starts
        return pa.table(
            {
                "doc_id": ids,
                "start": starts - self._origins(ids),
                "length": lengths,
                "before": pa.array(
                    self.symbols.cut(
                        np.maximum(starts - 1, offsets[text_idx[run_idx]]), starts
                    ),
                    pa.binary(),
                ),
                "packed": pa.array(
                    self.symbols.cut(starts, starts + lengths.clip(max=limit)),
                    pa.binary(),
                ),
            }
        )

    def _origins(self, ids: np.ndarray) -> np.ndarray:
        return self.symbols.offsets[np.searchsorted(self.ids, ids)]

    def _super_kmers(self) -> np.ndarray:
        """Return the super-k-mers of all documents with an id, in order. Very long documents are processed in chunks."""
        counts = np.maximum(
            self.symbols.lengths[: len(self.ids)] - self.windows.length + 1, 0
        )
        num_chunks = -(-counts // WINDOW_BATCH_SIZE)
        text_idx = lengths_to_row_indices(num_chunks)
        chunk_offsets = concat_ranges(0, num_chunks) * WINDOW_BATCH_SIZE
        starts = self.symbols.offsets[text_idx] + chunk_offsets
        sizes = np.minimum(counts[text_idx] - chunk_offsets, WINDOW_BATCH_SIZE)
        super_kmers = (
            self._group(concat_ranges(starts[batch], sizes[batch]))
            for batch in portions(sizes, WINDOW_BATCH_SIZE)
        )
        return np.concatenate([np.zeros(0, _SUPER_KMER_DTYPE), *super_kmers])

    def _group(self, starts: np.ndarray) -> np.ndarray:
        """Group the windows at the given start positions into super-k-mers."""
        config = self.windows
        grams_per_window = config.length - config.minimiser_length + 1
        hashes = self.symbols.gram_hashes(
            config.minimiser_length, starts[0], starts[-1] + config.length
        )
        min_positions = sliding_window_argmin(hashes, grams_per_window)[
            starts - starts[0]
        ]
        run_starts, sizes = runs(min_positions)
        starts = starts[run_starts]
        minimisers = hashes[min_positions[run_starts]]
        text_idx = np.searchsorted(self.symbols.offsets, starts, "right") - 1
        # In periodic text, every window has the same minimiser at a new position; keep those windows in one group.
        run_starts, occurrences = runs(
            minimisers,
            text_idx,
            (starts - self.symbols.offsets[text_idx]) // grams_per_window,
        )
        super_kmers = np.zeros(len(run_starts), _SUPER_KMER_DTYPE)
        super_kmers["start"], super_kmers["minimiser"] = (
            starts[run_starts],
            minimisers[run_starts],
        )
        super_kmers["windows"], super_kmers["count"] = np.add.reduceat(
            sizes, run_starts
        ), np.minimum(occurrences, 2)
        if config.chained:
            can_chain = (np.diff(text_idx[run_starts]) == 0) & (occurrences[1:] == 1)
            super_kmers["before"][1:] = np.where(
                can_chain, super_kmers["minimiser"][:-1], _MIXED_SENTINEL
            )
        return super_kmers


def _find_repeated_minimisers(block_counts: pa.Table, bucket_limit: int) -> pa.Table:
    """Return each block's repeated minimisers and the number of parts their buckets are split into.

    A part count of zero means the super-k-mer is chained to its predecessor.
    """
    minimisers = unpack_field(block_counts, "minimiser", np.uint64)
    blocks = np.repeat(
        column(block_counts, "block"),
        pc.binary_length(block_counts["minimiser"]).to_numpy() // 8,
    )
    order = np.argsort(minimisers)
    starts, sizes = runs(minimisers[order])
    count = np.add.reduceat(
        unpack_field(block_counts, "count", np.uint32)[order], starts, dtype=np.int64
    )
    # Chains with more copies are split more often, so that all copies of a fragment still fit in one bucket.
    should_split = (minimisers[order[starts]] % np.uint64(bucket_limit)).view(
        np.int64
    ) < count
    is_chain_head = should_split | (
        _common_value_per_group(
            unpack_field(block_counts, "before", np.uint64)[order], starts
        )
        == _MIXED_SENTINEL
    )
    num_parts = np.where(is_chain_head, -(-count // bucket_limit), 0).astype(np.uint32)
    repeated_idx = order[np.repeat(count > 1, sizes)]
    return pack_records(
        "block",
        blocks[repeated_idx],
        minimiser=minimisers[repeated_idx],
        parts=np.repeat(num_parts, sizes * (count > 1)),
    )


def _common_value_per_group(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    group_min = np.minimum.reduceat(values, starts)
    return np.where(
        group_min == np.maximum.reduceat(values, starts), group_min, _MIXED_SENTINEL
    )


def _deduplicate_windows(
    part: pa.Table, config: WindowConfig
) -> Iterator[pa.RecordBatch]:
    """Yield one fragment per window in a bucket part, keeping first copies. Duplicates may remain across batches."""
    for exploded in _explode_windows(
        _deduplicate_fragments(sort_by_corpus_order(part)), config
    ):
        yield from _deduplicate_fragments(exploded).to_batches()


def _explode_windows(part: pa.Table, config: WindowConfig) -> Iterator[pa.Table]:
    """Explode fragments into one row per window, yielding batches of bounded size."""
    for batch in portions(
        config.symbols_of(part["packed"]).lengths - config.length + 1, WINDOW_BATCH_SIZE
    ):
        fragments = part[batch]
        symbols = config.symbols_of(fragments["packed"])
        starts, counts = window_starts(symbols, config.length)
        exploded = {
            "doc_id": np.repeat(column(fragments, "doc_id"), counts),
            "start": concat_ranges(column(fragments, "start"), counts),
            "packed": pa.array(
                symbols.cut(starts, starts + config.length), pa.binary()
            ),
        }
        yield pa.table(exploded)


def _deduplicate_fragments(fragments: pa.Table) -> pa.Table:
    codes = fragments["packed"].combine_chunks().dictionary_encode().indices.to_numpy()
    return fragments.take(np.sort(np.unique(codes, return_index=True)[1]))


def _merge_within_texts(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the text index, start and end of each merged span. Texts are padded so spans never merge across them."""
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    starts, ends = merge_spans(starts + text_idx, ends + text_idx)
    text_idx = (
        np.searchsorted(lengths_to_offsets(np.diff(offsets) + 1), starts, "right") - 1
    )
    return text_idx, starts - text_idx, ends - text_idx
