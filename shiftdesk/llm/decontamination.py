"""Benchmark decontamination using size-partitioned MinHash containment search.

A thirty-shingle item has near-zero Jaccard similarity to a long document that fully contains it, so sketching both
sides gives poor recall. Instead, only the items are sketched, using their k smallest shingle hashes, and containment is
estimated from the fraction of a sketch found in a document (Koslicki and Zabeti, 2019).

Items are partitioned by size (Zhu et al., "LSH Ensemble", 2016). A partition's upper size bound determines how many
shingles a matching document may be missing, and its sketches are longer than that. Any document that meets the
containment threshold therefore contains part of the sketch, so there are no false negatives. The lower size bound
prunes documents that are too short. Candidates are then verified against the actual words. Shingles shared by several
items are selected last, so a prefix common to all questions does not make a document a candidate for all of them.

Sketches are built on the executors. For a small benchmark, they are collected into one index that is shipped with the
tasks. For a larger one, they stay distributed and are joined with the documents' shingle hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm.arrays import (
    find,
    lengths_to_offsets,
    lengths_to_row_indices,
    portions,
    concat_ranges,
    runs,
)
from shiftdesk.llm.characters import (
    LETTER,
    NUMBER,
    UNSPACED_SCRIPT_RANGES,
    char_byte_offsets,
    build_char_class_table,
    decode_code_points,
)
from shiftdesk.llm.documents import document_key
from shiftdesk.llm.texts import SPACE, TextBatch, WordBatch, column, window_starts
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import prune_by_keys, with_columns_once, anti_join
from shiftdesk.session import materialize

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# Size limit for benchmark text that is indexed and shipped with the tasks. Larger benchmarks use a join.
INDEX_BYTES = 16 << 20
# Extra hashes per sketch, beyond the number of shingles that a matching document may be missing.
SKETCH_MARGIN = 3
CANDIDATE_BATCH_SIZE = 1 << 20
# Shorter items, such as "Yes", occur in too many clean documents to justify dropping them.
MIN_WORDS_TO_DROP = 3

_MATCH_ARROW_TYPE = pa.struct(
    [
        ("item_id", pa.int64()),
        ("shared_shingles", pa.int64()),
        ("item_shingles", pa.int64()),
    ]
)
_MATCHES_TYPE = (
    "array<struct<item_id: long, shared_shingles: long, item_shingles: long>>"
)
_HASHED_ITEMS_SCHEMA = "item_id long, words binary, width long, least_shingles long, may_lack long, k long, hashes array<long>"
_PROBES_SCHEMA = (
    "key struct<doc_id: long, digest: long>, shingles long, width long, hash long"
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_bytes: int = INDEX_BYTES,
) -> DataFrame:
    """Return one row per document and benchmark item (`item_id`, `text`) pair that meets `min_containment`.

    The columns are `doc_id`, `item_id`, the distinct counts `shared_shingles` and `item_shingles`, and their ratio,
    `containment`. Words are runs of letters and numbers, compared case-insensitively; in scripts without spaces, each
    character is a word. An item shorter than `shingle_words` is treated as a single shingle.

    Texts that are null or have no words never match, and texts are never truncated. Null ids are preserved, and
    duplicate rows on either side are deduplicated. Other columns are ignored, and empty input produces no rows.
    """
    shingler = Shingler(shingle_words, min_containment)
    sketches, benchmark_bytes = _build_sketches(benchmark, shingler)
    if benchmark_bytes < index_bytes:
        matches_df = ContainmentIndex(sketches.toArrow(), shingler).search(documents)
    else:
        matches_df = _match_via_join(
            documents, sketches, shingler, benchmark_bytes, index_bytes
        )
    containment = (F.col("shared_shingles") / F.col("item_shingles")).alias(
        "containment"
    )
    return matches_df.select(
        "key.doc_id", *_MATCH_ARROW_TYPE.names, containment
    ).distinct()


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    index_bytes: int = INDEX_BYTES,
    min_words: int = MIN_WORDS_TO_DROP,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Drop rows in which `find_contamination` finds an item of at least `min_words` words, preserving all columns.

    If the benchmark fits in one index, this is a filter and no text is shuffled. Texts trimmed by upstream steps may
    retain too little of an item to be detected. If `originals` with the same ids are given, a row is also dropped when
    its original matched an item and its current text still contains a shingle of that item; this requires a join.
    """
    shingler = Shingler(shingle_words, min_containment)
    sketches, benchmark_bytes = _build_sketches(benchmark, shingler)
    sketches = sketches.where(
        F.regexp_count(F.col("words").cast("string"), F.lit(" ")) >= min_words
    )
    sketches = sketches if originals is None else materialize(sketches)
    keyed_df = documents.select(document_key(), F.struct("*").alias("document"))
    if benchmark_bytes < index_bytes:
        index = ContainmentIndex(sketches.toArrow(), shingler)
        search = index.search
        clean_df = with_columns_once(
            keyed_df, matches=index.matches(F.col("document.text"))
        ).where(F.size("matches") == 0)
    else:
        search = partial(
            _match_via_join,
            sketches=sketches,
            shingler=shingler,
            size=benchmark_bytes,
            index_bytes=index_bytes,
        )
        clean_df = anti_join(keyed_df, search(documents), ["key"])
    if originals is not None:
        clean_df = anti_join(
            clean_df,
            _find_residual_contamination(
                documents, search(originals), sketches, shingler
            ),
            ["key"],
        )
    return clean_df.select("document.*")


class Shingler:
    """Executor-side logic for splitting texts into words, hashing items and verifying candidates."""

    def __init__(self, shingle_words: int, min_containment: float):
        if shingle_words < 1 or not 0 < min_containment <= 1:
            raise ValueError(
                "A shingle needs a word, and the containment must be above 0 and at most 1."
            )
        self._is_word = np.isin(build_char_class_table(), (LETTER, NUMBER))
        self._unspaced_bounds = np.ravel(
            [(first, last + 1) for first, last in UNSPACED_SCRIPT_RANGES]
        )
        self._shingle_words = shingle_words
        self._min_containment = min_containment

    def words(self, texts: pa.Array | pa.ChunkedArray) -> WordBatch:
        """Split texts into case-folded alphanumeric words. In unspaced scripts, each character is a word."""
        folded = TextBatch.of(
            pa.array(
                [text.casefold() for text in texts.cast(pa.string()).to_pylist()],
                pa.string(),
            )
        )
        data = (
            np.where(self._is_word[:256], np.arange(256), SPACE)
            .astype(np.uint8)
            .take(folded.data)
        )
        non_ascii_pos = np.flatnonzero(folded.data >= 0x80)
        non_ascii_bytes = folded.data[non_ascii_pos]
        char_indices = np.cumsum(non_ascii_bytes >= 0xC0) - 1
        code_points = decode_code_points(non_ascii_bytes)
        data[non_ascii_pos] = np.where(
            self._is_word[code_points][char_indices], non_ascii_bytes, SPACE
        )
        if code_points.max(initial=0) < self._unspaced_bounds[0]:
            return WordBatch(TextBatch(data, folded.offsets))
        unspaced = np.flatnonzero(
            np.searchsorted(self._unspaced_bounds, code_points, "right") % 2
        )
        starts = char_byte_offsets(non_ascii_bytes)
        space_pos = np.column_stack(
            [
                non_ascii_pos[starts[unspaced]],
                non_ascii_pos[starts[unspaced + 1] - 1] + 1,
            ]
        ).ravel()
        return WordBatch(
            TextBatch(
                np.insert(data, space_pos, SPACE),
                folded.offsets + np.searchsorted(space_pos, folded.offsets),
            )
        )

    def overlaps(self, texts: pa.Array, items: pa.Array) -> pa.Array:
        """Return whether each text shares a shingle with the item in the same row, given as normalized words."""
        has_overlap = []
        for rows, sub_batch in TextBatch.of(texts).portions():
            for text, item in zip(
                self.words(sub_batch.to_arrow()).spaced.to_arrow(), items[rows]
            ):
                text_words = text.as_py().split()
                item_words = item.as_py().split()
                width = min(len(item_words), self._shingle_words)
                has_overlap.append(
                    not set(_iter_shingles(item_words, width)).isdisjoint(
                        _iter_shingles(text_words, width)
                    )
                )
        return pa.array(has_overlap, pa.bool_())

    def hash_items(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Hash the shingles of each item that has words, yielding one row per item.

        `width` and `least_shingles` identify the item's size partition, which determines `k`.
        """
        for batch in batches:
            for rows, texts in TextBatch.of(batch["text"]).portions():
                yield from self._hash_items(
                    batch["item_id"][rows], self.words(texts.to_arrow())
                )

    def verify(
        self, words: WordBatch, candidates: Iterable[Sequence[tuple[int, bytes]]]
    ) -> pa.ListArray:
        """Return the confirmed matches among each text's candidates, given as (item id, words) pairs."""
        text_candidates = zip(words.spaced.to_arrow(), candidates)
        matches = [
            list(self._verify(text.as_py().split(), items)) if items else []
            for text, items in text_candidates
        ]
        return pa.array(matches, pa.list_(_MATCH_ARROW_TYPE))

    def _hash_items(self, ids: pa.Array, words: WordBatch) -> Iterator[pa.RecordBatch]:
        widths = np.minimum(words.lengths, self._shingle_words)
        for width in np.unique(widths[widths > 0]).tolist():
            item_indices = np.flatnonzero(widths == width)
            counts = words.lengths[item_indices] - width + 1
            hashes = words.gram_hashes(width)[
                concat_ranges(words.offsets[item_indices], counts)
            ].view(np.int64)
            row_indices, hashes = _distinct_pairs(
                lengths_to_row_indices(counts), hashes
            )
            sizes = runs(row_indices)[1]
            # Partition bounds are consecutive powers of two, so tasks can assign partitions without coordination.
            lower_bounds = 1 << np.log2(sizes).astype(np.int64)
            yield pa.record_batch(
                {
                    "item_id": ids.take(item_indices),
                    "words": words.spaced.to_arrow().take(item_indices),
                    "width": widths[item_indices],
                    "least_shingles": lower_bounds - self._may_lack(lower_bounds),
                    "may_lack": self._may_lack(sizes),
                    "k": self._may_lack(2 * lower_bounds - 1) + SKETCH_MARGIN,
                    "hashes": pa.ListArray.from_arrays(
                        lengths_to_offsets(sizes), hashes
                    ),
                }
            )

    def _verify(
        self, words: Sequence[bytes], items: Sequence[tuple[int, bytes]]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the matching candidates with exact shingle counts, scanning the text once per shingle width."""
        item_words = (text.split() for _, text in items)
        item_shingles = [
            set(_iter_shingles(tokens, min(len(tokens), self._shingle_words)))
            for tokens in item_words
        ]
        all_shingles = set().union(*item_shingles)
        found_shingles = set()
        for width in {len(shingle) for shingle in all_shingles}:
            found_shingles |= all_shingles.intersection(_iter_shingles(words, width))
        for (item_id, _), shingles in zip(items, item_shingles):
            if len(shingles - found_shingles) <= self._may_lack(len(shingles)):
                yield item_id, len(shingles & found_shingles), len(shingles)

    def _may_lack(self, num_shingles: np.ndarray | int) -> np.ndarray:
        # Round before ceil so that floating-point error cannot push a product like 0.8 * 35 just above an integer.
        return num_shingles - np.ceil(
            np.round(self._min_containment * num_shingles, 9)
        ).astype(np.int64)


@dataclass(frozen=True)
class SizePartition:
    """An inverted index over the sketches of similarly sized items: sorted hashes and their item indices."""

    width: int
    least_shingles: int
    hashes: np.ndarray
    items: np.ndarray
    hits_needed: np.ndarray

    @staticmethod
    def of(sketches: pa.Table, width: int, least_shingles: int) -> SizePartition:
        """Build one partition from the sketch table. Items are identified by row index."""
        in_partition = (column(sketches, "width") == width) & (
            column(sketches, "least_shingles") == least_shingles
        )
        hash_lists = sketches["sketch"].filter(in_partition)
        hashes = pc.list_flatten(hash_lists).to_numpy()
        order = np.argsort(hashes)
        items = np.repeat(
            np.flatnonzero(in_partition), pc.list_value_length(hash_lists).to_numpy()
        )[order]
        return SizePartition(
            width,
            least_shingles,
            hashes[order],
            items,
            column(sketches, "hits_needed")[items],
        )

    def candidates(
        self, text_indices: np.ndarray, hashes: np.ndarray, shingle_counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, item) index pairs with enough hits. Input (text, hash) pairs must be distinct and sorted by text."""
        is_eligible = shingle_counts[text_indices] >= self.least_shingles
        matched, starts = find(self.hashes, hashes[is_eligible])
        text_indices = text_indices[is_eligible][matched]
        counts = np.searchsorted(self.hashes, self.hashes[starts], "right") - starts
        bounds = np.append(runs(text_indices)[0], len(text_indices))
        for text_slice in portions(
            np.add.reduceat(counts, bounds[:-1]), CANDIDATE_BATCH_SIZE
        ):
            hit_slice = slice(bounds[text_slice.start], bounds[text_slice.stop])
            entries = concat_ranges(starts[hit_slice], counts[hit_slice])
            pairs = (
                np.repeat(text_indices[hit_slice], counts[hit_slice]) << 32
                | self.items[entries]
            )
            pairs, first_indices, hits = np.unique(
                pairs, return_index=True, return_counts=True
            )
            yield from (
                divmod(pair, 1 << 32)
                for pair in pairs[
                    hits >= self.hits_needed[entries[first_indices]]
                ].tolist()
            )


class ContainmentIndex:
    """An in-memory index of benchmark sketches, small enough to be serialized with the tasks."""

    def __init__(self, sketches: pa.Table, shingler: Shingler):
        self._shingler = shingler
        self._ids = sketches["item_id"].to_pylist()
        self._texts = sketches["words"].combine_chunks()
        partition_keys = (
            sketches.group_by(["width", "least_shingles"]).aggregate([]).to_pylist()
        )
        self.partitions = [SizePartition.of(sketches, **key) for key in partition_keys]
        num_entries = sum(len(partition.hashes) for partition in self.partitions)
        # Single-hash Bloom filter: one lookup rejects most shingles that are not in any sketch.
        self._sketched = np.zeros(max(1 << 20, 8 << num_entries.bit_length()), bool)
        for partition in self.partitions:
            self._sketched[self._slots(partition.hashes)] = True

    def search(self, documents: DataFrame) -> DataFrame:
        """Return one row per match, with the document's `key`."""
        return documents.select(document_key(), F.inline(self.matches(F.col("text"))))

    def matches(self, text: Column) -> Column:
        """Return the items contained in a text, as an array of (`item_id`, `shared_shingles`, `item_shingles`)."""

        @F.arrow_udf(_MATCHES_TYPE)
        def contained_items(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    self._search(sub_batch.to_arrow())
                    for _, sub_batch in TextBatch.of(texts).portions()
                ]
            )

        return contained_items(_to_valid_utf8(text))

    def _search(self, texts: pa.Array) -> pa.ListArray:
        words = self._shingler.words(texts)
        candidates = [[] for _ in range(len(texts))]
        for width in {partition.width for partition in self.partitions}:
            text_indices, hashes, shingle_counts = _prefilter_shingles(
                words, width, lambda hashes: self._sketched[self._slots(hashes)]
            )
            for partition in (
                partition for partition in self.partitions if partition.width == width
            ):
                for row, item in partition.candidates(
                    text_indices, hashes, shingle_counts
                ):
                    candidates[row].append(item)
        items = (
            [(self._ids[item], self._texts[item].as_py()) for item in sorted(row_items)]
            for row_items in candidates
        )
        return self._shingler.verify(words, items)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return hashes & len(self._sketched) - 1


def _build_sketches(benchmark: DataFrame, shingler: Shingler) -> tuple[DataFrame, int]:
    """Return the sketches of the deduplicated benchmark items, and the total size of those items in bytes."""
    items_df = benchmark.select(
        F.col("item_id").cast("long"), _to_valid_utf8(F.col("text")).alias("text")
    )
    items_df = items_df.dropna(subset="text").distinct()
    benchmark_bytes = items_df.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    hashed_df = items_df.mapInArrow(
        shingler.hash_items, _HASHED_ITEMS_SCHEMA
    ).withColumn("item", F.monotonically_increasing_id())
    hashed_df = materialize(hashed_df)
    shingles_df = hashed_df.select("item", F.explode("hashes").alias("hash"))
    shared_counts_df = join_lookup(
        shingles_df, shingles_df.groupBy("hash").count().where("count > 1"), "hash"
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "hash")))["hash"]
    shared_df = shared_counts_df.groupBy("item").agg(rarest_first.alias("shared"))
    # Pad a sketch with shared shingles only as far as needed to guarantee one hit for every true match.
    shared_hashes = F.coalesce("shared", F.array())
    min_sketch_size = F.col("may_lack") + 1
    unique_hashes = F.slice(F.array_except("hashes", shared_hashes), 1, F.col("k"))
    sketch = F.concat(
        unique_hashes,
        F.slice(
            shared_hashes,
            1,
            F.greatest(min_sketch_size - F.size(unique_hashes), F.lit(0)),
        ),
    )
    sketches = hashed_df.join(shared_df, "item", "left").withColumn("sketch", sketch)
    hits_needed = (F.size("sketch") - F.col("may_lack")).alias("hits_needed")
    return (
        sketches.select(
            "item", "item_id", "words", "width", "least_shingles", "sketch", hits_needed
        ),
        benchmark_bytes,
    )


def _find_residual_contamination(
    documents: DataFrame,
    original_matches: DataFrame,
    sketches: DataFrame,
    shingler: Shingler,
) -> DataFrame:
    """Return the `key` of each document that still contains a shingle of an item that its original matched."""

    @F.arrow_udf("boolean")
    def overlaps(texts: pa.Array, items: pa.Array) -> pa.Array:
        return shingler.overlaps(texts, items)

    # Wrap item_id in a struct to make the join key null-safe.
    matches_df = materialize(
        original_matches.select(
            "key.doc_id", F.struct("item_id").alias("named")
        ).distinct()
    )
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        document_key(),
        _to_valid_utf8(F.col("text")).alias("text"),
    )
    items_df = sketches.select(F.struct("item_id").alias("named"), "words")
    candidates_df = join_lookup(
        prune_by_keys(texts_df, matches_df, "doc_id"),
        join_lookup(matches_df, items_df, "named"),
        "doc_id",
    )
    return materialize(
        candidates_df.select("key", overlaps("text", "words").alias("overlaps"))
    ).where("overlaps")


def _match_via_join(
    documents: DataFrame,
    sketches: DataFrame,
    shingler: Shingler,
    size: int,
    index_bytes: int,
) -> DataFrame:
    """Return the matches for each document `key`. Documents are scanned twice, regardless of benchmark `size`."""

    @F.arrow_udf(_MATCHES_TYPE)
    def verify_candidates(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        matches = []
        for rows, sub_batch in TextBatch.of(texts).portions():
            items = (
                [(item["item_id"], item["words"]) for item in row_items.as_py()]
                for row_items in candidates[rows]
            )
            matches.append(shingler.verify(shingler.words(sub_batch.to_arrow()), items))
        return pa.concat_arrays(matches)

    sketches = materialize(sketches)
    entries_df = sketches.select(
        "item",
        "width",
        "least_shingles",
        "hits_needed",
        F.explode("sketch").alias("hash"),
    )
    texts_df = documents.select(
        document_key(), _to_valid_utf8(F.col("text")).alias("text")
    )
    candidates_df = (
        join_lookup(
            _build_probes(texts_df, entries_df, shingler, index_bytes),
            entries_df,
            ["width", "hash"],
        )
        .where(F.col("shingles") >= F.col("least_shingles"))
        .groupBy("key", "item", "hits_needed")
        .count()
        .where(F.col("count") >= F.col("hits_needed"))
        .transform(join_lookup, sketches.select("item", "item_id", "words"), "item")
        # Bucket candidates to cap rows at about `index_bytes`, even if a document contains the whole benchmark.
        .groupBy("key", F.pmod(F.xxhash64("item"), F.lit(size // index_bytes + 1)))
        .agg(F.collect_list(F.struct("item_id", "words")).alias("items"))
    )
    return join_lookup(texts_df, candidates_df, "key").select(
        "key", F.inline(verify_candidates("text", "items"))
    )


def _build_probes(
    texts_df: DataFrame, entries_df: DataFrame, shingler: Shingler, filter_bytes: int
) -> DataFrame:
    """Return each text's distinct shingle hashes, prefiltered by a fixed-size Bloom filter of the sketch hashes."""
    widths = entries_df.agg(F.collect_set("width")).first()[0]
    bitset = np.zeros(filter_bytes // 8 + 1, np.int64)
    cell = F.pmod(F.shiftright("hash", 6), F.lit(len(bitset))).alias("cell")
    cells = (
        entries_df.groupBy(cell)
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63)))").alias("bits"))
        .toArrow()
    )
    bitset[column(cells, "cell")] = column(cells, "bits")

    def might_contain(hashes: np.ndarray) -> np.ndarray:
        return (bitset[(hashes >> 6) % len(bitset)] >> (hashes & 63) & 1).astype(bool)

    def generate_probes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, sub_batch in TextBatch.of(batch["text"]).portions():
                words = shingler.words(sub_batch.to_arrow())
                for width in widths:
                    text_indices, hashes, shingle_counts = _prefilter_shingles(
                        words, width, might_contain
                    )
                    columns = [
                        batch["key"][rows].take(text_indices),
                        shingle_counts[text_indices],
                        np.full(len(text_indices), width),
                        hashes,
                    ]
                    yield pa.record_batch(columns, ["key", "shingles", "width", "hash"])

    return texts_df.mapInArrow(generate_probes, _PROBES_SCHEMA)


def _prefilter_shingles(
    words: WordBatch, width: int, might_contain: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, shingle hash) pairs that pass `might_contain`, and each text's shingle count."""
    starts, shingle_counts = window_starts(words, width)
    hashes = words.gram_hashes(width)[starts].view(np.int64)
    mask = might_contain(hashes)
    return (
        *_distinct_pairs(lengths_to_row_indices(shingle_counts)[mask], hashes[mask]),
        shingle_counts,
    )


def _distinct_pairs(
    text_indices: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate (text index, hash) pairs and sort them by text index, then hash."""
    order = np.lexsort((hashes, text_indices))
    distinct_indices = order[runs(text_indices[order], hashes[order])[0]]
    return text_indices[distinct_indices], hashes[distinct_indices]


def _to_valid_utf8(text: Column) -> Column:
    return F.make_valid_utf8(text.cast("string"))


def _iter_shingles(words: Sequence[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[start:] for start in range(width)))
