"""Multi-pattern substring matching: find the first listed fragment that a text contains, for lists of any size.

A short list is inlined as column expressions. A longer one is compiled into an Aho-Corasick automaton, which finds all
fragments in one pass over a text, regardless of their number and length. A list too large for one automaton is
sharded; each distinct text is then scanned once per shard, and the highest-precedence match across shards is kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from operator import itemgetter

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from shiftdesk.functions.numbers import total
from shiftdesk.operators.joins import join_lookup
from shiftdesk.operators.relational import with_columns_once
from shiftdesk.session import materialize, register_pickle_by_value

# Maximum number of fragments to inline as literals in the query plan.
MAX_INLINE_FRAGMENTS = 200
# Characters per automaton (about 60 bytes each), and bytes of text scanned per task.
SHARD_CHARACTERS = 1 << 20
BLOCK_BYTES = 32 << 20


def with_first_fragment(
    rows: DataFrame,
    text: Column,
    fragments: DataFrame,
    name: str,
    inline_limit: int = MAX_INLINE_FRAGMENTS,
    shard_characters: int = SHARD_CHARACTERS,
) -> DataFrame:
    """Add column `name` with the lowest-`seq` `entry` of `fragments` that the text contains, or null if none match.

    Matching is case-sensitive, and an empty entry matches every non-null text. `rows` is not shuffled as long as the
    fragments fit in one automaton.
    """
    fragments = fragments.where(F.col("entry").isNotNull()).select("seq", "entry")
    head_rows = fragments.limit(inline_limit + 1).collect()
    if len(head_rows) <= inline_limit:
        matches = (
            F.when(text.contains(entry), entry) for _, entry in sorted(head_rows)
        )
        return rows.withColumn(name, F.coalesce(*matches, F.lit(None).cast("string")))

    register_pickle_by_value(__name__)
    entries = materialize(
        fragments.groupBy("entry").agg(F.min("seq").cast("long").alias("seq"))
    )
    num_shards = (
        entries.agg(total(F.length("entry"))).first()[0] // shard_characters + 1
    )
    if num_shards == 1:
        return with_columns_once(
            rows.drop(name), **{name: _find_first_match_inline(text, entries)}
        )
    keyed = rows.withColumn("_text", text)
    first_matches = _find_first_match_sharded(
        materialize(keyed.select("_text").dropna().distinct()), entries, num_shards
    )
    return join_lookup(
        keyed.drop(name),
        first_matches.withColumnRenamed("entry", name),
        "_text",
        "left",
    ).drop("_text")


class Automaton:
    """Aho-Corasick matcher over distinct fragments, given in precedence order."""

    def __init__(self, entries: Sequence[str]):
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, entry in enumerate(entries):
            self._automaton.add_word(entry, rank)
        self._automaton.make_automaton()
        # The automaton ignores the empty fragment, which matches every text, so track it separately.
        self._always = [rank for rank, entry in enumerate(entries) if not entry]

    def first_ranks(self, texts: pa.Array | pa.ChunkedArray) -> pa.Array:
        """For each text, return the index of the highest-precedence fragment it contains, or null."""
        return pa.array(
            [
                None if text is None else self._first_rank(text)
                for text in texts.to_pylist()
            ],
            pa.int64(),
        )

    def _first_rank(self, text: str) -> int | None:
        matched_ranks = (
            set(map(itemgetter(1), self._automaton.iter(text)))
            if len(self._automaton)
            else set()
        )
        return min(matched_ranks.union(self._always), default=None)


def _find_first_match_inline(text: Column, entries: DataFrame) -> Column:
    broadcast_entries = entries.sparkSession.sparkContext.broadcast(
        _sort_by_precedence(entries.toArrow())["entry"].combine_chunks()
    )

    @F.arrow_udf("string")
    def first_fragment(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = Automaton(broadcast_entries.value.to_pylist())
        for encoded in (texts.dictionary_encode() for texts in batches):
            yield broadcast_entries.value.take(
                automaton.first_ranks(encoded.dictionary)
            ).take(encoded.indices)

    return first_fragment(text)


def _find_first_match_sharded(
    texts: DataFrame, entries: DataFrame, num_shards: int
) -> DataFrame:
    """Return the first matching `entry` per `_text`, if any. Each task matches one block of texts against one shard."""
    num_blocks = texts.agg(total(F.octet_length("_text"))).first()[0] // BLOCK_BYTES + 1

    def group_by_tile(df: DataFrame, base_tile: Column, offsets: Column) -> GroupedData:
        return df.withColumn(
            "tile", F.explode(F.transform(offsets, lambda offset: base_tile + offset))
        ).groupBy("tile")

    def search_tile(tile_texts: pa.Table, shard: pa.Table) -> pa.Table:
        shard = _sort_by_precedence(shard)
        ranks = Automaton(shard["entry"].to_pylist()).first_ranks(tile_texts["_text"])
        return (
            shard.select(["seq", "entry"])
            .take(ranks)
            .append_column("_text", tile_texts["_text"])
            .drop_null()
        )

    block_offsets = F.sequence(
        F.lit(0), F.lit((num_blocks - 1) * num_shards), F.lit(num_shards)
    )
    text_tiles = group_by_tile(
        texts,
        F.pmod(F.xxhash64("_text"), num_blocks) * num_shards,
        F.sequence(F.lit(0), F.lit(num_shards - 1)),
    )
    entry_tiles = group_by_tile(
        entries, F.pmod(F.xxhash64("entry"), num_shards), block_offsets
    )
    shard_matches = text_tiles.cogroup(entry_tiles).applyInArrow(
        search_tile, "seq bigint, entry string, _text string"
    )
    return shard_matches.groupBy("_text").agg(
        F.min(F.struct("seq", "entry"))["entry"].alias("entry")
    )


def _sort_by_precedence(entries: pa.Table) -> pa.Table:
    return entries.sort_by([("seq", "ascending"), ("entry", "ascending")])
