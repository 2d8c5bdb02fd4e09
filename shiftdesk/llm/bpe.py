"""Byte-level BPE encoding and decoding with a given vocabulary of merge ranks.

Texts are split into pieces by `pretokenize`. Each distinct piece in a batch is looked up in a cache, and cache misses
are merged in one vectorized pass, lowest-ranked pair first. Long pieces are merged section by section. No shuffle is
required.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from itertools import repeat
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftdesk.llm.arrays import lengths_to_offsets, portions, concat_ranges
from shiftdesk.llm.documents import select_id_and_text
from shiftdesk.llm.pretokenize import Pretokenizer, split_into_chunks
from shiftdesk.llm.texts import BATCH_BYTES, TextBatch

# The cache is reset once it holds this many pieces in addition to the vocabulary.
PIECE_CACHE_SIZE = 200_000
# Longer pieces are not cached, and are merged one at a time with a heap.
SHORT_PIECE_BYTES = 48
# The heap uses about 200 bytes per input byte, so long pieces are processed in increments of this size.
SECTION_BYTES = 1 << 10
# Repetitive pieces, such as horizontal rules, produce the same few sections many times, so sections are cached.
SECTION_CACHE_SIZE = 256

_TOKENS_SCHEMA = "ids array<int>, offsets array<int>"
_NO_MERGE = np.iinfo(np.int32).max


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file on the driver. Each line holds a Base64-encoded token and its rank."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class Tokenizer:
    """A byte-level BPE tokenizer. A token's id is its rank; there are no special tokens."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold every single byte.")
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._pairs = pd.Index(np.fromiter(merges, np.int64))
        # Looking up an unknown pair returns index -1, which selects the trailing _NO_MERGE sentinel.
        self._merged = np.array([*merges.values(), _NO_MERGE], np.int32)
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.large_binary(),
        )
        self._token_sizes = TextBatch.of(self._tokens).lengths
        self._whole_tokens = {
            token: rank.to_bytes(4, "little") for token, rank in ranks.items()
        }
        self._pretokenizer = Pretokenizer()
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text. Very long texts are encoded in chunks to bound memory usage."""
        if texts.lengths.max(initial=0) <= BATCH_BYTES:
            return self._encode(texts)
        chunks = split_into_chunks(texts, BATCH_BYTES)
        ids = pa.concat_arrays(
            [self._encode(sub_batch) for _, sub_batch in chunks.portions()]
        )
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(chunks.offsets, texts.offsets)), ids.values
        )

    def offsets(self, ids: pa.ListArray) -> pa.ListArray:
        """Return the starting byte offset of each token within its text."""
        counts = ids.value_lengths().to_numpy()
        starts = lengths_to_offsets(self._token_sizes[ids.flatten().to_numpy()])
        list_offsets = lengths_to_offsets(counts)
        return pa.ListArray.from_arrays(
            list_offsets,
            (starts[:-1] - np.repeat(starts[list_offsets[:-1]], counts)).astype(
                np.int32
            ),
        )

    def decode(self, ids: pa.ListArray) -> TextBatch:
        """Decode each list of token ids to bytes."""
        tokens = TextBatch.of(self._tokens.take(ids.flatten()))
        return TextBatch(
            tokens.data,
            tokens.offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )

    def _encode(self, texts: TextBatch) -> pa.ListArray:
        pieces = TextBatch(texts.data, self._pretokenizer.piece_offsets(texts))
        piece_dict = pieces.to_arrow().dictionary_encode()
        encoded = TextBatch.of(
            self._encode_pieces(piece_dict.dictionary).take(piece_dict.indices)
        )
        text_starts = (
            encoded.offsets[np.searchsorted(pieces.offsets, texts.offsets)] // 4
        )
        return pa.ListArray.from_arrays(text_starts, encoded.data.view("<i4"))

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        """Return the token ids of each piece, packed as 32-bit integers."""
        if not 0 < len(self._cache) < len(self._whole_tokens) + PIECE_CACHE_SIZE:
            self._cache = dict(self._whole_tokens)
        keys = pieces.to_numpy(zero_copy_only=False)
        encoded = np.fromiter(
            map(self._cache.get, keys, repeat(b"")), object, len(keys)
        )
        is_miss = ~encoded.astype(bool)
        is_short = TextBatch.of(pieces).lengths <= SHORT_PIECE_BYTES
        encoded[is_miss & is_short] = self._merge_side_by_side(
            TextBatch.of(pieces.filter(is_miss & is_short))
        )
        self._cache.update(zip(keys[is_miss & is_short], encoded[is_miss & is_short]))
        for index in np.flatnonzero(is_miss & ~is_short):
            encoded[index] = self._merge_in_sections(keys[index])
        return pa.array(encoded, pa.large_binary())

    def _merge_side_by_side(self, pieces: TextBatch) -> np.ndarray:
        """Vectorize BPE over many pieces, stored as rows of a matrix that shrinks by one column per merge.

        A piece is added when the matrix width equals its length, and removed when it has no mergeable pair left.
        """
        encoded = np.empty(len(pieces), object)
        max_length = int(pieces.lengths.max(initial=0))
        piece_indices = np.zeros(0, np.int64)
        ids = np.zeros((0, max_length), np.int32)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(pieces.lengths == width)
            piece_indices = np.concatenate([piece_indices, new_indices])
            new_bytes = pieces.data[
                concat_ranges(pieces.offsets[new_indices], pieces.lengths[new_indices])
            ]
            ids = np.concatenate([ids, self._byte_ids[new_bytes].reshape(-1, width)])
            pairs = ids[:, :-1].astype(np.int64) << 32 | ids[:, 1:]
            pair_ranks = np.full(ids.shape, _NO_MERGE, np.int32)
            pair_ranks[:, :-1] = self._merged[
                self._pairs.get_indexer(pairs.ravel())
            ].reshape(pairs.shape)
            merge_pos = pair_ranks.argmin(axis=1)
            min_rank = pair_ranks[np.arange(len(ids)), merge_pos]
            can_merge = min_rank != _NO_MERGE
            encoded[piece_indices[~can_merge]] = (
                ids[~can_merge]
                .astype("<i4")
                .view(f"V{4 * width}")
                .ravel()
                .astype(object)
            )
            piece_indices = piece_indices[can_merge]
            ids = ids[can_merge]
            merge_pos = merge_pos[can_merge]
            ids = np.where(
                np.arange(width - 1) < merge_pos[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(ids)), merge_pos] = min_rank[can_merge]
        return encoded

    def _merge_in_sections(self, piece: bytes) -> bytes:
        """Merge a piece of any length incrementally, with the same result as merging it all at once.

        Each section is merged together with a lookback window of preceding tokens. If the window's first token is
        unchanged, no merge crosses either of its boundaries in the input so far, so all earlier tokens remain valid.
        Otherwise the lookback is doubled and the merge is retried.
        """
        ids = array("i")
        cached_merge = lru_cache(SECTION_CACHE_SIZE)(self._merge_with_heap)
        for start in range(0, len(piece), SECTION_BYTES):
            lookback = 4
            while True:
                prefix_len = max(0, len(ids) - lookback)
                tail = cached_merge(
                    piece[
                        start
                        - self._token_sizes[ids[prefix_len:]].sum() : start
                        + SECTION_BYTES
                    ]
                )
                if not prefix_len or tail[0] == ids[prefix_len]:
                    break
                lookback *= 2
            ids[prefix_len:] = tail
        return np.asarray(ids, "<i4").tobytes()

    def _merge_with_heap(self, piece: bytes) -> array:
        """Return the token ids of a piece in O(n log n) time. Tokens are tracked by their starting byte offset."""
        token_ends = list(range(1, len(piece) + 1))
        prev_starts = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int]] = []

        def push_pair(start: int) -> None:
            if start >= 0 and token_ends[start] < len(piece):
                end = token_ends[token_ends[start]]
                if packed_id := self._whole_tokens.get(piece[start:end]):
                    heapq.heappush(
                        heap, (int.from_bytes(packed_id, "little"), start, end)
                    )

        for start in range(len(piece)):
            push_pair(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            next_start = token_ends[start]
            if 0 < next_start < end == token_ends[next_start]:
                token_ends[start], token_ends[next_start], prev_starts[end] = (
                    end,
                    0,
                    start,
                )
                push_pair(prev_starts[start])
                push_pair(start)
        packed_ids = (
            self._whole_tokens[piece[start:end]]
            for start, end in enumerate(token_ends)
            if end
        )
        return array(
            "i", (int.from_bytes(packed_id, "little") for packed_id in packed_ids)
        )


def encode(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize each document, returning `doc_id`, the token `ids` and their starting byte `offsets`.

    The offsets allow any token span to be decoded independently and located in its text. Null text is treated as
    empty, texts are never truncated, and invalid UTF-8 is replaced with U+FFFD. Every row is encoded, including
    duplicates and rows with a null id. Other columns are ignored, and empty input produces no rows.
    """

    def build_columns(texts: TextBatch) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        return {"ids": ids, "offsets": tokenizer.offsets(ids)}

    return _map_texts(documents, build_columns, _TOKENS_SCHEMA)


def decode(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode the token `ids` of each row, returning `doc_id` and the `decoded` bytes.

    Null lists and null token ids decode to empty bytes. An out-of-range token id raises an error.
    """

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in portions(
                batch["ids"].value_lengths().fill_null(0).to_numpy(), BATCH_BYTES
            ):
                decoded = tokenizer.decode(batch["ids"][rows]).to_arrow()
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], "decoded": decoded}
                )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.col("ids").cast("array<int>")
    )
    return ids_df.mapInArrow(decode_batches, "doc_id long, decoded binary")


def encode_and_verify(documents: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Tokenize as `encode` does, then decode in the same task and add checksums for verifying the round trip.

    `ids_sha256` hashes the ids as little-endian 32-bit integers, and `decoded_sha256` hashes the decoded bytes.
    """

    def build_columns(texts: TextBatch) -> dict[str, pa.Array]:
        ids = tokenizer.encode(texts)
        packed_ids = TextBatch(
            ids.flatten().to_numpy().view(np.uint8),
            4 * ids.offsets.to_numpy().astype(np.int64),
        )
        digests = {
            "ids_sha256": _sha256_digests(packed_ids),
            "decoded_sha256": _sha256_digests(tokenizer.decode(ids)),
        }
        return {"ids": ids, "offsets": tokenizer.offsets(ids), **digests}

    return _map_texts(
        documents,
        build_columns,
        f"{_TOKENS_SCHEMA}, ids_sha256 string, decoded_sha256 string",
    )


def _map_texts(
    documents: DataFrame,
    columns: Callable[[TextBatch], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in TextBatch.of(batch["text"]).portions(2 * BATCH_BYTES):
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][rows], **columns(texts)}
                )

    sanitized_df = select_id_and_text(documents).withColumn(
        "text", F.make_valid_utf8("text")
    )
    return sanitized_df.mapInArrow(map_batches, f"doc_id long, {schema}")


def _sha256_digests(texts: TextBatch) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(text).hexdigest()
            for text in texts.cut(texts.offsets[:-1], texts.offsets[1:])
        ]
    )
