"""Parallel reading and writing of a corpus as compressed binary files of token ids.

Documents are sorted by id and split into files. The tokens of a file form a single stream, in which every document ends
with an end-of-document token. The stream is split into blocks, which are encoded independently using a shared frequency
table (see `rans`). All numbers in a file are little-endian:

    header   8 bytes `TOKRANS1`; the counts of tokens (u8), documents, table entries and index bytes (u4 each)
    index    deflate-compressed: the frequency table (u4 per token id); each block's end offset (u8) and the CRC-32 of
             its tokens (u4); each document's id (i8), non-null flag (u1) and token count (u8)
    checksum the CRC-32 of the header and index (u4)
    blocks   64 coder states (u8), followed by their stream (u4)

The Parquet table `manifest.parquet` lists each file with its token offset in the corpus and its checksum, so swapped
files are detected. It is written last, so a folder without it is incomplete.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from shiftdesk.files import HadoopDirectory
from shiftdesk.llm.arrays import lengths_to_offsets
from shiftdesk.llm.documents import select_id_and_text
from shiftdesk.llm.rans import BLOCK_TOKENS, FrequencyTable
from shiftdesk.llm.texts import TextBatch
from shiftdesk.llm.word_cache import WordCache
from shiftdesk.operators.ordered import Ordering, with_running_aggregates
from shiftdesk.session import materialize
from shiftdesk.stores import store_of

# A task rolls over to a new file at the first document boundary at or after each multiple of this many tokens.
TOKENS_PER_FILE = 1 << 24
BLOCK_BATCH_SIZE = 64
TEXT_BATCH_BYTES = 4 << 20
MANIFEST_FILE = "manifest.parquet"

_MAGIC = b"TOKRANS1"
_HEADER_FORMAT = "<8sQIII"
_BLOCK_DTYPE = np.dtype([("end", "<u8"), ("crc32", "<u4")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_MANIFEST_SCHEMA = """file string, task int, n_documents bigint, n_tokens bigint, n_bytes bigint,
    first_doc_id bigint, last_doc_id bigint, index_crc32 bigint"""
_CORRUPTION_REPORT_SCHEMA = "file string, problem string, start bigint, n_tokens bigint, first_doc_id bigint, last_doc_id bigint"


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated or fails checksum validation."""


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    end_id: int,
    file_tokens: int = TOKENS_PER_FILE,
) -> DataFrame:
    """Write the token ids of all documents, each followed by `end_id`, to a new folder and return its manifest.

    No other special tokens are added, and the tokenizer's padding and truncation settings are ignored. A null or empty
    text produces only `end_id`, and a text is never split across files. Every row is written: null ids sort first, and
    rows with the same id are ordered by text hash. Other columns are ignored, and empty input produces an empty
    manifest. Task retries are idempotent: they rewrite the same files.
    """
    spark = documents.sparkSession
    output_dir = HadoopDirectory(documents.sparkSession, folder)
    if output_dir.names():
        raise FileExistsError(output_dir.path)
    output_dir.create()
    store = store_of(output_dir)
    manifest_schema = to_arrow_schema(StructType.fromDDL(_MANIFEST_SCHEMA))
    # Workers reuse their copy of a broadcast variable, so the word cache persists across tasks.
    broadcast = spark.sparkContext.broadcast((tokenizer, {}))
    encode_special_tokens = tokenizer.encode_special_tokens

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id, (worker_tokenizer, cached_words) = (
            TaskContext.get().partitionId(),
            broadcast.value,
        )
        worker_tokenizer.encode_special_tokens = encode_special_tokens
        worker_tokenizer.no_padding()
        worker_tokenizer.no_truncation()
        encoded = _encode_batches(
            batches, WordCache(worker_tokenizer, cached_words), end_id
        )
        for file_idx, rows in enumerate(_split_into_files(encoded, file_tokens)):
            name = f"part-{partition_id:08d}-{file_idx:05d}.tokens"
            parts = serialize_token_file(rows)
            store.save(name, parts)
            sizes = (
                len(rows),
                pc.sum(pc.list_value_length(rows["ids"])).as_py(),
                sum(map(len, parts)),
            )
            entry = (
                name,
                partition_id,
                *sizes,
                *pc.min_max(rows["doc_id"]).as_py().values(),
                zlib.crc32(parts[0]),
            )
            yield pa.record_batch([[value] for value in entry], manifest_schema)

    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = (
        select_id_and_text(documents)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    files_df = materialize(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA))
    offsets_df = with_running_aggregates(
        files_df,
        Ordering([], ["file"], F.shiftright("task", 10)),
        end=(F.sum, F.col("n_tokens")),
    )
    manifest = offsets_df.withColumn(
        "first_token", F.col("end") - F.col("n_tokens")
    ).drop("task", "end")
    manifest.write.parquet(f"{output_dir.path}/{MANIFEST_FILE}")
    return spark.read.parquet(f"{output_dir.path}/{MANIFEST_FILE}")


def read_token_files(
    spark: SparkSession,
    folder: str,
    packed: bool = False,
    task_tokens: int = BLOCK_BATCH_SIZE * BLOCK_TOKENS,
) -> DataFrame:
    """Read one row per document: `doc_id`, `start` (its token offset in the corpus) and `ids` (including the end token).

    `ids` is an array, or the raw bytes of unsigned 32-bit integers if `packed` is set. Each task decodes the documents
    that start in one split of `task_tokens` tokens of a file, and fetches only their blocks. Corrupt data fails the
    task with `CorruptTokenFileError`.
    """
    input_dir = HadoopDirectory(spark, folder)
    store = store_of(input_dir)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, checksum, first_token, split_start in (
            row.values() for batch in batches for row in batch.to_pylist()
        ):
            with store.open(name.encode()) as file:
                doc_ids, offsets, ids = TokenFile(file, name, checksum).documents(
                    split_start, split_start + task_tokens
                )
            relative_offsets = offsets - offsets[0]
            id_lists = pa.ListArray.from_arrays(relative_offsets, ids.view(np.int32))
            values = (
                TextBatch(
                    ids.astype("<u4", copy=False).view(np.uint8), 4 * relative_offsets
                ).to_arrow()
                if packed
                else id_lists
            )
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": first_token + offsets[:-1], "ids": values}
            )

    split_starts = F.sequence(F.lit(0), F.col("n_tokens") - 1, F.lit(task_tokens))
    manifest = spark.read.parquet(f"{input_dir.path}/{MANIFEST_FILE}")
    splits_df = manifest.select(
        "file", "index_crc32", "first_token", F.explode(split_starts)
    )
    schema = f"doc_id bigint, start bigint, ids {'binary' if packed else 'array<int>'}"
    return splits_df.repartition(max(1, splits_df.count())).mapInArrow(
        read_partition, schema
    )


def verify_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Verify every block in a folder and report the unreadable token ranges. Returns no rows if the folder is intact.

    Each row has the `file`, its `problem`, the affected range as `start` (corpus offset) and `n_tokens`, and the
    `first_doc_id` and `last_doc_id` of the affected documents. A file that is missing, does not match the manifest or
    has a corrupt index is reported as a whole; otherwise only its corrupt blocks are reported.
    """
    input_dir = HadoopDirectory(spark, folder)
    store = store_of(input_dir)
    schema = to_arrow_schema(StructType.fromDDL(_CORRUPTION_REPORT_SCHEMA))

    def verify_file(entry: dict) -> list[dict]:
        file_report = entry | {"start": entry["first_token"]}
        try:
            with store.open(entry["file"].encode()) as file:
                reader = TokenFile(file, entry["file"], entry["index_crc32"])
                return [
                    file_report
                    | block
                    | {"start": file_report["start"] + block["start"]}
                    for block in reader.damaged_blocks()
                ]
        except FileNotFoundError:
            return [file_report | {"problem": "it is missing"}]
        except CorruptTokenFileError as error:
            return [
                file_report | {"problem": str(error).removeprefix(f"{entry['file']}: ")}
            ]

    def verify_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pylist(verify_file(entry), schema)
            for batch in batches
            for entry in batch.to_pylist()
        )

    manifest = spark.read.parquet(f"{input_dir.path}/{MANIFEST_FILE}")
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        verify_partition, _CORRUPTION_REPORT_SCHEMA
    )


def serialize_token_file(rows: pa.Table) -> list[bytes]:
    """Serialise rows of `doc_id` and `ids` into the parts of a token file: header with index, checksum, and blocks."""
    ids = pc.list_flatten(rows["ids"]).to_numpy()
    freq_table = FrequencyTable.of(ids)
    stride = BLOCK_BATCH_SIZE * BLOCK_TOKENS
    blocks = [
        block
        for start in range(0, len(ids), stride)
        for block in freq_table.encode(ids[start : start + stride])
    ]
    document_fields = (
        rows["doc_id"].fill_null(0),
        rows["doc_id"].is_valid(),
        pc.list_value_length(rows["ids"]),
    )
    index = zlib.compress(
        freq_table.shares.astype("<u4").tobytes()
        + np.rec.fromarrays(
            [np.cumsum([len(block) for block in blocks]), _block_checksums(ids)],
            _BLOCK_DTYPE,
        ).tobytes()
        + np.rec.fromarrays(
            [field.to_numpy() for field in document_fields], _DOCUMENT_DTYPE
        ).tobytes()
    )
    metadata = (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            len(ids),
            len(rows),
            len(freq_table.shares),
            len(index),
        )
        + index
    )
    return [metadata, zlib.crc32(metadata).to_bytes(4, "little"), *blocks]


class TokenFile:
    """Random-access reader that decodes any token range of an open file without reading the rest.

    The index contains the checksums of all blocks, so the manifest's `index_crc32` covers every token in the file.
    """

    def __init__(self, file: BinaryIO, name: str, index_crc32: int | None = None):
        self._file = file
        self._name = name
        self._size = file.seek(0, os.SEEK_END)
        file.seek(0)
        header = self._read(struct.calcsize(_HEADER_FORMAT))
        magic, self.n_tokens, n_documents, n_frequencies, index_bytes = struct.unpack(
            _HEADER_FORMAT, header
        )
        self._require(magic == _MAGIC, "it is no token file")
        compressed_index = self._read(index_bytes)
        checksum = zlib.crc32(header + compressed_index)
        self._require(
            checksum.to_bytes(4, "little") == self._read(4), "its index is damaged"
        )
        self._require(
            index_crc32 in (None, checksum),
            "it is not the file that the manifest lists",
        )
        index = zlib.decompress(compressed_index)
        frequencies = np.frombuffer(index, "<u4", n_frequencies)
        self._blocks = np.frombuffer(
            index, _BLOCK_DTYPE, -(-self.n_tokens // BLOCK_TOKENS), frequencies.nbytes
        )
        self._documents = np.frombuffer(
            index,
            _DOCUMENT_DTYPE,
            n_documents,
            frequencies.nbytes + self._blocks.nbytes,
        )
        self._block_starts = file.tell() + np.append(
            0, self._blocks["end"].astype(np.int64)
        )
        self._table = FrequencyTable(frequencies)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in `[start, end)`, decoding only the blocks that contain them."""
        if start >= end:
            return np.zeros(0, np.uint32)
        start_block = start // BLOCK_TOKENS
        end_block = -(-end // BLOCK_TOKENS)
        self._file.seek(self._block_starts[start_block])
        blocks = [
            self._read(size)
            for size in np.diff(self._block_starts[start_block : end_block + 1])
        ]
        ids = self._table.decode(
            blocks,
            min(end_block * BLOCK_TOKENS, self.n_tokens) - start_block * BLOCK_TOKENS,
        )
        corrupt_blocks = np.flatnonzero(
            self._blocks["crc32"][start_block:end_block] != _block_checksums(ids)
        )
        self._require(
            not len(corrupt_blocks),
            f"blocks {(start_block + corrupt_blocks).tolist()} are damaged",
        )
        return ids[
            start - start_block * BLOCK_TOKENS : end - start_block * BLOCK_TOKENS
        ]

    def documents(
        self, start: int, end: int
    ) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the `doc_id`s, token offsets in the file, and token ids of documents that start in `[start, end)`."""
        offsets = lengths_to_offsets(self._documents["n_tokens"])
        start_doc, end_doc = np.searchsorted(offsets[:-1], [start, end])
        docs = self._documents[start_doc:end_doc]
        doc_ids = pa.array(docs["doc_id"].copy(), mask=~docs["has_id"])
        return (
            doc_ids,
            offsets[start_doc : end_doc + 1],
            self.ids(offsets[start_doc], offsets[end_doc]),
        )

    def damaged_blocks(self) -> Iterator[dict]:
        """Yield a report for each unreadable block, with its `start`, `n_tokens` and first and last document ids."""
        offsets = lengths_to_offsets(self._documents["n_tokens"])
        for token_range in self._unreadable(
            0, self.n_tokens, BLOCK_BATCH_SIZE * BLOCK_TOKENS
        ):
            for start, end in self._unreadable(*token_range, BLOCK_TOKENS):
                docs = self._documents[
                    np.searchsorted(offsets, start, "right")
                    - 1 : np.searchsorted(offsets, end)
                ]
                doc_ids = docs["doc_id"][docs["has_id"]].tolist() or [None]
                doc_id_range = {"first_doc_id": doc_ids[0], "last_doc_id": doc_ids[-1]}
                yield {
                    "problem": "a block is damaged",
                    "start": start,
                    "n_tokens": end - start,
                    **doc_id_range,
                }

    def _unreadable(
        self, start: int, end: int, stride: int
    ) -> Iterator[tuple[int, int]]:
        for token_range in pairwise([*range(start, end, stride), end]):
            try:
                self.ids(*token_range)
            except CorruptTokenFileError:
                yield token_range

    def _read(self, size: int) -> bytes:
        """Read `size` bytes, checking bounds first so that a corrupt header cannot trigger an oversized allocation."""
        self._require(self._file.tell() + size <= self._size, "it is cut short")
        return self._file.read(size)

    def _require(self, condition: bool, message: str) -> None:
        if not condition:
            raise CorruptTokenFileError(f"{self._name}: {message}")


def _block_checksums(ids: np.ndarray) -> list[int]:
    packed = ids.astype("<u4", copy=False)
    return [
        zlib.crc32(packed[start : start + BLOCK_TOKENS])
        for start in range(0, len(ids), BLOCK_TOKENS)
    ]


def _encode_batches(
    batches: Iterable[pa.RecordBatch], word_cache: WordCache, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in TextBatch.of(batch["text"]).portions(TEXT_BATCH_BYTES):
            ids, offsets = word_cache.encode(texts)
            terminated_ids = pa.ListArray.from_arrays(
                offsets + np.arange(len(offsets)), np.insert(ids, offsets[1:], end_id)
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.concat_arrays([batch["doc_id"][rows]]),
                    "ids": terminated_ids,
                }
            )


def _split_into_files(
    batches: Iterable[pa.RecordBatch], file_tokens: int
) -> Iterator[pa.Table]:
    """Yield one table per file. Documents are assigned by start offset, so Spark's batch boundaries have no effect."""
    buffer, current_file_idx, position = [], 0, 0
    for batch in batches:
        offsets = position + batch["ids"].offsets.to_numpy().astype(np.int64)
        file_indices, starts, sizes = np.unique(
            offsets[:-1] // file_tokens, return_index=True, return_counts=True
        )
        for file_idx, start, size in zip(file_indices, starts, sizes):
            if file_idx != current_file_idx:
                yield pa.Table.from_batches(buffer)
                buffer, current_file_idx = [], file_idx
            buffer.append(batch.slice(start, size))
        position = offsets[-1]
    if buffer:
        yield pa.Table.from_batches(buffer)
