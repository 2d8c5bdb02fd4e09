"""Flat byte-level and word-level array representations of a batch of texts within a task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shiftdesk.llm.arrays import (
    GOLDEN_RATIO_64,
    spans_to_mask,
    mix64,
    lengths_to_offsets,
    portions,
    concat_ranges,
    extend_window_hashes,
)

# Bytes of text processed per batch, small enough for the derived arrays to stay in the CPU cache.
BATCH_BYTES = 1 << 19
SPACE = 0x20


def column(table: pa.Table | pa.RecordBatch, name: str) -> np.ndarray:
    """Return a column as a NumPy array. The column must not contain nulls."""
    return table[name].to_numpy(zero_copy_only=False)


class TextBatch:
    """Byte strings in one contiguous buffer. Each symbol is a byte, and text i is `data[offsets[i] : offsets[i + 1]]`."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data = data
        self.offsets = offsets
        self.lengths = np.diff(offsets)

    @staticmethod
    def of(values: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a view of an Arrow string or binary array, treating nulls as empty."""
        values = values.cast(pa.large_binary()).fill_null(b"")
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        if not len(values):
            return TextBatch(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
        return TextBatch(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def to_arrow(self) -> pa.Array:
        """Convert the texts to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def portions(
        self, target_bytes: int = BATCH_BYTES
    ) -> Iterator[tuple[slice, TextBatch]]:
        """Yield consecutive (row slice, sub-batch) pairs of about `target_bytes` bytes, without splitting any text."""
        for rows in portions(self.lengths, target_bytes):
            offsets = self.offsets[rows.start : rows.stop + 1]
            yield rows, TextBatch(
                self.data[offsets[0] : offsets[-1]], offsets - offsets[0]
            )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the bytes of each span."""
        raw = self.data.tobytes()
        return [raw[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Return the texts with the spans removed. Spans must be sorted, non-overlapping and each within one text."""
        offset_shifts = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return TextBatch(
            self.data[~spans_to_mask(len(self.data), starts, ends)],
            self.offsets - offset_shifts,
        )

    def gram_hashes(
        self, width: int, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Hash every n-gram of `width` bytes between `start` and `end`, including those that cross text boundaries."""
        data = self.data[start:end]
        return (
            extend_window_hashes(
                _sliding_uint64(data)[: max(len(data) - 7, 0)].copy(), 8, width
            )
            if width >= 8
            else extend_window_hashes(data, 1, width)
        )

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash the full contents of each span. Spans must be non-empty."""
        chunks = _sliding_uint64(self.data)

        def read_chunks(positions: np.ndarray, span_ends: np.ndarray) -> np.ndarray:
            return chunks[positions] << (
                8 * np.maximum(positions + 8 - span_ends, 0)
            ).view(np.uint64)

        hashes = mix64(read_chunks(starts, ends)) + (ends - starts).view(np.uint64)
        long_spans = np.flatnonzero(ends - starts > 8)
        n_extra_chunks = (ends[long_spans] - starts[long_spans] - 1) // 8
        chunk_idx = concat_ranges(1, n_extra_chunks)
        span_idx = np.repeat(long_spans, n_extra_chunks)
        chunk_hashes = mix64(
            read_chunks(starts[span_idx] + 8 * chunk_idx, ends[span_idx])
            + chunk_idx.view(np.uint64) * GOLDEN_RATIO_64
        )
        hashes[long_spans] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return hashes


class WordBatch:
    """Texts whose symbols are words, split on ASCII whitespace (space, and tab through carriage return).

    Mirrors the `TextBatch` operations, with positions measured in words. `spaced` holds every word followed by one
    space, and `bounds[i]` is the byte offset of word i within it.
    """

    def __init__(self, texts: TextBatch):
        data = np.insert(texts.data, texts.offsets[1:], SPACE)
        data[data - np.uint8(0x09) <= 0x0D - 0x09] = SPACE
        is_space = data == SPACE
        is_extra_space = is_space.copy()
        is_extra_space[1:] &= is_space[:-1]
        text_starts = texts.offsets + np.arange(len(texts) + 1)
        self.spaced = TextBatch(
            data[~is_extra_space],
            text_starts - np.searchsorted(np.flatnonzero(is_extra_space), text_starts),
        )
        self.bounds = np.concatenate(
            [[0], np.flatnonzero(self.spaced.data == SPACE) + 1]
        )
        self.offsets = np.searchsorted(self.bounds, self.spaced.offsets)
        self.lengths = np.diff(self.offsets)

    @staticmethod
    def of(values: pa.Array | pa.ChunkedArray) -> WordBatch:
        """Split an Arrow string or binary array into words, treating nulls as empty."""
        return WordBatch(TextBatch.of(values))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words of each span, joined by single spaces. Spans must be non-empty."""
        return self.spaced.cut(self.bounds[starts], self.bounds[ends] - 1)

    def without(self, starts: np.ndarray, ends: np.ndarray) -> TextBatch:
        """Return the words outside the spans, joined by single spaces."""
        remaining = self.spaced.without(self.bounds[starts], self.bounds[ends])
        text_ends = remaining.offsets[1:][remaining.lengths > 0]
        return remaining.without(text_ends - 1, text_ends)

    def gram_hashes(
        self, width: int, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Hash every n-gram of `width` words between `start` and `end`, including those that cross text boundaries."""
        bounds = self.bounds[start : None if end is None else end + 1]
        words = TextBatch(self.spaced.data[bounds[0] : bounds[-1]], bounds - bounds[0])
        return extend_window_hashes(
            words.span_hashes(words.offsets[:-1], words.offsets[1:] - 1), 1, width
        )


def window_starts(
    batch: TextBatch | WordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start of every window of `width` symbols that fits within one text, and the window count per text."""
    counts = np.maximum(batch.lengths - width + 1, 0)
    return concat_ranges(batch.offsets[:-1], counts), counts


def common_prefix(upper: bytes, lower: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    min_length = min(len(upper), len(lower))
    diff_bits = (
        int.from_bytes(upper[:min_length]) ^ int.from_bytes(lower[:min_length])
        if upper != lower
        else 0
    )
    return min_length - (diff_bits.bit_length() + 7) // 8


def _sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)
