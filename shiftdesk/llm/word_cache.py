"""Word-level cache for the `tokenizers` library, so that each distinct word is tokenized only once.

Many tokenizers discard whitespace and never merge a letter with the punctuation that follows it. For those, a text's
token ids are the concatenation of its words' token ids, and most words are cache hits.
"""

from __future__ import annotations

import re
import unicodedata
from functools import cached_property
from operator import itemgetter

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from shiftdesk.llm.arrays import lengths_to_offsets, portions, concat_ranges
from shiftdesk.llm.texts import SPACE, TextBatch

# Bounds each worker's cache, at about 150 bytes per word. Words over the byte limit are not cached.
MAX_CACHED_WORDS = 1_300_000
MAX_CACHED_WORD_BYTES = 64

_BYTES_PER_CALL = 2_000
_PUNCTUATION = b".,;:!?"
_CROSS_WORD_PATTERN = re.compile(rf"\s|.[{_PUNCTUATION.decode()}]")
# Per-word encoding is used only if it matches whole-text encoding on this text.
_PROBE_TEXT = " One word,  two\twords.\r\n\nIt's 12.5; café! Да? of the\x0b\x0cend: "


class WordCache:
    """Caching tokenizer wrapper. `cache` maps words to their packed token ids and may outlive this object."""

    def __init__(
        self,
        tokenizer: Tokenizer,
        cache: dict[bytes, bytes],
        cached_words: int = MAX_CACHED_WORDS,
    ):
        self._tokenizer = tokenizer
        self._known = cache
        self._cached_words = cached_words

    def encode(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and per-text offsets. No special tokens are added."""
        if self.goes_by_word:
            return self._by_word(texts)
        ids = [
            self._whole(text)
            for text in texts.cut(texts.offsets[:-1], texts.offsets[1:])
        ]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    @cached_property
    def goes_by_word(self) -> bool:
        """Whether the tokenizer encodes words independently. If not, encoding falls back to whole texts."""
        if any(
            _CROSS_WORD_PATTERN.search(token.content)
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ):
            return False
        return np.array_equal(
            self._by_word(TextBatch.of(pa.array([_PROBE_TEXT])))[0],
            self._whole(_PROBE_TEXT.encode()),
        )

    def _whole(self, text: bytes) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids,
            np.uint32,
        )

    def _by_word(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = self._words(texts)
        encoded = words.to_arrow().dictionary_encode()
        packed = self._look_up(
            encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        indices = encoded.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed), np.uint32)[
            concat_ranges(lengths_to_offsets(counts)[indices], counts[indices])
        ]
        return ids, lengths_to_offsets(counts[indices])[word_offsets]

    def _words(self, texts: TextBatch) -> tuple[TextBatch, np.ndarray]:
        """Split texts into words, dropping whitespace. Also return the index of each text's first word."""
        data = texts.data
        non_space = (data != SPACE) & (data - np.uint8(0x09) > 0x0D - 0x09)
        is_word_start = np.concatenate([[True], ~non_space])
        is_word_start[texts.offsets] = True
        pre_punct = np.flatnonzero(
            np.logical_or.reduce([data[2:] == punct for punct in _PUNCTUATION])
        )
        is_word_start[
            pre_punct[self._ends_letter[data[pre_punct], data[pre_punct + 1]]] + 2
        ] = True
        is_word_start = is_word_start[:-1] & non_space
        words = TextBatch(
            data[non_space], np.flatnonzero(np.append(is_word_start[non_space], True))
        )
        return words, np.searchsorted(np.flatnonzero(is_word_start), texts.offsets)

    @cached_property
    def _ends_letter(self) -> np.ndarray:
        """Lookup table of byte pairs that end a letter, one that stays so in all Unicode versions and if lowercased."""
        table = np.zeros((256, 256), bool)
        for char in map(chr, range(0x800)):
            if char.lower().isalpha() and unicodedata.ucd_3_2_0.category(char) in (
                "Lu",
                "Ll",
            ):
                *lead_bytes, last_byte = char.encode()
                table[lead_bytes or slice(None), last_byte] = True
        return table

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        """Return packed ids for distinct words. A full cache is reset to these, which include the frequent words."""
        packed = list(map(self._known.get, words))
        misses = [i for i, ids in enumerate(packed) if ids is None]
        for batch in portions([len(words[i]) for i in misses], _BYTES_PER_CALL):
            for i, ids in zip(
                misses[batch], self._ask([words[i] for i in misses[batch]])
            ):
                packed[i] = ids
        if len(self._known) + len(misses) > self._cached_words:
            self._known.clear()
            misses = range(len(words))
        self._known.update(
            (words[i], packed[i])
            for i in misses
            if len(words[i]) <= MAX_CACHED_WORD_BYTES
        )
        return packed

    def _ask(self, words: list[bytes]) -> list[bytes]:
        """Tokenize words in one call, which is far cheaper than one per word, and split the ids by token offset."""
        decoded = [word.decode(errors="replace") for word in words]
        encoding = self._tokenizer.encode(" ".join(decoded), add_special_tokens=False)
        token_starts = np.fromiter(
            map(itemgetter(0), encoding.offsets), np.int64, len(encoding)
        )
        byte_offsets = 4 * np.searchsorted(
            token_starts, lengths_to_offsets([len(word) + 1 for word in decoded])
        )
        return TextBatch(
            np.array(encoding.ids, np.uint32).view(np.uint8), byte_offsets
        ).cut(byte_offsets[:-1], byte_offsets[1:])
