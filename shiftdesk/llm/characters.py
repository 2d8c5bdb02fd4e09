"""Unicode character classification for text batches, using a lookup table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftdesk.llm.texts import TextBatch

OTHER, LETTER, NUMBER, BLANK = range(4)

# The code points with Unicode's White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680]
WHITE_SPACE += [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# Unicode blocks of scripts written without spaces between words: Thai, Lao, Myanmar, Khmer, kana and Han.
UNSPACED_SCRIPT_RANGES = [
    (0x0E00, 0x0EFF),
    (0x1000, 0x109F),
    (0x1780, 0x17FF),
    (0x3040, 0x30FF),
    (0x3400, 0x9FFF),
]
UNSPACED_SCRIPT_RANGES += [(0xF900, 0xFAFF), (0xFF66, 0xFF9F), (0x20000, 0x323AF)]


def build_char_class_table() -> np.ndarray:
    """Build a lookup table from code point to class. Letters and numbers follow Arrow's Unicode categories L and N."""
    code_points = np.concatenate(
        [np.arange(0xD800), np.arange(0xE000, 0x110000)]
    ).astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = TextBatch(data, char_byte_offsets(data)).to_arrow().view(pa.string())
    table = np.full(0x110000, OTHER, np.uint8)
    table[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = LETTER
    table[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = NUMBER
    table[list(WHITE_SPACE)] = BLANK
    return table


def decode_code_points(data: np.ndarray) -> np.ndarray:
    """Decode valid UTF-8 bytes to code points."""
    return np.frombuffer(str(data, "utf-8").encode("utf-32-le"), "<u4")


def char_byte_offsets(data: np.ndarray) -> np.ndarray:
    """Return the starting byte offset of each character in valid UTF-8, followed by the final end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
