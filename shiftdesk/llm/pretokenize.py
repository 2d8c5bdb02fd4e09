r"""Vectorised pre-tokenization for byte-level BPE, using array operations instead of a regular expression.

The resulting pieces (pre-tokens) are the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

A small finite automaton finds their start positions. The pattern's lookahead is first encoded in each character's
input symbol. Each symbol defines a state transition function, and function composition is associative, so the states
at all positions are computed with a parallel prefix scan instead of a sequential left-to-right pass.
"""

from __future__ import annotations

import numpy as np

from shiftdesk.llm.arrays import runs
from shiftdesk.llm.characters import (
    BLANK,
    LETTER,
    NUMBER,
    OTHER,
    char_byte_offsets,
    build_char_class_table,
    decode_code_points,
)
from shiftdesk.llm.texts import SPACE, TextBatch

CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

# Input symbols beyond the four character classes. The first two are whitespace directly before non-whitespace.
LAST_BLANK, LEADING_SPACE, SHORT_CONTRACTION, LONG_CONTRACTION = range(4, 8)
# States beyond the four for being inside a run of one class. Each is entered on the symbol with the same number.
BETWEEN_PIECES, AFTER_LEADING_SPACE, ONE_LETTER_DUE, TWO_LETTERS_DUE = range(4, 8)
SYMBOLS = STATES = range(8)


def step(state: int, symbol: int) -> tuple[int, bool]:
    """Return the next state and whether a new piece starts at this symbol."""
    if state in (ONE_LETTER_DUE, TWO_LETTERS_DUE):
        return (ONE_LETTER_DUE if state == TWO_LETTERS_DUE else BETWEEN_PIECES), False
    if symbol in (SHORT_CONTRACTION, LONG_CONTRACTION) and state in (
        OTHER,
        AFTER_LEADING_SPACE,
    ):
        return OTHER, False
    if symbol in (OTHER, LETTER, NUMBER, BLANK):
        return symbol, state not in (symbol, AFTER_LEADING_SPACE)
    return symbol, True


def split_into_chunks(texts: TextBatch, size: int) -> TextBatch:
    """Split texts into chunks of about `size` bytes without changing their pre-tokenization.

    Splits fall between a visible ASCII character and a space or line feed. No piece or lookahead crosses that boundary.
    """
    prev_bytes = texts.data[:-1]
    next_bytes = texts.data[1:]
    split_points = (
        np.flatnonzero(
            (prev_bytes > SPACE)
            & (prev_bytes < 0x7F)
            & ((next_bytes == SPACE) | (next_bytes == ord("\n")))
        )
        + 1
    )
    return TextBatch(
        texts.data,
        np.union1d(texts.offsets, split_points[runs(split_points // size)[0]]),
    )


class Pretokenizer:
    """Table-driven pre-tokenization automaton. Transition functions are numbered, with the constant ones first."""

    def __init__(self):
        symbol_transitions = [
            tuple(step(state, symbol)[0] for state in STATES) for symbol in SYMBOLS
        ]
        transitions = [(state,) * len(STATES) for state in STATES] + [tuple(STATES)]
        for first in transitions:
            transitions += sorted(
                {_compose_transitions(first, second) for second in symbol_transitions}
                - set(transitions)
            )
        self._classes = build_char_class_table()
        self._function = np.array(
            [transitions.index(transition) for transition in symbol_transitions],
            np.uint16,
        )
        self._composed = np.array(
            [
                [transitions.index(_compose_transitions(a, b)) for b in transitions]
                for a in transitions
            ],
            np.uint16,
        )
        self._opens = np.array(
            [[step(state, symbol)[1] for symbol in SYMBOLS] for state in STATES]
        )

    def piece_offsets(self, texts: TextBatch) -> np.ndarray:
        """Return the starting byte offset of each piece, followed by the end offset of the last one."""
        byte_offsets = char_byte_offsets(texts.data)
        text_bounds = np.unique(np.searchsorted(byte_offsets, texts.offsets))
        symbols = self._symbols(decode_code_points(texts.data), text_bounds[1:])
        is_piece_start = _lookup_2d(
            self._opens, self._states(symbols, text_bounds[:-1]), symbols
        )
        return byte_offsets[np.append(is_piece_start, True)]

    def _symbols(self, code_points: np.ndarray, text_ends: np.ndarray) -> np.ndarray:
        symbols = self._classes.take(code_points)
        last_blanks = (symbols == BLANK) & (np.roll(symbols, -1) != BLANK)
        last_blanks[text_ends - 1] = False
        last_blanks = np.flatnonzero(last_blanks)
        symbols[last_blanks] = np.where(
            code_points[last_blanks] == SPACE, LEADING_SPACE, LAST_BLANK
        )
        apostrophes = np.flatnonzero(code_points == ord("'"))
        chars_remaining = (
            text_ends[np.searchsorted(text_ends, apostrophes, "right")]
            - apostrophes
            - 1
        )
        for suffix in CONTRACTIONS:
            matches = apostrophes[chars_remaining >= len(suffix)]
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            symbols[matches] = (
                SHORT_CONTRACTION if len(suffix) == 1 else LONG_CONTRACTION
            )
        return symbols

    def _states(self, symbols: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Return the state before each symbol. The prefix scan stops once every composed transition is constant."""
        transitions = np.roll(self._function.take(symbols), 1)
        transitions[text_starts] = BETWEEN_PIECES
        stride = 1
        while transitions.max(initial=0) >= len(STATES):
            transitions[stride:] = _lookup_2d(
                self._composed, transitions[:-stride], transitions[stride:]
            )
            stride *= 2
        return transitions


def _compose_transitions(
    first: tuple[int, ...], second: tuple[int, ...]
) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _lookup_2d(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows * table.shape[1] + columns)
