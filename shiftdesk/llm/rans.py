"""Static rANS (range asymmetric numeral systems) entropy coding, vectorised over interleaved states.

Each state is a single integer. Encoding a token id multiplies the state by the inverse of that id's probability in a
fixed frequency table, and renormalisation writes the low bits to a stream whenever the state would overflow (Duda,
"Asymmetric numeral systems", 2013). Each block interleaves its ids across 64 states that share one stream (Giesen,
"Interleaved entropy coders", 2014). The block header stores those states, so blocks can be decoded independently. All
states of all blocks advance in lockstep.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

import numpy as np

from shiftdesk.llm.arrays import lengths_to_offsets

BLOCK_TOKENS = 1 << 16
NUM_LANES = 64
SCALE_BITS = 20
SCALE = 1 << SCALE_BITS

# States stay between this bound and 2^32 times the bound, and are renormalised 32 bits at a time.
_STATE_LOWER_BOUND = np.uint64(1 << 31)
_WORD_BITS = np.uint64(32)


class FrequencyTable:
    """Frequencies indexed by token id and normalised to sum to `SCALE`. Ids with zero frequency cannot be encoded."""

    def __init__(self, frequencies: np.ndarray):
        self.shares = frequencies
        # An extra id pads the last block. Its frequency is the full scale, so encoding it leaves the state unchanged.
        self._shares = np.append(frequencies, SCALE).astype(np.uint64)
        self._starts = np.append(lengths_to_offsets(frequencies)[:-1], 0).astype(
            np.uint64
        )

    @staticmethod
    def of(ids: np.ndarray) -> FrequencyTable:
        """Build a frequency table from token ids. Every id that occurs gets a frequency of at least one."""
        # np.bincount upcasts the ids to 64 bits, so count in chunks to limit memory use.
        chunks = np.split(ids, range(SCALE, len(ids), SCALE))
        table_size = int(ids.max()) + 1
        counts = sum(np.bincount(chunk, minlength=table_size) for chunk in chunks)
        free_slots = SCALE - np.count_nonzero(counts)
        if free_slots < 0:
            raise ValueError(f"A table holds at most {SCALE} different ids.")
        frequencies = (counts > 0) + counts * free_slots // len(ids)
        frequencies[counts.argmax()] += SCALE - frequencies.sum()
        return FrequencyTable(frequencies)

    def encode(self, ids: np.ndarray) -> list[bytes]:
        """Encode ids into blocks of `BLOCK_TOKENS` tokens. Encoding runs in reverse so that decoding runs forward."""
        n_blocks, n_steps = _block_layout(len(ids))
        id_grid = np.pad(
            ids,
            (0, n_blocks * n_steps * NUM_LANES - len(ids)),
            constant_values=len(self.shares),
        )
        id_grid = id_grid.reshape(n_blocks, n_steps, NUM_LANES)
        states = np.full((n_blocks, NUM_LANES), _STATE_LOWER_BOUND)
        words = np.empty(id_grid.shape, "<u4")
        emitted = np.empty(id_grid.shape, bool)
        for step in reversed(range(n_steps)):
            step_ids = id_grid[:, step].astype(np.intp)
            frequencies = self._shares[step_ids]
            words[:, step] = states
            emitted[:, step] = would_overflow = (
                states >> np.uint64(63 - SCALE_BITS) >= frequencies
            )
            quotient, remainder = np.divmod(
                states >> would_overflow * _WORD_BITS, frequencies
            )
            states = (
                (quotient << np.uint64(SCALE_BITS)) + remainder + self._starts[step_ids]
            )
        return [
            states[i].astype("<u8").tobytes() + words[i][emitted[i]].tobytes()
            for i in range(n_blocks)
        ]

    def decode(self, blocks: Sequence[bytes], n_tokens: int) -> np.ndarray:
        """Decode `n_tokens` ids. All blocks but the last must be full. Corrupt data yields wrong ids, not an error."""
        states = np.frombuffer(
            b"".join(block[: 8 * NUM_LANES] for block in blocks), "<u8"
        )
        words = np.frombuffer(b"".join(blocks), "<u4")
        cursors = (
            lengths_to_offsets([len(block) // 4 for block in blocks])[:-1]
            + 2 * NUM_LANES
        )
        id_grid = np.empty((*_block_layout(n_tokens), NUM_LANES), np.uint32)
        lane_starts = NUM_LANES * np.arange(len(blocks) + 1)
        for step in range(id_grid.shape[1]):
            slots = states & np.uint64(SCALE - 1)
            step_ids = self._id_of_slot[slots.view(np.int64)].astype(np.intp)
            id_grid[:, step] = step_ids.reshape(-1, NUM_LANES)
            states = (
                self._shares[step_ids] * (states >> np.uint64(SCALE_BITS))
                + slots
                - self._starts[step_ids]
            )
            refill_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            refill_offsets = np.searchsorted(refill_lanes, lane_starts)
            words_read = np.diff(refill_offsets)
            read_positions = np.repeat(
                cursors - refill_offsets[:-1], words_read
            ) + np.arange(len(refill_lanes))
            states[refill_lanes] = states[refill_lanes] << _WORD_BITS | words.take(
                read_positions, mode="clip"
            )
            cursors += words_read
        return id_grid.ravel()[:n_tokens]

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.shares), dtype=np.min_scalar_type(len(self.shares))),
            self.shares,
        )


def _block_layout(n_tokens: int) -> tuple[int, int]:
    """Return the number of blocks needed for `n_tokens` ids and the number of steps in the longest block."""
    return -(-n_tokens // BLOCK_TOKENS), -(-min(n_tokens, BLOCK_TOKENS) // NUM_LANES)
