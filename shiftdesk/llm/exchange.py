"""Helpers for shuffling many small records in Spark and reading them back in size-bounded batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shiftdesk.llm.arrays import lengths_to_offsets, portions, runs
from shiftdesk.llm.texts import TextBatch, column


def pack_records(key: str, destinations: np.ndarray, **fields: np.ndarray) -> pa.Table:
    """Group records into one row per destination, packing each field into a single binary value.

    This avoids the overhead of a Spark row for each record.
    """
    # Downcast so that NumPy can use its linear-time radix sort for narrow integer types.
    order = np.argsort(
        destinations.astype(np.min_scalar_type(destinations.max(initial=0))),
        kind="stable",
    )
    starts, sizes = runs(destinations[order])
    packed = {
        name: TextBatch(
            values[order].view(np.uint8), lengths_to_offsets(sizes) * values.itemsize
        ).to_arrow()
        for name, values in fields.items()
    }
    return pa.table({key: destinations[order[starts]].astype(np.int64), **packed})


def unpack_field(table: pa.Table, field: str, dtype: type) -> np.ndarray:
    """Unpack one field of a table produced by `pack_records` into a flat array."""
    return TextBatch.of(table[field]).data.view(dtype)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, payload: str, max_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch a partition sorted by `key` into tables of about `max_bytes` of payload, never splitting a key."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*pending, batch])
        starts, sizes = runs(column(table, key))
        key_bytes = np.add.reduceat(
            pc.binary_length(table[payload]).to_numpy(), starts, dtype=np.int64
        )
        chunks = [
            table.slice(starts[keys.start], sizes[keys].sum())
            for keys in portions(key_bytes, max_bytes)
        ]
        pending = chunks.pop().to_batches() if chunks else []
        yield from chunks
    if pending:
        yield pa.Table.from_batches(pending)
