"""Executor-side helpers for integer vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from shiftdesk.llm.arrays import lengths_to_row_indices, concat_ranges


def to_padded_matrix(table: pa.Table, dimensions: int) -> np.ndarray:
    """Convert the `vector` column to a matrix with one row per vector, zero-padding shorter vectors."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), dimensions), np.int64)
    matrix[lengths_to_row_indices(lengths), concat_ranges(0, lengths)] = (
        vectors.flatten().to_numpy()
    )
    return matrix
