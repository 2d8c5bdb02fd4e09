"""Bounds on inner products from the angles of vectors to a few reference directions.

Angles are distances on a sphere, so they obey the triangle inequality: if two vectors make the angles a and b with a
reference, the angle between them lies between |a - b| and a + b (Schubert, "A Triangle Inequality for Cosine
Similarity", 2021). The tightest such interval over all references gives one of cosines, and multiplied by both lengths
one of inner products.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa

from shiftdesk.llm.texts import column
from shiftdesk.llm.vectors import to_padded_matrix

_INT = np.iinfo(np.int32)
_LONG = np.iinfo(np.int64)
# Angles are stored and added as 32-bit floats, which loses under a quarter of this. The rest is done in doubles.
_ANGLE_TOLERANCE = 4e-6
_COSINE_TOLERANCE = 1e-9
_KMEANS_ITERATIONS = 5


def fit_reference_vectors(sample: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors near the clusters of a sample: first as far apart as can be, then moved by spherical k-means."""
    units = _l2_normalize(sample[sample.any(axis=1)])
    if not len(units):
        return np.eye(1, sample.shape[1])
    references = units[:1]
    while len(references) < min(count, len(units)):
        references = np.vstack(
            [references, units[(units @ references.T).max(axis=1).argmin()]]
        )
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(references)
        np.add.at(sums, (units @ references.T).argmax(axis=1), units)
        references = np.where(
            sums.any(axis=1, keepdims=True), _l2_normalize(sums), references
        )
    return references


def with_angles(rows: pa.Table, references: np.ndarray) -> pa.Table:
    """Add the `norm` of each `vector`, and its `angles` to the references."""
    vectors = to_padded_matrix(rows, references.shape[1]).astype(np.float64)
    units = _l2_normalize(vectors)
    length = partial(np.linalg.norm, axis=1)
    # Unlike the arc cosine, this stays accurate for angles near 0 and pi.
    angles = np.array(
        [
            2 * np.arctan2(length(units - each), length(units + each))
            for each in references
        ],
        np.float32,
    )
    listed = pa.ListArray.from_arrays(
        len(references) * np.arange(len(rows) + 1), angles.T.ravel()
    )
    return rows.append_column("norm", pa.array(length(vectors))).append_column(
        "angles", listed
    )


class AngleIndexedVectors:
    """Rows of `vec_id`, `vector`, `norm` and `angles` inside a task."""

    def __init__(self, rows: pa.Table, dimensions: int):
        self.ids = column(rows, "vec_id")
        self._vectors = to_padded_matrix(rows, dimensions)
        self._norms = column(rows, "norm")
        # No partial sum exceeds the product of two norms, so two blocks that are both this short cannot overflow.
        if self._norms.max(initial=0) ** 2 < _INT.max / 2:
            self._vectors = self._vectors.astype(np.int32)
        self._angles = (
            rows["angles"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(len(rows), -1)
            .T.copy()
        )

    def bounds(
        self, others: AngleIndexedVectors, number: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Whole numbers between which each row's score with one of the others lies. No component is read."""
        angles = others._angles[:, number, None]
        scale = others._norms[number] * self._norms
        least = (
            np.abs(self._angles - angles).max(axis=0).astype(np.float64)
            - _ANGLE_TOLERANCE
        )
        # The greatest angle to a vector is pi less the least angle to its opposite.
        to_opposite = (
            np.abs(self._angles - (np.float32(np.pi) - angles))
            .max(axis=0)
            .astype(np.float64)
            - _ANGLE_TOLERANCE
        )
        high, low = (
            scale * (np.cos(np.maximum(angle, 0)) + _COSINE_TOLERANCE)
            for angle in (least, to_opposite)
        )
        return np.floor(-low).clip(_LONG.min, _LONG.max), np.ceil(high).clip(
            _LONG.min, _LONG.max
        )

    def scores(
        self, rows: np.ndarray, others: AngleIndexedVectors, number: int
    ) -> np.ndarray:
        """The integer inner products of some rows with one of the others, cut off at the ends of a long's range."""
        vectors = self._vectors.take(rows, axis=0)
        other = others._vectors[number]
        if others._norms[number] * self._norms[rows].max(initial=0) < _LONG.max / 2:
            return np.einsum("ij,j->i", vectors, other).astype(np.int64)
        return (
            (vectors.astype(object) @ other.astype(object))
            .clip(_LONG.min, _LONG.max)
            .astype(np.int64)
        )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(
        vectors.astype(np.float64, copy=False), axis=1, keepdims=True
    )
    return vectors / np.where(norms > 0, norms, 1)
