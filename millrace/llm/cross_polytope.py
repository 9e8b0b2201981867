"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes vectors by direction into ``tables`` independent tables of ``2 ** bits`` buckets each.

    Each hash function randomly rotates a unit vector and returns the nearest signed axis. A bucket id
    concatenates enough hashes to fill ``bits``; the last hash may use fewer axes. ``dimension`` must be
    a power of two. Bucket ids are unique across tables.
    """

    dimension: int
    tables: int
    bits: int
    seed: int = 0

    def probes(self, vectors: np.ndarray, num_probes: int = 1) -> np.ndarray:
        """Return the ``num_probes`` buckets per table most likely to hold each vector's neighbours.

        The result is indexed by vector, table and rank. The vector's own bucket comes first.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(
            np.float32
        )
        return np.stack(
            [
                self._table_probes(unit_vectors, table, num_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _table_probes(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return the top buckets of one table, scored by the sum of the vector's projections onto their axes."""
        buckets = np.full((len(unit_vectors), 1), table)
        scores = np.zeros((len(unit_vectors), 1), np.float32)
        for projections in self._signed_axes(unit_vectors, table):
            axes = _top_k_indices(projections, num_probes)
            top_projections = np.take_along_axis(projections, axes, axis=1)
            scores = (scores[:, :, None] + top_projections[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            buckets = (
                buckets[:, :, None] * projections.shape[1] + axes[:, None, :]
            ).reshape(len(unit_vectors), -1)
            top_k = _top_k_indices(scores, num_probes)
            buckets = np.take_along_axis(buckets, top_k, axis=1)
            scores = np.take_along_axis(scores, top_k, axis=1)
        return buckets

    def _signed_axes(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """For each hash function in a table, yield the rotated vectors' projections onto each signed axis."""
        bits_per_hash = self.dimension.bit_length()
        for bit_offset in range(0, self.bits, bits_per_hash):
            rng = np.random.default_rng([self.seed, table, bit_offset])
            rotated = unit_vectors.T
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, self.dimension, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[
                : 2 ** (min(bits_per_hash, self.bits - bit_offset) - 1)
            ].T
            yield np.hstack([projections, -projections])


def hadamard_transform(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthonormal Walsh-Hadamard transform of each column in O(d log d) time."""
    dimension, num_columns = matrix.shape
    result = np.ascontiguousarray(matrix * dimension**-0.5)
    for level in range(dimension.bit_length() - 1):
        pairs = result.reshape(-1, 2, num_columns << level)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result


def _top_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return values.argmax(axis=1)[:, None]
    return np.argsort(-values, axis=1, kind="stable")[:, :k]
