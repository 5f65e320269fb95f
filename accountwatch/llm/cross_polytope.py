"""Cross-polytope locality-sensitive hashing (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash applies a pseudo-random rotation to a unit vector and returns the nearest signed axis. A table concatenates
several hashes into one bucket id; its last hash uses only as many axes as needed to reach the target bucket count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np

_NUM_ROTATIONS = 3
_SCORES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CrossPolytopeLSH:
    """LSH tables. ``signs`` holds the random sign flips by table, hash and rotation; ``axes`` the axis count per hash."""

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(cls, dimensions: int, tables: int, bucket_bits: int, seed: int) -> Self:
        """Sample hash tables with ``2 ** bucket_bits`` buckets each, or one full cross-polytope if that has more."""
        width = 1 << (dimensions - 1).bit_length()
        num_full_hashes, remaining_bits = divmod(
            max(bucket_bits, width.bit_length()), width.bit_length()
        )
        axes = (width,) * num_full_hashes + (
            (1 << (remaining_bits - 1),) if remaining_bits else ()
        )
        signs = np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (tables, len(axes), _NUM_ROTATIONS, width, 1)
        )
        return cls(signs, axes)

    @property
    def tables(self) -> int:
        return len(self.signs)

    @property
    def width(self) -> int:
        """The padded vector dimension, a power of two."""
        return self.axes[0]

    @property
    def buckets(self) -> int:
        """The number of buckets per table. Bucket ids are consecutive across tables."""
        return int(np.prod([2 * num_axes for num_axes in self.axes]))

    def assign(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each unit vector's bucket id in every table."""
        buckets = np.tile(np.arange(self.tables), (len(unit_vectors), 1))
        for table in range(self.tables):
            for projections in self._closeness(unit_vectors, table):
                buckets[:, table] = buckets[:, table] * projections.shape[
                    1
                ] + projections.argmax(axis=1)
        return buckets

    def probe(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the top ``num_probes`` buckets per vector and table, by descending sum of projections on their axes."""
        probe_buckets = np.empty(
            (len(unit_vectors), self.tables, min(num_probes, self.buckets)), np.int64
        )
        batch_size = max(
            1, _SCORES_PER_BATCH // min(2 * self.width * num_probes, self.buckets)
        )
        for start in range(0, len(unit_vectors), batch_size):
            for table in range(self.tables):
                probe_buckets[start : start + batch_size, table] = self._probe_table(
                    unit_vectors[start : start + batch_size], table, num_probes
                )
        return probe_buckets

    def _probe_table(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Find a table's top buckets by beam search. They always extend the top hash prefixes, so pruning is safe."""
        scores = np.zeros((len(unit_vectors), 1))
        buckets = np.full((len(unit_vectors), 1), table)
        for projections in self._closeness(unit_vectors, table):
            candidate_scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                len(unit_vectors), -1
            )
            top_indices = np.argsort(-candidate_scores, axis=1, kind="stable")[
                :, :num_probes
            ]
            prefix_indices, axis_indices = np.divmod(top_indices, projections.shape[1])
            scores = np.take_along_axis(candidate_scores, top_indices, axis=1)
            buckets = (
                np.take_along_axis(buckets, prefix_indices, axis=1)
                * projections.shape[1]
                + axis_indices
            )
        return buckets

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each hash in a table, yield the projections of the rotated vectors onto its signed axes."""
        for rotations, num_axes in zip(self.signs[table], self.axes, strict=True):
            columns = np.ascontiguousarray(unit_vectors.T, np.float32)
            for signs in rotations:
                columns = hadamard(columns * signs)
            yield np.hstack([columns[:num_axes].T, -columns[:num_axes].T])


def hadamard(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to each column, in log2(dimensions) butterfly stages."""
    dimensions, num_columns = columns.shape
    for stage in range(dimensions.bit_length() - 1):
        halves = columns.reshape(dimensions >> (stage + 1), 2, num_columns << stage)
        columns = np.stack(
            [halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]], axis=1
        )
    return columns.reshape(dimensions, num_columns) * dimensions**-0.5
