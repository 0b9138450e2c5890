"""Cross-polytope hashing of unit vectors (Andoni et al., "Practical and optimal LSH for angular distance", 2015).

Each hash function rotates a vector by three random sign flips, each followed by a fast Hadamard transform, and
returns the nearest signed axis. A bucket id combines several hashes. Multi-probe lookup checks nearby buckets as well
as the vector's own, which reduces the number of tables needed.
"""

import math
from dataclasses import dataclass

import numpy as np

from tablon.llm.arrays import mix64

_AXES = 64
_VECTORS_PER_BUCKET = 1 / 16
_CALIBRATION_PAIRS = 2000


@dataclass(frozen=True)
class CrossPolytope:
    """LSH with ``tables`` independent tables, ``hashes`` per bucket id and ``probes`` including the primary bucket."""

    tables: int
    hashes: int
    probes: int

    @classmethod
    def tuned(
        cls, vectors: int, cosine: float, miss_rate: float, probes: int = 6
    ) -> "CrossPolytope":
        """Choose enough hashes to make random collisions rare and enough tables to meet ``miss_rate`` at ``cosine``."""
        hashes = max(
            math.ceil(math.log(max(vectors, 1) / _VECTORS_PER_BUCKET, 2 * _AXES)), 1
        )
        base, orthogonal = np.random.default_rng(0).normal(
            size=(2, _CALIBRATION_PAIRS, 2 * _AXES)
        )
        base = unit_rows(base)
        orthogonal = unit_rows(
            orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
        )
        neighbors = cosine * base + math.sqrt(1 - cosine**2) * orthogonal
        left_buckets, right_buckets = (
            cls(1, hashes, probes).buckets(side)[:, 0] for side in (base, neighbors)
        )
        misses = np.count_nonzero(
            ~(
                probes_bucket(left_buckets, right_buckets)
                | probes_bucket(right_buckets, left_buckets)
            )
        )
        return cls(
            math.ceil(math.log(miss_rate, (misses + 1) / (_CALIBRATION_PAIRS + 2))),
            hashes,
            probes,
        )

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return bucket ids of shape (vectors, tables, probes). The first probe is the vector's primary bucket."""
        count, dimension = unit_vectors.shape
        padded = np.zeros(
            (max(1 << (dimension - 1).bit_length(), _AXES), count), np.float32
        )
        padded[:dimension] = unit_vectors.T
        return np.stack(
            [self._probe(padded, table) for table in range(self.tables)], axis=1
        ).view(np.int64)

    def _probe(self, columns: np.ndarray, table: int) -> np.ndarray:
        """Find the likeliest bucket ids by beam search. An axis's cost is its squared gap to the largest projection."""
        count = columns.shape[1]
        ids = np.full((count, 1), table + 1, np.uint64)
        costs = np.zeros((count, 1), np.float32)
        rng = np.random.default_rng(table)
        for _ in range(self.hashes):
            rotated = columns
            for signs in rng.choice(np.float32([-1, 1]), (3, len(columns), 1)):
                rotated = hadamard_transform(rotated * signs)
            projections = np.hstack([rotated[:_AXES].T, -rotated[:_AXES].T])
            axes = np.argsort(-projections, axis=1)[:, : self.probes]
            scores = np.take_along_axis(projections, axes, axis=1)
            next_costs = (
                costs[:, :, None] + (scores[:, :1] - scores)[:, None, :] ** 2
            ).reshape(count, -1)
            next_ids = mix64(
                mix64(ids)[:, :, None] + axes.astype(np.uint64)[:, None, :]
            ).reshape(count, -1)
            best = np.argsort(next_costs, axis=1, kind="stable")[:, : self.probes]
            ids = np.take_along_axis(next_ids, best, axis=1)
            costs = np.take_along_axis(next_costs, best, axis=1)
        return ids


def probes_bucket(query_buckets: np.ndarray, target_buckets: np.ndarray) -> np.ndarray:
    """Return whether each query probes the primary bucket of its paired target, within one table."""
    return (query_buckets == target_buckets[:, :1]).any(axis=1)


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    result = columns * columns.dtype.type(len(columns) ** -0.5)
    for level in range(len(columns).bit_length() - 1):
        upper, lower = result.reshape(-1, 2, result.shape[1] << level).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. Rows must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))
