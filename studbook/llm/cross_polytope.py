"""Multiprobe cross-polytope locality-sensitive hashing (Andoni et al., NeurIPS 2015).

A vector hashes to its nearest signed axis after a pseudo-random rotation: three rounds of a random
sign flip and a fast Hadamard transform. Each table combines several such hashes into a bucket id.
In addition to its home (primary) bucket, a vector probes the next-closest buckets.
"""

import math
from dataclasses import dataclass, replace

import numpy as np

N_PROBES = 4

# The high bits of a bucket id hold the table index, so buckets sort by table.
TABLE_SHIFT = 52

_MAX_TABLES = 2 ** (63 - TABLE_SHIFT)
_MIN_WIDTH = 32
_TRIAL_PAIRS = 4000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maximum load factor: tables are sized so that at most this fraction of buckets are home buckets.
_MAX_LOAD = 0.05


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the unscaled Walsh-Hadamard transform to columns whose length is a power of two."""
    result = np.array(columns, order="C")
    dim, n_columns = result.shape
    for power in range(dim.bit_length() - 1):
        pairs = result.reshape(-1, 2, n_columns << power)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
    return result


def _padded_length(dim: int) -> int:
    return max(_MIN_WIDTH, 1 << (dim - 1).bit_length())


def normalise_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise non-zero rows in double precision, avoiding overflow and underflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.square(scaled).sum(axis=1, keepdims=True))


@dataclass(frozen=True)
class CrossPolytopeHasher:
    """LSH hasher with ``n_tables`` tables of ``n_hashes`` hash functions each."""

    n_hashes: int
    n_tables: int

    @classmethod
    def tuned(
        cls, dim: int, n_vectors: int, min_cosine: float, miss_rate: float
    ) -> "CrossPolytopeHasher":
        """Build a hasher with sparse buckets and enough tables to meet ``miss_rate``.

        ``miss_rate`` is the maximum false-negative rate for pairs with similarity ``min_cosine``.
        Their per-table collision probability is estimated from random pairs.
        """
        padded_dim = _padded_length(dim)
        single_table = cls(
            math.ceil(math.log(max(1, n_vectors) / _MAX_LOAD, 2 * padded_dim)), 1
        )
        left, noise = np.random.default_rng(0).standard_normal(
            (2, _TRIAL_PAIRS, padded_dim)
        )
        left = normalise_rows(left)
        orthogonal = normalise_rows(
            noise - left * (left * noise).sum(axis=1, keepdims=True)
        )
        right = min_cosine * left + math.sqrt(1 - min_cosine**2) * orthogonal
        a, b = (
            single_table.buckets(side, np.zeros(len(side), np.int64))
            for side in (left, right)
        )
        p_collision = probes_collide(a[:, 0], b[:, 0]).sum() / (_TRIAL_PAIRS + 1)
        if (
            not p_collision
            or (n_tables := math.log(miss_rate) / math.log1p(-p_collision))
            > _MAX_TABLES
        ):
            raise ValueError(
                f"A cosine of {min_cosine} is too low for hashing to find its pairs."
            )
        return replace(single_table, n_tables=math.ceil(n_tables))

    def buckets(self, unit_vectors: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return bucket ids indexed by vector, table and probe, with the home bucket first.

        Vectors with different salts hash to unrelated buckets.
        """
        columns = np.zeros(
            (_padded_length(unit_vectors.shape[1]), len(unit_vectors)), np.float32
        )
        columns[: unit_vectors.shape[1]] = unit_vectors.T
        return np.stack(
            [self._probes(columns, salts, t) for t in range(self.n_tables)], axis=1
        )

    def _probes(self, columns: np.ndarray, salts: np.ndarray, table: int) -> np.ndarray:
        """Find the buckets of the lowest-cost axis combinations by beam search over the hashes."""
        keys = salts.view(np.uint64)[:, None]
        costs = np.zeros((len(salts), 1), np.float32)
        for hash_index in range(self.n_hashes):
            axes, axis_costs = self._nearest_axes(columns, seed=(table, hash_index))
            keys = ((keys[:, :, None] + axes[:, None, :]) * _HASH_MULTIPLIER).reshape(
                len(salts), -1
            )
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(len(salts), -1)
            best = np.argsort(costs, axis=1, kind="stable")[:, :N_PROBES]
            keys = np.take_along_axis(keys, best, 1)
            costs = np.take_along_axis(costs, best, 1)
            keys ^= keys >> np.uint64(32)
        return (keys >> np.uint64(64 - TABLE_SHIFT)).astype(np.int64) + (
            table << TABLE_SHIFT
        )

    def _nearest_axes(
        self, columns: np.ndarray, seed: tuple
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the nearest signed axes after one rotation and their squared gaps to the best."""
        for signs in np.random.default_rng(seed).choice(
            np.float32([-1, 1]), (3, len(columns), 1)
        ):
            columns = hadamard_transform(columns * signs)
        magnitudes = np.abs(columns.T, order="C")
        rows = np.arange(len(magnitudes))
        axes, top_magnitudes = [], []
        for _ in range(N_PROBES):
            axis = magnitudes.argmax(axis=1)
            axes.append(1 + 2 * axis + (columns[axis, rows] > 0))
            top_magnitudes.append(magnitudes[rows, axis])
            magnitudes[rows, axis] = -1
        gaps = top_magnitudes[0][:, None] - np.stack(top_magnitudes, axis=1)
        return np.stack(axes, axis=1).astype(np.uint64), np.square(gaps)


def probes_collide(
    left: np.ndarray, right: np.ndarray, below: int = 2**63 - 1
) -> np.ndarray:
    """Check, for each pair in one table, whether either vector probes the other's home bucket.

    Only home buckets with an id less than ``below`` count.
    """
    in_left_home = (left[:, 0] < below) & (left[:, :1] == right).any(axis=1)
    return in_left_home | (right[:, 0] < below) & (right[:, :1] == left).any(axis=1)
