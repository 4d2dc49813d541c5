"""Multi-probe LSH with 2-stable projections (Datar et al., 2004; Lv et al., 2007) for blocks of unit vectors."""

import heapq
from dataclasses import dataclass

import numpy as np

from holdfast.llm.words import concat_ranges


@dataclass(frozen=True)
class LshConfig:
    """LSH parameters: the number of hash ``tables``, ``projections`` and ``perturbations`` per table, and slot ``width``."""

    tables: int = 32
    projections: int = 12
    width: float = 3.0
    perturbations: int = 128
    seed: int = 42

    @property
    def max_probes(self) -> int:
        """Maximum number of buckets a query can probe across all tables."""
        return self.tables * min(self.perturbations, 3**self.projections)


class HashFamily:
    """Hash functions for a given vector dimension, seeded so that every task generates the same ones."""

    def __init__(self, config: LshConfig, dimension: int):
        rng = np.random.default_rng([config.seed, dimension])
        self.shape = config.tables, config.projections
        self.directions = (
            rng.standard_normal((dimension, config.tables * config.projections))
            / config.width
        )
        self.shifts = rng.random(self.shape)
        # A key is linear in the slots, so moving to a neighbouring slot adds or subtracts that slot's factor.
        self.factors = rng.integers(1 << 48, size=self.shape)
        self.table_keys = rng.integers(1 << 62, size=config.tables)
        self.perturbations = _likeliest_perturbations(
            config.projections, config.perturbations
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in each table."""
        return self._keys_at(self._positions(unit_vectors))

    def probes(self, unit_vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets across all tables most likely to hold each vector's neighbours, best first.

        A perturbation shifts some slots by one. Its success probability decreases with the sum of squared distances
        from the vector to the slot boundaries it crosses.
        """
        positions = self._positions(unit_vectors)
        distances = np.concatenate((positions % 1, 1 - positions % 1), axis=2)
        key_deltas = np.broadcast_to(
            np.concatenate((-self.factors, self.factors), axis=1), distances.shape
        )
        distance_order = np.argsort(distances, axis=2)
        costs = (
            np.take_along_axis(distances, distance_order, 2) ** 2 @ self.perturbations.T
        )
        keys = (
            np.take_along_axis(key_deltas, distance_order, 2) @ self.perturbations.T
            + self._keys_at(positions)[:, :, None]
        )
        top_indices = np.argsort(costs.reshape(len(unit_vectors), -1), axis=1)[
            :, :n_probes
        ]
        return np.take_along_axis(keys.reshape(len(unit_vectors), -1), top_indices, 1)

    def _positions(self, unit_vectors: np.ndarray) -> np.ndarray:
        return (unit_vectors @ self.directions).reshape(-1, *self.shape) + self.shifts

    def _keys_at(self, positions: np.ndarray) -> np.ndarray:
        return (np.floor(positions).astype(np.int64) * self.factors).sum(
            axis=2
        ) + self.table_keys


class HashTables:
    """All hash tables for one block of vectors, stored as a single sorted array of buckets."""

    def __init__(self, keys: np.ndarray):
        order = np.argsort(keys, axis=None)
        self.n_rows = len(keys)
        self.rows = order // keys.shape[1]
        self.buckets, self.starts, self.sizes = np.unique(
            keys.ravel()[order], return_index=True, return_counts=True
        )

    def candidates(self, probes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct indices of the rows in the probed buckets."""
        bucket_indices = np.minimum(
            np.searchsorted(self.buckets, probes), len(self.buckets) - 1
        )
        bucket_indices = bucket_indices[self.buckets[bucket_indices] == probes]
        is_candidate = np.zeros(self.n_rows, bool)
        is_candidate[
            self.rows[
                concat_ranges(self.starts[bucket_indices], self.sizes[bucket_indices])
            ]
        ] = True
        return np.flatnonzero(is_candidate)


def _likeliest_perturbations(projections: int, count: int) -> np.ndarray:
    """Return a 0/1 mask per perturbation of the boundaries it crosses, with boundaries ordered nearest to farthest.

    Perturbations are generated in order of expected cost by shifting or extending an earlier one's farthest boundary.
    """
    n_boundaries = 2 * projections
    expected_costs = ((np.arange(n_boundaries) + 1) / (n_boundaries + 1)) ** 2
    perturbations = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(perturbations) < count:
        _, boundaries = heapq.heappop(heap)
        if not any(
            n_boundaries - 1 - boundary in boundaries for boundary in boundaries
        ):
            perturbations.append(boundaries)
        if (next_boundary := boundaries[-1] + 1) < n_boundaries:
            for successor in (
                (*boundaries[:-1], next_boundary),
                (*boundaries, next_boundary),
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in boundaries for boundary in range(n_boundaries)]
            for boundaries in perturbations
        ],
        np.int64,
    )
