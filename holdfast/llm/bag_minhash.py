"""BagMinHash signatures (Ertl, 2018) for multisets of word shingles, vectorized over a batch of texts.

Each element has one Poisson process per weight level, and each point of a process is assigned to a random signature
component. A component stores the earliest point among the levels covered by the bag's weights. Two bags match on a
component exactly when its earliest point comes from a level that both cover, so the collision probability equals their
weighted Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from holdfast.llm.words import (
    GOLDEN_GAMMA,
    Words,
    mix64,
    counts_to_offsets,
    concat_ranges,
    hash_spans,
)

# Use integer ticks so cumulative times do not depend on how many points are sampled per batch.
_TICKS = 2.0**44

# When few processes remain active, each samples several points per iteration, for roughly this many in total.
_POINTS_PER_BATCH = 1 << 14

_INFINITE_TIME = np.iinfo(np.int64).max


class Bags(NamedTuple):
    """Multisets: bag ``r`` holds the distinct ``elements[offsets[r]:offsets[r + 1]]`` with integer ``weights``."""

    elements: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def as_sets(self) -> list[np.ndarray]:
        """Expand each bag into a set with one member per unit of weight, preserving multiset overlap."""
        unit_indices = concat_ranges(np.zeros_like(self.weights), self.weights).astype(
            np.uint64
        )
        members = np.repeat(self.elements, self.weights) + unit_indices * GOLDEN_GAMMA
        return np.split(members, counts_to_offsets(self.weights)[self.offsets[1:-1]])


def shingle_bags(texts: pa.LargeStringArray, width: int) -> Bags:
    """Count the lowercased shingles of ``width`` words in each text. A shorter text forms a single shingle."""
    words = Words(pc.utf8_lower(texts))
    counts = np.maximum(words.counts - width + 1, 1)
    starts = concat_ranges(words.first[:-1], counts)
    offsets = counts_to_offsets(counts)
    shingles = hash_spans(
        words.hashes(),
        starts,
        np.minimum(starts + width, np.repeat(words.first[1:], counts)),
    )
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_boundary = np.ones(len(shingles) + 1, bool)
    is_boundary[1:-1] = shingles[1:] != shingles[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Bags(
        shingles[boundaries[:-1]],
        np.diff(boundaries),
        np.searchsorted(boundaries, offsets),
    )


def compute_signatures(bags: Bags, size: int, seed: int) -> np.ndarray:
    """Return one signature row of ``size`` components per bag.

    Weight levels form a hierarchy 1 | 2 | 3-4 | 5-8 | ..., where a single process represents all levels of a node at
    their combined rate. Random bits assign its points to individual levels, so a weight w needs only log w processes.
    A process stops as soon as its time passes the largest component of its bag's signature.
    """
    n_bags = len(bags.offsets) - 1
    n_nodes = np.frexp(bags.weights - 1)[1].astype(np.int64) + 1
    node = concat_ranges(np.zeros_like(n_nodes), n_nodes)
    levels_below = (1 << node) >> 1
    rate = np.maximum(levels_below, 1)
    level_limit = np.repeat(bags.weights, n_nodes) - levels_below
    bag = np.repeat(np.repeat(np.arange(n_bags), np.diff(bags.offsets)), n_nodes)
    state = np.repeat(bags.elements, n_nodes) ^ mix64(np.arange(64) + (seed << 6))[node]
    time = np.zeros(len(node), np.int64)

    signature = np.full(n_bags * size, _INFINITE_TIME)
    while len(bag):
        steps = np.arange(
            1, min(max(_POINTS_PER_BATCH // len(bag), 1), size) + 1, dtype=np.uint64
        )
        states = state + steps[:, None] * GOLDEN_GAMMA
        bits = mix64(states)
        interarrival_times = np.log(((bits >> 11) + 1) * 2.0**-53) * (-_TICKS / rate)
        times = time + np.cumsum(interarrival_times.astype(np.int64), axis=0)
        bits = mix64(bits)
        component = bag * size + ((bits >> 32) * size >> 32).view(np.int64)
        is_covered = bits.view(np.int64) & rate - 1 < level_limit
        np.minimum.at(
            signature,
            component.ravel(),
            np.where(is_covered, times, _INFINITE_TIME).ravel(),
        )

        active = np.flatnonzero(
            times[-1] < signature.reshape(n_bags, size).max(axis=1)[bag]
        )
        state, time, bag, rate, level_limit = (
            values[active] for values in (states[-1], times[-1], bag, rate, level_limit)
        )
    return signature.reshape(n_bags, size)
