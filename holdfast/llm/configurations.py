"""Bin packing over a length histogram, using the configuration linear program of Gilmore and Gomory (1961).

A configuration is a multiset of lengths that fits in one sequence. The LP chooses how often to use each configuration
to cover all items with the fewest sequences. Its size depends only on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping

import numpy as np

# The (length, item count) pairs in a sequence, sorted by descending length.
Configuration = tuple[tuple[int, int], ...]

# Maximum fraction of any length's demand covered in one step.
STEP_SHARE = 0.5

# A length's weight per token decays by a factor of exp(-DECAY) as its demand is covered. A small decay ranks a full
# sequence above almost any underfilled one, and breaks ties between full sequences in favour of less-covered lengths.
DECAY = 0.002

# Reweight and rebuild the cover until it is within this relative tolerance of the lower bound, up to MAX_COVERS times.
CONVERGENCE_TOLERANCE = 0.0002
MAX_COVERS = 12
LEARNING_RATE = 0.5

# Maximum number of lengths in each knapsack pricing subproblem.
PRICED_LENGTHS = 64

# Rounding thresholds to try. Fractional parts at or above the threshold are rounded up.
ROUND_UP_THRESHOLDS = (0.25, 0.5, 1.0)

_COVERAGE_EPSILON = 1e-9


def plan_sequences(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Return sequence counts per configuration that pack exactly the items in ``histogram`` (length to count)."""
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have 1 to {capacity:,} tokens.")
    fractional = solve_relaxation(histogram, capacity)
    return min(
        (
            _round_solution(fractional, histogram, capacity, threshold)
            for threshold in ROUND_UP_THRESHOLDS
        ),
        key=Counter.total,
    )


def solve_relaxation(
    histogram: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Approximate the LP relaxation using multiplicative weights.

    Each length starts with a weight proportional to its token count. After each cover, lengths assigned to low-weight
    configurations are upweighted so the next cover prioritizes them. Return the cover with the fewest sequences.
    """
    lengths = np.array(sorted(histogram, reverse=True), np.int64)
    demand = np.array([histogram[length] for length in lengths.tolist()], float)
    lower_bound = max(lengths @ demand / capacity, demand[2 * lengths > capacity].sum())
    weights, covers = lengths / capacity, []
    for _ in range(MAX_COVERS):
        cover, mean_config_weights = _build_fractional_cover(
            lengths, demand, weights, capacity
        )
        covers.append(cover)
        if cover.total() <= lower_bound * (1 + CONVERGENCE_TOLERANCE) + 2:
            break
        weights = (
            weights
            * (mean_config_weights / mean_config_weights.max()) ** -LEARNING_RATE
        )
    return min(covers, key=Counter.total)


def _build_fractional_cover(
    lengths: np.ndarray, demand: np.ndarray, weights: np.ndarray, capacity: int
) -> tuple[Counter[Configuration], np.ndarray]:
    """Return a fractional cover and, for each length, the mean weight of the configurations that cover it.

    Each step selects the highest-weight uncovered length, fills the rest of its sequence to maximize weight, and adds
    a fractional amount of that configuration. Weights decay as demand is covered, and fully covered lengths are
    excluded (Young, 2001).
    """
    uncovered = np.ones(len(lengths))
    mean_config_weights = np.zeros(len(lengths))
    cover, rng = Counter(), np.random.default_rng(0)
    while len(active := np.flatnonzero(uncovered > _COVERAGE_EPSILON)):
        heaviest = active[weights[active].argmax()]
        free_space = capacity - lengths[heaviest]
        priced = _lengths_to_price(
            active[lengths[active] <= free_space],
            lengths,
            uncovered * demand,
            free_space,
            rng,
        )
        available = np.ceil(uncovered[priced] * demand[priced]).astype(np.int64) - (
            priced == heaviest
        )
        decayed_weights = weights[priced] * np.exp(DECAY * (uncovered[priced] - 1))
        item_counts = np.zeros(len(lengths), np.int64)
        item_counts[priced] = solve_bounded_knapsack(
            lengths[priced], decayed_weights, available, free_space
        )
        item_counts[heaviest] += 1

        selected = np.flatnonzero(item_counts)
        amount = (
            np.minimum(uncovered[selected], STEP_SHARE)
            * demand[selected]
            / item_counts[selected]
        ).min()
        covered = amount * item_counts[selected] / demand[selected]
        uncovered[selected] -= covered
        mean_config_weights[selected] += covered * (
            weights[selected] @ item_counts[selected]
        )
        cover[
            tuple(zip(lengths[selected].tolist(), item_counts[selected].tolist()))
        ] += amount
    return cover, mean_config_weights


def solve_bounded_knapsack(
    lengths: np.ndarray, weights: np.ndarray, available: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the item counts per length that maximize total weight within ``capacity``, using dynamic programming."""
    best, bundles = np.zeros(capacity + 1), []
    for index, (length, weight, remaining) in enumerate(
        zip(lengths.tolist(), weights.tolist(), available.tolist())
    ):
        remaining = min(remaining, capacity // length)
        count = 1
        while remaining > 0:
            size = length * count
            with_bundle = best[: capacity + 1 - size] + weight * count
            bundles.append((index, count, size, with_bundle > best[size:]))
            np.maximum(best[size:], with_bundle, out=best[size:])
            remaining -= count
            count = min(2 * count, remaining)
    item_counts = np.zeros(len(lengths), np.int64)
    for index, count, size, improves in reversed(bundles):
        if size <= capacity and improves[capacity - size]:
            item_counts[index] += count
            capacity -= size
    return item_counts


def _lengths_to_price(
    candidates: np.ndarray,
    lengths: np.ndarray,
    remaining_demand: np.ndarray,
    free_space: int,
    rng: np.random.Generator,
) -> np.ndarray:
    """Select length indices for partial pricing.

    Sample lengths weighted by remaining tokens, then add the longest length that fits alongside each sample and the
    longest that fits alone.
    """
    if len(candidates) <= PRICED_LENGTHS:
        return candidates
    sampling_keys = rng.exponential(size=len(candidates)) / (
        remaining_demand[candidates] * lengths[candidates]
    )
    sampled = candidates[
        np.argpartition(sampling_keys, PRICED_LENGTHS // 2)[: PRICED_LENGTHS // 2 - 1]
    ]
    complements = np.searchsorted(
        -lengths[candidates], np.append(lengths[sampled], 0) - free_space
    )
    return np.union1d(sampled, candidates[complements[complements < len(candidates)]])


def _round_solution(
    fractional: Counter[Configuration],
    histogram: Mapping[int, int],
    capacity: int,
    threshold: float,
) -> Counter[Configuration]:
    """Round counts down, round up the largest fractional parts while items remain, and pack the rest by best fit."""
    plan, unassigned = Counter(), Counter(histogram)
    rounded_down = [
        (configuration, int(amount)) for configuration, amount in fractional.items()
    ]
    by_fraction = sorted(
        fractional, key=lambda configuration: -(fractional[configuration] % 1)
    )
    round_ups = [
        (configuration, 1)
        for configuration in by_fraction
        if fractional[configuration] % 1 >= threshold
    ]
    for configuration, target_count in rounded_down + round_ups:
        if count := min(
            target_count,
            *(unassigned[length] // n_items for length, n_items in configuration),
        ):
            plan[configuration] += count
            unassigned.subtract(
                {length: n_items * count for length, n_items in configuration}
            )
    return _best_fit(plan, unassigned, capacity)


def _best_fit(
    plan: Counter[Configuration], unassigned: Mapping[int, int], capacity: int
) -> Counter[Configuration]:
    """Pack unassigned items using best-fit decreasing, processing identical sequences as a group."""
    groups = sorted(
        (capacity - sum(a * b for a, b in config), config, count)
        for config, count in plan.items()
    )
    for length, remaining in sorted(unassigned.items(), reverse=True):
        while remaining:
            best_index = bisect_left(groups, (length,))
            fits_existing = best_index < len(groups)
            free_space, config, count = (
                groups.pop(best_index) if fits_existing else (capacity, (), remaining)
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            new_config = tuple(
                sorted(
                    (Counter(dict(config)) + Counter({length: per_sequence})).items(),
                    reverse=True,
                )
            )
            insort(groups, (free_space - per_sequence * length, new_config, n_filled))
            if fits_existing and n_filled < count:
                insort(groups, (free_space, config, count - n_filled))
            remaining -= per_sequence * n_filled
    result = Counter()
    for _, config, count in groups:
        result[config] += count
    return result
