"""Decision trees stored as a flat node array: histogram-based split finding, tree traversal and pruning."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from holdfast.learning.columns import Columns, Inputs

# ``left`` is the offset to the left child (0 for leaves); the right child follows it. Values <= ``threshold`` go left.
NODE_DTYPE = np.dtype(
    [
        ("tree", "i4"),
        ("depth", "i1"),
        ("feature", "i2"),
        ("threshold", "f8"),
        ("left", "i4"),
        ("value", "f8"),
        ("cover", "f8"),
    ]
)

MAX_BINS = 32

_EPSILON = 1e-7

# Large arrays are processed in chunks of about this many elements so that they fit in the CPU cache.
_CHUNK_SIZE = 30_000

# With at least this many rows, each node's rows are tracked as a bitmask, up to the level and node limits below.
_BITWISE_ROWS = 2_500
_BITWISE_LEVELS = 16
_BITWISE_NODES = 256

# Up to this depth a path fits in one byte. Such trees are traversed as complete trees, batched to this memory budget.
_SHALLOW_DEPTH = 8
_SHALLOW_BYTES = 500_000


def new_leaves(tree_ids: np.ndarray, depth: int = 0) -> np.ndarray:
    """Create one empty leaf for each entry in ``tree_ids``."""
    nodes = np.zeros(len(tree_ids), NODE_DTYPE)
    nodes["tree"], nodes["depth"], nodes["threshold"] = tree_ids, depth, np.inf
    return nodes


class Bins:
    """A shard's binned features: one bin per distinct value, or quantile bins for high-cardinality features."""

    def __init__(self, inputs: np.ndarray):
        self.thresholds = np.full((inputs.shape[1], MAX_BINS), np.inf)
        self.codes = np.empty(inputs.shape, np.uint8)
        for feature, column in enumerate(inputs.T):
            values, counts = np.unique(column, return_counts=True)
            cuts = np.arange(len(values) - 1)
            if len(values) > MAX_BINS:
                ranks = np.arange(1, MAX_BINS) * len(column) / MAX_BINS
                cuts = np.intersect1d(cuts, np.searchsorted(counts.cumsum(), ranks))
            self.thresholds[feature, : len(cuts)] = (
                values[cuts] + values[cuts + 1]
            ) / 2
            self.codes[:, feature] = np.searchsorted(
                self.thresholds[feature, : len(cuts)], column
            )
        self.sizes = np.isfinite(self.thresholds).sum(axis=1) + 1

    def histograms(
        self,
        candidates: np.ndarray,
        node: np.ndarray,
        rows: np.ndarray,
        amounts: np.ndarray,
    ) -> np.ndarray:
        """Sum each statistic in ``amounts`` by node, candidate feature and bin, returning one flat row per statistic.

        The first two statistics are packed into a complex number so that they accumulate in a single pass.
        """
        sizes = self.sizes[candidates]
        n_candidates = candidates.shape[1]
        offsets = sizes.cumsum().reshape(candidates.shape) - sizes
        step = _CHUNK_SIZE // n_candidates + 1
        packed_stats = [np.column_stack(amounts[:2]).view(complex)[:, 0], *amounts[2:]]
        totals = [np.zeros(sizes.sum(), stat.dtype) for stat in packed_stats]
        for chunk in (
            slice(start, start + step) for start in range(0, len(rows), step)
        ):
            bin_idx = offsets.take(node[chunk], axis=0)
            if n_candidates == len(self.sizes):
                bin_idx += self.codes.take(rows[chunk], axis=0)
            else:
                bin_idx += self.codes.take(
                    candidates.take(node[chunk], axis=0)
                    + rows[chunk, None] * len(self.sizes)
                )
            for total, stat in zip(totals, packed_stats):
                np.add.at(total, bin_idx.ravel(), stat[chunk].repeat(n_candidates))
        return np.array([totals[0].real, totals[0].imag, *totals[1:]])


@dataclass(frozen=True)
class GrowthParams:
    """Tree growth hyperparameters. Each node samples ``features_per_node`` candidate features, or uses all if unset."""

    max_depth: int
    min_leaf_rows: int = 1
    min_leaf_weight: float = 0.0
    penalty: float = 0.0
    features_per_node: int | None = None

    def grow(
        self,
        bins: Bins,
        features: np.ndarray,
        sums: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator | None,
    ) -> np.ndarray:
        """Grow one tree per row of ``weights``. Trees are numbered from 0 and grown together, level by level.

        ``sums`` and ``weights`` have one column per shard row, and a weight of 0 excludes that row. Splits maximise
        sum^2 / weight over both children, which is the Gini gain for weighted labels and the Newton gain for
        gradients and Hessians.
        """
        node, rows = np.nonzero(weights)
        row_counts = [np.ones(len(rows))] * (self.min_leaf_rows > 1)
        amounts = np.array([sums[node, rows], weights[node, rows], *row_counts], float)
        levels = [new_leaves(np.arange(len(weights)))]
        parent_hists = None
        while len(levels) <= self.max_depth and len(rows) and len(features):
            level = levels[-1]
            candidates = features[None].repeat(len(levels[-1]), axis=0)
            if self.features_per_node:
                candidates = np.sort(
                    rng.permuted(candidates, axis=1)[:, : self.features_per_node]
                )
            if parent_hists is None:
                histograms = bins.histograms(candidates, node, rows, amounts)
            else:
                histograms = _histograms_by_subtraction(
                    parent_hists, bins, candidates, node, rows, amounts
                )
            feature, split_bin, is_split = self._best_splits(
                histograms, candidates, bins.sizes[candidates].ravel()
            )
            if not is_split.any():
                break
            left_child = 2 * (is_split.cumsum() - 1)
            level["feature"] = feature * is_split
            level["threshold"][is_split] = bins.thresholds[feature, split_bin][is_split]
            level["left"] = (len(level) - np.arange(len(level)) + left_child) * is_split
            levels.append(new_leaves(level["tree"][is_split].repeat(2), len(levels)))
            active = np.flatnonzero(is_split[node])
            node = node[active]
            rows = rows[active]
            amounts = amounts.take(active, axis=1)
            node = left_child[node] + (
                bins.codes.take(rows * len(bins.sizes) + feature[node])
                > split_bin[node]
            )
            if not self.features_per_node:
                parent_hists = histograms.reshape(len(amounts), len(level), -1)[
                    :, is_split
                ]
        return np.concatenate(levels, dtype=NODE_DTYPE)

    def _best_splits(
        self, histograms: np.ndarray, candidates: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each node's best feature, the last bin that goes left, and whether the split has positive gain."""
        ends = sizes.cumsum()
        starts = ends - sizes
        totals = np.add.reduceat(histograms, starts, axis=1)
        adjusted_hists = histograms.copy()
        adjusted_hists[:, starts[1:]] -= totals[:, :-1]
        left = adjusted_hists.cumsum(axis=1)
        (left_sum, right_sum), (left_weight, right_weight), *counts = zip(
            left, totals.repeat(sizes, axis=1) - left
        )
        is_valid = (
            np.minimum(left_weight, right_weight) >= self.min_leaf_weight + _EPSILON
        )
        if counts:
            is_valid &= np.minimum(*counts[0]) >= self.min_leaf_rows
        penalty = self.penalty or _EPSILON
        scores = is_valid * (
            left_sum**2 / (left_weight + penalty)
            + right_sum**2 / (right_weight + penalty)
        )

        first_idx = starts[:: candidates.shape[1]]
        last_idx = ends[candidates.shape[1] - 1 :: candidates.shape[1]] - 1
        best_scores = np.maximum.reduceat(scores, first_idx)
        maxima_idx = np.flatnonzero(
            scores == best_scores.repeat(last_idx + 1 - first_idx)
        )
        best_idx = maxima_idx[np.searchsorted(maxima_idx, first_idx)]
        selected = np.searchsorted(ends, best_idx, "right")
        parent_scores = left_sum[last_idx] ** 2 / (left_weight[last_idx] + penalty)
        return (
            candidates.ravel()[selected],
            best_idx - starts[selected],
            best_scores > parent_scores + _EPSILON,
        )


def _histograms_by_subtraction(
    parent_hists: np.ndarray,
    bins: Bins,
    candidates: np.ndarray,
    node: np.ndarray,
    rows: np.ndarray,
    amounts: np.ndarray,
) -> np.ndarray:
    """Build each smaller sibling's histogram from its rows, then subtract it from the parent's to get the other."""
    counts = np.bincount(node, minlength=len(candidates))
    smaller = np.arange(0, len(candidates), 2) + (counts[1::2] < counts[::2])
    selected = np.flatnonzero(node == smaller[node >> 1])
    histograms = bins.histograms(
        candidates, node[selected], rows[selected], amounts.take(selected, axis=1)
    )
    node_hists = histograms.reshape(len(amounts), len(candidates), -1)
    node_hists[:, smaller ^ 1] = parent_hists - node_hists[:, smaller]
    return histograms


def find_leaf_indices(nodes: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    """Return the index in ``nodes`` of each row's leaf, as an array of shape (n_trees, n_rows)."""
    return np.array(list(iter_tree_outputs(nodes, inputs)))


def iter_tree_outputs(
    nodes: np.ndarray, inputs: Inputs, values: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield, per tree, each row's leaf index in ``nodes``, or that leaf's entry in ``values`` if given."""
    for node_idx, paths in iter_leaf_assignments(nodes, inputs):
        yield (node_idx if values is None else values.take(node_idx)).take(paths)


def iter_leaf_assignments(
    nodes: np.ndarray, inputs: Inputs
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per tree, a lookup table of indices into ``nodes`` and the position of each row's leaf in that table.

    Either all rows in a leaf share one table entry, or each row has its own.
    """
    router = _Router(nodes, inputs)
    roots = np.flatnonzero(nodes["depth"] == 0)
    n_rows = len(inputs)
    rows = np.arange(n_rows)
    if n_rows < _BITWISE_ROWS:
        for batch in np.array_split(
            roots, min(len(roots) * n_rows // _CHUNK_SIZE + 1, len(roots))
        ):
            for leaves in router.step_down(
                batch.repeat(n_rows), np.tile(rows, len(batch))
            ).reshape(len(batch), n_rows):
                yield leaves, rows
        return
    for node_idx, paths in router.upper_levels(roots):
        yield (
            (router.step_down(node_idx.take(paths), rows), rows)
            if router.left.take(node_idx).any()
            else (node_idx, paths)
        )


def weighted_leaf_sums(
    nodes: np.ndarray, inputs: Inputs, labels: np.ndarray, bags: Iterable[np.ndarray]
) -> np.ndarray:
    """Return each leaf's weighted label sum and total weight. ``bags`` holds the sample weights for each tree.

    In deep trees, zero-weight rows are dropped after the upper levels.
    """
    router = _Router(nodes, inputs)
    totals = np.zeros((2, len(nodes)))
    for (node_idx, paths), weights in zip(
        router.upper_levels(np.flatnonzero(nodes["depth"] == 0)), bags
    ):
        if router.left.take(node_idx).any():
            rows = np.flatnonzero(weights > 0)
            leaves, weights = router.step_down(
                node_idx.take(paths.take(rows)), rows
            ), weights.take(rows)
            amounts = weights * labels.take(rows), weights
        else:
            leaves = node_idx
            amounts = [
                np.bincount(paths, x, len(node_idx))
                for x in (weights * labels, weights)
            ]
        for total, amount in zip(totals, amounts):
            np.add.at(total, leaves, amount)
    return totals


class _Router:
    """Routes rows through trees. Trees share few distinct split tests, so each is evaluated for all rows at once."""

    def __init__(self, nodes: np.ndarray, inputs: Inputs):
        self.left = nodes["left"].astype(np.intp)
        self.n_rows = len(inputs)
        self.depth = int(nodes["depth"].max())
        internal = np.flatnonzero(self.left)
        self.test_of = np.full(len(nodes), -1)
        thresholds = nodes["threshold"][internal]
        features = nodes["feature"][internal].astype(np.intp)
        cut_points = np.unique(thresholds)
        keys = features * len(cut_points) + np.searchsorted(cut_points, thresholds)
        unique_keys = np.unique(keys)
        self.test_of[internal] = np.searchsorted(unique_keys, keys)
        self.tests = [
            (key // len(cut_points), cut_points[key % len(cut_points)])
            for key in unique_keys.tolist()
        ]
        self.columns = Columns.of(inputs).columns

    @cached_property
    def ranked(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The rank-encoded inputs, plus each node's column offset and the highest rank that goes left.

        A value's rank is the number of thresholds it exceeds. Ranks use an eighth of the memory of the raw values,
        which matters because traversal accesses columns at random.
        """
        dtype = np.min_scalar_type(
            np.bincount([feature for feature, _ in self.tests]).max()
        )
        ranks = np.zeros((len(self.columns), self.n_rows), dtype)
        next_rank = [0] * len(self.columns)
        starts = np.zeros(len(self.tests) + 1, np.intp)
        limits = np.full(len(self.tests) + 1, np.iinfo(dtype).max, dtype)
        for test_idx, (feature, threshold) in enumerate(self.tests):
            ranks[feature] += self.columns[feature].exceeds(threshold)
            starts[test_idx], limits[test_idx] = (
                feature * self.n_rows,
                next_rank[feature],
            )
            next_rank[feature] += 1
        return ranks, starts[self.test_of], limits[self.test_of]

    def step_down(self, node_idx: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Advance each row's entry in ``node_idx`` to its leaf, in place. Finished rows leave the active set."""
        active = np.flatnonzero(self.left.take(node_idx) > 0)
        current = node_idx.take(active)
        rows = rows.take(active)
        while len(active):
            ranks, starts, limits = self.ranked
            for _ in range(3):
                current += self.left.take(current) + (
                    ranks.take(starts.take(current) + rows) > limits.take(current)
                )
            node_idx[active] = current
            remaining = np.flatnonzero(self.left.take(current) > 0)
            active = active.take(remaining)
            current = current.take(remaining)
            rows = rows.take(remaining)
        return node_idx

    def upper_levels(
        self, roots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per tree, a path-to-node lookup table and each row's path, encoded as one bit per level."""
        # Leaves index the last mask, which is all zeros, so no row goes right.
        test_masks = np.zeros((len(self.tests) + 1, (self.n_rows + 7) // 8), np.uint8)
        for test_idx, (feature, threshold) in enumerate(self.tests):
            test_masks[test_idx] = np.packbits(self.columns[feature].exceeds(threshold))
        traverse = (
            self._complete_levels
            if self.depth <= _SHALLOW_DEPTH
            else self._narrow_levels
        )
        return (
            (node_idx, paths.astype(np.intp))
            for node_idx, paths in traverse(roots, test_masks)
        )

    def _complete_levels(
        self, roots: np.ndarray, test_masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse all levels of shallow trees. Each left child reuses its parent's row mask to avoid a copy."""
        current = roots[None]
        level_tests = []
        n_bytes = test_masks.shape[1]
        for _ in range(self.depth):
            left = self.left.take(current)
            level_tests.append(self.test_of.take(current))
            current = np.vstack((current + left, current + left + (left > 0)))
        batch_size = min(
            _SHALLOW_BYTES // (len(current) * n_bytes + 3 * self.n_rows + 1) + 1,
            len(roots),
        )
        buffer = np.empty((len(current) * batch_size, n_bytes), np.uint8)
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(roots), batch_size)
        ):
            node_idx, right_masks = current[:, batch].T, []
            row_masks = buffer[: node_idx.size].reshape(
                len(current), len(node_idx), n_bytes
            )
            row_masks[0] = 255
            for level in level_tests:
                parent = row_masks[: len(level)]
                right = row_masks[len(level) : 2 * len(level)]
                test_masks.take(level[:, batch], axis=0, out=right, mode="wrap")
                right &= parent
                right_masks.append(np.bitwise_or.reduce(right))
                if level is not level_tests[-1]:
                    parent ^= right
            paths = np.zeros((len(node_idx), self.n_rows), np.uint8)
            for right_mask in reversed(right_masks):
                paths += paths
                paths += np.unpackbits(right_mask, axis=1, count=self.n_rows)
            yield from zip(node_idx, paths)

    def _narrow_levels(
        self, roots: np.ndarray, test_masks: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse the upper levels of deep trees, stopping early if a level has too many split nodes."""
        is_split, test_of = self.left > 0, self.test_of
        left_child = np.arange(len(is_split)) + self.left
        children = np.column_stack((left_child, left_child + is_split))
        all_rows_mask = np.packbits(np.ones((1, self.n_rows), bool), axis=1)
        for node_idx in roots[:, None]:
            current = node_idx
            row_masks = all_rows_mask
            paths = np.zeros(self.n_rows, np.uint8)
            for level in range(_BITWISE_LEVELS):
                (active,) = is_split.take(current).nonzero()
                if not 0 < len(active) <= _BITWISE_NODES:
                    break
                if len(active) < len(current):
                    current = current.take(active)
                    row_masks = row_masks.take(active, axis=0)
                child_masks = np.empty((2, *row_masks.shape), np.uint8)
                right = np.bitwise_and(
                    row_masks,
                    test_masks.take(test_of.take(current), axis=0),
                    out=child_masks[1],
                )
                np.bitwise_xor(row_masks, right, out=child_masks[0])
                if level == 8:
                    paths = paths.astype(np.uint16)
                paths += paths
                paths += np.unpackbits(np.bitwise_or.reduce(right), count=self.n_rows)
                node_idx = children.take(node_idx, axis=0).ravel()
                current = children.take(current, axis=0).T.ravel()
                row_masks = child_masks.reshape(len(current), -1)
            yield node_idx, paths


def with_leaf_values(
    nodes: np.ndarray, values: np.ndarray, covers: np.ndarray
) -> np.ndarray:
    """Return a copy with the given leaves. Internal nodes get their children's total cover and weighted mean value."""
    totals = np.stack((values * covers, covers))
    internal = np.flatnonzero(nodes["left"])
    for depth in reversed(range(nodes["depth"].max())):
        parents = internal[nodes["depth"][internal] == depth]
        children = parents + nodes["left"][parents]
        totals[:, parents] = totals[:, children] + totals[:, children + 1]
    updated = nodes.copy()
    updated["value"], updated["cover"] = values, totals[1]
    updated["value"][internal] = totals[0, internal] / np.maximum(
        totals[1, internal], np.finfo(float).tiny
    )
    return updated


def prune_trees(
    nodes: np.ndarray, prune_mask: np.ndarray, last_tree: int | None = None
) -> np.ndarray:
    """Return the trees up to and including ``last_tree``, with the nodes in ``prune_mask`` collapsed into leaves."""
    is_split = (nodes["left"] > 0) & ~prune_mask
    keep_mask = (nodes["depth"] == 0) & (
        True if last_tree is None else nodes["tree"] <= last_tree
    )
    frontier = np.flatnonzero(keep_mask)
    while len(parents := frontier[is_split[frontier]]):
        frontier = ((parents + nodes["left"][parents])[:, None] + (0, 1)).ravel()
        keep_mask[frontier] = True
    new_idx = keep_mask.cumsum()
    pruned = nodes[keep_mask]
    pruned["left"] = (
        new_idx[np.flatnonzero(keep_mask) + pruned["left"]] - new_idx[keep_mask]
    ) * is_split[keep_mask]
    pruned["threshold"][~is_split[keep_mask]] = np.inf
    return pruned


def split_gains(nodes: np.ndarray, n_features: int) -> np.ndarray:
    """Return the total impurity decrease for each feature."""
    internal = np.flatnonzero(nodes["left"])
    left, right = (nodes[internal + nodes["left"][internal] + side] for side in (0, 1))
    gains = (
        left["cover"]
        * right["cover"]
        / nodes["cover"][internal]
        * (left["value"] - right["value"]) ** 2
    )
    return np.bincount(nodes["feature"][internal], gains, n_features)


def heap_numbers(nodes: np.ndarray) -> np.ndarray:
    """Return each node's heap index within its tree: the root is 1, and node k has children 2k and 2k + 1."""
    heap_idx = np.ones(len(nodes), np.int64)
    internal = np.flatnonzero(nodes["left"])
    for depth in range(nodes["depth"].max()):
        parents = internal[nodes["depth"][internal] == depth]
        for side in (0, 1):
            heap_idx[parents + nodes["left"][parents] + side] = (
                2 * heap_idx[parents] + side
            )
    return heap_idx
