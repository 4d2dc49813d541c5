"""Model families. Each learner holds its hyperparameters and fits a predictor in a few passes over sharded data.

Spark ML runs one job per level of each tree, which adds up to thousands per model. Here, shards are picked round-robin
to choose the splits for a whole group of trees from their local rows, and a single aggregation over all rows computes
the group's leaf values. Neural networks train on all shards in parallel, with weights averaged between rounds.

In cross-validation, the tree models for all folds are trained together. They use the same random stream in each shard,
so it is generated once for all of them, and each model is identical to one trained separately.
"""

import math
from collections import deque
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from dataclasses import asdict, dataclass, replace
from functools import partial
from itertools import pairwise
from typing import ClassVar

import numpy as np
from pyspark import SparkContext
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector

from holdfast.learning.large_trees import LargeTrees, Packed
from holdfast.learning.nodes import (
    NODE_DTYPE,
    Bins,
    GrowthParams,
    prune_trees,
    new_leaves,
    iter_leaf_assignments,
    iter_tree_outputs,
    weighted_leaf_sums,
    with_leaf_values,
)
from holdfast.learning.predictors import (
    WEIGHT_DTYPE,
    Guess,
    Network,
    Predictor,
    Trees,
    sigmoid,
)
from holdfast.learning.shards import Examples, Fits, Shard
from holdfast.operators.splits import SEED

# Node ids double at each level, so this is the maximum depth whose ids fit in 64 bits.
UNLIMITED_DEPTH = 62

# Models with more nodes than this are moved out of driver memory during training.
MAX_DRIVER_NODES = 30_000

# Leaf values of large forests are computed in parts of at most this many nodes, or one tree group if that is larger.
NODES_PER_PART = 300_000

# Decay rates for Adam's first and second moment estimates (Kingma and Ba, 2015).
_ADAM_DECAYS = 0.9, 0.999


@dataclass(frozen=True, kw_only=True)
class Learner:
    """Base class for model families. Lowering a ``nested`` hyperparameter gives a submodel of the larger model."""

    name: ClassVar[str]
    nested: ClassVar[tuple[str, ...]] = ()
    seed: int = SEED

    def train(self, examples: Examples) -> Predictor:
        """Fit a model."""
        raise NotImplementedError

    def train_each(self, fits: Fits) -> list[Predictor]:
        """Fit one model per training set in ``fits``, equivalent to calling ``train`` on each."""
        return fits.apart(lambda fit_idx: self.train(fits.each[fit_idx]))

    def part_of(self, full_model: Predictor) -> Predictor:
        """Extract this learner's model from one fitted with larger ``nested`` hyperparameters."""
        return full_model

    @property
    def settings(self) -> dict:
        """The family name and all hyperparameters as a JSON-serialisable dict."""
        return {"family": self.name, **asdict(self)}

    def _draws(self, *salt: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, len(salt), *salt])


@dataclass(frozen=True, kw_only=True)
class RandomGuess(Learner):
    """Baseline that ignores the features and randomly predicts churn at the training churn rate."""

    name = "dummy"

    def train(self, examples: Examples) -> Guess:
        prior = examples.churned / max(examples.churned + examples.retained, 1)
        return Guess(np.zeros(0, WEIGHT_DTYPE), prior, self._draws().random())


@dataclass(frozen=True, kw_only=True)
class _Forest(Learner):
    nested = ("n_trees", "max_depth")
    n_trees: int
    max_depth: int
    min_leaf_rows: int
    trees_per_group: int = 25

    def train(self, examples: Examples) -> Trees:
        return self.train_each(Fits([examples]))[0]

    def train_each(self, fits: Fits) -> list[Trees]:
        sc = fits.blocks.context
        group_starts = range(0, self.n_trees, self.trees_per_group)

        def collect_groups(
            starts: list[int], extract: Callable[[Packed], object]
        ) -> list[dict]:
            def select_groups(partition: Iterator[dict[int, Packed]]) -> list[tuple]:
                return [
                    (start, extract(groups[start]))
                    for groups in partition
                    for start in starts
                    if start in groups
                ]

            partition_ids = sorted(
                {group_starts.index(start) % fits.n_shards for start in starts}
            )
            return fits.apart(
                lambda fit_idx: dict(
                    sc.runJob(proposals[fit_idx], select_groups, partition_ids)
                )
            )

        with ExitStack() as stack:
            propose_fns = (
                partial(self._propose, group_starts, fit.n_shards, fit.balancing_weight)
                for fit in fits.each
            )
            proposals = [
                stack.enter_context(fit.kept(propose_fn))
                for fit, propose_fn in zip(fits.each, propose_fns)
            ]
            node_counts = collect_groups(list(group_starts), lambda group: group.size)
            oversized = [
                sum(sizes.values()) > MAX_DRIVER_NODES for sizes in node_counts
            ]
            forests = [[] for _ in node_counts]
            for batch in _batch_tree_groups(
                [
                    (start, max(sizes[start] for sizes in node_counts))
                    for start in group_starts
                ]
            ):
                for fit_idx, packed in enumerate(
                    self._measured(
                        fits, batch, collect_groups(batch, lambda group: group)
                    )
                ):
                    forests[fit_idx].append(
                        packed.shared(sc) if oversized[fit_idx] else packed.nodes()
                    )
        return [
            (
                LargeTrees(parts, boosted=False)
                if is_large
                else Trees(np.concatenate(parts), boosted=False)
            )
            for parts, is_large in zip(forests, oversized)
        ]

    def part_of(self, full_model: Trees) -> Trees:
        return full_model.cut(self.max_depth, self.n_trees)

    def _propose(
        self, group_starts: range, n_shards: int, pos_weight: float, shard: Shard
    ) -> dict[int, Packed]:
        """Grow the tree groups assigned to this shard and return them keyed by first tree id."""
        bins = Bins(shard.inputs)
        features = np.arange(shard.inputs.shape[1])
        groups = {}
        growth = GrowthParams(
            self.max_depth,
            self.min_leaf_rows,
            features_per_node=math.ceil(math.sqrt(len(features))),
        )
        for start in group_starts[shard.number :: n_shards]:
            (bags,) = self._bags([shard], [pos_weight], start)
            weights = np.array(list(bags))
            nodes = growth.grow(
                bins, features, weights * shard.labels, weights, self._draws(start)
            )
            nodes["tree"] += start
            groups[start] = Packed.of(nodes)
        return groups

    def _measured(
        self, fits: Fits, group_starts: list[int], groups: list[dict[int, Packed]]
    ) -> list[Packed]:
        """Set each leaf to its weighted churn rate, aggregated over all rows of the corresponding training set."""
        pos_weights = [examples.balancing_weight for examples in fits.each]

        def compute_leaf_sums(shards: list[Shard]) -> Iterator[np.ndarray]:
            sums = [[] for _ in shards]
            for start in group_starts:
                for fit_idx, bags in enumerate(self._bags(shards, pos_weights, start)):
                    nodes = groups[fit_idx][start].nodes()
                    shard = shards[fit_idx]
                    sums[fit_idx].append(
                        weighted_leaf_sums(nodes, shard.columns, shard.labels, bags)[
                            :, nodes["left"] == 0
                        ]
                    )
            return map(np.hstack, sums)

        def fill_leaf_values(fit_idx: int, leaf_sums: np.ndarray) -> Packed:
            nodes = np.concatenate(
                [groups[fit_idx][start].nodes() for start in group_starts]
            )
            churned, covers = totals = np.zeros((2, len(nodes)))
            totals[:, nodes["left"] == 0] = leaf_sums
            rates = np.divide(
                churned, covers, out=np.full(len(covers), 0.5), where=covers > 0
            )
            return Packed.of(with_leaf_values(nodes, rates, covers))

        return fits.add_up_remotely(compute_leaf_sums, fill_leaf_values)

    def _group_size(self, start: int) -> int:
        return min(self.trees_per_group, self.n_trees - start)

    def _bags(
        self, shards: list[Shard], pos_weights: list[float], start: int
    ) -> Iterator[Iterator[np.ndarray]]:
        """For each shard in a block, yield the sample weights of every tree in the group."""
        raise NotImplementedError


def _draw_per_shard(
    shards: list[Shard], n_trees: int, sample_fn: Callable[[int], np.ndarray]
) -> list[np.ndarray]:
    """Return a (trees, rows) array of random values per shard, each a prefix of one stream that is generated once."""
    sizes = [len(shard.labels) for shard in shards]
    stream = np.concatenate([sample_fn(max(sizes)) for _ in range(n_trees)])
    return [stream[: n_trees * size].reshape(n_trees, size) for size in sizes]


def _batch_tree_groups(group_sizes: list[tuple[int, int]]) -> list[list[int]]:
    """Greedily batch consecutive tree groups up to ``NODES_PER_PART`` nodes. A larger group gets its own batch."""
    batches, capacity = [], 0
    for group, size in group_sizes:
        if size > capacity:
            batches.append([])
            capacity = NODES_PER_PART
        batches[-1].append(group)
        capacity -= size
    return batches


@dataclass(frozen=True, kw_only=True)
class RandomForest(_Forest):
    """Random forest. If ``balanced`` is set, both classes get the same total weight."""

    name = "random_forest"
    n_trees: int = 300
    max_depth: int = 8
    min_leaf_rows: int = 4
    balanced: bool = True

    def _bags(
        self, shards: list[Shard], pos_weights: list[float], start: int
    ) -> Iterator[Iterator[np.ndarray]]:
        rng = self._draws(start, shards[0].number)
        bag_counts = _draw_per_shard(
            shards,
            self._group_size(start),
            lambda size: rng.poisson(size=size).astype(np.uint8),
        )
        for shard, pos_weight, counts in zip(shards, pos_weights, bag_counts):
            yield map(
                partial(
                    np.multiply,
                    np.where(shard.labels, pos_weight if self.balanced else 1.0, 1.0),
                ),
                counts,
            )


@dataclass(frozen=True, kw_only=True)
class BalancedForest(_Forest):
    """Forest that undersamples the majority class to the size of the minority class, independently for each tree."""

    name = "balanced_forest"
    n_trees: int = 500
    max_depth: int = UNLIMITED_DEPTH
    min_leaf_rows: int = 2

    def _bags(
        self, shards: list[Shard], pos_weights: list[float], start: int
    ) -> Iterator[Iterator[np.ndarray]]:
        def undersample(shard: Shard, pos_weight: float) -> Iterator[np.ndarray]:
            rng = self._draws(start, shard.number)
            for _ in range(self._group_size(start)):
                in_bag = shard.labels == (pos_weight >= 1)
                in_bag[rng.permutation(np.flatnonzero(~in_bag))[: in_bag.sum()]] = True
                yield in_bag.astype(float)

        return map(undersample, shards, pos_weights)


@dataclass(frozen=True, kw_only=True)
class BoostedTrees(Learner):
    """Newton boosting with logistic loss. If ``churn_weight`` is unset, both classes get the same total weight.

    ``row_share`` and ``column_share`` are the per-tree row and feature subsampling ratios. ``penalty`` is the L2
    regularisation on leaf values, and ``min_child_weight`` is the minimum Hessian sum in each child of a split. Tree 0
    is a single leaf holding the initial log-odds.
    """

    name = "boosted_trees"
    nested = ("n_trees",)
    n_trees: int = 300
    max_depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    churn_weight: float | None = None
    column_share: float = 1.0
    min_child_weight: float = 1.0
    penalty: float = 1.0
    trees_per_group: int = 50

    def train(self, examples: Examples) -> Trees:
        return deque(self.in_groups(examples), maxlen=1).pop()

    def train_each(self, fits: Fits) -> list[Trees]:
        return deque(self._in_step(fits), maxlen=1).pop()

    def part_of(self, full_model: Trees) -> Trees:
        return full_model.cut(self.max_depth, self.n_trees + 1)

    def in_groups(self, examples: Examples) -> Iterator[Trees]:
        """Train incrementally, yielding the model after each group of trees."""
        return (model for (model,) in self._in_step(Fits([examples])))

    def drawn_inputs(self, tree_id: int, width: int) -> np.ndarray:
        """Sample the indices of the features that a tree may split on."""
        return np.sort(
            self._draws(tree_id).permutation(width)[
                : math.floor(round(self.column_share * width, 9))
            ]
        )

    def restrained(self, examples: Examples, model: Trees) -> Trees:
        """Recompute node covers as exact Hessian sums over all rows and prune splits that violate ``min_child_weight``."""
        churn_weight = self.churn_weight or examples.balancing_weight

        def sum_hessians(shard: Shard) -> np.ndarray:
            margins = np.zeros(len(shard.labels))
            totals = np.zeros(len(nodes))
            for leaves in iter_tree_outputs(nodes, shard.inputs):
                probs = sigmoid(margins)
                np.add.at(
                    totals,
                    leaves,
                    np.where(shard.labels, churn_weight, 1) * probs * (1 - probs),
                )
                margins += nodes["value"][leaves]
            return totals

        nodes = model.table
        while True:
            nodes = with_leaf_values(
                nodes, nodes["value"], examples.add_up(sum_hessians)
            )
            left = np.arange(len(nodes)) + nodes["left"]
            is_split = nodes["left"] > 0
            min_child_cover = np.minimum(
                nodes["cover"][left], nodes["cover"][left + is_split]
            )
            prune_mask = is_split & (min_child_cover < self.min_child_weight)
            if not prune_mask.any():
                return Trees(nodes, boosted=True)
            nodes = prune_trees(nodes, prune_mask)

    def _in_step(self, fits: Fits) -> Iterator[list[Trees]]:
        """Train all fits together, yielding their models after each group of trees."""
        weights, models = [
            self.churn_weight or examples.balancing_weight for examples in fits.each
        ], []
        for examples, churn_weight in zip(fits.each, weights):
            bias = math.log(
                max(churn_weight * examples.churned, 0.5) / max(examples.retained, 0.5)
            )
            models.append(
                Trees(
                    with_leaf_values(
                        new_leaves(np.zeros(1)), np.full(1, bias), np.ones(1)
                    ),
                    boosted=True,
                )
            )
        for group_idx, start in enumerate(
            range(1, self.n_trees + 1, self.trees_per_group)
        ):
            tree_ids = range(start, min(start + self.trees_per_group, self.n_trees + 1))
            groups = self._next_groups(
                fits, models, tree_ids, (self.seed + group_idx) % fits.n_shards, weights
            )
            yield (
                models := [
                    _append_trees(model, group, fits.blocks.context)
                    for model, group in zip(models, groups)
                ]
            )

    def _next_groups(
        self,
        fits: Fits,
        models: list[Trees],
        numbers: range,
        shard_id: int,
        weights: list[float],
    ) -> list[np.ndarray]:
        """Grow each fit's next trees on one shard, then set leaves to the Newton step aggregated over all shards."""

        def sample_rows(shards: list[Shard]) -> list[np.ndarray | None]:
            if self.row_share >= 1:
                return [None] * len(shards)
            rng = self._draws(numbers[0], shards[0].number)
            return _draw_per_shard(
                shards, len(numbers), lambda size: rng.random(size) < self.row_share
            )

        def propose_trees(fit_idx: int) -> list[np.ndarray]:
            def grow_trees(shard: Shard) -> list[np.ndarray]:
                return [tree for tree, _ in boost(shard, *sample_rows([shard]))]

            boost = partial(self._boost, numbers, models[fit_idx], weights[fit_idx])
            return fits.each[fit_idx].from_shards(grow_trees, [shard_id])[0]

        def compute_leaf_sums(shards: list[Shard]) -> np.ndarray:
            boosted = map(
                partial(self._boost, numbers),
                models,
                weights,
                shards,
                sample_rows(shards),
                proposals,
            )
            return np.hstack([sums for steps in boosted for _, sums in steps])

        proposals = fits.apart(propose_trees)
        groups = [np.concatenate(trees) for trees in proposals]
        totals = np.hsplit(
            fits.add_up(compute_leaf_sums),
            np.cumsum([len(group) for group in groups])[:-1],
        )
        return [
            with_leaf_values(group, self._steps(sums), sums[1])
            for group, sums in zip(groups, totals)
        ]

    def _boost(
        self,
        numbers: range,
        model: Trees,
        churn_weight: float,
        shard: Shard,
        row_masks: np.ndarray | None,
        fixed_trees: list[np.ndarray] | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Grow the next trees, or reuse ``fixed_trees``, and yield each with its per-leaf gradient and Hessian sums."""
        growth = GrowthParams(
            self.max_depth, min_leaf_weight=self.min_child_weight, penalty=self.penalty
        )
        margins = model.summed(shard.columns)[0]
        bins = None if fixed_trees else Bins(shard.inputs)
        weights = np.where(shard.labels, churn_weight, 1.0)
        grad_hess = np.empty((2, len(margins)))
        if fixed_trees:
            local_indices = np.concatenate(
                [np.arange(len(tree)) for tree in fixed_trees]
            )
            assignments = iter_leaf_assignments(
                np.concatenate(fixed_trees, dtype=NODE_DTYPE), shard.columns
            )
        for i, tree_id in enumerate(numbers):
            _fill_gradients_and_hessians(
                grad_hess,
                margins,
                shard.labels,
                weights if row_masks is None else weights * row_masks[i],
            )
            if fixed_trees:
                tree, (leaves, paths) = fixed_trees[i], next(assignments)
                leaves = local_indices.take(leaves)
            else:
                tree = growth.grow(
                    bins,
                    self.drawn_inputs(tree_id, len(bins.sizes)),
                    *grad_hess[:, None],
                    None,
                )
                tree["tree"] = tree_id
                ((leaves, paths),) = iter_leaf_assignments(tree, shard.columns)
            path_sums = (
                np.bincount(paths, values, len(leaves)) for values in grad_hess
            )
            sums = np.array(
                [np.bincount(leaves, values, len(tree)) for values in path_sums], float
            )
            margins += (
                self._steps(sums)
                .take(leaves)
                .take(paths, out=grad_hess[0], mode="wrap")
            )
            yield tree, sums

    def _steps(self, sums: np.ndarray) -> np.ndarray:
        return self.learning_rate * sums[0] / np.maximum(sums[1] + self.penalty, 1e-12)


def _append_trees(model: Trees, group: np.ndarray, sc: SparkContext) -> Trees:
    """Return the boosted model with a tree group appended. For large models, each group is broadcast only once."""
    if not isinstance(model, LargeTrees):
        if len(model.table) + len(group) <= MAX_DRIVER_NODES:
            return Trees(np.concatenate((model.table, group)), boosted=True)
        model = LargeTrees([Packed.of(model.table).shared(sc)], boosted=True)
    return LargeTrees([*model.shared, Packed.of(group).shared(sc)], boosted=True)


def _fill_gradients_and_hessians(
    out: np.ndarray, margins: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> None:
    """Write each example's weighted negative gradient and Hessian of the log loss into the two rows of ``out``."""
    gradients, hessians = out
    probs = sigmoid(margins, out=gradients)
    np.subtract(1, probs, out=hessians)
    hessians *= probs
    np.subtract(labels, probs, out=gradients)
    out *= weights


@dataclass(frozen=True, kw_only=True)
class NeuralNet(Learner):
    """Fully connected network trained with Adam and federated averaging across shards (McMahan et al., 2017).

    10% of rows are held out for validation. Training stops early after ``patience`` rounds without improvement in
    validation loss.
    """

    name = "neural_net"
    hidden_layers: tuple[int, ...] = (64,)
    activation: str = "relu"
    learning_rate: float = 0.001
    penalty: float = 0.0001
    batch_rows: int = 200
    max_passes: int = 500
    passes_per_stint: int = 4
    patience: int = 3
    min_gain: float = 0.0001

    def train(self, examples: Examples) -> Network:
        sizes = [len(examples.entries), *self.hidden_layers, 1]
        rng = self._draws()
        weights = [
            rng.uniform(-1, 1, (n_in + 1) * n_out) * math.sqrt(6 / (n_in + n_out))
            for n_in, n_out in pairwise(sizes)
        ]
        best_network = network = Network(
            np.concatenate(weights).view(WEIGHT_DTYPE), sizes, self.activation
        )
        best_loss, stalled_rounds = math.inf, 0
        for epoch in range(0, self.max_passes + 1, self.passes_per_stint):
            totals = examples.add_up(lambda shard: self._stint(network, shard, epoch))
            loss_sum, n_val, n_train = totals[:3]
            loss = loss_sum / max(n_val, 1)
            stalled_rounds = (
                0 if loss < best_loss - self.min_gain else stalled_rounds + 1
            )
            if loss <= best_loss:
                best_network, best_loss = network, loss
            if stalled_rounds == self.patience or not n_train:
                break
            network = replace(network, table=(totals[3:] / n_train).view(WEIGHT_DTYPE))
        return best_network

    def _stint(self, network: Network, shard: Shard, epoch: int) -> np.ndarray:
        """Run one training round on a shard.

        Return a flat array of the summed validation loss before the round, the validation and training row counts, and
        the updated weights scaled by the training row count.
        """
        val_mask = self._draws(shard.number).random(len(shard.labels)) < 0.1
        weights = network.table["weight"].astype(np.float32)
        probs = network.outputs(network.layers(weights), shard.inputs[val_mask])[-1][
            :, 0
        ]
        loss = -np.log(np.where(shard.labels[val_mask], probs, 1 - probs)).sum()

        inputs = shard.inputs[~val_mask].astype(np.float32)
        labels = shard.labels[~val_mask, None].astype(np.float32)
        rng = self._draws(shard.number, epoch)
        permutations = (
            rng.permutation(len(inputs))
            for _ in range(min(self.passes_per_stint, self.max_passes - epoch))
        )
        batches = (
            perm[i : i + self.batch_rows]
            for perm in permutations
            for i in range(0, len(perm), self.batch_rows)
        )
        (beta1, beta2), (m, v) = _ADAM_DECAYS, np.zeros((2, len(weights)), np.float32)
        for step, rows in enumerate(batches, 1):
            gradient = network.gradient(
                weights, inputs[rows], labels[rows], self.penalty
            )
            m += (1 - beta1) * (gradient - m)
            v += (1 - beta2) * (gradient * gradient - v)
            weights -= (
                self.learning_rate
                * math.sqrt(1 - beta2**step)
                / (1 - beta1**step)
                * m
                / (v**0.5 + 1e-8)
            )
        return np.concatenate(
            ([loss, val_mask.sum(), len(inputs)], weights.astype(float) * len(inputs))
        )


@dataclass(frozen=True, kw_only=True)
class Logistic(Learner):
    """Spark ML logistic regression with L2 regularisation, minimising ``0.5 * ||w||^2 + loss_weight * log_loss``."""

    name = "logistic"
    loss_weight: float = 0.5

    def train(self, examples: Examples) -> Network:
        feature_exprs = ", ".join(f"features[{index}]" for index in examples.entries)
        train_df = examples.rows.filter(f"fold_no <> {examples.without_fold}")
        train_df = train_df.selectExpr(
            "churned AS label", f"array({feature_exprs}) AS inputs"
        )
        reg_param = 1 / (self.loss_weight * (examples.retained + examples.churned))
        estimator = LogisticRegression(regParam=reg_param, standardization=False)
        model = estimator.fit(
            train_df.withColumn("features", array_to_vector("inputs"))
        )
        weights = np.append(model.coefficients.toArray(), model.intercept)
        return Network(weights.view(WEIGHT_DTYPE), [len(examples.entries), 1])


def learner_from_settings(settings: dict) -> Learner:
    """Reconstruct a learner from its serialised settings."""
    families = (
        RandomGuess,
        RandomForest,
        BalancedForest,
        BoostedTrees,
        NeuralNet,
        Logistic,
    )
    params = {
        name: tuple(value) if isinstance(value, list) else value
        for name, value in settings.items()
    }
    return {family.name: family for family in families}[params.pop("family")](**params)
