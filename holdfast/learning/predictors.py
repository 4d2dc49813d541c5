"""Fitted models, each backed by a parameter table, that map a feature matrix to churn probabilities."""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np

from holdfast.learning.columns import Columns, Inputs
from holdfast.learning.nodes import prune_trees, split_gains, iter_tree_outputs

WEIGHT_DTYPE = np.dtype([("weight", "f8")])


def sigmoid(margins: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Convert log-odds to probabilities."""
    buffer = margins.clip(-30.0, 30.0, out=out)
    np.exp(np.negative(buffer, out=buffer), out=buffer)
    buffer += 1
    return np.divide(1, buffer, out=buffer)


@dataclass(frozen=True, eq=False)
class Predictor:
    """Base class for fitted models."""

    table: np.ndarray

    def probabilities(self, inputs: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Each row's churn probability. ``draws`` gives each customer a fixed number in [0, 1) to guess by."""
        raise NotImplementedError

    def importances(self, n_features: int) -> np.ndarray:
        """Return feature importances, or an empty array if the model family does not provide them."""
        return np.zeros(0)

    def release(self) -> None:
        """Release the model's cluster resources once it is no longer needed for scoring."""


@dataclass(frozen=True, eq=False)
class Guess(Predictor):
    """Random baseline that predicts 1 for the fraction ``prior`` of customers whose draws follow ``offset``."""

    prior: float
    offset: float

    def probabilities(self, inputs: np.ndarray, draws: np.ndarray) -> np.ndarray:
        return ((draws - self.offset) % 1 < self.prior).astype(float)


@dataclass(frozen=True, eq=False)
class Trees(Predictor):
    """Tree ensemble in a node table. Boosting sums leaves into log-odds; a forest averages them into a probability."""

    boosted: bool

    def probabilities(self, inputs: np.ndarray, draws: np.ndarray) -> np.ndarray:
        total, n_trees = self.summed(inputs)
        return sigmoid(total) if self.boosted else total / n_trees

    def parts(self) -> Iterator[np.ndarray]:
        """Yield the node table in chunks of whole trees."""
        yield self.table

    def tree_values(self, inputs: Inputs) -> Iterator[np.ndarray]:
        """Yield each row's leaf value, one tree at a time."""
        inputs = Columns.of(inputs)
        for nodes in self.parts():
            yield from iter_tree_outputs(nodes, inputs, nodes["value"].copy())

    def leaf_values(self, inputs: np.ndarray) -> np.ndarray:
        """Return the leaf values as an array of shape (n_trees, n_rows)."""
        return np.array(list(self.tree_values(inputs)))

    def summed(self, inputs: Inputs) -> tuple[np.ndarray, int]:
        """Return each row's sum of leaf values over all trees, and the number of trees."""
        total, n_trees = np.zeros(len(inputs)), 0
        for values in self.tree_values(inputs):
            total += values
            n_trees += 1
        return total, n_trees

    def cut(self, max_depth: int, n_trees: int) -> "Trees":
        """Return the first ``n_trees`` trees of a forest, pruned to ``max_depth``."""
        return replace(
            self,
            table=prune_trees(
                self.table, self.table["depth"] == max_depth, n_trees - 1
            ),
        )

    def importances(self, n_features: int) -> np.ndarray:
        gains = sum(split_gains(nodes, n_features) for nodes in self.parts())
        return gains / (gains.sum() or 1)


@dataclass(frozen=True, eq=False)
class Network(Predictor):
    """Multilayer perceptron with the given layer ``sizes``. With no hidden layer, it is a logistic regression."""

    sizes: list[int]
    activation: str = "relu"

    def probabilities(self, inputs: np.ndarray, draws: np.ndarray) -> np.ndarray:
        # Round because the low-order bits of a matrix product can vary with the batch size.
        return self.outputs(self.layers(self.table["weight"]), inputs)[-1][:, 0].round(
            10
        )

    def importances(self, n_features: int) -> np.ndarray:
        return np.abs(self.table["weight"][: n_features if len(self.sizes) == 2 else 0])

    def layers(self, weights: np.ndarray) -> list[np.ndarray]:
        """Split a flat weight vector into one matrix view per layer, with the bias in the last row."""
        ends = np.cumsum([(n_in + 1) * n_out for n_in, n_out in pairwise(self.sizes)])
        return [
            chunk.reshape(-1, size)
            for chunk, size in zip(np.split(weights, ends[:-1]), self.sizes[1:])
        ]

    def outputs(self, layers: list[np.ndarray], inputs: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the inputs followed by each layer's activations."""
        activations = [inputs]
        for layer in layers[:-1]:
            pre_activation = activations[-1] @ layer[:-1] + layer[-1]
            activations.append(
                np.tanh(pre_activation)
                if self.activation == "tanh"
                else np.maximum(pre_activation, 0)
            )
        return [
            *activations,
            sigmoid(activations[-1] @ layers[-1][:-1] + layers[-1][-1]),
        ]

    def gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        labels: np.ndarray,
        penalty: float,
    ) -> np.ndarray:
        """Compute the gradient of the summed log loss plus the L2 term ``penalty / 2 * ||w||^2``, biases excluded."""
        layers, grads = self.layers(weights), []
        *activations, probabilities = self.outputs(layers, inputs)
        error = probabilities - labels
        for layer, layer_in in zip(reversed(layers), reversed(activations)):
            grads += [
                error.sum(axis=0),
                (layer_in.T @ error + penalty * layer[:-1]).ravel(),
            ]
            if layer_in is not inputs:
                error = (
                    error
                    @ layer[:-1].T
                    * (
                        1 - layer_in * layer_in
                        if self.activation == "tanh"
                        else layer_in > 0
                    )
                )
        return np.concatenate(grads[::-1])
