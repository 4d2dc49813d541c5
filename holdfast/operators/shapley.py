"""Exact Shapley values for tree models.

The value of a feature coalition is the expected margin when splits on those features use the customer's values and all
other splits take the cover-weighted average of their children. Each leaf contributes its value times one factor per
feature on its path: 0 or 1 if the feature is in the coalition, otherwise its cover fraction. By Owen (1972,
"Multilinear Extensions of Games"), the Shapley values of such a game are integrals of a polynomial, which
Gauss-Legendre quadrature evaluates exactly.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from holdfast.functions.sql import array_of, literal
from holdfast.operators.trees import Node, TreeModel


def base_value(model: TreeModel) -> float:
    """Return the expected margin when no feature values are known."""
    leaves = (
        (node, tree[1].cover)
        for tree in model.trees
        for node in tree.values()
        if node.node_kind == "leaf"
    )
    expected_margin = sum(
        leaf.leaf_value * leaf.cover / root_cover for leaf, root_cover in leaves
    )
    return expected_margin if abs(expected_margin) >= 1e-12 else 0.0


def shapley_values(model: TreeModel) -> Column:
    """Return an array column of Shapley values, in leaf-value units and in the order of ``model.features``.

    String features are encoded as numbers in the JVM, so each Arrow batch is a single numeric matrix.
    """
    if not model.features:
        return expr(array_of([], "double"))
    input_indices: dict[str, int] = {}

    def encode_node(node: Node) -> tuple:
        if node.node_kind == "leaf":
            return None, None, node.leaf_value, node.cover
        if node.node_kind == "number":
            input_expr = (
                f"coalesce(DOUBLE({node.operand or node.feature}), DOUBLE('nan'))"
            )
            threshold = node.threshold
        else:
            input_expr = f"IF(CAST({node.feature} AS STRING) = {literal(node.match_text)}, 0D, 1D)"
            threshold = 0.5
        return (
            model.features.index(node.feature),
            input_indices.setdefault(input_expr, len(input_indices)),
            threshold,
            node.cover,
        )

    trees = [
        {node_no: encode_node(node) for node_no, node in tree.items()}
        for tree in model.trees
    ]
    num_inputs = len(input_indices)
    num_features = len(model.features)
    depth = min(num_features, max(max(tree) for tree in model.trees).bit_length() - 1)
    points, weights = np.polynomial.legendre.leggauss((depth + 1) // 2)
    points, weights = (points[:, None, None] + 1) / 2, weights[:, None, None] / 2

    def compute_leaf_contributions(
        cover_fractions: np.ndarray, off_path_masks: np.ndarray
    ) -> np.ndarray:
        """Return a features-by-masks matrix of contributions per unit of leaf value.

        Bit i of a mask is set if feature i routes the customer away from the leaf.
        """
        deltas = (
            1
            - (off_path_masks >> np.arange(len(cover_fractions))[:, None] & 1)
            - cover_fractions[:, None]
        )
        factors = cover_fractions[:, None] + points * deltas
        return deltas * (weights * factors.prod(axis=1, keepdims=True) / factors).sum(
            axis=0
        )

    @arrow_udf("array<double>")
    def compute_attributions(batch: pa.Array) -> pa.Array:
        columns = batch.flatten().to_numpy().reshape(-1, num_inputs).T.copy()
        attributions = np.zeros((num_features, len(batch)))
        for tree in trees:
            stack = [(1, {}, np.zeros(len(batch), np.intp))]
            while stack:
                node_no, path, off_path_masks = stack.pop()
                feature, column, value, cover = tree[node_no]
                if feature is not None:
                    goes_left = columns[column] <= value
                    for child, is_off_path in (
                        (2 * node_no, ~goes_left),
                        (2 * node_no + 1, goes_left),
                    ):
                        child_path = {
                            **path,
                            feature: path.get(feature, 1.0) * tree[child][3] / cover,
                        }
                        stack.append(
                            (
                                child,
                                child_path,
                                off_path_masks
                                | is_off_path * (1 << list(child_path).index(feature)),
                            )
                        )
                elif path:
                    if 1 << len(path) <= len(batch):
                        masks = np.arange(1 << len(path))
                        mask_indices = off_path_masks
                    else:
                        masks, mask_indices = np.unique(
                            off_path_masks, return_inverse=True
                        )
                    for path_feature, contributions in zip(
                        path,
                        value
                        * compute_leaf_contributions(np.array([*path.values()]), masks),
                    ):
                        attributions[path_feature] += contributions.take(mask_indices)
        attributions[np.abs(attributions) < 1e-12] = 0
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1, dtype=np.int32) * num_features,
            attributions.T.ravel(),
        )

    return compute_attributions(expr(array_of(input_indices)))
