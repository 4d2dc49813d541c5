"""Check that cross-validation fits sharing passes over the data produce the same models as independent fits."""

import numpy as np
import pytest

from holdfast.learning import shards
from holdfast.learning.nodes import (
    Bins,
    GrowthParams,
    find_leaf_indices,
    weighted_leaf_sums,
)
from holdfast.learning.predictors import sigmoid
from holdfast.learning.training import TrainingSet
from holdfast.operators.encoding import level_shares
from holdfast.runtime import create_local_dataframe

INPUTS = (
    np.random.default_rng(0).integers(0, (2, 5, 20, 3000), (12_000, 4)).astype(float)
)
LABELS = (
    np.random.default_rng(1).random(len(INPUTS)) < sigmoid(INPUTS @ (1, 0.5, -0.3, 0))
).astype(int)
FOLDS = (np.arange(len(INPUTS)) % 4 == 0).astype(int)


@pytest.fixture(scope="module")
def data(spark):
    rows = zip(
        (f"c{n:05}" for n in range(len(INPUTS))),
        LABELS.tolist(),
        FOLDS.tolist(),
        INPUTS.tolist(),
    )
    df = create_local_dataframe(
        spark,
        rows,
        "customer_id string, churned int, fold_no int, features array<double>",
    )
    return TrainingSet.of(df, "abcd", rows_per_shard=4000)


def test_compact_columns_and_raw_inputs_give_same_leaf_indices(data):
    target_sums = np.random.default_rng(2).normal(LABELS, size=(3, len(LABELS)))
    forests = [
        GrowthParams(depth).grow(
            Bins(INPUTS), np.arange(4), target_sums, np.ones_like(target_sums), None
        )
        for depth in (8, 20)
    ]

    def leaf_indices_match(shard):
        index_pairs = (
            [
                find_leaf_indices(nodes, inputs)
                for inputs in (shard.columns, shard.inputs)
            ]
            for nodes in forests
        )
        return all(np.array_equal(*pair) for pair in index_pairs)

    assert (
        data.examples(without_fold=1).from_shards(
            leaf_indices_match, range(data.n_shards)
        )
        == [True] * 3
    )


@pytest.mark.parametrize("depth", [0, 1, 4, 8])
@pytest.mark.parametrize("n_rows", [0, 5999])
def test_weighted_leaf_sums_match_naive_traversal_for_shallow_trees(depth, n_rows):
    rng = np.random.default_rng(3)
    inputs = INPUTS[:n_rows]
    labels = LABELS[:n_rows]
    target_sums = rng.normal(LABELS, size=(23, len(LABELS)))
    bag_weights = rng.poisson(size=(23, n_rows)) * 1.7
    nodes = GrowthParams(depth, min_leaf_rows=50).grow(
        Bins(INPUTS), np.arange(4), target_sums, np.ones_like(target_sums), None
    )
    node_ids = np.arange(23)[:, None].repeat(n_rows, axis=1)
    for _ in range(depth):
        node_ids += nodes["left"][node_ids] + (
            inputs[np.arange(n_rows), nodes["feature"][node_ids]]
            > nodes["threshold"][node_ids]
        )
    expected = [
        np.bincount(node_ids.ravel(), weights.ravel(), len(nodes))
        for weights in (bag_weights * labels, bag_weights)
    ]
    assert np.array_equal(
        weighted_leaf_sums(nodes, inputs, labels, bag_weights), expected
    )


def test_jointly_counted_levels_match_per_column_frequencies(spark):
    flag_cols = [f"flag{i}" for i in range(19)]
    rows = [("a", *[0] * 19), ("b", *[None] * 19), (None, *[0] * 19), ("a", *[1] * 19)]
    df = create_local_dataframe(
        spark, rows, ", ".join(["kind string", *(f"{name} int" for name in flag_cols)])
    )
    expected = {"kind": {"a": 0.5, "b": 0.25}} | dict.fromkeys(
        flag_cols, {0: 0.5, 1: 0.25}
    )
    assert level_shares(df, df.columns, 5) == expected
    assert level_shares(df, ["kind"], 1) == {"kind": {"a": 0.5}}
    assert level_shares(df, [], 5) == {}
