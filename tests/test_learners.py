"""Check the tree and neural network learners against reference computations on the full dataset."""

from dataclasses import replace

import numpy as np
import pytest
from holdfast.learning.learners import (
    BalancedForest,
    BoostedTrees,
    NeuralNet,
    RandomForest,
)
from holdfast.learning.nodes import Bins, GrowthParams, find_leaf_indices
from holdfast.learning.predictors import WEIGHT_DTYPE, Network, sigmoid
from holdfast.learning.training import TrainingSet, predict_out_of_fold
from holdfast.operators.encoding import CustomerEncoder
from holdfast.plans import modelling, preparation
from holdfast.runtime import create_local_dataframe
from holdfast.sources.registry import TrainedModel
from holdfast.sources.tables import read_customers
from tests.support import make_customer, roc_auc, write_table

INPUTS = np.random.default_rng(0).integers(0, (2, 5, 20, 30), (900, 4)).astype(float)
LABELS = (
    np.random.default_rng(1).random(900) < sigmoid(INPUTS @ (1, 0.5, -0.3, 0))
).astype(int)


@pytest.fixture(scope="module")
def data(spark):
    rows = [
        (f"c{n}", label, n % 3, inputs)
        for n, (inputs, label) in enumerate(zip(INPUTS.tolist(), LABELS.tolist()))
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "customer_id string, churned int, fold_no int, features array<double>",
    )
    return TrainingSet.of(df, "abcd", rows_per_shard=200)


def brute_force_leaves(
    rows: np.ndarray, targets: np.ndarray, depth: int
) -> list[frozenset]:
    """Return each leaf's row indices for a tree grown by exhaustive split search, with at least ten rows per child."""
    splits = [
        (rows[column <= threshold], rows[column > threshold])
        for column in INPUTS[rows].T
        for threshold in np.unique(column)
    ]
    splits = [split for split in splits if min(map(len, split)) >= 10]
    if not depth or not splits:
        return [frozenset(rows)]
    best_split = max(
        splits,
        key=lambda split: sum(
            targets[child].sum() ** 2 / len(child) for child in split
        ),
    )
    return [
        leaf
        for child in best_split
        for leaf in brute_force_leaves(child, targets, depth - 1)
    ]


def test_batched_tree_growth_matches_exhaustive_split_search():
    targets = np.random.default_rng(2).normal(LABELS, size=(3, 900))
    nodes = GrowthParams(4, min_leaf_rows=10).grow(
        Bins(INPUTS), np.arange(4), targets, np.ones_like(targets), None
    )
    for tree_targets, leaves in zip(targets, find_leaf_indices(nodes, INPUTS)):
        actual = {frozenset(np.flatnonzero(leaves == leaf)) for leaf in set(leaves)}
        assert actual == set(brute_force_leaves(np.arange(900), tree_targets, 4))


def test_boosted_leaf_values_match_newton_step_across_shards(data):
    model = BoostedTrees(
        n_trees=20, max_depth=2, row_share=1.0, churn_weight=1, trees_per_group=5
    ).train(data.examples())
    leaf_values = model.leaf_values(INPUTS)
    leaves = find_leaf_indices(model.table, INPUTS)
    assert data.n_shards == 5
    for tree in range(1, 21):
        probabilities = sigmoid(leaf_values[:tree].sum(axis=0))
        gradient, hessian = (
            np.bincount(leaves[tree], stat)
            for stat in (LABELS - probabilities, probabilities * (1 - probabilities))
        )
        # Within a group, each shard computes gradients from its local updates for the group's earlier trees.
        tolerance = 1e-12 if tree % 5 == 1 else 0.05 / 10
        assert leaf_values[tree] == pytest.approx(
            0.05 * (gradient / (hessian + 1))[leaves[tree]], abs=tolerance
        )


def test_forest_cover_includes_rows_from_all_shards(data):
    roots = {}
    for learner in (
        RandomForest(n_trees=60, balanced=False),
        BalancedForest(n_trees=13),
    ):
        nodes = learner.train(data.examples()).table
        roots[learner.name] = nodes[nodes["depth"] == 0]
    assert roots["random_forest"]["cover"].mean() == pytest.approx(900, abs=15)
    assert roots["balanced_forest"]["cover"].tolist() == [2 * LABELS.sum()] * 13
    assert roots["balanced_forest"]["value"] == pytest.approx(0.5)


@pytest.mark.parametrize(
    "small, larger",
    [
        (BoostedTrees(n_trees=7, trees_per_group=5), {"n_trees": 12}),
        (RandomForest(n_trees=25, max_depth=2), {"n_trees": 40, "max_depth": 9}),
    ],
    ids=["boosting", "forest"],
)
def test_truncated_model_scores_match_standalone_fit(data, small, larger):
    truncated_df, larger_df = predict_out_of_fold(
        [(data, small), (data, replace(small, **larger))]
    )
    (standalone_df,) = predict_out_of_fold([(data, small)])
    assert truncated_df.toPandas().score.tolist() == pytest.approx(
        standalone_df.toPandas().score.tolist(), abs=1e-12
    )
    assert truncated_df.collect() != larger_df.collect()


def test_splits_below_min_child_weight_are_pruned(data):
    learner = BoostedTrees(n_trees=10, min_child_weight=0.1)
    model = learner.train(data.examples())
    pruned_nodes = (
        replace(learner, min_child_weight=9).restrained(data.examples(), model).table
    )
    assert (
        11 < len(pruned_nodes) < len(model.table) and pruned_nodes["cover"].min() >= 9
    )


@pytest.mark.parametrize("activation", ["relu", "tanh"])
def test_network_gradient_matches_finite_differences(activation):
    weights = np.random.default_rng(3).normal(size=26)
    inputs = INPUTS[:20] / 10
    labels = LABELS[:20, None]
    network = Network(weights.view(WEIGHT_DTYPE), [4, 3, 2, 1], activation)

    def compute_loss(perturbed_weights: np.ndarray) -> float:
        return -np.log(
            abs(
                1
                - labels
                - network.outputs(network.layers(perturbed_weights), inputs)[-1]
            )
        ).sum()

    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-6
        for step in 1e-6 * np.eye(26)
    ]
    assert network.gradient(weights, inputs, labels, penalty=0) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


def test_network_averaged_across_shards_reaches_near_optimal_auc(data):
    network = NeuralNet(learning_rate=0.01, batch_rows=32).train(data.examples())
    optimal_auc = roc_auc(LABELS, INPUTS @ (1, 0.5, -0.3, 0))
    assert roc_auc(LABELS, network.probabilities(INPUTS, None)) > optimal_auc - 0.02


def test_regularised_trees_respect_feature_subsampling_and_min_child_weight(
    spark, small_dir, tmp_path
):
    nodes = modelling.regularised_boosting_training(
        spark, small_dir, str(tmp_path), n_trees=60
    ).collect()
    customers_df = read_customers(spark, small_dir)
    encoder = CustomerEncoder().fit(customers_df)
    encoded = encoder.transform(customers_df).toPandas()
    columns = dict(zip(encoder.names, np.stack(encoded.features).T))
    margins = np.zeros(len(encoded))
    for node in sorted(nodes, key=lambda node: node[:2]):
        if node.node_no == 1:
            hessian = sigmoid(margins) * sigmoid(-margins)
            sampled_features = node.drawn_features
            node_masks = {1: margins < np.inf}
            assert len(set(sampled_features or ())) == (
                len(columns) * 7 // 10 if node.tree_no else 0
            )
        mask = node_masks[node.node_no]
        assert (
            5 <= node.child_weight == pytest.approx(hessian[mask].sum())
            and node.node_no < 32
        )
        if node.feature is None:
            margins[mask] += node.leaf_value
        else:
            left_mask = columns[node.feature] <= node.threshold
            node_masks |= {
                2 * node.node_no: mask & left_mask,
                2 * node.node_no + 1: mask & ~left_mask,
            }
            assert node.feature in sampled_features
    reloaded_scores = (
        TrainedModel.load(spark, f"{tmp_path}/model")
        .score(customers_df)
        .toPandas()
        .set_index("customer_id")
    )
    assert reloaded_scores.margin[encoded.customer_id].tolist() == pytest.approx(
        margins
    )


def test_categorical_boosting_stops_early_and_saves_best_round(
    spark, medium_dir, tmp_path
):
    history = (
        modelling.categorical_boosting_training(spark, medium_dir, str(tmp_path))
        .orderBy("round_no")
        .toPandas()
    )
    best = history.loc[history.validation_auc.idxmax()]
    assert list(history.round_no) == list(range(1, best.round_no + 51))
    assert (
        list(history.is_best)
        == list(history.test_auc.notna())
        == list(history.round_no == best.round_no)
    )
    assert (best.validation_rows, best.test_rows) == (
        800,
        1000,
    ) and history.train_loss.iloc[-1] < history.train_loss[0] < 0.7
    assert 0.77 < best.validation_auc < 0.92 and 0.77 < best.test_auc < 0.92
    saved_model = TrainedModel.load(spark, f"{tmp_path}/model")
    assert saved_model.fitted.stages[1].predictor.table["tree"].max() == best.round_no
    unseen_df = read_customers(
        spark,
        write_table(
            tmp_path,
            "subscribers",
            [make_customer("a", contract="Weekly", tenure=None)],
        ),
    )
    assert 0 < saved_model.score(unseen_df).first().churn_probability < 1


def test_encoding_and_training_handle_high_cardinality_categoricals(spark, tmp_path):
    rows = [
        make_customer(f"s{n}", payment_method=f"stray {n:05d}", partner=f"'{n:05d}\"")
        for n in range(10_000)
    ]
    rows += [make_customer(f"c{n}", churn="Yes") for n in range(500)]
    data_dir = write_table(tmp_path, "subscribers", rows)
    customers_df = read_customers(spark, data_dir)
    encoder = CustomerEncoder().fit(customers_df)
    (vector,) = (
        encoder.transform(customers_df.where("customer_id = 's77'"))
        .select("features")
        .first()
    )
    features = dict(zip(encoder.names, vector, strict=True))
    assert [name for name in features if "payment" in name and features[name]] == [
        "nom__payment_method_stray 00077"
    ]
    assert (
        features["bin__partner"] == 77
        and preparation.encoder_parameters(spark, data_dir).count()
        == len(vector)
        > 10_000
    )
    scores = modelling.boosted_trees_training(
        spark, data_dir, learner=BoostedTrees(n_trees=3)
    ).toPandas()
    assert ((scores.churn_probability > 0.5) == scores.churned).all()
