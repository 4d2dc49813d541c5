"""Check that large models and datasets use bounded memory and match the results of a naive computation."""

import pickle
import tracemalloc
import weakref

import numpy as np
import pytest

from holdfast.learning import learners, shards
from holdfast.learning.large_trees import LargeTrees
from holdfast.learning.learners import BalancedForest, BoostedTrees, RandomForest
from holdfast.learning.nodes import (
    Bins,
    GrowthParams,
    find_leaf_indices,
    weighted_leaf_sums,
)
from holdfast.learning.predictors import Trees, sigmoid
from holdfast.learning.stages import PredictorModel
from holdfast.learning.training import TrainingSet, predict_out_of_fold, predict_scores
from holdfast.runtime import create_local_dataframe
from tests.support import roc_auc

INPUTS = np.random.default_rng(0).integers(0, (2, 5, 20, 3000), (6000, 4)).astype(float)
LABELS = (
    np.random.default_rng(1).random(6000) < sigmoid(INPUTS @ (1, 0.5, -0.3, 0))
).astype(int)
DEEP_FOREST = BalancedForest(n_trees=6, trees_per_group=2)


@pytest.fixture(scope="module")
def data(spark):
    rows = [
        (f"c{n}", label, n % 2, inputs)
        for n, (inputs, label) in enumerate(zip(INPUTS.tolist(), LABELS.tolist()))
    ]
    df = create_local_dataframe(
        spark,
        rows,
        "customer_id string, churned int, fold_no int, features array<double>",
    )
    return TrainingSet.of(df, "abcd")


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def grow_noisy_trees(n_trees: int, depth: int) -> np.ndarray:
    targets = np.random.default_rng(2).normal(LABELS, size=(n_trees, len(LABELS)))
    return GrowthParams(depth).grow(
        Bins(INPUTS), np.arange(4), targets, np.ones_like(targets), None
    )


def test_chunked_forest_matches_unchunked_forest(data, monkeypatch):
    def fit_and_score():
        model = data.fit(DEEP_FOREST)
        forests = [
            RandomForest(n_trees=n_trees, max_depth=depth, trees_per_group=2)
            for n_trees, depth in ((3, 9), (6, 4))
        ]
        score_dfs = [
            predict_scores(model, data.rows),
            *predict_out_of_fold([(data, learner) for learner in forests]),
        ]
        return model.stages[0].predictor, [df.collect() for df in score_dfs]

    unchunked, expected = fit_and_score()
    monkeypatch.setattr(learners, "MAX_DRIVER_NODES", 100)
    monkeypatch.setattr(learners, "NODES_PER_PART", 100)
    chunked, actual = fit_and_score()
    assert actual == expected and np.array_equal(chunked.table, unchunked.table)
    assert len(pickle.dumps(chunked)) < unchunked.table.nbytes / 4


def test_boosting_releases_intermediate_models(data, monkeypatch):
    in_groups = BoostedTrees.in_groups
    live_models = weakref.WeakSet()
    live_counts = []
    models = list(
        in_groups(BoostedTrees(n_trees=4, trees_per_group=1), data.examples())
    )

    def yield_tracked_models(*_):
        while models:
            live_models.add(models[0])
            live_counts.append(len(live_models))
            yield models.pop(0)

    monkeypatch.setattr(BoostedTrees, "in_groups", yield_tracked_models)
    assert BoostedTrees().train(data.examples()).table["tree"].max() == 4
    assert live_counts == [1, 2, 2, 2]


def test_large_boosted_model_is_offloaded_from_driver_unchanged(data, monkeypatch):
    learner = BoostedTrees(n_trees=6, trees_per_group=2)
    smaller_learner = BoostedTrees(n_trees=3)
    unchunked = learner.train(data.examples())
    monkeypatch.setattr(learners, "MAX_DRIVER_NODES", 70)
    monkeypatch.setattr(shards, "_BROADCAST_FROM_BYTES", 0)
    chunked = learner.train(data.examples())
    assert len(chunked.shared) == 3 and np.array_equal(chunked.table, unchunked.table)
    assert np.array_equal(
        smaller_learner.part_of(chunked).table,
        unchunked.table[unchunked.table["tree"] <= 3],
    )


def test_large_forest_is_saved_and_loaded_in_chunks(data, tmp_path, monkeypatch):
    unchunked = DEEP_FOREST.train(data.examples())
    monkeypatch.setattr(learners, "MAX_DRIVER_NODES", 100)
    monkeypatch.setattr(learners, "NODES_PER_PART", 100)
    data.fit(DEEP_FOREST).stages[0].save(f"{tmp_path}/model")
    loaded = PredictorModel.load(f"{tmp_path}/model").predictor
    assert isinstance(loaded, LargeTrees) and len(loaded.shared) == 3
    assert np.array_equal(loaded.table, unchunked.table)
    assert loaded.importances(5) == pytest.approx(unchunked.importances(5), abs=1e-12)


@pytest.mark.parametrize("depth", [0, 3, 9, 40])
@pytest.mark.parametrize("n_rows", [0, 1, 700, 5999])
def test_leaf_indices_match_naive_traversal(depth, n_rows):
    nodes = grow_noisy_trees(3, depth)
    inputs = INPUTS[:n_rows]
    indices = np.arange(3)[:, None].repeat(n_rows, axis=1)
    for _ in range(depth):
        indices += nodes["left"][indices] + (
            inputs[np.arange(n_rows), nodes["feature"][indices]]
            > nodes["threshold"][indices]
        )
    assert np.array_equal(find_leaf_indices(nodes, inputs), indices)


def test_scoring_does_not_allocate_tree_by_row_matrix():
    forest = Trees(grow_noisy_trees(100, 3), boosted=False)
    assert (
        measure_peak_bytes(lambda: forest.probabilities(INPUTS, None))
        < 100 * len(INPUTS) * 8 / 4
    )


def test_histograms_are_exact_without_copying_rows_per_feature():
    inputs = np.tile(INPUTS, (5, 10))
    bins = Bins(inputs)
    rows = np.arange(len(inputs))
    row_stats = np.random.default_rng(3).random((3, len(inputs)))
    args = np.arange(40)[None], np.zeros_like(rows), rows, row_stats
    expected = [
        np.concatenate([np.bincount(codes, weights) for codes in bins.codes.T])
        for weights in row_stats
    ]
    assert np.array_equal(bins.histograms(*args), expected)
    assert measure_peak_bytes(lambda: bins.histograms(*args)) < inputs.nbytes / 4


def test_cached_blocks_are_compact_and_return_selected_features_and_folds(data):
    assert len(pickle.dumps(data.blocks.collect())) < INPUTS.nbytes / 2
    examples = data.using("da").examples(without_fold=0)
    shard_arrays = examples.from_shards(
        lambda shard: np.c_[shard.inputs, shard.labels], range(data.n_shards)
    )
    assert sorted(np.vstack(shard_arrays).tolist()) == sorted(
        np.c_[INPUTS[:, [3, 0]], LABELS][1::2].tolist()
    )


def test_gradients_and_hessians_are_computed_in_place():
    margins = INPUTS[:, 2] * 4 - 40
    labels = LABELS.astype(float)
    weights = INPUTS[:, 1].copy()
    grad_hess = np.empty((2, len(margins)))
    probabilities = 1 / (1 + np.exp(-margins.clip(-30, 30)))
    assert (
        measure_peak_bytes(
            lambda: learners._fill_gradients_and_hessians(
                grad_hess, margins, labels, weights
            )
        )
        < margins.nbytes
    )
    assert np.array_equal(
        grad_hess,
        weights
        * np.stack((labels - probabilities, probabilities * (1 - probabilities))),
    )


@pytest.mark.parametrize("n_rows", [0, 5999])
def test_skipping_out_of_bag_rows_preserves_weighted_leaf_sums(n_rows):
    nodes = grow_noisy_trees(3, 40)
    inputs = INPUTS[:n_rows]
    labels = LABELS[:n_rows]
    bootstrap_weights = np.random.default_rng(4).poisson(size=(3, n_rows)) * 1.7
    leaves = find_leaf_indices(nodes, inputs).ravel()
    expected = [
        np.bincount(leaves, weights.ravel(), len(nodes))
        for weights in (bootstrap_weights * labels, bootstrap_weights)
    ]
    assert np.array_equal(
        weighted_leaf_sums(nodes, inputs, labels, bootstrap_weights), expected
    )


def test_sums_over_many_shards_are_reduced_on_executors(data, monkeypatch):
    monkeypatch.setattr(shards, "_FAN_IN", 2)
    examples = TrainingSet.of(data.rows, "abcd", rows_per_shard=1200).examples()
    assert (
        examples.add_up_remotely(lambda shard: shard.inputs.sum(axis=0), list)
        == INPUTS.sum(axis=0).tolist()
    )
