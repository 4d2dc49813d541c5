"""Tests for model training, tuning, selection and promotion. Quality is measured on held-out customers."""

import json
import random
from dataclasses import replace

import numpy as np
import pytest
from holdfast.learning.learners import (
    BalancedForest,
    BoostedTrees,
    Logistic,
    NeuralNet,
    RandomForest,
    learner_from_settings,
)
from holdfast.operators.features import CHARGE_FEATURES, RISK_FLAGS
from holdfast.operators.splits import split_train_test
from holdfast.plans import modelling
from holdfast.schema import FEATURES
from holdfast.sources.artifacts import load_settings
from holdfast.sources.registry import TrainedModel
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers, read_table
from tests.support import macro_f1, roc_auc, write_table

FOREST = RandomForest(n_trees=12, max_depth=4)
BOOSTING = BoostedTrees(n_trees=6, max_depth=3, learning_rate=0.3)


@pytest.mark.parametrize(
    "job, learner",
    [
        (modelling.random_forest_training, RandomForest()),
        (modelling.boosted_trees_training, BoostedTrees()),
        (modelling.balanced_forest_training, BalancedForest()),
        (modelling.logistic_training, Logistic()),
        (modelling.neural_net_training, NeuralNet()),
    ],
    ids=["forest", "boosting", "balanced_forest", "logistic", "network"],
)
def test_full_size_models_predict_held_out_churn_and_can_be_reloaded(
    spark, medium_dir, tmp_path, job, learner
):
    scores = job(spark, medium_dir, str(tmp_path)).toPandas()
    test = scores[scores.data_split == "test"]
    assert (len(scores), len(test)) == (
        5000,
        1000,
    ) and scores.churn_probability.between(0, 1).all()
    assert 0.77 < roc_auc(test.churned, test.churn_probability) < 0.92
    if hasattr(learner, "n_trees"):
        assert (test.churn_probability[test.churned == 1] >= 0.5).mean() > 0.65

    saved_model = TrainedModel.load(spark, f"{tmp_path}/model")
    assert learner_from_settings(load_settings(spark, saved_model.path)) == learner
    reloaded_scores_df = saved_model.score(
        read_table(spark, medium_dir, "subscribers")
    ).select("customer_id", "churn_probability")
    assert dict(reloaded_scores_df.collect()) == dict(
        zip(scores.customer_id, scores.churn_probability)
    )


def test_attributions_cover_raw_and_engineered_features(spark, awkward_dir):
    importance = modelling.trained_model_attribution_importance(
        spark, awkward_dir, learner=BOOSTING
    ).collect()
    attributions = modelling.logistic_attributions(spark, awkward_dir).toPandas()
    # streaming_movies is null for these customers, so it is omitted from the feature vector.
    encoded_features = {*FEATURES, *CHARGE_FEATURES, *RISK_FLAGS} - {"streaming_movies"}
    assert (
        {row.feature for row in importance}
        < set(attributions.feature)
        == encoded_features
    )
    train_ids = (
        split_train_test(read_customers(spark, awkward_dir))
        .where("data_split = 'train'")
        .toPandas()
        .customer_id
    )
    means = (
        attributions[attributions.customer_id.isin(train_ids)]
        .groupby("feature")
        .attribution.mean()
    )
    assert means.to_numpy() == pytest.approx(0, abs=1e-9)


def test_baseline_predicts_randomly_at_training_churn_rate(spark, medium_dir):
    predictions = modelling.baseline_predictions(spark, medium_dir).toPandas()
    assert set(predictions.churn_prior) == {
        predictions.churned[predictions.data_split == "train"].mean()
    }
    assert predictions.guess.mean() == pytest.approx(
        predictions.churn_prior[0], abs=0.025
    )
    assert roc_auc(predictions.churned, predictions.guess) == pytest.approx(
        0.5, abs=0.03
    )


def test_threshold_maximises_out_of_fold_macro_f1(spark, awkward_dir):
    scores = modelling.out_of_fold_predictions(
        spark, awkward_dir, replace(FOREST, min_leaf_rows=1)
    ).toPandas()
    best_threshold = max(
        np.arange(5, 96) / 100,
        key=lambda threshold: round(
            macro_f1(scores.churned, scores.oof_probability, threshold), 12
        ),
    )
    assert scores.customer_id.nunique() == len(scores) == 70 and set(
        scores.oof_threshold
    ) == {best_threshold}
    # The labels are noise, so a high AUC would indicate data leakage between folds.
    assert roc_auc(scores.churned, scores.oof_probability) < 0.7


def test_stacked_ensemble_matches_l2_logistic_regression(spark, small_dir, tmp_path):
    scores = modelling.stacked_ensemble(
        spark, small_dir, str(tmp_path), replace(BOOSTING, n_trees=3), FOREST
    ).toPandas()
    train = scores[scores.data_split == "train"]
    test = scores[scores.data_split == "test"]
    inputs = np.c_[
        np.ones(len(train)), train.boosted_probability, train.forest_probability
    ]
    weights, penalty = np.zeros(3), np.diag([0, 1, 1])
    for _ in range(20):
        probabilities = 1 / (1 + np.exp(-inputs @ weights))
        hessian = (
            0.5 * (inputs.T * probabilities * (1 - probabilities)) @ inputs + penalty
        )
        weights -= np.linalg.solve(
            hessian,
            0.5 * inputs.T @ (probabilities - train.churned) + penalty @ weights,
        )
    assert train.churn_probability.to_numpy() == pytest.approx(probabilities, abs=1e-3)

    reloaded_scores = (
        TrainedModel.load(spark, f"{tmp_path}/model")
        .score(read_customers(spark, small_dir))
        .toPandas()
    )
    assert reloaded_scores.set_index("customer_id").churn_probability[
        test.customer_id
    ].tolist() == pytest.approx(test.churn_probability.tolist())


def test_ensembles_predict_held_out_churn(spark, medium_dir, tmp_path):
    base_learners = {
        "boosting": replace(BOOSTING, n_trees=4),
        "network": NeuralNet(max_passes=10),
        "balanced_forest": BalancedForest(n_trees=10, max_depth=4),
        "forest": FOREST,
    }
    comparison = (
        modelling.ensemble_comparison(
            spark, medium_dir, str(tmp_path), **base_learners, seeds=(1, 2)
        )
        .orderBy("auc_rank")
        .toPandas()
    )
    assert len(comparison) == 6 and set(comparison.test_rows) == {1000}
    assert (
        comparison.test_roc_auc.between(0.77, 0.92).all()
        and comparison.test_roc_auc.is_monotonic_decreasing
    )
    assert Output(spark, str(tmp_path)).table(
        "blend_weights"
    ).read().toPandas().weight.sum() == pytest.approx(1)


def test_forest_importances_sum_to_one_and_gender_is_negligible(spark, medium_dir):
    importances = (
        modelling.forest_feature_importance(spark, medium_dir)
        .toPandas()
        .set_index("feature")
    )
    assert (
        importances.importance.sum() == pytest.approx(1)
        and importances.is_top.sum() == 15
    )
    assert (
        importances.is_top["num__charges_per_tenure"]
        and importances.importance["bin__gender"] < 0.03
    )


def test_forward_selection_approaches_baseline_auc_with_fewer_features(
    spark, medium_dir
):
    steps = (
        modelling.greedy_forward_selection(spark, medium_dir, learner=BOOSTING)
        .orderBy("step_no")
        .toPandas()
    )
    assert (
        steps.feature[0] in ("tenure", "contract")
        and steps.feature.is_unique
        and len(steps) < 12
    )
    assert steps.gain.min() >= 0.001 and steps.gain.cumsum().tolist() == pytest.approx(
        steps.cv_auc.tolist()
    )
    assert 0.8 < steps.baseline_auc[0] < steps.cv_auc.max() + 0.01 < 0.92


def test_fold_blocks_are_unpersisted_after_fit(spark, awkward_dir, monkeypatch):
    original_fit = modelling.TrainingSet.fit
    block_rdds = []

    def fit_spy(data, learner):
        block_rdds.append(data.blocks)
        return original_fit(data, learner)

    monkeypatch.setattr(modelling.TrainingSet, "fit", fit_spy)
    modelling.out_of_fold_predictions(spark, awkward_dir, replace(BOOSTING, n_trees=1))
    assert [rdd.is_cached for rdd in block_rdds] == [False] * 5
