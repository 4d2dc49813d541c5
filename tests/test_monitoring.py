"""Tests for model blending, approximate ROC-AUC, drift detection and retraining decisions."""

import numpy as np
import pandas as pd
import pytest

from holdfast.functions.tails import chi_square_tail
from holdfast.plans import evaluation, mistakes
from tests.support import copy_tables, macro_f1, read_rows, roc_auc


def test_blend_is_no_worse_than_equal_weights_or_any_single_model(spark, data_dir):
    result = (
        evaluation.blend_weight_search(spark, data_dir).orderBy("model_name").toPandas()
    )
    scores = pd.DataFrame(read_rows(data_dir, "candidate_scores")).query(
        "model_name != 'dummy'"
    )
    pivoted = scores.pivot_table(
        "y_proba", ["data_split", "y_true", "customer_id"], "model_name"
    ).dropna()

    def compute_f1(split, weights, threshold):
        return macro_f1(
            pivoted.loc[split].index.get_level_values("y_true"),
            pivoted.loc[split].to_numpy() @ weights,
            threshold,
        )

    def compute_best_f1(weights):
        return max(
            compute_f1("oof", weights, threshold)
            for threshold in np.linspace(0.01, 0.99, 200)
        )

    weights = result.weight.to_numpy()
    blend = result.iloc[0]
    assert (
        list(result.model_name) == list(pivoted.columns)
        and weights.min() >= 0
        and weights.sum() == pytest.approx(1)
    )
    assert (blend.oof_customers, blend.test_customers) == (
        len(pivoted.loc["oof"]),
        len(pivoted.loc["test"]),
    )
    assert [
        compute_f1("oof", weights, blend.threshold),
        compute_best_f1(weights),
    ] == pytest.approx([blend.oof_f1_macro] * 2)
    assert blend.test_f1_macro == pytest.approx(
        compute_f1("test", weights, blend.threshold)
    )
    baseline_weights = [np.full(len(weights), 1 / len(weights)), *np.eye(len(weights))]
    assert blend.oof_f1_macro >= max(map(compute_best_f1, baseline_weights)) - 1e-12


def test_approximate_auc_is_within_tolerance_for_tightly_clustered_scores(
    spark, small_dir, tmp_path
):
    score_log = [
        row
        for row in read_rows(small_dir, "score_log")
        if row["prediction"] is not None
    ]
    score_log += [
        {
            **row,
            "score_id": -row["score_id"],
            "model_version": 9,
            "prediction": 0.4 + row["prediction"] / 1e5,
        }
        for row in score_log
    ]
    churn_by_customer = {
        row["customer_id"]: row["churn"] == "Yes"
        for row in read_rows(small_dir, "subscribers")
    }
    scores = pd.DataFrame(
        [row for row in score_log if row["customer_id"] in churn_by_customer]
    ).drop_duplicates()
    results_by_version = {
        row.model_version: row
        for row in mistakes.logged_auc_approx(
            spark, copy_tables(small_dir, tmp_path, score_log=score_log)
        ).collect()
    }

    assert set(results_by_version) == set(scores.model_version)
    for version, group in scores.groupby("model_version"):
        labels = group.customer_id.map(churn_by_customer)
        assert results_by_version[version][1:] == (
            len(group),
            labels.sum(),
            pytest.approx(roc_auc(labels, group.prediction), abs=0.001),
        )
