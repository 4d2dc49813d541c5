"""Check that every model family that can be promoted can also be served and explained."""

import itertools

import numpy as np
import pytest

from holdfast.learning.explaining import explain
from holdfast.learning.learners import (
    BalancedForest,
    BoostedTrees,
    Logistic,
    NeuralNet,
    RandomForest,
)
from holdfast.learning.training import Split
from holdfast.operators import mixed_scores
from holdfast.plans import retention, scoring, service
from holdfast.sources.artifacts import save_artifact
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.tables import read_customers
from tests.support import copy_tables, read_rows
from tests.test_serving import compute_conditional_expectation


@pytest.fixture(scope="module")
def split(spark, small_dir):
    return Split.of(read_customers(spark, small_dir), folds=1)


@pytest.mark.parametrize(
    "learner",
    [
        RandomForest(n_trees=9, max_depth=4),
        BalancedForest(n_trees=5),
        BoostedTrees(n_trees=9),
        Logistic(),
        NeuralNet(),
    ],
    ids=lambda learner: learner.name,
)
def test_promoted_model_attributions_are_in_margin_space(
    spark, small_dir, tmp_path, split, learner
):
    sample_rows = read_rows(small_dir, "subscribers")[:12]
    question = {
        "request_id": 1,
        "endpoint": "/agent/query",
        "question": f"Why {sample_rows[0]['customer_id']}?",
    }
    input_dir = copy_tables(
        small_dir, tmp_path, subscribers=sample_rows, api_requests=[question]
    )
    model_dir = f"{tmp_path}/models"
    registry = ModelRegistry(spark, input_dir, model_dir)
    save_artifact(
        spark,
        split.with_encoder(split.training.fit(learner)),
        registry.model_path("run"),
    )
    registry.promote(registry.register_run("run"))

    model = registry.load()
    explained = explain(model.score(read_customers(spark, input_dir)), model)
    margins, attributions = zip(
        *explained.rows.select("margin", "attributions").collect()
    )
    assert explained.base_value + np.sum(attributions, axis=1) == pytest.approx(
        margins, abs=1e-8
    )
    steps_pdf = (
        scoring.exemplar_waterfalls(spark, input_dir, model_dir)
        .toPandas()
        .sort_values("step_no")
    )
    assert steps_pdf.groupby(
        "exemplar"
    ).running_margin.last().tolist() == pytest.approx([max(margins), min(margins)])
    assert (
        retention.campaign_call_sheet(spark, input_dir, model_dir=model_dir)
        .first()
        .factor_3
        in explained.features
    )
    assert (
        service.agent_question_answers(spark, input_dir, model_dir)
        .first()
        .answer.count(",")
        == 3
    )


def test_sampled_attributions_approximate_exact_shapley_values(spark, awkward_dir):
    model = ModelRegistry(spark, awkward_dir).load()
    rows = read_customers(spark, awkward_dir).collect()
    actual_pdf = scoring.model_agnostic_attributions(spark, awkward_dir).toPandas()

    def compute_mean_probability(row, coalition) -> float:
        samples = (
            {**background_row.asDict(), **{name: row[name] for name in coalition}}
            for background_row in rows
        )
        margins = [
            sum(
                compute_conditional_expectation(tree, 1, sample, model.features)
                for tree in model.trees
            )
            for sample in samples
        ]
        return np.mean(1 / (1 + np.exp(-np.array(margins))))

    errors = []
    estimates = actual_pdf.set_index(["customer_id", "feature"]).attribution
    for row in rows[:25]:
        permutations = list(itertools.permutations(model.features))
        payoffs = {
            frozenset(perm[:size])
            for perm in permutations
            for size in range(len(perm) + 1)
        }
        payoffs = {
            coalition: compute_mean_probability(row, coalition) for coalition in payoffs
        }
        for name in model.features:
            coalitions = [frozenset(perm[: perm.index(name)]) for perm in permutations]
            exact = np.mean(
                [
                    payoffs[coalition | {name}] - payoffs[coalition]
                    for coalition in coalitions
                ]
            )
            errors.append(abs(estimates[row.customer_id, name] - exact))
    assert np.mean(errors) < 0.003 and max(errors) < 0.02
    assert actual_pdf.base_value.tolist() == pytest.approx(
        [payoffs[frozenset()]] * 19 * len(rows)
    )
    assert (actual_pdf.attribution[~actual_pdf.feature.isin(model.features)] == 0).all()
    totals_pdf = actual_pdf.groupby("customer_id").agg(
        {"attribution": "sum", "base_value": "max", "churn_probability": "max"}
    )
    assert (totals_pdf.base_value + totals_pdf.attribution).tolist() == pytest.approx(
        totals_pdf.churn_probability.tolist()
    )


def test_attributions_match_with_and_without_leaf_tables(spark, data_dir, monkeypatch):
    def compute_attributions() -> list[float]:
        rows = scoring.model_agnostic_attributions(spark, data_dir, walks=6).collect()
        return [row.attribution for row in sorted(rows)]

    model = ModelRegistry(spark, data_dir).load()
    assert mixed_scores.LeafTables.of(model)
    leaf_table_attributions = compute_attributions()
    monkeypatch.setattr(mixed_scores, "TESTS_PER_TABLE", 0)
    assert mixed_scores.LeafTables.of(model) is None
    assert leaf_table_attributions == pytest.approx(compute_attributions(), abs=1e-11)
