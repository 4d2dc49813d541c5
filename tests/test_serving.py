"""Tests for scoring, attribution, budget allocation and request handling with the served model."""

import itertools
import json
import math
import random

import numpy as np
import pytest

from holdfast.operators import budget
from holdfast.operators.attribution import Explained
from holdfast.operators.trees import Node, TreeModel
from holdfast.plans import mistakes, retention, scoring, service
from holdfast.runtime import create_local_dataframe
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers
from holdfast.streaming import requests
from tests.support import assert_same_rows, copy_tables, day, read_rows


def compute_conditional_expectation(tree, node_id, row, known_features):
    node = tree[node_id]
    if node.node_kind == "leaf":
        return node.leaf_value
    if node.feature not in known_features:
        return sum(
            compute_conditional_expectation(tree, child, row, known_features)
            * tree[child].cover
            / node.cover
            for child in (2 * node_id, 2 * node_id + 1)
        )
    value = row[node.feature]
    goes_left = value is not None and (
        value <= node.threshold
        if node.node_kind == "number"
        else value == node.match_text
    )
    return compute_conditional_expectation(
        tree, 2 * node_id + (not goes_left), row, known_features
    )


def test_tree_attributions_match_brute_force_shapley_values(spark, awkward_dir):
    model = ModelRegistry(spark, awkward_dir).load()
    expected = []
    for row in read_customers(spark, awkward_dir).collect():
        contributions = {feature: [] for feature in model.features}
        for perm in itertools.permutations(model.features):
            payoffs = [
                sum(
                    compute_conditional_expectation(tree, 1, row, perm[:size])
                    for tree in model.trees
                )
                for size in range(len(perm) + 1)
            ]
            for feature, contribution in zip(perm, np.diff(payoffs)):
                contributions[feature].append(contribution)
        expected += [
            (
                row.customer_id,
                feature,
                float(np.mean(contributions[feature])),
                payoffs[0],
            )
            for feature in contributions
        ]
    assert_same_rows(scoring.tree_attributions(spark, awkward_dir).collect(), expected)


def test_probability_is_exactly_half_when_leaf_values_sum_to_zero(spark):
    model = TreeModel(
        1,
        tuple({1: Node("leaf", "", 0.0, "", value, 1)} for value in (3.3, -1.1, -2.2)),
    )
    assert model.score(spark.range(1)).first().churn_probability == 0.5


def test_model_with_single_leaf_trees_has_no_factors(spark, awkward_dir):
    model = ModelRegistry(spark, awkward_dir).load(version=4)
    explained = Explained.by_trees(
        model.score(read_customers(spark, awkward_dir)), model
    )
    assert explained.with_factors().select(
        "margin", "base_value", "factors"
    ).distinct().collect() == [(-0.25, -0.25, [])]
    assert (
        explained.importance().isEmpty()
        and explained.dependence().isEmpty()
        and explained.waterfall().isEmpty()
    )


def test_explanations_are_stored_as_one_json_record_per_customer(
    spark, awkward_dir, tmp_path
):
    top_factors_df = scoring.customer_explanations(
        spark, awkward_dir, str(tmp_path)
    ).where("factor_rank = 1")
    stored_df = Output(spark, str(tmp_path)).table("explanations", "json").read()
    assert_same_rows(
        stored_df.selectExpr("customer_id", "factors[0].feature").collect(),
        top_factors_df.select("customer_id", "feature").collect(),
    )


def test_findings_report_largest_mi_attribution_gaps(spark, small_dir, tmp_path):
    gaps = (
        scoring.mi_attribution_comparison(spark, small_dir, str(tmp_path))
        .where("key_finding")
        .collect()
    )
    findings = scoring.attribution_findings(spark, small_dir).collect()
    assert {row.feature for row in findings} == {None, *(row.feature for row in gaps)}
    assert_same_rows(
        Output(spark, str(tmp_path)).table("key_findings").read().collect(), findings
    )


@pytest.mark.parametrize(
    "job",
    [
        scoring.batch_scoring,
        retention.retention_campaign,
        requests.predict_request_stream,
    ],
)
def test_jobs_raise_without_served_model(spark, awkward_dir, tmp_path, job):
    archived = [
        {
            "model_version": 3,
            "stage": "Archived",
            "run_id": "old",
            "registered_at": day(0),
        }
    ]
    with pytest.raises(LookupError, match="No model is served"):
        job(spark, copy_tables(awkward_dir, tmp_path, model_registry=archived))


def test_scoring_error_reports_missing_feature_column(spark, awkward_dir):
    with pytest.raises(ValueError, match="lacks the column.*tenure"):
        ModelRegistry(spark, awkward_dir).load().score(
            read_customers(spark, awkward_dir).drop("tenure")
        )


def test_embedding_covers_all_customers_with_uncorrelated_components(
    spark, awkward_dir
):
    points_pdf = mistakes.error_segment_embedding(spark, awkward_dir).toPandas()
    assert points_pdf.customer_id.nunique() == len(points_pdf) == 70 and set(
        points_pdf.segment
    ) == {"TP", "TN", "FP", "FN"}
    assert (
        points_pdf.x.var() >= points_pdf.y.var() > 1
        and abs(points_pdf.x.corr(points_pdf.y)) < 1e-6
    )


def reference_greedy_selection(candidates, budget_cents, max_customers):
    selected, spent_cents = [], 0
    for customer_id, cost, roi in sorted(candidates, key=lambda row: (-row[2], row[0]))[
        : 3 * max_customers
    ]:
        if len(selected) < max_customers and spent_cents + cost <= budget_cents:
            spent_cents += cost
            selected.append((customer_id, cost, roi, len(selected) + 1, spent_cents))
    return selected


@pytest.mark.parametrize("budget_cents", [0, 40_003, 10**9])
def test_allocations_match_sequential_greedy_selection(
    spark, many_slices, budget_cents
):
    rng = random.Random(budget_cents)
    rows = [
        (f"c{i}", rng.choice([0, 1, 7, 625, 2200, 18_500]), rng.randrange(-9, 30))
        for i in range(4000)
    ]
    candidates_df = create_local_dataframe(
        spark, rows, "customer_id string, cost_cents bigint, roi_cents bigint"
    )
    assert_same_rows(
        budget.allocate_to_all(candidates_df, budget_cents).collect(),
        reference_greedy_selection(rows, budget_cents, len(rows)),
    )
    for limit in (20, 1200):
        assert_same_rows(
            budget.allocate(candidates_df, budget_cents, limit).collect(),
            reference_greedy_selection(rows, budget_cents, limit),
        )


def test_compare_budgets_handles_empty_and_large_campaigns(spark):
    rng = random.Random(7)
    rows = [
        (f"c{i}", rng.choice([1, 7, 625]), rng.randrange(30)) for i in range(16_000)
    ]
    candidates_df = create_local_dataframe(
        spark, rows, "customer_id string, cost_cents bigint, roi_cents bigint"
    )
    budgets = [0, 400_003, 10**9]
    actual_df = budget.compare_budgets(candidates_df, budgets, 5000).select(
        "campaign_no", "customers_targeted", "total_cost"
    )
    allocations = [reference_greedy_selection(rows, cents, 5000) for cents in budgets]
    expected = [
        (i, len(selected), sum(row[1] for row in selected) / 100)
        for i, selected in enumerate(allocations)
    ]
    assert_same_rows(actual_df.collect(), expected)


def test_campaign_summary_aggregates_selected_customers(spark, awkward_dir, tmp_path):
    selected_pdf = retention.retention_campaign(
        spark, awkward_dir, str(tmp_path), budget=100.0, max_customers=9
    ).toPandas()
    cost = selected_pdf.cost.sum()
    roi = selected_pdf.roi.sum()
    summary = Output(spark, str(tmp_path)).table("summary").read().first()
    assert summary == pytest.approx(
        (100.0, len(selected_pdf), cost, roi, cost, roi / cost)
    )


def test_random_outreach_sample_size_is_determined_by_budget(spark, medium_dir):
    actual = retention.targeted_vs_random_outreach(spark, medium_dir).first()
    targeted = retention.budget_sensitivity(
        spark, medium_dir, percentages=(100,)
    ).first()
    returns = 0.05 * np.array(
        [row["monthly_charges"] or 0 for row in read_rows(medium_dir, "subscribers")]
    )
    unit_cost = min(
        offer["fixed_cost"]
        for offer in read_rows(medium_dir, "retention_policies")
        if offer["fixed_cost"]
    )
    n_contacts = 5000 // unit_cost

    assert actual[:6] == (
        *targeted[2:5],
        n_contacts,
        n_contacts * unit_cost,
        n_contacts,
    )
    assert (
        abs(actual.random_roi - n_contacts * returns.mean())
        < 4 * math.sqrt(n_contacts) * returns.std()
    )
    assert actual.improvement_pct == pytest.approx(
        100 * (actual.targeted_roi / actual.random_roi - 1)
    )


def test_lookups_report_unknown_ids_and_deduplicate_requests(spark, awkward_dir):
    customer_by_request = {
        row["request_id"]: row["customer_id"]
        for row in read_rows(awkward_dir, "api_requests")
    }
    profiles = dict(service.customer_profiles(spark, awkward_dir).collect())
    expected = [
        (
            customer_id,
            list(customer_by_request.values()).count(customer_id),
            customer_id in profiles,
            profiles.get(customer_id),
        )
        for customer_id in set(customer_by_request.values()) - {None}
    ]
    assert_same_rows(
        service.requested_customer_lookup(spark, awkward_dir).collect(), expected
    )
    for row in read_rows(awkward_dir, "subscribers"):
        profile = json.loads(profiles[row["customer_id"]])
        assert (profile["account"]["tenure_months"], profile["actual_churn"]) == (
            row["tenure"],
            row["churn"] == "Yes",
        )


def test_allocate_budgets_reuses_ranking_across_large_campaigns(spark, monkeypatch):
    rng = random.Random(11)
    rows = [(f"c{i}", rng.choice([1, 7, 625]), rng.randrange(30)) for i in range(5000)]
    candidates_df = create_local_dataframe(
        spark, rows, "customer_id string, cost_cents bigint, roi_cents bigint"
    )
    campaigns = list(itertools.product([0, 40_003, 10**9], [5, 1001, 2000]))
    monkeypatch.setattr(
        budget,
        "allocate",
        lambda *_: pytest.fail("A campaign ranked the candidates for itself."),
    )
    actual = budget.allocate_budgets(
        candidates_df,
        create_local_dataframe(
            spark, campaigns, "budget_cents bigint, max_customers int"
        ),
    ).collect()
    expected = [
        (*campaign, *row)
        for campaign in campaigns
        for row in reference_greedy_selection(rows, *campaign) or [[None] * 5]
    ]
    assert len(actual) == len(expected) and set(map(tuple, actual)) == set(expected)
