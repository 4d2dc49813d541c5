"""Check that the physical plans of the most expensive queries scale to large inputs."""

import re

import pytest

from holdfast.operators.attribution import Explained
from holdfast.operators.offers import Catalog
from holdfast.plans import evaluation, exploration, retention
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.tables import read_customers, read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: (.*)", plan)
    ]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small_dir, plan_of):
    ltv_plan = plan_of(exploration.ltv_by_contract(spark, small_dir))
    assert get_scanned_columns(ltv_plan) == [
        {"tenure", "contract", "monthly_charges", "churn"}
    ]
    sweep_plan = plan_of(evaluation.threshold_sweep(spark, small_dir))
    assert "EqualTo(data_split,oof)" in sweep_plan and "customer_id" not in sweep_plan


def test_top_at_risk_uses_partial_aggregation_and_avoids_global_sort(
    spark, small_dir, plan_of
):
    plan = plan_of(retention.top_at_risk_customers(spark, small_dir))
    assert (
        "partial_max" in plan
        and "TakeOrderedAndProject" in plan
        and "rangepartitioning" not in plan
    )


def test_scoring_pricing_and_attribution_run_once_per_row_without_shuffle(
    spark, small_dir, plan_of
):
    model = ModelRegistry(spark, small_dir).load()
    catalog = Catalog.from_table(read_table(spark, small_dir, "retention_policies"))
    candidates_df = catalog.candidates(model.score(read_customers(spark, small_dir)))
    plan = plan_of(
        Explained.by_trees(candidates_df, model).long_form("customer_id", "roi_cents")
    )
    assert "Exchange" not in plan and plan.count(") ArrowEvalPython") == 1
    assert plan.count("exists([true]") == 2 and plan.count("RLIKE") == 1
