"""Batch scoring and explainability jobs for the served model.

If ``model_dir`` is given, the registry and models that a training job saved there are used instead of the input tables.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import risk_segment
from holdfast.learning.explaining import explain
from holdfast.operators import attribution
from holdfast.operators.association import rank_correlation
from holdfast.operators.attribution import Explained
from holdfast.operators.binning import as_levels
from holdfast.operators.features import CHARGE_FEATURES, RISK_FLAGS
from holdfast.operators.information import feature_information
from holdfast.operators.mixed_scores import LeafTables
from holdfast.operators.permutations import (
    DEFAULT_PERMUTATIONS,
    explain_by_permutations,
)
from holdfast.operators.splits import SEED
from holdfast.operators.trees import TreeModel
from holdfast.runtime import (
    materialize,
    materialize_small_table,
    ensure_min_partitions,
    run_concurrently,
)
from holdfast.schema import FEATURES
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers

_RISK_COLUMNS = (
    "churn_probability",
    f"{risk_segment('churn_probability')} AS risk_segment",
)


def batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Store every customer's churn probability and risk segment under the served model."""
    model = ModelRegistry(spark, data_dir, model_dir).load()
    scores = model.score(read_customers(spark, data_dir)).selectExpr(
        "customer_id", f"{model.version}L AS model_version", *_RISK_COLUMNS
    )
    return Output(spark, output_dir).publish("scores", scores)


def tree_attributions(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Decompose each customer's margin into a base value and one exact Shapley value per feature."""
    return _load_and_explain_customers(spark, data_dir, model_dir).long_form(
        "customer_id"
    )


def model_agnostic_attributions(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    walks: int = DEFAULT_PERMUTATIONS,
    seed: int = SEED,
) -> DataFrame:
    """Split every customer's churn probability into the mean of all and one estimated Shapley value per feature.

    Only predictions are used, so this serves a model of any family. The error falls with the root of ``walks``.
    """
    model = ModelRegistry(spark, data_dir, model_dir).load()
    customers = read_customers(spark, data_dir)
    leaf_tables = LeafTables.of(model) if isinstance(model, TreeModel) else None
    explained = explain_by_permutations(
        model.score(customers), customers, model.score, walks, seed, leaf_tables
    )
    attributions = explained.long_form("customer_id", "churn_probability")
    return attributions.select(
        "customer_id", "feature", "attribution", "base_value", "churn_probability"
    )


def customer_explanations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    factors: int = 3,
    model_dir: str | None = None,
) -> DataFrame:
    """Explain each score by its top factors. Writes one JSON record per customer and the global feature importance."""
    model = ModelRegistry(spark, data_dir, model_dir).load()
    lazy_explained = explain(
        model.score(ensure_min_partitions(read_customers(spark, data_dir))), model
    )
    materialized = materialize(
        lazy_explained.with_factors(factors).selectExpr(
            "customer_id", *_RISK_COLUMNS, "base_value", "factors", "attributions"
        )
    )
    explained = replace(lazy_explained, rows=materialized)
    records = materialized.drop("attributions")
    output = Output(spark, output_dir)
    run_concurrently(
        spark,
        lambda: output.publish("explanations", records, "json"),
        lambda: output.publish("global_importance", explained.importance()),
    )
    ranked_factors = records.selectExpr("*", "posexplode(factors) AS (place, factor)")
    return ranked_factors.selectExpr(
        "customer_id",
        "place + 1 AS factor_rank",
        "churn_probability",
        "risk_segment",
        "base_value",
        "factor.*",
    )


def global_attribution_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank features by mean absolute attribution across all customers."""
    return _load_and_explain_customers(spark, data_dir, model_dir).importance()


def attribution_dependence(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Summarise how each feature's attribution varies with its value."""
    return _load_and_explain_customers(spark, data_dir, model_dir).dependence()


def exemplar_waterfalls(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Build attribution waterfalls, starting from the base value, for the highest-risk and lowest-risk customers."""
    model = ModelRegistry(spark, data_dir, model_dir).load()
    customers = read_customers(spark, data_dir)
    exemplars = attribution.exemplars(model.score(customers))
    steps = explain(exemplars, model, customers).waterfall("exemplar", "customer_id")
    return steps.select(
        "exemplar", "step_no", "customer_id", "feature", "attribution", "running_margin"
    )


def mi_attribution_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare each feature's mutual information rank with its attribution rank.

    Writes the comparison, the rank correlations and the key findings.
    """
    comparison = _compare_feature_rankings(spark, data_dir, model_dir)
    agreement = materialize_small_table(
        _compute_rank_agreement(comparison), 1, "summary"
    )
    Output(spark, output_dir).publish_all(
        comparison=lambda: comparison,
        rank_correlations=lambda: agreement,
        key_findings=lambda: attribution.key_findings(comparison, agreement),
    )
    return comparison


def rank_agreement(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return a single row with the correlation between the mutual information and attribution rankings."""
    return _compute_rank_agreement(
        _compare_feature_rankings(spark, data_dir, model_dir)
    )


def attribution_findings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Generate a short text summary of where the attribution and mutual information rankings disagree."""
    comparison = _compare_feature_rankings(spark, data_dir, model_dir)
    return attribution.key_findings(comparison, _compute_rank_agreement(comparison))


def _load_and_explain_customers(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> Explained:
    return explain(
        *run_concurrently(
            spark,
            lambda: ensure_min_partitions(read_customers(spark, data_dir)),
            ModelRegistry(spark, data_dir, model_dir).load,
        )
    )


def _compare_feature_rankings(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    def materialize_feature_scores(scores: DataFrame) -> DataFrame:
        return materialize_small_table(
            scores, len(FEATURES + CHARGE_FEATURES + RISK_FLAGS), "features"
        )

    mutual_information, importance = run_concurrently(
        spark,
        lambda: materialize_feature_scores(
            feature_information(as_levels(read_customers(spark, data_dir)))
        ),
        lambda: materialize_feature_scores(
            global_attribution_importance(spark, data_dir, model_dir)
        ),
    )
    return materialize_feature_scores(
        attribution.compare_rankings(mutual_information, importance)
    )


def _compute_rank_agreement(comparison: DataFrame) -> DataFrame:
    return rank_correlation(comparison, "mi_rank", "attribution_rank")
