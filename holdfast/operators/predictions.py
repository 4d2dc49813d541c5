"""Queries and metrics over the prediction log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from holdfast.operators.lookup import join_customers
from holdfast.operators.metrics import compute_binned_auc, compute_ranking_metrics
from holdfast.operators.ordered import get_latest_per_key
from holdfast.operators.reshape import to_aliased_columns
from holdfast.runtime import broadcast_if_small, materialize

# Fallback for customers that no model has scored.
DEFAULT_CHURN_PROBABILITY = 0.5

_NUM_SCORE_BINS = 4096


def latest_predictions(log: DataFrame) -> DataFrame:
    """Return the latest successful prediction for each customer."""
    return get_latest_per_key(
        log.filter("prediction IS NOT NULL"), ["customer_id"], ["scored_at", "score_id"]
    )


def with_latest_prediction(
    customers: DataFrame, log: DataFrame, keep_unscored: bool = False
) -> DataFrame:
    """Add ``score_id`` and ``churn_probability`` from the latest prediction.

    The log is deduplicated to one row per customer before the join, so hot keys do not cause skew.
    """
    latest = latest_predictions(
        log.select("customer_id", "scored_at", "score_id", "prediction")
    )
    joined = customers.join(latest, "customer_id", "left" if keep_unscored else "inner")
    return joined.selectExpr(
        "* EXCEPT (scored_at, prediction)",
        f"coalesce(prediction, {DEFAULT_CHURN_PROBABILITY}D) AS churn_probability",
    )


def get_top_at_risk(scored: DataFrame, n: int) -> DataFrame:
    """The customers with the highest churn probability, numbered in ``risk_rank``."""
    top = scored.orderBy(desc("churn_probability"), "customer_id").limit(n)
    return top.selectExpr(
        "*",
        "row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS risk_rank",
    )


def estimate_logged_auc(
    log: DataFrame, customers: DataFrame, tolerance: float
) -> DataFrame:
    """Estimate ROC-AUC per model version, within ``tolerance``, over all logged scores of known customers.

    Scores are binned instead of sorted. Binning before the join limits even a hot customer key to one row per bin.
    Versions whose scores are so clustered that the error bound exceeds the tolerance fall back to exact ranking.
    """
    scores = (
        log.filter("prediction IS NOT NULL")
        .selectExpr("score_id", "customer_id", "model_version", "prediction AS score")
        .distinct()
    )
    labels = customers.select("customer_id", "churned")
    bins = (
        scores.groupBy(
            "customer_id",
            "model_version",
            expr(f"INT(score * {_NUM_SCORE_BINS}) AS pool"),
        )
        .agg(*to_aliased_columns(size="count(*)", low="min(score)", high="max(score)"))
        .join(labels, "customer_id")
        .groupBy("model_version", "pool")
        .agg(
            *to_aliased_columns(
                pos="sum(size * churned)",
                neg="sum(size * (1 - churned))",
                low="min(low)",
                high="max(high)",
            )
        )
    )
    estimates = materialize(compute_binned_auc(bins, ["model_version"]))
    exceeds_tolerance = f"(max_error > {tolerance}) IS TRUE"
    accepted_estimates = estimates.filter(f"NOT {exceeds_tolerance}").drop("max_error")
    fallback_versions = estimates.filter(exceeds_tolerance)
    if fallback_versions.isEmpty():
        return accepted_estimates
    fallback_scores = scores.join(
        broadcast_if_small(fallback_versions.select("model_version")),
        "model_version",
        "left_semi",
    )
    labelled = join_customers(fallback_scores, labels, "score_id", "inner")
    return accepted_estimates.union(
        compute_ranking_metrics(labelled, ["model_version"]).select(
            "model_version", "n_rows", "positives", "roc_auc"
        )
    )
