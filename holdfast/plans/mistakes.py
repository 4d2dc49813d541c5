"""Prediction error analysis, with a focus on false negatives (missed churners)."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.risk import DEFAULT_THRESHOLD
from holdfast.operators import errors
from holdfast.operators.embedding import add_pca_projection
from holdfast.operators.encoding import CustomerEncoder
from holdfast.operators.predictions import estimate_logged_auc, with_latest_prediction
from holdfast.runtime import materialize, run_concurrently
from holdfast.schema import NUMERIC_FEATURES
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers, read_table


def false_negative_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_version: int | None = None,
    threshold: float = DEFAULT_THRESHOLD,
    months: int = errors.MONTHS_AT_RISK,
    model_dir: str | None = None,
) -> DataFrame:
    """Return a one-row summary of false negatives and revenue at risk, using the serving model by default.

    Customers are scored once and written to a table. The segment profiles, the false negatives by contract and payment
    method, and the revenue-at-risk histogram and concentration curve are all derived from that table.
    """
    model = ModelRegistry(spark, data_dir, model_dir).load(model_version)
    output = Output(spark, output_dir)
    columns = (
        "customer_id",
        "churned",
        "churn_probability",
        *NUMERIC_FEATURES,
        "contract",
        "payment_method",
    )
    scored = model.score(read_customers(spark, data_dir)).select(*columns)
    segmented = output.publish(
        "customers", errors.segment_errors(scored, threshold, months)
    )
    report = output.publish_all(
        summary=lambda: errors.business_summary(segmented),
        segment_profiles=lambda: errors.segment_profiles(segmented),
        missed_churners=lambda: errors.missed_by_level(segmented),
        revenue_histogram=lambda: errors.revenue_histogram(segmented),
        revenue_concentration=lambda: errors.revenue_concentration(segmented),
    )
    tenure_stats = (
        report["segment_profiles"]
        .filter("segment = 'FN' AND measure = 'tenure'")
        .selectExpr("struct(mean_value, q50)")
    )
    return (
        report["summary"]
        .withColumn("tenure", tenure_stats.scalar())
        .selectExpr(
            "* EXCEPT (tenure)",
            "tenure.mean_value AS fn_tenure_mean",
            "tenure.q50 AS fn_tenure_median",
        )
    )


def error_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer's latest logged prediction as TP, FN, FP or TN, with revenue at risk for false negatives."""
    return _load_logged_error_segments(spark, data_dir).selectExpr(
        "customer_id",
        "score_id",
        "churn_probability AS prediction",
        "segment",
        "revenue_at_risk",
    )


def error_segment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for tenure, charges and logged probability in each of the four error segments."""
    measures = _load_logged_error_segments(spark, data_dir).select(
        "segment", "churn_probability", *NUMERIC_FEATURES
    )
    return errors.segment_profiles(materialize(measures))


def missed_churner_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate false negatives in the logged predictions by contract and by payment method."""
    return errors.missed_by_level(_load_logged_error_segments(spark, data_dir))


def revenue_at_risk_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the revenue-at-risk concentration curve for false negatives, including the top quintile's share."""
    return errors.revenue_concentration(_load_logged_error_segments(spark, data_dir))


def revenue_at_risk_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of revenue at risk for false negatives in the logged predictions."""
    false_negatives = (
        _load_logged_error_segments(spark, data_dir)
        .filter("segment = 'FN'")
        .select("segment", "revenue_at_risk")
    )
    return errors.revenue_histogram(materialize(false_negatives), bins)


def logged_auc_approx(
    spark: SparkSession, data_dir: str, tolerance: float = 0.001
) -> DataFrame:
    """Estimate ROC-AUC for each retired model version over its full prediction log."""
    return estimate_logged_auc(
        read_table(spark, data_dir, "score_log"),
        read_customers(spark, data_dir),
        tolerance,
    )


def error_segment_embedding(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULT_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Project encoded customers to 2D with PCA, labelled by error segment, to compare false negatives with the rest."""
    customers = read_customers(spark, data_dir)
    model, encoder = run_concurrently(
        spark,
        ModelRegistry(spark, data_dir, model_dir).load,
        lambda: CustomerEncoder().fit(customers),
    )
    segmented = errors.segment_errors(
        model.score(encoder.transform(customers)), threshold
    )
    columns = ("customer_id", "segment", "churn_probability")
    return add_pca_projection(
        materialize(segmented.select(*columns, "features"))
    ).select(*columns, "x", "y")


def _load_logged_error_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return errors.segment_errors(
        with_latest_prediction(
            read_customers(spark, data_dir), read_table(spark, data_dir, "score_log")
        )
    )
