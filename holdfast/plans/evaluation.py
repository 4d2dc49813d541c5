"""Jobs that evaluate candidate models from their stored probabilities."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal
from holdfast.operators import blending, metrics
from holdfast.runtime import create_local_dataframe, materialize
from holdfast.sources.store import Output
from holdfast.sources.tables import read_table

RUN_KEYS = ("model_name", "repeat_no")

_BLEND_SCHEMA = (
    "model_name string, weight double, threshold double, oof_customers bigint, test_customers bigint,"
    " oof_f1_macro double, test_f1_macro double"
)


def ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's exact ROC-AUC, average precision and lift on the out-of-fold and test splits."""
    return metrics.compute_ranking_metrics(
        _read_valid_scores(spark, data_dir), [*RUN_KEYS, "data_split"]
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute every point of each run's ROC and precision-recall curves on the test split."""
    return metrics.compute_roc_pr_curves(
        _read_valid_scores(spark, data_dir, "test"), RUN_KEYS
    )


def confusion_matrices(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Compute each run's confusion matrix on the out-of-fold and test splits."""
    return metrics.compute_confusion_matrix(
        _read_valid_scores(spark, data_dir),
        [*RUN_KEYS, "data_split"],
        literal(threshold),
    )


def classification_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each run's per-class precision, recall and F1 on the test split, and write one JSON record per run."""
    report = materialize(
        metrics.build_class_report(
            metrics.compute_confusion_matrix(
                _read_valid_scores(spark, data_dir, "test"), RUN_KEYS
            ),
            RUN_KEYS,
        )
    )
    Output(spark, output_dir).publish(
        "classification_reports", metrics.nest_class_report(report, RUN_KEYS), "json"
    )
    return report


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep thresholds from 5% to 95% on each run's out-of-fold scores, and flag the one with the best macro F1."""
    sweep_df = metrics.sweep_f1_thresholds(
        _read_valid_scores(spark, data_dir, "oof"), RUN_KEYS
    )
    return sweep_df.selectExpr(
        *RUN_KEYS,
        "INT(rint(100 * threshold)) AS threshold_pct",
        "tp",
        "fp",
        "fn",
        "tn",
        "f1_macro",
        "is_best",
    )


def profit_curve(
    spark: SparkSession,
    data_dir: str,
    catch_value: int = metrics.TRUE_POSITIVE_VALUE,
    false_alarm_cost: int = metrics.FALSE_POSITIVE_COST,
) -> DataFrame:
    """Compute each run's profit curve on the test split, and flag the most profitable contact threshold."""
    return metrics.sweep_profit_thresholds(
        _read_valid_scores(spark, data_dir, "test"),
        RUN_KEYS,
        catch_value,
        false_alarm_cost,
    )


def tuned_threshold_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's test metrics at the threshold tuned on out-of-fold scores and at the default of 0.5."""
    return metrics.compare_tuned_threshold(
        _read_valid_scores(spark, data_dir), RUN_KEYS
    )


def repeat_averaged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the probabilities of each model trained with multiple seeds to reduce variance."""
    return blending.average_repeats(
        _read_candidate_scores(spark, data_dir)
    ).withColumnRenamed("churned", "y_true")


def blend_weight_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the blend weights and threshold on out-of-fold scores, then write and evaluate the blended test scores."""
    scores = _read_candidate_scores(spark, data_dir).filter("model_name <> 'dummy'")
    models = blending.model_names(scores)
    if not models:
        return create_local_dataframe(spark, [], _BLEND_SCHEMA)
    pivoted_df = materialize(blending.side_by_side(scores, models))
    oof_df = pivoted_df.filter("data_split = 'oof'")
    blend = blending.search_blend(oof_df, len(models))

    test_df = pivoted_df.filter("data_split = 'test'").selectExpr(
        "customer_id", "churned", f"{blending.blended(blend.weights)} AS score"
    )
    published_df = Output(spark, output_dir).publish("blended_test_scores", test_df)
    confusion_df = metrics.compute_confusion_matrix(
        published_df, [], literal(blend.threshold)
    )
    test_count, test_f1 = confusion_df.selectExpr(
        "tp + fp + fn + tn", metrics.METRIC_EXPRS["f1_macro"]
    ).first()
    blend_summary = (
        blend.threshold,
        oof_df.count(),
        test_count,
        blend.f1_macro,
        test_f1,
    )
    return create_local_dataframe(
        spark,
        (
            (*model_weight, *blend_summary)
            for model_weight in zip(models, blend.weights)
        ),
        _BLEND_SCHEMA,
    )


def _read_candidate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candidate_scores").withColumnsRenamed(
        {"y_true": "churned", "y_proba": "score"}
    )


def _read_valid_scores(
    spark: SparkSession, data_dir: str, data_split: str | None = None
) -> DataFrame:
    scores = _read_candidate_scores(spark, data_dir).filter("score IS NOT NULL")
    return scores.filter(f"data_split = '{data_split}'") if data_split else scores
