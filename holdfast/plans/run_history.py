"""Jobs that analyse the training run history."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import experiments
from holdfast.runtime import materialize
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.run_results import read_run_results
from holdfast.sources.store import Output
from holdfast.sources.tables import read_table

_AUC_COLUMNS = (
    "run_id",
    "experiment_id",
    "repeat_no",
    "feature_set",
    "model_name",
    "test_roc_auc",
)


def benchmark_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each metric's mean and standard deviation per experiment, feature set and model, and write to CSV."""
    summary = materialize(
        experiments.summarize(
            read_table(spark, data_dir, "benchmark_runs")
            .drop("oof_threshold")
            .distinct()
        )
    )
    Output(spark, output_dir).publish(
        "summary", experiments.with_summary_text(summary), "csv"
    )
    return summary


def model_pair_wilcoxon(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare each model pair's ROC-AUC across repeats with a Wilcoxon signed-rank test.

    Writes the p-values as CSV, partitioned by feature set.
    """
    test_results = materialize(
        experiments.signed_rank_tests(_read_distinct_runs(spark, data_dir))
    )
    Output(spark, output_dir).table("p_values", "csv").replace(
        test_results, partition_by=["feature_set"]
    )
    return test_results


def best_run_registration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    results_csv: str | None = None,
) -> DataFrame:
    """Add each experiment's best run to the persisted model registry in Staging, unless it is already registered.

    Runs are read from ``results_csv`` if given, otherwise from the ``benchmark_runs`` table.
    """
    runs = (
        read_run_results(spark, results_csv)
        if results_csv
        else _read_distinct_runs(spark, data_dir)
    )
    registry = ModelRegistry(spark, data_dir, Output(spark, output_dir).folder)
    return registry.register(
        materialize(experiments.winners(runs)), order_by="experiment_id"
    )


def _read_distinct_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "benchmark_runs").select(*_AUC_COLUMNS).distinct()
    )
