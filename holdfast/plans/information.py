"""Mutual information analysis for feature relevance, redundancy and selection."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import literal
from holdfast.operators import information, relevance
from holdfast.operators.binning import as_levels, numeric_histograms, quantile_bins
from holdfast.operators.encoding import CustomerEncoder
from holdfast.operators.information import MIN_INFORMATION
from holdfast.runtime import materialize_small_table, run_concurrently
from holdfast.schema import FEATURES
from holdfast.sources.feature_sets import store_feature_set
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers

# Number of top-ranked features included in the conditional MI and interaction matrices.
CONDITIONAL_MI_TOP_N = 10
INTERACTION_TOP_N = 8


def information_diagnostics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_information: float = MIN_INFORMATION,
    scores_only: bool = False,
) -> DataFrame:
    """Compute each raw feature's entropy and mutual information (MI) with churn, and select features by MI.

    Writes the scores and the selected and dropped features. Unless ``scores_only`` is set, also writes the redundancy
    report and the conditional MI and interaction matrices, which share a single scan of the customers.
    """
    customers = read_customers(spark, data_dir)
    output = Output(spark, output_dir)
    histograms = numeric_histograms(customers)
    deciles, imputed_deciles = (
        quantile_bins(histograms, median_for_nulls=impute) for impute in (False, True)
    )

    def compute_feature_scores() -> DataFrame:
        return materialize_small_table(
            relevance.raw_feature_scores(customers, deciles, min_information),
            len(FEATURES),
            "features",
        )

    def compute_pair_stats() -> DataFrame | None:
        pair_stats = information.pair_information(as_levels(customers, imputed_deciles))
        return (
            None
            if scores_only
            else materialize_small_table(pair_stats, len(FEATURES) ** 2, "pairs")
        )

    scores, pair_stats = run_concurrently(
        spark, compute_feature_scores, compute_pair_stats
    )
    table_builders = {
        "scores": lambda: scores,
        "selected_features": lambda: scores.filter("selected").select(
            "feature", "mi_nats"
        ),
        "dropped_features": lambda: scores.filter("NOT selected").select(
            "feature", "mi_nats"
        ),
    }
    if not scores_only:
        ranked_features = _collect_ranked_features(scores)
        interactions = information.compute_interaction_information(
            pair_stats, ranked_features[:INTERACTION_TOP_N]
        )
        table_builders |= {
            "redundancy": lambda: information.find_redundant_pairs(
                pair_stats, _collect_ranked_features(scores.filter("selected"))
            ),
            "conditional_information": lambda: information.conditional_information(
                pair_stats, ranked_features[:CONDITIONAL_MI_TOP_N]
            ),
            "interactions": lambda: interactions,
            "notable_pairs": lambda: interactions.filter(
                "feature_a < feature_b AND verdict <> 'neutral'"
            ),
        }
    return output.publish_all(**table_builders)["scores"]


def pair_contingency_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contingency table of customers and churners per feature pair, binning numeric features by decile."""
    return information.pair_counts(_read_feature_levels(spark, data_dir))


def binned_mutual_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by exact mutual information with churn, binning numeric features by decile."""
    return information.feature_information(_read_feature_levels(spark, data_dir))


def feature_pair_entropies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise entropies and mutual information to identify redundant features."""
    return information.compute_pairwise_entropies(
        information.pair_information(_read_feature_levels(spark, data_dir))
    )


def conditional_mi_matrix(
    spark: SparkSession, data_dir: str, top: int = CONDITIONAL_MI_TOP_N
) -> DataFrame:
    """Compute each top-ranked feature's mutual information with churn, conditioned on each of the others."""
    return information.conditional_information(
        *_compute_top_feature_pairs(spark, data_dir, f"mi_rank <= {top}")
    )


def interaction_matrix(
    spark: SparkSession, data_dir: str, top: int = INTERACTION_TOP_N
) -> DataFrame:
    """Compute interaction information (synergy or redundancy) for each pair of top-ranked features."""
    return information.compute_interaction_information(
        *_compute_top_feature_pairs(spark, data_dir, f"mi_rank <= {top}")
    )


def redundant_feature_pairs(
    spark: SparkSession, data_dir: str, min_information: float = MIN_INFORMATION
) -> DataFrame:
    """Flag selected features that lose over half their MI with churn when conditioned on a lower-ranked one."""
    return information.find_redundant_pairs(
        *_compute_top_feature_pairs(
            spark, data_dir, f"mi_nats >= {literal(min_information)}"
        )
    )


def lineage_feature_retention(
    spark: SparkSession, data_dir: str, min_information: float = MIN_INFORMATION
) -> DataFrame:
    """Retain encoded features derived from at least one raw feature that meets the MI threshold."""
    customers = read_customers(spark, data_dir)
    mi_predicate = f"mi_nats >= {literal(min_information)}"
    encoder, selected_features = run_concurrently(
        spark,
        lambda: CustomerEncoder().fit(customers),
        lambda: _collect_ranked_features(
            information.feature_information(as_levels(customers)).filter(mi_predicate)
        ),
    )
    return relevance.retention_by_lineage(spark, encoder, selected_features)


def anova_feature_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank encoded features by the ANOVA F-statistic between churned and retained customers."""
    customers = read_customers(spark, data_dir)
    encoder = CustomerEncoder().fit(customers)
    return relevance.entry_variance_ratios(encoder.transform(customers), encoder.names)


def mi_feature_filter(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_information: float = MIN_INFORMATION,
) -> DataFrame:
    """Select encoded features whose MI with churn meets the threshold, and save them as the ``mi`` feature set."""
    customers = read_customers(spark, data_dir)
    encoder = CustomerEncoder().fit(customers)
    scores = relevance.entry_information(
        encoder.transform(customers), encoder.names, min_information
    )
    store_feature_set(
        Output(spark, output_dir),
        "mi",
        [row.feature for row in scores.filter("selected").collect()],
    )
    return scores.drop("mi_rank")


def _read_feature_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_levels(read_customers(spark, data_dir))


def _collect_ranked_features(scores: DataFrame) -> list[str]:
    return [
        feature for _, feature in sorted(scores.select("mi_rank", "feature").collect())
    ]


def _compute_top_feature_pairs(
    spark: SparkSession, data_dir: str, leads: str
) -> tuple[DataFrame, list[str]]:
    """Rank features and filter by the SQL predicate ``leads`` first, so only the top features' pairs are counted."""
    levels = _read_feature_levels(spark, data_dir)
    top_features = _collect_ranked_features(
        information.feature_information(levels).filter(leads)
    )
    return information.pair_information(levels, top_features), top_features
