"""Data preparation jobs: feature engineering, encoding, binning and dataset splits."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import binning, churn, distributions, splits
from holdfast.operators.encoding import (
    CustomerEncoder,
    CustomerEncoderModel,
    unpivot_features,
    with_feature_names,
)
from holdfast.operators.features import CHARGE_FEATURES, RISK_FLAGS, engineer_features
from holdfast.runtime import create_local_dataframe
from holdfast.schema import FEATURES
from holdfast.sources.artifacts import load_artifact, save_artifact
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers, read_weekly_feed

# NaN sorts above infinity, so the bounds checks catch both. array_max and array_min skip nulls, hence the third check.
_VALIDATED_FEATURES_EXPR = """IF(
    array_max(features) < DOUBLE('inf') AND array_min(features) > DOUBLE('-inf')
        AND array_contains(features, DOUBLE('inf')) IS NOT NULL,
    features,
    raise_error(concat('The feature vector of customer ', customer_id, ' has a null, NaN or infinite entry.'))
) AS features"""


def charge_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute total charges and derive the six charge and service features for each customer."""
    return engineer_features(read_customers(spark, data_dir)).select(
        "customer_id", "total_charges", *CHARGE_FEATURES
    )


def risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the ten binary risk flags for each customer."""
    return engineer_features(read_customers(spark, data_dir)).select(
        "customer_id", *RISK_FLAGS
    )


def feature_preparation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the encoder and save it with its feature names, then validate and write each customer's feature vector."""
    customers = read_customers(spark, data_dir)
    output = Output(spark, output_dir)
    encoder = CustomerEncoder().fit(customers)
    save_artifact(spark, encoder, output.path("encoder"), {"entries": encoder.names})
    encoded = encoder.transform(customers).selectExpr(
        "customer_id", "churned", _VALIDATED_FEATURES_EXPR
    )
    return output.publish("encoded_customers", encoded)


def encoder_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, imputation value, scaling parameters and cardinality of each encoded feature."""
    return CustomerEncoder().fit(read_customers(spark, data_dir)).parameters(spark)


def encode_with_saved_encoder(
    spark: SparkSession, data_dir: str, encoder_dir: str
) -> DataFrame:
    """Encode the weekly feed with a saved encoder and count the unseen categories in each record."""
    encoder = load_artifact(spark, CustomerEncoderModel, encoder_dir, "fitted encoder")
    encoded = encoder.transform(
        read_weekly_feed(spark, data_dir, ("customer_id", *FEATURES))
    )
    return encoded.selectExpr(
        "record_id",
        "customer_id",
        f"{encoder.unseen_values()} AS unseen_values",
        "features",
    )


def encode_fresh_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the encoder on the subscribers and save it, then encode the weekly feed with the saved encoder."""
    encoder_dir = Output(spark, output_dir).path("encoder")
    save_artifact(
        spark, CustomerEncoder().fit(read_customers(spark, data_dir)), encoder_dir
    )
    return encode_with_saved_encoder(spark, data_dir, encoder_dir)


def encoded_feature_histograms(
    spark: SparkSession, data_dir: str, bins: int = 40
) -> DataFrame:
    """Compute a histogram of each encoded feature to sanity-check scaling and encoding."""
    customers = read_customers(spark, data_dir)
    encoder = CustomerEncoder().fit(customers)
    counts = distributions.histogram(
        unpivot_features(encoder.transform(customers)), ["entry_no"], bins, decimals=9
    )
    return with_feature_names(counts, encoder.names)


def numeric_bins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, bins: int = 10
) -> DataFrame:
    """Write each customer's quantile and equal-width bin assignments, and count customers and churners per bin."""
    customers = read_customers(spark, data_dir)
    histograms = binning.numeric_histograms(customers)
    fitted_bins = [
        *binning.quantile_bins(histograms, bins).values(),
        *binning.uniform_bins(histograms, bins).values(),
    ]
    assignments = Output(spark, output_dir).publish(
        "customer_bins", binning.assign_bins(customers, fitted_bins)
    )
    return binning.bin_counts(assignments, fitted_bins)


def kmeans_bins(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Bin each numeric feature using k-means clustering."""
    clusters = binning.cluster_bins(read_customers(spark, data_dir), bins)
    return create_local_dataframe(
        spark,
        clusters,
        "feature string, bin_no int, centre double, customers bigint, min_value double, max_value double",
    )


def stratified_split(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = splits.SEED
) -> DataFrame:
    """Create a train/test split stratified by churn, and assign training folds for three repeats of 5-fold CV."""
    fold_columns = ("fold_a", "fold_b", "fold_c")
    customers = splits.split_train_test(
        read_customers(spark, data_dir).select("customer_id", "churned"),
        test_share,
        seed,
    )
    return splits.assign_stratified_folds(
        customers, 5, seed, fold_columns, among="data_split = 'train'"
    )


def split_class_balance(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = splits.SEED
) -> DataFrame:
    """Report the churn rate and the retained-to-churned ratio of the train and test splits."""
    return churn.class_balance(
        splits.split_train_test(read_customers(spark, data_dir), test_share, seed),
        "data_split",
    )


def tenure_split(
    spark: SparkSession, data_dir: str, reference_share: float = 0.7
) -> DataFrame:
    """Split customers into reference and current periods, using tenure as a proxy for time."""
    return splits.split_by_tenure(
        read_customers(spark, data_dir).select("customer_id", "tenure"), reference_share
    )
