"""Exploratory analysis of the customer base: churn rates, lifetime value, distributions and associations."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.operators import association, churn, distributions
from holdfast.operators.quantiles import describe
from holdfast.operators.reshape import melt
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers, read_weekly_feed


def eda_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the EDA report tables and return the summary of churn rate and lost revenue."""
    customers = read_customers(spark, data_dir)
    report = Output(spark, output_dir).publish_all(
        headline=lambda: churn.churn_summary(customers),
        lifetime_value=lambda: churn.lifetime_value(customers),
        churn_by_contract=lambda: churn.rate_by_level(customers, ("contract",)),
        tenure_curves=lambda: churn.tenure_curves(customers),
        charges_histogram=lambda: _compute_charges_histogram(customers),
        charges_density=lambda: _compute_charges_density(customers),
        associations=lambda: _compute_associations(customers),
    )
    return report["headline"]


def ltv_by_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lifetime value for each contract type, separately for churned and retained customers."""
    return churn.lifetime_value(read_customers(spark, data_dir))


def churn_rate_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the levels of every categorical feature by churn rate."""
    return churn.rate_by_level(read_customers(spark, data_dir))


def missing_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per column. A non-numeric ``total_charges`` counts as missing."""
    return churn.missing_values(read_customers(spark, data_dir))


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for tenure, monthly charges and total charges."""
    melted_df = melt(
        read_customers(spark, data_dir),
        NUMERIC_FEATURES,
        "double",
        names=("series", "value"),
    )
    return describe(melted_df, NUMERIC_FEATURES).withColumnRenamed("series", "feature")


def weekly_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the weekly feed's numeric features by week, using approximate sketches."""
    feed_df = read_weekly_feed(spark, data_dir, NUMERIC_FEATURES)
    melted_df = melt(feed_df, NUMERIC_FEATURES, "double", keep=["week_start"])
    return distributions.approx_profile(melted_df, ["week_start", "feature"])


def charges_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 40-bin histogram of monthly charges, separately for churned and retained customers."""
    return _compute_charges_histogram(read_customers(spark, data_dir))


def charges_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of monthly charges, separately for churned and retained customers."""
    return _compute_charges_density(read_customers(spark, data_dir))


def tenure_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute survival curves: the fraction of customers remaining beyond each tenure, by churn status."""
    return churn.tenure_curves(read_customers(spark, data_dir))


def cramers_v_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Cramér's V for the categorical features and the churn label."""
    return _compute_associations(read_customers(spark, data_dir))


def _compute_charges_histogram(customers: DataFrame) -> DataFrame:
    return distributions.histogram(
        customers.selectExpr("churned", "monthly_charges AS value"),
        ["churned"],
        bins=40,
    )


def _compute_charges_density(customers: DataFrame) -> DataFrame:
    density_df = distributions.kernel_density(
        customers.selectExpr("churned", "monthly_charges AS value"), ["churned"]
    )
    return density_df.withColumnRenamed("value", "charge")


def _compute_associations(customers: DataFrame) -> DataFrame:
    categorical_df = customers.selectExpr(
        *CATEGORICAL_FEATURES, "churned", "churned AS churn"
    )
    return association.cramers_v(categorical_df, (*CATEGORICAL_FEATURES, "churn"))
