"""Customer churn metrics and revenue impact."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from holdfast.operators.ordered import row_numbers, with_running_totals
from holdfast.operators.reshape import melt, to_aliased_columns
from holdfast.schema import CATEGORICAL_FEATURES, CUSTOMER_COLUMNS


def churn_summary(customers: DataFrame) -> DataFrame:
    """Return a single row with churn counts and rates, and the monthly and projected annual revenue lost."""
    lost_revenue = "IF(churned = 1, monthly_charges, NULL)"
    return customers.agg(
        *to_aliased_columns(
            customers="count(*)",
            churned_customers="count_if(churned = 1)",
            retained_customers="count_if(churned = 0)",
            churn_pct="100 * avg(churned)",
            retained_pct="100 * avg(1 - churned)",
            monthly_loss=f"coalesce(sum({lost_revenue}), 0)",
            annual_loss_projected=f"12 * coalesce(sum({lost_revenue}), 0)",
            avg_monthly_charge_churned=f"avg({lost_revenue})",
        )
    )


def class_balance(customers: DataFrame, *group_cols: str) -> DataFrame:
    """Compute each group's churn rate and retained-to-churned ratio, which is the weight that balances the classes."""
    return customers.groupBy(*group_cols).agg(
        *to_aliased_columns(
            customers="count(*)",
            churners="count_if(churned = 1)",
            churn_rate="avg(churned)",
            retained_per_churner="try_divide(count_if(churned = 0), count_if(churned = 1))",
        )
    )


def lifetime_value(customers: DataFrame) -> DataFrame:
    """Estimate lifetime value as mean monthly charge times mean tenure, per contract type and churn status."""
    groups = customers.filter("contract IS NOT NULL").groupBy(
        "contract", expr("IF(churned = 1, 'Churn', 'No Churn') AS churn_status")
    )
    return groups.agg(
        *to_aliased_columns(
            customers="count(*)",
            avg_monthly="avg(monthly_charges)",
            avg_tenure="avg(tenure)",
            estimated_ltv="avg(monthly_charges) * avg(tenure)",
        )
    )


def rate_by_level(
    customers: DataFrame, features: tuple[str, ...] = CATEGORICAL_FEATURES
) -> DataFrame:
    """Rank the levels of each categorical feature by churn rate."""
    levels = melt(
        customers, features, "string", keep=["churned"], names=("feature", "level_text")
    )
    counts = (
        levels.filter("level_text IS NOT NULL")
        .groupBy("feature", "level_text")
        .agg(*to_aliased_columns(customers="count(*)", churned="sum(churned)"))
        .selectExpr("*", "100 * churned / customers AS churn_pct")
    )
    ranked = row_numbers(
        counts, "rate_rank", [desc("churn_pct"), "level_text"], ["feature"]
    )
    return ranked.selectExpr(*counts.columns, "INT(rate_rank) AS rate_rank")


def tenure_curves(customers: DataFrame) -> DataFrame:
    """Compute the fraction of customers remaining beyond each tenure, by churn status."""
    counts = (
        customers.filter("tenure IS NOT NULL")
        .groupBy("churned", "tenure")
        .agg(*to_aliased_columns(customers="count(*)"))
    )
    return with_running_totals(
        counts, ["tenure"], ["customers"], ["churned"]
    ).selectExpr(
        "churned",
        "tenure",
        "customers",
        "(customers_total - customers_running) / customers_total AS share_remaining",
    )


def missing_values(customers: DataFrame) -> DataFrame:
    """Return the null count and percentage for each customer column that contains nulls."""
    null_counts = customers.agg(
        *to_aliased_columns(
            n_rows="count(*)",
            **{name: f"count(*) - count({name})" for name in CUSTOMER_COLUMNS},
        )
    )
    missing = melt(
        null_counts,
        list(CUSTOMER_COLUMNS),
        "bigint",
        keep=["n_rows"],
        names=("column_name", "missing_rows"),
    )
    return missing.filter("missing_rows > 0").selectExpr(
        "column_name", "missing_rows", "100 * missing_rows / n_rows AS missing_pct"
    )
