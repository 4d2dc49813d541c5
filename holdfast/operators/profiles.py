"""JSON customer profiles for users and downstream systems."""

from pyspark.sql import DataFrame

from holdfast.operators.features import SERVICES
from holdfast.operators.reshape import to_aliased_columns

_PROFILE_JSON_EXPR = f"""to_json(struct(
    customer_id,
    struct(gender, senior_citizen = 1 AS senior_citizen, partner, dependents) AS demographics,
    struct(tenure AS tenure_months, contract, paperless_billing, payment_method) AS account,
    struct(internet_service, {", ".join(SERVICES)}) AS services,
    struct(monthly_charges, total_charges) AS charges,
    churned = 1 AS actual_churn
), map('ignoreNullFields', 'false'))"""


def build_profiles(customers: DataFrame) -> DataFrame:
    """Serialize each customer's demographics, account, services and charges as one JSON document."""
    return customers.selectExpr("customer_id", f"{_PROFILE_JSON_EXPR} AS profile")


def look_up_profiles(requests: DataFrame, customers: DataFrame) -> DataFrame:
    """Return one row per requested customer ID, with its request count, a ``found`` flag and the profile if found."""
    request_counts = (
        requests.filter("customer_id IS NOT NULL")
        .groupBy("customer_id")
        .agg(*to_aliased_columns(requests="count(*)"))
    )
    return request_counts.join(customers, "customer_id", "left").selectExpr(
        "customer_id",
        "requests",
        "churned IS NOT NULL AS found",
        f"IF(found, {_PROFILE_JSON_EXPR}, NULL) AS profile",
    )
