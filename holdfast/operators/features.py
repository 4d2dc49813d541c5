"""Feature engineering: six numeric charge and service features and ten binary risk flags."""

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from holdfast.functions.text import plain_decimal, equals_trimmed, is_yes
from holdfast.schema import CATEGORICAL_FEATURES, CUSTOMER_COLUMNS, FEATURES

# Add-ons that raise switching costs, and all services that a customer can subscribe to.
STICKY_SERVICES = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
)
SERVICES = (
    "phone_service",
    "multiple_lines",
    *STICKY_SERVICES,
    "streaming_tv",
    "streaming_movies",
)

CHARGE_FEATURES = (
    "charges_per_tenure",
    "service_count",
    "total_charges_ratio",
    "no_sticky_count",
    "charge_risk_score",
    "charges_efficiency",
)
RISK_FLAGS = (
    "is_new_customer",
    "high_value_flag",
    "monthly_contract",
    "fiber_unprotected",
    "early_monthly",
    "overloaded_monthly",
    "highest_risk",
    "echeck_monthly",
    "senior_monthly",
    "digital_risk",
)


def _flag(*conditions: str) -> str:
    return f"IF({' AND '.join(conditions)}, 1, 0)"


# Order matters: an expression may reference the features defined above it.
_FEATURE_EXPRESSIONS = {
    "service_count": " + ".join(_flag(is_yes(service)) for service in SERVICES),
    "no_sticky_count": " + ".join(
        _flag(equals_trimmed(service, "No")) for service in STICKY_SERVICES
    ),
    "is_new_customer": _flag("tenure <= 6"),
    "high_value_flag": _flag("monthly_charges > 70"),
    "monthly_contract": _flag(equals_trimmed("contract", "Month-to-month")),
    "fiber_unprotected": _flag(
        equals_trimmed("internet_service", "Fiber optic"),
        equals_trimmed("online_security", "No"),
        equals_trimmed("tech_support", "No"),
    ),
    "early_monthly": _flag("monthly_contract = 1", "tenure <= 12"),
    "overloaded_monthly": _flag("monthly_contract = 1", "service_count >= 4"),
    "highest_risk": _flag("fiber_unprotected = 1", "early_monthly = 1"),
    "echeck_monthly": _flag(
        "monthly_contract = 1", equals_trimmed("payment_method", "Electronic check")
    ),
    "senior_monthly": _flag("monthly_contract = 1", "senior_citizen = 1"),
    "digital_risk": _flag(
        "monthly_contract = 1",
        equals_trimmed("paperless_billing", "Yes"),
        "tenure <= 24",
    ),
    "charges_per_tenure": "try_divide(monthly_charges, tenure + 1D)",
    "total_charges_ratio": "try_divide(coalesce(total_charges, 0), monthly_charges * tenure + 1)",
    "charge_risk_score": "charges_per_tenure * monthly_contract",
    "charges_efficiency": "try_divide(coalesce(total_charges, 0), monthly_charges * (tenure + 1D) + 1e-6)",
}


def engineer_features(customers: DataFrame) -> DataFrame:
    """Clean ``total_charges`` and add the sixteen engineered features.

    A null total at zero tenure is imputed as one monthly charge. Missing categorical columns are treated as null.
    """
    dtypes = dict(customers.dtypes)
    total_expr = (
        plain_decimal("total_charges")
        if dtypes.get("total_charges") == "string"
        else "total_charges"
    )
    missing = {
        name: lit(None).cast(CUSTOMER_COLUMNS[name])
        for name in CATEGORICAL_FEATURES
        if name not in dtypes
    }
    imputed = {
        "total_charges": expr(
            f"coalesce({total_expr}, IF(tenure = 0, monthly_charges, NULL))"
        )
    }
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in _FEATURE_EXPRESSIONS.items()
    )
    return (
        customers.withColumns(imputed | missing)
        .selectExpr("*", *feature_exprs)
        .drop(*missing)
    )


def raw_sources(column: str) -> set[str]:
    """Return the raw features that a raw or engineered column is derived from."""
    if column in FEATURES:
        return {column}
    dependencies = {
        token
        for token in re.findall(r"\w+", _FEATURE_EXPRESSIONS[column])
        if token in FEATURES or token in _FEATURE_EXPRESSIONS
    }
    return set().union(*map(raw_sources, dependencies))
