"""SQL expressions that map churn probabilities to business categories."""

from holdfast.functions.sql import literal

RISK_SEGMENTS = ("low", "medium", "high")

# Inclusive upper bounds on churn probability for the low and medium segments.
LOW_RISK_LIMIT = 0.3
MEDIUM_RISK_LIMIT = 0.6

DEFAULT_THRESHOLD = 0.5


def risk_segment(probability: str) -> str:
    """Bucket a probability into ``low``, ``medium`` or ``high``. Null input returns null."""
    return (
        f"CASE WHEN {probability} <= {literal(LOW_RISK_LIMIT)} THEN 'low'"
        f" WHEN {probability} <= {literal(MEDIUM_RISK_LIMIT)} THEN 'medium'"
        f" WHEN {probability} IS NOT NULL THEN 'high' END"
    )


def error_segment(probability: str, threshold: float = DEFAULT_THRESHOLD) -> str:
    """Label a row ``TP``, ``FP``, ``FN`` or ``TN`` against ``churned``, predicting churn at or above the threshold."""
    return f"IF({probability} >= {literal(threshold)}, IF(churned = 1, 'TP', 'FP'), IF(churned = 1, 'FN', 'TN'))"


def log_odds(probability: str) -> str:
    """Convert a probability to log-odds, clipping the odds at a million to one so the result stays finite."""
    return f"ln(greatest({probability}, 1e-6) / greatest(1 - ({probability}), 1e-6))"


def format_percent(probability: str) -> str:
    """Format a probability as a percentage, e.g. ``7.0%``."""
    return f"concat(CAST(CAST(100 * {probability} AS DECIMAL(4, 1)) AS STRING), '%')"
