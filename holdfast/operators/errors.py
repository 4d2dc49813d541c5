"""Prediction error analysis and revenue at risk from false negatives (missed churners)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.functions.money import cents
from holdfast.functions.risk import DEFAULT_THRESHOLD, error_segment
from holdfast.functions.sql import safe_divide
from holdfast.operators.distributions import box_plots, histogram
from holdfast.operators.metrics import METRIC_EXPRS
from holdfast.operators.ordered import with_running_totals
from holdfast.operators.reshape import melt, to_aliased_columns, with_group_totals
from holdfast.runtime import materialize
from holdfast.schema import NUMERIC_FEATURES

SEGMENTS = ("TP", "TN", "FP", "FN")

# Months of charges counted as revenue at risk for each false negative.
MONTHS_AT_RISK = 3


def segment_errors(
    scored: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    months: int = MONTHS_AT_RISK,
) -> DataFrame:
    """Add each customer's confusion matrix ``segment``, and ``revenue_at_risk`` for false negatives."""
    return scored.selectExpr(
        "*",
        f"{error_segment('churn_probability', threshold)} AS segment",
        f"IF(segment = 'FN', {months} * monthly_charges, NULL) AS revenue_at_risk",
    )


def business_summary(segmented: DataFrame) -> DataFrame:
    """Return a single row with segment counts, precision, recall, miss rate and revenue at risk."""
    count_exprs = {
        segment.lower(): f"count_if(segment = '{segment}')" for segment in SEGMENTS
    }
    totals = segmented.agg(
        *to_aliased_columns(
            customers="count(*)",
            **count_exprs,
            total="sum(revenue_at_risk)",
            mean="avg(revenue_at_risk)",
        )
    )
    return totals.selectExpr(
        "customers",
        *count_exprs,
        f"{METRIC_EXPRS['precision']} AS flag_precision",
        f"{METRIC_EXPRS['recall']} AS recall",
        f"{safe_divide('fn', 'tp + fn')} AS miss_rate",
        "coalesce(total, 0) AS revenue_at_risk_total",
        "mean AS revenue_at_risk_avg",
    )


def segment_profiles(segmented: DataFrame) -> DataFrame:
    """Compute box plots of tenure, charges and predicted probability per segment. Scans the input several times."""
    measures = {
        **{name: name for name in NUMERIC_FEATURES},
        "prediction": "churn_probability",
    }
    values = melt(segmented, measures, "double", keep=["segment"]).selectExpr(
        "concat(segment, ' ', feature) AS series", "value"
    )
    stats = box_plots(
        values, [f"{segment} {measure}" for segment in SEGMENTS for measure in measures]
    )
    return stats.selectExpr(
        "split_part(series, ' ', 1) AS segment",
        "split_part(series, ' ', 2) AS measure",
        "* EXCEPT (series)",
    )


def missed_by_level(
    segmented: DataFrame, features: tuple[str, ...] = ("contract", "payment_method")
) -> DataFrame:
    """Aggregate false negatives and their revenue at risk for each level of the given features."""
    false_negatives = melt(
        segmented.filter("segment = 'FN'"),
        features,
        "string",
        ["revenue_at_risk"],
        ("feature", "level_text"),
    )
    level_totals = false_negatives.groupBy("feature", "level_text").agg(
        *to_aliased_columns(
            missed="count(*)", revenue_at_risk="coalesce(sum(revenue_at_risk), 0)"
        )
    )
    return (
        with_group_totals(
            materialize(level_totals), ["feature"], everyone="sum(missed)"
        )
        .filter("level_text IS NOT NULL")
        .selectExpr(
            "feature",
            "level_text",
            "missed",
            "100 * missed / everyone AS missed_pct",
            "revenue_at_risk",
        )
    )


def revenue_concentration(segmented: DataFrame) -> DataFrame:
    """Compute the Lorenz curve of revenue at risk. The 80th percentile row also reports the share of the top 20%."""
    false_negatives = segmented.filter("revenue_at_risk IS NOT NULL").select(
        "customer_id",
        "revenue_at_risk",
        lit(1).alias("heads"),
        *to_aliased_columns(cents=cents("revenue_at_risk")),
    )
    return with_running_totals(
        false_negatives, ["revenue_at_risk", "customer_id"], ["heads", "cents"]
    ).selectExpr(
        "customer_id",
        "heads_running AS row_no",
        "revenue_at_risk",
        "100 * (heads_running / heads_total) AS customers_pct",
        "100 * try_divide(cents_running, cents_total) AS revenue_pct",
        "IF(heads_running = (4 * heads_total + 4) DIV 5, 100 - revenue_pct, NULL) AS top_fifth_pct",
    )


def revenue_histogram(segmented: DataFrame, bins: int = 30) -> DataFrame:
    """Compute a histogram of revenue at risk across false negatives."""
    return histogram(
        segmented.selectExpr("segment", "revenue_at_risk AS value"), ["segment"], bins
    ).drop("segment")
