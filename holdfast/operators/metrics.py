"""Classification metrics, computed for any number of runs at once.

The input has the columns that identify a run (``keys``), the label ``churned`` and a non-null ``score``. A row is
predicted positive when its score is at or above the threshold.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from holdfast.functions.risk import DEFAULT_THRESHOLD
from holdfast.functions.sql import rounded_sort_key, literal, safe_divide
from holdfast.operators.ordered import with_running_totals
from holdfast.operators.reshape import to_aliased_columns

# Value of correctly identifying a churner and cost of contacting a non-churner, in dollars.
TRUE_POSITIVE_VALUE = 200
FALSE_POSITIVE_COST = 15

_F1_CHURNED = safe_divide("2 * tp", "2 * tp + fp + fn")
_F1_RETAINED = safe_divide("2 * tn", "2 * tn + fp + fn")

# SQL expressions over the confusion counts tp, fp, fn and tn.
METRIC_EXPRS = {
    "accuracy": safe_divide("tp + tn", "tp + fp + fn + tn"),
    "precision": safe_divide("tp", "tp + fp"),
    "recall": safe_divide("tp", "tp + fn"),
    "f1_churn": _F1_CHURNED,
    "f1_macro": f"({_F1_CHURNED} + {_F1_RETAINED}) / 2",
}


@dataclass(frozen=True)
class ThresholdGrid:
    """Evenly spaced thresholds (first + step * k) / scale. Integer operands give the nearest double to each one."""

    first: int
    step: int
    scale: int
    size: int

    def threshold(self, step_no: str) -> str:
        """Return SQL for the threshold at the given step."""
        return f"(({self.first} + {self.step} * ({step_no})) / {self.scale})"

    def last_step_reached(self, score: str) -> str:
        """Return SQL for the highest step whose threshold is at or below the score, or -1 if there is none."""
        nearest = f"INT(rint(({score} * {self.scale} - {self.first}) / {self.step}))"
        return f"greatest(-1, least({self.size - 1}, {nearest} - INT({score} < {self.threshold(nearest)})))"


# 0.05 to 0.95 in steps of 0.01; 0.05 to 0.95 in 100 points; 0.01 to 0.99 in 200 points.
PERCENT_GRID = ThresholdGrid(5, 1, 100, 91)
PROFIT_GRID = ThresholdGrid(11, 2, 220, 100)
FINE_GRID = ThresholdGrid(199, 98, 19_900, 200)


def confusion_count_exprs(
    threshold: str = literal(DEFAULT_THRESHOLD), score: str = "score"
) -> dict[str, str]:
    """Return SQL aggregates for tp, fp, fn and tn."""
    predicted_positive = f"{score} >= {threshold}"
    return {
        "tp": f"count_if({predicted_positive} AND churned = 1)",
        "fp": f"count_if({predicted_positive} AND churned = 0)",
        "fn": f"count_if(NOT {predicted_positive} AND churned = 1)",
        "tn": f"count_if(NOT {predicted_positive} AND churned = 0)",
    }


def compute_confusion_matrix(
    scores: DataFrame, keys: Sequence[str], threshold: str = literal(DEFAULT_THRESHOLD)
) -> DataFrame:
    """Compute each run's confusion counts at a threshold, which may be a literal or a column."""
    return scores.groupBy(*keys).agg(
        *to_aliased_columns(**confusion_count_exprs(threshold))
    )


def build_class_report(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class precision, recall and F1 from confusion counts, with macro and support-weighted averages."""
    churned = (METRIC_EXPRS["precision"], METRIC_EXPRS["recall"], _F1_CHURNED)
    retained = (
        safe_divide("tn", "tn + fn"),
        safe_divide("tn", "tn + fp"),
        _F1_RETAINED,
    )
    total_support = "tp + fp + fn + tn"

    def average_metrics(churned_weight: str) -> list[str]:
        return [
            f"{churned_weight} * {pos} + (1 - {churned_weight}) * {neg}"
            for pos, neg in zip(churned, retained)
        ]

    report_rows = {
        "churned": ["tp + fn", *churned],
        "retained": ["tn + fp", *retained],
        "macro_avg": [total_support, *average_metrics("0.5D")],
        "weighted_avg": [
            total_support,
            *average_metrics(safe_divide("tp + fn", total_support)),
        ],
    }
    stack_args = ", ".join(
        f"'{name}', {', '.join(values)}" for name, values in report_rows.items()
    )
    return counts.selectExpr(
        *keys,
        f"stack(4, {stack_args}) AS (class_name, support, class_precision, class_recall, f1)",
        f"{METRIC_EXPRS['accuracy']} AS accuracy",
    )


def nest_class_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Nest the output of ``build_class_report`` into one record per run, for writing as JSON."""
    entry_expr = "struct(class_name, struct(class_precision AS precision, class_recall AS recall, f1, support))"
    return report.groupBy(*keys, "accuracy").agg(
        *to_aliased_columns(
            classes=f"map_from_entries(sort_array(collect_list({entry_expr})))"
        )
    )


def _aggregate_by_score(
    scores: DataFrame, keys: Sequence[str], **extra_counts: str
) -> DataFrame:
    """Count positives and negatives per score, with running totals by descending score. Aggregates before sorting."""
    counts = scores.groupBy(*keys, "score").agg(
        *to_aliased_columns(
            pos="count_if(churned = 1)", neg="count_if(churned = 0)", **extra_counts
        )
    )
    return with_running_totals(counts, [desc("score")], ["pos", "neg"], keys)


_ROC_AUC = "try_divide(sum(neg * (pos_running - pos / 2)), DOUBLE(sum(pos)) * sum(neg))"


def compute_roc_pr_curves(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute every point of each run's ROC and precision-recall curves."""
    return _aggregate_by_score(scores, keys).selectExpr(
        *keys,
        "score AS threshold",
        "pos_running AS tp",
        "neg_running AS fp",
        "try_divide(tp, pos_total) AS true_positive_rate",
        "try_divide(fp, neg_total) AS false_positive_rate",
        "tp / (tp + fp) AS flag_precision",
    )


def compute_ranking_metrics(
    scores: DataFrame, keys: Sequence[str], **extra_counts: str
) -> DataFrame:
    """Compute each run's exact ROC-AUC, average precision and lift, plus any ``extra_counts`` in the same pass."""
    avg_precision_expr = (
        "try_divide(sum(pos * (pos_running / (pos_running + neg_running))), sum(pos))"
    )
    return (
        _aggregate_by_score(scores, keys, **extra_counts)
        .groupBy(*keys)
        .agg(
            *to_aliased_columns(
                n_rows="sum(pos + neg)",
                positives="sum(pos)",
                roc_auc=_ROC_AUC,
                average_precision=avg_precision_expr,
                lift=f"try_divide({avg_precision_expr} * sum(pos + neg), sum(pos))",
                **{name: f"sum({name})" for name in extra_counts},
            )
        )
    )


def compute_binned_auc(score_bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate ROC-AUC from binned scores, with ``max_error`` as an upper bound on the absolute error.

    A run has a bounded number of bins, each with ``pos`` and ``neg`` counts and ``low`` and ``high`` scores. Pairs
    within a bin count as ties (0.5), which is off by at most 0.5 per pair and exact if the bin's scores are all equal.
    """
    running_expr = f"sum(pos) OVER (PARTITION BY {', '.join(keys)} ORDER BY low DESC) AS pos_running"
    error_expr = (
        "try_divide(sum(IF(low < high, pos / 2 * neg, 0)), DOUBLE(sum(pos)) * sum(neg))"
    )
    aggs = to_aliased_columns(
        n_scores="sum(pos + neg)",
        positives="sum(pos)",
        roc_auc=_ROC_AUC,
        max_error=error_expr,
    )
    return score_bins.selectExpr("*", running_expr).groupBy(*keys).agg(*aggs)


def sweep_thresholds(
    scores: DataFrame, keys: Sequence[str], grid: ThresholdGrid
) -> DataFrame:
    """Compute each run's confusion counts at every grid threshold. Rows are counted once, not once per threshold."""
    step_counts = scores.groupBy(
        *keys, expr(f"{grid.last_step_reached('score')} AS reached")
    ).agg(*to_aliased_columns(pos="count_if(churned = 1)", neg="count_if(churned = 0)"))
    run_counts = step_counts.groupBy(*keys).agg(
        *to_aliased_columns(
            at="map_from_entries(collect_list(struct(reached, struct(pos, neg))))",
            pos="sum(pos)",
            neg="sum(neg)",
        )
    )
    descending_window = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY step_no DESC)"
    return (
        run_counts.selectExpr("*", f"explode(sequence(0, {grid.size - 1})) AS step_no")
        .selectExpr(
            *keys,
            "step_no",
            f"{grid.threshold('step_no')} AS threshold",
            f"sum(coalesce(at[step_no].pos, 0)) {descending_window} AS tp",
            f"sum(coalesce(at[step_no].neg, 0)) {descending_window} AS fp",
            "pos",
            "neg",
        )
        .selectExpr("* EXCEPT (pos, neg)", "pos - tp AS fn", "neg - fp AS tn")
    )


def sweep_f1_thresholds(
    scores: DataFrame, keys: Sequence[str], grid: ThresholdGrid = PERCENT_GRID
) -> DataFrame:
    """Compute macro F1 at every grid threshold. ``is_best`` marks each run's lowest threshold that maximizes it."""
    sweep = sweep_thresholds(scores, keys, grid).selectExpr(
        "*", f"{METRIC_EXPRS['f1_macro']} AS f1_macro"
    )
    return _flag_best_threshold(sweep, keys, rounded_sort_key("f1_macro", 12))


def sweep_profit_thresholds(
    scores: DataFrame,
    keys: Sequence[str],
    tp_value: int = TRUE_POSITIVE_VALUE,
    fp_cost: int = FALSE_POSITIVE_COST,
) -> DataFrame:
    """Compute the profit of contacting predicted churners. ``is_best`` marks each run's lowest optimal threshold."""
    sweep = sweep_thresholds(scores, keys, PROFIT_GRID).selectExpr(
        "* EXCEPT (fn, tn)", f"{tp_value} * tp - {fp_cost} * fp AS profit"
    )
    return _flag_best_threshold(sweep, keys, "profit")


def compare_tuned_threshold(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare metrics on the ``test`` split at the default threshold and at the one tuned on the ``oof`` split."""
    run_keys = ", ".join(keys)
    tuned_expr = f"max(IF(data_split = 'oof' AND is_best, threshold, NULL)) OVER (PARTITION BY {run_keys}) AS tuned_threshold"
    stack_args = ", ".join(
        f"'{name}', {expression}" for name, expression in METRIC_EXPRS.items()
    )
    comparison = (
        sweep_f1_thresholds(scores, [*keys, "data_split"])
        .selectExpr("*", tuned_expr)
        .filter("data_split = 'test' AND tuned_threshold IS NOT NULL")
        .selectExpr(
            *keys,
            "threshold",
            "tuned_threshold",
            f"stack({len(METRIC_EXPRS)}, {stack_args}) AS (metric, value)",
        )
        .groupBy(*keys, "metric", "tuned_threshold")
        .agg(
            *to_aliased_columns(
                at_default=f"max(IF(threshold = {literal(DEFAULT_THRESHOLD)}, value, NULL))",
                at_tuned="max(IF(threshold = tuned_threshold, value, NULL))",
            )
        )
    )
    rank_expr = f"row_number() OVER (PARTITION BY metric ORDER BY {rounded_sort_key('at_tuned', 12)} DESC, {run_keys})"
    return comparison.selectExpr(
        "*", "at_tuned - at_default AS gain", f"{rank_expr} AS run_rank"
    )


def _flag_best_threshold(
    sweep: DataFrame, keys: Sequence[str], metric_expr: str
) -> DataFrame:
    return sweep.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {metric_expr} DESC, step_no) = 1 AS is_best",
    )
