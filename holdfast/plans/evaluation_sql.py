"""DuckDB reference queries for the evaluation jobs."""

from holdfast.plans.common_sql import safe_divide_sql

_VALID_SCORES_CTE = (
    "usable AS (SELECT * FROM candidate_scores WHERE y_proba IS NOT NULL)"
)

_CONFUSION_COUNTS = """
    count(*) FILTER (y_proba >= threshold AND y_true = 1) AS tp,
    count(*) FILTER (y_proba >= threshold AND y_true = 0) AS fp,
    count(*) FILTER (y_proba < threshold AND y_true = 1) AS fn,
    count(*) FILTER (y_proba < threshold AND y_true = 0) AS tn"""

_MACRO_F1 = f"({safe_divide_sql('2 * tp', '2 * tp + fp + fn')} + {safe_divide_sql('2 * tn', '2 * tn + fp + fn')}) / 2"

RANKING_METRICS = f"""
WITH {_VALID_SCORES_CTE},
ranked AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank, avg(y_true) OVER down AS precision_here
    FROM usable
    WINDOW up AS (PARTITION BY model_name, repeat_no, data_split ORDER BY y_proba),
           down AS (PARTITION BY model_name, repeat_no, data_split ORDER BY y_proba DESC)
)
SELECT model_name, repeat_no, data_split, count(*) AS n_rows, sum(y_true)::BIGINT AS positives,
       (sum(mid_rank * y_true) - positives * (positives + 1) / 2) / nullif(positives * (n_rows - positives),
           0) AS roc_auc,
       avg(precision_here) FILTER (y_true = 1) AS average_precision, average_precision / avg(y_true) AS lift
FROM ranked GROUP BY model_name, repeat_no, data_split
"""

ROC_PR_CURVES = f"""
WITH {_VALID_SCORES_CTE}
SELECT DISTINCT model_name, repeat_no, y_proba AS threshold,
       (sum(y_true) OVER down)::BIGINT AS tp, (sum(1 - y_true) OVER down)::BIGINT AS fp,
       tp / nullif(sum(y_true) OVER run, 0) AS true_positive_rate,
       fp / nullif(sum(1 - y_true) OVER run, 0) AS false_positive_rate, tp / (tp + fp) AS flag_precision
FROM usable WHERE data_split = 'test'
WINDOW run AS (PARTITION BY model_name, repeat_no), down AS (PARTITION BY model_name, repeat_no ORDER BY y_proba DESC)
"""

CONFUSION_MATRICES = f"""
WITH {_VALID_SCORES_CTE} SELECT model_name, repeat_no, data_split, {_CONFUSION_COUNTS} FROM usable, (SELECT 0.5 AS threshold) GROUP BY ALL
"""


def class_report_sql(counts_query: str, keys: str) -> str:
    """Return SQL that builds a per-class classification report from a query of confusion matrix counts."""
    return f"""
    WITH counts AS (SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy FROM ({counts_query})),
    classes AS (
        SELECT {keys}, class_name, support, {safe_divide_sql("hits", "predicted")} AS class_precision,
               {safe_divide_sql("hits", "support")} AS class_recall, {safe_divide_sql("2 * hits", "support + predicted")} AS f1, accuracy
        FROM (SELECT *, 'churned' AS class_name, tp AS hits, tp + fn AS support, tp + fp AS predicted FROM counts
              UNION ALL SELECT *, 'retained', tn, tn + fp, tn + fn FROM counts)
    )
    SELECT * FROM classes
    UNION ALL
    SELECT {keys}, 'macro_avg', sum(support)::BIGINT, avg(class_precision), avg(class_recall), avg(f1), accuracy
    FROM classes GROUP BY ALL
    UNION ALL
    SELECT {keys}, 'weighted_avg', sum(support)::BIGINT, weighted_avg(class_precision, support),
           weighted_avg(class_recall, support), weighted_avg(f1, support), accuracy
    FROM classes GROUP BY {keys}, accuracy"""


CLASSIFICATION_REPORT = class_report_sql(
    f"FROM ({CONFUSION_MATRICES}) WHERE data_split = 'test'", "model_name, repeat_no"
)

THRESHOLD_SWEEP = f"""
WITH {_VALID_SCORES_CTE},
swept AS (
    SELECT model_name, repeat_no, threshold_pct, {_CONFUSION_COUNTS}
    FROM usable, (SELECT k::INT AS threshold_pct, k / 100 AS threshold FROM range(5, 96) AS r(k))
    WHERE data_split = 'oof' GROUP BY ALL
)
SELECT *, {_MACRO_F1} AS f1_macro,
       row_number() OVER (PARTITION BY model_name, repeat_no
           ORDER BY round(f1_macro, 12) DESC, threshold_pct) = 1 AS is_best
FROM swept
"""

PROFIT_CURVE = f"""
WITH {_VALID_SCORES_CTE},
swept AS (
    SELECT model_name, repeat_no, step_no, threshold, {_CONFUSION_COUNTS}
    FROM usable, (SELECT k::INT AS step_no, (11 + 2 * k) / 220 AS threshold FROM range(100) AS r(k))
    WHERE data_split = 'test' GROUP BY ALL
)
SELECT * EXCLUDE (fn, tn), 200 * tp - 15 * fp AS profit,
       row_number() OVER (PARTITION BY model_name, repeat_no ORDER BY profit DESC, step_no) = 1 AS is_best
FROM swept
"""

TUNED_THRESHOLD_COMPARISON = f"""
WITH {_VALID_SCORES_CTE},
settings AS (
    SELECT model_name, repeat_no, threshold_pct / 100 AS tuned_threshold,
           unnest([false, true]) AS is_tuned, unnest([0.5, threshold_pct / 100]) AS threshold
    FROM ({THRESHOLD_SWEEP}) WHERE is_best
),
counts AS (
    SELECT model_name, repeat_no, tuned_threshold, is_tuned, {_CONFUSION_COUNTS}
    FROM usable JOIN settings USING (model_name, repeat_no) WHERE data_split = 'test' GROUP BY ALL
),
measured AS (
    SELECT *, unnest(['accuracy', 'precision', 'recall', 'f1_churn', 'f1_macro']) AS metric,
           unnest([(tp + tn) / (tp + fp + fn + tn), {safe_divide_sql("tp", "tp + fp")}, {safe_divide_sql("tp", "tp + fn")},
                   {safe_divide_sql("2 * tp", "2 * tp + fp + fn")}, {_MACRO_F1}]) AS v
    FROM counts
)
SELECT model_name, repeat_no, metric, tuned_threshold,
       max(v) FILTER (NOT is_tuned) AS at_default, max(v) FILTER (is_tuned) AS at_tuned, at_tuned - at_default AS gain,
       row_number() OVER (PARTITION BY metric ORDER BY round(at_tuned, 12) DESC, model_name, repeat_no)::INT AS run_rank
FROM measured GROUP BY model_name, repeat_no, metric, tuned_threshold
"""

REPEAT_AVERAGED_SCORES = """
SELECT model_name, customer_id, data_split, y_true, count(y_proba)::INT AS n_scores, avg(y_proba) AS mean_probability
FROM candidate_scores
WHERE model_name IN (SELECT model_name FROM candidate_scores GROUP BY ALL HAVING count(DISTINCT repeat_no) > 1)
GROUP BY ALL
"""
