"""DuckDB reference queries for the monitoring jobs."""

from holdfast.operators.drift import WATCHED_CATEGORIES, WATCHED_COLUMNS
from holdfast.plans.common_sql import (
    WEEKLY_FEED_CTE,
    CUSTOMERS_CTE,
    SCORED_CUSTOMERS_CTE,
    build_scoring_cte,
    safe_divide_sql,
    unpivot_sql,
)
from holdfast.plans.evaluation_sql import class_report_sql
from holdfast.plans.preparation_sql import PERIODS_CTE
from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# Drift distances between the current (``is_new``) and reference rows of ``sides``, per ``week_start``.
_DRIFT_DISTANCES_CTE = f"""
number_steps AS (
    SELECT *, lead(v) OVER up - v AS width,
           abs(sum(old) OVER up / nullif(sum(old) OVER whole, 0) - sum(new) OVER up / nullif(sum(new) OVER whole,
               0)) AS gap
    FROM (SELECT week_start, feature, v, count(v) FILTER (NOT is_new) AS old, count(v) FILTER (is_new) AS new
          FROM number_sides GROUP BY ALL)
    WINDOW whole AS (PARTITION BY week_start, feature), up AS (PARTITION BY week_start, feature ORDER BY v)
),
level_shares AS (
    SELECT *, old / nullif(sum(old) OVER whole, 0) AS p, new / nullif(sum(new) OVER whole, 0) AS q, (p + q) / 2 AS mid
    FROM (SELECT week_start, feature, v, count(v) FILTER (NOT is_new) AS old, count(v) FILTER (is_new) AS new
          FROM ({unpivot_sql("sides", WATCHED_CATEGORIES, "VARCHAR", "week_start, is_new")}) GROUP BY ALL)
    WINDOW whole AS (PARTITION BY week_start, feature)
),
distances AS (
    SELECT week_start, feature AS column_name, m::BIGINT AS current_values,
           CASE WHEN n > 0 AND m > 0 THEN d END AS distance,
           coalesce(distance >= 0.1, false) AS drifted
    FROM (
        SELECT week_start, feature, sum(old) AS n, sum(new) AS m,
               coalesce(sum(gap * width), 0) / greatest(unit, 0.001) AS d
        FROM number_steps JOIN (
            SELECT week_start, feature, stddev_pop(v) FILTER (NOT is_new) AS unit FROM number_sides GROUP BY ALL
        ) USING (week_start, feature)
        GROUP BY week_start, feature, unit
        UNION ALL
        SELECT week_start, feature, sum(old), sum(new), sqrt(greatest(0, sum(
            CASE WHEN p > 0 THEN p * ln(p / mid) ELSE 0 END + CASE WHEN q > 0 THEN q * ln(q / mid) ELSE 0 END) / 2))
        FROM level_shares GROUP BY week_start, feature)
)"""

_NUMERIC_SAMPLES_CTE = f"number_sides AS ({unpivot_sql('sides', NUMERIC_FEATURES, 'DOUBLE', 'week_start, is_new')})"

_MONITORED_COLUMNS_SQL = ", ".join(WATCHED_COLUMNS)

WEEKLY_DRIFT_CTE = f"""
sides AS MATERIALIZED (
    SELECT week_start, false AS is_new, {_MONITORED_COLUMNS_SQL} FROM people, (SELECT DISTINCT week_start FROM fresh)
    UNION ALL SELECT week_start, true, {_MONITORED_COLUMNS_SQL} FROM fresh
), {_NUMERIC_SAMPLES_CTE}, {_DRIFT_DISTANCES_CTE}"""

_TENURE_DRIFT_CTE = f"""{CUSTOMERS_CTE}, {PERIODS_CTE},
sides AS (SELECT 0 AS week_start, period_name = 'current' AS is_new, * FROM periods), {_NUMERIC_SAMPLES_CTE}, {_DRIFT_DISTANCES_CTE}"""

TENURE_DRIFT_BY_COLUMN = (
    f"WITH {_TENURE_DRIFT_CTE} SELECT * EXCLUDE (week_start) FROM distances"
)

TENURE_DRIFT_DECISION = f"""
WITH {_TENURE_DRIFT_CTE}
SELECT (SELECT count(*) FROM sides WHERE NOT is_new) AS reference_size,
       (SELECT count(*) FROM sides WHERE is_new) AS current_size,
       coalesce(string_agg(column_name, ',' ORDER BY column_name), '') AS drifted_columns, count(*)::INT AS n_drifted,
       n_drifted / 11 AS drift_share, drift_share >= 0.5 AS should_retrain
FROM distances WHERE drifted
"""

KS_DRIFT_BY_WEEK = f"""
WITH {CUSTOMERS_CTE}, {WEEKLY_FEED_CTE}, {WEEKLY_DRIFT_CTE}
SELECT week_start, feature AS column_name, sum(old)::BIGINT AS reference_values, sum(new)::BIGINT AS current_values,
       max(gap) AS ks_statistic,
       coalesce(ks_statistic * sqrt(sum(old) * sum(new) / nullif(sum(old + new), 0)) > 1.3581, false) AS drifted
FROM number_steps GROUP BY week_start, feature
"""

DATA_QUALITY_COMPARISON = f"""
WITH {CUSTOMERS_CTE}, {WEEKLY_FEED_CTE},
records AS MATERIALIZED (
    SELECT 'reference' AS period_name, * FROM people UNION ALL BY NAME SELECT 'current' AS period_name, * FROM fresh
),
counts AS (
    SELECT *, count(*) AS n FROM ({unpivot_sql("records", CATEGORICAL_FEATURES, "VARCHAR", "period_name")}) GROUP BY ALL
)
SELECT period_name, feature, sum(n)::BIGINT AS n_rows, coalesce(sum(n) FILTER (v IS NULL), 0)::BIGINT AS missing_rows,
       count(v) AS distinct_values, first(v ORDER BY n DESC, v) FILTER (v IS NOT NULL) AS top_value,
       max(n) FILTER (v IS NOT NULL) AS top_rows
FROM counts GROUP BY period_name, feature
UNION ALL BY NAME
SELECT period_name, feature, count(*) AS n_rows, count(*) - count(v) AS missing_rows,
       count(DISTINCT v) AS distinct_values,
       avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
       quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM ({unpivot_sql("records", NUMERIC_FEATURES, "DOUBLE", "period_name")}) GROUP BY period_name, feature
"""

_PERFORMANCE_CTE = f"""{SCORED_CUSTOMERS_CTE}, {WEEKLY_FEED_CTE}, {build_scoring_cte("scored_records", "fresh", "record_id")},
outcomes AS (
    SELECT *, (rank() OVER up + count(*) OVER up) / 2 AS mid_rank
    FROM (SELECT 'reference' AS period_name, churned, margin, p FROM scored
          UNION ALL SELECT week_start::VARCHAR, churned, margin, p FROM scored_records)
    WINDOW up AS (PARTITION BY period_name ORDER BY round(margin, 6))
),
performance AS MATERIALIZED (
    SELECT period_name,
           count(*) FILTER (p >= 0.5 AND churned = 1) AS tp, count(*) FILTER (p >= 0.5 AND churned = 0) AS fp,
           count(*) FILTER (p < 0.5 AND churned = 1) AS fn, count(*) FILTER (p < 0.5 AND churned = 0) AS tn,
           avg(churned) AS churn_rate, (tp + tn) / count(*) AS accuracy, {safe_divide_sql("tp", "tp + fp")} AS flag_precision,
           {safe_divide_sql("tp", "tp + fn")} AS recall, {safe_divide_sql("2 * tp", "2 * tp + fp + fn")} AS f1,
           (sum(mid_rank * churned) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc
    FROM outcomes GROUP BY period_name
)"""

PERFORMANCE_BY_WEEK = f"WITH {_PERFORMANCE_CTE} FROM performance"

CLASS_REPORT_BY_WEEK = class_report_sql(
    f"SELECT period_name, tp, fp, fn, tn FROM ({PERFORMANCE_BY_WEEK})", "period_name"
)

WEEKLY_RETRAIN_DECISIONS = f"""
WITH {_PERFORMANCE_CTE}, {WEEKLY_DRIFT_CTE}
SELECT week_start, n_drifted, n_drifted >= 6 AS dataset_drift, r.roc_auc AS reference_auc, c.roc_auc AS current_auc,
       reference_auc - current_auc AS auc_drop,
       CASE WHEN dataset_drift AND auc_drop > 0.03 THEN 'data_drift,auc_drop' WHEN dataset_drift THEN 'data_drift'
            WHEN auc_drop > 0.03 THEN 'auc_drop' ELSE 'none' END AS reasons,
       reasons <> 'none' AS should_retrain
FROM (SELECT week_start, (count(*) FILTER (drifted))::INT AS n_drifted FROM distances GROUP BY week_start)
JOIN performance c ON c.period_name = week_start::VARCHAR
LEFT JOIN performance r ON r.period_name = 'reference'
"""
