"""DuckDB reference queries for the error analysis jobs."""

from holdfast.plans.common_sql import (
    LATEST_PREDICTIONS_CTE,
    CUSTOMERS_CTE,
    SCORED_CUSTOMERS_CTE,
    safe_divide_sql,
    unpivot_sql,
)
from holdfast.plans.exploration_sql import histogram_sql
from holdfast.schema import NUMERIC_FEATURES

FALSE_NEGATIVE_SUMMARY = f"""
WITH {SCORED_CUSTOMERS_CTE}
SELECT count(*) AS customers,
       count(*) FILTER (p >= 0.5 AND churned = 1) AS tp, count(*) FILTER (p < 0.5 AND churned = 0) AS tn,
       count(*) FILTER (p >= 0.5 AND churned = 0) AS fp, count(*) FILTER (missed) AS fn,
       {safe_divide_sql("tp", "tp + fp")} AS flag_precision, {safe_divide_sql("tp", "tp + fn")} AS recall,
       {safe_divide_sql("fn", "tp + fn")} AS miss_rate,
       coalesce(sum(3 * monthly_charges) FILTER (missed), 0) AS revenue_at_risk_total,
       avg(3 * monthly_charges) FILTER (missed) AS revenue_at_risk_avg,
       avg(tenure) FILTER (missed) AS fn_tenure_mean, median(tenure) FILTER (missed) AS fn_tenure_median
FROM (SELECT *, p < 0.5 AND churned = 1 AS missed FROM scored)
"""

_ERROR_SEGMENTS_CTE = f"""{CUSTOMERS_CTE}, {LATEST_PREDICTIONS_CTE},
segments AS MATERIALIZED (
    SELECT *, CASE WHEN churned = 1 AND prediction >= 0.5 THEN 'TP' WHEN churned = 1 THEN 'FN'
                   WHEN prediction >= 0.5 THEN 'FP' ELSE 'TN' END AS segment,
           CASE segment WHEN 'FN' THEN 3 * monthly_charges END AS revenue_at_risk
    FROM people JOIN latest USING (customer_id)
)"""

ERROR_SEGMENTS = f"WITH {_ERROR_SEGMENTS_CTE} SELECT customer_id, score_id, prediction, segment, revenue_at_risk FROM segments"

ERROR_SEGMENT_PROFILE = f"""
WITH {_ERROR_SEGMENTS_CTE},
measures AS (FROM ({unpivot_sql("segments", (*NUMERIC_FEATURES, "prediction"), "DOUBLE", "segment")}) WHERE v IS NOT NULL),
boxes AS (
    SELECT segment, feature, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75
    FROM measures GROUP BY ALL
)
SELECT segment, feature AS measure, count(*) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, q25, q50,
       q75,
       min(v) FILTER (NOT far) AS whisker_low, max(v) FILTER (NOT far) AS whisker_high,
       count(*) FILTER (far) AS outliers
FROM (SELECT *, greatest(q25 - v, v - q75) - 1.5 * (q75 - q25) > 1e-9 AS far FROM measures
    JOIN boxes USING (segment, feature))
GROUP BY segment, feature, q25, q50, q75
"""

MISSED_CHURNER_BREAKDOWN = f"""
WITH {_ERROR_SEGMENTS_CTE}, misses AS (FROM segments WHERE segment = 'FN')
SELECT feature, v AS level_text, count(*) AS missed, 100 * count(*) / (SELECT count(*) FROM misses) AS missed_pct,
       coalesce(3 * sum(monthly_charges), 0) AS revenue_at_risk
FROM ({unpivot_sql("misses", ("contract", "payment_method"), "VARCHAR", "monthly_charges")})
WHERE v IS NOT NULL GROUP BY feature, v
"""

REVENUE_AT_RISK_CONCENTRATION = f"""
WITH {_ERROR_SEGMENTS_CTE},
curve AS (
    SELECT customer_id, row_number() OVER w AS row_no, revenue_at_risk, count(*) OVER () AS n,
           100 * row_no / n AS customers_pct,
           100 * sum(round(100 * monthly_charges)) OVER w / nullif(sum(round(100 * monthly_charges)) OVER (),
               0) AS revenue_pct
    FROM segments WHERE revenue_at_risk IS NOT NULL WINDOW w AS (ORDER BY revenue_at_risk, customer_id)
)
SELECT * EXCLUDE (n),
       CASE row_no WHEN (SELECT min(row_no) FROM curve
           WHERE 5 * row_no >= 4 * n) THEN 100 - revenue_pct END AS top_fifth_pct
FROM curve
"""

REVENUE_AT_RISK_HISTOGRAM = f"""
WITH {_ERROR_SEGMENTS_CTE}
SELECT * EXCLUDE (grp) FROM ({histogram_sql("SELECT segment AS grp, revenue_at_risk AS v FROM segments", 30)})
"""
