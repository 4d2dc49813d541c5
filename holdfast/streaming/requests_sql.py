"""DuckDB SQL equivalents of the request streams' final responses."""

from holdfast.plans.common_sql import (
    SCORED_CUSTOMERS_CTE,
    parse_number_sql,
    risk_segment_sql,
)
from holdfast.plans.retention_sql import OFFERS_CTE

PREDICT_RESPONSES = f"""
WITH {SCORED_CUSTOMERS_CTE},
answers AS (
    SELECT customer_id, round(p, 4) AS churn_probability, printf('%.1f%%', 100 * p) AS churn_probability_pct,
           {risk_segment_sql("p")} AS risk_segment, (SELECT max(model_version) FROM nodes) AS model_version
    FROM scored
)
SELECT DISTINCT request_id, r.customer_id,
       CASE WHEN r.customer_id IS NULL THEN 422 WHEN a.customer_id IS NULL THEN 404 ELSE 200 END AS status,
       a.* EXCLUDE (customer_id)
FROM api_requests r LEFT JOIN answers a ON a.customer_id = r.customer_id WHERE endpoint = '/predict'
"""

POLICY_RESPONSES = f"""
WITH {SCORED_CUSTOMERS_CTE}, {OFFERS_CTE},
answers AS (
    SELECT customer_id, s.risk_segment, coalesce(policy_id, 'no_action') AS policy_id,
           cost::DOUBLE AS cost, coalesce(roi, 0)::DOUBLE AS roi
    FROM segmented s LEFT JOIN best USING (customer_id)
),
calls AS (
    SELECT DISTINCT request_id, customer_id,
           CASE WHEN budget IS NULL THEN 5000 ELSE {parse_number_sql("budget")} END AS amount,
           coalesce(customer_id IS NOT NULL AND amount >= 0, false) AS is_valid
    FROM api_requests WHERE endpoint = '/policy'
)
SELECT request_id, r.customer_id,
       CASE WHEN NOT is_valid THEN 422 WHEN a.customer_id IS NULL THEN 404 ELSE 200 END AS status,
       CASE status WHEN 200 THEN amount END AS available_budget, a.* EXCLUDE (customer_id)
FROM calls r LEFT JOIN answers a ON a.customer_id = CASE WHEN is_valid THEN r.customer_id END
"""
