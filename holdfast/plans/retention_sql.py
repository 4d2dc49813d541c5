"""DuckDB SQL equivalents of the retention jobs. Monetary amounts use exact decimal arithmetic."""

from holdfast.plans.common_sql import (
    LATEST_PREDICTIONS_CTE,
    CUSTOMERS_CTE,
    SCORED_CUSTOMERS_CTE,
    risk_segment_sql,
    safe_divide_sql,
)
from holdfast.plans.scoring_sql import ATTRIBUTIONS_CTE

_LOGGED_SCORES_CTE = f"""{CUSTOMERS_CTE}, {LATEST_PREDICTIONS_CTE},
scored AS (SELECT people.*, coalesce(prediction, 0.5) AS p FROM people LEFT JOIN latest USING (customer_id))"""

OFFERS_CTE = f"""
segmented AS (SELECT *, {risk_segment_sql("p")} AS risk_segment, monthly_charges::DECIMAL(19, 2) AS m FROM scored),
options AS MATERIALIZED (
    SELECT *, round(exact_cost, 2) AS cost,
           round(24 * m * least(p, retention_boost)::DECIMAL(16, 14) - exact_cost, 2) AS roi,
           row_number() OVER (PARTITION BY customer_id ORDER BY roi DESC, list_order) = 1 AS is_best
    FROM (
        SELECT *, CASE cost_type WHEN 'percentage_of_charges' THEN m * cost_value::DECIMAL(9, 6) * cost_months
                                 ELSE fixed_cost::DECIMAL(18, 6) END AS exact_cost
        FROM segmented, retention_policies
        WHERE list_contains(target_segments,
            risk_segment) AND tenure BETWEEN min_tenure AND max_tenure AND m IS NOT NULL)
),
best AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY roi DESC, customer_id) AS place FROM options WHERE is_best
)"""


def _build_greedy_allocation_cte(
    budgets_query: str, max_rank: str, max_customers: str
) -> str:
    """Build a recursive CTE that greedily selects the next affordable candidate in rank order for each budget."""
    return f"""
walk(budget, place, pick_no, spent) AS (
    SELECT budget::DECIMAL(18, 2), 0::BIGINT, 0::BIGINT, 0::DECIMAL(18, 2) FROM ({budgets_query})
    UNION ALL
    SELECT budget, min(b.place), pick_no + 1, (spent + arg_min(cost, b.place))::DECIMAL(18, 2)
    FROM walk w JOIN best b ON b.place > w.place AND spent + cost <= budget
    WHERE b.place <= {max_rank} AND pick_no < {max_customers}
    GROUP BY budget, pick_no, spent
)"""


_CAMPAIGN_CTE = (
    f"{OFFERS_CTE}, {_build_greedy_allocation_cte('SELECT 5000 AS budget', '60', '20')}"
)

_COST_ROI_COLUMNS = "cost::DOUBLE AS cost, roi::DOUBLE AS roi"

RETENTION_CAMPAIGN = f"""
WITH RECURSIVE {SCORED_CUSTOMERS_CTE}, {_CAMPAIGN_CTE}
SELECT customer_id, pick_no::INT AS pick_no, p AS churn_probability, risk_segment, policy_id, {_COST_ROI_COLUMNS},
       spent::DOUBLE AS spent
FROM walk JOIN best USING (place)
"""

_TOP_FACTOR_COLUMNS = ", ".join(
    f"max(feature) FILTER (factor_rank = {rank}) AS factor_{rank},"
    f" max(attribution) FILTER (factor_rank = {rank}) AS attribution_{rank}"
    for rank in (1, 2, 3)
)

CAMPAIGN_CALL_SHEET = f"""
WITH RECURSIVE {ATTRIBUTIONS_CTE}, {_CAMPAIGN_CTE}
SELECT customer_id, pick_no::INT AS pick_no, p AS churn_probability, policy_name, {_COST_ROI_COLUMNS},
       contract, tenure, monthly_charges, f.* EXCLUDE (customer_id)
FROM walk JOIN best USING (place)
LEFT JOIN (SELECT customer_id, {_TOP_FACTOR_COLUMNS} FROM attributions GROUP BY customer_id) f USING (customer_id)
"""

POLICY_OPTIONS = f"""
WITH {_LOGGED_SCORES_CTE}, {OFFERS_CTE}
SELECT customer_id, policy_id, risk_segment, 24 * monthly_charges AS ltv, {_COST_ROI_COLUMNS},
       round(24 * m * least(1, 1 - p + retention_boost)::DECIMAL(16, 14) - exact_cost, 2)::DOUBLE AS benefit,
       1 - p AS retention_without, least(1, 1 - p + retention_boost) AS retention_with
FROM options
"""

BEST_POLICY_PER_CUSTOMER = f"""
WITH {_LOGGED_SCORES_CTE}, {OFFERS_CTE}
SELECT customer_id, s.p AS churn_probability, s.risk_segment, coalesce(policy_id, 'no_action') AS policy_id,
       policy_name,
       cost::DOUBLE AS cost, coalesce(roi, 0)::DOUBLE AS roi
FROM segmented s LEFT JOIN best USING (customer_id)
"""

POLICY_WHAT_IF = f"""
WITH {_LOGGED_SCORES_CTE}, {OFFERS_CTE}
SELECT policy_id, risk_segment, count(customer_id) AS eligible_customers,
       coalesce(sum(cost), 0)::DOUBLE AS total_cost, coalesce(sum(roi), 0)::DOUBLE AS total_roi,
       count(*) FILTER (is_best) AS best_customers, coalesce(sum(roi) FILTER (is_best), 0)::DOUBLE AS best_roi
FROM (SELECT policy_id, unnest(['low', 'medium', 'high']) AS risk_segment FROM retention_policies)
LEFT JOIN options USING (policy_id, risk_segment)
GROUP BY policy_id, risk_segment
"""

_REVENUE_BUDGET_QUERY = (
    "SELECT floor(coalesce(sum(m), 0)) * 0.01 AS budget FROM segmented"
)

FULL_BASE_ALLOCATION = f"""
WITH RECURSIVE {_LOGGED_SCORES_CTE}, {OFFERS_CTE}, {_build_greedy_allocation_cte(_REVENUE_BUDGET_QUERY, "b.place", "b.place")}
SELECT customer_id, pick_no, policy_id, {_COST_ROI_COLUMNS}, spent::DOUBLE AS spent FROM walk JOIN best USING (place)
"""

BUDGET_SENSITIVITY = f"""
WITH RECURSIVE {_LOGGED_SCORES_CTE}, {OFFERS_CTE},
    {_build_greedy_allocation_cte("SELECT 50 * unnest([60, 80, 90, 100, 110, 120, 150]) AS budget", "300", "100")}
SELECT (budget / 50)::INT AS budget_pct, budget::DOUBLE AS budget, count(customer_id)::INT AS customers_targeted,
       coalesce(sum(cost), 0)::DOUBLE AS total_cost, coalesce(sum(roi), 0)::DOUBLE AS total_roi,
       100 * total_cost / walk.budget AS budget_utilization, {safe_divide_sql("total_roi", "total_cost")} AS roi_per_dollar
FROM walk LEFT JOIN best USING (place) GROUP BY walk.budget
"""

TOP_AT_RISK_CUSTOMERS = f"""
WITH {LATEST_PREDICTIONS_CTE}
SELECT customer_id, row_number() OVER (ORDER BY prediction DESC, customer_id)::INT AS risk_rank,
       prediction AS churn_probability, contract, tenure, monthly_charges
FROM subscribers JOIN latest USING (customer_id) QUALIFY risk_rank <= 20
"""
