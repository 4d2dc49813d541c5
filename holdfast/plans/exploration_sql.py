"""DuckDB reference queries for the exploration jobs."""

from holdfast.plans.common_sql import (
    CATEGORICAL_VALUES_CTE,
    NUMERIC_VALUES_CTE,
    CUSTOMERS_CTE,
    unpivot_sql,
)
from holdfast.schema import CUSTOMER_COLUMNS

CHURN_HEADLINE = f"""
WITH {CUSTOMERS_CTE}
SELECT count(*) AS customers,
       count(*) FILTER (churned = 1) AS churned_customers,
       count(*) FILTER (churned = 0) AS retained_customers,
       100 * churned_customers / nullif(customers, 0) AS churn_pct,
       100 * retained_customers / nullif(customers, 0) AS retained_pct,
       coalesce(sum(monthly_charges) FILTER (churned = 1), 0) AS monthly_loss,
       12 * monthly_loss AS annual_loss_projected,
       avg(monthly_charges) FILTER (churned = 1) AS avg_monthly_charge_churned
FROM people
"""

LTV_BY_CONTRACT = f"""
WITH {CUSTOMERS_CTE}
SELECT contract, CASE churned WHEN 1 THEN 'Churn' ELSE 'No Churn' END AS churn_status, count(*) AS customers,
       avg(monthly_charges) AS avg_monthly, avg(tenure) AS avg_tenure, avg_monthly * avg_tenure AS estimated_ltv
FROM people WHERE contract IS NOT NULL GROUP BY contract, churned
"""

CHURN_RATE_BY_LEVEL = f"""
WITH {CUSTOMERS_CTE}, {CATEGORICAL_VALUES_CTE},
counts AS (
    SELECT feature, v AS level_text, count(*) AS customers, sum(churned)::BIGINT AS churned
    FROM categories WHERE v IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * churned / customers AS churn_pct,
       row_number() OVER (PARTITION BY feature ORDER BY churn_pct DESC, level_text)::INT AS rate_rank
FROM counts
"""

MISSING_VALUE_COUNTS = f"""
WITH {CUSTOMERS_CTE}
SELECT feature AS column_name, count(*) - count(v) AS missing_rows, 100 * missing_rows / count(*) AS missing_pct
FROM ({unpivot_sql("people", CUSTOMER_COLUMNS, "VARCHAR", "churned")}) GROUP BY feature HAVING missing_rows > 0
"""

NUMERIC_SUMMARY = f"""
WITH {CUSTOMERS_CTE}, {NUMERIC_VALUES_CTE}
SELECT feature, count(v) AS n_values, avg(v) AS mean_value, stddev_samp(v) AS std_value, min(v) AS min_value,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value
FROM numbers GROUP BY feature
"""


def histogram_sql(amounts: str, num_bins: int) -> str:
    """Return SQL for an equal-width histogram of the dollar amounts ``v`` per ``grp`` in the ``amounts`` query."""
    return f"""
    WITH amounts AS (SELECT grp, round(v * 100)::BIGINT AS c FROM ({amounts}) WHERE v IS NOT NULL),
    spans AS (
        SELECT grp, count(*) AS n, min(c) - 50 * (min(c) = max(c))::INT AS lo,
               max(c) + 50 * (min(c) = max(c))::INT AS hi
        FROM amounts GROUP BY grp
    ),
    edges AS (
        SELECT *, {num_bins} * lo + bin_no * (hi - lo) AS first, first + hi - lo AS last
        FROM spans, range({num_bins}) AS r(bin_no)
    )
    SELECT e.grp, bin_no::INT AS bin_no, first / {num_bins * 100} AS lower_edge, last / {num_bins * 100} AS upper_edge,
           count(c) AS customers, count(c) / n / (upper_edge - lower_edge) AS density
    FROM edges e LEFT JOIN amounts a
      ON a.grp = e.grp AND {num_bins} * c >= first AND {num_bins} * c < last + (bin_no = {num_bins - 1})::INT
    GROUP BY e.grp, bin_no, first, last, n"""


CHARGES_HISTOGRAM = f"""
WITH {CUSTOMERS_CTE}
SELECT grp AS churned, * EXCLUDE (grp)
FROM ({histogram_sql("SELECT churned AS grp, monthly_charges AS v FROM people", 40)})
"""

TENURE_SURVIVAL = f"""
WITH {CUSTOMERS_CTE}
SELECT churned, tenure, count(*) AS customers, 1 - max(reached) AS share_remaining
FROM (SELECT *, cume_dist() OVER (PARTITION BY churned ORDER BY tenure) AS reached FROM people WHERE tenure IS NOT NULL)
GROUP BY churned, tenure
"""

CRAMERS_V_MATRIX = f"""
WITH {CUSTOMERS_CTE}, {CATEGORICAL_VALUES_CTE},
answers AS MATERIALIZED (
    SELECT customer_id, feature, v FROM categories UNION ALL SELECT customer_id, 'churn', churned::VARCHAR FROM people
),
cells AS MATERIALIZED (
    SELECT a.feature AS column_a, b.feature AS column_b, a.v AS x, b.v AS y, count(*) AS observed
    FROM answers a JOIN answers b USING (customer_id) WHERE a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT column_a, column_b, n, r, k, in_row * in_column / n AS expected, abs(coalesce(observed, 0) - expected) AS gap
    FROM (SELECT column_a, column_b, sum(observed) AS n, count(DISTINCT x) AS r, count(DISTINCT y) AS k FROM cells
        GROUP BY ALL)
    JOIN (SELECT column_a, column_b, x, sum(observed) AS in_row FROM cells GROUP BY ALL) USING (column_a, column_b)
    JOIN (SELECT column_a, column_b, y, sum(observed) AS in_column FROM cells GROUP BY ALL) USING (column_a, column_b)
    LEFT JOIN cells USING (column_a, column_b, x, y)
),
tests AS (
    SELECT column_a, column_b, n, r, k,
           sum(pow(CASE WHEN r = 2 AND k = 2 THEN greatest(gap - 0.5, 0) ELSE gap END, 2) / expected) AS chi,
           greatest(0, chi / n - (r - 1) * (k - 1) / (n - 1)) AS phi,
           least(r - 1 - pow(r - 1, 2) / (n - 1), k - 1 - pow(k - 1, 2) / (n - 1)) AS d
    FROM grid GROUP BY column_a, column_b, n, r, k
)
SELECT column_a, column_b, coalesce(n, 0)::BIGINT AS n,
       CASE WHEN least(r, k) > 1 THEN chi ELSE 0 END AS chi_square,
       CASE WHEN least(r, k) > 1 AND d > 0 THEN sqrt(phi / d) ELSE 0 END AS cramers_v
FROM (SELECT DISTINCT feature AS column_a FROM answers) CROSS JOIN (SELECT DISTINCT feature AS column_b FROM answers)
LEFT JOIN tests USING (column_a, column_b)
"""
