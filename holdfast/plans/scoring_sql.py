"""DuckDB SQL equivalents of the scoring and explainability jobs."""

from holdfast.plans.common_sql import (
    ON_PATH_CONDITION,
    SCORED_CUSTOMERS_CTE,
    snap_to_zero_sql,
    risk_segment_sql,
    unpivot_sql,
)
from holdfast.plans.information_sql import FEATURE_SCORES_CTE
from holdfast.schema import FEATURES, NUMERIC_FEATURES

BATCH_SCORES = f"""
WITH {SCORED_CUSTOMERS_CTE}
SELECT customer_id, (SELECT max(model_version) FROM nodes) AS model_version, p AS churn_probability,
       {risk_segment_sql("p")} AS risk_segment
FROM scored
"""

# Applies the exact Shapley formula per leaf, enumerating every subset of the path's other features as a bitmask.
ATTRIBUTIONS_CTE = f"""{SCORED_CUSTOMERS_CTE},
facts AS MATERIALIZED ({unpivot_sql("people", FEATURES, "VARCHAR", "customer_id")}),
players AS MATERIALIZED (
    SELECT tree_no, leaf_no, leaf_value, feature, product(cover_share) AS unknown,
           1 << (row_number() OVER (PARTITION BY tree_no, leaf_no ORDER BY feature) - 1) AS bit,
           count(*) OVER (PARTITION BY tree_no, leaf_no) AS size
    FROM steps GROUP BY tree_no, leaf_no, leaf_value, feature
),
worth AS MATERIALIZED (
    SELECT tree_no, leaf_no, pattern, known,
           leaf_value * product(CASE WHEN known & bit = 0 THEN unknown ELSE sign(pattern & bit) END) AS worth
    FROM (SELECT *, unnest(range(1 << size)) AS known FROM (SELECT *, unnest(range(1 << size)) AS pattern FROM players))
    GROUP BY tree_no, leaf_no, pattern, known, leaf_value
),
gains AS (
    SELECT p.tree_no, p.leaf_no, a.pattern, feature,
           sum((b.worth - a.worth) * gamma(bit_count(a.known) + 1) * gamma(size - bit_count(a.known))
               / gamma(size + 1)) AS gain
    FROM players p
    JOIN worth a ON a.tree_no = p.tree_no AND a.leaf_no = p.leaf_no AND a.known & bit = 0
    JOIN worth b ON b.tree_no = p.tree_no AND b.leaf_no = p.leaf_no AND b.pattern = a.pattern
        AND b.known = a.known + bit
    GROUP BY ALL
),
patterns AS (
    SELECT customer_id, tree_no, leaf_no, (1 << size) - 1 - bit_or(CASE WHEN {ON_PATH_CONDITION} THEN 0 ELSE bit END) AS pattern
    FROM steps JOIN players USING (tree_no, leaf_no, feature) JOIN facts USING (feature)
    GROUP BY customer_id, tree_no, leaf_no, size
),
base AS (SELECT (FROM stumps) + coalesce(sum(worth), 0) AS base_value FROM worth WHERE pattern = 0 AND known = 0),
attributions AS MATERIALIZED (
    SELECT customer_id, feature, {snap_to_zero_sql("sum(gain)")} AS attribution,
           row_number() OVER (PARTITION BY customer_id
               ORDER BY round(abs(attribution), 9) DESC, feature)::INT AS factor_rank
    FROM patterns JOIN gains USING (tree_no, leaf_no, pattern) GROUP BY customer_id, feature
),
importance AS (
    SELECT feature, avg(abs(attribution)) AS mean_abs_attribution, avg(attribution) AS mean_attribution,
           min(attribution) AS min_attribution, max(attribution) AS max_attribution,
           row_number() OVER (ORDER BY round(mean_abs_attribution, 9) DESC, feature)::INT AS importance_rank
    FROM attributions GROUP BY feature
)"""

TREE_ATTRIBUTIONS = f"WITH {ATTRIBUTIONS_CTE} SELECT customer_id, feature, attribution, base_value FROM attributions, base"

GLOBAL_IMPORTANCE = f"WITH {ATTRIBUTIONS_CTE} FROM importance"

CUSTOMER_EXPLANATIONS = f"""
WITH {ATTRIBUTIONS_CTE}
SELECT customer_id, factor_rank, p AS churn_probability, {risk_segment_sql("p")} AS risk_segment, base_value, feature,
       attribution,
       CASE WHEN attribution > 0 THEN 'increases_risk' ELSE 'decreases_risk' END AS direction,
       CASE WHEN abs(attribution) > 0.5 THEN 'very_high' WHEN abs(attribution) > 0.2 THEN 'high'
            WHEN abs(attribution) > 0.1 THEN 'medium' ELSE 'low' END AS magnitude
FROM attributions JOIN scored USING (customer_id), base WHERE factor_rank <= 3
"""

_NUMERIC_TYPED_FEATURES = (*NUMERIC_FEATURES, "senior_citizen")

ATTRIBUTION_DEPENDENCE = f"""
WITH {ATTRIBUTIONS_CTE}
SELECT feature, CASE WHEN feature IN {_NUMERIC_TYPED_FEATURES} THEN v::DOUBLE END AS value_number,
       CASE WHEN feature NOT IN {_NUMERIC_TYPED_FEATURES} THEN v END AS value_text, count(*) AS customers,
       avg(attribution) AS mean_attribution, min(attribution) AS min_attribution, max(attribution) AS max_attribution,
       feature = (SELECT feature FROM importance WHERE importance_rank = 1) AS is_top_feature
FROM attributions JOIN facts USING (customer_id, feature) GROUP BY feature, value_number, value_text
"""

EXEMPLAR_WATERFALLS = f"""
WITH {ATTRIBUTIONS_CTE},
chosen AS (
    (SELECT 'highest_risk' AS exemplar, customer_id FROM scored ORDER BY round(margin, 6) DESC, customer_id LIMIT 1)
    UNION ALL (SELECT 'lowest_risk', customer_id FROM scored ORDER BY round(margin, 6), customer_id LIMIT 1)
),
bars AS (
    SELECT exemplar, least(factor_rank, 10) AS step_no, customer_id,
           CASE count(*) WHEN 1 THEN min(feature) ELSE 'other_features' END AS feature, sum(attribution) AS attribution
    FROM chosen JOIN attributions USING (customer_id) GROUP BY exemplar, step_no, customer_id
)
SELECT bars.*, base_value + sum(attribution) OVER (PARTITION BY exemplar ORDER BY step_no) AS running_margin
FROM bars, base
"""

MI_ATTRIBUTION_COMPARISON = f"""
WITH {ATTRIBUTIONS_CTE}, {FEATURE_SCORES_CTE},
by_information AS (
    SELECT feature, mi * ln(2) AS mi_nats, (rank() OVER w + count(*) OVER w) // 2 AS place,
           row_number() OVER (ORDER BY round(mi * ln(2), 9) DESC, feature) <= 15 AS leads
    FROM singles WINDOW w AS (ORDER BY round(mi * ln(2), 9) DESC)
),
by_model AS (
    SELECT *, (rank() OVER w + count(*) OVER w) // 2 AS place
    FROM importance WINDOW w AS (ORDER BY round(mean_abs_attribution, 9) DESC)
),
compared AS (
    SELECT feature, mi_nats, i.place::INT AS mi_rank, coalesce(m.mean_abs_attribution, 0) AS mean_abs_attribution,
           coalesce(m.place, tested)::INT AS attribution_rank,
           mi_rank - attribution_rank AS rank_difference
    FROM by_information i LEFT JOIN by_model m USING (feature), (SELECT count(*) AS tested FROM by_model)
    WHERE leads OR importance_rank <= 15
)
SELECT *, CASE WHEN rank_difference > 2 THEN 'model_ranks_higher' WHEN rank_difference < -2
       THEN 'information_ranks_higher'
               ELSE 'agree' END AS verdict,
       feature IN (SELECT feature FROM compared WHERE rank_difference > 3 ORDER BY mi_rank, feature LIMIT 3)
       OR feature IN (SELECT feature FROM compared WHERE rank_difference < -3
           ORDER BY mi_rank, feature LIMIT 3) AS key_finding
FROM compared
"""
