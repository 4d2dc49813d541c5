"""DuckDB reference queries for the mutual information jobs."""

from holdfast.plans.common_sql import LEVELS_CTE, CUSTOMERS_CTE, snap_to_zero_sql

FEATURE_SCORES_CTE = f"""{LEVELS_CTE},
label AS (SELECT entropy(churned) AS hy FROM people),
singles AS MATERIALIZED (
    SELECT *, {snap_to_zero_sql("hx + hy - hxy")} AS mi, row_number() OVER (ORDER BY round(mi, 9) DESC, feature)::INT AS mi_rank
    FROM label, (
        SELECT feature, entropy(coalesce('=' || v, '')) AS hx, entropy(churned || coalesce('=' || v, '')) AS hxy
        FROM levels GROUP BY feature)
)"""

_CONTINGENCY_CTE = """
cells AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.v AS level_a, b.v AS level_b,
           count(*) AS customers, sum(a.churned)::BIGINT AS churned
    FROM levels a JOIN levels b USING (customer_id) GROUP BY ALL
)"""

_FEATURE_PAIRS_CTE = f"""{CUSTOMERS_CTE}, {FEATURE_SCORES_CTE}, {_CONTINGENCY_CTE},
everyone AS (SELECT count(*) AS n FROM people),
joint AS (
    SELECT feature_a, feature_b, -sum(part / n * log2(customers / n)) AS hab, -sum(part / n * log2(part / n)) AS haby
    FROM everyone, (SELECT *, unnest([churned, customers - churned]) AS part FROM cells) WHERE part > 0 GROUP BY ALL
),
pairs AS (
    SELECT joint.*, a.hy, a.hx AS ha, b.hx AS hb, a.mi AS mi_a, b.mi AS mi_b, a.mi_rank AS rank_a, b.mi_rank AS rank_b,
           hab + b.hxy - haby - b.hx AS a_beyond_b
    FROM joint JOIN singles a ON a.feature = feature_a JOIN singles b ON b.feature = feature_b
)"""

PAIR_CONTINGENCY_COUNTS = f"WITH {CUSTOMERS_CTE}, {LEVELS_CTE}, {_CONTINGENCY_CTE} SELECT * FROM cells WHERE feature_a < feature_b"

BINNED_MUTUAL_INFORMATION = f"""
WITH {CUSTOMERS_CTE}, {FEATURE_SCORES_CTE}
SELECT feature, hx AS entropy_bits, hxy AS joint_entropy_bits, {snap_to_zero_sql("hxy - hy")} AS conditional_entropy_bits,
       mi AS mi_bits, mi * ln(2) AS mi_nats, mi_rank
FROM singles
"""

FEATURE_PAIR_ENTROPIES = f"""
WITH {_FEATURE_PAIRS_CTE}
SELECT feature_a, feature_b, hab AS joint_entropy_bits, {snap_to_zero_sql("hab - hb")} AS a_given_b_bits,
       {snap_to_zero_sql("hab - ha")} AS b_given_a_bits, {snap_to_zero_sql("ha + hb - hab")} AS mi_bits
FROM pairs WHERE feature_a < feature_b
"""

CONDITIONAL_MI_MATRIX = f"""
WITH {_FEATURE_PAIRS_CTE}
SELECT feature_a AS feature, feature_b AS given_feature,
       CASE WHEN feature_a = feature_b THEN mi_a ELSE {snap_to_zero_sql("a_beyond_b")} END AS cmi_bits
FROM pairs WHERE greatest(rank_a, rank_b) <= 10
"""

INTERACTION_MATRIX = f"""
WITH {_FEATURE_PAIRS_CTE}
SELECT feature_a, feature_b,
       CASE WHEN feature_a = feature_b THEN 0 ELSE {snap_to_zero_sql("hab + hy - haby - mi_a - mi_b")} END AS interaction_bits,
       CASE WHEN interaction_bits > 0.005 THEN 'synergy' WHEN interaction_bits < -0.005 THEN 'redundancy'
            ELSE 'neutral' END AS verdict
FROM pairs WHERE greatest(rank_a, rank_b) <= 8
"""

REDUNDANT_FEATURE_PAIRS = f"""
WITH {_FEATURE_PAIRS_CTE}
SELECT feature_a, feature_b, {snap_to_zero_sql("(ha + hb - hab) * ln(2)")} AS mi_pair, mi_a * ln(2) AS mi_label,
       {snap_to_zero_sql("a_beyond_b * ln(2)")} AS cmi, 1 - cmi / mi_label AS redundancy_ratio
FROM pairs WHERE rank_a < rank_b AND mi_b * ln(2) >= 0.01 AND redundancy_ratio > 0.5
"""
