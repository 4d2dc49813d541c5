"""DuckDB SQL equivalents of the data preparation jobs."""

from holdfast.operators.encoding import BINARY_BLOCK, NOMINAL_BLOCK, NUMERIC_BLOCK
from holdfast.operators.features import (
    CHARGE_FEATURES,
    RISK_FLAGS,
    SERVICES,
    STICKY_SERVICES,
)
from holdfast.plans.common_sql import (
    CATEGORICAL_VALUES_CTE,
    DECILES_CTE,
    WEEKLY_FEED_CTE,
    NUMERIC_VALUES_CTE,
    CUSTOMERS_CTE,
    unpivot_sql,
)
from holdfast.schema import CATEGORICAL_FEATURES


def _trim_sql(column: str) -> str:
    return rf"regexp_replace({column}, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')"


def _flag_sql(condition: str) -> str:
    return f"coalesce({condition}, false)::INT"


def _engineered_features_sql(table: str) -> str:
    return f"""
    SELECT *,
        {" + ".join(_flag_sql(f"lower({_trim_sql(name)}) = 'yes'") for name in SERVICES)} AS service_count,
        {" + ".join(_flag_sql(f"{_trim_sql(name)} = 'No'") for name in STICKY_SERVICES)} AS no_sticky_count,
        {_flag_sql("monthly")} AS monthly_contract,
        monthly_charges / (tenure + 1) AS charges_per_tenure,
        coalesce(total_charges, 0) / (monthly_charges * tenure + 1) AS total_charges_ratio,
        monthly_charges / (tenure + 1) * monthly_contract AS charge_risk_score,
        coalesce(total_charges, 0) / (monthly_charges * (tenure + 1) + 0.000001) AS charges_efficiency,
        {_flag_sql("tenure <= 6")} AS is_new_customer,
        {_flag_sql("monthly_charges > 70")} AS high_value_flag,
        {_flag_sql("exposed")} AS fiber_unprotected,
        {_flag_sql("monthly AND tenure <= 12")} AS early_monthly,
        {_flag_sql("monthly AND service_count >= 4")} AS overloaded_monthly,
        {_flag_sql("exposed AND monthly AND tenure <= 12")} AS highest_risk,
        {_flag_sql("monthly AND pays_by = 'Electronic check'")} AS echeck_monthly,
        {_flag_sql("monthly AND senior_citizen = 1")} AS senior_monthly,
        {_flag_sql("monthly AND paperless = 'Yes' AND tenure <= 24")} AS digital_risk
    FROM (
        SELECT * REPLACE (coalesce(total_charges, CASE tenure WHEN 0 THEN monthly_charges END) AS total_charges),
            {_trim_sql("contract")} = 'Month-to-month' AS monthly,
            {_trim_sql("internet_service")} = 'Fiber optic'
                AND {_trim_sql("online_security")} = 'No' AND {_trim_sql("tech_support")} = 'No' AS exposed,
            {_trim_sql("payment_method")} AS pays_by,
            {_trim_sql("paperless_billing")} AS paperless
        FROM {table})"""


CHARGE_FEATURE_VALUES = f"""
WITH {CUSTOMERS_CTE} SELECT customer_id, total_charges, {", ".join(CHARGE_FEATURES)} FROM ({_engineered_features_sql("people")})
"""

RISK_FLAG_VALUES = f"WITH {CUSTOMERS_CTE} SELECT customer_id, {', '.join(RISK_FLAGS)} FROM ({_engineered_features_sql('people')})"

_COLUMN_ORDER = [*NUMERIC_BLOCK, *BINARY_BLOCK, *NOMINAL_BLOCK, "contract"]

VECTOR_ENTRIES_CTE = f"""
engineered AS MATERIALIZED ({_engineered_features_sql("people")}),
scaling AS (
    SELECT feature AS source_column, fill_value, avg(coalesce(v, fill_value)) AS mean_value,
           coalesce(nullif(stddev_pop(coalesce(v, fill_value)), 0), 1) AS divisor
    FROM (SELECT *, coalesce(median(v) OVER (PARTITION BY feature), 0) AS fill_value
          FROM ({unpivot_sql("engineered", NUMERIC_BLOCK, "DOUBLE", "customer_id")}))
    GROUP BY feature, fill_value
),
seen AS (
    SELECT feature AS source_column, v AS level, row_number() OVER (PARTITION BY feature ORDER BY v) - 1 AS code,
           count(*) OVER (PARTITION BY feature)::INT AS n_levels
    FROM (SELECT DISTINCT feature, v
          FROM ({unpivot_sql("engineered", (*BINARY_BLOCK, *NOMINAL_BLOCK), "VARCHAR", "customer_id")}) WHERE v IS NOT NULL)
),
entries AS MATERIALIZED (
    SELECT (row_number() OVER (ORDER BY list_position({_COLUMN_ORDER}, source_column), level) - 1)::INT AS entry_no,
           block || '__' || source_column || coalesce('_' || level, '') AS feature, *
    FROM (
        SELECT 'num' AS block, * FROM scaling
        UNION ALL BY NAME
        SELECT 'bin' AS block, source_column, count(level)::INT AS n_levels
        FROM unnest({list(BINARY_BLOCK)}) AS b(source_column) LEFT JOIN seen USING (source_column) GROUP BY ALL
        UNION ALL BY NAME
        SELECT 'nom' AS block, source_column, level, n_levels FROM seen
        WHERE source_column IN {NOMINAL_BLOCK} AND NOT (n_levels = 2 AND code = 0)
        UNION ALL BY NAME
        SELECT 'ord_contract' AS block, 'contract' AS source_column, 3 AS n_levels)
)"""

ENCODER_PARAMETERS = f"""
WITH {CUSTOMERS_CTE}, {VECTOR_ENTRIES_CTE} SELECT entry_no, feature, source_column, fill_value, mean_value, divisor, n_levels FROM entries
"""


def _feature_vectors_sql(table: str, key: str) -> str:
    return f"""
    SELECT {key}, list(CASE block
            WHEN 'num' THEN (coalesce(TRY_CAST(v AS DOUBLE), fill_value) - mean_value) / divisor
            WHEN 'bin' THEN coalesce(s.code, -1)
            WHEN 'nom' THEN {_flag_sql("v = e.level")}
            ELSE coalesce(list_position(['Month-to-month', 'One year', 'Two year'], v), 0) - 1
        END ORDER BY entry_no) AS features
    FROM ({unpivot_sql(table, _COLUMN_ORDER, "VARCHAR", key)}) c
    JOIN entries e ON e.source_column = c.feature
    LEFT JOIN seen s ON s.source_column = c.feature AND s.level = v
    GROUP BY {key}"""


ENCODED_CUSTOMERS = f"""
WITH {CUSTOMERS_CTE}, {VECTOR_ENTRIES_CTE}
SELECT customer_id, churned, features FROM people JOIN ({_feature_vectors_sql("engineered", "customer_id")}) USING (customer_id)
"""

ENCODED_FRESH_RECORDS = f"""
WITH {CUSTOMERS_CTE}, {WEEKLY_FEED_CTE}, {CATEGORICAL_VALUES_CTE}, {VECTOR_ENTRIES_CTE},
records AS MATERIALIZED ({_engineered_features_sql("fresh")}),
unseen AS (
    SELECT record_id, count(v) AS n
    FROM ({unpivot_sql("fresh", CATEGORICAL_FEATURES, "VARCHAR", "record_id")}) ANTI JOIN categories USING (feature, v)
    GROUP BY record_id
)
SELECT record_id, customer_id, coalesce(n, 0)::INT AS unseen_values, features
FROM fresh JOIN ({_feature_vectors_sql("records", "record_id")}) USING (record_id) LEFT JOIN unseen USING (record_id)
"""

NUMERIC_BINS = f"""
WITH {CUSTOMERS_CTE}, {NUMERIC_VALUES_CTE}, {DECILES_CTE},
starts AS (
    SELECT feature, unnest(['quantile', 'uniform']) AS strategy, lo AS lower_edge FROM ranges
    UNION ALL SELECT feature, 'quantile', cut FROM deciles
    UNION ALL SELECT feature, 'uniform', round(lo + k * (hi - lo) / 10, 8) FROM ranges, range(1, 10) AS r(k)
    WHERE lo < hi
),
bins AS (
    SELECT *, (row_number() OVER w - 1)::INT AS bin_no, lead(lower_edge) OVER w AS next_edge
    FROM starts WINDOW w AS (PARTITION BY feature, strategy ORDER BY lower_edge)
)
SELECT b.feature, strategy, bin_no, lower_edge, coalesce(next_edge, hi) AS upper_edge,
       count(v) AS customers, count(v) FILTER (churned = 1) AS churned
FROM bins b JOIN ranges USING (feature)
LEFT JOIN filled f ON f.feature = b.feature AND v >= lower_edge AND v < coalesce(next_edge, hi + 1)
GROUP BY b.feature, strategy, bin_no, lower_edge, upper_edge
"""

PERIODS_CTE = """
periods AS MATERIALIZED (
    SELECT *, CASE WHEN row_number() OVER (ORDER BY tenure NULLS LAST, customer_id) <= 7 * count(*) OVER () // 10
                   THEN 'reference' ELSE 'current' END AS period_name
    FROM people
)"""

TENURE_SPLIT = f"WITH {CUSTOMERS_CTE}, {PERIODS_CTE} SELECT customer_id, tenure, period_name FROM periods"
