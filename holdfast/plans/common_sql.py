"""DuckDB SQL fragments shared by the jobs' reference queries. They assume one view per input table."""

from collections.abc import Iterable

from holdfast.schema import CATEGORICAL_FEATURES, NUMERIC_FEATURES


def parse_number_sql(text: str) -> str:
    """Return SQL that parses a plain decimal string as a double, yielding null for any other input."""
    return f"CASE WHEN regexp_full_match({text}, ' *-?[0-9]+([.][0-9]+)? *') THEN trim({text})::DOUBLE END"


def week_start_sql(timestamp: str) -> str:
    """Return SQL that truncates a timestamp to the start date of its week in UTC."""
    return f"date_trunc('week', make_timestamp(epoch_us({timestamp})))::DATE"


def risk_segment_sql(probability: str) -> str:
    """Return SQL that maps a probability to its risk segment."""
    return f"CASE WHEN {probability} <= 0.3 THEN 'low' WHEN {probability} <= 0.6 THEN 'medium' ELSE 'high' END"


def safe_divide_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields 0 if the denominator is 0 or either operand is null."""
    return f"coalesce(({numerator}) / nullif({denominator}, 0), 0)"


def snap_to_zero_sql(value: str) -> str:
    """Return SQL that replaces a value with 0 if its magnitude is below 1e-12."""
    return f"CASE WHEN abs({value}) < 1e-12 THEN 0 ELSE {value} END"


def unpivot_sql(
    table: str, columns: Iterable[str], data_type: str, id_columns: str
) -> str:
    """Return SQL that unpivots ``columns`` into ``feature`` (name) and ``v`` (value)."""
    return " UNION ALL ".join(
        f"SELECT {id_columns}, '{name}' AS feature, {name}::{data_type} AS v FROM {table}"
        for name in columns
    )


_TYPED_COLUMNS = f"* REPLACE ({parse_number_sql('total_charges')} AS total_charges), coalesce(churn = 'Yes', false)::INT AS churned"

CUSTOMERS_CTE = f"people AS MATERIALIZED (SELECT {_TYPED_COLUMNS} FROM subscribers)"

WEEKLY_FEED_CTE = f"fresh AS MATERIALIZED (SELECT DISTINCT {_TYPED_COLUMNS}, {week_start_sql('observed_at')} AS week_start FROM weekly_feed)"

NUMERIC_VALUES_CTE = f"numbers AS ({unpivot_sql('people', NUMERIC_FEATURES, 'DOUBLE', 'customer_id, churned')})"

CATEGORICAL_VALUES_CTE = f"categories AS ({unpivot_sql('people', CATEGORICAL_FEATURES, 'VARCHAR', 'customer_id, churned')})"

DECILES_CTE = """
filled AS (
    SELECT customer_id, churned, feature, round(coalesce(v, median(v) OVER (PARTITION BY feature)), 8) AS v FROM numbers
),
ranges AS (
    SELECT feature, min(v) AS lo, max(v) AS hi, quantile_cont(v, [.1, .2, .3, .4, .5, .6, .7, .8, .9]) AS cuts
    FROM filled WHERE v IS NOT NULL GROUP BY feature
),
deciles AS (
    SELECT DISTINCT feature, cut FROM (SELECT *, round(unnest(cuts), 8) AS cut FROM ranges) WHERE lo < cut AND cut < hi
)"""

LEVELS_CTE = f"""{NUMERIC_VALUES_CTE}, {CATEGORICAL_VALUES_CTE}, {DECILES_CTE},
levels AS MATERIALIZED (
    SELECT * FROM categories
    UNION ALL
    SELECT customer_id, churned, f.feature, count(cut)::VARCHAR
    FROM filled f LEFT JOIN deciles d ON f.feature = d.feature AND cut <= v
    GROUP BY ALL
)"""

LATEST_PREDICTIONS_CTE = """
latest AS (
    SELECT * FROM score_log WHERE prediction IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY scored_at DESC, score_id DESC) = 1
)"""

# Root-to-leaf paths of the served model: one row per leaf and ancestor, with the branch required to reach the leaf.
TREE_PATHS_CTE = """
nodes AS (
    SELECT * FROM model_trees WHERE model_version = (
        SELECT coalesce(max(model_version) FILTER (stage = 'Production'), max(model_version) FILTER (stage = 'Staging'))
        FROM model_registry)
),
steps AS MATERIALIZED (
    SELECT l.tree_no, l.node_no AS leaf_no, l.leaf_value, p.feature, p.node_kind, p.threshold, p.match_text,
           c.node_no % 2 = 0 AS must_hold, c.cover / p.cover AS cover_share
    FROM nodes l, range(31) AS up(height), nodes c, nodes p
    WHERE l.node_kind = 'leaf' AND c.tree_no = l.tree_no AND c.node_no = l.node_no >> height
      AND p.tree_no = l.tree_no AND p.node_no = c.node_no // 2
),
stumps AS (SELECT coalesce(sum(leaf_value), 0) AS bias FROM nodes WHERE node_no = 1 AND node_kind = 'leaf')"""

ON_PATH_CONDITION = """coalesce(CASE node_kind WHEN 'number' THEN TRY_CAST(v AS DOUBLE) <= threshold ELSE v = match_text END,
    false)
    = must_hold"""


def build_scoring_cte(cte_name: str, table: str, key: str) -> str:
    """Build a CTE that adds the served model's ``margin`` and probability ``p``. Requires ``TREE_PATHS_CTE``."""
    return f"""
{cte_name} AS MATERIALIZED (
    SELECT t.*, bias + coalesce(reached, 0) AS margin, 1 / (1 + exp(-margin)) AS p
    FROM stumps, {table} t LEFT JOIN (
        SELECT {key}, sum(leaf_value) AS reached FROM (
            SELECT {key}, leaf_value
            FROM ({unpivot_sql(table, (*NUMERIC_FEATURES, *CATEGORICAL_FEATURES), "VARCHAR", key)})
            JOIN steps USING (feature)
            GROUP BY {key}, tree_no, leaf_no, leaf_value HAVING bool_and({ON_PATH_CONDITION})
        ) GROUP BY {key}
    ) USING ({key})
)"""


SCORED_CUSTOMERS_CTE = f"{CUSTOMERS_CTE}, {TREE_PATHS_CTE}, {build_scoring_cte('scored', 'people', 'customer_id')}"
