"""DuckDB SQL equivalents of the run history jobs."""

from holdfast.plans.common_sql import unpivot_sql
from holdfast.schema import TEST_METRICS

_RUNS_CTE = "runs AS (SELECT DISTINCT * FROM benchmark_runs)"

_CANDIDATE_RUNS_CTE = f"{_RUNS_CTE}, contenders AS (FROM runs WHERE test_roc_auc IS NOT NULL AND model_name NOT ILIKE '%dummy%')"

BENCHMARK_SUMMARY = f"""
WITH {_RUNS_CTE}
SELECT experiment_id, feature_set, model_name, feature AS metric,
       count(v) AS n_runs, avg(v) AS mean_value, stddev_samp(v) AS std_value,
       row_number() OVER (PARTITION BY experiment_id, feature_set, feature
                          ORDER BY round(mean_value, 9) DESC NULLS LAST, model_name)::INT AS model_rank
FROM ({unpivot_sql("runs", ("n_features", *TEST_METRICS), "DOUBLE", "experiment_id, feature_set, model_name")})
GROUP BY experiment_id, feature_set, model_name, feature
"""

# Computes exact p-values by enumerating every sign assignment as a bitmask.
MODEL_PAIR_WILCOXON = f"""
WITH {_CANDIDATE_RUNS_CTE},
repeats AS (
    SELECT experiment_id, feature_set, model_name, repeat_no, avg(test_roc_auc) AS auc FROM contenders GROUP BY ALL
),
gaps AS MATERIALIZED (
    SELECT experiment_id, feature_set, a.model_name AS model_a, b.model_name AS model_b,
           dense_rank() OVER (ORDER BY experiment_id, feature_set, model_a, model_b) AS pair,
           CASE WHEN a.repeat_no = b.repeat_no THEN round(a.auc - b.auc, 9) END AS gap
    FROM repeats a JOIN repeats b USING (experiment_id, feature_set)
),
ranks AS MATERIALIZED (
    SELECT pair, gap, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank, row_number() OVER w - 1 AS place
    FROM gaps WHERE gap <> 0 WINDOW w AS (PARTITION BY pair ORDER BY abs(gap))
),
statistics AS (
    SELECT pair, count(*) AS n, least(sum(mid_rank * (gap > 0)::INT), sum(mid_rank * (gap < 0)::INT)) AS w
    FROM ranks GROUP BY pair
),
chances AS (
    SELECT pair, n, w, least(1, 2 * avg((rank_sum <= w)::INT)) AS p FROM (
        SELECT pair, n, w, signs, sum(mid_rank * ((signs >> place) & 1)) AS rank_sum
        FROM (SELECT *, unnest(range(1 << n)) AS signs FROM statistics) JOIN ranks USING (pair) GROUP BY ALL
    ) GROUP BY ALL
)
SELECT DISTINCT experiment_id, feature_set, model_a, model_b,
       coalesce(n, 0)::INT AS n_pairs, coalesce(w, 0) AS w_statistic, coalesce(p, 1) AS p_value
FROM gaps LEFT JOIN chances USING (pair)
"""

BEST_RUN_REGISTRATION = f"""
WITH {_CANDIDATE_RUNS_CTE},
best AS (
    FROM (SELECT *, avg(test_roc_auc) OVER (PARTITION BY experiment_id, feature_set, model_name) AS roc_auc_mean
        FROM contenders)
    QUALIFY row_number() OVER (PARTITION BY experiment_id
                               ORDER BY round(roc_auc_mean, 9) DESC, feature_set, model_name, test_roc_auc DESC,
                               run_id) = 1
),
known AS (
    SELECT run_id, max(model_version) AS version, arg_max(stage, model_version) AS held FROM model_registry GROUP BY ALL
)
SELECT experiment_id, feature_set, model_name, roc_auc_mean, run_id, test_roc_auc,
       coalesce(version, (SELECT coalesce(max(model_version), 0) FROM model_registry)
                         + row_number() OVER (PARTITION BY version IS NULL ORDER BY experiment_id)) AS model_version,
       coalesce(held, 'Staging') AS stage
FROM best LEFT JOIN known USING (run_id)
"""
