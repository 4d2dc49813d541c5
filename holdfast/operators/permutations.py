"""Model-agnostic Shapley values, estimated by permutation sampling (Strumbelj and Kononenko, 2014).

Each permutation starts from a background customer (the baseline) and substitutes the explained customer's features
one at a time. A feature's marginal contribution is the resulting change in probability, and its Shapley value is the
mean contribution over all permutations.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from holdfast.functions.draws import uniform
from holdfast.functions.sql import array_of, literal, safe_divide
from holdfast.operators.attribution import Explained
from holdfast.operators.mixed_scores import LeafTables
from holdfast.operators.reshape import to_aliased_columns
from holdfast.operators.splits import SEED
from holdfast.runtime import (
    create_local_dataframe,
    materialize,
    ensure_min_partitions,
    run_concurrently,
)
from holdfast.schema import FEATURES

DEFAULT_PERMUTATIONS = 160

_SORTED_FEATURES = sorted(FEATURES)

# Baselines are taken at evenly spaced probability ranks from a random sample this many times larger.
_OVERSAMPLING = 64

# Probabilities are summed as integer multiples of this value, so results do not depend on summation order.
_RESOLUTION = 1e-12


def explain_by_permutations(
    customers: DataFrame,
    background: DataFrame,
    score: Callable[[DataFrame], DataFrame],
    num_permutations: int = DEFAULT_PERMUTATIONS,
    seed: int = SEED,
    tables: LeafTables | None = None,
) -> Explained:
    """Estimate attributions that sum to each customer's probability minus the exact background mean.

    ``score`` adds ``churn_probability`` to customer rows. Coalitions are generated and scored in the explained
    customer's partition and aggregated before the shuffle. The residual between the sampled baseline mean and the exact
    mean is distributed in proportion to attribution magnitude, so a feature that the model ignores gets exactly 0.
    Passing the model's lookup ``tables`` gives the same probabilities without generating coalition rows.
    """
    scored = score(background.select("customer_id", *_SORTED_FEATURES))
    sampled = scored.orderBy(expr(uniform("background", seed))).limit(
        num_permutations * _OVERSAMPLING
    )
    baselines, (base_value,) = run_concurrently(
        customers.sparkSession,
        lambda: sorted(
            sampled.collect(), key=lambda row: (row.churn_probability, row.customer_id)
        ),
        lambda: scored.selectExpr(
            "coalesce(avg(CAST(churn_probability AS DECIMAL(15, 14))), 0)"
        ).first(),
    )
    if not baselines:
        return Explained(
            customers.limit(0).withColumn("attributions", expr(array_of([], "double"))),
            _SORTED_FEATURES,
            0.0,
        )

    rng = np.random.default_rng(seed)
    permutations = []
    for i in range(num_permutations):
        # Antithetic sampling: every second permutation reverses the previous one to reduce variance.
        steps = (
            len(_SORTED_FEATURES) + 1 - np.array(permutations[-1][-1])
            if i % 2
            else rng.permutation(len(_SORTED_FEATURES)) + 1
        )
        baseline = baselines[(2 * i + 1) * len(baselines) // (2 * num_permutations)]
        permutations.append(
            (*(baseline[name] for name in _SORTED_FEATURES), steps.tolist())
        )
    fields = ", ".join(
        f"{name} {dtype}" for name, dtype in scored.select(*_SORTED_FEATURES).dtypes
    )
    permutations_df = create_local_dataframe(
        customers.sparkSession,
        [(permutations,)],
        f"walks array<struct<{fields}, turns array<int>>>",
    )

    distinct_customers = ensure_min_partitions(
        materialize(customers.select("customer_id", *_SORTED_FEATURES).distinct())
    )
    if tables:
        evaluated = tables.walk(
            distinct_customers,
            permutations_df.selectExpr("inline(walks)"),
            _SORTED_FEATURES,
            _RESOLUTION,
        )
        *delta_exprs, baseline_expr = (
            f"sums[{index}]" for index in range(len(_SORTED_FEATURES) + 1)
        )
    else:
        evaluated = score(
            _build_coalition_rows(distinct_customers, permutations_df)
        ).selectExpr(
            "customer_id",
            "step",
            "turns",
            f"BIGINT(churn_probability / {_RESOLUTION}) AS worth",
        )
        delta_exprs = [
            f"CASE turns[{index}] - step WHEN 0 THEN worth WHEN 1 THEN -worth ELSE 0 END"
            for index in range(len(_SORTED_FEATURES))
        ]
        baseline_expr = "IF(step = 0, worth, 0)"
    scale = literal(_RESOLUTION / num_permutations)
    contributions = array_of(f"sum({delta}) * {scale}" for delta in delta_exprs)
    residual = f"sum({baseline_expr}) * {scale} - {literal(float(base_value))}"
    aggregated = evaluated.groupBy("customer_id").agg(
        *to_aliased_columns(credits=contributions, missed=residual)
    )
    weight = safe_divide(
        "abs(credit)", "aggregate(credits, 0D, (total, each) -> total + abs(each))"
    )
    attributions = aggregated.selectExpr(
        "customer_id",
        f"transform(credits, credit -> credit + missed * {weight}) AS attributions",
    )
    return Explained(
        customers.join(attributions, "customer_id"), _SORTED_FEATURES, float(base_value)
    )


def _build_coalition_rows(
    customers: DataFrame, permutations_df: DataFrame
) -> DataFrame:
    """Return one row per customer, permutation and ``step``, with the coalition's feature values at that step."""
    return (
        customers.withColumn("walks", permutations_df.scalar())
        .selectExpr("* EXCEPT (walks)", "explode(walks) AS walk")
        .selectExpr("*", f"explode(sequence(0, {len(_SORTED_FEATURES)})) AS step")
        .selectExpr(
            "customer_id",
            "step",
            "walk.turns",
            *(
                f"IF(walk.turns[{index}] <= step, {name}, walk.{name}) AS {name}"
                for index, name in enumerate(_SORTED_FEATURES)
            ),
        )
    )
