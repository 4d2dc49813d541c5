"""Classical measures of association: Cramér's V, analysis of variance and rank correlation."""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame

from holdfast.functions.sql import flush_to_zero
from holdfast.functions.tails import chi_square_tail, inversions_tail, squared_t_tail
from holdfast.operators.information import symmetrize_pairs, pair_counts
from holdfast.operators.reshape import to_aliased_columns, with_group_totals
from holdfast.operators.significance import (
    SIGNIFICANCE_LEVEL,
    zero_tiny_p_value,
    with_p_value,
)
from holdfast.runtime import collect_at_most, create_local_dataframe, materialize

# Spearman correlation that two rankings must exceed for each agreement label; anything else is "low".
AGREEMENT_THRESHOLDS = {"high": 0.8, "moderate": 0.5}

MAX_RANKED = 200


def cramers_v(levels: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute chi-square and Bergsma's bias-corrected V for all ordered column pairs, excluding nulls pairwise.

    2x2 tables use Yates's correction. Empty cells are never materialized: they contribute the sum of their expected
    counts, which is n minus the expected counts of the non-empty cells.
    """
    pair_keys = ["feature_a", "feature_b"]
    cell_counts = materialize(
        pair_counts(levels, columns, diagonal=True).filter(
            "level_a IS NOT NULL AND level_b IS NOT NULL"
        )
    )
    with_marginals = with_group_totals(cell_counts, pair_keys, n="sum(customers)")
    for side in "ab":
        join_keys = [*pair_keys, f"level_{side}"]
        with_marginals = with_marginals.join(
            cell_counts.groupBy(*join_keys).agg(
                *to_aliased_columns(**{f"total_{side}": "DOUBLE(sum(customers))"})
            ),
            join_keys,
        )
    pair_stats = (
        with_marginals.selectExpr("*", "total_a * total_b / n AS expected")
        .groupBy(*pair_keys, "n")
        .agg(
            *to_aliased_columns(
                r="rint(sum(customers / total_a))",
                k="rint(sum(customers / total_b))",
                occupied="count(*)",
                of_occupied="sum(pow(customers - expected, 2) / expected)",
                of_empty="n - sum(expected)",
                yates="""max(try_divide(pow(greatest(abs(customers - expected) - 0.5, 0), 2) * pow(n, 3),
                                    total_a * (n - total_a) * total_b * (n - total_b)))""",
            )
        )
    )
    all_pairs = create_local_dataframe(
        levels.sparkSession,
        combinations_with_replacement(sorted(columns), 2),
        "feature_a string, feature_b string",
    )
    associations = all_pairs.join(pair_stats, pair_keys, "left").selectExpr(
        "feature_a AS column_a",
        "feature_b AS column_b",
        "coalesce(n, 0) AS n",
        """CASE WHEN r = 2 AND k = 2 THEN yates
                WHEN least(r, k) > 1 THEN of_occupied + IF(occupied < r * k, of_empty, 0)
                ELSE 0D END AS chi_square""",
        "least((r - 1) * (n - r), (k - 1) * (n - k)) AS room",
        "IF(room > 0, sqrt(greatest(chi_square * (n - 1) / n - (r - 1) * (k - 1), 0) / room), 0D) AS cramers_v",
    )
    return symmetrize_pairs(associations.drop("room"), "column_a", "column_b")


def one_way_anova(values: DataFrame, key: str) -> DataFrame:
    """Run a one-way ANOVA of churned versus retained customers for each ``key`` in the long-format input."""
    class_stats = values.groupBy(key, "churned").agg(
        *to_aliased_columns(
            size="DOUBLE(count(*))",
            mean="avg(value)",
            squares="IF(min(value) < max(value), count(*) * var_pop(value), 0)",
        )
    )
    ss_between = "min(size) * max(size) / sum(size) * pow(max(mean) - min(mean), 2)"
    f_statistic = f"IF(count(*) = 2, try_divide({ss_between} * (sum(size) - 2), sum(squares)), NULL)"
    test_stats = class_stats.groupBy(key).agg(
        *to_aliased_columns(
            f_statistic=flush_to_zero(f_statistic, 1e-9),
            freedom="BIGINT(sum(size)) - 2",
        )
    )
    return with_p_value(
        test_stats, squared_t_tail, "f_statistic", "freedom"
    ).selectExpr(
        "* EXCEPT (freedom)", f"(p_value < {SIGNIFICANCE_LEVEL}) IS TRUE AS significant"
    )


def rank_correlation(ranks: DataFrame, x_col: str, y_col: str) -> DataFrame:
    """Return one row comparing two feature rankings: Spearman's rho and Kendall's tau-b with two-sided p-values."""
    x, y = (
        np.array(
            collect_at_most(ranks.select(x_col, y_col), MAX_RANKED, "ranked features"),
            float,
        )
        .reshape(-1, 2)
        .T
    )
    rho = rho_p = tau = tau_p = None
    if len(x) >= 3 and np.ptp(x) and np.ptp(y):
        sign_matrices = np.sign(x[:, None] - x), np.sign(y[:, None] - y)
        rho, rho_p = _spearman(*sign_matrices)
        tau, tau_p = _kendall(*sign_matrices)
    agreement = next(
        (
            label
            for label, threshold in AGREEMENT_THRESHOLDS.items()
            if rho is not None and rho > threshold
        ),
        "low",
    )
    return create_local_dataframe(
        ranks.sparkSession,
        [
            (
                len(x),
                np.abs(x - y).mean() if len(x) else None,
                rho,
                zero_tiny_p_value(rho_p),
                tau,
                zero_tiny_p_value(tau_p),
                agreement,
            )
        ],
        "n_features int, mean_abs_rank_difference double, spearman_rho double, spearman_p double,"
        " kendall_tau double, kendall_p double, agreement string",
    )


def _spearman(x_signs: np.ndarray, y_signs: np.ndarray) -> tuple[float, float]:
    """Compute rho and its p-value from pairwise difference signs, whose row sums are twice the centred average ranks."""
    x, y = x_signs.sum(axis=1), y_signs.sum(axis=1)
    rho = x @ y / math.sqrt((x @ x) * (y @ y))
    dof = len(x) - 2
    return rho, (
        squared_t_tail(dof * rho**2 / (1 - rho**2), dof) if abs(rho) < 1 else 0.0
    )


def _kendall(x_signs: np.ndarray, y_signs: np.ndarray) -> tuple[float, float]:
    """Compute tau-b and its p-value, which is exact without ties and a tie-corrected normal approximation otherwise."""
    n = len(x_signs)
    net_concordant = (x_signs * y_signs).sum() / 2
    n_pairs = n * (n - 1)
    x_untied = np.count_nonzero(x_signs)
    y_untied = np.count_nonzero(y_signs)
    tau = 2 * net_concordant / math.sqrt(x_untied * y_untied)
    if x_untied == y_untied == n_pairs:
        return tau, inversions_tail(round((n_pairs / 2 - net_concordant) / 2), n)
    x_triples, y_triples = (
        (signs.sum(axis=1) ** 2).sum() - np.count_nonzero(signs)
        for signs in (x_signs, y_signs)
    )
    variance = x_untied * y_untied / (2 * n_pairs) + x_triples * y_triples / (
        n_pairs * (n - 2)
    )
    return tau, chi_square_tail(net_concordant**2 / variance, 1)
