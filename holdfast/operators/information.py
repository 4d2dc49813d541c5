"""Entropy and mutual information of discrete features with each other and with churn.

The ``levels`` input has ``churned`` and one column per feature, with null treated as a separate level.
Results have one row per feature or feature pair, so window functions over them are cheap.
"""

from collections.abc import Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame

from holdfast.functions.sql import array_of, rounded_sort_key, flush_to_zero, literal
from holdfast.operators.reshape import melt, to_aliased_columns
from holdfast.schema import FEATURES

# Minimum mutual information with churn, in nats, for a feature to be selected.
MIN_INFORMATION = 0.01
# A feature is redundant if conditioning on another removes more than this fraction of its information about churn.
MAX_REDUNDANCY = 0.5
# Interaction information within this many bits of zero is considered neutral.
MIN_INTERACTION = 0.005


def entropy(*count_exprs: str) -> str:
    """Return a SQL aggregate for the entropy, in bits, of the given contingency table counts."""
    total = f"sum({' + '.join(count_exprs)})"
    terms = " + ".join(
        f"IF({count} > 0, ({count}) * log2({count}), 0)" for count in count_exprs
    )
    return flush_to_zero(f"(log2({total}) - try_divide(sum({terms}), {total}))")


_ENTROPIES = {
    "alone": entropy("customers"),
    "with_churn": entropy("churned", "customers - churned"),
    "churn_share": "sum(churned) / sum(customers)",
}
_CHURN_ENTROPY = "coalesce(-churn_share * log2(churn_share) - (1 - churn_share) * log2(1 - churn_share), 0D)"


def pair_counts(
    levels: DataFrame,
    features: Sequence[str] = FEATURES,
    diagonal: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count customers and churners per level combination of each feature pair, with ``feature_a`` first by name.

    Customers with identical levels are pre-aggregated before each row is exploded into a fixed number of feature pairs.
    """
    sorted_features = sorted(features)
    names_expr = array_of(map(literal, sorted_features), "string")
    aggregated = levels.groupBy(*keys, *sorted_features).agg(
        *to_aliased_columns(customers="count(*)", churned="sum(churned)")
    )
    levels_expr = array_of((f"STRING({name})" for name in sorted_features), "string")
    index_pairs = (combinations_with_replacement if diagonal else combinations)(
        range(len(sorted_features)), 2
    )
    pairs_expr = array_of(
        (f"struct({a}, {b})" for a, b in index_pairs), "struct<a: int, b: int>"
    )
    counts = (
        aggregated.selectExpr(*keys, "customers", "churned", f"{levels_expr} AS levels")
        .selectExpr("*", f"inline({pairs_expr})")
        .selectExpr("*", "levels[a] AS level_a", "levels[b] AS level_b")
        .groupBy(*keys, "a", "b", "level_a", "level_b")
        .agg(*to_aliased_columns(customers="sum(customers)", churned="sum(churned)"))
    )
    return counts.selectExpr(
        f"{names_expr}[a] AS feature_a",
        f"{names_expr}[b] AS feature_b",
        "* EXCEPT (a, b)",
    )


def feature_information(
    levels: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each feature's entropies and mutual information with churn, ranking the most informative first."""
    grouped = melt(levels, features, "string", keep=["churned"]).groupBy(
        "feature", "value"
    )
    entropies = (
        grouped.agg(*to_aliased_columns(customers="count(*)", churned="sum(churned)"))
        .groupBy("feature")
        .agg(*to_aliased_columns(**_ENTROPIES))
    )
    return entropies.selectExpr(
        "feature",
        "alone AS entropy_bits",
        "with_churn AS joint_entropy_bits",
        f"{flush_to_zero(f'with_churn - {_CHURN_ENTROPY}')} AS conditional_entropy_bits",
        f"{flush_to_zero(f'alone + {_CHURN_ENTROPY} - with_churn')} AS mi_bits",
        "mi_bits * ln(2) AS mi_nats",
    ).selectExpr(
        "*",
        f"row_number() OVER (ORDER BY {rounded_sort_key('mi_bits', 9)} DESC, feature) AS mi_rank",
    )


def pair_information(
    levels: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute marginal and joint entropies, in bits, for every ordered feature pair (A, B) and churn (Y).

    The columns are ``h_a``, ``h_b``, ``h_y``, ``h_ab``, ``h_ay``, ``h_by`` and ``h_aby``.
    """
    pairs = (
        pair_counts(levels, features, diagonal=True)
        .groupBy("feature_a", "feature_b")
        .agg(*to_aliased_columns(**_ENTROPIES))
    )

    def build_diagonal_expr(measure: str, feature: str) -> str:
        return f"max(IF(feature_a = feature_b, {measure}, NULL)) OVER (PARTITION BY {feature})"

    return symmetrize_pairs(pairs.coalesce(1), "feature_a", "feature_b").selectExpr(
        "feature_a",
        "feature_b",
        f"{build_diagonal_expr('alone', 'feature_a')} AS h_a",
        f"{build_diagonal_expr('alone', 'feature_b')} AS h_b",
        f"{_CHURN_ENTROPY} AS h_y",
        "alone AS h_ab",
        f"{build_diagonal_expr('with_churn', 'feature_a')} AS h_ay",
        f"{build_diagonal_expr('with_churn', 'feature_b')} AS h_by",
        "with_churn AS h_aby",
    )


def symmetrize_pairs(pairs: DataFrame, column_a: str, column_b: str) -> DataFrame:
    """Build a full symmetric matrix in long format from its upper or lower triangle."""
    orderings_expr = f"array_distinct(array(array({column_a}, {column_b}), array({column_b}, {column_a})))"
    key_exprs = {
        column_a: f"_sides[0] AS {column_a}",
        column_b: f"_sides[1] AS {column_b}",
    }
    return pairs.selectExpr("*", f"explode({orderings_expr}) AS _sides").selectExpr(
        *(key_exprs.get(name, name) for name in pairs.columns)
    )


def compute_pairwise_entropies(pairs: DataFrame) -> DataFrame:
    """Compute each pair's joint entropy, conditional entropies and mutual information from ``pair_information``."""
    return pairs.filter("feature_a < feature_b").selectExpr(
        "feature_a",
        "feature_b",
        "h_ab AS joint_entropy_bits",
        f"{flush_to_zero('h_ab - h_b')} AS a_given_b_bits",
        f"{flush_to_zero('h_ab - h_a')} AS b_given_a_bits",
        f"{flush_to_zero('h_a + h_b - h_ab')} AS mi_bits",
    )


def conditional_information(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's mutual information with churn given another feature. The diagonal is unconditional."""
    cmi_expr = "IF(feature_a = feature_b, h_a + h_y - h_ay, h_ab + h_by - h_aby - h_b)"
    return _filter_pairs_by_features(pairs, features).selectExpr(
        "feature_a AS feature",
        "feature_b AS given_feature",
        f"{flush_to_zero(cmi_expr)} AS cmi_bits",
    )


def compute_interaction_information(
    pairs: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each pair's interaction information with churn: positive for synergy, negative for redundancy."""
    interaction_expr = "(h_ab + h_y - h_aby) - (h_a + h_y - h_ay) - (h_b + h_y - h_by)"
    return _filter_pairs_by_features(pairs, features).selectExpr(
        "feature_a",
        "feature_b",
        f"IF(feature_a = feature_b, 0D, {flush_to_zero(interaction_expr)}) AS interaction_bits",
        f"""CASE WHEN interaction_bits > {literal(MIN_INTERACTION)} THEN 'synergy'
                 WHEN interaction_bits < {literal(-MIN_INTERACTION)} THEN 'redundancy'
                 ELSE 'neutral' END AS verdict""",
    )


def find_redundant_pairs(pairs: DataFrame, ranked_features: Sequence[str]) -> DataFrame:
    """Find pairs where the lower-ranked feature explains most of the other's information about churn, in nats."""
    ranking_expr = array_of(map(literal, ranked_features), "string")
    return (
        _filter_pairs_by_features(pairs, ranked_features)
        .filter(
            f"array_position({ranking_expr}, feature_a) < array_position({ranking_expr}, feature_b)"
        )
        .selectExpr(
            "feature_a",
            "feature_b",
            f"{flush_to_zero('(h_a + h_b - h_ab) * ln(2)')} AS mi_pair",
            "(h_a + h_y - h_ay) * ln(2) AS mi_label",
            f"{flush_to_zero('(h_ab + h_by - h_aby - h_b) * ln(2)')} AS cmi",
            "1 - try_divide(cmi, mi_label) AS redundancy_ratio",
        )
        .filter(f"redundancy_ratio > {literal(MAX_REDUNDANCY)}")
    )


def _filter_pairs_by_features(pairs: DataFrame, features: Sequence[str]) -> DataFrame:
    names_expr = array_of(map(literal, features), "string")
    return pairs.filter(
        f"array_contains({names_expr}, feature_a) AND array_contains({names_expr}, feature_b)"
    )
