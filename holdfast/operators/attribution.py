"""Model explainability: top factors per customer, global feature importance, dependence and waterfalls."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from holdfast.functions.risk import log_odds
from holdfast.functions.sql import array_of, rounded_sort_key, literal, safe_divide
from holdfast.operators.reshape import to_aliased_columns
from holdfast.operators.shapley import base_value, shapley_values
from holdfast.operators.trees import TreeModel
from holdfast.runtime import materialize

# Absolute attribution, in log-odds, that a factor must exceed for each magnitude label; anything else is "low".
MAGNITUDE_THRESHOLDS = {"very_high": 0.5, "high": 0.2, "medium": 0.1}

_ATTRIBUTION_STATS = {
    "mean_attribution": "avg(attribution)",
    "min_attribution": "min(attribution)",
    "max_attribution": "max(attribution)",
}
_DEPENDENCE_CELL_SCHEMA = "struct<feature: string, value_number: double, value_text: string, attribution: double>"


@dataclass(frozen=True)
class Explained:
    """Rows with an ``attributions`` array that sums to the margin minus ``base_value``.

    The array is aligned with ``features``, which is sorted by name; that order also breaks ties.
    """

    rows: DataFrame
    features: Sequence[str]
    base_value: float

    @classmethod
    def by_trees(cls, customers: DataFrame, model: TreeModel) -> "Explained":
        """Explain a tree model's margins using exact Shapley values."""
        attributions = shapley_values(model)
        return cls(
            customers.withColumn("attributions", attributions),
            model.features,
            base_value(model),
        )

    def in_log_odds(self) -> "Explained":
        """Convert attributions from probability to log-odds by rescaling each row proportionally."""
        base_expr = log_odds(literal(self.base_value))
        with_totals = self.rows.selectExpr(
            "*", "aggregate(attributions, 0D, (total, each) -> total + each) AS _moved"
        )
        secant_slope = f"({log_odds(f'{literal(self.base_value)} + _moved')} - {base_expr}) / _moved"
        tangent_slope = safe_divide(
            "1", literal(self.base_value * (1 - self.base_value))
        )
        rescaled = f"transform(attributions, each -> each * IF(abs(_moved) > 1e-9, {secant_slope}, {tangent_slope}))"
        (base_value,) = self.rows.sparkSession.sql(f"SELECT {base_expr}").first()
        return Explained(
            with_totals.withColumn("attributions", expr(rescaled)).drop("_moved"),
            self.features,
            base_value,
        )

    def long_form(self, *keep_cols: str) -> DataFrame:
        """Return one row per input row and feature, with ``feature``, ``attribution`` and ``base_value``."""
        return self._by_position(*keep_cols).selectExpr(
            *keep_cols,
            f"{self._names}[place] AS feature",
            "attribution",
            f"{literal(self.base_value)} AS base_value",
        )

    def with_factors(self, top_n: int = 3) -> DataFrame:
        """Add ``factors``: each row's top attributions by absolute value, with direction and magnitude labels."""
        n_features = max(len(self.features), 1)
        # Pack magnitude and index into one integer sort key, because primitives sort much faster than structs.
        sort_keys = f"transform(attributions, (value, place) -> place - {n_features} * BIGINT({rounded_sort_key('abs(value)', 9)}))"
        top_indices = f"transform(slice(sort_array({sort_keys}), 1, {top_n}), key -> INT(pmod(key, {n_features})))"
        value = "attributions[place]"
        magnitude_cases = " ".join(
            f"WHEN abs({value}) > {literal(threshold)} THEN '{label}'"
            for label, threshold in MAGNITUDE_THRESHOLDS.items()
        )
        factors = f"""transform({top_indices}, place -> struct(
            {self._names}[place] AS feature,
            {value} AS attribution,
            IF({value} > 0, 'increases_risk', 'decreases_risk') AS direction,
            CASE {magnitude_cases} ELSE 'low' END AS magnitude))"""
        return self.rows.selectExpr(
            "*", f"{literal(self.base_value)} AS base_value", f"{factors} AS factors"
        )

    def importance(self) -> DataFrame:
        """Rank the features by mean absolute attribution."""
        aggregates = to_aliased_columns(
            mean_abs_attribution="avg(abs(attribution))", **_ATTRIBUTION_STATS
        )
        feature_stats = (
            self._by_position()
            .groupBy("place")
            .agg(*aggregates)
            .selectExpr(f"{self._names}[place] AS feature", "* EXCEPT (place)")
        )
        order_by = f"{rounded_sort_key('mean_abs_attribution', 9)} DESC, feature"
        return feature_stats.selectExpr(
            "*", f"row_number() OVER (ORDER BY {order_by}) AS importance_rank"
        )

    def dependence(self) -> DataFrame:
        """Aggregate attributions by feature and value, flagging the rows of the most important feature."""
        dtypes = dict(self.rows.dtypes)

        def build_cell_expr(index: int, name: str) -> str:
            number, text = (
                ("NULL", name) if dtypes[name] == "string" else (name, "NULL")
            )
            return f"CAST(struct('{name}', {number}, {text}, attributions[{index}]) AS {_DEPENDENCE_CELL_SCHEMA})"

        cells = array_of(
            (build_cell_expr(index, name) for index, name in enumerate(self.features)),
            _DEPENDENCE_CELL_SCHEMA,
        )
        value_stats = materialize(
            self.rows.selectExpr(f"inline({cells})")
            .groupBy("feature", "value_number", "value_text")
            .agg(
                *to_aliased_columns(
                    customers="count(*)",
                    **_ATTRIBUTION_STATS,
                    strength="sum(abs(attribution))",
                )
            )
        )
        feature_sort_keys = value_stats.groupBy("feature").agg(
            *to_aliased_columns(
                weakness=f"-{rounded_sort_key('sum(strength) / sum(customers)', 9)}"
            )
        )
        top_feature = feature_sort_keys.selectExpr(
            "min(struct(weakness, feature)).feature AS strongest"
        )
        return value_stats.drop("strength").withColumn(
            "is_top_feature", col("feature") == top_feature.scalar()
        )

    def waterfall(self, *keep_cols: str, max_steps: int = 10) -> DataFrame:
        """Return each row's steps from base value to margin, largest first. The last step sums any excess factors."""
        steps_expr = "transform(factors, factor -> struct(factor.feature AS feature, factor.attribution AS attribution))"
        if len(self.features) > max_steps:
            remainder = _sum_attributions(
                f"slice(factors, {max_steps}, {len(self.features)})"
            )
            remainder_step = (
                f"struct('other_features' AS feature, {remainder} AS attribution)"
            )
            steps_expr = f"array_append(slice({steps_expr}, 1, {max_steps - 1}), {remainder_step})"
        return (
            self.with_factors(len(self.features))
            .selectExpr(
                *keep_cols,
                "base_value",
                f"{steps_expr} AS shown",
                f"posexplode({steps_expr}) AS (place, step)",
            )
            .selectExpr(
                *keep_cols,
                "place + 1 AS step_no",
                "step.*",
                f"base_value + {_sum_attributions('slice(shown, 1, place + 1)')} AS running_margin",
            )
        )

    @property
    def _names(self) -> str:
        return array_of(map(literal, self.features), "string")

    def _by_position(self, *keep_cols: str) -> DataFrame:
        # posexplode_outer stops Spark from inferring a non-empty filter, which would compute the attributions twice.
        return self.rows.selectExpr(
            *keep_cols, "posexplode_outer(attributions) AS (place, attribution)"
        ).filter("place IS NOT NULL")


def _sum_attributions(steps_expr: str) -> str:
    return f"aggregate({steps_expr}, 0D, (so_far, each) -> so_far + each.attribution)"


def exemplars(scored: DataFrame) -> DataFrame:
    """Return the customers with the highest and lowest margin, labelled in ``exemplar``. Ties go to the lowest id."""
    margin = rounded_sort_key("margin", 6)
    extremes = to_aliased_columns(
        highest=f"min(struct(-{margin}, customer_id))",
        lowest=f"min(struct({margin}, customer_id))",
    )
    highest_risk_id, lowest_risk_id = (
        scored.agg(*extremes)
        .select("highest.customer_id", "lowest.customer_id")
        .first()
    )
    labels_expr = f"stack(2, 'highest_risk', {literal(highest_risk_id)}, 'lowest_risk', {literal(lowest_risk_id)}) AS (exemplar, chosen_id)"
    selected = scored.filter(col("customer_id").isin(highest_risk_id, lowest_risk_id))
    return (
        selected.selectExpr(labels_expr, "*")
        .filter("customer_id = chosen_id")
        .drop("chosen_id")
    )


def compare_rankings(
    mutual_info: DataFrame, importance: DataFrame, top_n: int = 15
) -> DataFrame:
    """Compare mutual information and attribution ranks for features in the ``top_n`` of either ranking.

    Tied scores share their average rank, rounded down. A feature the model never splits on gets the last model rank.
    """

    def rank_features(scores: DataFrame, score_col: str, rank_col: str) -> DataFrame:
        sort_key = rounded_sort_key(score_col, 9)
        return scores.selectExpr(
            "feature",
            score_col,
            f"INT(rank() OVER (ORDER BY {sort_key} DESC) + (count(*) OVER (PARTITION BY {sort_key}) - 1) DIV 2) AS {rank_col}",
            f"row_number() OVER (ORDER BY {sort_key} DESC, feature) <= {top_n} AS leads",
        )

    rankings = rank_features(mutual_info, "mi_nats", "by_information").unionByName(
        rank_features(importance, "mean_abs_attribution", "by_model"),
        allowMissingColumns=True,
    )
    merged = rankings.groupBy("feature").agg(
        *to_aliased_columns(**{name: f"max({name})" for name in rankings.columns[1:]})
    )
    comparison = merged.selectExpr(
        "feature",
        "coalesce(mi_nats, 0) AS mi_nats",
        "coalesce(by_information, INT(count(by_information) OVER ())) AS mi_rank",
        "coalesce(mean_abs_attribution, 0) AS mean_abs_attribution",
        "coalesce(by_model, INT(count(by_model) OVER ())) AS attribution_rank",
        "leads",
    ).filter("leads")
    partition_by = "signum(rank_difference), abs(rank_difference) > 3"
    rank_in_partition = (
        f"row_number() OVER (PARTITION BY {partition_by} ORDER BY mi_rank, feature)"
    )
    return comparison.selectExpr(
        "* EXCEPT (leads)", "mi_rank - attribution_rank AS rank_difference"
    ).selectExpr(
        "*",
        """CASE WHEN rank_difference > 2 THEN 'model_ranks_higher'
                WHEN rank_difference < -2 THEN 'information_ranks_higher'
                ELSE 'agree' END AS verdict""",
        f"abs(rank_difference) > 3 AND {rank_in_partition} <= 3 AS key_finding",
    )


def key_findings(comparison: DataFrame, agreement: DataFrame) -> DataFrame:
    """Summarize the ranking comparison as text: the overall agreement, followed by the key discrepancies."""
    overall = agreement.selectExpr(
        "0 AS mi_rank",
        "STRING(NULL) AS feature",
        """concat('Agreement between information and model is ', agreement,
                  nvl2(spearman_rho, format_string(' (rho = %.3f).', spearman_rho), '.')) AS finding""",
    )
    discrepancies = comparison.filter("key_finding").selectExpr(
        "mi_rank",
        "feature",
        """format_string('%s ranks %d by information but %d in the model: %s', feature, mi_rank, attribution_rank,
               IF(rank_difference > 0, 'it seems to matter together with other features.',
                  'the model gets this signal elsewhere or leaves it unused.')) AS finding""",
    )
    return overall.union(discrepancies).selectExpr(
        "row_number() OVER (ORDER BY mi_rank, feature) AS finding_no",
        "feature",
        "finding",
    )
