"""Spark ML stage that encodes customer rows as feature vectors."""

import json
import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import groupby
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.sql import array_of, literal
from holdfast.operators.features import CHARGE_FEATURES, RISK_FLAGS, engineer_features
from holdfast.operators.quantiles import Histograms
from holdfast.operators.reshape import melt, to_aliased_columns, with_expensive_column
from holdfast.runtime import create_local_dataframe, run_concurrently
from holdfast.schema import (
    BINARY_FEATURES,
    CATEGORICAL_FEATURES,
    NOMINAL_FEATURES,
    NUMERIC_FEATURES,
)

NUMERIC_BLOCK = (*NUMERIC_FEATURES, *CHARGE_FEATURES)
BINARY_BLOCK = (*BINARY_FEATURES, *RISK_FLAGS)
NOMINAL_BLOCK = tuple(name for name in NOMINAL_FEATURES if name != "contract")

# Contract types from the shortest to the longest commitment.
CONTRACT_ORDER = ("Month-to-month", "One year", "Two year")

# Cardinality limit per column, in case free text leaks into one. Only the most frequent levels are kept.
MAX_LEVELS = 100_000

# Columns with more levels than this are encoded with a map lookup instead of one expression per level.
_FEW_LEVELS = 32

# Level counts are pre-aggregated in grouping sets of this many columns, needing far fewer lookups than one per value.
_COLUMNS_PER_BATCH = 9


class FeatureEntry(NamedTuple):
    """Metadata for one feature vector entry: its name, SQL expression, training mean and fitted parameters."""

    feature: str
    source_column: str
    expression: str
    average: float
    fill_value: float | None = None
    mean_value: float | None = None
    divisor: float | None = None
    n_levels: int | None = None


class CustomerEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted encoder. ``transform`` adds a ``features`` array whose values are finite for any input row."""

    learned = Param(
        Params._dummy(),
        "learned",
        "scaling and levels of each column, as JSON",
        TypeConverters.toString,
    )

    @property
    def entries(self) -> list[FeatureEntry]:
        """The vector layout: scaled numerics, label-encoded binaries, one-hot nominals, then the ordinal contract."""
        scaling, levels = self._learned()

        def build_ordinal_entry(
            feature: str, column: str, order: Sequence
        ) -> FeatureEntry:
            average = (
                sum(
                    (index + 1) * levels[column].get(level, 0)
                    for index, level in enumerate(order)
                )
                - 1.0
            )
            return FeatureEntry(
                feature,
                column,
                level_code(column, order, levels[column]),
                average,
                n_levels=len(order),
            )

        entries = []
        for column in NUMERIC_BLOCK:
            fill_value, mean, divisor = scaling[column]
            scaled_expr = f"(coalesce({column}, {literal(fill_value)}) - {literal(mean)}) / {literal(divisor)}"
            entries.append(
                FeatureEntry(
                    f"num__{column}",
                    column,
                    scaled_expr,
                    0.0,
                    fill_value,
                    mean,
                    divisor,
                )
            )
        entries += [
            build_ordinal_entry(f"bin__{column}", column, list(levels[column]))
            for column in BINARY_BLOCK
        ]
        for column in NOMINAL_BLOCK:
            frequencies = list(levels[column].items())
            entries += [
                FeatureEntry(
                    f"nom__{column}_{level}",
                    column,
                    f"DOUBLE({column} <=> {literal(level)})",
                    frequency,
                    n_levels=len(frequencies),
                )
                for level, frequency in (
                    frequencies[1:] if len(frequencies) == 2 else frequencies
                )
            ]
        return [
            *entries,
            build_ordinal_entry("ord_contract__contract", "contract", CONTRACT_ORDER),
        ]

    @property
    def names(self) -> list[str]:
        """The feature names, in vector order."""
        return [entry.feature for entry in self.entries]

    def parameters(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per vector entry."""
        return create_local_dataframe(
            spark,
            (
                (index, feature, column, *params)
                for index, (feature, column, _, _, *params) in enumerate(self.entries)
            ),
            "entry_no int, feature string, source_column string,"
            " fill_value double, mean_value double, divisor double, n_levels int",
        )

    def unseen_values(self) -> str:
        """Return SQL that counts a row's categorical values that were not seen during fitting."""
        _, levels = self._learned()
        return " + ".join(
            f"IF({column} IS NOT NULL AND {level_code(column, list(levels[column]), levels[column])} < 0, 1, 0)"
            for column in CATEGORICAL_FEATURES
        )

    def _learned(self) -> tuple[dict, dict]:
        params = json.loads(self.getOrDefault(self.learned))
        return params["scaling"], {
            column: dict(pairs) for column, pairs in params["levels"].items()
        }

    def _transform(self, customers: DataFrame) -> DataFrame:
        _, levels = self._learned()
        high_cardinality = {
            column: column
            for column in NOMINAL_BLOCK
            if len(levels[column]) > _FEW_LEVELS
        }
        array_exprs = (
            (
                _one_hot(column, levels[column])
                if column
                else array_of(entry.expression for entry in entries)
            )
            for column, entries in groupby(
                self.entries, lambda entry: high_cardinality.get(entry.source_column)
            )
        )
        vector_expr = f"concat({', '.join(array_exprs)})"
        input_columns = (
            f"`{name}`" if name != "total_charges" else "_given_total AS total_charges"
            for name in customers.columns
        )
        engineered = engineer_features(
            customers.selectExpr("*", "total_charges AS _given_total")
        )
        return with_expensive_column(engineered, "features", vector_expr).selectExpr(
            *input_columns, "features"
        )


class CustomerEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Fits each numeric column's exact median, mean and standard deviation, and each categorical column's levels."""

    max_levels = Param(
        Params._dummy(),
        "max_levels",
        "levels per column; rarer ones are unseen",
        TypeConverters.toInt,
    )

    def __init__(self, max_levels: int = MAX_LEVELS):
        super().__init__()
        self._set(max_levels=max_levels)

    def _fit(self, customers: DataFrame) -> CustomerEncoderModel:
        engineered = engineer_features(customers)
        scaling, levels = run_concurrently(
            customers.sparkSession,
            lambda: _fit_scaling(engineered),
            lambda: level_shares(
                engineered,
                (*CATEGORICAL_FEATURES, *RISK_FLAGS),
                self.getOrDefault("max_levels"),
            ),
        )
        pairs = {
            column: list(frequencies.items()) for column, frequencies in levels.items()
        }
        return CustomerEncoderModel()._set(
            learned=json.dumps({"scaling": scaling, "levels": pairs})
        )


def unpivot_features(encoded: DataFrame) -> DataFrame:
    """Unpivot feature vectors to long format: ``churned``, ``entry_no`` and ``value``."""
    return encoded.selectExpr("churned", "posexplode(features) AS (entry_no, value)")


def with_feature_names(df: DataFrame, names: list[str]) -> DataFrame:
    """Replace ``entry_no`` with a leading ``feature`` column containing the feature name."""
    return df.selectExpr(
        f"{array_of(map(literal, names))}[entry_no] AS feature", "* EXCEPT (entry_no)"
    )


def level_shares(
    customers: DataFrame, columns: Sequence[str], max_levels: int
) -> dict[str, dict]:
    """Return each string or integer column's most frequent non-null values, sorted, with their fraction of all rows."""
    if not columns:
        return {}
    batches = [
        columns[start : start + _COLUMNS_PER_BATCH]
        for start in range(0, len(columns), _COLUMNS_PER_BATCH)
    ]
    values = melt(
        customers.groupingSets(batches, *columns).count(),
        columns,
        "string",
        keep=["count"],
    )
    counts = (
        values.filter("value IS NOT NULL")
        .groupBy("feature", "value")
        .agg(*to_aliased_columns(count="sum(count)"))
    )
    ranked = counts.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY feature ORDER BY count DESC, value) AS place",
    )
    top_levels, row_count = run_concurrently(
        customers.sparkSession,
        ranked.filter(f"place <= {max_levels}").collect,
        customers.count,
    )
    converters = {
        column: str if dtype == "string" else int for column, dtype in customers.dtypes
    }
    frequencies = {column: {} for column in columns}
    for column, level, count, _ in top_levels:
        frequencies[column][converters[column](level)] = count / row_count
    return {
        column: dict(sorted(levels.items())) for column, levels in frequencies.items()
    }


def level_code(column: str, levels: Sequence, frequencies: Mapping) -> str:
    """Return SQL for the index of the column's value in ``levels``, or -1 if it is null or unseen.

    The most frequent levels are checked first, so a long tail of rare levels does not slow down typical rows.
    """
    indexed_levels = sorted(
        enumerate(levels), key=lambda pair: -frequencies.get(pair[1], 0)
    )
    if len(levels) > _FEW_LEVELS:
        lookup = literal(
            json.dumps({level: float(index) for index, level in indexed_levels})
        )
        return f"coalesce(try_element_at(from_json({lookup}, 'map<string, double>'), STRING({column})), -1D)"
    cases = " ".join(
        f"WHEN {literal(level)} THEN {index}D" for index, level in indexed_levels
    )
    return f"CASE {column} {cases} ELSE -1D END" if levels else "-1D"


def _one_hot(column: str, frequencies: Mapping) -> str:
    """Return SQL for a column's one-hot array. Unseen values set an extra leading element that is sliced off."""
    index_expr = f"INT({level_code(column, list(frequencies), frequencies)})"
    return f"slice(array_insert(array_repeat(0D, {len(frequencies)}), {index_expr} + 2, 1D), 2, {len(frequencies)})"


def _fit_scaling(engineered: DataFrame) -> dict[str, tuple[float, float, float]]:
    histograms = Histograms(
        melt(engineered, NUMERIC_BLOCK, "double", names=("series", "value"))
    )
    scaling = dict.fromkeys(NUMERIC_BLOCK, (0.0, 0.0, 1.0))
    for column, (median,) in histograms.quantiles([Fraction(1, 2)]).items():
        series = histograms.series[column]
        mean, sum_squares = series.moments(fill=float(median))
        scaling[column] = (
            float(median),
            mean,
            math.sqrt(sum_squares / (series.count + series.missing)) or 1.0,
        )
    return scaling
