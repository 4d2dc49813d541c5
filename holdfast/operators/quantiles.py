"""Exact quantiles without sorting.

Spark builds a histogram of the values, then subdivides the few bins that contain a target rank until each rank
resolves to a known value. Each pass is a single aggregation with map-side combining, whose output size is bounded by
the number of bins regardless of row count or skew. Amounts in cents take two passes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.operators.reshape import to_aliased_columns
from holdfast.runtime import create_local_dataframe

QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))

# The first pass needs no value range: its log-scale bins are 0.4% wide, and 364,000 of them cover all doubles.
_LOG_BUCKET_EXPR = "CAST(signum(value) * log1p(abs(value)) * 256 AS INT)"
_NEW_BINS_PER_PASS = 200_000


@dataclass
class SeriesHistogram:
    """Histogram of one series: its null count (``missing``) and its bins (``cells``), sorted by value.

    Each bin records its ``low`` and ``high`` values, its number of ``rows``, and their ``mean`` and ``variance``.
    """

    missing: int
    cells: pd.DataFrame

    @property
    def count(self) -> int:
        return int(self.cells["rows"].sum())

    @property
    def minimum(self) -> float:
        return float(self.cells["low"].iloc[0])

    @property
    def maximum(self) -> float:
        return float(self.cells["high"].iloc[-1])

    def moments(self, fill: float | None = None) -> tuple[float, float]:
        """Return the mean and the sum of squared deviations, imputing nulls with ``fill`` if provided."""
        if self.minimum == self.maximum and fill in (None, self.minimum):
            return self.minimum, 0.0
        counts, means, variances = (
            self.cells[name].to_numpy(float) for name in ("rows", "mean", "variance")
        )
        if fill is not None:
            counts = np.append(counts, self.missing)
            means = np.append(means, fill)
            variances = np.append(variances, 0)
        mean = np.average(means, weights=counts)
        return float(mean), float(counts @ (variances + (means - mean) ** 2))

    def locate(self, rank: int) -> tuple[int, float | None]:
        """Return the bin index and value for a 0-based rank. The value is None if the bin needs refining."""
        cumulative_counts = self.cells["rows"].to_numpy().cumsum()
        index = int(np.searchsorted(cumulative_counts, rank, side="right"))
        low, high, count = (
            self.cells[name].iloc[index] for name in ("low", "high", "rows")
        )
        if low == high or rank == cumulative_counts[index] - count:
            return index, float(low)
        return index, float(high) if rank == cumulative_counts[index] - 1 else None


class Histograms:
    """Histograms of a fixed set of series, built from ``series`` (string) and ``value`` and refined on demand."""

    def __init__(self, values: DataFrame):
        self._values = values.selectExpr(
            "series", "value", f"{_LOG_BUCKET_EXPR} AS band"
        )
        self.series: dict[str, SeriesHistogram] = {}
        for name, bins in self._count(self._values).groupby("series"):
            is_null = bins["band"].isna()
            self.series[name] = SeriesHistogram(
                int(bins["rows"][is_null].sum()), _sort_bins(bins[~is_null])
            )

    def refine(self, bin_indexes: Mapping[str, Sequence[int]]) -> None:
        """Subdivide the given bins of each series in a single pass over the data."""
        ranges = [
            (name, int(bin_row.band), bin_row.low, bin_row.high)
            for name, indexes in bin_indexes.items()
            for bin_row in self.series[name].cells.iloc[list(indexes)].itertuples()
        ]
        num_sub_bins = max(2, _NEW_BINS_PER_PASS // len(ranges))
        ranges_df = create_local_dataframe(
            self._values.sparkSession,
            ranges,
            "series string, band int, start double, stop double",
        )
        values_in_range = self._values.join(
            broadcast(ranges_df), ["series", "band"]
        ).where("value BETWEEN start AND stop")
        sub_bin_col = expr(
            f"CAST((value - start) / (stop - start) * {num_sub_bins} AS INT) AS part"
        )
        for name, sub_bins in self._count(
            values_in_range, "start", sub_bin_col
        ).groupby("series"):
            series = self.series[name]
            series.cells = _sort_bins(
                pd.concat([series.cells.drop(index=list(bin_indexes[name])), sub_bins])
            )

    def values_at(
        self, ranks: Mapping[str, Sequence[int]]
    ) -> dict[str, dict[int, float]]:
        """Return the values at the given 0-based ranks among the sorted non-null values of each series."""
        while True:
            located = {
                name: {rank: self.series[name].locate(rank) for rank in ranks[name]}
                for name in ranks
            }
            unresolved = {
                name: sorted(
                    {index for index, value in located[name].values() if value is None}
                )
                for name in located
            }
            if not any(unresolved.values()):
                return {
                    name: {rank: value for rank, (_, value) in located[name].items()}
                    for name in located
                }
            self.refine(unresolved)

    def quantiles(
        self, probabilities: Sequence[Fraction], median_for_nulls: bool = False
    ) -> dict[str, list[Fraction]]:
        """Compute linearly interpolated quantiles for each non-empty series, using exact decimal arithmetic."""
        rank_weights = {
            name: [
                _get_quantile_rank_weights(
                    p, series.count, series.missing if median_for_nulls else 0
                )
                for p in probabilities
            ]
            for name, series in self.series.items()
            if series.count
        }
        values = self.values_at(
            {
                name: [rank for pairs in rank_weights[name] for rank, _ in pairs]
                for name in rank_weights
            }
        )
        return {
            name: [
                sum(
                    weight * to_decimal_fraction(values[name][rank])
                    for rank, weight in pairs
                )
                for pairs in rank_weights[name]
            ]
            for name in rank_weights
        }

    @staticmethod
    def _count(values: DataFrame, *sub_bin_keys) -> pd.DataFrame:
        aggregates = to_aliased_columns(
            low="min(value)",
            high="max(value)",
            rows="count(*)",
            mean="avg(value)",
            variance="var_pop(value)",
        )
        return (
            values.groupBy("series", "band", *sub_bin_keys)
            .agg(*aggregates)
            .drop("start", "part")
            .toArrow()
            .to_pandas()
        )


def to_decimal_fraction(value: float) -> Fraction:
    """Convert a double to a fraction via its decimal representation, so 0.1 becomes exactly 1/10."""
    return Fraction(repr(value))


def describe(values: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles of ``value`` per named series."""
    histograms = Histograms(values)
    quartiles = histograms.quantiles(QUARTILES)

    def summarize_series(name: str) -> tuple:
        if name not in quartiles:
            return name, 0, *[None] * 7
        series = histograms.series[name]
        mean, sum_of_squares = series.moments()
        stddev = (
            math.sqrt(sum_of_squares / (series.count - 1)) if series.count > 1 else None
        )
        return (
            name,
            series.count,
            mean,
            stddev,
            series.minimum,
            *map(float, quartiles[name]),
            series.maximum,
        )

    return create_local_dataframe(
        values.sparkSession,
        map(summarize_series, names),
        "series string, n_values bigint, mean_value double, std_value double,"
        " min_value double, q25 double, q50 double, q75 double, max_value double",
    )


def _get_quantile_rank_weights(
    probability: Fraction, count: int, num_imputed: int
) -> list[tuple[int, Fraction]]:
    """Return a quantile's (rank, weight) pairs over ``count`` values, accounting for ``num_imputed`` median fills."""
    lower_half = (count + 1) // 2
    lower_rank, fractional_part = divmod(probability * (count + num_imputed - 1), 1)
    rank_weights = []
    for rank, weight in (
        (lower_rank, 1 - fractional_part),
        (lower_rank + 1, fractional_part),
    ):
        if not weight:
            continue
        if lower_half <= rank < lower_half + num_imputed:
            rank_weights += [((count - 1) // 2, weight / 2), (count // 2, weight / 2)]
        else:
            rank_weights.append(
                (rank if rank < lower_half else rank - num_imputed, weight)
            )
    return rank_weights


def _sort_bins(bins: pd.DataFrame) -> pd.DataFrame:
    return bins.sort_values("low", ignore_index=True)
