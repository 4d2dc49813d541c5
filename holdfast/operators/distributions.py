"""Distribution summaries for numeric columns: histograms, kernel density estimates, box plots and approximate profiles.

Inputs are in long format, with grouping columns and a ``value`` column.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from holdfast.operators.quantiles import describe
from holdfast.operators.reshape import to_aliased_columns
from holdfast.runtime import materialize_small_table

MAX_GROUPS = 20_000

# Kernel density estimation bins values at 1/128 of a bandwidth and truncates the kernel at 8 bandwidths.
_BINS_PER_BANDWIDTH = 128
_KERNEL_RADIUS = 8


def histogram(
    values: DataFrame, keys: Sequence[str], bins: int, decimals: int = 2
) -> DataFrame:
    """Compute counts and densities for equal-width bins over each group's range, including empty bins.

    Values are scaled to integers at ``decimals`` precision, so a value exactly on an edge falls into the upper bin.
    """
    scale = 10**decimals
    scaled = values.filter("value IS NOT NULL").selectExpr(
        *keys, f"BIGINT(rint(value * {scale})) AS units"
    )
    padding = f"IF(min(units) = max(units), {scale // 2}, 0)"
    range_stats = scaled.groupBy(*keys).agg(
        *to_aliased_columns(
            low=f"min(units) - {padding}",
            span=f"max(units) - min(units) + 2 * {padding}",
            size="count(*)",
        )
    )
    ranges = materialize_small_table(range_stats, MAX_GROUPS, "histograms")
    counts = (
        scaled.join(broadcast(ranges), list(keys))
        .groupBy(
            *keys,
            expr(f"INT(least((units - low) * {bins} DIV span, {bins - 1})) AS bin_no"),
        )
        .agg(*to_aliased_columns(found="count(*)"))
    )
    all_bins = ranges.selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
    return all_bins.join(counts, [*keys, "bin_no"], "left").selectExpr(
        *keys,
        "bin_no",
        f"(low * {bins} + bin_no * span) / {bins * scale} AS lower_edge",
        f"(low * {bins} + (bin_no + 1) * span) / {bins * scale} AS upper_edge",
        "coalesce(found, 0) AS customers",
        f"customers / size / span * {bins * scale} AS density",
    )


def kernel_density(
    values: DataFrame, keys: Sequence[str], num_points: int = 1000
) -> DataFrame:
    """Compute a Gaussian KDE per group with Scott's bandwidth, on a grid padded by half the range on each side.

    Values are binned first and each bin contributes only to nearby grid points, so the cost after the scan does not
    grow with the row count. The approximation error stays well below 0.1% of the peak density.
    """
    non_null = values.filter("value IS NOT NULL").select(*keys, "value")
    grid_params = non_null.groupBy(*keys).agg(
        *to_aliased_columns(
            size="count(*)",
            start="min(value) - (max(value) - min(value)) / 2",
            step=f"2 * (max(value) - min(value)) / {num_points - 1}",
            bandwidth="stddev_samp(value) * pow(count(*), -0.2)",
        )
    )
    grids = broadcast(
        materialize_small_table(
            grid_params.filter("step > 0"), MAX_GROUPS, "density curves"
        )
    )
    binned = (
        non_null.join(grids, list(keys))
        .groupBy(
            *keys,
            expr(f"floor((value - start) / bandwidth * {_BINS_PER_BANDWIDTH}) AS pool"),
        )
        .agg(*to_aliased_columns(centre="avg(value)", weight="count(*)"))
    )
    first_point = f"INT(greatest(0, floor((centre - {_KERNEL_RADIUS} * bandwidth - start) / step)))"
    last_point = f"INT(least({num_points - 1}, ceil((centre + {_KERNEL_RADIUS} * bandwidth - start) / step)))"
    kernel = "exp(-pow((start + point_no * step - centre) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
    contributions = (
        binned.join(grids, list(keys))
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .selectExpr(
            *keys, "start", "step", "point_no", f"weight / size * {kernel} AS share"
        )
    )
    all_points = grids.selectExpr(
        *keys,
        "start",
        "step",
        f"explode(sequence(0, {num_points - 1})) AS point_no",
        "0D AS share",
    )
    return (
        contributions.unionByName(all_points)
        .groupBy(*keys, "point_no")
        .agg(
            *to_aliased_columns(
                value="max(start + point_no * step)", density="sum(share)"
            )
        )
    )


def box_plots(values: DataFrame, series_names: Sequence[str]) -> DataFrame:
    """Compute moments, exact quartiles, whiskers and outlier counts for each named, non-empty ``series``."""
    stats = (
        describe(values, series_names)
        .filter("n_values > 0")
        .drop("min_value", "max_value")
    )
    is_inlier = "value BETWEEN q25 - 1.5 * (q75 - q25) - 1e-9 AND q75 + 1.5 * (q75 - q25) + 1e-9"
    return (
        values.join(broadcast(stats), "series")
        .groupBy(*stats.columns)
        .agg(
            *to_aliased_columns(
                whisker_low=f"min(IF({is_inlier}, value, NULL))",
                whisker_high=f"max(IF({is_inlier}, value, NULL))",
                outliers=f"count_if(NOT ({is_inlier}))",
            )
        )
    )


def approx_profile(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max with approximate distinct count and quartiles in one mergeable aggregation.

    The quartiles have a rank error of at most 0.1%; the distinct count has a standard error of 0.4%.
    """
    stats = values.groupBy(*keys).agg(
        *to_aliased_columns(
            n_values="count(value)",
            min_value="min(value)",
            max_value="max(value)",
            distinct_values="hll_sketch_estimate(hll_sketch_agg(nvl2(value, xxhash64(value), NULL), 16))",
            quartiles="percentile_approx(value, array(0.25, 0.5, 0.75), 1000)",
        )
    )
    return stats.selectExpr(
        "* EXCEPT (quartiles)",
        "quartiles[0] AS q25",
        "quartiles[1] AS q50",
        "quartiles[2] AS q75",
    )
