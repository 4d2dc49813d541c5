"""Convert test statistics to p-values."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from holdfast.runtime import collect_at_most, create_local_dataframe

SIGNIFICANCE_LEVEL = 0.05
MAX_TESTS = 200_000


def zero_tiny_p_value(p_value: float | None) -> float | None:
    """Return the p-value, or 0 if it is below 1e-9, where its digits are no longer meaningful."""
    return 0.0 if p_value is not None and p_value < 1e-9 else p_value


def with_p_value(
    tests_df: DataFrame,
    survival_fn: Callable[[float, int], float],
    statistic_col: str,
    dof_col: str,
) -> DataFrame:
    """Add ``p_value`` to a DataFrame with one row per test (e.g. per feature). A null statistic yields null."""
    rows = (
        (
            *row,
            (
                None
                if row[statistic_col] is None
                else zero_tiny_p_value(survival_fn(row[statistic_col], row[dof_col]))
            ),
        )
        for row in collect_at_most(tests_df, MAX_TESTS, "tests")
    )
    return create_local_dataframe(
        tests_df.sparkSession,
        rows,
        StructType([*tests_df.schema, StructField("p_value", DoubleType())]),
    )
