"""Dataset splits and cross-validation folds with exact sizes.

Each split first computes a few cutoffs and then applies them as a row-level predicate, so the customers are never
shuffled and the result is deterministic for the same customers and seed. Random values have 53 bits; in the rare case
of a tie at a cutoff, both customers are assigned to the same split.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from holdfast.functions.draws import uniform
from holdfast.functions.sql import literal
from holdfast.operators.ordered import row_numbers
from holdfast.operators.quantiles import Histograms, to_decimal_fraction
from holdfast.operators.reshape import melt

SEED = 42


def split_train_test(
    customers: DataFrame, test_fraction: float = 0.2, seed: int = SEED
) -> DataFrame:
    """Add ``data_split``: ``test`` for a stratified random sample (size rounded up), otherwise ``train``."""
    if not 0 < test_fraction < 1:
        raise ValueError("The test share must lie between 0 and 1.")
    random_expr = uniform("hold_out", seed)
    histograms = Histograms(
        customers.selectExpr("STRING(churned) AS series", f"{random_expr} AS value")
    )
    class_counts = {label: series.count for label, series in histograms.series.items()}
    total_count = sum(class_counts.values())
    test_size = math.ceil(total_count * to_decimal_fraction(test_fraction))
    test_churn_count = round(
        Fraction(test_size * class_counts.get("1", 0), total_count or 1)
    )
    test_counts = {"0": test_size - test_churn_count, "1": test_churn_count}
    first_train_values = histograms.values_at(
        {
            label: [test_counts[label]]
            for label in class_counts
            if test_counts[label] < class_counts[label]
        }
    )
    cutoffs = {
        label: literal(
            first_train_values[label][test_counts[label]]
            if label in first_train_values
            else 1.0
        )
        for label in test_counts
    }
    return customers.selectExpr(
        "*",
        f"IF({random_expr} < IF(churned = 1, {cutoffs['1']}, {cutoffs['0']}), 'test', 'train') AS data_split",
    )


def assign_stratified_folds(
    customers: DataFrame,
    num_folds: int = 5,
    seed: int = SEED,
    columns: Sequence[str] = ("fold_no",),
    among: str = "true",
) -> DataFrame:
    """Add an independent zero-based fold assignment for each name in ``columns``.

    Fold sizes within a class differ by at most one. Rows that do not match the SQL condition ``among`` get null.
    """
    if num_folds == 1:
        return customers.selectExpr(
            "*", *(f"IF({among}, 0, NULL) AS {column}" for column in columns)
        )
    random_exprs = {column: uniform(column, seed) for column in columns}
    random_df = melt(customers.filter(among), random_exprs, "double", keep=["churned"])
    histograms = Histograms(
        random_df.selectExpr("concat(feature, churned) AS series", "value")
    )
    ranks = {
        name: [series.count * fold // num_folds for fold in range(1, num_folds)]
        for name, series in histograms.series.items()
    }
    cutoffs = histograms.values_at(ranks)

    def build_fold_sql(column: str, label: int) -> str:
        name = f"{column}{label}"
        return (
            " + ".join(
                f"INT({random_exprs[column]} >= {literal(cutoffs[name][rank])})"
                for rank in ranks.get(name, ())
            )
            or "0"
        )

    fold_exprs = (
        f"IF({among}, IF(churned = 1, {build_fold_sql(name, 1)}, {build_fold_sql(name, 0)}), NULL) AS {name}"
        for name in columns
    )
    return customers.selectExpr("*", *fold_exprs)


def split_by_tenure(customers: DataFrame, reference_fraction: float = 0.7) -> DataFrame:
    """Add ``period_name``: ``reference`` for the first ``reference_fraction`` of customers, otherwise ``current``.

    Customers are ordered by tenure (nulls last), then ID. Only the IDs tied at the cutoff tenure are ranked, and that
    ranking is distributed across tasks.
    """
    if not 0 <= reference_fraction < 1:
        raise ValueError("The reference share must be at least 0 and below 1.")
    tenure_expr = f"coalesce(DOUBLE(tenure), {literal(2.0**31)})"
    histograms = Histograms(
        customers.selectExpr("'tenure' AS series", f"{tenure_expr} AS value")
    )
    if not histograms.series:
        return customers.withColumn("period_name", lit("current"))
    reference_size = math.floor(
        histograms.series["tenure"].count * to_decimal_fraction(reference_fraction)
    )
    cutoff = histograms.values_at({"tenure": [reference_size]})["tenure"][
        reference_size
    ]
    below_cutoff_count = customers.filter(f"{tenure_expr} < {literal(cutoff)}").count()
    tied_df = row_numbers(
        customers.filter(f"{tenure_expr} = {literal(cutoff)}").select("customer_id"),
        "place",
        ["customer_id"],
    )
    first_current_id = (
        tied_df.filter(f"place = {reference_size - below_cutoff_count + 1}")
        .collect()[0]
        .customer_id
    )
    is_reference = f"{tenure_expr} < {literal(cutoff)} OR {tenure_expr} = {literal(cutoff)} AND customer_id < {literal(first_current_id)}"
    return customers.selectExpr(
        "*", f"IF({is_reference}, 'reference', 'current') AS period_name"
    )
