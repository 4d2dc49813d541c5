"""Reshaping helpers that let a single aggregation cover many columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.sql import literal


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert SQL expressions to aliased columns for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def melt(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    data_type: str,
    keep: Sequence[str] = (),
    names: tuple[str, str] = ("feature", "value"),
) -> DataFrame:
    """Unpivot ``columns`` into one (name, value) row per input row and column, casting values to ``data_type``.

    ``columns`` may also map names to SQL expressions.
    """
    exprs = columns if isinstance(columns, Mapping) else dict(zip(columns, columns))
    stack_args = ", ".join(
        f"{literal(name)}, CAST({expr} AS {data_type})" for name, expr in exprs.items()
    )
    return df.selectExpr(
        *keep, f"stack({len(exprs)}, {stack_args}) AS ({', '.join(names)})"
    )


def with_expensive_column(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column from a very large expression, such as an entire model, evaluating it efficiently and only once.

    Whole-stage codegen would put the expression into one Java method too large for the JIT compiler. The lambda
    excludes this projection from it, so Spark splits the code into short methods, which run several times faster.
    Passing the value through a generator stops predicate pushdown from copying the expression into downstream filters.
    """
    computed_df = df.selectExpr(
        "*", f"IF(exists(array(true), always -> always), {expression}, NULL) AS _costly"
    )
    return computed_df.selectExpr(
        "* EXCEPT (_costly)", f"explode(array(_costly)) AS {name}"
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], **aggregates: str
) -> DataFrame:
    """Join group-level aggregates onto each row. Unlike a window, this does not require a whole group in one task."""
    return df.join(df.groupBy(*keys).agg(*to_aliased_columns(**aggregates)), list(keys))
