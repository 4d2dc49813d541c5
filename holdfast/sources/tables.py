"""Schema-validated readers for the input tables, stored in a single directory as ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from holdfast.functions.text import plain_decimal
from holdfast.functions.weeks import week_start
from holdfast.schema import TABLE_SCHEMAS, to_ddl
from holdfast.sources.store import exists


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any required columns missing from ``df``."""
    actual_columns = set(df.columns)
    if missing := [name for name in columns if name not in actual_columns]:
        raise ValueError(f"{description} lacks the column(s) {', '.join(missing)}.")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its columns and data types against the declared schema."""
    expected_schema = TABLE_SCHEMAS[name]
    path = f"{data_dir}/{name}.parquet"
    if not exists(spark, path):
        raise FileNotFoundError(
            f"The input table {name} is missing: nothing is at {path}."
        )
    df = spark.read.parquet(path)
    require_columns(df, expected_schema, f"Table {name}")
    actual_schema = dict(df.dtypes)
    if type_mismatches := [
        f"{column} is {actual_schema[column]}, not {dtype}"
        for column, dtype in expected_schema.items()
        if actual_schema[column] != dtype
    ]:
        raise ValueError(f"In table {name}, {'; '.join(type_mismatches)}.")
    return (
        df
        if list(actual_schema) == list(expected_schema)
        else df.select(*expected_schema)
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream using its declared schema."""
    reader = spark.readStream.schema(to_ddl(TABLE_SCHEMAS[name]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream requires a directory or a glob. The braces make this a glob, which also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def cast_customers(raw_df: DataFrame) -> DataFrame:
    """Cast ``total_charges`` to a number and, if ``churn`` is present, add the 0/1 label ``churned``."""
    typed_columns = {"total_charges": expr(plain_decimal("total_charges"))}
    if "churn" in raw_df.columns:
        typed_columns["churned"] = expr("CAST(churn <=> 'Yes' AS INT)")
    return raw_df.withColumns(typed_columns)


def read_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``subscribers`` table and cast its columns for analysis."""
    return cast_customers(read_table(spark, data_dir, "subscribers"))


def read_weekly_feed(
    spark: SparkSession, data_dir: str, columns: Iterable[str]
) -> DataFrame:
    """Read the deduplicated weekly feed with ``record_id``, ``week_start`` and the requested typed columns.

    Redelivered records are exact duplicates, so a hash-based ``distinct`` removes them without a sort.
    """
    feed_df = cast_customers(read_table(spark, data_dir, "weekly_feed"))
    return feed_df.selectExpr(
        "record_id", f"{week_start('observed_at')} AS week_start", *columns
    ).distinct()
