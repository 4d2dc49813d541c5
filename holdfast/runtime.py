"""Spark runtime helpers: the shared checkpoint directory, materialization, bounded collects and concurrent actions."""

import tempfile
import threading
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 12

_checkpoint_setup_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors reach, named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.split("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="holdfast-"))
    return configured_dir or sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work. Large inputs are not shuffled."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a DataFrame, raising ``ValueError`` instead of truncating if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} {description}, but found more.")
    return rows


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows. Uses Arrow to keep Python workers out of downstream plans."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def materialize_small_table(df: DataFrame, limit: int, description: str) -> DataFrame:
    """Materialize a DataFrame of at most ``limit`` rows on the driver for cheap reuse and safe broadcasting."""
    return create_local_dataframe(
        df.sparkSession, collect_at_most(df, limit, description), df.schema
    )


def broadcast_if_small(df: DataFrame, limit: int = 200_000) -> DataFrame:
    """Hint a broadcast join if the DataFrame has at most ``limit`` rows, and a sort-merge join otherwise."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        return df.hint("merge")
    return create_local_dataframe(df.sparkSession, rows, df.schema).hint("broadcast")


def in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run an independent Spark ``action`` for each item in a thread pool and return the results in input order."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently and return the results in argument order."""
    return in_parallel(spark, lambda action: action(), actions)
