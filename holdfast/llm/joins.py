"""Join helpers for nullable or skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from holdfast.runtime import create_local_dataframe


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on identically named columns using null-safe equality."""
    right_aliases = {key: f"_their_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
    counted_in: str | None = None,
) -> DataFrame:
    """Join ``left`` to ``right``, salting hot keys with a hash of ``spread_by`` to distribute them across tasks.

    Only the top N keys by count are collected, where N is twice the number of shuffle partitions. Any other key fills
    less than half of an average partition. Counts come from the ``counted_in`` column of ``right`` if given, and
    otherwise from an extra pass over ``left``. Null keys match each other.
    """
    spark = left.sparkSession
    n_top_keys = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Equal keys only have the same hash if they have the same type.
    right = right.withColumns(
        {key: col(key).cast(left.schema[key].dataType) for key in keys}
    )
    key_hash = xxhash64(*keys)
    counts = (
        right.select(*keys, col(counted_in).alias("count"))
        if counted_in
        else left.groupBy(*keys).count()
    )
    top_key_counts = (
        counts.select(key_hash, "count").orderBy(desc("count")).take(n_top_keys)
    )
    rows_per_salt = sum(count for _, count in top_key_counts) // n_top_keys + 1
    salt_counts = {
        key: -(-count // rows_per_salt)
        for key, count in top_key_counts
        if count > rows_per_salt
    }
    if not salt_counts:
        return join_null_safe(left, right, keys, how)

    hot_keys = broadcast(
        create_local_dataframe(spark, salt_counts.items(), "_hot_key long, _salts int")
    )
    left, right = (
        side.join(hot_keys, key_hash == col("_hot_key"), "left")
        for side in (left, right)
    )
    n_salts = coalesce("_salts", lit(1))
    left = left.withColumn("_salt", pmod(F.hash(spread_by), n_salts)).drop(
        "_hot_key", "_salts"
    )
    right = right.withColumn("_salt", explode(sequence(lit(0), n_salts - 1))).drop(
        "_hot_key", "_salts"
    )
    return join_null_safe(left, right, [*keys, "_salt"], how).drop("_salt")
