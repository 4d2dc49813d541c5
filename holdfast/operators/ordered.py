"""Ranking, running totals and latest-record deduplication for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, spark_partition_id

from holdfast.operators.reshape import to_aliased_columns
from holdfast.runtime import broadcast_if_small, materialize

# Maximum number of rows to rank in a single task.
SMALL_TOP_N_THRESHOLD = 100_000


class RangePartitionedFrame:
    """A DataFrame that is range-partitioned once and reused for running totals over any grouping.

    ``rows`` has one range partition per task.
    """

    def __init__(self, df: DataFrame, partition_by: Sequence[Column | str]):
        # Checkpoint to fix the sampled range boundaries, so subtotals and running sums use the same partitions.
        self._pinned = materialize(
            df.repartitionByRange(*partition_by).withColumn(
                "_slice", spark_partition_id()
            )
        )
        self._count = self._pinned.rdd.getNumPartitions()
        if self._count <= 1:
            self.rows = self._pinned.coalesce(1)
        else:
            self.rows = self._pinned.repartitionById(self._count, col("_slice"))

    def with_totals(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str],
        amounts: Sequence[str],
        group_by: Sequence[str],
    ) -> DataFrame:
        """Add running and group totals to ``df``, as described in ``with_running_totals``.

        ``df`` must derive from ``self.rows`` and retain every row that has an amount. Within a group, ``order_by``
        must be consistent with the range partitioning order.
        """
        keys = ["_slice", *group_by]
        running_window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        if self._count <= 1:
            sums = {
                f"{amount}_running": F.sum(amount).over(running_window)
                for amount in amounts
            }
            sums |= {
                f"{amount}_total": F.sum(amount).over(Window.partitionBy(*keys))
                for amount in amounts
            }
            return df.withColumns(sums)

        group_window = Window.partitionBy(*group_by)
        preceding_window = group_window.orderBy("_slice").rowsBetween(
            Window.unboundedPreceding, -1
        )
        subtotals = self._pinned.groupBy(*keys).agg(
            *(F.sum(amount).alias(amount) for amount in amounts)
        )
        offsets = subtotals.select(
            *keys,
            *(
                coalesce(F.sum(amount).over(preceding_window), lit(0)).alias(
                    f"{amount}_running"
                )
                for amount in amounts
            ),
            *(
                F.sum(amount).over(group_window).alias(f"{amount}_total")
                for amount in amounts
            ),
        )
        sums = {
            f"{amount}_running": col(f"{amount}_running")
            + F.sum(amount).over(running_window)
            for amount in amounts
        }
        return df.join(broadcast_if_small(offsets), keys).withColumns(sums)


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amounts: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<amount>_running`` (including the current row) and ``<amount>_total`` (per group) for each amount.

    A plain window would process each group in a single task. Instead, rows are range-partitioned, each partition is
    summed independently, and only the subtotals are combined. ``order_by`` must be unique within a group, and the
    grouping columns must not be null.
    """
    partitioned = RangePartitionedFrame(df, [*group_by, *order_by])
    return partitioned.with_totals(partitioned.rows, order_by, amounts, group_by).drop(
        "_slice"
    )


def row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size."""
    numbered = with_running_totals(
        df.withColumn("_row", lit(1)), order_by, ["_row"], group_by
    )
    return numbered.withColumnRenamed("_row_running", output_col).drop(
        "_row", "_row_total"
    )


def rank_top_n(
    df: DataFrame, output_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1.

    A small ``n`` avoids a full sort, and a large ``n`` is ranked across range partitions.
    """
    if n <= SMALL_TOP_N_THRESHOLD:
        return (
            df.orderBy(*order_by)
            .limit(n)
            .withColumn(output_col, row_number().over(Window.orderBy(*order_by)))
        )
    return row_numbers(df, output_col, order_by).filter(col(output_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the row with the highest ``order_by`` values for each key. Nulls sort lowest.

    Partial aggregation reduces a hot key to one row per task before the shuffle. Columns named in ``aggregates`` are
    aggregated over all rows of the key instead of taken from the latest row.
    """
    struct_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by, *aggregates)),
    ]
    latest = df.groupBy(*keys).agg(
        *to_aliased_columns(
            newest=f"max(struct({', '.join(struct_cols)}))", **aggregates
        )
    )
    return latest.selectExpr(
        *(f"newest.{name}" if name in struct_cols else name for name in df.columns)
    )
