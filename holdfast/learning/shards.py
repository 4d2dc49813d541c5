"""Distributed passes over training data cached as one NumPy block per Spark partition.

Training makes many short passes that each aggregate one vector, which suits ``treeReduce`` on a cached RDD. The
blocks are built from a checkpoint, so losing an executor only requires re-reading its partitions.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark import RDD, SparkContext, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

from holdfast.learning.columns import Column, Columns

Result = TypeVar("Result")

# Smaller values are serialised into the task closure instead of being broadcast.
_BROADCAST_FROM_BYTES = 900_000

# Maximum number of partial results that one reduce task sums.
_FAN_IN = 16


@dataclass(frozen=True, eq=False)
class Shard:
    """The training rows of a single partition."""

    number: int
    columns: Columns
    labels: np.ndarray

    @cached_property
    def inputs(self) -> np.ndarray:
        return self.columns.matrix()


@contextmanager
def lent_to_tasks(
    context: SparkContext, value: Result
) -> Iterator[Callable[[], Result]]:
    """Yield a getter that tasks can call to load ``value``, such as a model, within the ``with`` block.

    Spark broadcasts large closures automatically but keeps their files, so tuning would fill the disk with models.
    """
    pickled = cloudpickle.dumps(value)
    if len(pickled) < _BROADCAST_FROM_BYTES:
        yield lambda: cloudpickle.loads(pickled)
        return
    broadcast, pickled = context.broadcast(pickled), None
    try:
        yield lambda: cloudpickle.loads(broadcast.value)
    finally:
        broadcast.destroy()


def cache_blocks(rows: DataFrame, width: int) -> RDD:
    """Cache each partition's ``features``, ``churned`` and ``fold_no`` as one compact columnar block."""

    def to_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [(np.zeros(0), np.zeros(0), np.zeros(0, int))]
        chunks += [(batch[0].flatten(), batch[1], batch[2]) for batch in batches]
        features, labels, folds = (np.concatenate(column) for column in zip(*chunks))
        columns = (*features.reshape(-1, width).T, labels, folds)
        yield pa.record_batch(
            {
                "block": [
                    pickle.dumps(
                        [tuple(Column.compact(column.copy())) for column in columns]
                    )
                ]
            }
        )

    blocks_df = rows.select("features", "churned", "fold_no").mapInArrow(
        to_block, "block binary"
    )
    empty_block = [(np.zeros(0), None)] * (width + 2)
    blocks_rdd = blocks_df.rdd.mapPartitions(
        lambda part: [pickle.loads(row.block) for row in part] or [empty_block]
    )
    return blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)


@dataclass(frozen=True)
class Examples:
    """Training set for one fit: the features at ``entries`` for rows outside the held-out fold, plus class counts."""

    rows: DataFrame
    blocks: RDD
    n_shards: int
    entries: list[int]
    without_fold: int
    retained: int
    churned: int

    @property
    def balancing_weight(self) -> float:
        """The positive (churned) class weight that gives both classes equal total weight."""
        return self.retained / self.churned if self.retained and self.churned else 1.0

    def from_shards(
        self, func: Callable[[Shard], Result], numbers: Sequence[int]
    ) -> list[Result]:
        """Apply ``func`` to the shards listed in ``numbers`` and collect the results. Other shards are not read."""
        with lent_to_tasks(self.blocks.context, func) as get_func:
            return self.blocks.context.runJob(
                self._worked(get_func), list, list(numbers)
            )

    @contextmanager
    def kept(self, func: Callable[[Shard], Result]) -> Iterator[RDD]:
        """Yield a lazy RDD of ``func`` applied to each shard, persisted on the executors within the ``with`` block."""
        results = self._worked(lambda: func).persist(StorageLevel.DISK_ONLY)
        try:
            yield results
        finally:
            results.unpersist()

    def add_up(self, func: Callable[[Shard], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to every shard and sum the results."""
        return Fits([self]).add_up(lambda shards: func(*shards))

    def add_up_remotely(
        self,
        func: Callable[[Shard], np.ndarray],
        finish: Callable[[np.ndarray], Result],
    ) -> Result:
        """Sum ``func`` over all shards and apply ``finish`` on an executor, so the sum never reaches the driver."""
        return Fits([self]).add_up_remotely(
            lambda shards: map(func, shards), lambda _, total: finish(total)
        )[0]

    def _worked(self, get_func: Callable[[], Callable[[Shard], Result]]) -> RDD:
        return Fits([self]).shards().map(lambda shards: get_func()(*shards))


@dataclass(frozen=True)
class Fits:
    """A group of fits, such as cross-validation folds, that share each pass over the same cached blocks.

    ``submit`` behaves like ``map`` but may run its calls concurrently.
    """

    each: Sequence[Examples]
    submit: Callable[[Callable, Iterable], Iterable] = map

    @property
    def blocks(self) -> RDD:
        return self.each[0].blocks

    @property
    def n_shards(self) -> int:
        return self.each[0].n_shards

    def apart(self, action: Callable[[int], Result]) -> list[Result]:
        """Call ``action`` with each fit's index, for Spark jobs that cannot be shared between fits."""
        return list(self.submit(action, range(len(self.each))))

    def shards(self) -> RDD:
        """Return an RDD with one list per block, containing each fit's training shard."""
        fit_specs = [
            (examples.entries, examples.without_fold) for examples in self.each
        ]

        def build_shards(
            partition_id: int, blocks: Iterable[list]
        ) -> list[list[Shard]]:
            (block,), shards = blocks, []
            *columns, labels, folds = map(Column._make, block)
            for feature_indices, held_out_fold in fit_specs:
                train_idx = np.flatnonzero(folds.expanded() != held_out_fold)
                inputs = Columns(
                    [
                        columns[feature].of_rows(train_idx)
                        for feature in feature_indices
                    ],
                    len(train_idx),
                )
                shards.append(
                    Shard(
                        partition_id,
                        inputs,
                        labels.of_rows(train_idx).expanded().astype(float),
                    )
                )
            return [shards]

        return self.blocks.mapPartitionsWithIndex(build_shards)

    def add_up(self, func: Callable[[list[Shard]], np.ndarray]) -> np.ndarray:
        """Apply ``func`` to each block's shards and sum the results."""
        with lent_to_tasks(self.blocks.context, func) as get_func:
            return (
                self.shards()
                .map(lambda shards: get_func()(shards))
                .treeReduce(np.add, depth=3)
            )

    def add_up_remotely(
        self,
        func: Callable[[list[Shard]], Iterable[np.ndarray]],
        finish: Callable[[int, np.ndarray], Result],
    ) -> list[Result]:
        """Sum by fit on the executors and collect ``finish(fit_index, total)``. ``func`` returns one array per fit."""
        with lent_to_tasks(self.blocks.context, (func, finish)) as get_funcs:

            def compute_partials(
                shards: list[Shard],
            ) -> Iterator[tuple[tuple[int, int], np.ndarray]]:
                return (
                    ((fit, shards[fit].number), array)
                    for fit, array in enumerate(get_funcs()[0](shards))
                )

            partials, n_partials = (
                self.shards().flatMap(compute_partials),
                self.blocks.getNumPartitions(),
            )
            while n_partials > 1:
                partials = _sum_arrays_by_fit(
                    partials,
                    len(self.each),
                    n_partials := math.ceil(n_partials / _FAN_IN),
                )
            return partials.map(
                lambda pair: get_funcs()[1](pair[0][0], pair[1])
            ).collect()


def _sum_arrays_by_fit(arrays: RDD, n_fits: int, n_partials: int) -> RDD:
    """Reduce arrays keyed by (fit, index) to ``n_partials`` partial sums per fit, in a deterministic order."""

    def sum_partition(index: int, records: Iterable[tuple]) -> list[tuple]:
        return (
            [(divmod(index, n_partials), sum(array for _, array in pairs))]
            if (pairs := sorted(records))
            else []
        )

    partitioned = arrays.partitionBy(
        n_fits * n_partials, lambda key: key[0] * n_partials + key[1] % n_partials
    )
    return partitioned.mapPartitionsWithIndex(sum_partition)
