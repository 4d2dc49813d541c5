"""Tree models with up to millions of nodes, kept out of driver memory and decompressed by tasks one part at a time."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, SparkContext

from holdfast.learning.nodes import NODE_DTYPE, split_gains
from holdfast.learning.predictors import Trees


class Packed(NamedTuple):
    """A batch of complete trees, compressed per column. Feature ``gains`` are empty until leaf statistics are set."""

    first_tree: int
    size: int
    gains: np.ndarray
    columns: list[bytes] | Broadcast

    @classmethod
    def of(cls, nodes: np.ndarray) -> "Packed":
        columns = [
            pa.compress(nodes[name].copy(), "zstd", asbytes=True)
            for name in NODE_DTYPE.names
        ]
        gains = split_gains(nodes, 0) if nodes["cover"].any() else np.zeros(0)
        return cls(int(nodes["tree"][0]), len(nodes), gains, columns)

    def shared(self, sc: SparkContext) -> "Packed":
        """Return a copy backed by a broadcast variable, which Spark spills to disk under memory pressure."""
        return self._replace(columns=sc.broadcast(self.columns))

    def nodes(self) -> np.ndarray:
        """Decompress and return the node table."""
        nodes = np.empty(self.size, NODE_DTYPE)
        for name, column in zip(
            NODE_DTYPE.names,
            self.columns if isinstance(self.columns, list) else self.columns.value,
        ):
            nodes[name] = np.frombuffer(
                pa.decompress(column, nodes[name].nbytes, "zstd"), NODE_DTYPE[name]
            )
        return nodes


class LargeTrees(Trees):
    """A tree ensemble stored as broadcast parts. ``limits`` truncates it to a maximum (depth, number of trees)."""

    def __init__(
        self,
        broadcast_parts: Iterable[Packed],
        boosted: bool,
        limits: tuple[int, int] | None = None,
    ):
        self.shared = list(broadcast_parts)
        self._boosted = boosted
        self.limits = limits

    @property
    def boosted(self) -> bool:
        return self._boosted

    @property
    def table(self) -> np.ndarray:
        """The full node table, materialised in memory."""
        return np.concatenate(list(self.parts()))

    def parts(self) -> Iterator[np.ndarray]:
        return map(self.part, range(len(self.shared)))

    def part(self, index: int) -> np.ndarray:
        """Return the node table of one part, with ``limits`` applied."""
        trees = Trees(self.shared[index].nodes(), self.boosted)
        return (trees.cut(*self.limits) if self.limits else trees).table

    def cut(self, depth: int, n_trees: int) -> "LargeTrees":
        limits = tuple(map(min, (depth, n_trees), self.limits or (depth, n_trees)))
        return LargeTrees(
            (part for part in self.shared if part.first_tree < n_trees),
            self.boosted,
            limits,
        )

    def importances(self, n_features: int) -> np.ndarray:
        if self.limits:
            return super().importances(n_features)
        gains = sum(
            np.pad(part.gains, (0, n_features - len(part.gains)))
            for part in self.shared
        )
        return gains / (gains.sum() or 1)

    def release(self) -> None:
        for part in self.shared:
            part.columns.destroy()
