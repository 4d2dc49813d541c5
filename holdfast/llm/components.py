"""Connected components by local contraction (Lacki, Mirrokni and Wlodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, xxhash64

from holdfast.llm.joins import salted_join
from holdfast.runtime import materialize

# A single task can process this many edges in about 100 MB of memory.
LINKS_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK, level: int = 0
) -> DataFrame:
    """Map each ``node`` in the edge list (``a``, ``b``) to ``root``, the smallest node in its component.

    Self-loops are ignored. Each level contracts nodes that share a minimum-hash neighbour, shrinking the graph by a
    constant factor. Once at most ``edges_per_task`` edges remain, a single task computes their components.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    if edges.count() <= edges_per_task:
        return materialize(
            edges.coalesce(1).mapInArrow(_local_components, "node long, root long")
        )

    groups = _neighbour_groups(edges, level)
    for endpoint, other_endpoint in ("ab", "ba"):
        edges = salted_join(
            edges,
            groups.withColumnRenamed("node", endpoint),
            [endpoint],
            spread_by=other_endpoint,
        )
        edges = materialize(
            edges.select(col("group").alias(endpoint), other_endpoint).distinct()
        )
    roots = connected_components(edges, edges_per_task, level + 1).withColumnRenamed(
        "node", "group"
    )
    with_roots = salted_join(groups, roots, ["group"], spread_by="node", how="left")
    return materialize(
        with_roots.select("node", coalesce("root", "group").alias("root"))
    )


def _neighbour_groups(edges: DataFrame, level: int) -> DataFrame:
    """Group nodes by the minimum-hash node in their closed neighbourhood, labelling each group by its smallest node."""
    neighbours = edges.selectExpr("explode(array(a, b)) AS node", "a", "b").selectExpr(
        "node", "explode(array(a, b)) AS near"
    )
    min_neighbours = materialize(
        neighbours.groupBy("node").agg(
            min_by("near", xxhash64(lit(level), "near")).alias("choice")
        )
    )
    labels = materialize(
        min_neighbours.groupBy("choice").agg(
            F.min("node").alias("group"), count("*").alias("size")
        )
    )
    labelled = salted_join(
        min_neighbours, labels, ["choice"], spread_by="node", counted_in="size"
    )
    return materialize(labelled.select("node", "group"))


def _local_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack((batch["a"].to_numpy(), batch["b"].to_numpy())) for batch in batches
    ]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
    left, right = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        roots_differ = parent[left] != parent[right]
        left = parent[left[roots_differ]]
        right = parent[right[roots_differ]]
    yield pa.record_batch({"node": nodes, "root": nodes[parent]})
