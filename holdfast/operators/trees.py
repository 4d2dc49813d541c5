"""Load a boosted-tree model from a table of nodes and score customers with it."""

from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame

from holdfast.functions.sql import rounded_sort_key, literal
from holdfast.operators.reshape import with_expensive_column
from holdfast.runtime import collect_at_most
from holdfast.sources.tables import require_columns

MAX_NODES = 200_000


class Node(NamedTuple):
    """A tree node. Node k routes a row to child 2k if its split condition is true, and to 2k + 1 if false or null.

    The condition uses the feature column, unless ``operand`` provides a SQL expression derived from it.
    """

    node_kind: str
    feature: str
    threshold: float
    match_text: str
    leaf_value: float
    cover: float
    operand: str = ""

    @property
    def test(self) -> str:
        """The SQL split condition of an internal node."""
        if self.node_kind == "number":
            return f"{self.operand or self.feature} <= {literal(self.threshold)}"
        return f"CAST({self.feature} AS STRING) = {literal(self.match_text)}"


@dataclass(frozen=True)
class TreeModel:
    """A versioned tree ensemble. Each tree maps node numbers to nodes, with the root at 1."""

    version: int
    trees: tuple[dict[int, Node], ...]

    @classmethod
    def from_table(cls, nodes_df: DataFrame, version: int) -> "TreeModel":
        """Load a model version from a table with one row per node."""
        version_df = nodes_df.filter(f"model_version = {version:d}").select(
            "tree_no", "node_no", *Node._fields[:-1]
        )
        trees: dict[int, dict[int, Node]] = {}
        for tree_no, node_no, *node_fields in sorted(
            collect_at_most(version_df, MAX_NODES, "tree nodes")
        ):
            trees.setdefault(tree_no, {})[node_no] = Node(*node_fields)
        if not trees:
            raise LookupError(f"Model version {version} has no saved trees.")
        return cls(version, tuple(trees.values()))

    @cached_property
    def features(self) -> list[str]:
        """The sorted names of the features that the model splits on."""
        return sorted(
            {
                node.feature
                for tree in self.trees
                for node in tree.values()
                if node.node_kind != "leaf"
            }
        )

    def score(self, customers: DataFrame) -> DataFrame:
        """Add ``margin`` (log-odds) and ``churn_probability``. All trees are evaluated as one JVM expression."""
        require_columns(
            customers, self.features, f"The input of model version {self.version}"
        )
        margin_expr = _balanced_sum([_tree_to_sql(tree, 1) for tree in self.trees])
        # Round off floating-point error so that leaf values that cancel out give a probability of exactly 0.5.
        scored_df = with_expensive_column(
            customers, "margin", f"{rounded_sort_key(margin_expr, 13)} / 1e13"
        )
        return scored_df.selectExpr("*", "1 / (1 + exp(-margin)) AS churn_probability")


def _tree_to_sql(tree: dict[int, Node], node_no: int) -> str:
    node = tree[node_no]
    if node.node_kind == "leaf":
        return literal(node.leaf_value)
    return f"IF({node.test}, {_tree_to_sql(tree, 2 * node_no)}, {_tree_to_sql(tree, 2 * node_no + 1)})"


def _balanced_sum(terms: list[str]) -> str:
    middle = len(terms) // 2
    return (
        f"({_balanced_sum(terms[:middle])} + {_balanced_sum(terms[middle:])})"
        if middle
        else terms[0]
    )
