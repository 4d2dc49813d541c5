"""Score Shapley coalitions with a stored tree model, without generating a row per coalition.

A coalition combines the features of two customers. Each split condition reads one feature, so its outcome is that of
the customer who supplies the feature. The outcomes of a group of conditions form a bitmask that indexes a lookup table
of leaf values.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from holdfast.functions.sql import array_of
from holdfast.operators.reshape import with_expensive_column
from holdfast.operators.trees import Node, TreeModel

# Maximum number of split conditions per lookup table, and of lookup tables per task.
TESTS_PER_TABLE = 12
MAX_TABLES = 1_000


@dataclass(frozen=True)
class LeafTables:
    """A tree model's leaves, grouped into lookup tables.

    For each group, ``tests`` maps split conditions to features and ``leaves`` holds leaf values and decision paths.
    """

    tests: list[dict[str, str]]
    leaves: list[list[tuple[float, list[tuple[str, bool]]]]]

    @classmethod
    def of(cls, model: TreeModel) -> "LeafTables | None":
        """Group the model's leaves into tables, or return None if the model is too deep or too large."""
        tests, leaves = [{}], [[]]
        for value, path in (
            leaf for tree in model.trees for leaf in _iter_leaf_paths(tree, 1, [])
        ):
            path_tests = {node.test: node.feature for node, _ in path}
            if len(tests[-1] | path_tests) > TESTS_PER_TABLE:
                tests.append({})
                leaves.append([])
            tests[-1] |= path_tests
            leaves[-1].append((value, [(node.test, passed) for node, passed in path]))
        return (
            cls(tests, leaves)
            if len(tests) <= MAX_TABLES and max(map(len, tests)) <= TESTS_PER_TABLE
            else None
        )

    def walk(
        self,
        customers: DataFrame,
        baselines: DataFrame,
        features: Sequence[str],
        resolution: float,
    ) -> DataFrame:
        """Sum each feature's marginal contributions per customer over a small set of ``baselines``.

        Each baseline's features are replaced with the customer's in the order given by its ``turns`` column. The
        ``sums`` output column holds totals over all permutations, in integer multiples of ``resolution``: the change in
        probability for each feature, followed by the baseline probability.
        """
        permutations = [
            (np.argsort(row.turns), row.outcomes)
            for row in self._with_outcomes(baselines).collect()
        ]
        tests, leaves = self.tests, self.leaves
        feature_masks = [
            [
                sum(
                    1 << bit
                    for bit, name in enumerate(group_tests.values())
                    if name == feature
                )
                for group_tests in tests
            ]
            for feature in features
        ]

        def build_lookup_table(group: int) -> np.ndarray:
            outcomes = np.arange(1 << len(tests[group]))
            test_results = {
                test: outcomes >> bit & 1 for bit, test in enumerate(tests[group])
            }
            table = np.zeros(len(outcomes))
            for value, path in leaves[group]:
                table += value * np.all(
                    [test_results[test] == passed for test, passed in path], axis=0
                )
            return table

        def to_scaled_probability(margins: np.ndarray) -> np.ndarray:
            return np.trunc(
                1 / (1 + np.exp(np.rint(margins * -1e13) / 1e13)) / resolution
            )

        @arrow_udf("array<long>")
        def sum_contributions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            tables = [build_lookup_table(group) for group in range(len(tests))]
            for batch in batches:
                outcomes = (
                    batch.flatten()
                    .to_numpy()
                    .reshape(-1, len(tables))
                    .T.astype(np.intp, order="C")
                )
                totals = np.zeros((len(features) + 1, len(batch)), np.int64)
                for order, baseline in permutations:
                    values = [
                        table[outcome] for table, outcome in zip(tables, baseline)
                    ]
                    masks = [0] * len(tables)
                    margins = np.full(len(batch), sum(values))
                    totals[-1] += (
                        prob_before := to_scaled_probability(margins)
                    ).astype(np.int64)
                    for feature_idx in order:
                        for group in np.flatnonzero(feature_masks[feature_idx]):
                            masks[group] |= feature_masks[feature_idx][group]
                            updated = tables[group][
                                baseline[group] & ~masks[group] :
                            ].take(outcomes[group] & masks[group])
                            margins += updated - values[group]
                            values[group] = updated
                        prob_after = to_scaled_probability(margins)
                        totals[feature_idx] += (prob_after - prob_before).astype(
                            np.int64
                        )
                        prob_before = prob_after
                yield pa.ListArray.from_arrays(
                    np.arange(0, totals.size + 1, len(totals), np.int32),
                    totals.T.ravel(),
                )

        return self._with_outcomes(customers).select(
            "customer_id", sum_contributions("outcomes").alias("sums")
        )

    def _with_outcomes(self, customers: DataFrame) -> DataFrame:
        mask_exprs = (
            " + ".join(f"IF({test}, {1 << bit}, 0)" for bit, test in enumerate(group))
            for group in self.tests
        )
        return with_expensive_column(
            customers, "outcomes", array_of(expr or "0" for expr in mask_exprs)
        )


def _iter_leaf_paths(
    tree: dict[int, Node], number: int, path: list[tuple[Node, bool]]
) -> Iterator[tuple[float, list]]:
    """Yield the value and decision path of each leaf under node ``number``. A path lists (node, outcome) pairs."""
    if (node := tree[number]).node_kind == "leaf":
        yield node.leaf_value, path
    else:
        yield from _iter_leaf_paths(tree, 2 * number, [*path, (node, True)])
        yield from _iter_leaf_paths(tree, 2 * number + 1, [*path, (node, False)])
