"""Feature attributions in log-odds for the served model, either a stored tree model or any trained model family."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import array_of, literal
from holdfast.learning.nodes import heap_numbers
from holdfast.learning.predictors import Network, Trees
from holdfast.operators.attribution import Explained
from holdfast.operators.encoding import CustomerEncoderModel, FeatureEntry
from holdfast.operators.features import engineer_features
from holdfast.operators.permutations import explain_by_permutations
from holdfast.operators.reshape import with_expensive_column
from holdfast.operators.trees import Node, TreeModel
from holdfast.sources.registry import TrainedModel

# A model input as (feature vector index, feature entry).
Input = tuple[int, FeatureEntry]


def explain(
    customers: DataFrame,
    model: TreeModel | TrainedModel,
    background: DataFrame | None = None,
) -> Explained:
    """Compute additive attributions of each customer's margin: exact for tree and linear models, otherwise sampled.

    Samples come from ``background``, which defaults to ``customers``. For a trained model, all entries derived from the
    same source column, such as its one-hot levels, are grouped into one feature.
    """
    if isinstance(model, TreeModel):
        return Explained.by_trees(customers, model)
    encoder, stage, *extra_stages = model.fitted.stages
    if isinstance(encoder, CustomerEncoderModel) and not extra_stages:
        entries = encoder.entries
        predictor = stage.predictor
        encoded = engineer_features(encoder.transform(customers))
        inputs = [(index, entries[index]) for index in stage.entries]
        if isinstance(predictor, Trees):
            explained = Explained.by_trees(
                encoded, _build_tree_model(predictor, inputs)
            )
            return explained if predictor.boosted else explained.in_log_odds()
        if isinstance(predictor, Network) and len(predictor.sizes) == 2:
            return _explain_linear(encoded, predictor, inputs)
    background = customers if background is None else background
    return explain_by_permutations(customers, background, model.score).in_log_odds()


def _explain_linear(
    encoded: DataFrame, regression: Network, inputs: Sequence[Input]
) -> Explained:
    """Compute linear attributions as weight * (value - training mean), summed per source column."""
    terms, (*weights, base_value) = {}, regression.table["weight"].tolist()
    for (index, entry), weight in zip(inputs, weights):
        term = f"{literal(weight)} * (features[{index}] - {literal(entry.average)})"
        terms.setdefault(entry.source_column, []).append(term)
        base_value += weight * entry.average
    attributions = array_of(" + ".join(terms[column]) for column in sorted(terms))
    return Explained(
        with_expensive_column(encoded, "attributions", attributions),
        sorted(terms),
        base_value,
    )


def _build_tree_model(predictor: Trees, inputs: Sequence[Input]) -> TreeModel:
    trees: dict[int, dict[int, Node]] = {}
    tree_weight = 1 if predictor.boosted else 1 / len(set(predictor.table["tree"]))
    for node_id, row in zip(
        heap_numbers(predictor.table).tolist(), predictor.table.tolist()
    ):
        tree_id, _, feature, threshold, left, value, cover = row
        index, entry = inputs[feature]
        split = Node(
            "number",
            entry.source_column,
            threshold,
            "",
            0.0,
            cover,
            f"features[{index}]",
        )
        trees.setdefault(tree_id, {})[node_id] = (
            split if left else Node("leaf", "", 0.0, "", tree_weight * value, cover)
        )
    return TreeModel(0, tuple(trees.values()))
