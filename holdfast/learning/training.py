"""Training sets, fitting and cross-validation."""

import math
import threading
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr

from holdfast.functions.sql import array_of
from holdfast.learning.large_trees import LargeTrees
from holdfast.learning.learners import Learner
from holdfast.learning.predictors import Predictor
from holdfast.learning.shards import Examples, Fits, cache_blocks, lent_to_tasks
from holdfast.learning.stages import GUESS_DRAW, PredictorModel, coalesce_batches
from holdfast.operators import metrics
from holdfast.operators.encoding import CustomerEncoder, CustomerEncoderModel
from holdfast.operators.reshape import to_aliased_columns, union_all
from holdfast.operators.splits import SEED, assign_stratified_folds, split_train_test
from holdfast.runtime import in_parallel, materialize, run_concurrently

FOLDS = 5

# Sentinel fold that matches no rows, so holding it out trains on the full dataset.
NO_FOLD = -1

# Approximate maximum rows per shard, which bounds task memory and tree size. No single shard holds all rows.
ROWS_PER_SHARD = 50_000
MIN_SHARDS = 2

# Number of most frequent categories encoded per column. Rarer categories are treated as unseen.
MODEL_LEVELS = 64

# Limit concurrent cross-validations, since each retains all of its fold models until scoring finishes.
_running_validations = threading.BoundedSemaphore(4)


@dataclass(frozen=True, eq=False)
class TrainingSet:
    """Checkpointed training rows in stratified folds, and the subset of ``features`` available to models."""

    rows: DataFrame
    blocks: RDD
    n_shards: int
    names: tuple[str, ...]
    used: tuple[str, ...]
    sizes: dict[tuple[int, int], int]

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        feature_names: Sequence[str],
        encoder: Transformer | None = None,
        rows_per_shard: int = ROWS_PER_SHARD,
    ) -> "TrainingSet":
        """Build a training set from rows with ``customer_id``, ``churned``, ``fold_no`` and ``features``.

        ``features`` may be omitted if ``encoder`` adds it. Rows are hash-partitioned into shards by id, so a model
        depends on the customers and its seed, but not on the input file layout or the cluster.
        """
        sizes = {
            (fold, label): size
            for fold, label, size in customers.groupBy("fold_no", "churned")
            .count()
            .collect()
        }
        if not (total := sum(sizes.values())):
            raise ValueError("There are no customers to train on.")
        n_shards = max(math.ceil(total / rows_per_shard), MIN_SHARDS)
        encoded = encoder.transform(customers) if encoder else customers
        sharded = encoded.select(
            "customer_id", "churned", "fold_no", "features"
        ).repartition(n_shards, "customer_id")
        rows = materialize(sharded.sortWithinPartitions("customer_id"))
        return cls(
            rows,
            cache_blocks(rows, len(feature_names)),
            n_shards,
            tuple(feature_names),
            tuple(feature_names),
            sizes,
        )

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def folds(self) -> list[int]:
        return sorted({fold for fold, _ in self.sizes})

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    def using(self, feature_names: Sequence[str]) -> "TrainingSet":
        """Return a training set with the same rows and folds, restricted to the given features."""
        return replace(self, used=tuple(feature_names))

    def examples(self, without_fold: int = NO_FOLD) -> Examples:
        """Return the training examples, optionally holding out one fold."""
        n_retained, n_churned = (
            sum(
                size
                for (fold, label), size in self.sizes.items()
                if label == target_label and fold != without_fold
            )
            for target_label in (0, 1)
        )
        feature_indices = [self.names.index(name) for name in self.used]
        return Examples(
            self.rows,
            self.blocks,
            self.n_shards,
            feature_indices,
            without_fold,
            n_retained,
            n_churned,
        )

    def fits(self, held_out_folds: Sequence[int]) -> Fits:
        """Prepare one fit per held-out fold."""
        return Fits(
            [self.examples(fold) for fold in held_out_folds],
            partial(in_parallel, self.spark),
        )

    def fit(self, learner: Learner) -> PipelineModel:
        """Train on all rows and return a model that scores encoded rows."""
        return self.as_model(learner.train(self.examples()))

    def as_model(self, predictor: Predictor) -> PipelineModel:
        """Wrap a predictor fitted on this training set in a model that scores encoded rows."""
        return PipelineModel([PredictorModel(predictor, self.examples().entries)])


@dataclass(frozen=True)
class Split:
    """A train/test split of customers, with an encoder fitted on the training data only."""

    customers: DataFrame
    encoder: CustomerEncoderModel
    training: TrainingSet

    @classmethod
    def of(
        cls,
        customers: DataFrame,
        test_fraction: float = 0.2,
        seed: int = SEED,
        folds: int = FOLDS,
    ) -> "Split":
        """Split typed customer rows, fit the encoder, and build the training set."""
        split_df = materialize(split_train_test(customers, test_fraction, seed))
        return cls(
            split_df,
            *encode_for_training(split_df.filter("data_split = 'train'"), folds, seed),
        )

    @cached_property
    def test(self) -> DataFrame:
        """The encoded test customers."""
        held_out = self.encoder.transform(self.customers.filter("data_split = 'test'"))
        return materialize(held_out.select("customer_id", "churned", "features"))

    def with_encoder(self, model: PipelineModel) -> PipelineModel:
        """Prepend the encoder so the model can score raw customer rows."""
        return PipelineModel([self.encoder, *model.stages])


def encode_for_training(
    customers: DataFrame, folds: int, seed: int = SEED
) -> tuple[CustomerEncoderModel, TrainingSet]:
    """Fit an encoder on the customers and return it with the encoded training set."""
    encoder, with_folds = run_concurrently(
        customers.sparkSession,
        lambda: CustomerEncoder(MODEL_LEVELS).fit(customers),
        lambda: assign_stratified_folds(customers, folds, seed),
    )
    return encoder, TrainingSet.of(with_folds, encoder.names, encoder)


def predict_scores(
    model: PipelineModel, encoded: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return predicted probabilities as ``score``, checkpointed to keep the model out of downstream query plans."""
    return materialize(
        model.transform(encoded).selectExpr(
            *extra_cols, "customer_id", "churned", "churn_probability AS score"
        )
    )


def group_by_shared_fit(
    candidates: Sequence[tuple[TrainingSet, Learner]],
) -> dict[tuple[TrainingSet, Learner], list[Learner]]:
    """Group learners that use the same training set and differ only in model size."""
    groups = {}
    for data, learner in candidates:
        groups.setdefault(
            (data, replace(learner, **dict.fromkeys(learner.nested, 0))), []
        ).append(learner)
    return groups


def predict_out_of_fold(
    candidates: Sequence[tuple[TrainingSet, Learner]],
) -> list[DataFrame]:
    """Return one DataFrame per candidate with the out-of-fold ``score`` of every training customer.

    Candidates that differ only in model size share their fits.
    """
    groups = group_by_shared_fit(candidates)
    group_scores = in_parallel(
        candidates[0][0].spark, lambda key: _cross_validate(key[0], groups[key]), groups
    )
    scores = {
        (data, learner): df.selectExpr(
            "fold_no", "customer_id", "churned", f"scores[{index}] AS score"
        )
        for ((data, _), learners), df in zip(groups.items(), group_scores)
        for index, learner in enumerate(learners)
    }
    return [scores[candidate] for candidate in candidates]


def validate_and_refit(
    data: TrainingSet, learner: Learner
) -> tuple[DataFrame, PipelineModel]:
    """Return out-of-fold scores and a model refitted on all rows. The refit shares data passes with the fold fits."""
    with _running_validations:
        *fold_predictors, refitted = learner.train_each(
            data.fits([*data.folds, NO_FOLD])
        )
        scores = _score_by_fold(data, [learner], learner, fold_predictors)
    return scores.selectExpr("* EXCEPT (scores)", "scores[0] AS score"), data.as_model(
        refitted
    )


def _cross_validate(data: TrainingSet, learners: Sequence[Learner]) -> DataFrame:
    """Compute out-of-fold ``scores`` for nested models, using one fit per fold and a single scoring pass."""
    largest = replace(
        learners[0],
        **{
            name: max(getattr(learner, name) for learner in learners)
            for name in learners[0].nested
        },
    )
    with _running_validations:
        return _score_by_fold(
            data, learners, largest, largest.train_each(data.fits(data.folds))
        )


def _score_by_fold(
    data: TrainingSet,
    learners: Sequence[Learner],
    largest: Learner,
    fold_predictors: Sequence[Predictor],
) -> DataFrame:
    """Compute each row's out-of-fold ``scores`` with every learner's submodel, then release the fold models."""
    small_models = dict(zip(data.folds, fold_predictors))
    feature_indices = data.examples().entries
    large_models = {
        fold: small_models.pop(fold)
        for fold in data.folds
        if isinstance(small_models[fold], LargeTrees)
    }
    features_expr = (
        "features"
        if data.used == data.names
        else array_of((f"features[{i}]" for i in feature_indices), "double")
    )

    def score_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        predictors = fetch_small_models() | large_models
        for inputs, fold_numbers, draws in coalesce_batches(batches, slice(None)):
            scores = np.empty((len(inputs), len(learners)))
            for fold, predictor in predictors.items():
                fold_mask = fold_numbers == fold
                held_out = inputs[fold_mask], draws[fold_mask]
                for index, learner in enumerate(learners):
                    submodel = (
                        predictor if learner == largest else learner.part_of(predictor)
                    )
                    scores[fold_mask, index] = submodel.probabilities(*held_out)
            yield pa.ListArray.from_arrays(
                np.arange(0, scores.size + 1, len(learners), np.int32), scores.ravel()
            )

    try:
        with lent_to_tasks(data.blocks.context, small_models) as fetch_small_models:
            scores = arrow_udf(score_batches, "array<double>")(
                expr(features_expr), "fold_no", expr(GUESS_DRAW)
            )
            return materialize(
                data.rows.select(
                    "fold_no", "customer_id", "churned", scores.alias("scores")
                )
            )
    finally:
        for predictor in large_models.values():
            predictor.release()


def mean_auc(scores: DataFrame) -> list[float]:
    """Return each ``candidate``'s mean ROC-AUC across folds. A single-class fold counts as 0.5."""
    return _fold_means(
        metrics.compute_ranking_metrics(scores, ["candidate", "fold_no"]),
        "coalesce(roc_auc, 0.5)",
    )


def mean_f1(scores: DataFrame) -> list[float]:
    """Return each ``candidate``'s mean macro F1 across folds at the default threshold."""
    return _fold_means(
        metrics.compute_confusion_matrix(scores, ["candidate", "fold_no"]),
        metrics.METRIC_EXPRS["f1_macro"],
    )


def best_thresholds(
    scores: DataFrame, grid: metrics.ThresholdGrid = metrics.PERCENT_GRID
) -> list[float]:
    """Return the lowest threshold that maximizes macro F1 for each ``candidate``."""
    best = metrics.sweep_f1_thresholds(scores, ["candidate"], grid).filter("is_best")
    return [
        threshold
        for _, threshold in sorted(best.select("candidate", "threshold").collect())
    ]


def union_candidate_scores(scores: Sequence[DataFrame]) -> DataFrame:
    """Union the scores, tagged by ``candidate`` index, so a single aggregation can evaluate all candidates."""
    return union_all(
        [df.selectExpr(f"{index} AS candidate", "*") for index, df in enumerate(scores)]
    )


def _fold_means(folds: DataFrame, metric_expr: str) -> list[float]:
    return [
        mean
        for _, mean in sorted(
            folds.groupBy("candidate")
            .agg(*to_aliased_columns(mean=f"avg({metric_expr})"))
            .collect()
        )
    ]
