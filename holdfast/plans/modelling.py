"""Model and ensemble training, hyperparameter tuning and feature selection."""

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.draws import uniform
from holdfast.functions.sql import array_of, literal
from holdfast.learning import ensembles, selection
from holdfast.learning.benchmark import feature_importance, held_out_quality
from holdfast.learning.categorical import LevelStatistics, boost_until_stalled
from holdfast.learning.ensembles import Member
from holdfast.learning.explaining import explain
from holdfast.learning.learners import (
    BalancedForest,
    BoostedTrees,
    Learner,
    Logistic,
    NeuralNet,
    RandomForest,
)
from holdfast.learning.nodes import heap_numbers
from holdfast.learning.search import BOOSTING_RANGES, GRIDS, Space, best_of, search
from holdfast.learning.training import (
    FOLDS,
    MODEL_LEVELS,
    Split,
    TrainingSet,
    best_thresholds,
    encode_for_training,
    union_candidate_scores,
    predict_scores,
)
from holdfast.learning.trial_log import TrialLog
from holdfast.operators import metrics
from holdfast.operators.encoding import CustomerEncoder
from holdfast.operators.relevance import entry_information
from holdfast.operators.reshape import union_all
from holdfast.operators.splits import SEED, assign_stratified_folds, split_train_test
from holdfast.runtime import (
    in_parallel,
    create_local_dataframe,
    materialize,
    ensure_min_partitions,
    run_concurrently,
)
from holdfast.schema import FEATURES, to_ddl
from holdfast.sources.artifacts import save_artifact
from holdfast.sources.feature_sets import store_feature_set
from holdfast.sources.registry import TrainedModel
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers

AVERAGED_SEEDS = (42, 123, 456, 789, 2024)

_HYPERPARAMETER_TYPES = {
    "n_trees": "int",
    "max_depth": "int",
    "learning_rate": "double",
    "row_share": "double",
    "churn_weight": "int",
}


def baseline_predictions(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Generate a random baseline prediction for every customer, using the training churn rate as the prior."""
    customers = split_train_test(
        read_customers(spark, data_dir).select("customer_id", "churned"), seed=seed
    )
    (prior,) = (
        customers.filter("data_split = 'train'")
        .selectExpr("coalesce(avg(churned), 0)")
        .first()
    )
    return customers.selectExpr(
        "*",
        f"{literal(prior)} AS churn_prior",
        f"INT({uniform('guess', seed)} < churn_prior) AS guess",
    )


def random_forest_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = RandomForest(),
) -> DataFrame:
    """Train and save a class-weighted random forest, and score every customer."""
    return _train_and_score(spark, data_dir, output_dir, learner)


def boosted_trees_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Train and save gradient-boosted trees with the churn class upweighted, and score every customer."""
    return _train_and_score(spark, data_dir, output_dir, learner)


def regularised_boosting_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = 300,
    max_depth: int = 4,
    learning_rate: float = 0.05,
    column_share: float = 0.7,
    min_child_weight: float = 5.0,
) -> DataFrame:
    """Train and save boosted trees on all customers, regularised by column subsampling and a minimum child weight.

    Returns one row per node. Tree 0 holds the initial log-odds, and the root of every other tree lists the features
    sampled for that tree.
    """
    params = {
        "n_trees": n_trees,
        "max_depth": max_depth,
        "learning_rate": learning_rate,
    }
    learner = BoostedTrees(
        **params,
        column_share=column_share,
        min_child_weight=min_child_weight,
        row_share=1.0,
        churn_weight=1,
    )
    encoder, train_set = encode_for_training(read_customers(spark, data_dir), folds=1)
    model = learner.restrained(
        train_set.examples(), learner.train(train_set.examples())
    )
    pipeline = PipelineModel([encoder, *train_set.as_model(model).stages])
    save_artifact(
        spark, pipeline, Output(spark, output_dir).path("model"), learner.settings
    )
    rows = []
    for node_no, node in zip(heap_numbers(model.table).tolist(), model.table.tolist()):
        tree_no, _, feature_idx, threshold, left_child, value, cover = node
        is_root = tree_no > 0 and node_no == 1
        sampled_features = (
            [
                train_set.names[idx]
                for idx in learner.drawn_inputs(tree_no, len(train_set.names))
            ]
            if is_root
            else None
        )
        split_or_leaf = (
            (train_set.names[feature_idx], threshold, None)
            if left_child
            else (None, None, value)
        )
        rows.append((tree_no, node_no, sampled_features, *split_or_leaf, cover))
    return create_local_dataframe(
        spark,
        rows,
        "tree_no int, node_no int, drawn_features array<string>,"
        " feature string, threshold double, leaf_value double, child_weight double",
    )


def categorical_boosting_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = BoostedTrees(n_trees=1000, max_depth=6, row_share=1.0),
    patience: int = 50,
) -> DataFrame:
    """Train boosted trees on raw features, with target-encoded categoricals and early stopping on validation ROC-AUC.

    Writes and returns the learning curve, and saves the model at its best iteration.
    """
    customers = split_train_test(read_customers(spark, data_dir), seed=learner.seed)
    train_val_df = materialize(
        split_train_test(
            customers.filter("data_split = 'train'").drop("data_split"),
            seed=learner.seed,
        )
    )
    train_df = train_val_df.filter("data_split = 'train'")
    target_encoder = LevelStatistics.of(train_df)
    val_df, test_df = (
        materialize(
            target_encoder.transform(holdout_df).select(
                "customer_id", "churned", "features"
            )
        )
        for holdout_df in (
            train_val_df.filter("data_split = 'test'"),
            customers.filter("data_split = 'test'"),
        )
    )
    train_set = TrainingSet.of(
        assign_stratified_folds(target_encoder.for_training(train_df), 1), FEATURES
    )
    curve, best_step, full_model = boost_until_stalled(
        learner, train_set.examples(), val_df, patience
    )

    best_learner = replace(learner, n_trees=best_step.round_no)
    output = Output(spark, output_dir)
    model = train_set.as_model(best_learner.part_of(full_model))
    save_artifact(
        spark,
        PipelineModel([target_encoder, *model.stages]),
        output.path("model"),
        best_learner.settings,
    )
    test_auc = (
        metrics.compute_ranking_metrics(predict_scores(model, test_df), [])
        .first()
        .roc_auc
    )
    row_counts = val_df.count(), test_df.count()
    rows = (
        (
            step.round_no,
            *row_counts,
            *step[1:],
            step is best_step,
            test_auc if step is best_step else None,
        )
        for step in curve
    )
    schema = (
        "round_no int, validation_rows bigint, test_rows bigint,"
        " train_loss double, validation_auc double, is_best boolean, test_auc double"
    )
    return output.publish("learning_curve", create_local_dataframe(spark, rows, schema))


def neural_net_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = NeuralNet(),
) -> DataFrame:
    """Train and save a feed-forward network with early stopping, and score every customer."""
    return _train_and_score(spark, data_dir, output_dir, learner)


def balanced_forest_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = BalancedForest(),
) -> DataFrame:
    """Train and save a random forest on class-balanced samples to improve churn recall, and score every customer."""
    return _train_and_score(spark, data_dir, output_dir, learner)


def logistic_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Train and save a logistic regression, and score every customer."""
    return _train_and_score(spark, data_dir, output_dir, learner)


def forest_feature_importance(
    spark: SparkSession, data_dir: str, learner: Learner = RandomForest(), top: int = 15
) -> DataFrame:
    """Rank encoded features by their importance in a random forest trained on all customers."""
    _, train_set = encode_for_training(read_customers(spark, data_dir), folds=1)
    return feature_importance(
        spark, train_set.fit(learner), train_set.names
    ).selectExpr("*", f"importance_rank <= {top} AS is_top")


def trained_model_attribution_importance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = BoostedTrees(),
) -> DataFrame:
    """Train and save a model, and rank its raw and engineered features by their mean absolute Shapley value."""
    return explain(*_train_and_save(spark, data_dir, output_dir, learner)).importance()


def logistic_attributions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    learner: Learner = Logistic(),
) -> DataFrame:
    """Train and save a logistic regression, and decompose each customer's log-odds into feature attributions."""
    return explain(*_train_and_save(spark, data_dir, output_dir, learner)).long_form(
        "customer_id"
    )


def out_of_fold_predictions(
    spark: SparkSession, data_dir: str, learner: Learner = BoostedTrees()
) -> DataFrame:
    """Compute out-of-fold scores, refitting the encoder and model per fold, and use them to tune the threshold."""
    customers = assign_stratified_folds(
        read_customers(spark, data_dir), FOLDS, learner.seed
    )

    def score_fold(fold: int) -> DataFrame:
        train_df = customers.filter(f"fold_no <> {fold}")
        encoder = CustomerEncoder(MODEL_LEVELS).fit(train_df)
        train_set = TrainingSet.of(train_df, encoder.names, encoder)
        model = train_set.fit(learner)
        train_set.blocks.unpersist()
        return predict_scores(
            model, encoder.transform(customers.filter(f"fold_no = {fold}")), "fold_no"
        )

    scores = union_all(in_parallel(spark, score_fold, range(FOLDS)))
    (threshold,) = best_thresholds(union_candidate_scores([scores]))
    return scores.selectExpr(
        "customer_id",
        "churned",
        "fold_no",
        "score AS oof_probability",
        f"{literal(threshold)} AS oof_threshold",
    )


def random_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 20,
    space: Space = GRIDS["boosted_trees"],
    seed: int = SEED,
) -> DataFrame:
    """Tune boosted trees by cross-validated random search; write the trials, and refit, evaluate and save the best."""
    return _tune_boosting(
        spark, data_dir, output_dir, trials, space, seed, guided=False
    )


def adaptive_settings_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trials: int = 50,
    space: Space = BOOSTING_RANGES,
    seed: int = SEED,
) -> DataFrame:
    """Tune boosted trees adaptively from earlier results; write the trials, and refit, evaluate and save the best."""
    return _tune_boosting(spark, data_dir, output_dir, trials, space, seed, guided=True)


def stacked_ensemble(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Learner = BoostedTrees(),
    forest: Learner = RandomForest(),
) -> DataFrame:
    """Stack boosted trees and a forest with a logistic meta-model fit on out-of-fold scores; save them as one model."""
    split = Split.of(read_customers(spark, data_dir))
    learners = {
        "boosted_probability": boosting,
        "forest_probability": forest,
    }
    members = dict(zip(learners, _train_ensemble_members(split, learners.values())))
    train_set, test_df = ensembles.stacking_inputs(members)
    meta_model = train_set.fit(Logistic())
    params = {
        name: learner.settings
        for name, learner in {**learners, "combiner": Logistic()}.items()
    }
    model = split.with_encoder(ensembles.stacked_model(members, meta_model))
    save_artifact(spark, model, Output(spark, output_dir).path("model"), params)
    split_dfs = {"train": train_set.rows, "test": test_df}
    meta_features = union_all(
        [
            df.selectExpr(*test_df.columns, f"'{split_name}' AS data_split")
            for split_name, df in split_dfs.items()
        ]
    )
    scored = meta_model.transform(meta_features)
    member_score_exprs = (
        f"features[{idx}] AS {name}" for idx, name in enumerate(members)
    )
    return scored.selectExpr(
        "customer_id", "churned", "data_split", *member_score_exprs, "churn_probability"
    )


def ensemble_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Learner = BoostedTrees(),
    network: Learner = NeuralNet(),
    balanced_forest: Learner = BalancedForest(),
    forest: Learner = RandomForest(),
    seeds: tuple[int, ...] = AVERAGED_SEEDS,
) -> DataFrame:
    """Compare individual models with seed averaging, stacking and blending; write the results and blend weights."""
    split = Split.of(read_customers(spark, data_dir))
    learners = [
        network,
        balanced_forest,
        forest,
        *(replace(boosting, seed=seed) for seed in seeds),
    ]
    neural_net, balanced_rf, weighted_rf, *boosted_models = _train_ensemble_members(
        split, learners
    )
    base_models = {
        "boosted_trees": boosted_models[0],
        "seed_average": ensembles.average(boosted_models),
        "neural_net": neural_net,
        "balanced_forest": balanced_rf,
    }
    stacked, (blended, blend_result) = run_concurrently(
        spark,
        lambda: ensembles.stack(
            {"boosted_trees": boosted_models[0], "random_forest": weighted_rf}
        ),
        lambda: ensembles.blend(list(base_models.values())),
    )
    candidates = {**base_models, "stack": stacked, "blend": blended}
    comparison = (
        held_out_quality(list(candidates.values()), metrics.FINE_GRID)
        .selectExpr(
            f"{array_of(map(literal, candidates))}[candidate] AS model_name", "*"
        )
        .select(
            "model_name",
            "test_rows",
            "oof_threshold",
            "test_roc_auc",
            "test_f1_macro",
            "test_f1_churn",
        )
        .selectExpr(
            "*",
            "row_number() OVER (ORDER BY test_roc_auc DESC, model_name) AS auc_rank",
        )
    )
    weights = create_local_dataframe(
        spark,
        zip(base_models, blend_result.weights),
        "model_name string, weight double",
    )
    output = Output(spark, output_dir)
    output.publish("blend_weights", weights)
    return output.publish("comparison", comparison)


def hill_climbing_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_features: int = selection.CLIMBING_LIMIT,
    learner: Learner = selection.CLIMBING_FOREST,
) -> DataFrame:
    """Try each encoded feature once, highest MI first; save those that improve CV macro F1 as ``hill_climbing``."""
    _, train_set = encode_for_training(
        read_customers(spark, data_dir), selection.CLIMBING_FOLDS
    )
    ranked_features = sorted(
        entry_information(train_set.rows, list(train_set.names)).collect(),
        key=lambda row: row.mi_rank,
    )
    trials = selection.climb(
        train_set, [row.feature for row in ranked_features], learner, max_features
    )
    store_feature_set(
        Output(spark, output_dir),
        "hill_climbing",
        [trial.feature for trial in trials if trial.accepted],
    )
    return create_local_dataframe(
        spark,
        (
            (row.mi_rank, row.feature, row.mi_nats, trial.cv_f1_macro, trial.accepted)
            for row, trial in zip(ranked_features, trials)
        ),
        "try_no int, feature string, mi_nats double, cv_f1_macro double, accepted boolean",
    )


def greedy_forward_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_features: int | None = None,
    learner: Learner = selection.SELECTING_TREES,
) -> DataFrame:
    """Select raw features by greedy forward selection on cross-validated AUC, and write the selection history."""
    score_feature_sets = selection.scored_by(learner, read_customers(spark, data_dir))
    steps, (baseline_auc,) = run_concurrently(
        spark,
        lambda: selection.add_greedily(score_feature_sets, max_features),
        lambda: score_feature_sets([FEATURES]),
    )
    history = create_local_dataframe(
        spark,
        ((step_no, *step, baseline_auc) for step_no, step in enumerate(steps, 1)),
        "step_no int, feature string, gain double, cv_auc double, baseline_auc double",
    )
    return Output(spark, output_dir).publish("selection_history", history)


def _train_ensemble_members(split: Split, learners: Iterable[Learner]) -> list[Member]:
    return in_parallel(
        split.training.spark,
        partial(Member.train, split.training, split.test),
        learners,
    )


def _train_and_save(
    spark: SparkSession, data_dir: str, output_dir: str | None, learner: Learner
) -> tuple[DataFrame, TrainedModel]:
    """Fit and save a model on the training split; return all customers, labelled by split, and the model."""
    split = Split.of(read_customers(spark, data_dir), seed=learner.seed, folds=1)
    path = Output(spark, output_dir).path("model")
    pipeline = split.with_encoder(split.training.fit(learner))
    save_artifact(spark, pipeline, path, learner.settings)
    return ensure_min_partitions(split.customers), TrainedModel(0, path, pipeline)


def _train_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None, learner: Learner
) -> DataFrame:
    customers, model = _train_and_save(spark, data_dir, output_dir, learner)
    return model.score(customers).select(
        "customer_id", "churned", "data_split", "churn_probability"
    )


def _tune_boosting(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    count: int,
    space: Space,
    seed: int,
    guided: bool,
) -> DataFrame:
    split = Split.of(read_customers(spark, data_dir), seed=seed)
    output = Output(spark, output_dir)
    trial_log = TrialLog(output, split.customers) if output_dir else None
    trials = search(split.training, space, count, seed, guided, trial_log)
    best_trial = best_of(trials)
    model = split.training.fit(best_trial.learner)
    test_auc, _ = run_concurrently(
        spark,
        lambda: metrics.compute_ranking_metrics(predict_scores(model, split.test), [])
        .first()
        .roc_auc,
        lambda: save_artifact(
            spark,
            split.with_encoder(model),
            output.path("model"),
            best_trial.learner.settings,
        ),
    )
    rows = []
    for trial_no, trial in enumerate(trials, 1):
        param_values = map(trial.learner.settings.get, _HYPERPARAMETER_TYPES)
        rows.append(
            (
                trial_no,
                *param_values,
                trial.cv_auc,
                trial is best_trial,
                test_auc if trial is best_trial else None,
            )
        )
    schema = f"trial_no int, {to_ddl(_HYPERPARAMETER_TYPES)}, cv_auc double, is_best boolean, test_auc double"
    return output.publish("trials", create_local_dataframe(spark, rows, schema))
