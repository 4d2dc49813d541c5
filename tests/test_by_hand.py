"""Check the SQL-specified jobs against reference implementations of their metrics in plain Python or pandas."""

import math
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, product

import numpy as np
import pandas as pd
import pytest
from holdfast.plans import (
    evaluation,
    exploration,
    information,
    mistakes,
    retention,
    run_history,
    scoring,
)
from holdfast.plans.preparation import numeric_bins, tenure_split
from holdfast.schema import (
    CATEGORICAL_FEATURES,
    CUSTOMER_COLUMNS,
    FEATURES,
    NUMERIC_FEATURES,
    TEST_METRICS,
)
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.store import Output
from holdfast.streaming.requests import policy_request_stream
from tests.support import assert_same_rows, macro_f1, read_rows, roc_auc
from tests.test_serving import (
    reference_greedy_selection,
    compute_conditional_expectation,
)

RUN_KEY_COLUMNS = ["model_name", "repeat_no"]


def assert_columns_match(df, columns: str, expected) -> None:
    expected_rows = (
        [None if pd.isna(value) else np.asarray(value).item() for value in row]
        for row in expected
    )
    assert_same_rows(df.select(*columns.split()).collect(), expected_rows)


def table(data_dir: str, name: str) -> pd.DataFrame:
    pdf = pd.DataFrame(read_rows(data_dir, name), dtype=object).drop_duplicates()
    if "churn" not in pdf:
        return pdf.infer_objects()
    total_charges = pdf.total_charges.str.extract(r"^ *(-?[0-9]+(?:\.[0-9]+)?) *$")[0]
    return pdf.assign(
        total_charges=total_charges, churned=1 * (pdf.churn == "Yes")
    ).astype(dict.fromkeys(NUMERIC_FEATURES, float))


def in_cents(amount: float) -> float:
    return float(Decimal(f"{amount:.9f}").quantize(Decimal("0.01"), ROUND_HALF_UP))


def compute_confusion_counts(labels: pd.Series, predictions: pd.Series) -> list[int]:
    return [
        ((labels == label) & (predictions == pred)).sum()
        for label, pred in ((1, 1), (0, 1), (1, 0), (0, 0))
    ]


def rank_eligible_offers(
    customer, probability: float, offers: list[dict]
) -> list[tuple]:
    """Return (policy, segment, cost, ROI, benefit) per eligible offer by descending ROI, or one no_action entry."""
    segment = ("low", "medium", "high")[(probability > 0.3) + (probability > 0.6)]
    charge, eligible = customer.monthly_charges, []
    for offer in sorted(offers, key=lambda offer: offer["list_order"]):
        in_range = offer["min_tenure"] <= customer.tenure <= offer["max_tenure"]
        if in_range and segment in offer["target_segments"] and not math.isnan(charge):
            discount = charge * offer["cost_value"] * offer["cost_months"]
            cost = offer["fixed_cost"] if offer["cost_type"] == "fixed" else discount
            benefit = (
                24 * charge * min(1, 1 - probability + offer["retention_boost"]) - cost
            )
            amounts = cost, benefit - 24 * charge * (1 - probability), benefit
            eligible.append((offer["policy_id"], segment, *map(in_cents, amounts)))
    return sorted(eligible, key=lambda offer: -offer[3]) or [
        ("no_action", segment, None, 0.0, None)
    ]


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    model = ModelRegistry(spark, small_dir).load()

    def score_table(name: str) -> pd.DataFrame:
        pdf = table(small_dir, name)
        margins = np.array(
            [
                sum(
                    compute_conditional_expectation(tree, 1, row, FEATURES)
                    for tree in model.trees
                )
                for row in pdf.to_dict("records")
            ]
        )
        return pdf.assign(margin=margins, p=1 / (1 + np.exp(-margins)))

    return score_table


@pytest.fixture(scope="module")
def customers(scored, small_dir):
    latest = (
        table(small_dir, "score_log")
        .dropna()
        .sort_values(["scored_at", "score_id"])
        .groupby("customer_id")
        .last()
    )
    pdf = scored("subscribers").join(latest.prediction, on="customer_id")
    segments = np.array([["TN", "FP"], ["FN", "TP"]])[
        pdf.churned, 1 * (pdf.prediction >= 0.5)
    ]
    return pdf.assign(segment=np.where(pdf.prediction.isna(), None, segments))


def test_exploration_matches_reference(spark, small_dir, tmp_path, customers):
    exploration.eda_report(spark, small_dir, str(tmp_path))
    output = Output(spark, str(tmp_path))
    groups = customers.groupby(["contract", "churned"])
    ltv = [
        (contract, len(group), group.monthly_charges.mean() * group.tenure.mean())
        for (contract, _), group in groups
    ]
    tenures = customers.dropna(subset="tenure").groupby("churned").tenure
    curves = [
        (churned, int(months), (group > months).mean())
        for churned, group in tenures
        for months in set(group)
    ]
    charges = (
        customers.dropna(subset="monthly_charges").groupby("churned").monthly_charges
    )
    bars = [
        (churned, *bar)
        for churned, group in charges
        for bar in enumerate(np.histogram(group, 40, density=True)[0])
    ]
    for job, name, columns, expected in (
        (
            exploration.ltv_by_contract,
            "lifetime_value",
            "contract customers estimated_ltv",
            ltv,
        ),
        (
            exploration.tenure_survival,
            "tenure_curves",
            "churned tenure share_remaining",
            curves,
        ),
        (
            exploration.charges_histogram,
            "charges_histogram",
            "churned bin_no density",
            bars,
        ),
    ):
        assert_columns_match(job(spark, small_dir), columns, expected)
        assert_columns_match(output.table(name).read(), columns, expected)

    churn_rates = [
        (name, str(level), 100 * group.mean())
        for name in CATEGORICAL_FEATURES
        for level, group in customers.groupby(name).churned
    ]
    assert_columns_match(
        exploration.churn_rate_by_level(spark, small_dir),
        "feature level_text churn_pct",
        churn_rates,
    )
    null_counts = customers[list(CUSTOMER_COLUMNS)].isna().sum()
    assert_columns_match(
        exploration.missing_value_counts(spark, small_dir),
        "column_name missing_rows",
        null_counts[null_counts > 0].items(),
    )
    summaries = [
        (name, customers[name].count(), *customers[name].describe()[1:])
        for name in NUMERIC_FEATURES
    ]
    assert_columns_match(exploration.numeric_summary(spark, small_dir), "*", summaries)


def test_cramers_v_matches_reference(spark, small_dir, customers):
    levels = customers[list(CATEGORICAL_FEATURES)].assign(churn=customers.churned)
    expected = []
    for feature_a, feature_b in product(levels, repeat=2):
        observed = pd.crosstab(levels[feature_a], levels[feature_b]).to_numpy()
        n = observed.sum()
        dof = np.array(observed.shape) - 1
        expected_freq = np.outer(observed.sum(1), observed.sum(0)) / observed.sum()
        chi_square = (
            (abs(observed - expected_freq) - 0.5 * (observed.shape == (2, 2))).clip(0)
            ** 2
            / expected_freq
        ).sum()
        corrected_v_squared = max(0, chi_square / n - dof.prod() / (n - 1)) / min(
            dof - dof**2 / (n - 1)
        )
        expected.append(
            (feature_a, feature_b, n, chi_square, math.sqrt(corrected_v_squared))
        )
    assert_columns_match(exploration.cramers_v_matrix(spark, small_dir), "*", expected)


def test_entropy_and_mutual_information_match_reference(spark, small_dir, customers):
    levels = {
        name: list(customers[name]) for name in (*CATEGORICAL_FEATURES, "churned")
    }
    bins = []
    for name in NUMERIC_FEATURES:
        imputed = customers[name].fillna(customers[name].median()).round(9)
        edges = {
            edge
            for edge in imputed.quantile(np.arange(1, 10) / 10).round(9)
            if imputed.min() < edge < imputed.max()
        }
        levels[name] = [sum(value >= edge for edge in edges) for value in imputed]
        bins += [(name, *bin_count) for bin_count in Counter(levels[name]).items()]

    def entropy(*names: str) -> float:
        probabilities = np.array(
            [*Counter(zip(*map(levels.get, names))).values()]
        ) / len(customers)
        return -probabilities @ np.log2(probabilities)

    def target_mi(*names: str) -> float:
        return entropy(*names) + entropy("churned") - entropy(*names, "churned")

    pairs = list(combinations(sorted(FEATURES), 2))
    ranked_features = sorted(FEATURES, key=target_mi, reverse=True)
    assert_columns_match(
        numeric_bins(spark, small_dir).where("strategy = 'quantile'"),
        "feature bin_no customers",
        bins,
    )
    cell_counts = [
        (a, b, count)
        for a, b in pairs
        for count in Counter(zip(levels[a], levels[b])).values()
    ]
    assert_columns_match(
        information.pair_contingency_counts(spark, small_dir),
        "feature_a feature_b customers",
        cell_counts,
    )
    entropies = [
        (
            a,
            b,
            entropy(a, b),
            entropy(a, b) - entropy(b),
            entropy(a, b) - entropy(a),
            entropy(a) + entropy(b) - entropy(a, b),
        )
        for a, b in pairs
    ]
    assert_columns_match(
        information.feature_pair_entropies(spark, small_dir), "*", entropies
    )
    conditional_mi = [
        (a, b, target_mi(a, b) - target_mi(b) * (a != b))
        for a, b in product(ranked_features[:10], repeat=2)
    ]
    assert_columns_match(
        information.conditional_mi_matrix(spark, small_dir), "*", conditional_mi
    )
    interactions = [
        (a, b, (target_mi(a, b) - target_mi(a) - target_mi(b)) * (a != b))
        for a, b in product(ranked_features[:8], repeat=2)
    ]
    assert_columns_match(
        information.interaction_matrix(spark, small_dir),
        "feature_a feature_b interaction_bits",
        interactions,
    )


def test_evaluation_matches_reference(spark, awkward_dir, tmp_path):
    scores = table(awkward_dir, "candidate_scores")
    splits = {
        key: (group.y_true, group.y_proba)
        for key, group in scores.dropna().groupby([*RUN_KEY_COLUMNS, "data_split"])
    }
    oof, test = (
        {key[:2]: group for key, group in splits.items() if key[2] == split}
        for split in ("oof", "test")
    )
    ranking = [
        (
            *key,
            roc_auc(y, p) if y.nunique() == 2 else None,
            pd.Series([y[p >= threshold].mean() for threshold in p[y == 1]]).mean(),
        )
        for key, (y, p) in splits.items()
    ]
    assert_columns_match(
        evaluation.ranking_metrics(spark, awkward_dir),
        "model_name repeat_no data_split roc_auc average_precision",
        ranking,
    )
    counts = [
        (*key, *compute_confusion_counts(y, p >= 0.5)) for key, (y, p) in splits.items()
    ]
    assert_columns_match(
        evaluation.confusion_matrices(spark, awkward_dir),
        "model_name repeat_no data_split tp fp fn tn",
        counts,
    )
    curve_points = [
        (
            *run,
            threshold,
            *compute_confusion_counts(y, p >= threshold)[:2],
            y[p >= threshold].mean(),
        )
        for run, (y, p) in test.items()
        for threshold in set(p)
    ]
    assert_columns_match(
        evaluation.roc_pr_curves(spark, awkward_dir),
        "model_name repeat_no threshold tp fp flag_precision",
        curve_points,
    )
    sweep = {
        (*run, pct): macro_f1(y, p, pct / 100)
        for run, (y, p) in oof.items()
        for pct in range(5, 96)
    }
    sweep_rows = [(*key, score) for key, score in sweep.items()]
    assert_columns_match(
        evaluation.threshold_sweep(spark, awkward_dir),
        "model_name repeat_no threshold_pct f1_macro",
        sweep_rows,
    )
    profits = [
        (*run, step, (215 * y - 15)[p >= (11 + 2 * step) / 220].sum())
        for run, (y, p) in test.items()
        for step in range(100)
    ]
    assert_columns_match(
        evaluation.profit_curve(spark, awkward_dir),
        "model_name repeat_no step_no profit",
        profits,
    )

    tuned_thresholds = {
        run: max(range(5, 96), key=lambda pct: round(sweep[*run, pct], 12)) / 100
        for run in oof.keys() & test.keys()
    }
    comparison_df = evaluation.tuned_threshold_comparison(spark, awkward_dir).where(
        "metric = 'f1_macro'"
    )
    assert_columns_match(
        comparison_df,
        "model_name repeat_no tuned_threshold at_tuned",
        [
            (*run, threshold, macro_f1(*test[run], threshold))
            for run, threshold in tuned_thresholds.items()
        ],
    )
    report_df = evaluation.classification_report(
        spark, awkward_dir, str(tmp_path)
    ).where("class_name = 'macro_avg'")
    macro_metrics = [
        (*run, macro_f1(y, p, 0.5), (y == (p >= 0.5)).mean())
        for run, (y, p) in test.items()
    ]
    assert_columns_match(report_df, "model_name repeat_no f1 accuracy", macro_metrics)
    saved_df = (
        Output(spark, str(tmp_path)).table("classification_reports", "json").read()
    )
    assert_columns_match(
        saved_df, "model_name repeat_no classes.macro_avg.f1 accuracy", macro_metrics
    )
    repeated_scores = scores.groupby("model_name").filter(
        lambda group: group.repeat_no.nunique() > 1
    )
    averages = [
        (*key, group.count(), group.mean())
        for key, group in repeated_scores.groupby(["model_name", "customer_id"]).y_proba
    ]
    assert_columns_match(
        evaluation.repeat_averaged_scores(spark, awkward_dir),
        "model_name customer_id n_scores mean_probability",
        averages,
    )


def test_run_history_matches_reference(spark, awkward_dir, tmp_path):
    runs = table(awkward_dir, "benchmark_runs")
    group_columns = ["experiment_id", "feature_set"]
    summary = [
        (*key, metric, group[metric].count(), group[metric].mean(), group[metric].std())
        for key, group in runs.groupby([*group_columns, "model_name"])
        for metric in ("n_features", *TEST_METRICS)
    ]
    assert_columns_match(
        run_history.benchmark_summary(spark, awkward_dir, str(tmp_path)).drop(
            "model_rank"
        ),
        "*",
        summary,
    )
    saved_df = (
        Output(spark, str(tmp_path))
        .table("summary", "csv")
        .read()
        .selectExpr("metric", "DOUBLE(mean_value)")
    )
    assert_columns_match(saved_df, "*", [(row[3], row[5]) for row in summary])

    wilcoxon_rows = []
    for key, group in runs[~runs.model_name.str.contains("dummy", case=False)].groupby(
        group_columns
    ):
        aucs = group.pivot_table("test_roc_auc", "repeat_no", "model_name")
        for model_a, model_b in product(aucs, repeat=2):
            diffs = (aucs[model_a] - aucs[model_b]).round(9).replace(0, np.nan).dropna()
            ranks = diffs.abs().rank().to_numpy()
            statistic = min(ranks[diffs > 0].sum(), ranks[diffs < 0].sum())
            one_sided_p = np.mean(
                [
                    ranks @ signs <= statistic
                    for signs in product((0, 1), repeat=len(ranks))
                ]
            )
            wilcoxon_rows.append(
                (
                    *key,
                    model_a,
                    model_b,
                    len(ranks),
                    statistic,
                    min(1.0, 2 * one_sided_p),
                )
            )
    assert_columns_match(
        run_history.model_pair_wilcoxon(spark, awkward_dir), "*", wilcoxon_rows
    )


def test_error_analysis_matches_reference(spark, small_dir, tmp_path, customers):
    revenue_at_risk = (
        3 * customers.monthly_charges[(customers.churned == 1) & (customers.p < 0.5)]
    )
    report_df = mistakes.false_negative_report(spark, small_dir, str(tmp_path))
    assert_columns_match(
        report_df,
        "tp fp fn tn revenue_at_risk_total",
        [
            (
                *compute_confusion_counts(customers.churned, customers.p >= 0.5),
                revenue_at_risk.sum(),
            )
        ],
    )
    output = Output(spark, str(tmp_path))
    assert_columns_match(
        output.table("customers").read(),
        "customer_id churn_probability",
        zip(customers.customer_id, customers.p),
    )
    assert_columns_match(
        output.table("revenue_concentration").read(),
        "row_no revenue_at_risk",
        enumerate(sorted(revenue_at_risk.dropna()), 1),
    )

    logged = customers.dropna(subset="segment")
    false_negatives = customers[customers.segment == "FN"]
    assert_columns_match(
        mistakes.error_segments(spark, small_dir),
        "customer_id segment",
        zip(logged.customer_id, logged.segment),
    )
    quartiles = [
        (segment, name, group[name].std(), *group[name].quantile([0.25, 0.5, 0.75]))
        for segment, group in logged.groupby("segment")
        for name in (*NUMERIC_FEATURES, "prediction")
    ]
    assert_columns_match(
        mistakes.error_segment_profile(spark, small_dir),
        "segment measure std_value q25 q50 q75",
        quartiles,
    )
    breakdown = [
        (name, level, len(group), 3 * group.sum())
        for name in ("contract", "payment_method")
        for level, group in false_negatives.groupby(name).monthly_charges
    ]
    assert_columns_match(
        mistakes.missed_churner_breakdown(spark, small_dir),
        "feature level_text missed revenue_at_risk",
        breakdown,
    )
    revenue = 3 * false_negatives.monthly_charges.dropna().sort_values()
    cumulative_pct = enumerate(100 * revenue.cumsum() / revenue.sum(), 1)
    assert_columns_match(
        mistakes.revenue_at_risk_concentration(spark, small_dir),
        "row_no revenue_pct",
        cumulative_pct,
    )
    assert_columns_match(
        mistakes.revenue_at_risk_histogram(spark, small_dir),
        "bin_no customers",
        enumerate(np.histogram(revenue, 30)[0]),
    )


def test_retention_offers_match_reference(spark, small_dir, customers):
    offers = read_rows(small_dir, "retention_policies")
    offers_by_customer = {
        c.customer_id: rank_eligible_offers(c, c.prediction, offers)
        for c in customers.fillna({"prediction": 0.5}).itertuples()
    }
    options = [
        (customer_id, *offer)
        for customer_id, ranked in offers_by_customer.items()
        for offer in ranked
        if offer[0] != "no_action"
    ]
    columns = "customer_id policy_id risk_segment cost roi"
    assert_columns_match(
        retention.policy_options(spark, small_dir), f"{columns} benefit", options
    )
    best_offers = [
        (customer_id, *ranked[0][:4])
        for customer_id, ranked in offers_by_customer.items()
    ]
    assert_columns_match(
        retention.best_policy_per_customer(spark, small_dir), columns, best_offers
    )
    totals = [
        (*key, len(group), group[3].sum(), group[4].sum())
        for key, group in pd.DataFrame(options).groupby([1, 2])
    ]
    what_if_df = retention.policy_what_if(spark, small_dir).where(
        "eligible_customers > 0"
    )
    assert_columns_match(
        what_if_df,
        "policy_id risk_segment eligible_customers total_cost total_roi",
        totals,
    )
    candidates = [
        (customer_id, round(100 * cost), round(100 * roi))
        for customer_id, _, _, cost, roi in best_offers
        if cost is not None
    ]
    selected = reference_greedy_selection(
        candidates, int(customers.monthly_charges.sum()), len(candidates)
    )
    assert_columns_match(
        retention.full_base_allocation(spark, small_dir),
        "customer_id pick_no",
        [selection[::3] for selection in selected],
    )
    top_risk_ids = customers.sort_values(
        ["prediction", "customer_id"], ascending=[False, True]
    ).customer_id[:20]
    assert_columns_match(
        retention.top_at_risk_customers(spark, small_dir),
        "risk_rank customer_id",
        enumerate(top_risk_ids, 1),
    )

    served = {
        c.customer_id: (c.customer_id, *rank_eligible_offers(c, c.p, offers)[0])
        for c in customers.itertuples()
    }
    records_df = retention.customer_recommendation_records(spark, small_dir)
    assert_columns_match(records_df, f"{columns} benefit", served.values())
    for row in records_df.collect():
        metrics = row.ltv, row.retention_without, row.retention_with
        assert (
            (metrics == (None,) * 3 and row.risk_segment in row.reason)
            if row.cost is None
            else row.reason is None
        )
    requests = table(small_dir, "api_requests").query(
        "endpoint == '/policy' and budget.isna() and customer_id in @served"
    )
    responses_df = policy_request_stream(spark, small_dir).where(
        f"request_id IN {tuple(requests.request_id)}"
    )
    assert_columns_match(
        responses_df,
        columns,
        [served[customer_id][:-1] for customer_id in requests.customer_id],
    )


def test_importance_and_rank_agreement_match_reference(spark, small_dir):
    attributions = (
        scoring.tree_attributions(spark, small_dir)
        .toPandas()
        .groupby("feature")
        .attribution
    )
    importances = [(name, group.abs().mean()) for name, group in attributions]
    assert_columns_match(
        scoring.global_attribution_importance(spark, small_dir),
        "feature mean_abs_attribution",
        importances,
    )
    ranks = scoring.mi_attribution_comparison(spark, small_dir).toPandas()
    x, y = (
        np.sign(np.subtract.outer(*[ranks[name].to_numpy()] * 2))
        for name in ("mi_rank", "attribution_rank")
    )
    tau = (x * y).sum() / math.sqrt((x * x).sum() * (y * y).sum())
    rho = ranks.mi_rank.rank().corr(ranks.attribution_rank.rank())
    assert_columns_match(
        scoring.rank_agreement(spark, small_dir),
        "n_features spearman_rho kendall_tau",
        [(len(ranks), rho, tau)],
    )
