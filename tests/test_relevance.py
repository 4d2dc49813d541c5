"""Tests for k-NN mutual information, ANOVA, feature lineage and rank correlation."""

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from holdfast.functions.tails import squared_t_tail
from holdfast.operators.association import rank_correlation
from holdfast.plans import information, preparation
from holdfast.runtime import create_local_dataframe
from holdfast.schema import FEATURES, NUMERIC_FEATURES
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers


def reference_ross_mutual_info(values, labels, repeats):
    """Compute the Ross mutual information estimate by brute force, averaged over independently jittered runs."""
    rng, estimates = np.random.default_rng(3), []
    psi = np.concatenate([[0, 0], np.cumsum(1 / np.arange(1, len(values)))])
    same_class = labels[:, None] == labels
    class_sizes = same_class.sum(axis=1)
    k = np.minimum(5, class_sizes - 1)
    for _ in range(repeats):
        jittered = values + 1e-8 * rng.normal(size=len(values))
        distances = np.abs(jittered[:, None] - jittered)
        radius = np.sort(np.where(same_class, distances, np.inf))[
            np.arange(len(values)), k
        ]
        estimates.append(
            psi[len(values)]
            + np.mean(
                psi[k]
                - psi[class_sizes]
                - psi[(distances < radius[:, None]).sum(axis=1)]
            )
        )
    return max(np.mean(estimates), 0)


def test_diagnostics_score_every_feature_and_write_reports(spark, small_dir, tmp_path):
    scores = {
        row.feature: row
        for row in information.information_diagnostics(
            spark, small_dir, str(tmp_path)
        ).collect()
    }
    customers_pdf = read_customers(spark, small_dir).toPandas()

    assert set(scores) == set(FEATURES)
    assert [
        row.mi_rank
        for row in sorted(scores.values(), key=lambda row: (-row.mi_nats, row.feature))
    ] == list(range(1, 20))
    for name in NUMERIC_FEATURES:
        non_null = customers_pdf[name].dropna()
        imputed = customers_pdf[name].fillna(customers_pdf[name].median())
        bin_edges = np.unique(non_null.quantile(np.arange(1, 10) / 10).round(8))
        probabilities = pd.Series(
            non_null
            if name == "tenure"
            else np.searchsorted(bin_edges, non_null, "right")
        ).value_counts(normalize=True)
        assert scores[name].entropy_bits == pytest.approx(
            -(probabilities * np.log2(probabilities)).sum()
        )
        expected = reference_ross_mutual_info(
            imputed.to_numpy(), customers_pdf.churned.to_numpy(), repeats=20
        )
        assert scores[name].mi_nats == pytest.approx(expected, abs=0.015)
    output = Output(spark, str(tmp_path))
    row_counts = [
        output.table(name).read().count()
        for name in ("selected_features", "conditional_information", "interactions")
    ]
    assert row_counts == [sum(row.mi_nats >= 0.01 for row in scores.values()), 100, 64]


def test_mi_filter_falls_back_to_top_half_of_features(spark, awkward_dir, tmp_path):
    scores = information.mi_feature_filter(
        spark, awkward_dir, str(tmp_path), min_information=5.0
    ).collect()
    top_half = [
        row.feature
        for row in sorted(scores, key=lambda row: (-row.mi_nats, row.feature))
    ][: len(scores) // 2]
    assert {row.feature for row in scores if row.selected} == set(top_half)
    assert {
        row.feature
        for row in Output(spark, str(tmp_path))
        .table("feature_sets/mi")
        .read()
        .collect()
    } == set(top_half)


def test_redundant_pairs_are_empty_when_no_feature_is_selected(spark, awkward_dir):
    assert information.redundant_feature_pairs(
        spark, awkward_dir, min_information=5.0
    ).isEmpty()


def test_anova_f_statistics_match_sum_of_squares_formula(spark, awkward_dir):
    encoded = preparation.feature_preparation(spark, awkward_dir).collect()
    names = [
        row.feature
        for row in preparation.encoder_parameters(spark, awkward_dir)
        .orderBy("entry_no")
        .collect()
    ]
    actual = {
        row.feature: row
        for row in information.anova_feature_ranking(spark, awkward_dir).collect()
    }
    for index, name in enumerate(names):
        groups = [
            np.array([row.features[index] for row in encoded if row.churned == label])
            for label in (0, 1)
        ]
        ss_within = sum(len(group) * group.var() for group in groups)
        if ss_within < 1e-20:
            assert actual[name][1:4] == (None, None, False)
            continue
        f_statistic = (len(encoded) * np.concatenate(groups).var() - ss_within) / (
            ss_within / (len(encoded) - 2)
        )
        assert actual[name].f_statistic == pytest.approx(f_statistic, abs=1e-9)
        assert actual[name].p_value == pytest.approx(
            squared_t_tail(f_statistic, len(encoded) - 2)
        )
    ranked_statistics = [
        -1 if row.f_statistic is None else row.f_statistic
        for row in sorted(actual.values(), key=lambda row: row.f_rank)
    ]
    assert ranked_statistics == pytest.approx(sorted(ranked_statistics, reverse=True))


def test_engineered_features_are_retained_when_any_source_is_selected(spark, small_dir):
    selected = {
        row.feature
        for row in information.binned_mutual_information(spark, small_dir)
        .where("mi_nats >= 0.01")
        .collect()
    }
    lineage = {
        row.feature: row
        for row in information.lineage_feature_retention(spark, small_dir).collect()
    }
    assert lineage["num__total_charges"].sources == "total_charges"
    assert (
        lineage["num__charge_risk_score"].sources == "contract,monthly_charges,tenure"
    )
    assert (
        lineage["bin__highest_risk"].sources
        == "contract,internet_service,online_security,tech_support,tenure"
    )
    assert lineage["bin__overloaded_monthly"].sources.count(",") == 8
    for row in lineage.values():
        assert row.selected_sources == len(
            selected & set(row.sources.split(","))
        ) and row.kept == (row.selected_sources > 0)


def compute_rank_correlation(spark, ranks_a, ranks_b):
    return rank_correlation(
        create_local_dataframe(spark, zip(ranks_a, ranks_b), "a int, b int"), "a", "b"
    ).first()


def test_rank_correlation_without_ties_is_exact(spark):
    actual = compute_rank_correlation(spark, [1, 2, 3, 4, 5], [2, 1, 3, 4, 5])
    assert (
        actual[:6] == pytest.approx((5, 0.4, 0.9, 0.0373860735, 0.8, 10 / 120))
        and actual.agreement == "high"
    )
    assert compute_rank_correlation(spark, [1, 2, 3], [3, 2, 1])[2:] == (
        -1.0,
        0.0,
        -1.0,
        pytest.approx(1 / 3),
        "low",
    )
    assert compute_rank_correlation(spark, [1, 2, 3], [2, 2, 2])[2:] == (
        None,
        None,
        None,
        None,
        "low",
    )


def test_rank_correlation_with_ties_uses_permutation_variance(spark):
    ranks_a = np.array([1, 1, 1, 4, 5, 6, 6])
    ranks_b = np.array([2, 1, 4, 4, 4, 7, 3])

    def compute_kendall_s(ranks):
        return (
            np.sign(ranks_a[:, None] - ranks_a) * np.sign(ranks[:, None] - ranks)
        ).sum() / 2

    stddev = np.std(
        [compute_kendall_s(np.array(perm)) for perm in itertools.permutations(ranks_b)]
    )
    actual = compute_rank_correlation(spark, ranks_a, ranks_b)
    assert actual.spearman_rho == pytest.approx(
        pd.Series(ranks_a).rank().corr(pd.Series(ranks_b).rank())
    )
    assert actual.kendall_tau == pytest.approx(
        compute_kendall_s(ranks_b) / math.sqrt(17 * 18)
    )
    assert actual.kendall_p == pytest.approx(
        math.erfc(compute_kendall_s(ranks_b) / stddev / math.sqrt(2))
    )
