"""Tests for feature engineering, encoding, binning, data splits and distributions."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest

from holdfast.operators.encoding import (
    NOMINAL_BLOCK,
    CustomerEncoder,
    CustomerEncoderModel,
)
from holdfast.operators.features import engineer_features
from holdfast.plans import exploration, preparation
from holdfast.schema import BINARY_FEATURES, NUMERIC_FEATURES
from holdfast.sources.artifacts import load_artifact
from holdfast.sources.tables import read_customers, read_table, cast_customers
from tests.support import assert_same_rows, make_customer, read_rows, write_table


def make_customers_df(spark, base_dir, rows):
    return read_table(spark, write_table(base_dir, "subscribers", rows), "subscribers")


def test_engineered_features_match_hand_computed_values(spark, tmp_path):
    rows = [
        make_customer(
            "new",
            tenure=0,
            monthly_charges=80.0,
            total_charges=" ",
            internet_service="Fiber optic ",
        ),
        make_customer(
            "old",
            tenure=39,
            total_charges=" ",
            contract="Two year",
            online_backup=" YES\t",
            tech_support="no",
        ),
    ]
    feature_cols = [
        "total_charges",
        "charges_per_tenure",
        "charge_risk_score",
        "service_count",
        "no_sticky_count",
        "highest_risk",
    ]
    actual = (
        engineer_features(make_customers_df(spark, tmp_path, rows))
        .select("customer_id", *feature_cols)
        .collect()
    )
    assert_same_rows(
        actual, [("new", 80.0, 80.0, 80.0, 0, 4, 1), ("old", None, 1.25, 0.0, 1, 2, 0)]
    )


def test_conditions_on_missing_columns_evaluate_to_false(spark, tmp_path):
    partial_df = make_customers_df(spark, tmp_path, [make_customer("a")]).drop(
        "contract", "online_backup", "senior_citizen"
    )
    row = engineer_features(partial_df).first()
    assert (
        row.monthly_contract,
        row.senior_monthly,
        row.charge_risk_score,
        row.no_sticky_count,
    ) == (0, 0, 0.0, 3)
    assert "contract" not in row.asDict()


def test_clean_customers_encode_to_54_features(spark, tmp_path):
    rows = [
        make_customer(
            str(i),
            **{name: "AB"[i % 2] for name in BINARY_FEATURES}
            | {name: "ABC"[i % 3] for name in NOMINAL_BLOCK}
            | {"senior_citizen": i % 2, "payment_method": "ABCD"[i]},
        )
        for i in range(4)
    ]
    assert (
        len(CustomerEncoder().fit(make_customers_df(spark, tmp_path, rows)).names) == 54
    )


def test_saved_encoder_reproduces_stored_vectors(spark, awkward_dir, tmp_path):
    stored_rows = preparation.feature_preparation(
        spark, awkward_dir, str(tmp_path)
    ).collect()
    encoder = load_artifact(
        spark, CustomerEncoderModel, f"{tmp_path}/encoder", "encoder"
    )
    encoded_df = encoder.transform(read_customers(spark, awkward_dir)).select(
        "customer_id", "churned", "features"
    )
    assert sorted(encoded_df.collect()) == sorted(stored_rows)
    averages = np.mean([row.features for row in stored_rows], axis=0)
    assert [entry.average for entry in encoder.entries] == pytest.approx(
        averages, abs=1e-9
    )
    with pytest.raises(FileNotFoundError, match="No fitted encoder"):
        preparation.encode_with_saved_encoder(
            spark, awkward_dir, f"{tmp_path}/elsewhere"
        )


def test_every_encoded_feature_has_complete_histogram(spark, awkward_dir):
    bins_pdf = preparation.encoded_feature_histograms(spark, awkward_dir).toPandas()
    by_feature = bins_pdf.assign(
        area=bins_pdf.density * (bins_pdf.upper_edge - bins_pdf.lower_edge)
    ).groupby("feature")
    assert set(by_feature.customers.sum()) == {70} and set(by_feature.size()) == {40}
    assert by_feature.area.sum().to_numpy() == pytest.approx(1)


def reference_kmeans(values):
    centroids = values.min() + (np.arange(10) + 0.5) * np.ptp(values) / 10
    labels = None
    for _ in range(300):
        distances = np.abs(values[:, None] - centroids)
        prev_labels, labels = labels, np.argmax(
            distances <= distances.min(axis=1, keepdims=True) + 1e-9, axis=1
        )
        clusters = [values[labels == cluster_id] for cluster_id in range(10)]
        centroids = np.array(
            [
                cluster.mean() if len(cluster) else centroid
                for cluster, centroid in zip(clusters, centroids)
            ]
        )
        if np.array_equal(prev_labels, labels):
            break
    return [
        (centroid, len(cluster), min(cluster, default=None), max(cluster, default=None))
        for centroid, cluster in zip(centroids, clusters)
    ]


@pytest.mark.parametrize("tables", ["awkward_dir", "medium_dir"])
def test_kmeans_bins_match_reference_on_full_dataset(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    customers_pdf = read_customers(spark, input_dir).toPandas()
    expected = [
        (name, cluster_id, *cluster_stats)
        for name in NUMERIC_FEATURES
        for cluster_id, cluster_stats in enumerate(
            reference_kmeans(
                customers_pdf[name].fillna(customers_pdf[name].median()).to_numpy()
            )
        )
    ]
    assert_same_rows(preparation.kmeans_bins(spark, input_dir).collect(), expected)


def test_imputed_median_between_close_values_stays_in_their_cluster(spark, tmp_path):
    rows = [
        make_customer(str(charge), monthly_charges=charge)
        for charge in (1.0, 500.01, 500.03, 900.0, None)
    ]
    bins_df = preparation.kmeans_bins(spark, write_table(tmp_path, "subscribers", rows))
    middle_bin = bins_df.where("feature = 'monthly_charges' AND customers > 1").first()
    assert middle_bin[2:] == pytest.approx((500.02, 3, 500.01, 500.03), abs=1e-9)


def test_split_and_folds_are_exact_and_independent_of_file_layout(
    spark, data_dir, tmp_path
):
    rows = preparation.stratified_split(spark, data_dir).collect()
    test_rows = [row for row in rows if row.data_split == "test"]
    assert len(test_rows) == math.ceil(len(rows) / 5)
    assert (
        abs(
            sum(row.churned for row in test_rows)
            - len(test_rows) * np.mean([row.churned for row in rows])
        )
        <= 0.5
    )
    for fold_col in ("fold_a", "fold_b", "fold_c"):
        assert {row[fold_col] for row in test_rows} == {None}
        for label in (0, 1):
            fold_sizes = Counter(
                row[fold_col]
                for row in rows
                if row.data_split == "train" and row.churned == label
            )
            assert (
                sorted(fold_sizes) == [0, 1, 2, 3, 4]
                and np.ptp(list(fold_sizes.values())) <= 1
            )
    assert (
        np.mean([row.fold_a == row.fold_b for row in rows if row.data_split == "train"])
        < 0.4
    )

    reversed_dir = write_table(
        tmp_path, "subscribers", read_rows(data_dir, "subscribers")[::-1]
    )
    assert_same_rows(preparation.stratified_split(spark, reversed_dir).collect(), rows)
    balance = (
        preparation.split_class_balance(spark, data_dir)
        .where("data_split = 'test'")
        .first()
    )
    assert (balance.customers, balance.churners) == (
        len(test_rows),
        sum(row.churned for row in test_rows),
    )


def test_charges_density_approximates_exact_kde(spark, data_dir):
    customers_pdf = read_customers(spark, data_dir).toPandas()
    curves_pdf = (
        exploration.charges_density(spark, data_dir).orderBy("point_no").toPandas()
    )
    for churned, charges in customers_pdf.groupby("churned").monthly_charges:
        values = charges.dropna().to_numpy()
        curve_pdf = curves_pdf[curves_pdf.churned == churned]
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 1000
        )
        bandwidth = values.std(ddof=1) * len(values) ** -0.2
        exact = np.exp(-(((grid[:, None] - values) / bandwidth) ** 2) / 2).mean(
            axis=1
        ) / (bandwidth * math.sqrt(math.tau))
        assert curve_pdf.charge.to_numpy() == pytest.approx(grid)
        assert np.abs(curve_pdf.density - exact).max() < 1e-4 * exact.max()


def test_weekly_sketches_stay_within_error_bounds(spark, data_dir):
    dates = {
        record["record_id"]: record["observed_at"].date()
        for record in read_rows(data_dir, "weekly_feed")
    }
    feed_pdf = (
        cast_customers(read_table(spark, data_dir, "weekly_feed")).distinct().toPandas()
    )
    feed_pdf["week"] = [
        dates[record_id] - timedelta(dates[record_id].weekday())
        for record_id in feed_pdf.record_id
    ]
    profile = exploration.weekly_profile_approx(spark, data_dir).collect()

    assert len(profile) == 3 * feed_pdf.week.nunique()
    for row in profile:
        values = sorted(feed_pdf[feed_pdf.week == row.week_start][row.feature].dropna())
        assert row[2:5] == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        assert row.distinct_values == pytest.approx(len(set(values)), rel=0.02)
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[-3:]):
            min_rank = math.floor((quantile - 0.005) * len(values))
            max_rank = math.ceil((quantile + 0.005) * len(values)) + 1
            assert estimate in (values[max(min_rank - 1, 0) : max_rank] or [None])
