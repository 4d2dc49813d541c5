"""Tests for running totals, exact quantiles, skew joins, stored tables and tail probabilities."""

import itertools
import math
from fractions import Fraction
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql.functions import col, desc

from holdfast.functions import tails
from holdfast.functions.money import cents
from holdfast.functions.sql import literal
from holdfast.operators.lookup import join_customers
from holdfast.operators.ordered import get_latest_per_key, with_running_totals
from holdfast.operators.quantiles import Histograms
from holdfast.runtime import (
    broadcast_if_small,
    collect_at_most,
    create_local_dataframe,
    get_checkpoint_dir,
)
from holdfast.sources import store
from holdfast.sources.store import MAX_APPENDS, StoredTable
from tests.support import assert_same_rows


def test_running_totals_split_skewed_group_across_partitions(spark, many_slices):
    rows = [("large", position, position % 7 - 2) for position in range(900)] + [
        ("small", 5, 4)
    ]
    totals = with_running_totals(
        create_local_dataframe(spark, rows, "name string, place int, amount int"),
        [desc("place")],
        ["amount"],
        ["name"],
    )
    actual = totals.selectExpr(
        "name",
        "place",
        "amount_running",
        "amount_total",
        "spark_partition_id() AS task",
    ).collect()

    amounts = [amount for _, _, amount in rows[:-1]]
    expected = [
        ("large", position, sum(amounts[position:]), sum(amounts))
        for position in range(900)
    ] + [("small", 5, 4, 4)]
    assert_same_rows([row[:4] for row in actual], expected)
    assert np.bincount([row.task for row in actual]).max() < 200


@pytest.mark.parametrize("median_for_nulls", [False, True])
def test_quantiles_are_exact_across_distributions(spark, median_for_nulls):
    rng = np.random.default_rng(1)
    series = {
        "both_signs": [*rng.normal(0, 1e6, 1001), *[None] * 400],
        "nearly_equal": [*(1000 + rng.random(2000) * 1e-9), None],
        "tiny": list(10.0 ** -rng.integers(1, 20, 500)),
        "one_hot_value": [72.0] * 700
        + [*rng.integers(0, 120, 1300).astype(float), *[None] * 33],
        "single": [None, -0.5],
        "only_nulls": [None],
    }
    rows = [(name, value) for name, values in series.items() for value in values]
    probabilities = [Fraction(step, 10) for step in range(11)]
    actual = Histograms(
        create_local_dataframe(spark, rows, "series string, value double")
    ).quantiles(probabilities, median_for_nulls)

    assert set(actual) == set(series) - {"only_nulls"}
    for name, quantiles in actual.items():
        values = np.array(series[name], float)
        values = (
            np.nan_to_num(values, nan=np.nanmedian(values))
            if median_for_nulls
            else values
        )
        assert list(map(float, quantiles)) == pytest.approx(
            np.nanquantile(values, np.arange(11) / 10), rel=1e-12, abs=0
        )


def test_join_splits_hot_key_across_partitions(spark, many_slices):
    events = [
        (event_id, ["hot", None, f"id{event_id}"][event_id % 3])
        for event_id in range(3000)
    ]
    customers = create_local_dataframe(
        spark, [("hot", 1), ("id2", 2), ("idle", 3)], "customer_id string, fact int"
    ).hint("merge")
    joined = join_customers(
        create_local_dataframe(spark, events, "event_id int, customer_id string"),
        customers,
        "event_id",
        few_events=100,
    )
    actual = joined.selectExpr(
        "event_id", "fact", "spark_partition_id() AS task"
    ).collect()

    assert_same_rows(
        [row[:2] for row in actual],
        [
            (event_id, {"hot": 1, "id2": 2}.get(customer_id))
            for event_id, customer_id in events
        ],
    )
    assert len({row.task for row in actual if row.fact == 1}) > 3


def test_sizes_are_checked_before_collecting_or_broadcasting(spark):
    with pytest.raises(ValueError, match="at most 5 things"):
        collect_at_most(spark.range(6), 5, "things")
    assert (
        spark.range(9).join(broadcast_if_small(spark.range(6), limit=5), "id").count()
        == 6
    )


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_failed_write_leaves_stored_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(Exception, match="stopped"):
        table.replace(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stopped')) AS id")
        )
    assert StoredTable(spark, str(tmp_path)).read().count() == 3
    table.replace(spark.range(5))
    assert StoredTable(spark, str(tmp_path)).read().count() == 5
    assert len(table.superseded()) == 2 and not set(table.superseded()) & set(
        table.folders()
    )


@pytest.mark.parametrize("few_keys", [0, 1000])
def test_upsert_rewrites_only_affected_buckets(spark, tmp_path, monkeypatch, few_keys):
    def upsert(*rows) -> set[str]:
        updates = create_local_dataframe(spark, rows, "key int, at int")
        StoredTable(spark, str(tmp_path)).upsert(
            updates, "tag", "key", lambda df: get_latest_per_key(df, ["key"], ["at"])
        )
        return set(StoredTable(spark, str(tmp_path)).folders())

    monkeypatch.setattr(store, "FEW_KEYS", few_keys)
    before = upsert(*((key, 1) for key in range(40)))
    after = upsert((7, 2), (7, 0))
    assert len(before) == len(after) == store.MIN_BUCKETS and len(after - before) == 1
    assert upsert() == after
    upsert((8, 0), (40, 0))
    expected = {**dict.fromkeys(range(40), 1), 7: 2, 40: 0}
    assert sorted(StoredTable(spark, str(tmp_path)).read().collect()) == sorted(
        expected.items()
    )


def test_appends_are_idempotent_and_compacted(spark, tmp_path):
    table = StoredTable(
        spark,
        str(tmp_path),
        merge=lambda df: get_latest_per_key(df, ["key"], ["at"], seen="sum(seen)"),
    )
    for batch_id in [*range(MAX_APPENDS + 2), 0, MAX_APPENDS + 1]:
        table.add(
            create_local_dataframe(
                spark, [("key", batch_id, 1)], "key string, at int, seen bigint"
            ),
            tag=f"delivery{batch_id}",
        )
    assert_same_rows(
        table.read().collect(), [("key", MAX_APPENDS + 1, MAX_APPENDS + 2)]
    )
    assert len(table.folders()) == 2


def test_sql_string_literals_round_trip(spark):
    texts = [
        "",
        "plain",
        "it's",
        'say "hi"',
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "'); --",
        "📞 é",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_half_cents_round_away_from_zero(spark):
    amounts = {
        "20.05D * 0.1D * 3": 602,
        "1.005D": 101,
        "-1.005D": -101,
        "1.00499D": 100,
        "0D": 0,
    }
    assert list(spark.range(1).selectExpr(*map(cents, amounts)).first()) == list(
        amounts.values()
    )


@pytest.mark.parametrize(
    "freedom, critical",
    [(1, 3.841458821), (2, 5.991464547), (7, 14.06714045), (100, 124.3421134)],
)
def test_chi_square_tail_at_five_percent_critical_values(freedom, critical):
    assert tails.chi_square_tail(critical, freedom) == pytest.approx(0.05, rel=1e-7)


@pytest.mark.parametrize(
    "freedom, critical",
    [(1, 12.70620474), (10, 2.228138852), (1000, 1.962339081), (10**12, 1.959963985)],
)
def test_t_tail_at_five_percent_critical_values(freedom, critical):
    assert tails.squared_t_tail(critical**2, freedom) == pytest.approx(0.05, rel=1e-7)


@pytest.mark.parametrize("statistic", [1e-6, 0.5, 2.999, 3.001, 30.0])
def test_t_tail_is_consistent_across_methods(statistic):
    assert tails.squared_t_tail(statistic, 2) == pytest.approx(
        1 - math.sqrt(statistic / (2 + statistic))
    )
    assert tails.squared_t_tail(statistic, 100_000) == pytest.approx(
        tails.squared_t_tail(statistic, 100_001), rel=1e-7
    )


def test_inversions_tail_matches_brute_force():
    counts = [
        sum(a > b for a, b in itertools.combinations(perm, 2))
        for perm in itertools.permutations(range(6))
    ]
    for inversions in range(16):
        p_value = np.mean(
            [abs(count - 7.5) >= abs(inversions - 7.5) for count in counts]
        )
        assert tails.inversions_tail(inversions, 6) == pytest.approx(p_value)


def test_large_upsert_writes_balanced_files_of_bounded_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "FEW_KEYS", 0)
    monkeypatch.setattr(store, "ROWS_PER_TASK", 500)
    table = StoredTable(spark, str(tmp_path))
    updates = spark.range(6000).selectExpr("id AS key", "1 AS at")
    table.upsert(
        updates, "tag", "key", lambda df: get_latest_per_key(df, ["key"], ["at"])
    )
    row_counts = [
        count
        for _, count in table.read()
        .groupBy(col("_metadata.file_path"))
        .count()
        .collect()
    ]
    assert sum(row_counts) == 6000 and len(row_counts) == 12 and max(row_counts) < 600
