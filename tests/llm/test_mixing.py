import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs
from holdfast.llm.mixing import (
    apply_mix,
    cyclic_weights,
    fit_budget,
    measure_documents,
    plan_mix,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    read_input_rows,
    with_conflicting_columns,
)


def compute_redistributed_targets(totals: dict) -> dict:
    sorted_sources = sorted(totals, key=lambda source: (source is None, source))
    weights, capped_targets = {
        source: index % 3 + 1 for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(totals.values()) - sum(capped_targets.values())
        targets = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            over_cap := [
                source
                for source in uncapped_weights
                if targets[source] > 3 * totals[source]
            ]
        ):
            return capped_targets | targets
        capped_targets |= {source: 3 * totals[source] for source in over_cap}


def count_words_by_source(rows, multiplier_col: str | None = None) -> dict:
    totals = Counter()
    for row in rows:
        totals[row.source] += row.size * (row[multiplier_col] if multiplier_col else 1)
    return dict(totals)


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 5), min_size=1, max_size=4),
    st.floats(0, 0.999),
)
def test_fit_budget_matches_brute_force_optimum(histogram, share):
    sizes, counts = np.array(list(histogram.items())).T
    budget = int(share * (sizes @ counts))
    quota = fit_budget(sizes, counts, budget, seed=1)
    assert (0 <= quota).all() and (quota <= counts).all()
    assert abs(quota @ sizes - budget) == min(
        abs(sizes @ candidate - budget)
        for candidate in product(*map(range, counts + 1))
    )


def test_fit_budget_meets_large_budget_exactly_and_preserves_length_distribution():
    sizes = np.append(np.arange(1, 3000), 5_000_000)
    counts = np.append(10**10 // np.arange(1, 3000), 3)
    budget = int(sizes @ counts) * 3 // 7
    quota = fit_budget(sizes, counts, budget, seed=1)
    assert quota @ sizes == budget and quota[:-1] / counts[:-1] == pytest.approx(
        3 / 7, abs=1e-3
    )


def test_mix_meets_capped_and_redistributed_targets(spark, many_slices):
    rng = random.Random(4)
    sources = (
        ["big"] * 500 + ["Z"] * 3 + ["a"] * 45 + ["é"] * 60 + [""] * 80 + [None] * 20
    )
    rows = [
        (n, "w " * rng.randrange(40), source) for n, source in enumerate(sources)
    ] + [(999, None, "hollow")]
    docs_df = make_df(spark, rows)
    sizes_df = measure_documents(docs_df)
    plan_df = plan_mix(sizes_df, cyclic_weights(sizes_df))
    plan_rows = plan_df.collect()
    targets = compute_redistributed_targets(count_words_by_source(plan_rows))
    assert {row.source: row.target for row in plan_rows} == pytest.approx(targets)
    assert count_words_by_source(plan_rows, "copies") == pytest.approx(targets, abs=0.5)
    assert {row.copies for row in plan_rows} == {0, 1, 2, 3}
    assert Counter(
        row.doc_id for row in apply_mix(docs_df, plan_df).collect()
    ) == +Counter({r.doc_id: r.copies for r in plan_rows})

    reordered_sizes_df = measure_documents(make_df(spark, rows[::-1], partitions=5))
    assert set(
        plan_mix(reordered_sizes_df, cyclic_weights(reordered_sizes_df)).collect()
    ) == set(plan_rows)
    assert set(
        plan_mix(
            reordered_sizes_df, cyclic_weights(reordered_sizes_df), seed=1
        ).collect()
    ) != set(plan_rows)


def test_plan_mix_with_custom_weights_and_reduced_budget(spark):
    sizes_df = measure_documents(
        make_df(spark, [(n, "w w", "abc"[n % 3]) for n in range(300)])
    )
    weights_df = make_df(
        spark,
        [("a", 0.75), ("b", 0.25), ("absent", 9.0)],
        "source string, weight double",
    )
    assert count_words_by_source(
        plan_mix(sizes_df, weights_df, share=0.4).collect(), "copies"
    ) == {"a": 180, "b": 60, "c": 0}


@pytest.mark.parametrize("direction", [1, -1])
def test_apply_mix_is_order_independent_for_rows_differing_only_in_extra_columns(
    spark, direction
):
    rows = [(1, "w w", "a", lang) for lang in ("de", "en", "es", "fr")][::direction]
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, text string, source string, lang string",
        partitions=1,
    )
    plan_df = measure_documents(docs_df).distinct().selectExpr("*", "6 AS copies")
    assert Counter(row.lang for row in apply_mix(docs_df, plan_df).collect()) == {
        "de": 2,
        "en": 2,
        "es": 1,
        "fr": 1,
    }


def test_handles_edge_cases_and_empty_input(spark):
    rows = [(n, text, "odd") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, "w w", None)
    ] * 200
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "size", "copies", "row", "key", "own"
    )
    sizes_df = measure_documents(docs_df)
    plan_df = plan_mix(sizes_df, cyclic_weights(sizes_df))
    plan_rows = plan_df.collect()
    mixed_df = apply_mix(docs_df, plan_df)
    assert Counter(row.size for row in plan_rows) == Counter(
        len((text or "").encode().split()) for _, text, _ in rows
    )
    assert mixed_df.columns == docs_df.columns
    assert 2 * mixed_df.filter("source IS NULL").count() == pytest.approx(
        compute_redistributed_targets(count_words_by_source(plan_rows))[None], abs=1
    )
    empty_sizes_df = measure_documents(docs_df.limit(0))
    assert (
        apply_mix(
            docs_df.limit(0), plan_mix(empty_sizes_df, cyclic_weights(empty_sizes_df))
        ).count()
        == 0
    )


def test_supplied_sources_meet_targets_within_tolerance(spark, medium_dir):
    rows = jobs.source_mix(spark, medium_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        d["doc_id"]: len(d["text"].split()) for d in read_input_rows(medium_dir)
    }
    totals = count_words_by_source(rows)
    assert all(
        row.source_size == totals[row.source] and row.taken == row.size * row.copies
        for row in rows
    )
    assert count_words_by_source(rows, "copies") == pytest.approx(
        compute_redistributed_targets(totals), rel=0.005
    )
