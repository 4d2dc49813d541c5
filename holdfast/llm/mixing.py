"""Mix sources according to target weights, with word-level precision."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    concat,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    row_number,
    struct,
    to_json,
    try_divide,
    xxhash64,
)

from holdfast.llm.joins import salted_join
from holdfast.llm.words import Words, make_text_udf
from holdfast.operators.ordered import row_numbers, with_running_totals
from holdfast.runtime import materialize

# Number of words in each source's budget reserved for dynamic programming; the rest is allocated proportionally.
FITTED_WORDS = 1 << 16

_ROW_KEY = ("doc_id", "source", "text_hash")


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``text_hash`` and ``size`` (whitespace-delimited words, 0 if null)."""
    word_counts = make_text_udf(
        lambda texts: {"size": Words(texts).counts}, "size long"
    )("text")
    sizes = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        word_counts["size"].alias("size"),
    )
    return materialize(sizes)


def cyclic_weights(sizes: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, ordering sources by code point with null last."""
    sources = sizes.select("source").distinct().withColumn("source_key", _source_key())
    weight = get(
        lit([float(value) for value in cycle]),
        ((col("place") - 1) % len(cycle)).cast("int"),
    )
    return row_numbers(sources, "place", ["source_key"]).select(
        "source", weight.alias("weight")
    )


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 42,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` (times the row is sampled) to the output of ``measure_documents``.

    The budget is ``share`` of the total word count, split according to ``weights``, which has one row per ``source``.
    Each target is capped at ``max_epochs`` times the source size, and the excess is redistributed to other sources.
    A source is repeated for as many full epochs as fit. For the remainder of its target, ``fit_budget`` determines
    how many documents of each size to add, and a seeded hash selects them.

    Null is treated as a separate source. A source with no positive weight or no words has a target of 0. Duplicate
    rows and rows with a null id each count as a document. The result does not depend on partitioning or row order.
    """
    keyed = sizes.select(*_ROW_KEY, "size", _source_key().alias("source_key"))
    histogram = materialize(keyed.groupBy("source_key", "size").count())
    targets = _compute_targets(histogram, weights, share, max_epochs)

    def compute_source_quotas(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("size")
        epochs, budget = divmod(
            round(rows["target"][0].as_py()), max(rows["source_size"][0].as_py(), 1)
        )
        quota = fit_budget(
            rows["size"].to_numpy(), rows["count"].to_numpy(), budget, seed
        )
        return rows.append_column("epochs", [np.full(len(rows), epochs)]).append_column(
            "quota", [quota]
        )

    # Each source has one row per distinct size here, regardless of its document count.
    schema = "source_key string, size long, count long, source_size long, target double, epochs long, quota long"
    by_source = histogram.join(targets, "source_key").groupBy("source_key")
    quotas = materialize(by_source.applyInArrow(compute_source_quotas, schema))

    hashed = keyed.withColumn("draw", xxhash64(lit(seed), "doc_id", "text_hash"))
    ranked = row_numbers(hashed, "place", ["draw", "doc_id"], ["source_key", "size"])
    planned = salted_join(
        ranked, quotas, ["source_key", "size"], spread_by="place", counted_in="count"
    )
    copies = expr("CAST(epochs + IF(place <= quota, 1, 0) AS INT)").alias("copies")
    return planned.select(*_ROW_KEY, "size", "source_size", "target", copies)


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan`` specifies, preserving all columns.

    Rows with the same id, source and text split their planned copies evenly. Any remainder goes to the first rows
    when ordered by their other columns as JSON, so the result does not depend on row order.
    """
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(*_ROW_KEY)
        .agg(F.sum("copies").alias("copies"))
    )
    rows = docs.select(
        "doc_id",
        "source",
        xxhash64("text").alias("text_hash"),
        struct("*").alias("row"),
    )
    # One non-null key lets the join and the window share a single shuffle of the texts.
    join_key = struct(*_ROW_KEY).alias("key")
    sampled = rows.select(join_key, "row").join(
        copy_counts.select(join_key, "copies"), "key"
    )
    key_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields("text"))
    )
    rows_per_key = F.count("*").over(
        key_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    row_copies = (
        floor((col("copies") - row_number().over(key_window)) / rows_per_key) + 1
    )
    allocated = sampled.select("row", row_copies.cast("int").alias("own"))
    return allocated.select("row", explode(array_repeat(lit(0), "own"))).select("row.*")


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many of the ``counts[i]`` documents of size ``sizes[i]`` to select to get closest to ``budget``.

    All but the last ``FITTED_WORDS`` words are allocated proportionally across sizes to preserve the length
    distribution. Rounding remainders carry over to the next smaller size. A bounded knapsack fills the rest.
    """
    quota = np.zeros(len(sizes), np.int64)
    total_words = int(sizes @ counts)
    proportional_budget = max(budget - FITTED_WORDS, 0)
    cumulative_words = 0
    allocated_words = 0
    for index in np.argsort(-sizes)[: np.count_nonzero(sizes)]:
        size = int(sizes[index])
        count = int(counts[index])
        cumulative_words += size * count
        quota[index] = min(
            count,
            (proportional_budget * cumulative_words // total_words - allocated_words)
            // size,
        )
        allocated_words += size * int(quota[index])
    return quota + _nearest_subset_sum(
        sizes, counts - quota, budget - allocated_words, seed
    )


def _nearest_subset_sum(
    sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Solve a bounded knapsack over bundles of 1, 2, 4, ... documents per size, tried in seeded random order."""
    bundles = []
    for index in np.flatnonzero(sizes):
        remaining_docs = min(counts[index], 2 * budget // sizes[index])
        bundle_size = 1
        while remaining_docs > 0:
            bundles.append((index, min(bundle_size, remaining_docs)))
            remaining_docs = remaining_docs - bundle_size
            bundle_size = 2 * bundle_size

    # Sums above twice the budget can be ignored because 0 is always closer.
    reachable = np.zeros(2 * budget + 1, bool)
    reached_by = np.zeros(2 * budget + 1, np.int32)
    reachable[0] = True
    for bundle_index in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        index, count = bundles[bundle_index]
        n_words = sizes[index] * count
        new_sums = n_words + np.flatnonzero(reachable[:-n_words] & ~reachable[n_words:])
        reachable[new_sums], reached_by[new_sums] = True, bundle_index

    sums = np.flatnonzero(reachable)
    selected_counts = np.zeros(len(sizes), np.int64)
    remaining_words = sums[np.abs(sums - budget).argmin()]
    while remaining_words:
        index, count = bundles[reached_by[remaining_words]]
        selected_counts[index] += count
        remaining_words -= sizes[index] * count
    return selected_counts


def _compute_targets(
    histogram: DataFrame, weights: DataFrame, share: float, max_epochs: int
) -> DataFrame:
    """Return ``source_key``, ``source_size`` and ``target`` for any number of sources.

    Sources reach their limits in order of limit-to-weight ratio. For each source, assuming all earlier sources are
    capped gives a candidate words-per-weight rate for the rest. The actual rate is the largest candidate.
    """
    totals = histogram.groupBy("source_key").agg(
        expr("sum(size * count) AS source_size")
    )
    positive_weights = weights.filter("weight > 0").select(
        _source_key().alias("source_key"), col("weight").cast("double")
    )
    sources = totals.join(positive_weights, "source_key", "left").fillna(
        {"weight": 0.0}
    )
    sources = sources.withColumn(
        "limit", expr(f"IF(weight > 0, source_size * {max_epochs}, 0)")
    )
    order_by = [try_divide("limit", "weight").desc(), "source_key"]
    running_totals = with_running_totals(
        sources, order_by, ["source_size", "limit", "weight"]
    )
    remaining_words = col("source_size_total") * share - (
        col("limit_total") - col("limit_running")
    )
    words_per_weight = (
        running_totals.agg(
            F.max(try_divide(remaining_words, "weight_running"))
        ).first()[0]
        or 0.0
    )
    target = least(col("limit").cast("double"), col("weight") * words_per_weight)
    return sources.select("source_key", "source_size", target.alias("target"))


def _source_key() -> Column:
    """Return a non-null key that preserves the sort order of ``source``, with null last."""
    return coalesce(concat(lit("+"), "source"), lit("null"))
