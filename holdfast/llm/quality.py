"""Score document quality by similarity to trusted text, following Xie et al. (2023), and by basic text statistics."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, xxhash64

from holdfast.llm.words import (
    SPACE_OR_WORD,
    Words,
    mix64,
    hash_spans,
    iter_text_slices,
    segment_sums,
    make_text_udf,
)

REPEAT_WINDOW = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_IS_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_IS_LETTER = np.array([byte > 127 or bytes([byte]).isalnum() for byte in range(256)])

# The n-gram model treats runs of letters and runs of punctuation as separate tokens.
_TOKEN_KINDS = np.where(_IS_LETTER, 2, SPACE_OR_WORD).astype(np.uint8)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    ``min_score`` is in nats per n-gram. Text that is equally likely in the trusted set and the full corpus scores 0.
    The default rejects text whose typical n-gram is less than 60% as likely in the trusted set.
    """

    min_score: float = -0.5
    min_words: int = 10
    max_repeat_percent: int = 20


def fit_log_ratios(
    docs: DataFrame,
    trusted_ids: DataFrame,
    n_buckets: int = 1 << 18,
    prior: float = 2.0,
    max_trusted: int = 500_000,
) -> np.ndarray:
    """Estimate ``log(p_trusted / p_raw)`` per bucket of hashed token unigrams and bigrams in one pass over ``docs``.

    The raw multinomial is fitted on all rows, and the trusted one on rows whose ``doc_id`` is in ``trusted_ids``. At
    most ``max_trusted`` ids are sampled by hash, so the ids can be broadcast and no text is shuffled. Both
    distributions get the same additive smoothing, ``prior`` trusted counts per bucket, which keeps rare n-grams
    neutral. If there is no trusted text, all log ratios are 0.
    """
    ids = (
        trusted_ids.select("doc_id")
        .dropna()
        .distinct()
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_trusted)
    )
    flagged = docs.select("doc_id", "text").join(
        broadcast(ids.withColumn("trusted", lit(True))), "doc_id", "left"
    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        raw, trusted = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
            for first_row, texts in iter_text_slices(batch["text"]):
                rows, ngram_buckets = _hashed_ngrams(texts, n_buckets)
                np.add.at(raw, ngram_buckets, 1)
                np.add.at(trusted, ngram_buckets[is_trusted[first_row + rows]], 1)
        bucket_ids = np.flatnonzero(raw)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "raw": raw[bucket_ids],
                "trusted": trusted[bucket_ids],
            }
        )

    partials = flagged.select("text", "trusted").mapInArrow(
        count_partition_ngrams, "bucket long, raw long, trusted long"
    )
    totals = (
        partials.groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("trusted").alias("trusted"))
        .toArrow()
    )
    bucket_ids, raw, trusted = (column.to_numpy() for column in totals.columns)
    log_ratios = np.zeros(n_buckets)
    log_ratios[bucket_ids] = np.log(
        (trusted + prior) / (raw * (trusted.sum() / max(raw.sum(), 1)) + prior)
    )
    return log_ratios


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the text statistics, ``base_failed``, ``kept`` and ``score`` for each input row.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by five-word windows that occur more than once in the text. ``base_failed`` flags text that is too short or
    too repetitive. Any other text is ``kept`` if its ``score``, the mean n-gram log ratio, is at least ``min_score``.

    Null text is treated as empty: it scores 0 and fails. Duplicate rows and null ids are scored like any other row,
    and extra columns are ignored.
    """
    metrics = docs.select(
        "doc_id", _quality_metrics(docs, log_ratios).alias("found")
    ).select("doc_id", "found.*")
    return metrics.select("doc_id", *STATISTICS, *_quality_flags(rules), "score")


def filter_by_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``score_quality`` flags as ``kept``, with all their columns and without a shuffle."""
    with_metrics = docs.select(
        struct("*").alias("row"), _quality_metrics(docs, log_ratios).alias("found")
    )
    return (
        with_metrics.select("row", "found.*")
        .select("row", *_quality_flags(rules))
        .filter("kept")
        .select("row.*")
    )


def _quality_flags(rules: QualityRules) -> tuple[Column, Column]:
    n_words = col("n_words")
    failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    return failed.alias("base_failed"), (
        ~failed & (col("score") >= rules.min_score)
    ).alias("kept")


def _quality_metrics(docs: DataFrame, log_ratios: np.ndarray) -> Column:
    model = docs.sparkSession.sparkContext.broadcast(log_ratios)

    def compute_metrics(texts: pa.Array) -> dict:
        rows, ngram_buckets = _hashed_ngrams(texts, len(model.value))
        totals, n_ngrams = (
            np.bincount(rows, weights, len(texts))
            for weights in (model.value[ngram_buckets], None)
        )
        return {**_text_statistics(texts), "score": totals / np.maximum(n_ngrams, 1)}

    return make_text_udf(
        compute_metrics,
        ", ".join([*(f"{name} long" for name in STATISTICS), "score double"]),
    )("text")


def _hashed_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every token unigram and bigram."""
    tokens = Words(texts, _TOKEN_KINDS)
    unigrams = tokens.hashes()
    bigram_starts = tokens.window_starts(2)
    hashes = np.concatenate(
        (unigrams, mix64(unigrams[bigram_starts]) + unigrams[bigram_starts + 1])
    )
    return np.concatenate((tokens.rows, tokens.rows[bigram_starts])), (
        (hashes >> 32) * n_buckets >> 32
    ).view(np.int64)


def _text_statistics(texts: pa.Array) -> dict:
    words = Words(texts)
    n_whitespace = np.diff(words.offsets) - segment_sums(
        words.ends - words.starts, words.first
    )
    symbol_positions = np.flatnonzero(_IS_SYMBOL.take(words.data))
    lines = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    )
    return {
        "n_words": words.counts,
        "word_chars": pc.utf8_length(texts).to_numpy() - n_whitespace,
        "n_symbols": np.diff(np.searchsorted(symbol_positions, words.offsets)),
        "n_dup_lines": [len(doc_lines) - len(set(doc_lines)) for doc_lines in lines],
        "n_repeat_words": _count_repeated_words(words),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    window_hashes = hash_spans(
        words.hashes(), starts, starts + REPEAT_WINDOW
    ) + words.rows[starts].astype(np.uint64)
    order = np.argsort(window_hashes)
    duplicates = np.flatnonzero(np.diff(window_hashes[order]) == 0)
    is_repeated = np.zeros(len(words.rows), bool)
    is_repeated[
        starts[order[np.concatenate((duplicates, duplicates + 1))], None]
        + np.arange(REPEAT_WINDOW)
    ] = True
    return segment_sums(is_repeated, words.first)
