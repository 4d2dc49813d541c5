import math
import re
from collections import Counter

import numpy as np
import pytest

from holdfast.llm import jobs
from holdfast.llm.quality import fit_log_ratios, score_quality, filter_by_quality
from holdfast.llm.tables import read_corpus_table, read_trusted_ids
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    make_df,
    read_input_rows,
    with_conflicting_columns,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def expected_base_columns(text: str | None) -> tuple:
    words = re.findall(WORD_PATTERN, text or "")
    lines = [line for line in (text or "").split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_scores_are_mean_log_ratios_of_smoothed_multinomials(spark):
    texts = [
        "the cat sat, the cat slept",
        "the dog sat",
        "buy!! now!! buy!!",
        "the end",
    ]
    tokens = [re.findall(r"\w+|[^\w\s]+", text) for text in texts]
    ngrams = [[*doc_tokens, *zip(doc_tokens, doc_tokens[1:])] for doc_tokens in tokens]
    raw = Counter(sum(ngrams, []))
    trusted = Counter(ngrams[0] + ngrams[1])
    log_ratios = {
        ngram: math.log(
            (trusted[ngram] + 2) / (raw[ngram] * trusted.total() / raw.total() + 2)
        )
        for ngram in raw
    }
    docs = make_documents_df(spark, texts)
    actual = by_id(
        score_quality(
            docs,
            fit_log_ratios(
                docs, make_df(spark, [(0,), (1,), (1,), (None,), (99,)], "doc_id long")
            ),
        )
    )
    assert [actual[n].score for n in range(4)] == pytest.approx(
        [np.mean([log_ratios[g] for g in doc_ngrams]) for doc_ngrams in ngrams]
    )


def test_filter_separates_held_out_documents_by_quality(spark, medium_dir):
    docs = read_corpus_table(spark, medium_dir, "documents")
    scored = by_id(
        score_quality(
            docs,
            fit_log_ratios(
                docs, read_trusted_ids(spark, medium_dir).filter("doc_id % 2 = 0")
            ),
        )
    )
    held_out = [
        (scored[label["doc_id"]], label["quality"])
        for label in read_input_rows(medium_dir, "labels")
        if label["doc_id"] % 2
    ]
    high_quality_passed, low_quality_passed = (
        [
            row.kept
            for row, quality in held_out
            if quality == target and not row.base_failed
        ]
        for target in (1, 0)
    )
    assert np.mean(high_quality_passed) >= 0.99 and np.mean(low_quality_passed) <= 0.1


def test_handles_edge_cases_and_empty_input(spark):
    rows = [
        (n, text, None)
        for n, text in enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 150_000),
                "<a> #1 | " + generate_text(2, 8),
            ]
        )
    ]
    rows += [(None, generate_text(3, 10), "")] * 2
    docs = with_conflicting_columns(
        make_df(spark, rows), "kept", "found", "row", "trusted", "score"
    )
    untrained = fit_log_ratios(docs, docs.limit(0))
    actual = score_quality(docs, untrained).collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (doc_id, *expected_base_columns(text)) for doc_id, text, _ in rows
    )
    assert all(row.score == 0 and row.kept != row.base_failed for row in actual)
    assert Counter(filter_by_quality(docs, untrained).collect()) == Counter(
        docs.filter("doc_id IS NULL OR doc_id IN (4, 8, 9)").collect()
    )
    assert (
        score_quality(docs.limit(0), fit_log_ratios(docs.limit(0), docs)).count() == 0
    )


def test_statistics_match_reference_on_sample_data(spark, medium_dir):
    actual = by_id(jobs.quality_report(spark, medium_dir))
    assert all(
        actual[doc["doc_id"]][1:7] == expected_base_columns(doc["text"])
        for doc in read_input_rows(medium_dir)
    )
