"""Tests for secret detection and redaction. All credentials in this file are fake."""

import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs
from holdfast.llm.secret_scan import RULES, find_secrets, redact_secrets
from holdfast.llm.trigrams import (
    MATCH_ALL,
    TrigramIndexer,
    candidates,
    build_trigram_query,
    trigrams_in,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    make_df,
    write_tables,
    read_input_rows,
    with_conflicting_columns,
)

REFERENCE_RULES = (
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]+", 0, 16),
)

PATTERNS = st.recursive(
    st.sampled_from(
        [
            "a",
            "b",
            "k",
            "abk",
            "Ka",
            "é",
            ".",
            "[ab]",
            "[^a]",
            "[a-c]",
            r"\b",
            r"\w",
            "(?!b)",
        ]
    ),
    lambda inner: st.lists(inner, min_size=2, max_size=4).map("".join)
    | st.builds("(?:{}|{})".format, inner, inner)
    | st.builds("(?i:{})".format, inner)
    | st.builds(
        "(?:{}){}".format, inner, st.sampled_from(["?", "{2}", "{4}", "{1,2}", "{0,2}"])
    ),
    max_leaves=8,
)


def find_candidate_rows(pattern: str, texts: list[str]) -> list[int]:
    query = build_trigram_query(re.compile(pattern))
    postings = TrigramIndexer(trigrams_in(query)).postings(
        pa.array(texts, pa.large_string())
    )
    return candidates(query, postings, len(texts)).tolist()


def expected_base_columns(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(rule_index for _, rule_index, _ in spans)
    return (
        counts[0],
        counts[1],
        counts[2],
        sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    PATTERNS,
    st.sampled_from(["", "(?i)", "(?ai)"]),
    st.lists(st.text("abkKKéÉ ", max_size=10), min_size=9),
)
def test_trigram_index_has_no_false_negatives(pattern, flags, texts):
    matching = {
        row for row, text in enumerate(texts) if re.search(flags + pattern, text)
    }
    assert matching <= set(find_candidate_rows(flags + pattern, texts))


def test_trigram_index_prunes_candidates_unless_rule_has_no_trigrams():
    texts = ["an API_KEY", "apikey", "api key", "tok", "en", "TOKEN", "nothing"]
    assert find_candidate_rows(RULES[0].pattern, texts) == [0, 1, 5]
    assert [
        rule.kind
        for rule in RULES
        if build_trigram_query(re.compile(rule.pattern)) == MATCH_ALL
    ] == ["hex"]


def test_detects_each_secret_kind_and_redacts_only_the_secret(spark):
    examples = {
        "assign": ('é Password: "', "not-a-real-one", '"'),
        "access": ("", "AKIA" + "X" * 16, ""),
        "hex": ("0x", "0123456789abcdef", ""),
        "private_key": (
            "",
            "-----BEGIN RSA PRIVATE KEY-----\nTUFERSBVUA==\n-----END RSA PRIVATE KEY-----",
            "\nmore",
        ),
        "github_token": ("", "ghp_" + "X" * 36, ""),
        "slack_token": ("(", "xoxb-" + "X" * 12, ")"),
        "stripe_key": ("", "sk_live_" + "X" * 16, ""),
        "google_key": ("", "AIza" + "X" * 35, ""),
        "web_token": ("", "eyJXXXXXXXX.eyJXXXXXXXX.XXXXXXXX", ""),
        "bearer": ("Authorization: Bearer ", "X" * 20, ""),
        "url_password": ("ftp://me:", "made-up", "@host.example/"),
    }
    docs = make_documents_df(spark, ["".join(parts) for parts in examples.values()])
    scanned = by_id(find_secrets(docs))
    redacted = by_id(find_secrets(redact_secrets(docs)))
    for n, (kind, (prefix, _, suffix)) in enumerate(examples.items()):
        assert [finding.kind for finding in scanned[n].findings] == [kind]
        assert (redacted[n].text, redacted[n].findings) == (
            f"{prefix}[REDACTED]{suffix}",
            [],
        )


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀 token=" + "ab" * 8,
        "secret:token = abcdefghijklmnop",
        "toKen=abcdefghijklmnop",
    ]
    texts += [
        "AKIA" + "0" * 13,
        "AKIAAKIA" + "0" * 16,
        f"{generate_text(1, 150_000)} passwd='xxxxxxxxxxxx'",
    ]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, "f" * 16, "")
    ] * 2
    docs = with_conflicting_columns(make_df(spark, rows), "findings", "spans")
    actual = jobs.secret_report(
        spark, write_tables(spark, tmp_path, documents=docs)
    ).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (doc_id, *expected_base_columns(text)) for doc_id, text, _ in rows
    )
    assert (
        next(row.spans for row in actual if row.doc_id == 8) == "assign:2:24,hex:8:24"
    )
    clean_docs = docs.filter(f"doc_id < {len(EDGE_CASE_TEXTS)}")
    assert by_id(redact_secrets(clean_docs)) == by_id(clean_docs)
    assert (
        find_secrets(docs.limit(0)).collect()
        == redact_secrets(docs.limit(0)).collect()
        == []
    )


def test_spans_match_full_scan_on_sample_data(spark, medium_dir):
    actual = by_id(jobs.secret_report(spark, medium_dir))
    assert all(
        actual[doc["doc_id"]][1:5] == expected_base_columns(doc["text"])
        for doc in read_input_rows(medium_dir)
    )
