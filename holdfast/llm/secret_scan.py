"""Detect and redact credentials.

The trigram index is partitioned by document: each task indexes its own texts, evaluates every rule's query against
those posting lists, and runs the rule's regex only on the candidate rows. This needs no shuffle, and a trigram that
occurs in every document does not become a hot key.
"""

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from holdfast.llm.spans import replace_spans
from holdfast.llm.trigrams import (
    TrigramIndexer,
    candidates,
    build_trigram_query,
    trigrams_in,
)
from holdfast.llm.words import iter_text_slices


class Rule(NamedTuple):
    """A detection rule. Capture group ``group`` holds the secret; secrets shorter than ``min_length`` are ignored."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class Finding(NamedTuple):
    """The spans of a rule match and of the secret within it, as end-exclusive code point offsets."""

    kind: str
    start: int
    end: int
    secret_start: int
    secret_end: int


BASE_RULES = (
    Rule(
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)

# Publicly documented formats of common tokens and keys.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{0,31}-----)?",
    ),
    Rule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"(?a)(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?ai)\bauthorization: *bearer +([\w.~+/=-]{16,})", 1),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@\[]{4,}+)@", 1),
)
RULES = BASE_RULES + FORMAT_RULES

_FINDINGS_SCHEMA = "array<struct<kind string, start long, end long, secret_start long, secret_end long>>"


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add or replace the ``findings`` column with each text's ``Finding``s, ordered by start offset and then by rule.

    Each rule's matches are leftmost and non-overlapping, but matches of different rules may overlap. Null or empty
    text has no findings. Each row is scanned in full and independently, regardless of its other columns.
    """
    result_type = DataType.fromDDL(_FINDINGS_SCHEMA)
    arrow_type = to_arrow_type(result_type)

    def scan_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        return (pa.array(scanner.scan(texts), arrow_type) for texts in batches)

    return docs.withColumn(
        "findings", arrow_udf(scan_batches, result_type).asNondeterministic()("text")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Replace every secret in ``text`` with ``placeholder``. Everything else, including null text, is unchanged."""

    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _Scanner(rules)
        for texts in batches:
            secret_spans = (
                [(f.secret_start, f.secret_end) for f in findings]
                for findings in scanner.scan(texts)
            )
            pairs = zip(texts.to_pylist(), secret_spans)
            yield pa.array(
                [
                    replace_spans(text, spans, placeholder) if spans else text
                    for text, spans in pairs
                ],
                texts.type,
            )

    return docs.withColumn(
        "text", arrow_udf(redact_batches, "string").asNondeterministic()("text")
    )


class _Scanner:
    def __init__(self, rules: Sequence[Rule]):
        self.rules = rules
        self.patterns = [re.compile(rule.pattern) for rule in rules]
        self.queries = [build_trigram_query(pattern) for pattern in self.patterns]
        self.indexer = TrigramIndexer(set().union(*map(trigrams_in, self.queries)))

    def scan(self, texts: pa.Array) -> list[list[Finding]]:
        findings_by_row: list[list[Finding]] = [[] for _ in range(len(texts))]
        for first_row, text_slice in iter_text_slices(texts):
            postings, strings = (
                self.indexer.postings(text_slice),
                text_slice.to_pylist(),
            )
            for rule, pattern, query in zip(self.rules, self.patterns, self.queries):
                for row in candidates(query, postings, len(text_slice)).tolist():
                    findings_by_row[first_row + row] += (
                        Finding(rule.kind, *match.span(), *match.span(rule.group))
                        for match in pattern.finditer(strings[row])
                        if len(match[rule.group] or "") >= rule.min_length
                    )
        return [
            sorted(findings, key=lambda finding: finding.start)
            for findings in findings_by_row
        ]
