import random
import re
import string
from collections import Counter

import pytest

from holdfast.llm import jobs
from holdfast.llm.license_notices import PHRASES, Notice
from holdfast.llm.licenses import scan_licenses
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

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def expected_base_columns(text: str | None) -> tuple:
    words = re.findall(
        WORD_PATTERN,
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        ),
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_filtered_join_matches_brute_force_comparison(spark, threshold):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(30)]
    notices = [
        Notice(f"n{size}", " ".join(rng.sample(vocabulary[:20], size)))
        for size in range(1, 11)
    ]
    texts = [
        rng.choices(vocabulary, range(30, 0, -1), k=rng.randrange(70))
        for _ in range(120)
    ]
    actual = by_id(
        scan_licenses(
            make_documents_df(spark, map(" ".join, texts)),
            notices,
            {},
            threshold,
            block_words=16,
        )
    )
    for doc_id, words in enumerate(texts):
        containment_scores = [
            (
                start,
                notice.label,
                len(set(words[start : start + 16]) & set(notice.text.split()))
                / len(notice.text.split()),
            )
            for start in range(0, max(len(words) - 8, 1), 8)
            for notice in notices
        ]
        assert list(map(tuple, actual[doc_id].matches)) == sorted(
            match for match in containment_scores if match[2] >= threshold
        )


def test_distinguishes_licenses_and_detects_multiline_notices(spark, tmp_path):
    expected = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "Licensed under CC BY 4.0": "cc-by",
        "# Permission is hereby granted, free of\n# charge, to anyone obtaining a copy\n# of this software": "mit",
        "Released under the Apache License": "apache",
        "under the GNU Lesser General Public License. ALL RIGHTS RESERVED": "all-rights-reserved,gpl,lgpl",
        "Er kam mit dem Zug, a general of the public": "",
    }
    texts = [
        f"{generate_text(n, 13 * n)}\n{notice}\n{generate_text(-n, 50)}"
        for n, notice in enumerate(expected)
    ]
    actual = by_id(
        jobs.license_report(
            spark,
            write_tables(spark, tmp_path, documents=make_documents_df(spark, texts)),
        )
    )
    assert [actual[n].labels for n in range(len(texts))] == list(expected.values())
    assert actual[0].score == 1 and 0.8 <= actual[2].score < 1 and actual[5].score == 0


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "MIT-License;mit_license mit licenses MİT license émit license",
        f"{generate_text(1, 99_000)} Apache\nLICENSE",
    ]
    rows = [(n, text, None) for n, text in enumerate(texts)] + [
        (None, "all rights reserved, mit license", "")
    ] * 2
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "words", "labels", "text_hash", "token"
    )
    actual = jobs.license_report(
        spark, write_tables(spark, tmp_path, documents=docs_df)
    ).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        (doc_id, *expected_base_columns(text)) for doc_id, text, _ in rows
    )
    assert [row.labels for row in actual if row.doc_id is None] == [
        "all-rights-reserved,mit"
    ] * 2
    assert scan_licenses(docs_df.limit(0)).count() == 0


def test_scans_supplied_documents_without_python_udfs(spark, medium_dir, capsys):
    report_df = jobs.license_report(spark, medium_dir)
    actual = by_id(report_df)
    for doc in read_input_rows(medium_dir):
        row = actual[doc["doc_id"]]
        assert row[1:6] == expected_base_columns(doc["text"])
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert not row.labels or re.search("(?i)licens|reserved", doc["text"])
    report_df.explain()
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", capsys.readouterr().out
    )
