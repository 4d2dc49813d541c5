from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from holdfast.llm import jobs
from holdfast.llm.bag_minhash import Bags, shingle_bags, compute_signatures
from holdfast.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from holdfast.llm.words import mix64
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    apply_random_edits,
    generate_text,
    make_df,
    read_input_rows,
    with_conflicting_columns,
)


def brute_force_classes(texts: dict) -> dict:
    bags = {}
    for doc_id, text in texts.items():
        words = (text or "").lower().split()
        bags[doc_id] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    classes, inverted_index = {doc_id: doc_id for doc_id in texts}, defaultdict(list)
    for doc_id, bag in bags.items():
        overlaps = Counter()
        for shingle, count in bag.items():
            overlaps.update(
                {
                    other_id: min(count, bags[other_id][shingle])
                    for other_id in inverted_index[shingle]
                }
            )
            inverted_index[shingle].append(doc_id)
        for other_id, overlap in overlaps.items():
            if 2 * overlap >= bag.total() and 5 * overlap >= 4 * (
                bag.total() + bags[other_id].total() - overlap
            ):
                low, high = sorted((classes[doc_id], classes[other_id]))
                classes = {
                    member: low if label == high else label
                    for member, label in classes.items()
                }
    return classes


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ([1] * 50, [1] * 40 + [0] * 10),
        ([7], [5]),
        ([1000, 3, 1], [600, 0, 300]),
        ([1, 2, 3, 4], [4, 3, 2, 1]),
        ([1, 0], [0, 1]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(first, second):
    weights = np.array([first, second])
    bags = Bags(
        mix64(np.nonzero(weights)[1] + 1),
        weights[weights > 0],
        np.cumsum([0, *np.count_nonzero(weights, axis=1)]),
    )
    match_rate = np.mean(
        [np.equal(*compute_signatures(bags, 256, seed)) for seed in range(40)]
    )
    assert match_rate == pytest.approx(
        weights.min(axis=0).sum() / weights.max(axis=0).sum(), abs=0.02
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = pa.array(
        [generate_text(1, 30_000), "", "a b", "a b c d e " * 99, generate_text(2, 50)],
        pa.large_string(),
    )
    unbatched = [
        compute_signatures(shingle_bags(texts[n : n + 1], 5), 64, 1)[0]
        for n in range(len(texts))
    ]
    assert (compute_signatures(shingle_bags(texts, 5), 64, 1) == unbatched).all()


@pytest.mark.parametrize("block_texts", [8, 512])
def test_classes_match_brute_force(spark, block_texts):
    texts = [generate_text("chain", 300)]
    for step in range(25):
        texts.append(apply_random_edits(texts[-1], step, 4))
    texts += [
        apply_random_edits(generate_text("loose", 150), n, n % 6) for n in range(90)
    ] + [generate_text("loose", 150).upper()] * 40
    texts += [apply_random_edits(texts[31], n, 1) for n in range(9)] + [
        generate_text(n, 60) for n in range(20)
    ]
    texts += ["a b c d e " * 10, "a b c d e " * 11, "a b c d e " * 30]
    actual = near_duplicate_classes(
        make_documents_df(spark, texts), NearDuplicateConfig(block_texts=block_texts)
    ).collect()
    assert len(actual) == len(texts) and dict(actual) == brute_force_classes(
        dict(enumerate(texts))
    )


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 150_000)
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, long_text, "a"),
        (20, long_text, "a"),
    ]
    rows += [(21, apply_random_edits(long_text, 1, 99), "b"), (None, long_text, "c")]
    docs = with_conflicting_columns(
        make_df(spark, rows), "class_id", "node", "row", "repeat"
    )
    expected = [
        (0, 0),
        (1, 0),
        (2, 0),
        *((n, n) for n in range(3, 8)),
        (20, 20),
        (20, 20),
        (21, 20),
        (None, None),
    ]
    assert Counter(map(tuple, near_duplicate_classes(docs).collect())) == Counter(
        expected
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated.collect()) == Counter(
        [0, 3, 4, 5, 6, 7, 20, None]
    )
    assert drop_near_duplicates(docs.limit(0)).count() == 0


def test_classes_match_brute_force_on_sample_data(spark, medium_dir):
    expected = brute_force_classes(
        {doc["doc_id"]: doc["text"] for doc in read_input_rows(medium_dir)}
    )
    assert dict(jobs.find_near_duplicates(spark, medium_dir).collect()) == expected


def test_tie_break_for_same_id_and_text_is_order_independent(spark):
    rows = [(1, generate_text(1, 30), source) for source in "cab"]
    for input_rows in (rows, rows[::-1]):
        assert [
            row.source
            for row in drop_near_duplicates(
                make_df(spark, input_rows, partitions=1)
            ).collect()
        ] == ["a"]
