import math
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from holdfast.llm import jobs
from holdfast.llm.configurations import solve_bounded_knapsack, plan_sequences
from holdfast.llm.packing import assemble_sequences, pack
from holdfast.llm.stages import TOKENIZER_FILE
from holdfast.llm.tokens import ID_TYPE, load_tokenizer, tokenize_documents
from holdfast.operators.ordered import row_numbers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    make_df,
    read_input_rows,
    with_conflicting_columns,
)


def expected_pieces(tokenizer, texts: dict, capacity: int) -> list[tuple]:
    pieces = []
    for doc_id, text in texts.items():
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece_index, start in enumerate(range(0, len(token_ids), capacity)):
            chunk = token_ids[start : start + capacity]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(chunk),
                    np.array(chunk, ID_TYPE).tobytes(),
                )
            )
    return sorted(pieces)


def count_gapless_sequences(rows, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


@pytest.mark.parametrize(
    ("file_name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, file_name, by_word):
    texts = [
        *EDGE_CASE_TEXTS,
        "a<|endoftext|>b <|startoftext|> a.'s b,,. it's. 1.5 é. x",
        ".y",
        generate_text(1, 30_000),
    ]
    tokenizer = load_tokenizer(file_name)
    actual = tokenize_documents(
        with_conflicting_columns(make_documents_df(spark, texts), "ids", "piece"),
        tokenizer,
        1,
        64,
        by_word,
    )
    assert sorted(map(tuple, actual.collect())) == expected_pieces(
        tokenizer, dict(enumerate(texts)), 64
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 12), st.integers(1, 30), st.integers(0, 4)),
        min_size=1,
        max_size=4,
    )
)
def test_knapsack_matches_brute_force(items):
    lengths, weights, available = np.array(items).T
    choices = [
        np.array(counts)
        for counts in product(*(range(count + 1) for count in available))
    ]
    solution = solve_bounded_knapsack(lengths, weights.astype(float), available, 20)
    assert (solution <= available).all() and solution @ lengths <= 20
    assert solution @ weights == max(
        choice @ weights for choice in choices if choice @ lengths <= 20
    )


@settings(deadline=None, database=None, max_examples=40)
@given(
    st.dictionaries(
        st.integers(1, 100), st.integers(1, 5) | st.integers(1, 10**12), max_size=90
    )
)
def test_plan_assigns_every_piece_exactly_once(histogram):
    assigned = Counter()
    for configuration, count in plan_sequences(histogram, 100).items():
        assert (
            count > 0
            and 0 < sum(length * n_pieces for length, n_pieces in configuration) <= 100
        )
        assigned.update(
            {length: n_pieces * count for length, n_pieces in configuration}
        )
    assert assigned == histogram


def test_plan_is_optimal_on_best_fit_decreasing_worst_case():
    assert (
        plan_sequences({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100).total() == 9000
    )


def test_packed_sequences_round_trip(spark, many_slices):
    rows = (
        [(n, generate_text(n, n * 3), "web") for n in range(40)]
        + [(None, None, None)]
        + [(7, generate_text(7, 21), "web")] * 30
    )
    pieces = tokenize_documents(
        make_df(spark, rows), load_tokenizer(TOKENIZER_FILE), 1, 128, by_word=True
    )
    packed = pack(
        with_conflicting_columns(pieces, "offset", "rank", "row", "draw"), 128
    )
    packed_rows = packed.collect()
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    assert len(packed_rows) == pieces.count() and count_gapless_sequences(
        packed_rows, 128
    ) == len(sequences)
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert (
            sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id
            and row.rank == "clash"
        )


def test_pack_handles_empty_input_and_rejects_invalid_lengths(spark):
    pieces = make_df(
        spark, [(1, 0, 11), (2, 0, None)], "doc_id long, piece int, length long"
    )
    assert pack(pieces.limit(0), 10).count() == 0
    with pytest.raises(ValueError, match="1 to 10 tokens"):
        pack(pieces, 10)


def test_packing_is_near_optimal_on_sample_data(spark, medium_dir):
    rows = jobs.pack_documents(spark, medium_dir).collect()
    texts = {doc["doc_id"]: doc["text"] for doc in read_input_rows(medium_dir)}
    expected = expected_pieces(load_tokenizer(TOKENIZER_FILE), texts, 4096)
    assert sorted(row[:5] for row in rows) == [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    ]
    assert (
        count_gapless_sequences(rows, 4096)
        <= math.ceil(sum(row.length for row in rows) / 4096) + 1
    )


def test_skewed_doc_id_is_ranked_deterministically_across_partitions(
    spark, many_slices, monkeypatch
):
    ranked = []

    def spy_row_numbers(*args):
        ranked.append(row_numbers(*args))
        return ranked[-1]

    monkeypatch.setattr("holdfast.llm.packing.row_numbers", spy_row_numbers)
    pieces = spark.range(2000, numPartitions=5).selectExpr(
        "id", "BIGINT(NULL) AS doc_id", "0 AS piece", "5 AS length"
    )
    assert [
        row.id for row in pack(pieces, 20).orderBy("sequence_id", "offset").collect()
    ] == list(range(2000))
    assert (
        max(Counter(ranked[0].selectExpr("spark_partition_id()").collect()).values())
        < 500
    )
