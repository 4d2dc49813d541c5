import random
from collections import Counter

import pyarrow as pa

from holdfast.llm import chunk_dedup, jobs
from holdfast.llm.chunk_dedup import (
    ChunkingConfig,
    gear_hashes,
    remove_repeated_passages,
)
from holdfast.llm.spans import replace_spans
from holdfast.llm.words import Words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    make_documents_df,
    generate_text,
    make_df,
    read_input_rows,
    with_conflicting_columns,
)


def tokenize_words(*texts: str) -> Words:
    return Words(pa.array(texts, pa.large_string()))


def get_chunk_runs(text: str) -> set[tuple[str, ...]]:
    return {
        tuple(text.split()[start:end])
        for start, end in zip(*ChunkingConfig().runs(tokenize_words(text)))
    }


def get_ngrams(text: str, ngram_size: int) -> list[tuple[str, ...]]:
    words = text.split()
    return [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]


def test_gear_hash_matches_rolling_hash_and_resets_per_text():
    texts = [generate_text(1, 30), "", "a b", generate_text(2, 30)]
    expected = []
    for text in texts:
        rolling_hash, data = 0, text.encode()
        for offset, byte in enumerate(data):
            rolling_hash = (2 * rolling_hash + int(chunk_dedup.GEAR[byte])) % 2**16
            if data[offset + 1 : offset + 2] in (b"", b" "):
                expected.append(rolling_hash)
    assert gear_hashes(tokenize_words(*texts)).tolist() == expected


def test_insertion_changes_only_nearby_chunk_boundaries():
    words = generate_text(3, 600).split()
    before = set(ChunkingConfig().borders(tokenize_words(" ".join(words))).tolist())
    after = (
        ChunkingConfig()
        .borders(tokenize_words(" ".join([*words[:300], "new", *words[300:]])))
        .tolist()
    )
    changed = before ^ {boundary - (boundary > 300) for boundary in after}
    assert all(285 < boundary < 325 for boundary in changed) and len(before) > 60


def test_repeated_51_word_passage_shares_chunk_run_in_any_context():
    for seed in range(300):
        rng = random.Random(seed)
        passage = (
            generate_text(seed, 51) if seed % 2 else " ".join(rng.choices("abc", k=51))
        )
        first, second = (
            f"{generate_text((seed, n), rng.randrange(40))} {passage} {generate_text((n, seed), 9 * n)}"
            for n in (0, 1)
        )
        assert get_chunk_runs(first) & get_chunk_runs(second)


def test_removes_only_later_occurrences_of_duplicate_passages(spark, many_slices):
    passage = generate_text("passage", 120)
    line = generate_text("line", 15)
    texts = [
        f"{generate_text(n, 40 + n)}\n{passage}\n{generate_text(-n, 30)}"
        for n in range(1, 31)
    ]
    texts += [
        texts[0],
        f"{line}\n{generate_text('x', 90)}",
        f"{line}\n{generate_text('y', 90)}",
        f"{generate_text('z', 80)} and {generate_text('z', 80)}",
    ]
    actual = by_id(
        remove_repeated_passages(make_documents_df(spark, texts, partitions=7))
    )
    assert [n for n in range(34) if actual[n].text == texts[n]] == [0, 31, 32, 33]
    for n in range(1, 30):
        ((start, end),) = actual[n].removed
        assert (
            texts[n][start:end].strip() in passage
            and len(texts[n][start:end].split()) >= 85
        )
        assert (
            actual[n].text == texts[n][:start] + texts[n][end:]
            and actual[n].removed_chars == end - start
        )
    assert actual[30].text == ""
    with_intra_doc_dedup = by_id(
        remove_repeated_passages(
            make_documents_df(spark, texts, partitions=1), own_repeats=True
        )
    )
    assert [n for n in range(34) if with_intra_doc_dedup[n] != actual[n]] == [33]
    assert with_intra_doc_dedup[33].text.startswith(f"{generate_text('z', 80)} and")


def test_handles_edge_cases_and_empty_input(spark):
    long_text = generate_text(1, 150_000)
    rows = [(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS[:-1])] + [
        (20, long_text, ""),
        (20, long_text, ""),
        (None, long_text, ""),
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows), "variant", "spans", "removed"
    )
    actual = Counter(
        (row.doc_id, row.text) for row in remove_repeated_passages(docs_df).collect()
    )
    assert actual == Counter([*(row[:2] for row in rows[:-1]), (None, "")])
    assert remove_repeated_passages(docs_df.limit(0)).count() == 0


def test_removes_supplied_document_text_iff_previously_seen(spark, medium_dir):
    actual = by_id(jobs.deduplicate_passages(spark, medium_dir))
    seen_hashes = {25: set(), 51: set()}
    for doc in sorted(read_input_rows(medium_dir), key=lambda doc: doc["doc_id"]):
        text, row = doc["text"], actual[doc["doc_id"]]
        assert row.removed or seen_hashes[51].isdisjoint(
            map(hash, get_ngrams(text, 51))
        )
        assert all(
            hash(get_ngrams(text[start:end], 25)[0]) in seen_hashes[25]
            for start, end in row.removed
        )
        for ngram_size, hashes in seen_hashes.items():
            hashes.update(map(hash, get_ngrams(text, ngram_size)))
        assert row.text == replace_spans(text, map(tuple, row.removed), "")
