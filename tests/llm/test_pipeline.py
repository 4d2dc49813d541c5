from collections import Counter

import corpus_pipeline
from holdfast import cli
from holdfast.llm import jobs
from holdfast.llm.near_duplicates import near_duplicate_classes
from holdfast.llm.secret_scan import find_secrets
from holdfast.llm.tables import read_corpus_table
from holdfast.sources.store import Output
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    by_id,
    generate_text,
    make_df,
    write_tables,
    read_input_rows,
    with_conflicting_columns,
)


def test_each_stage_consumes_previous_stage_output(spark, medium_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, medium_dir, str(tmp_path)).collect()
    tables = [
        Output(spark, str(tmp_path)).table(name).read()
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        table.dtypes == read_corpus_table(spark, medium_dir, "documents").dtypes
        for table in tables
    )
    filtered, deduplicated, redacted = map(by_id, tables[:3])

    low_quality_ids = [
        label["doc_id"]
        for label in read_input_rows(medium_dir, "labels")
        if label["quality"] == 0
    ]
    assert len(filtered.keys() & low_quality_ids) <= 0.1 * len(low_quality_ids) and len(
        filtered
    ) > 0.75 * len(read_input_rows(medium_dir))
    assert (
        deduplicated.keys()
        == {row.class_id for row in near_duplicate_classes(tables[0]).collect()}
        < filtered.keys()
    )
    assert redacted.keys() == deduplicated.keys() and all(
        row.n_chars == len(row.text) for row in redacted.values()
    )
    assert [
        find_secrets(table).filter("size(findings) > 0").isEmpty()
        for table in tables[1:3]
    ] == [False, True]
    mixed = tables[3].collect()
    assert (
        all(row == redacted[row.doc_id] for row in mixed)
        and max(Counter(mixed).values()) > 1
    )
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row.doc_id for row in mixed
    )


def test_handles_edge_cases_and_empty_input(spark, tmp_path):
    rows = (
        [(n, text, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
        + [(20, generate_text(1, 40), None)] * 2
        + [(None, generate_text(2, 40), None)]
    )
    docs = with_conflicting_columns(
        make_df(spark, rows), "row", "size", "kept", "length", "findings", "a.b"
    )
    labels = make_df(spark, [(20, 1), (None, 1), (3, None)], "doc_id long, quality int")
    pieces = corpus_pipeline.run(
        spark, write_tables(spark, tmp_path / "odd", documents=docs, labels=labels)
    )
    # Before mixing, source "a" has 10 words (target: 30) and the null source has two 40-word documents (target: 60).
    assert Counter(row.doc_id for row in pieces.collect()) in (
        {4: 3, 20: 1},
        {4: 3, None: 1},
    )
    assert corpus_pipeline.run(
        spark,
        write_tables(spark, tmp_path / "none", documents=docs.limit(0), labels=labels),
    ).isEmpty()


def test_cli_runs_corpus_job(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "create_session", lambda: spark)
    cli.main(
        [
            "embedding_neighbours",
            "--data-dir",
            small_dir,
            "--output-dir",
            str(tmp_path),
            "--k",
            "2",
        ],
        [jobs],
    )
    assert {
        row["rank"]
        for row in Output(spark, str(tmp_path)).table("result").read().collect()
    } == {1, 2}


def test_cli_writes_training_sequences_and_conversations(
    spark, small_dir, tmp_path, monkeypatch
):
    def run_job(job: str) -> list:
        cli.main(
            [job, "--data-dir", small_dir, "--output-dir", str(tmp_path / job)], [jobs]
        )
        return Output(spark, str(tmp_path / job)).table("result").read().collect()

    monkeypatch.setattr(cli, "create_session", lambda: spark)
    sequences = run_job("training_sequences")
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == {
        doc["doc_id"] for doc in read_input_rows(small_dir)
    }
    assert all(
        row.offsets[0] == 0 and row.offsets[-1] < len(row.ids) / 4 <= 4096
        for row in sequences
    )
    n_segments = sum(len(row.segments) for row in run_job("formatted_conversations"))
    assert n_segments == 3 * len(read_input_rows(small_dir, "conversations"))
