"""Check that final streaming output is independent of batching, input order, duplicates and restarts."""

import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from holdfast.sources import store
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.store import Output, StoredTable
from holdfast.sources.tables import stream_table
from holdfast.streaming import requests, requests_sql, watch, watch_sql
from holdfast.streaming.batches import run_micro_batches
from tests.support import (
    assert_matches_sql,
    copy_tables,
    make_customer,
    read_rows,
    write_table,
)


@pytest.fixture
def interrupted(spark, awkward_dir, tmp_path, monkeypatch):
    """Fail a stream just after its second micro-batch is written, then restart it with late and duplicate rows."""

    def run(job, table: str, event_time_col: str):
        rows = sorted(
            read_rows(awkward_dir, table), key=lambda row: row[event_time_col]
        )
        late_rows = rows[: 2 * len(rows) // 3]
        recent_rows = rows[2 * len(rows) // 3 :]
        input_dir = write_table(
            copy_tables(awkward_dir, tmp_path, **{table: recent_rows[::2]}),
            table,
            recent_rows[1::2],
        )

        def inject_failure(write_fn):
            def write_then_fail(stored_table, batch_df, tag, **options):
                write_fn(stored_table, batch_df, tag, **options)
                if tag == "batch1":
                    raise RuntimeError("power cut")

            return write_then_fail

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            patch.setattr(StoredTable, "add", inject_failure(StoredTable.add))
            patch.setattr(StoredTable, "upsert", inject_failure(StoredTable.upsert))
            job(spark, input_dir, f"{tmp_path}/out", files_per_batch=1)
        write_table(
            input_dir, table, late_rows + random.Random(1).sample(recent_rows, 20)
        )
        return job(spark, input_dir, f"{tmp_path}/out", files_per_batch=1)

    return run


@pytest.mark.parametrize(
    "job, table, event_time, sql",
    [
        (
            requests.predict_request_stream,
            "api_requests",
            "requested_at",
            requests_sql.PREDICT_RESPONSES,
        ),
        (
            watch.weekly_drift_stream,
            "weekly_feed",
            "observed_at",
            watch_sql.WEEKLY_DRIFT_REPORT,
        ),
        (watch.current_risk_stream, "score_log", "scored_at", watch_sql.CURRENT_RISK),
    ],
    ids=["requests", "weekly_drift", "current_risk"],
)
def test_restart_does_not_lose_or_duplicate_rows(
    interrupted, awkward_dir, job, table, event_time, sql
):
    assert_matches_sql(interrupted(job, table, event_time), awkward_dir, sql)


def test_prediction_drift_handles_late_arriving_reference_week(
    interrupted, awkward_dir
):
    scores_by_week = {}
    for row in read_rows(awkward_dir, "score_log"):
        if row["prediction"] is not None:
            week_start = row["scored_at"].date() - timedelta(row["scored_at"].weekday())
            scores_by_week.setdefault(week_start, {})[row["score_id"]] = row[
                "prediction"
            ]
    reference = np.sort([*scores_by_week[min(scores_by_week)].values()])
    report = interrupted(
        watch.prediction_drift_stream, "score_log", "scored_at"
    ).collect()

    assert sorted(row.week_start for row in report) == sorted(scores_by_week)
    for row in report:
        scores = np.sort([*scores_by_week[row.week_start].values()])
        distance = (
            np.abs(scores.repeat(len(reference)) - reference.repeat(len(scores))).mean()
            / reference.std()
        )
        assert row[1:4] == pytest.approx(
            (len(scores), scores.mean(), (scores > 0.6).sum())
        )
        assert row.distance == pytest.approx(distance, abs=1e-4) and row.drifted == (
            row.distance >= 0.1
        )


def test_each_batch_upserts_latest_risk_per_customer(spark, awkward_dir, tmp_path):
    score_log = read_rows(awkward_dir, "score_log")
    latest_versions = {}
    for batch in (score_log[::3], score_log[1::3], score_log):
        watch.current_risk_stream(
            spark, write_table(tmp_path, "score_log", batch), f"{tmp_path}/out"
        )
        for row in batch:
            if row["prediction"] is not None:
                version = row["scored_at"], row["score_id"]
                latest_versions[row["customer_id"]] = max(
                    version, latest_versions.get(row["customer_id"], version)
                )
        stored_df = (
            Output(spark, f"{tmp_path}/out")
            .table("current_risk")
            .read()
            .select("customer_id", "score_id")
        )
        assert sorted(stored_df.collect()) == sorted(
            (customer_id, score_id)
            for customer_id, (_, score_id) in latest_versions.items()
        )


def test_many_batches_with_late_duplicates_lose_no_rows_and_limit_path_checks(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(50):
        write_table(
            tmp_path,
            "api_requests",
            [{"request_id": request_id} for request_id in (batch_id, batch_id // 7, 0)],
        )
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    output = Output(session, f"{tmp_path}/out")
    original_exists = store.exists
    exists_calls = []
    monkeypatch.setattr(
        store,
        "exists",
        lambda *args: exists_calls.append(args) or original_exists(*args),
    )
    table = output.table("answers")
    stream_df = stream_table(session, str(tmp_path), "api_requests", 1).dropDuplicates(
        ["request_id"]
    )
    run_micro_batches(
        stream_df, output, lambda batch_df, tag: table.add(batch_df, tag, look_back=1)
    )
    assert len(exists_calls) <= 50
    assert sorted(row.request_id for row in table.read().collect()) == list(range(50))


def test_running_stream_picks_up_promoted_model_and_new_subscriber(
    spark, awkward_dir, tmp_path, monkeypatch
):
    existing_id = read_rows(awkward_dir, "subscribers")[0]["customer_id"]
    first_batch, *later_batches = (
        [
            {
                "request_id": 2 * batch_id + n,
                "customer_id": customer_id,
                "endpoint": "/predict",
            }
            for n, customer_id in enumerate((existing_id, "new"))
        ]
        for batch_id in range(3)
    )
    input_dir = copy_tables(awkward_dir, tmp_path, api_requests=first_batch)
    model_dir = f"{tmp_path}/models"
    for batch in later_batches:
        write_table(input_dir, "api_requests", batch)
    registry = ModelRegistry(spark, input_dir, model_dir)
    original_add = StoredTable.add
    initial_version = registry.served().model_version

    def add_then_update_sources(stored_table, batch_df, tag, **options):
        original_add(stored_table, batch_df, tag, **options)
        if tag == "batch0":
            registry.promote(4)
        elif tag == "batch1":
            write_table(input_dir, "subscribers", [make_customer("new")])

    monkeypatch.setattr(StoredTable, "add", add_then_update_sources)
    responses_df = requests.predict_request_stream(
        spark, input_dir, f"{tmp_path}/out", model_dir, files_per_batch=1
    )
    assert Counter(row.model_version for row in responses_df.collect()) == {
        initial_version: 1,
        None: 2,
        4: 3,
    }
