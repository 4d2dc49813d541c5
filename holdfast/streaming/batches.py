"""Micro-batch runner for streaming queries that write to stored tables."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from holdfast.sources.store import Output

BatchHandler = Callable[[DataFrame, str], None]

# Rows are deduplicated however late they arrive, so no watermark evicts their IDs from state. RocksDB keeps that state
# on disk and checkpoints only each batch's changes, so the cost per batch stays constant as the state grows.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_query_start_lock = threading.Lock()


def run_micro_batches(
    stream_df: DataFrame,
    output: Output,
    handler: BatchHandler,
    trigger_interval: str | None = None,
) -> None:
    """Pass each non-empty micro-batch to ``handler`` with a tag that is stable when a restart replays the batch.

    Stored tables skip a write that repeats their last committed tag, so rows are written exactly once. The query stops
    after processing all available data unless ``trigger_interval`` is set, for example to ``"1 minute"``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if batch_df.persist().count():
                handler(batch_df, f"batch{batch_id}")
        finally:
            batch_df.unpersist()

    query = _start_query(
        stream_df.writeStream.foreachBatch(process_batch)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .option("checkpointLocation", output.path("stream_checkpoint")),
        output,
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _start_query(writer: DataStreamWriter, output: Output) -> StreamingQuery:
    """Start the query with RocksDB state, then restore the session config, since the query copies it at startup."""
    conf = output.spark.conf
    with _query_start_lock:
        original_conf = {name: conf.get(name, None) for name in _STATE_STORE_CONFIG}
        try:
            for name, value in _STATE_STORE_CONFIG.items():
                conf.set(name, value)
            return writer.start()
        finally:
            for name, value in original_conf.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)
