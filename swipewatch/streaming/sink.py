"""An idempotent ``foreachBatch`` sink that commits each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from swipewatch.session import with_settings
from swipewatch.sources.filesystem import list_names
from swipewatch.sources.scratch import materialize, scratch_scope
from swipewatch.sources.store import StoreTransaction, Store

_STREAM_SETTINGS = {
    # Keep state on disk and checkpoint only the changes from each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # No output waits for a watermark, so state eviction can be deferred to the next batch with data.
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


def write_batches(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame, StoreTransaction], None] | None,
    interval: str | None = None,
    state_partitions: int | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``stream`` in its own session, calling ``process_batch`` in one ``store`` transaction per batch.

    Results and the batch ID are committed atomically. A batch that Spark replays after a restart has therefore been
    either fully applied, and is skipped, or not applied at all. Without ``process_batch``, batches only build up
    streaming state. Without a trigger ``interval`` such as ``"5 minutes"``, the query stops once it has caught up.

    ``state_partitions`` defaults to one per core and cannot be changed after the first run. Size it for the
    volume that the feed is expected to reach.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(store.spark):
            # Even a skipped batch must be fully consumed, or Spark does not commit its own state.
            materialized = materialize(batch, store.spark)
            last_batch_id = store.value("last_batch")
            if process_batch and (
                last_batch_id is None
                or (batch_id > last_batch_id and not materialized.isEmpty())
            ):
                with store.change() as txn:
                    process_batch(materialized, txn)
                    txn.put("last_batch", batch_id)

    partitions = state_partitions or store.spark.sparkContext.defaultParallelism
    writer = with_settings(
        stream, {**_STREAM_SETTINGS, "spark.sql.shuffle.partitions": str(partitions)}
    ).writeStream
    writer = (
        writer.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .option("checkpointLocation", _checkpoint_path(store))
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()


def has_committed_batch(store: Store) -> bool:
    """Return whether a stream writing to ``store`` has committed at least one batch."""
    return any(
        name.isdigit()
        for name in list_names(store.spark, f"{_checkpoint_path(store)}/commits")
    )


def _checkpoint_path(store: Store) -> str:
    return f"{store.path}/checkpoint"
