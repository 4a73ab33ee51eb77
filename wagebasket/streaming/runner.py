"""Run streaming queries that write to stored tables.

These streams have no watermark, because statistics arrive years late and must still be included.
State is therefore kept on disk, in RocksDB or in a stored table, and never on the heap.
"""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

BatchHandler = Callable[[DataFrame, str], None]

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Queries that start concurrently must not see each other's temporary session settings.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Stream read options. Without a trigger `interval` (e.g. "5 minutes"), the query stops once caught up."""

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = Pace()


def consume_rows(
    stream: DataFrame, handler: BatchHandler, folder: str, options: Pace
) -> None:
    """Call `handler` with each micro-batch of a stateless stream and a label for idempotent writes.

    On restart, Spark replays the unfinished batch with the same label, and stored tables skip
    writes that are already committed. The checkpoint is kept under `folder` alongside those tables;
    neither may be reset without the other.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(lambda batch, batch_id: handler(batch, f"batch-{batch_id}"))
    )
    if options.interval is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=options.interval)
    with _query_start_lock, _state_store_defaults(stream.sparkSession):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def consume_updates(
    aggregate: DataFrame, handler: BatchHandler, folder: str, options: Pace
) -> None:
    """Run `consume_rows` on a streaming aggregation, passing each batch's updated groups to `handler`."""

    def materialize_and_handle(batch: DataFrame, label: str) -> None:
        # Spark commits state only if the batch is fully materialized, even on a replay.
        batch.persist().count()
        try:
            handler(batch, label)
        finally:
            batch.unpersist()

    consume_rows(aggregate, materialize_and_handle, folder, options)


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store settings. A query copies them at startup."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
