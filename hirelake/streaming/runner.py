"""Helpers for starting streaming queries and building idempotent batch handlers."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from hirelake.session import with_defaults
from hirelake.sources.journal import Journal

BatchHandler = Callable[[DataFrame, int], None]

# Without a watermark, state is never evicted, so it must be kept on disk rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    context = spark.sparkContext
    if not context.master.startswith("local"):
        return _STATE_SETTINGS
    # State partitions are never coalesced, and the default of 200 is too many for local mode.
    return {
        **_STATE_SETTINGS,
        "spark.sql.shuffle.partitions": str(context.defaultParallelism),
    }


def start(
    stream: DataFrame,
    handle_batch: BatchHandler,
    output_path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval `every` (e.g. "5 minutes"), or run it until caught up.

    The checkpoint is stored under `output_path` so that progress and output stay together.
    """
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle_batch)
        .option("checkpointLocation", f"{output_path}/checkpoint")
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    # The query copies the session configuration at startup.
    with with_defaults(stream.sparkSession, _get_stream_settings(stream.sparkSession)):
        return writer.start()


def make_merge_handler(
    target: Journal,
    aggregate_batch: Callable[[DataFrame], DataFrame],
    merge_aggregates: Callable[[DataFrame], DataFrame],
) -> BatchHandler:
    """Build a handler that aggregates each batch and merges the result into `target` by key.

    The batch ID is committed atomically with the rows. Spark retries a batch after a failure,
    and merging it into the stored aggregates again would double-count it.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Reading a batch commits its state, so every batch, even a retry, is read exactly once.
        staged = target.table.stage(aggregate_batch(batch))
        updates = staged.rows
        latest_version = target.latest()
        if latest_version is None:
            target.add(merge_aggregates(updates), batch_id=batch_id)
        elif latest_version.notes["batch_id"] < batch_id:
            existing = target.matching(updates).select(updates.columns)
            target.add(merge_aggregates(updates.union(existing)), batch_id=batch_id)
        target.table.discard(staged)

    return process_batch
