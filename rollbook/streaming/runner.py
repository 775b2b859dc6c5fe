"""Shared trigger, state store and batch commit handling for streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollbook.session import temporary_settings
from rollbook.sinks.folders import LoadPartitionedTable, numbered
from rollbook.sinks.keyed import KeyedTable
from rollbook.workspace import path_exists

# Streams must not drop late rows, so state never expires and has to be stored off-heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint directory on shared storage, unique to this stream. Restarting with
            the same directory resumes the stream.
        interval: Trigger interval, such as `1 minute`. If unset, the stream processes all
            available data and stops.
        state_partitions: Number of state store partitions. Defaults to the session's shuffle
            partitions and cannot be changed after the first run.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


def start_stream(
    df: DataFrame,
    table: LoadPartitionedTable | KeyedTable,
    settings: StreamSettings,
    write_batch: Callable[[int, DataFrame], object],
    output_mode: str = "update",
) -> StreamingQuery:
    """Start a query that calls `write_batch` for each micro-batch not yet committed to `table`."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Spark saves state only when a batch is computed, so a batch replayed after a crash
            # must still be executed.
            batch_df.write.format("noop").mode("append").save()
        else:
            write_batch(batch_id, batch_df)

    spark = df.sparkSession
    checkpoint = f"{settings.checkpoint}/stream"
    if not path_exists(spark, checkpoint) and table.last_batch() is not None:
        # Batch IDs would restart from zero, and new batches would be mistaken for replays.
        raise ValueError(f"The table has batches that {checkpoint} knows nothing of")
    overrides = {
        key: spark.conf.get(key, value) for key, value in _STATE_DEFAULTS.items()
    }
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    # A streaming query copies the session configuration when it starts.
    with temporary_settings(spark, overrides):
        return writer.start(checkpointLocation=checkpoint)


def append_stream(
    df: DataFrame,
    table: LoadPartitionedTable,
    settings: StreamSettings,
    output_mode: str = "update",
) -> StreamingQuery:
    """Append each micro-batch to the table exactly once, as a separate load partition."""

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        table.write(numbered(batch_id), batch_df)

    return start_stream(df, table, settings, write_batch, output_mode)


def apply_stream(
    changes: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Apply each micro-batch of changes to the table exactly once."""
    return start_stream(changes, table, settings, table.apply)
