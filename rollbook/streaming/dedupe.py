"""Deduplicate a stream, regardless of how often or how late duplicates arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from rollbook.sinks.folders import LoadPartitionedTable
from rollbook.streaming.runner import StreamSettings, append_stream


def deduplicate_stream(stream: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit each distinct combination of `columns` in its first micro-batch. Requires update mode.

    `dropDuplicates` would shuffle every duplicate of a record to one task, whereas an aggregation
    combines them before the shuffle. A record is new if and only if it has been seen in a single
    batch. The batch timestamp identifies the batch, even on replay.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def dedupe_continuously(
    records: DataFrame,
    columns: Sequence[str],
    table: LoadPartitionedTable,
    settings: StreamSettings,
) -> StreamingQuery:
    """Append each new combination of `columns` to the table. Nulls compare as equal."""
    return append_stream(deduplicate_stream(records, columns), table, settings)
