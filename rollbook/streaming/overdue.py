"""Emit an alert for each CSV record with no matching workbook record by its deadline.

Event time is the maximum `received_at` seen so far, so alerts do not depend on processing time or
batch boundaries. Records must arrive in `received_at` order across both streams.

The streaming state holds one small row per user with the arrival time of their first workbook
record. Each micro-batch stages its CSV records together with the state row of every user in the
batch. Deadlines can then be evaluated using only the batches from the last timeout period, no
matter how long ago the matching record arrived.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.dates import timestamp_literal
from rollbook.operators.skew import salted_join
from rollbook.schemas import BIGINT, TIMESTAMP, build_schema
from rollbook.sinks.folders import LoadPartitionedTable, numbered
from rollbook.sinks.notes import JsonCheckpoint
from rollbook.sources.tables import is_from_source, union_sources, drop_null_ids
from rollbook.streaming.runner import StreamSettings, start_stream

ALERT_SCHEMA = build_schema(row_id=BIGINT, user_id=BIGINT, deadline=TIMESTAMP)


def alert_on_overdue_records(
    csv_df: DataFrame,
    sheet_df: DataFrame,
    alerts: LoadPartitionedTable,
    settings: StreamSettings,
    timeout: timedelta = timedelta(hours=168),
) -> StreamingQuery:
    """Append an alert for each missed deadline. A late match does not retract the alert."""
    received_at = col("received_at")
    deadline = col("deadline")
    records = union_sources(csv_df, sheet_df)
    user_state = records.groupBy("user_id").agg(
        F.min(when(is_from_source("sheet"), received_at)).alias("partner_at"),
        F.max(received_at).alias("latest_at"),
    )
    csv_deadlines = drop_null_ids(csv_df).select(
        "row_id", "user_id", (received_at + timeout).alias("deadline")
    )
    updates = csv_deadlines.unionByName(user_state, allowMissingColumns=True)
    staging_table = LoadPartitionedTable(
        csv_df.sparkSession, f"{settings.checkpoint}/news", updates.schema
    )
    # Recent batch IDs, each with the event time up to which it evaluated deadlines.
    progress = JsonCheckpoint(csv_df.sparkSession, f"{settings.checkpoint}/times")

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        batch_times = {
            prior_id: datetime.fromisoformat(event_time)
            for prior_id, event_time in progress.read() or []
            if prior_id < batch_id
        }
        previous_time = max(batch_times.values(), default=datetime.min)
        staging_table.write(numbered(batch_id), batch_df)
        current_df = staging_table.read([numbered(batch_id)])
        current_time = max(
            previous_time,
            current_df.agg(F.max("latest_at")).first()[0] or previous_time,
        )

        recent_batch_ids = [
            prior_id
            for prior_id, event_time in batch_times.items()
            if previous_time - event_time <= timeout
        ]
        recent_df = staging_table.read(map(numbered, recent_batch_ids))
        pending_df = current_df.union(
            recent_df.filter(deadline >= timestamp_literal(previous_time))
        )
        expired_df = pending_df.filter(
            deadline < timestamp_literal(current_time)
        ).select(*ALERT_SCHEMA.names)
        batch_times[batch_id] = current_time
        progress.write(
            [(n, batch_times[n].isoformat()) for n in (*recent_batch_ids, batch_id)]
        )
        alerts.write(
            numbered(batch_id),
            _filter_unmatched(expired_df, current_df.union(recent_df)),
        )

    return start_stream(updates, alerts, settings, write_batch)


def _filter_unmatched(expired_df: DataFrame, updates: DataFrame) -> DataFrame:
    match_received_at = col("partner_at")
    earliest_matches = (
        updates.filter(match_received_at.isNotNull())
        .groupBy("user_id")
        .agg(F.min(match_received_at).alias("partner_at"))
    )
    return (
        salted_join(expired_df, earliest_matches, ["user_id"], "left")
        .filter(match_received_at.isNull() | (match_received_at > col("deadline")))
        .select(*expired_df.columns)
    )
