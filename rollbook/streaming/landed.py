"""Preconfigured streams over a data directory with one Parquet landing directory per table.

Each function starts a stream, or resumes it from its checkpoint, and writes to `output_dir`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollbook.clock import REPORT_CLOCK, RunClock
from rollbook.schemas import CSV_FIELDS, FINAL_SCHEMA
from rollbook.sinks.folders import LoadPartitionedTable
from rollbook.sinks.keyed import KeyedTable
from rollbook.sources.tables import (
    read_sources,
    union_sources,
    read_table_stream,
    drop_null_ids,
)
from rollbook.streaming.dedupe import dedupe_continuously
from rollbook.streaming.final import (
    append_final_continuously,
    upsert_final_continuously,
)
from rollbook.streaming.incidents import INCIDENT_KEYS, INCIDENT_SCHEMA, track_incidents
from rollbook.streaming.monitor import WINDOW_KEYS, WINDOW_SCHEMA, monitor_quality
from rollbook.streaming.overdue import ALERT_SCHEMA, alert_on_overdue_records
from rollbook.streaming.runner import StreamSettings


class RunningStream(NamedTuple):
    """A started streaming query and its sink table."""

    query: StreamingQuery
    table: LoadPartitionedTable | KeyedTable


def final_layer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: StreamSettings,
    clock: RunClock = REPORT_CLOCK,
) -> RunningStream:
    """Append FINAL rows as soon as a user's records have arrived from both sources."""
    table = LoadPartitionedTable(spark, output_dir, FINAL_SCHEMA)
    query = append_final_continuously(
        *_read_source_streams(spark, data_dir), table, settings, clock
    )
    return RunningStream(query, table)


def final_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    settings: StreamSettings,
    clock: RunClock = REPORT_CLOCK,
) -> RunningStream:
    """Upsert one current FINAL row per user as records arrive from either source."""
    table = KeyedTable(spark, output_dir, FINAL_SCHEMA, ["user_id"])
    query = upsert_final_continuously(
        *_read_source_streams(spark, data_dir), table, settings, clock
    )
    return RunningStream(query, table)


def dedupe(
    spark: SparkSession, data_dir: str, output_dir: str, settings: StreamSettings
) -> RunningStream:
    """Deduplicate CSV records, regardless of how often or how late they are resent."""
    records = read_table_stream(spark, data_dir, "csv_users").select(
        "user_id", *CSV_FIELDS
    )
    table = LoadPartitionedTable(spark, output_dir, records.schema)
    return RunningStream(
        dedupe_continuously(records, records.columns, table, settings), table
    )


def quality_windows(
    spark: SparkSession, data_dir: str, output_dir: str, settings: StreamSettings
) -> RunningStream:
    """Count rows, late arrivals and invalid values in two-day windows of export time."""
    table = KeyedTable(spark, output_dir, WINDOW_SCHEMA, WINDOW_KEYS)
    records = union_sources(*_read_source_streams(spark, data_dir))
    return RunningStream(monitor_quality(records, table, settings), table)


def unmatched_timeout(
    spark: SparkSession, data_dir: str, output_dir: str, settings: StreamSettings
) -> RunningStream:
    """Emit an alert for each CSV record with no matching workbook record within a week."""
    table = LoadPartitionedTable(spark, output_dir, ALERT_SCHEMA)
    query = alert_on_overdue_records(
        *_read_source_streams(spark, data_dir), table, settings
    )
    return RunningStream(query, table)


def failure_alerts(
    spark: SparkSession, data_dir: str, output_dir: str, settings: StreamSettings
) -> RunningStream:
    """Group each installation's critical log lines into incidents."""
    table = KeyedTable(spark, output_dir, INCIDENT_SCHEMA, INCIDENT_KEYS)
    lines = read_table_stream(spark, data_dir, "run_logs")
    return RunningStream(track_incidents(lines, table, settings), table)


def _read_source_streams(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table_stream(spark, data_dir, "csv_users"), read_table_stream(
        spark, data_dir, "sheet_users"
    )
