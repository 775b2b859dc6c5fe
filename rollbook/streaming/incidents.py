"""Group streaming critical log lines into incidents per installation.

Late lines are never dropped and may merge two existing incidents. Spark's session windows do not
support update mode, so each micro-batch merges its new lines into the stored incidents instead.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when, window
from pyspark.sql.streaming import StreamingQuery

from rollbook.operators.columns import union_with_source_label
from rollbook.runlogs.entries import parse_lines
from rollbook.schemas import BIGINT, TIMESTAMP, build_schema
from rollbook.sinks.keyed import KeyedTable
from rollbook.streaming.dedupe import deduplicate_stream
from rollbook.streaming.runner import StreamSettings, start_stream
from rollbook.workspace import materialize

INCIDENT_KEYS = ("log_id", "first_at")
INCIDENT_SCHEMA = build_schema(
    log_id=BIGINT, first_at=TIMESTAMP, last_at=TIMESTAMP, failure_count=BIGINT
)


def track_incidents(
    lines: DataFrame,
    incidents: KeyedTable,
    settings: StreamSettings,
    gap: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Maintain the incidents table, grouping consecutive critical lines at most `gap` apart."""
    candidates = lines.filter(col("line_text").contains(" | CRITICAL | "))
    critical = parse_lines(candidates).filter(col("log_level") == "CRITICAL")
    failures = deduplicate_stream(critical, ["log_id", "line_no", "logged_at"])

    def write_batch(batch_id: int, batch_df: DataFrame) -> None:
        new_spans = materialize(_aggregate_spans(batch_df, gap))
        spans = union_with_source_label(
            {"stored": incidents.rows_for(new_spans), "new": new_spans}, label="origin"
        )
        incidents.exchange(batch_id, *_merge_spans(spans, gap))

    return start_stream(failures, incidents, settings, write_batch)


def _aggregate_spans(failures: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate failures into one span per log and tumbling window of length `gap`.

    Lines in the same window are less than `gap` apart, so they always share an incident.
    """
    return (
        failures.groupBy(
            "log_id", window("logged_at", f"{gap.total_seconds()} seconds")
        )
        .agg(
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
            count("*").alias("failure_count"),
        )
        .drop("window")
    )


def _merge_spans(spans: DataFrame, gap: timedelta) -> tuple[DataFrame, DataFrame]:
    """Merge spans and return the superseded stored incidents and the new or updated incidents.

    A window partition holds at most two spans per `gap` of a log's lifetime, regardless of its
    line count.
    """
    first_at = col("first_at")
    is_new = col("origin") == "new"
    log_window = Window.partitionBy("log_id").orderBy(first_at, "origin")
    previous_end = F.max("last_at").over(
        log_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    start_marker = when(
        previous_end.isNull() | (first_at - previous_end > gap), first_at
    )
    incident_start = F.max("opening").over(log_window)
    sessionized = spans.withColumn("opening", start_marker).withColumn(
        "start", incident_start
    )
    superseded = sessionized.filter(~is_new & (first_at != col("start")))
    upserts = (
        sessionized.groupBy("log_id", col("start").alias("first_at"))
        .agg(
            F.max("last_at").alias("last_at"),
            F.sum("failure_count").alias("failure_count"),
            bool_or(is_new).alias("has_grown"),
        )
        .filter("has_grown")
    )
    return superseded, upserts
