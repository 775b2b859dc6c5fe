"""Count rows, late arrivals and invalid values per source in sliding windows of export time."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from rollbook.functions.dates import parse_date
from rollbook.schemas import BIGINT, STRING, TIMESTAMP, build_schema
from rollbook.sinks.keyed import IS_PRESENT, KeyedTable
from rollbook.streaming.runner import StreamSettings, apply_stream

WINDOW_KEYS = ("source", "window_start")
WINDOW_SCHEMA = build_schema(
    source=STRING,
    window_start=TIMESTAMP,
    row_count=BIGINT,
    late_rows=BIGINT,
    null_id_rows=BIGINT,
    no_date_rows=BIGINT,
)


def quality_windows(
    records: DataFrame,
    window_duration: str = "48 hours",
    slide_duration: str = "24 hours",
    late_threshold: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Compute quality metrics per source and window from a batch or streaming union of sources."""
    window = F.window("exported_at", window_duration, slide_duration)
    return (
        records.withColumn("no_date", parse_date(col("dob")).isNull())
        .groupBy("source", window["start"].alias("window_start"))
        .agg(
            count("*").alias("row_count"),
            count_if(col("received_at") - col("exported_at") > late_threshold).alias(
                "late_rows"
            ),
            count_if(col("user_id").isNull()).alias("null_id_rows"),
            count_if("no_date").alias("no_date_rows"),
        )
    )


def monitor_quality(
    records: DataFrame, table: KeyedTable, settings: StreamSettings
) -> StreamingQuery:
    """Continuously upsert quality metrics into `table`.

    Late rows are never dropped. The state holds one row per source and window.
    """
    return apply_stream(
        quality_windows(records).withColumn(IS_PRESENT, lit(True)), table, settings
    )
