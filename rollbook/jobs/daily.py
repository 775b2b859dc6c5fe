"""Partition RAW by export date and overwrite only the partitions that have new rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import DateType, StructField, StructType

from rollbook.clock import RunClock
from rollbook.operators.columns import union_by_name
from rollbook.operators.skew import find_hot_keys, join_lookup
from rollbook.plans.raw import build_raw
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.schemas import RAW_SCHEMA
from rollbook.sinks.table import write_and_count
from rollbook.workspace import materialize, path_exists

PARTITION_COLUMN = "export_date"


def read_daily_raw(spark: SparkSession, path: str) -> DataFrame:
    """Read RAW with its `export_date` column, which supports partition pruning."""
    return spark.read.schema(
        StructType([*RAW_SCHEMA, StructField(PARTITION_COLUMN, DateType())])
    ).parquet(path)


def reload_changed_days(
    sources: Sequence[DataFrame],
    path: str,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
) -> int:
    """Overwrite each partition with new or late-arriving data; return the number of rows written.

    The sources are append-only, so a partition is stale if and only if its source and target row
    counts differ. This requires no state between runs and also repairs partitions left
    incomplete by an interrupted run.
    """
    spark = sources[0].sparkSession
    source_df = union_by_name(sources).withColumn(
        PARTITION_COLUMN, col("exported_at").cast("date")
    )
    if path_exists(spark, path):
        source_df = _filter_to_changed_days(source_df, read_daily_raw(spark, path))
    salt = find_hot_keys(source_df, [PARTITION_COLUMN]).slice_of(
        [PARTITION_COLUMN], source_df.columns
    )
    raw_df = build_raw(
        [source_df.withColumn("slice", salt)],
        clock,
        rules,
        keep=[PARTITION_COLUMN, "slice"],
    )

    def overwrite_partitions(df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
            PARTITION_COLUMN
        )
        writer.parquet(path, mode="overwrite")

    # Rebalance so a small partition gets one file and a skewed one at least one per salt value.
    return write_and_count(
        raw_df.hint("rebalance", PARTITION_COLUMN, "slice").drop("slice"),
        overwrite_partitions,
    )


def _filter_to_changed_days(source_df: DataFrame, target_df: DataFrame) -> DataFrame:
    changed_df = (
        source_df.groupBy(PARTITION_COLUMN)
        .count()
        .subtract(target_df.groupBy(PARTITION_COLUMN).count())
    )
    dates_df = materialize(changed_df.select(PARTITION_COLUMN))
    # Filter on the earliest changed date so predicate pushdown can skip older records.
    min_date = dates_df.agg(F.min(PARTITION_COLUMN).cast("timestamp_ntz")).scalar()
    return join_lookup(
        source_df.filter(col("exported_at") >= min_date),
        dates_df,
        [PARTITION_COLUMN],
        "left_semi",
    )
