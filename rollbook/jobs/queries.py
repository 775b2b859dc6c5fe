"""Preconfigured job runs over the landed tables. Each writes to a new temporary directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from rollbook.clock import REPORT_CLOCK, RunClock
from rollbook.jobs.backfill import backfill_final
from rollbook.jobs.daily import PARTITION_COLUMN, read_daily_raw, reload_changed_days
from rollbook.jobs.history import UserHistory
from rollbook.jobs.incremental import load_new_files
from rollbook.jobs.maintenance import (
    compute_change_set,
    deduplicate_reruns,
    refresh_ages,
    upsert,
)
from rollbook.jobs.removal import erase_departed_users, roll_back
from rollbook.plans.queries import final_latest
from rollbook.schemas import FINAL_SCHEMA, RAW_SCHEMA
from rollbook.sinks.catalog import create_temp_catalog_tables
from rollbook.sinks.connector import ConnectorTable
from rollbook.sinks.folders import LoadPartitionedTable, create_temp_table
from rollbook.sinks.jdbc import Database, JdbcTable
from rollbook.sinks.keyed import KeyedTable
from rollbook.sinks.table import Table
from rollbook.sources.scan import CSV_FILES, WORKBOOKS
from rollbook.sources.tables import read_inbox, read_sources, read_table
from rollbook.workspace import new_temp_path

# Initial load times for the runs that then ingest later data incrementally.
NEW_YEAR_CLOCK = RunClock(datetime(2026, 1, 1))
MID_JANUARY_CLOCK = RunClock(datetime(2026, 1, 15))
BACKFILL_CLOCKS = (
    RunClock(datetime(2025, 12, 9)),
    RunClock(datetime(2026, 1, 9)),
    REPORT_CLOCK,
)

# Default loads to roll back: a rerun and a partial load.
BAD_LOADS = (datetime(2025, 6, 1, 2, 7, 45, 3_120), datetime(2025, 7, 15, 2, 0, 4))


def incremental_file_load(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = REPORT_CLOCK,
    initial_clock: RunClock = NEW_YEAR_CLOCK,
    output: str | None = None,
) -> DataFrame:
    """Return the file ledger after three runs: initial files, all files, then a rerun of all."""
    root = output or new_temp_path(spark, "incremental")
    raw_table = LoadPartitionedTable(spark, f"{root}/raw")
    ledger = LoadPartitionedTable(spark, f"{root}/ledger")
    inbox = dict(zip((CSV_FILES, WORKBOOKS), read_inbox(spark, data_dir), strict=True))
    in_initial_load = col("received_at") < initial_clock.load_timestamp
    initial_inbox = {source: df.filter(in_initial_load) for source, df in inbox.items()}
    for batch in (initial_inbox, inbox, inbox):
        load_new_files(batch, raw_table, ledger, clock)
    return ledger.read().select(
        "source", "file_id", "run_no", "status", "duplicate_of", "rows_loaded"
    )


def final_upsert(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Upsert the current FINAL rows by user id into a copy of the stored table."""
    target = KeyedTable(spark, new_temp_path(spark, "final"), FINAL_SCHEMA, ["user_id"])
    target.replace(read_table(spark, data_dir, "loaded_final"))
    upsert(target, final_latest(spark, data_dir, clock))
    return target.read()


def final_change_set(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Return the inserts, updates and deletes that sync the latest FINAL load with the sources."""
    loaded_df = read_table(spark, data_dir, "loaded_final")
    return compute_change_set(loaded_df, final_latest(spark, data_dir, clock))


def user_history(
    spark: SparkSession, data_dir: str, initial_clock: RunClock = MID_JANUARY_CLOCK
) -> DataFrame:
    """Build the SCD Type 2 user history from an initial batch, then merge the remaining records."""
    csv_df = read_table(spark, data_dir, "csv_users")
    in_initial_load = col("received_at") < initial_clock.load_timestamp
    history = UserHistory(spark, new_temp_path(spark, "history"))
    history.merge(1, csv_df.filter(in_initial_load))
    history.merge(2, csv_df.filter(~in_initial_load))
    return history.read()


def raw_day_reload(
    spark: SparkSession,
    data_dir: str,
    clock: RunClock = REPORT_CLOCK,
    initial_clock: RunClock = MID_JANUARY_CLOCK,
) -> DataFrame:
    """Load RAW by export date twice and report each partition's row count and latest load time."""
    sources = read_sources(spark, data_dir)
    path = new_temp_path(spark, "daily-raw")
    in_initial_load = col("received_at") < initial_clock.load_timestamp
    reload_changed_days(
        [df.filter(in_initial_load) for df in sources], path, initial_clock
    )
    reload_changed_days(sources, path, clock)
    return (
        read_daily_raw(spark, path)
        .groupBy(PARTITION_COLUMN)
        .agg(
            count("*").alias("row_count"),
            F.max("load_timestamp").alias("load_timestamp"),
            coalesce(F.sum("age"), lit(0)).alias("age_sum"),
        )
    )


def final_backfill(
    spark: SparkSession, data_dir: str, clocks: Sequence[RunClock] = BACKFILL_CLOCKS
) -> DataFrame:
    """Return a FINAL snapshot for each past run time, built from the records received before it."""
    snapshot_table = LoadPartitionedTable(
        spark, new_temp_path(spark, "snapshots"), FINAL_SCHEMA
    )
    backfill_final(*read_sources(spark, data_dir), snapshot_table, clocks)
    return snapshot_table.read()


def rerun_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write RAW without the duplicates caused by repeated appends, and read it back."""
    deduplicated_df = deduplicate_reruns(read_table(spark, data_dir, "loaded_raw"))
    return create_temp_table(spark, "cleaned-raw", deduplicated_df).read()


def age_refresh(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Recompute ages in a copy of the stored FINAL table without reloading the sources."""
    target = create_temp_table(
        spark, "final", read_table(spark, data_dir, "loaded_final")
    )
    refresh_ages(target, clock)
    return target.read()


def _copy_target_tables(
    spark: SparkSession, data_dir: str, raw_table: Table, final_table: Table
) -> None:
    raw_table.replace(read_table(spark, data_dir, "loaded_raw"))
    final_table.replace(read_table(spark, data_dir, "loaded_final"))
