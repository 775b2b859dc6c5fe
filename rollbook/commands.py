"""CLI wrappers for the jobs, taking directory paths and table addresses as strings.

Each public function is a subcommand, and its parameters after `spark` are its CLI arguments.
"""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from rollbook.clock import RunClock
from rollbook.jobs import maintenance, removal, resume, typed
from rollbook.jobs.backfill import backfill_final
from rollbook.jobs.daily import reload_changed_days
from rollbook.jobs.history import UserHistory
from rollbook.jobs.incremental import load_new_files
from rollbook.jobs.load import LoadReport, run_load
from rollbook.jobs.publish import PublishedLayers
from rollbook.plans.queries import final_latest, final_layer, raw_layer
from rollbook.plans.rules import LayerRules
from rollbook.registry import get_builtin_queries, get_builtin_streams
from rollbook.schemas import FINAL_SCHEMA, RAW_SCHEMA
from rollbook.sinks.addresses import resolve_table
from rollbook.sinks.folders import LoadPartitionedTable
from rollbook.sinks.table import Table
from rollbook.sources.scan import CSV_FILES, WORKBOOKS
from rollbook.sources.tables import read_inbox, read_sources, read_table
from rollbook.streaming.files import load_raw_continuously
from rollbook.streaming.runner import StreamSettings


def load(
    spark: SparkSession,
    csv_folder: str,
    workbook_folder: str,
    raw: str,
    final: str,
    rejects: str,
    audit: str | None,
    mode: str,
    age_limit: int,
    csv_names_only: bool,
    strict_dates: bool,
    clock: RunClock,
) -> LoadReport:
    """Read the source files, build RAW and FINAL, and overwrite or append to both tables."""
    rules = LayerRules(age_limit, name_falls_back=not csv_names_only)
    targets = (raw, final, rejects)
    options = {"mode": mode, "clock": clock, "rules": rules, "audit_table": audit}
    folders = (csv_folder, workbook_folder)
    return run_load(spark, *folders, *targets, strict_dates=strict_dates, **options)


def load_typed(
    spark: SparkSession, csv_folder: str, workbook_folder: str, output: str
) -> str:
    """Load all columns from each source's files, inferring column types from the values."""
    tables = [f"{output}/{name}" for name in ("csv", "sheet", "rejects")]
    return _format_rows_written(
        sum(typed.load_typed(spark, csv_folder, workbook_folder, *tables))
    )


def append_once(
    spark: SparkSession, data_dir: str, output: str, run_id: str, clock: RunClock
) -> LoadReport:
    """Append to both layers idempotently. After a failure, retry with the same run id."""
    tables = _folders(spark, output, "raw", "final", "journal")
    return resume.append_once(run_id, *read_sources(spark, data_dir), *tables, clock)


def publish(
    spark: SparkSession, data_dir: str, output: str, clock: RunClock
) -> LoadReport:
    """Refresh both layers atomically, so readers never see a mix of old and new tables."""
    layers = PublishedLayers(*_folders(spark, output, "raw", "final"))
    return layers.publish(
        raw_layer(spark, data_dir, clock), final_layer(spark, data_dir, clock)
    )


def load_new(spark: SparkSession, data_dir: str, output: str, clock: RunClock) -> str:
    """Append new inbox files to RAW, skip redelivered files and record all of them in a ledger."""
    inbox = dict(zip((CSV_FILES, WORKBOOKS), read_inbox(spark, data_dir), strict=True))
    return _format_rows_written(
        load_new_files(inbox, *_folders(spark, output, "raw", "ledger"), clock)
    )


def reload_days(
    spark: SparkSession, data_dir: str, output: str, clock: RunClock
) -> str:
    """Partition RAW by export date, overwriting only the partitions that have new rows."""
    return _format_rows_written(
        reload_changed_days(read_sources(spark, data_dir), output, clock)
    )


def backfill(spark: SparkSession, data_dir: str, output: str, clock: RunClock) -> str:
    """Write a snapshot of FINAL as of the run time, preserving snapshots for other times."""
    row_counts = backfill_final(
        *read_sources(spark, data_dir), LoadPartitionedTable(spark, output), [clock]
    )
    return _format_rows_written(row_counts[clock])


def upsert(spark: SparkSession, data_dir: str, final: str, clock: RunClock) -> str:
    """Upsert the latest FINAL row for each user into the target table."""
    latest_df = final_latest(spark, data_dir, clock)
    return _format_rows_written(
        maintenance.upsert(resolve_table(spark, final, FINAL_SCHEMA), latest_df)
    )


def refresh_ages(spark: SparkSession, final: str, clock: RunClock) -> str:
    """Recompute the ages in the FINAL table from its birth dates."""
    return _format_rows_written(
        maintenance.refresh_ages(resolve_table(spark, final, FINAL_SCHEMA), clock)
    )


def roll_back(
    spark: SparkSession, loads: list[datetime], raw: str, final: str, archive: str
) -> str:
    """Roll back loads from RAW and FINAL, archiving the removed rows."""
    tables = (*_get_target_tables(spark, raw, final), resolve_table(spark, archive))
    return f"{removal.roll_back(loads, *tables)} rows archived"


def erase_departed(
    spark: SparkSession,
    data_dir: str,
    raw: str,
    final: str,
    record: str,
    clock: RunClock,
) -> str:
    """Erase users that no longer appear in either source, and record their ids."""
    tables = (*_get_target_tables(spark, raw, final), resolve_table(spark, record))
    return f"{removal.erase_departed_users(*read_sources(spark, data_dir), *tables, clock)} users erased"


def merge_history(
    spark: SparkSession, data_dir: str, output: str, batch_no: int
) -> None:
    """Merge a directory's CSV records into the user version history."""
    UserHistory(spark, output).merge(batch_no, read_table(spark, data_dir, "csv_users"))


def watch(
    spark: SparkSession,
    csv_folder: str,
    workbook_folder: str,
    output: str,
    interval: str | None,
) -> None:
    """Load RAW continuously as CSV files and workbooks land."""
    raw = LoadPartitionedTable(spark, f"{output}/raw", RAW_SCHEMA)
    rejects = LoadPartitionedTable(spark, f"{output}/rejects")
    settings = StreamSettings(f"{output}/checkpoint", interval)
    raw_stream = load_raw_continuously(
        spark, csv_folder, workbook_folder, raw, rejects, settings
    )
    raw_stream.awaitTermination()


def stream(
    spark: SparkSession,
    stream_name: str,
    data_dir: str,
    output: str,
    interval: str | None,
    clock: RunClock,
) -> None:
    """Run a built-in streaming query over tables that receive new files."""
    start_fn = get_builtin_streams()[stream_name]
    settings = StreamSettings(f"{output}/checkpoint", interval)
    active_stream = start_fn(
        spark,
        data_dir,
        f"{output}/table",
        settings,
        **_get_clock_kwargs(start_fn, clock),
    )
    active_stream.query.awaitTermination()


def query(
    spark: SparkSession,
    query_name: str,
    data_dir: str,
    out: str | None,
    clock: RunClock,
) -> str | None:
    """Run a built-in query and write the result to a table or show the first rows."""
    query_fn = get_builtin_queries()[query_name]
    result_df = query_fn(spark, data_dir, **_get_clock_kwargs(query_fn, clock))
    return (
        _format_rows_written(resolve_table(spark, out).replace(result_df))
        if out
        else result_df.show(truncate=40)
    )


def _get_target_tables(
    spark: SparkSession, raw: str, final: str
) -> tuple[Table, Table]:
    return resolve_table(spark, raw, RAW_SCHEMA), resolve_table(
        spark, final, FINAL_SCHEMA
    )


def _folders(
    spark: SparkSession, output: str, *names: str
) -> list[LoadPartitionedTable]:
    return [LoadPartitionedTable(spark, f"{output}/{name}") for name in names]


def _get_clock_kwargs(function: Callable, clock: RunClock) -> dict[str, RunClock]:
    return {"clock": clock} if "clock" in inspect.signature(function).parameters else {}


def _format_rows_written(row_count: int) -> str:
    return f"{row_count} rows written"
