"""Incrementally load new inbox files into RAW, tracking every processed file in a ledger."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by, nullif, sha2, struct, when

from rollbook.clock import RunClock
from rollbook.functions.dates import timestamp_literal
from rollbook.functions.rules import first_matching_condition
from rollbook.operators.columns import union_with_source_label, union_by_name
from rollbook.operators.skew import join_lookup, salted_join
from rollbook.plans.raw import build_raw
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.sinks.folders import LoadPartitionedTable, load_number
from rollbook.sources.scan import FileSource, filter_accepted, is_record, scan_files
from rollbook.workspace import cached, materialize

_FILE_KEY = ["source", "file_id"]
_CONTENT_KEY = ["source", "sha256"]


def load_new_files(
    inbox: Mapping[FileSource, DataFrame],
    raw_table: LoadPartitionedTable,
    ledger: LoadPartitionedTable,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
) -> int:
    """Append records from files not yet in the ledger and return the number of rows written.

    `inbox` maps each source to its files as `(file_id, received_at, file_bytes)`. A file with the
    same content as an earlier one is marked `duplicate` and, like an already processed file, is
    not parsed; the rest are marked `rejected` or `loaded`. The ledger is written last, so a run
    that fails earlier is retried under the same run number and overwrites its own rows in RAW.
    """
    load_id = ledger.next_load()
    is_first_run = not ledger.loads()
    files_df = union_with_source_label(
        {source.name: df for source, df in inbox.items()}
    )
    if not is_first_run:
        listing_df = files_df.select(*_FILE_KEY, "received_at")
        unprocessed_df = materialize(
            listing_df.join(ledger.read(), _FILE_KEY, "left_anti")
        )
        min_received_at = unprocessed_df.agg(F.min("received_at")).first()[0]
        if min_received_at is None:
            return 0
        # Predicate pushdown lets the scan skip the contents of older files.
        recent_df = files_df.filter(
            col("received_at") >= timestamp_literal(min_received_at)
        )
        files_df = join_lookup(recent_df, unprocessed_df, _FILE_KEY, "left_semi")

    new_files_df = materialize(
        files_df.select(
            *_FILE_KEY,
            lit(load_number(load_id)).alias("run_no"),
            "received_at",
            sha2("file_bytes", 256).alias("sha256"),
        )
    )
    all_files_df = (
        new_files_df
        if is_first_run
        else new_files_df.union(ledger.read().select(*new_files_df.columns))
    )
    entries_df = materialize(_with_duplicate_of(new_files_df, all_files_df))

    originals_df = entries_df.filter(col("duplicate_of").isNull()).select(*_FILE_KEY)
    to_parse_df = join_lookup(files_df, originals_df, _FILE_KEY, "left_semi")
    scanned_df = union_by_name(
        scan_files(to_parse_df.filter(col("source") == source.name), source).rows
        for source in inbox
    )
    with cached(scanned_df):
        rows_written = raw_table.write(
            load_id, build_raw([filter_accepted(scanned_df)], clock, rules)
        )
        ledger.write(load_id, _with_load_status(entries_df, scanned_df))
    return rows_written


def _with_duplicate_of(new_files_df: DataFrame, all_files_df: DataFrame) -> DataFrame:
    """Add `duplicate_of`. A loaded file stays the original even if a copy has an earlier timestamp."""
    first_file_id = min_by("file_id", struct("run_no", "received_at", "file_id"))
    originals_df = all_files_df.groupBy(*_CONTENT_KEY).agg(
        first_file_id.alias("first_id")
    )
    duplicate_of = nullif(col("first_id"), col("file_id"))
    joined_df = salted_join(new_files_df, originals_df, _CONTENT_KEY, "left")
    return joined_df.select(*new_files_df.columns, duplicate_of.alias("duplicate_of"))


def _with_load_status(entries_df: DataFrame, scanned_df: DataFrame) -> DataFrame:
    file_stats_df = scanned_df.groupBy(*_FILE_KEY).agg(
        F.max(when(~is_record(), col("reason"))).alias("reason"),
        count_if(is_record() & col("reason").isNull()).alias("rows_loaded"),
        count_if(is_record() & col("reason").isNotNull()).alias("rows_rejected"),
    )
    status = first_matching_condition(
        {
            "duplicate": col("duplicate_of").isNotNull(),
            "rejected": col("reason").isNotNull(),
        },
        otherwise="loaded",
    )
    return (
        entries_df.join(file_stats_df, _FILE_KEY, "left")
        .withColumn("status", status)
        .fillna(0, ["rows_loaded", "rows_rejected"])
    )
