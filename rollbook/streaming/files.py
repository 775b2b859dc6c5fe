"""Load RAW continuously as CSV files and workbooks land in their folders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from rollbook.clock import RunClock
from rollbook.operators.columns import union_by_name
from rollbook.plans.raw import build_raw
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.sinks.folders import LoadPartitionedTable, numbered
from rollbook.sources.folders import (
    find_archives,
    select_file_contents,
    is_archive,
    read_lines,
    read_folder_stream,
)
from rollbook.sources.large_csv import WHOLE_FILE_BYTES, decode_lines
from rollbook.sources.scan import (
    CSV_FILES,
    WORKBOOKS,
    filter_accepted,
    extract_rejects,
    scan_files,
    scan_pieces,
    build_rejected_file_rows,
)
from rollbook.sources.skipped import skipped_files
from rollbook.streaming.runner import StreamSettings, start_stream
from rollbook.workspace import cached

# The rejects table's load partition for empty and hidden files, which never reach a micro-batch.
# Finding them requires a full folder listing, so it runs at startup and only occasionally after.
SKIPPED_FILES_LOAD = "skipped_files"
BATCHES_PER_SKIPPED_SCAN = 100


def load_raw_continuously(
    spark: SparkSession,
    csv_folder: str,
    workbook_folder: str,
    raw_table: LoadPartitionedTable,
    rejects_table: LoadPartitionedTable,
    settings: StreamSettings,
    *,
    clock: RunClock | None = None,
    rules: LayerRules = DEFAULT_RULES,
    files_per_batch: int = 10_000,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Append each new file's valid records to RAW and its rejects to the rejects table.

    Files must be fully written before being moved into the folders. If `clock` is omitted, each
    batch is timestamped with its write time.
    """
    is_small = col("length") <= whole_file_bytes
    csv_files = read_folder_stream(spark, csv_folder, files_per_batch)
    workbooks = read_folder_stream(spark, workbook_folder, files_per_batch)
    text_files = csv_files.filter(~is_archive())
    input_stream = union_by_name(
        [
            scan_pieces(
                CSV_FILES.decode(select_file_contents(text_files.filter(is_small))),
                CSV_FILES,
            ).rows,
            build_rejected_file_rows(find_archives(csv_files), CSV_FILES),
            scan_files(select_file_contents(workbooks), WORKBOOKS).rows,
            text_files.filter(~is_small).select(col("path").alias("large_file")),
        ]
    )

    def report_skipped_files() -> None:
        rejects_table.write(
            SKIPPED_FILES_LOAD, _find_skipped_files(spark, csv_folder, workbook_folder)
        )

    def write_batch(batch_no: int, batch: DataFrame) -> None:
        if (batch_no + 1) % BATCHES_PER_SKIPPED_SCAN == 0:
            report_skipped_files()
        with cached(batch) as scanned:
            # Collects at most `files_per_batch` paths to the driver.
            large_files = [
                row.large_file for row in batch.select("large_file").dropna().collect()
            ]
            if large_files:
                pieces = decode_lines(read_lines(spark, large_files))
                scanned = union_by_name([scanned, scan_pieces(pieces, CSV_FILES).rows])
            rejects_table.write(
                numbered(batch_no), extract_rejects(scanned).hint("rebalance")
            )
            raw = build_raw([filter_accepted(scanned)], clock or RunClock.at(), rules)
            raw_table.write(numbered(batch_no), raw)

    report_skipped_files()
    return start_stream(
        input_stream, raw_table, settings, write_batch, output_mode="append"
    )


def _find_skipped_files(
    spark: SparkSession, csv_folder: str, workbook_folder: str
) -> DataFrame:
    skipped = union_by_name(
        build_rejected_file_rows(skipped_files(spark, folder), source)
        for folder, source in ((csv_folder, CSV_FILES), (workbook_folder, WORKBOOKS))
    )
    return extract_rejects(skipped)
