"""Predefined reports on the inbox tables `csv_files` and `workbook_files`."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.sinks.folders import create_temp_table
from rollbook.sources import diagnostics
from rollbook.sources.scan import CSV_FILES, WORKBOOKS, FileSource, scan_files
from rollbook.sources.tables import read_inbox


def header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's headers with the expected ones and flag files that cannot be loaded."""
    return _report_on_both_sources(spark, data_dir, diagnostics.check_headers)


def infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in each CSV file from all of its values."""
    csv_files, _ = read_inbox(spark, data_dir)
    return diagnostics.infer_file_types(csv_files, CSV_FILES)


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the quarantine table and return each malformed record's location and reject reason."""
    quarantine = create_temp_table(spark, "quarantine")
    quarantine.replace(
        _report_on_both_sources(
            spark, data_dir, lambda files, source: scan_files(files, source).rejects()
        )
    )
    return quarantine.read().filter(col("record_no").isNotNull()).drop("content")


def null_marker_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values parsed as null, to detect loss of valid data such as the country code NA."""
    return _report_on_both_sources(spark, data_dir, diagnostics.count_null_markers)


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every workbook's sheets, to find records missed by reading only the first sheet."""
    _, workbooks = read_inbox(spark, data_dir)
    return diagnostics.list_sheets(workbooks)


def _report_on_both_sources(
    spark: SparkSession,
    data_dir: str,
    build_report: Callable[[DataFrame, FileSource], DataFrame],
) -> DataFrame:
    csv_files, workbooks = read_inbox(spark, data_dir)
    return build_report(csv_files, CSV_FILES).unionByName(
        build_report(workbooks, WORKBOOKS)
    )
