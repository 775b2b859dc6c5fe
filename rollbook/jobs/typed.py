"""Load files without a declared schema, keeping every column and inferring its type."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_remove, col, explode, inline, lit, struct

from rollbook.operators.columns import column, with_inferred_types
from rollbook.sinks.addresses import resolve_table
from rollbook.sinks.table import Table
from rollbook.sources.folders import scan_csv_folder, scan_workbook_folder
from rollbook.sources.scan import CSV_FILES, WORKBOOKS, Scan, filter_accepted, is_record
from rollbook.sources.workbooks import MAX_COLUMNS
from rollbook.workspace import cached

# Struct column holding each record's `file_id` and `record_no`. Headers are trimmed, so the
# leading space prevents a name collision with any source column.
ORIGIN = " origin"

VALUE_TYPES = ("bigint", "double", "boolean", "string")

# `texts` already holds every value, so omit the declared fields to avoid caching them twice.
_CSV_FILES = replace(CSV_FILES, fields=(), keep_all_columns=True)
_WORKBOOKS = replace(WORKBOOKS, fields=(), keep_all_columns=True)


def load_typed(
    spark: SparkSession,
    csv_folder: str,
    workbook_folder: str,
    csv_table: Table | str,
    sheet_table: Table | str,
    rejects_table: Table | str,
) -> tuple[int, int]:
    """Overwrite each source's table with its accepted records and return the row counts."""
    csv_scan = scan_csv_folder(spark, csv_folder, _CSV_FILES)
    sheet_scan = scan_workbook_folder(spark, workbook_folder, _WORKBOOKS)
    with cached(csv_scan.rows), cached(sheet_scan.rows):
        csv_df = build_typed_records(csv_scan)
        sheet_df = build_typed_records(sheet_scan)
        rejects_df = csv_scan.rejects().union(sheet_scan.rejects())
        resolve_table(spark, rejects_table).replace(rejects_df.hint("rebalance"))
        return (
            resolve_table(spark, csv_table).replace(csv_df),
            resolve_table(spark, sheet_table).replace(sheet_df),
        )


def build_typed_records(scan: Scan) -> DataFrame:
    """Return accepted records with `ORIGIN` and one typed column per header in the valid files.

    Columns missing from a record's source file are null.
    """
    headers = (
        scan.rows.filter(~is_record() & col("reason").isNull())
        .select(explode(array_remove("content", "")))
        .distinct()
        .take(MAX_COLUMNS + 1)
    )
    if len(headers) > MAX_COLUMNS:
        raise ValueError(
            f"The files have over {MAX_COLUMNS} different headers between them"
        )
    text_columns = [col("texts")[name].alias(name) for (name,) in sorted(headers)]
    origin = struct("file_id", "record_no").alias(ORIGIN)
    return with_inferred_types(filter_accepted(scan.rows).select(origin, *text_columns))


def unpivot_typed_values(table: DataFrame) -> DataFrame:
    """Unpivot a typed table to one row per non-null value, stored in its `<type>_value` column."""

    def build_cell_struct(name: str | None, dtype: str | None) -> Column:
        values = [
            (column(name) if dtype == value_type else lit(None).cast(value_type)).alias(
                f"{value_type}_value"
            )
            for value_type in VALUE_TYPES
        ]
        metadata = {"column_name": name, "stored_type": dtype}
        return struct(
            *(lit(v).cast("string").alias(k) for k, v in metadata.items()), *values
        )

    cells = [
        build_cell_struct(*field) for field in table.dtypes if field[0] != ORIGIN
    ] or [build_cell_struct(None, None)]
    return table.select(f"`{ORIGIN}`.*", inline(array(*cells))).dropna(
        "all", subset=[f"{value_type}_value" for value_type in VALUE_TYPES]
    )
