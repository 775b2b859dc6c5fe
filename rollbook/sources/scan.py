"""Parse decoded files into user records. Each file is parsed using its own header, and an invalid
file or record does not block the others.

Both file formats are first decoded into *pieces*: rows that each hold a bounded batch of
consecutive records from one file:

- `file_id`: the file's id in a table, or its path in a folder;
- `is_first`: true for exactly one piece of each file;
- `header`: the fields of the file's first record, or null if the file cannot be read;
- `records`: `(record_no, fields)` for records after the header, which is record 1.

The header is validated once per piece and kept on each exploded record, so no shuffle is needed.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_position,
    coalesce,
    col,
    concat,
    get,
    inline,
    lit,
    map_from_arrays,
    octet_length,
    size,
    struct,
    substring_index,
    to_json,
    transform,
    upper,
    when,
    xxhash64,
)

from rollbook.functions.rules import first_matching_condition
from rollbook.functions.text import NULL_MARKERS, null_if_marker, trim_space
from rollbook.schemas import CSV_FIELDS, SHEET_FIELDS
from rollbook.sinks.table import Table
from rollbook.sources.csv_text import csv_pieces
from rollbook.sources.large_csv import WHOLE_FILE_BYTES, pieces_of_large_files
from rollbook.sources.workbooks import workbook_pieces
from rollbook.workspace import materialize

KEY_HEADER = "USER_ID"
HEADER_RECORD = 1

# Spreadsheets write integers with a trailing `.0`; 18 digits always fit in a bigint.
_USER_ID_PATTERN = r"\A\d{1,18}(?:\.0)?\z"
_RECORDS_TYPE = "array<struct<record_no: bigint, fields: array<string>>>"


@dataclass(frozen=True)
class FileSource:
    """A source's file format: how to decode it and which columns to select besides the user id.

    `decode` reads each file in one task. `decode_large` splits files, if the format is splittable.
    `keep_all_columns` adds `texts` to each record: a map from each file header to its value.
    """

    name: str
    fields: tuple[str, ...]
    decode: Callable[[DataFrame], DataFrame]
    decode_large: Callable[[DataFrame], DataFrame] | None = None
    whole_file_bytes: int = WHOLE_FILE_BYTES
    null_markers: tuple[str, ...] = NULL_MARKERS
    keep_all_columns: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The declared column names. File headers are these names in upper case."""
        return ("user_id", *self.fields)

    def pieces(self, files: DataFrame) -> DataFrame:
        """Decode a table of `(file_id, file_bytes)`, splitting files above `whole_file_bytes`."""
        is_large = octet_length("file_bytes") > self.whole_file_bytes
        if self.decode_large is None or files.filter(is_large).isEmpty():
            return self.decode(files)
        large_file_pieces = self.decode_large(files.filter(is_large))
        return self.decode(files.filter(~is_large)).unionByName(large_file_pieces)


CSV_FILES = FileSource("csv", CSV_FIELDS, csv_pieces, pieces_of_large_files)
WORKBOOKS = FileSource("sheet", SHEET_FIELDS, workbook_pieces)


@dataclass(frozen=True)
class Scan:
    """The result of scanning files: one row per file, plus one per record of each valid file."""

    source: FileSource
    rows: DataFrame

    def accepted(self, *extra_columns: Column | str) -> DataFrame:
        """Return valid records with `file_id` and a `row_id` hash of file id and record number."""
        row_id = xxhash64("file_id", "record_no").alias("row_id")
        return filter_accepted(self.rows).select(
            "file_id", row_id, *self.source.columns, *extra_columns
        )

    def with_unread(self, files: DataFrame) -> "Scan":
        """Return a scan that also includes the `(file_id, reason)` files rejected before reading."""
        rejected_rows = build_rejected_file_rows(files, self.source)
        return Scan(
            self.source, self.rows.unionByName(rejected_rows, allowMissingColumns=True)
        )

    def rejects(self) -> DataFrame:
        """Return the rejected files and records; see `extract_rejects`."""
        return extract_rejects(self.rows)

    def set_rejects_aside(self, table: Table) -> DataFrame:
        """Write the rejects to the table and return the accepted records, decoding files once."""
        materialized = Scan(self.source, materialize(self.rows))
        table.replace(materialized.rejects().hint("rebalance"))
        return materialized.accepted()


def is_record() -> Column:
    """Return whether a scanned row represents a data record rather than the file itself."""
    return col("record_no") > HEADER_RECORD


def build_rejected_file_rows(files: DataFrame, source: FileSource) -> DataFrame:
    """Build scan rows from the `(file_id, reason)` of files rejected before reading."""
    return files.select(
        lit(source.name).alias("source"),
        "file_id",
        lit(HEADER_RECORD).cast("bigint").alias("record_no"),
        "reason",
        lit(None).cast("string").alias("id_text"),
        lit(None).cast("array<string>").alias("content"),
    )


def filter_accepted(scanned_rows: DataFrame) -> DataFrame:
    """Filter scanned rows to valid data records."""
    return scanned_rows.filter(is_record() & col("reason").isNull())


def extract_rejects(scanned_rows: DataFrame) -> DataFrame:
    """Return rejected files and records with their location, reason and fields as JSON `content`.

    A rejected file has a null `record_no` and the reason `unreadable`, `collision` (duplicate
    headers), `no_key` or `hidden_name`; see `rollbook.sources.skipped`.
    A rejected record has the reason `extra_fields` or `bad_id`, with the invalid id in `id_text`.
    """
    return scanned_rows.filter(col("reason").isNotNull()).select(
        "source",
        "file_id",
        when(is_record(), col("record_no")).alias("record_no"),
        "reason",
        "id_text",
        to_json("content").alias("content"),
    )


def with_file_validation(pieces: DataFrame) -> DataFrame:
    """Add the trimmed, upper-cased `headers` and `file_fault`, which is null for a valid file."""
    headers = col("headers")
    reject_conditions = {
        "unreadable": headers.isNull(),
        "collision": size(array_distinct(headers)) < size(headers),
        "no_key": ~array_contains(headers, KEY_HEADER),
    }
    return pieces.withColumn(
        "headers", transform("header", lambda text: upper(trim_space(text)))
    ).withColumn("file_fault", first_matching_condition(reject_conditions))


def explode_records(pieces: DataFrame, source: FileSource) -> DataFrame:
    """Return one row per file and per record of each valid file, with all `headers` and `fields`.

    Each declared column holds its raw text, including null markers. `reason` is the reject reason
    for the file or record, or null if it is valid.
    """
    empty_records = array().cast(_RECORDS_TYPE)
    header_record = struct(
        lit(HEADER_RECORD).cast("bigint").alias("record_no"),
        col("headers").alias("fields"),
    )
    records = concat(
        when(col("is_first"), array(header_record)).otherwise(empty_records),
        coalesce(when(col("file_fault").isNull(), col("records")), empty_records),
    )
    column_indexes = {
        name: (array_position("headers", name.upper()) - 1).cast("int")
        for name in source.columns
    }
    record_fault = first_matching_condition(
        {
            "extra_fields": size("fields") > size("headers"),
            "bad_id": ~null_if_marker(col("user_id"), source.null_markers).rlike(
                _USER_ID_PATTERN
            ),
        }
    )
    return (
        with_file_validation(pieces)
        .withColumns(column_indexes)
        .select("file_id", "headers", "file_fault", *column_indexes, inline(records))
        .withColumns({name: get("fields", col(name)) for name in column_indexes})
        .withColumn(
            "reason", when(is_record(), record_fault).otherwise(col("file_fault"))
        )
    )


def scan_pieces(pieces: DataFrame, source: FileSource) -> Scan:
    """Parse decoded files into the source's declared columns."""
    reason = col("reason")
    parsed_id = substring_index("user_id", ".", 1).try_cast("bigint")
    has_id = (
        reason.isNull()
        & null_if_marker(col("user_id"), source.null_markers).isNotNull()
    )
    values = transform(
        "headers",
        lambda _, index: null_if_marker(get("fields", index), source.null_markers),
    )
    values_by_header = when(reason.isNull(), map_from_arrays("headers", values)).alias(
        "texts"
    )
    rows = explode_records(pieces, source).select(
        lit(source.name).alias("source"),
        "file_id",
        "record_no",
        reason,
        when(reason == "bad_id", col("user_id")).alias("id_text"),
        when(reason.isNotNull() | ~is_record(), col("fields")).alias("content"),
        when(is_record() & has_id, parsed_id).alias("user_id"),
        *[
            null_if_marker(col(name), source.null_markers).alias(name)
            for name in source.fields
        ],
        *([values_by_header] if source.keep_all_columns else []),
    )
    return Scan(source, rows)


def scan_files(files: DataFrame, source: FileSource) -> Scan:
    """Decode and parse files stored as `(file_id, file_bytes)` rows."""
    return scan_pieces(source.pieces(files), source)
