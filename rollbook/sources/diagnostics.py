"""Profile source files and report data lost during ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    lit,
    posexplode_outer,
    size,
    upper,
    when,
)

from rollbook.functions.conversions import inferred_type
from rollbook.functions.text import null_if_marker
from rollbook.sources.scan import (
    KEY_HEADER,
    FileSource,
    explode_records,
    is_record,
    with_file_validation,
)
from rollbook.sources.workbooks import workbook_pieces


def check_headers(files: DataFrame, source: FileSource) -> DataFrame:
    """Return one row per file with its validation status and actual, missing and extra headers."""
    expected = lit([name.upper() for name in source.columns])
    headers = col("headers")
    header_arrays = {
        "headers": headers,
        "missing_headers": array_except(expected, headers),
        "extra_headers": F.filter(
            headers, lambda header: ~array_contains(expected, header)
        ),
    }
    return with_file_validation(source.pieces(files).filter("is_first")).select(
        lit(source.name).alias("source"),
        "file_id",
        coalesce("file_fault", lit("ok")).alias("status"),
        *[
            array_join(names, "|").alias(alias)
            for alias, names in header_arrays.items()
        ],
    )


def infer_file_types(files: DataFrame, source: FileSource) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each valid file.

    Records with invalid ids are included, since they are what makes an id column a string.
    """
    aligned_df = explode_records(source.pieces(files), source).filter(
        when(is_record(), size("fields") <= size("headers")).otherwise(
            col("file_fault").isNull()
        )
    )
    raw_value = when(is_record(), get("fields", col("place")))
    values_df = aligned_df.select(
        "file_id",
        "record_no",
        "fields",
        posexplode_outer("headers").alias("place", "column_name"),
    ).withColumn("value", null_if_marker(raw_value, source.null_markers))
    return values_df.groupBy("file_id", "column_name").agg(
        when(bool_or(is_record()), inferred_type(col("value")))
        .otherwise("string")
        .alias("inferred_type"),
        count("value").alias("value_count"),
    )


def count_null_markers(files: DataFrame, source: FileSource) -> DataFrame:
    """Count occurrences and distinct files per column and null marker, across valid records."""
    return (
        explode_records(source.pieces(files), source)
        .filter(is_record() & col("reason").isNull())
        .unpivot("file_id", list(source.columns), "column", "marker")
        .filter(
            col("marker").isin([marker for marker in source.null_markers if marker])
        )
        .withColumns({"source": lit(source.name), "column_name": upper("column")})
        .groupBy("source", "column_name", "marker")
        .agg(
            count("*").alias("field_count"),
            count_distinct("file_id").alias("file_count"),
        )
    )


def list_sheets(workbooks_df: DataFrame) -> DataFrame:
    """List each sheet of each readable workbook, its row count and whether it has the id column."""
    return (
        with_file_validation(workbook_pieces(workbooks_df, all_sheets=True))
        .filter(col("header").isNotNull())
        .groupBy("file_id", "sheet_no", "sheet_name")
        .agg(
            F.sum(size("records")).alias("data_rows"),
            bool_or(array_contains("headers", KEY_HEADER)).alias("has_key"),
        )
    )
