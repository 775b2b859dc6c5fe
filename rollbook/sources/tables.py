"""Read landing tables, each stored as a `<name>.parquet` file or folder in the data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.types import BinaryType, BooleanType, DoubleType, StructType

from rollbook.operators.columns import union_with_source_label
from rollbook.operators.skew import ensure_min_partitions
from rollbook.schemas import (
    BIGINT,
    CSV_FIELDS,
    FINAL_SCHEMA,
    RAW_SCHEMA,
    SHEET_FIELDS,
    STRING,
    TIMESTAMP,
    build_schema,
)

SOURCE_NAMES = ("csv", "sheet")

# By default, a file stream silently skips files modified over a week before the latest file.
READ_STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def _build_landed_schema(fields: tuple[str, ...]) -> StructType:
    return build_schema(
        row_id=BIGINT,
        delivery_id=BIGINT,
        user_id=BIGINT,
        **dict.fromkeys(fields, STRING),
        exported_at=TIMESTAMP,
        received_at=TIMESTAMP,
    )


_FILE_SCHEMA = build_schema(
    file_id=BIGINT, file_name=STRING, received_at=TIMESTAMP, file_bytes=BinaryType()
)

TABLE_SCHEMAS = {
    "csv_users": _build_landed_schema(CSV_FIELDS),
    "sheet_users": _build_landed_schema(SHEET_FIELDS),
    "branch_users": build_schema(
        user_id=BIGINT,
        email=STRING,
        name=STRING,
        dob=TIMESTAMP,
        age=DoubleType(),
        phone=STRING,
        load_timestamp=STRING,
    ),
    "csv_files": _FILE_SCHEMA,
    "workbook_files": _FILE_SCHEMA,
    "loaded_raw": RAW_SCHEMA,
    "loaded_final": FINAL_SCHEMA,
    "run_logs": build_schema(log_id=BIGINT, line_no=BIGINT, line_text=STRING),
    "country_codes": build_schema(spelling=STRING, country_code=STRING),
    "match_labels": build_schema(
        pair_id=BIGINT,
        csv_row_id=BIGINT,
        sheet_row_id=BIGINT,
        same_person=BooleanType(),
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table, partitioned or not. The explicit schema avoids an inference job."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{data_dir}/{name}.parquet")
    return df if df.columns == schema.names else df.select(*schema.names)


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a landing table's folder as a stream of the files moved into it."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).options(**READ_STREAM_OPTIONS)
    return reader.parquet(f"{data_dir}/{name}.parquet")


def read_sources(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the CSV and workbook user records as separate DataFrames."""
    return read_table(spark, data_dir, "csv_users"), read_table(
        spark, data_dir, "sheet_users"
    )


def union_sources(csv: DataFrame, sheet: DataFrame) -> DataFrame:
    """Union both sources, adding a `source` column set to `csv` or `sheet`."""
    return union_with_source_label({"csv": csv, "sheet": sheet})


def is_from_source(name: str) -> Column:
    """Return whether a row of the unioned sources came from the named source."""
    return col("source") == name


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the landing tables of both sources."""
    return union_sources(*read_sources(spark, data_dir))


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a `row_id` hash of the file path and row index to distinguish duplicate rows.

    The DataFrame must come directly from a Parquet read.
    """
    return df.withColumn(
        "row_id", xxhash64("_metadata.file_path", "_metadata.row_index")
    )


def read_inbox(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the unparsed CSV files and workbooks, one row per file."""
    workbooks = ensure_min_partitions(read_table(spark, data_dir, "workbook_files"))
    return read_table(spark, data_dir, "csv_files"), workbooks


def drop_null_ids(records: DataFrame) -> DataFrame:
    """Drop records with a null `user_id`."""
    return records.filter(col("user_id").isNotNull())
