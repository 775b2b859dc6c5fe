"""Schema definitions for the source records and the two target tables."""

from pyspark.sql.types import (
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
STRING = StringType()
TIMESTAMP = TimestampNTZType()


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CSV_FIELDS = ("name", "gender", "dob", "city")
SHEET_FIELDS = ("name", "gender", "dob", "email", "country")
USER_FIELDS = ("name", "gender", "dob", "city", "email", "country")

RAW_SCHEMA = build_schema(
    user_id=BIGINT,
    name=STRING,
    gender=STRING,
    dob=STRING,
    city=STRING,
    email=STRING,
    country=STRING,
    age=BIGINT,
    load_timestamp=TIMESTAMP,
)

FINAL_SCHEMA = build_schema(
    user_id=BIGINT,
    name=STRING,
    email=STRING,
    gender=STRING,
    dob=STRING,
    age=BIGINT,
    load_timestamp=TIMESTAMP,
)
