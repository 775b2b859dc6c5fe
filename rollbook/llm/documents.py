"""Shared helpers for document DataFrames, which have an integer `doc_id` and a `text` column.

Operators read only the columns they name, so extra columns with any name are allowed. Filters
return the retained rows unchanged.
"""

import json
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    from_json,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType

from rollbook.operators.skew import Lookup

# A word is a run of characters other than ASCII whitespace, consistent with `bytes.split()`.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

TEXT_BATCH_SIZE = 256

Preprocessor = Callable[[pa.Array], pa.Array]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def literal_table(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    """Build a small DataFrame as a query plan literal, so executors need no Python worker."""
    schema = DataType.fromDDL(schema_ddl)
    records = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(records), ArrayType(schema)))
    )


def text_or_empty() -> Column:
    """Return the `text` column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `n_folds`, equals `fold`.

    Null ids belong to no fold.
    """
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == fold, lit(False))


def iter_text_bytes(
    texts: pa.Array, preprocess: Preprocessor | None = None
) -> Iterator[bytes]:
    """Yield each text's UTF-8 bytes, applying an optional Arrow preprocessor in small batches."""
    for start in range(0, len(texts), TEXT_BATCH_SIZE):
        batch = texts.slice(start, TEXT_BATCH_SIZE)
        yield from (preprocess(batch) if preprocess else batch).cast(
            pa.large_binary()
        ).to_pylist()


def map_text(
    func: Callable[[bytes], object],
    result_type: str,
    preprocess: Preprocessor | None = None,
) -> Column:
    """Apply a function to the bytes of each row's full text, using an Arrow UDF."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [func(text) for text in iter_text_bytes(texts, preprocess)], arrow_type
        )

    return arrow_udf(map_batch, spark_type)(text_or_empty())


def row_key() -> Column:
    """Build a join key that identifies a row even if its id is null or shared with another text."""
    return struct(col("doc_id").alias("doc_id"), xxhash64("text").alias("text_hash"))


def filter_by_row_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter rows with a `left_semi` or `left_anti` join against materialized `row_key` values.

    No text is shuffled as long as `keys` is small enough to broadcast.
    """
    key_col = unique_column_name(docs.columns, "row_key")
    keyed_docs = docs.withColumn(key_col, row_key())
    return (
        Lookup.plan(keyed_docs, keys, [key_col])
        .join(keyed_docs, keys.toDF(key_col), how)
        .drop(key_col)
    )


def unique_column_name(existing_columns: Iterable[str], name: str) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    lowercase_names = {column.lower() for column in existing_columns}
    while name in lowercase_names:
        name = f"_{name}"
    return name
