"""Split CSV text into records and fields with Spark's regular-expression functions.

Spark's CSV reader applies one header to a whole folder, silently repairs invalid encodings and
unclosed quotes, and cannot number records, so it cannot report per-file errors to the sender.

The dialect is RFC 4180 with LF or CRLF. A quote opens a quoted field only at the start of a field
and is literal anywhere else. All quantifiers are possessive, so matching takes linear time and
constant stack space regardless of field length.
"""

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    try_validate_utf8,
    when,
    zip_with,
)

_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_INSIDE_QUOTES}"?)?+(?:[^,\r\n]++|\r(?!\n|\z))*+'
_PLAIN_LINE = r'[^"\r\n]*+(?=\r?\n)'
_RECORD = rf"({_PLAIN_LINE}|{_FIELD}(?:,{_FIELD})*+)\r?(?:\n|\z)"
_CLOSED_FIELD = rf'(?:"{_INSIDE_QUOTES}"|(?!"))[^,]*+'
_CLOSED_RECORD = rf"\A{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+\z"
_FIELD_PARTS = rf',(?:"({_INSIDE_QUOTES})")?+([^,]*+)'


def strip_bom(content: Column) -> Column:
    """Remove the leading UTF-8 byte order mark (BOM), if present."""
    has_bom = substring(content, 1, 3) == lit(codecs.BOM_UTF8)
    return when(has_bom, substr(content, lit(4))).otherwise(content)


def split_records(text: Column) -> Column:
    """Split text into records, dropping line endings and empty lines.

    An unclosed quote extends to the end of the text.
    """
    return array_remove(regexp_extract_all(text, lit(_RECORD), 1), "")


def ends_inside_quotes(records: Column) -> Column:
    """Check whether the last record has an unclosed quote."""
    return coalesce(~try_element_at(records, lit(-1)).rlike(_CLOSED_RECORD), lit(False))


def split_fields(record: Column) -> Column:
    """Split a record into unquoted, unescaped fields."""
    delimited = concat(lit(","), record)
    unquoted = zip_with(
        regexp_extract_all(delimited, lit(_FIELD_PARTS), 1),
        regexp_extract_all(delimited, lit(_FIELD_PARTS), 2),
        lambda quoted, remainder: concat(
            replace(quoted, lit('""'), lit('"')), remainder
        ),
    )
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def parse_numbered_records(raw_records: Column, record_offset: Column) -> Column:
    """Parse consecutive records into `(record_no, fields)`, skipping the header (record 1)."""
    numbered = transform(
        raw_records,
        lambda text, index: struct(
            (record_offset.cast("bigint") + index + 1).alias("record_no"),
            split_fields(text).alias("fields"),
        ),
    )
    return F.filter(numbered, lambda record: record["record_no"] > 1)


def csv_pieces(files: DataFrame) -> DataFrame:
    """Decode `(file_id, file_bytes)` into one chunk per file; see `rollbook.sources.scan`."""
    text = strip_bom(col("file_bytes")).cast("string")
    raw_records = col("texts")
    is_readable = (size(raw_records) > 0) & ~ends_inside_quotes(raw_records)
    return files.select(
        "file_id", split_records(try_validate_utf8(text)).alias("texts")
    ).select(
        "file_id",
        lit(True).alias("is_first"),
        when(is_readable, split_fields(get(raw_records, 0))).alias("header"),
        parse_numbered_records(raw_records, lit(0)).alias("records"),
    )
