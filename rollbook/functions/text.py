"""Trimming, case folding and missing-value markers."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, translate, when

# Matches any character except Unicode separators and whitespace control characters.
_NON_WHITESPACE_PATTERN = r"[^\pZ\x09-\x0D\x1C-\x1F\x85]"

# Strings that sources use for missing values. Matching is exact, including case and whitespace.
NULL_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def trim_space(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace; Spark's `trim` only removes ASCII spaces."""
    return regexp_extract(
        text, rf"(?s){_NON_WHITESPACE_PATTERN}(?:.*{_NON_WHITESPACE_PATTERN})?", 0
    )


def normalize_text(value: Column) -> Column:
    """Normalize a value for comparison by casting to string, trimming and lowercasing."""
    return lower(trim_space(value.cast("string")))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or whitespace-only. Never returns null."""
    return text.isNull() | ~text.rlike(_NON_WHITESPACE_PATTERN)


def null_if_blank(text: Column) -> Column:
    """Replace blank strings with null."""
    return when(~is_blank(text), text)


def null_if_marker(text: Column, markers: Iterable[str] = NULL_MARKERS) -> Column:
    """Replace missing-value markers with null."""
    return when(~text.isin(*markers), text)


def text_shape(text: Column) -> Column:
    """Replace every ASCII digit with `9` and every ASCII letter with `a`."""
    return translate(
        text,
        string.digits + string.ascii_letters,
        "9" * len(string.digits) + "a" * len(string.ascii_letters),
    )
