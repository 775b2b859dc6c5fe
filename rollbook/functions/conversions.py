"""Type conversions that return null for invalid values instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, count, regexp_extract, when
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from rollbook.functions.dates import (
    TEMPORAL_TYPES,
    format_timestamp,
    parse_date,
    parse_timestamp,
)
from rollbook.functions.rules import first_matching_condition

FLOATING_TYPES = (FloatType, DoubleType)

# The regex an untrimmed string must match to be valid for each type, narrowest type first.
# Spark's own casts are more lenient: they parse `f` as a boolean and `1f` as a number.
TYPE_PATTERNS = {
    "bigint": r"\A[+-]?\d{1,18}\z",
    "double": r"\A[+-]?(?!\d{19,}+\z)(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
    "boolean": r"\A(?i:true|false)\z",
}


def inferred_type(text: Column) -> Column:
    """Return an aggregate that infers the narrowest type name matching all non-null strings.

    Defaults to `double` if there are none, as dataframe libraries do for an all-null column.
    """
    all_match = {
        name: bool_and(text.rlike(pattern)) for name, pattern in TYPE_PATTERNS.items()
    }
    return when(count(text) == 0, "double").otherwise(
        first_matching_condition(all_match, "string")
    )


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinities with null, since Spark treats them as ordinary values."""
    return when(F.abs(number) < float("inf"), number)


def convert(value: Column, source_type: DataType, target_type: DataType) -> Column:
    """Convert a value from `source_type` to `target_type`, returning null if it is not convertible.

    Fractional values are rounded to integers with ties away from zero. Dates and timestamps convert
    to strings in the workbook date cell format, `yyyy-MM-ddTHH:mm:ss`.
    """
    if isinstance(source_type, FLOATING_TYPES):
        value = finite_or_null(value)
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType):
        value = _parse_text(value, target_type)
    elif isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        value = _round_half_up(value, source_type)
    elif isinstance(source_type, TEMPORAL_TYPES) and isinstance(
        target_type, StringType
    ):
        value = format_timestamp(value, separator="T")
    return value.try_cast(target_type)


def _parse_text(text: Column, target_type: DataType) -> Column:
    if isinstance(target_type, IntegralType):
        return regexp_extract(text, r"\A([+-]?\d+)(?:\.0+)?\z", 1)
    if isinstance(target_type, FLOATING_TYPES):
        return when(text.rlike(TYPE_PATTERNS["double"]), text)
    if isinstance(target_type, BooleanType):
        return when(text.rlike(TYPE_PATTERNS["boolean"]), text)
    if isinstance(target_type, DateType):
        return parse_date(text)
    if isinstance(target_type, TimestampNTZType):
        return parse_timestamp(text)
    return text


def _round_half_up(number: Column, source_type: DataType) -> Column:
    if isinstance(source_type, FLOATING_TYPES):
        # A cast would accept 2^63 and clamp it to the maximum bigint, 2^63 - 1.
        number = when(number < 2.0**63, number)
    return F.round(number)
