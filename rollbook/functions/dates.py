"""Strict date parsing, formatting and age calculation.

These functions avoid timezone-aware timestamps and pattern-based formatters, so results do not
depend on the session time zone or ANSI mode.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    call_function,
    concat,
    date_add,
    date_sub,
    dayofmonth,
    lit,
    month,
    regexp_replace,
    replace,
    substring,
    substring_index,
    when,
    year,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

TEMPORAL_TYPES = (DateType, TimestampType, TimestampNTZType)

_YEAR = r"(?!0000)\d{4}"
_TIME = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
TIMESTAMP_PATTERN = rf"{_YEAR}-\d\d-\d\d {_TIME}"


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by a full-match regex and a conversion to year-month-day."""

    name: str
    pattern: str
    to_iso: Callable[[Column], Column] = lambda text: text

    def matches(self, text: Column) -> Column:
        """Check whether the string matches the pattern; it may still be an invalid date."""
        return text.rlike(rf"\A(?:{self.pattern})\z")


def _make_date_reorderer(replacement: str) -> Callable[[Column], Column]:
    return lambda text: regexp_replace(text, r"(\d+)\D(\d+)\D(\d+)", replacement)


DASH = DateFormat("dash", rf"{_YEAR}-\d\d?-\d\d?")
SLASH = DateFormat(
    "slash", rf"{_YEAR}/\d\d?/\d\d?", lambda text: replace(text, lit("/"), lit("-"))
)
CELL = DateFormat("cell", rf"{_YEAR}-\d\d-\d\dT{_TIME}")
DAY_FIRST = DateFormat(
    "day_first", rf"\d\d?/\d\d?/{_YEAR}", _make_date_reorderer("$3-$2-$1")
)
MONTH_FIRST = DateFormat(
    "month_first", DAY_FIRST.pattern, _make_date_reorderer("$3-$1-$2")
)
STORED = DateFormat("stored", rf"\d\d-\d\d-{_YEAR}", _make_date_reorderer("$3-$2-$1"))

# Unambiguous formats only. Add DAY_FIRST or MONTH_FIRST when the source's convention is known.
BIRTH_DATE_FORMATS = (DASH, CELL, SLASH)


def parse_date(
    text: Column, forms: Sequence[DateFormat] = BIRTH_DATE_FORMATS
) -> Column:
    """Parse a date using the first matching format; null if none matches or the date is invalid."""
    first_format, *other_formats = forms
    iso = when(first_format.matches(text), first_format.to_iso(text))
    for date_format in other_formats:
        iso = iso.when(date_format.matches(text), date_format.to_iso(text))
    return iso.try_cast("date")


def as_date(
    value: Column, data_type: DataType, forms: Sequence[DateFormat] = BIRTH_DATE_FORMATS
) -> Column:
    """Convert a column to a date, truncating temporal types and parsing other types as strings."""
    if isinstance(data_type, TEMPORAL_TYPES):
        return value.cast("date")
    return parse_date(value.cast("string"), forms)


def parse_stored_date(text: Column) -> Column:
    """Parse the output of `format_stored_date`, returning null for any other string."""
    return parse_date(text, [STORED])


def format_stored_date(day: Column) -> Column:
    """Format a date as `dd-MM-yyyy`, the birth date format of both target tables."""
    iso = day.cast("string")
    return concat(substring(iso, 9, 2), substring(iso, 5, 4), substring(iso, 1, 4))


def parse_timestamp(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` string as `timestamp_ntz`; null if invalid."""
    return when(text.rlike(rf"\A{TIMESTAMP_PATTERN}\z"), text).try_cast("timestamp_ntz")


def format_timestamp(timestamp: Column, separator: str = " ") -> Column:
    """Format a date or timestamp as `yyyy-MM-dd HH:mm:ss`, dropping fractional seconds."""
    whole_seconds = substring_index(
        timestamp.cast("timestamp_ntz").cast("string"), ".", 1
    )
    return replace(whole_seconds, lit(" "), lit(separator))


def age_in_years(birth_date: Column, as_of: Column) -> Column:
    """Return the age in completed years, which is negative for a future birth date.

    A leap-day birthday falls on 1 March in non-leap years.
    """
    is_before_birthday = (_month_and_day(birth_date) > _month_and_day(as_of)).cast(
        "int"
    )
    return (year(as_of) - year(birth_date) - is_before_birthday).cast("bigint")


def birthday_at_age(birth_date: Column, years: int) -> Column:
    """Return the first date on which `age_in_years` reaches `years`."""
    days_into_month = dayofmonth(birth_date) - 1
    month_start = add_months(date_sub(birth_date, days_into_month), 12 * years)
    return date_add(month_start, days_into_month)


def micros_between(start: Column, end: Column) -> Column:
    """Return `end - start` in microseconds for `timestamp_ntz` columns."""
    return ((end - start).cast("decimal(18,6)") * 1_000_000).cast("bigint")


def millis_between(start: Column, end: Column) -> Column:
    """Return `end - start` in whole milliseconds for `timestamp_ntz` columns."""
    return call_function("div", micros_between(start, end), lit(1000))


def date_literal(day: date) -> Column:
    """Create a date literal."""
    return lit(day.isoformat()).cast("date")


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a `timestamp_ntz` literal. `lit(timestamp)` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _month_and_day(day: Column) -> Column:
    return month(day) * 100 + dayofmonth(day)
