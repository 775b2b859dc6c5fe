"""Value-level tests for the data cleansing functions."""

import sys
from datetime import UTC, date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType

from rollbook.clock import RunClock
from rollbook.functions import dates
from rollbook.functions.codes import gender_code, map_values
from rollbook.functions.conversions import convert
from rollbook.functions.rules import apply_rule
from rollbook.functions.text import NULL_MARKERS, is_blank, null_if_marker, trim_space
from rollbook.session import temporary_settings
from tests.support.frames import bag, make_df

VALUE_COLUMN = "value"


def assert_maps(spark, transform, expected, data_type="string"):
    df = make_df(spark, f"value {data_type}", [(value,) for value in expected])
    assert bag(df.select(VALUE_COLUMN, transform(col(VALUE_COLUMN)))) == bag(
        expected.items()
    )


def test_whitespace_handling_matches_python(spark):
    characters = [chr(code) for code in range(0x3100)] + [
        "﻿",
        "😀",
        chr(sys.maxunicode),
    ]
    texts = [f"{char}a{char}b{char}" for char in characters] + ["", " \n ", "😀 "]
    assert_maps(
        spark, trim_space, {None: None} | {text: text.strip() for text in texts}
    )
    assert_maps(
        spark, is_blank, {None: True, "": True} | {c: c.isspace() for c in characters}
    )


def test_null_markers_require_exact_match(spark):
    unchanged = {text: text for text in (" NA", "na", "Null", "none", " ", "-")}
    assert len(NULL_MARKERS) == 19
    assert_maps(spark, null_if_marker, dict.fromkeys(NULL_MARKERS) | unchanged)


def test_gender_codes(spark):
    expected = dict.fromkeys(["Male", "MALE", "m", " M ", "\tM\xa0", "M"], "M")
    expected |= dict.fromkeys(["Female", "FEMALE", "f", " f\n", "F"], "F")
    expected |= dict.fromkeys(["Unknown", "ma le", "1", "O", "", None, "Ｆ", "М"], "O")
    assert_maps(spark, gender_code, expected)


def test_code_mappings_are_configurable(spark):
    codes = {"1": "M", "2": "F"}
    assert_maps(
        spark, lambda value: gender_code(value, codes), {1: "M", 2: "F", 3: "O"}, "int"
    )
    assert_maps(
        spark, lambda value: map_values(value, codes), {"1": "M", "3": None, None: None}
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parses_only_valid_dates_in_exact_formats(spark, ansi):
    valid = ["1990-01-02", "1990-1-2", "1990/01/02", "1990/1/02", "1990-01-02T23:59:59"]
    invalid = [
        "1990-02-30",
        "02-01-1990",
        "1990-01",
        "1990",
        " 1990-01-02",
        "1990-01-02\n",
        "",
    ]
    invalid += [
        "1990-01/02",
        "1990-1-2T00:00:00",
        "1990-01-02T24:00:00",
        "1990-01-02 00:00:00",
    ]
    invalid += [
        "0000-01-02",
        "+1990-01-02",
        "19900-01-02",
        "1990-001-02",
        "１９９０-01-02",
        None,
    ]
    with temporary_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        expected = dict.fromkeys(valid, date(1990, 1, 2)) | dict.fromkeys(invalid)
        assert_maps(spark, dates.parse_date, expected)


def test_ambiguous_date_formats_can_be_enabled(spark):
    formats = [*dates.BIRTH_DATE_FORMATS, dates.MONTH_FIRST]
    expected = {
        "1/2/1990": date(1990, 1, 2),
        "13/2/1990": None,
        "1990/2/1": date(1990, 2, 1),
    }
    assert_maps(spark, lambda text: dates.parse_date(text, formats), expected)


def test_stored_dates_round_trip_on_day_skipped_by_time_zone(spark):
    formatted = {
        date(2011, 12, 30): "30-12-2011",
        date(1, 2, 3): "03-02-0001",
        None: None,
    }
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Apia"}):
        assert_maps(spark, dates.format_stored_date, formatted, "date")
        assert_maps(
            spark,
            dates.parse_stored_date,
            {text: day for day, text in formatted.items()},
        )


@pytest.mark.parametrize(
    "today", [date(2026, 2, 9), date(2023, 2, 28), date(2024, 2, 29)]
)
def test_age_limit_and_birthday_are_consistent_with_age(spark, today):
    clock = RunClock(datetime.combine(today, datetime.min.time()))
    birth_dates = [date(2003, 1, 1) + timedelta(days) for days in range(2000)] + [
        date(2026, 6, 1)
    ]
    ages = {
        dob: today.year - dob.year - ((dob.month, dob.day) > (today.month, today.day))
        for dob in birth_dates
    }
    is_adult = {dob: age > 18 for dob, age in ages.items()} | {None: None}
    assert_maps(spark, clock.age, ages | {None: None}, "date")
    assert_maps(spark, lambda dob: clock.is_older_than(dob, 18), is_adult, "date")
    assert_maps(
        spark,
        lambda dob: dates.birthday_at_age(dob, 19) <= lit(today),
        is_adult,
        "date",
    )


def test_durations_ignore_daylight_saving(spark):
    start = dates.timestamp_literal(datetime(2025, 3, 9, 1, 30))
    expected = {datetime(2025, 3, 9, 3, 30): 7_200_000}
    expected |= {datetime(2025, 3, 9, 1, 29, 59, 999_000): -1}
    assert_maps(
        spark, lambda end: dates.millis_between(start, end), expected, "timestamp_ntz"
    )


@pytest.mark.parametrize(
    ("source", "target", "expected"),
    [
        (
            "double",
            "bigint",
            {2.5: 3, -2.5: -3, 0.49999999999999994: 0, float("inf"): None},
        ),
        ("double", "bigint", {2.0**63: None, -(2.0**63): -(2**63), -1e30: None}),
        (
            "string",
            "bigint",
            {"101.0": 101, "-7": -7, "1.5": None, "x": None, "9" * 19: None},
        ),
        ("string", "double", {"1e3": 1000.0, ".5": 0.5, "1f": None}),
        ("string", "boolean", {"TRUE": True, "f": None}),
        ("date", "string", {date(1990, 1, 2): "1990-01-02T00:00:00"}),
        (
            "timestamp_ntz",
            "string",
            {datetime(2025, 3, 9, 2, 30, 1, 9): "2025-03-09T02:30:01"},
        ),
        (
            "string",
            "timestamp_ntz",
            {"2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30)},
        ),
    ],
)
def test_convert_returns_null_for_invalid_values(spark, source, target, expected):
    types = DataType.fromDDL(source), DataType.fromDDL(target)
    assert_maps(spark, lambda value: convert(value, *types), expected, source)


def test_custom_rule_receives_nulls_and_full_precision_integers(spark):
    def increment(value):
        return -1 if value is None else value + 1

    expected = {None: -1, 2**62 + 1: 2**62 + 2}
    assert_maps(
        spark, lambda value: apply_rule(value, increment, "bigint"), expected, "bigint"
    )


def test_clock_converts_instant_to_given_time_zone():
    instant = datetime(2026, 2, 9, 10, 30, 0, 750_000, tzinfo=UTC)
    assert RunClock.at(instant, "Pacific/Kiritimati").run_time == datetime(
        2026, 2, 10, 0, 30
    )
    assert RunClock.at(instant, whole_seconds=False).run_time.microsecond == 750_000
    now = RunClock.at().run_time.replace(tzinfo=UTC)
    assert abs(now - datetime.now(UTC)) < timedelta(minutes=1)
    with pytest.raises(ValueError, match="needs a time zone"):
        RunClock.at(datetime(2026, 2, 9))
    with pytest.raises(ValueError, match="no zone"):
        RunClock(instant)
