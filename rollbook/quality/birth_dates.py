"""Checks and repairs for birth dates that the default parser interprets differently or rejects.

Delivery-level date formats are inferred by aggregating per delivery and joining the result back,
so a large delivery is never sorted or held in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit, when

from rollbook.functions.codes import gender_code, map_gender_code
from rollbook.functions.dates import CELL, DAY_FIRST, MONTH_FIRST, parse_date
from rollbook.functions.rules import first_matching_condition
from rollbook.operators.latest import earliest_value
from rollbook.operators.skew import join_lookup
from rollbook.plans.date_guess import ANY_FORM, GUESSABLE_FORMS, guessed_form
from rollbook.workspace import materialize


def parse_by_first_form(records: DataFrame) -> DataFrame:
    """Parse each delivery's dates in the format of its first value, as single-format readers do.

    Date cells are always accepted, and all formats are accepted if none can be inferred. `lost`
    flags valid dates that become null under this strict parsing.
    """
    delivery_formats = (
        records.groupBy("delivery_id")
        .agg(earliest_value(col("dob"), col("row_id")).alias("first_dob"))
        .select("delivery_id", guessed_form(col("first_dob")).alias("guessed_form"))
    )
    dob = col("dob")
    inferred_format = col("guessed_form")
    parsed_date = col("any_date")
    is_accepted = (inferred_format == ANY_FORM) | CELL.matches(dob)
    for fmt in GUESSABLE_FORMS.values():
        is_accepted |= (inferred_format == fmt.name) & fmt.matches(dob)
    dob_df = records.select("row_id", "delivery_id", "dob")
    return (
        join_lookup(dob_df, materialize(delivery_formats), ["delivery_id"])
        .withColumns({"any_date": parse_date(dob), "accepted": is_accepted})
        .select(
            "row_id",
            "delivery_id",
            inferred_format,
            when(col("accepted"), parsed_date).alias("birth_date"),
            (parsed_date.isNotNull() & ~col("accepted")).alias("lost"),
        )
    )


def repair_year_last_dates(records: DataFrame) -> DataFrame:
    """Parse `a/b/yyyy` dates as day-first or month-first.

    Ambiguous dates use the majority order among the unambiguous dates in the same delivery.
    """
    day_first_date = col(DAY_FIRST.name)
    month_first_date = col(MONTH_FIRST.name)
    parsed_df = records.filter(col("dob").rlike(r"\A\d\d?/\d\d?/\d{4}\z")).select(
        "row_id",
        "delivery_id",
        *[
            parse_date(col("dob"), [fmt]).alias(fmt.name)
            for fmt in (DAY_FIRST, MONTH_FIRST)
        ],
    )
    count_diff = count(day_first_date) - count(month_first_date)
    majority_order = first_matching_condition(
        {DAY_FIRST.name: count_diff > 0, MONTH_FIRST.name: count_diff < 0},
        otherwise="unknown",
    )
    delivery_formats = parsed_df.groupBy("delivery_id").agg(
        majority_order.alias("delivery_order")
    )
    is_ambiguous = coalesce(day_first_date != month_first_date, lit(False))
    birth_date = (
        when(~is_ambiguous, coalesce(day_first_date, month_first_date))
        .when(col("delivery_order") == DAY_FIRST.name, day_first_date)
        .when(col("delivery_order") == MONTH_FIRST.name, month_first_date)
    )
    return join_lookup(
        parsed_df, materialize(delivery_formats), ["delivery_id"]
    ).select("row_id", "delivery_id", "delivery_order", birth_date.alias("birth_date"))


def repair_swapped_columns(records: DataFrame) -> DataFrame:
    """Return the records whose gender and birth date are swapped, with both values corrected.

    A swap is detected when only `gender` holds a valid date, or only `dob` holds a known gender.
    Without the repair, such a record would be loaded with gender `O` or a null age.
    """
    gender, dob = col("gender"), col("dob")
    date_is_misplaced = parse_date(gender).isNotNull() & parse_date(dob).isNull()
    gender_is_misplaced = (
        map_gender_code(dob).isNotNull() & map_gender_code(gender).isNull()
    )
    return records.filter(date_is_misplaced | gender_is_misplaced).select(
        "source",
        "row_id",
        "delivery_id",
        "user_id",
        gender_code(dob).alias("gender_code"),
        parse_date(gender).alias("birth_date"),
    )
