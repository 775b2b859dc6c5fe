"""Helpers for named conditions and user-defined cleansing rules."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, udf, when
from pyspark.sql.types import DataType


def first_matching_condition(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the name of the first true condition, treating null as false."""
    (first_name, first_condition), *other_conditions = conditions.items()
    case_expr = when(first_condition, first_name)
    for name, condition in other_conditions:
        case_expr = case_expr.when(condition, name)
    return case_expr.otherwise(otherwise)


def all_matching_conditions(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions in order, or an empty string."""
    return concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )


def apply_rule(
    value: Column, rule: Callable[[Any], Any], result_type: DataType | str
) -> Column:
    """Apply a Python function to each value as a UDF. Nulls are passed as `None`.

    Values are sent to Python in Arrow batches. Prefer a native expression where one exists.
    """
    return udf(rule, result_type, useArrow=True)(value)
