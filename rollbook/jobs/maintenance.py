"""Update existing tables without a full reload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, struct, when

from rollbook.clock import RunClock
from rollbook.functions.dates import parse_stored_date
from rollbook.functions.rules import all_matching_conditions, first_matching_condition
from rollbook.plans.final import FINAL_FIELDS
from rollbook.schemas import USER_FIELDS
from rollbook.sinks.table import Table


def upsert(
    table: Table, incoming: DataFrame, keys: Sequence[str] = ("user_id",)
) -> int:
    """Upsert rows using `Table.merge` and return the number of rows written.

    A `KeyedTable` writes only the incoming rows and does not read existing data.
    """
    return table.merge(incoming, keys)


def compute_change_set(
    loaded_df: DataFrame, current_df: DataFrame, fields: Sequence[str] = FINAL_FIELDS
) -> DataFrame:
    """Return the inserts, updates and deletes that turn the latest FINAL load into `current_df`.

    `current_df` has one row per user. A load may have several, so they are first aggregated to
    the min and max of each field: some row differs if and only if the min or max does.
    """
    latest_timestamp = loaded_df.agg(F.max("load_timestamp")).scalar()
    old_df = (
        loaded_df.filter(
            (col("load_timestamp") == latest_timestamp) & col("user_id").isNotNull()
        )
        .groupBy("user_id")
        .agg(struct(*[_value_range(name).alias(name) for name in fields]).alias("old"))
    )
    new_df = current_df.select("user_id", struct(*fields).alias("new"))
    changed_columns = all_matching_conditions(
        {name: _differs(col("old")[name], col("new")[name]) for name in fields}
    )
    change_kind = first_matching_condition(
        {
            "insert": col("old").isNull(),
            "delete": col("new").isNull(),
            "update": changed_columns != "",
        }
    )
    return (
        new_df.join(old_df, "user_id", "full")
        .withColumn("change_kind", change_kind)
        .filter(col("change_kind").isNotNull())
        .select(
            "user_id",
            "change_kind",
            when(col("change_kind") == "update", changed_columns).alias(
                "changed_columns"
            ),
            "new.*",
        )
    )


def deduplicate_reruns(raw_df: DataFrame) -> DataFrame:
    """Deduplicate RAW, reporting each record's latest age, first and last load time, and count."""
    return raw_df.groupBy("user_id", *USER_FIELDS).agg(
        F.max(struct("load_timestamp", "age"))["age"].alias("age"),
        F.min("load_timestamp").alias("first_loaded"),
        F.max("load_timestamp").alias("last_loaded"),
        count("*").alias("copies"),
    )


def refresh_ages(table: Table, clock: RunClock) -> int:
    """Recompute ages from the stored birth dates. Rows without a birth date keep their age."""
    age = coalesce(clock.age(col("_birth_date")), col("age"))
    return table.rewrite(
        lambda df: df.withColumn("_birth_date", parse_stored_date(col("dob")))
        .withColumn("age", age)
        .drop("_birth_date")
    )


def _value_range(column_name: str) -> Column:
    return struct(
        F.min(column_name).alias("least"),
        F.max(column_name).alias("greatest"),
        bool_or(col(column_name).isNull()).alias("has_null"),
    )


def _differs(old_range: Column, new_value: Column) -> Column:
    bounds_match = old_range["least"].eqNullSafe(new_value) & old_range[
        "greatest"
    ].eqNullSafe(new_value)
    return ~bounds_match | (old_range["has_null"] & new_value.isNotNull())
