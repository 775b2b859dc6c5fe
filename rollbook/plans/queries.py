"""Predefined layer queries over the landing tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.clock import REPORT_CLOCK, RunClock
from rollbook.functions.codes import GENDER_CODES, OTHER_GENDER
from rollbook.functions.rules import apply_rule
from rollbook.operators.columns import union_with_source_label
from rollbook.operators.pairing import join_sources
from rollbook.plans.counts import (
    count_field_sources,
    count_final_pairs,
    predict_final_counts,
    predict_layer_counts,
)
from rollbook.plans.final import build_final, build_latest_final
from rollbook.plans.raw import build_raw, conform_extract, trace_cleansing
from rollbook.schemas import USER_FIELDS
from rollbook.sinks.folders import create_temp_table
from rollbook.sources.tables import read_records, read_sources, read_table, with_row_id

# An instant that falls on a different date in each of the three time zones.
ZONE_INSTANT = datetime(2026, 2, 9, 10, 30, 0, 750_000, tzinfo=UTC)
ZONES = ("UTC", "Pacific/Kiritimati", "Pacific/Pago_Pago")


def raw_layer(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Build RAW: both sources' records with gender code, birth date, age and load timestamp."""
    return build_raw(read_sources(spark, data_dir), clock)


def final_layer(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Build FINAL: the reconciled records of users who are in both sources and older than 18."""
    return build_final(*read_sources(spark, data_dir), clock)


def final_latest(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Build FINAL with one row per user, from the user's latest record in each source."""
    return build_latest_final(*read_sources(spark, data_dir), clock)


def final_other_layout(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Build FINAL from the branch extract, which has an email, a timestamp dob and no gender."""
    branch_df = with_row_id(read_table(spark, data_dir, "branch_users"))
    return build_final(branch_df, read_table(spark, data_dir, "sheet_users"), clock)


def final_null_keys_matched(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Count FINAL rows by gender and age, along with the rows a null-safe join would add."""
    return count_final_pairs(*read_sources(spark, data_dir), clock)


def layer_counts(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Compute each layer's expected row count without building it, for validating a load."""
    return predict_layer_counts(read_records(spark, data_dir), clock)


def final_field_sources(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Count how often each source supplies FINAL's name, gender and birth date."""
    return count_field_sources(*read_sources(spark, data_dir), clock)


def cleansing_trace(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Return each record's gender and birth date at every cleansing step."""
    return trace_cleansing(read_records(spark, data_dir), clock)


def joined_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the uncleansed sources on user id, returning one row per matching pair of records."""
    metadata_cols = ("delivery_id", "exported_at", "received_at")
    return join_sources(
        *(df.drop(*metadata_cols) for df in read_sources(spark, data_dir))
    )


def union_mixed_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three uncleansed sources by column name, allowing their types to differ."""
    source_names = ("csv", "sheet", "branch")
    unioned_df = union_with_source_label(
        {name: read_table(spark, data_dir, f"{name}_users") for name in source_names}
    )
    return unioned_df.select("source", "user_id", *USER_FIELDS, "phone", "age")


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the loosely typed branch extract into a table with the RAW schema and read it back."""
    conformed_df = conform_extract(
        read_table(spark, data_dir, "branch_users"), drop=["phone"]
    )
    return create_temp_table(spark, "conformed", conformed_df).read()


def custom_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's gender and the code assigned to it by a plain Python rule."""
    codes = dict(GENDER_CODES)

    def to_gender_code(gender: str | None) -> str:
        return codes.get((gender or "").strip().lower(), OTHER_GENDER)

    return read_records(spark, data_dir).select(
        "source",
        "row_id",
        col("gender").alias("gender_text"),
        apply_rule(col("gender"), to_gender_code, "string").alias("gender_code"),
    )


def run_clock_zones(
    spark: SparkSession,
    data_dir: str,
    instant: datetime | None = ZONE_INSTANT,
    zones: tuple[str, ...] = ZONES,
) -> DataFrame:
    """Return the load timestamp, processing date and FINAL row count at `instant` per time zone."""
    instant = instant or datetime.now(UTC)
    clocks = {zone: RunClock.at(instant, zone) for zone in zones}
    final_counts = predict_final_counts(read_records(spark, data_dir), clocks)
    return final_counts.withColumnRenamed("clock_name", "zone_name")
