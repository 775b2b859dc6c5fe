"""Built-in approximate queries over the landed source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.clock import REPORT_CLOCK, RunClock
from rollbook.estimates import sketches
from rollbook.estimates.key_filter import build_key_filter, apply_key_filter
from rollbook.estimates.sampling import stratified_sample
from rollbook.functions.codes import gender_code
from rollbook.plans.raw import build_raw
from rollbook.sinks.folders import create_temp_table
from rollbook.sources.tables import (
    read_records,
    read_sources,
    read_table,
    union_sources,
)


def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per source and month, with totals, from stored sketches."""
    monthly_df = sketches.build_monthly_user_sketches(read_records(spark, data_dir))
    return sketches.estimate_distinct_users(
        create_temp_table(spark, "user-sketches", monthly_df).read()
    )


def approx_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the user overlap for each pair of sources, to size a join without running it."""
    source_names = ("branch", "csv", "sheet")
    return sketches.estimate_overlaps(
        {name: read_table(spark, data_dir, f"{name}_users") for name in source_names}
    )


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Compute age quantiles in RAW for each source and gender code."""
    raw_df = build_raw([read_records(spark, data_dir)], clock, keep=["source"])
    return sketches.compute_age_quantiles(raw_df, ["source", "gender"])


def approx_heavy_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot user ids and placeholder birth dates or emails that skew joins and statistics."""
    csv_df, sheet_df = read_sources(spark, data_dir)
    return union_sources(
        sketches.estimate_heavy_hitters(csv_df, ["user_id", "dob"]),
        sketches.estimate_heavy_hitters(sheet_df, ["user_id", "dob", "email"]),
    )


def approx_key_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV join candidates using only a stored Bloom filter of workbook user ids."""
    csv_df, sheet_df = read_sources(spark, data_dir)
    filter_table = create_temp_table(
        spark, "id-filter", build_key_filter(sheet_df, "user_id")
    )
    return apply_key_filter(
        csv_df.select("row_id", "user_id"), "user_id", filter_table.read()
    )


def review_sample(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample per source and gender code for manual review of the cleansing."""
    coded_df = read_records(spark, data_dir).select(
        "source",
        "row_id",
        "user_id",
        col("gender").alias("gender_text"),
        gender_code(col("gender")).alias("gender_code"),
    )
    return stratified_sample(coded_df, ["source", "gender_code"], "row_id", size, seed)
