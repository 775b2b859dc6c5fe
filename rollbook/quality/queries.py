"""Predefined data quality reports over the landed tables."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.clock import REPORT_CLOCK, RunClock
from rollbook.quality import (
    birth_dates,
    drift,
    gates,
    keys,
    profiles,
    spellings,
    targets,
    trust,
)
from rollbook.schemas import CSV_FIELDS, SHEET_FIELDS
from rollbook.sinks.folders import create_temp_table
from rollbook.sources.tables import (
    read_records,
    read_sources,
    read_table,
    union_sources,
)
from rollbook.workspace import materialize


def source_validation(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Validate both sources and return the quarantined records with all their rule violations."""
    valid_table = create_temp_table(spark, "passing")
    quarantine_table = create_temp_table(spark, "quarantine")
    gates.validate_records(
        read_records(spark, data_dir), valid_table, quarantine_table, clock
    )
    return quarantine_table.read().select("source", "row_id", "user_id", "reasons")


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine deliveries with too many missing or invalid ids, birth dates or genders."""
    valid_table = create_temp_table(spark, "passed")
    quarantine_table = create_temp_table(spark, "held")
    return gates.gate_deliveries(
        read_records(spark, data_dir), valid_table, quarantine_table
    )


def resent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that were resent under new ids, which causes duplicate rows in FINAL."""
    return gates.find_resent_deliveries(read_records(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and distinct counts, maximum length and mode of each text column."""
    csv, sheet = read_sources(spark, data_dir)
    return union_sources(
        profiles.profile_columns(csv, CSV_FIELDS),
        profiles.profile_columns(sheet, SHEET_FIELDS),
    )


def gender_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the observed gender spellings and their codes to help find unmapped values."""
    return profiles.count_gender_spellings(read_records(spark, data_dir))


def dob_format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the total and parseable rows for each birth date format pattern."""
    return profiles.count_dob_shapes(read_records(spark, data_dir))


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids duplicated within a source, distinguishing exact duplicates from conflicts."""
    return keys.find_duplicate_ids(read_records(spark, data_dir))


def join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the join's output size and skew from the key frequencies on each side."""
    return keys.predict_fanout(read_records(spark, data_dir))


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that the inner join silently drops."""
    return keys.find_unmatched_records(*read_sources(spark, data_dir))


def final_drop_reasons(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Report why each user is included in or excluded from FINAL."""
    return keys.explain_final(read_records(spark, data_dir), clock)


def parse_date_first_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse birth dates in the format of each delivery's first value and flag valid dates lost."""
    return birth_dates.parse_by_first_form(read_table(spark, data_dir, "csv_users"))


def dob_day_month_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse year-last birth dates using the day/month order inferred for their delivery."""
    return birth_dates.repair_year_last_dates(read_table(spark, data_dir, "csv_users"))


def swapped_column_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected values for records whose gender and birth date columns are swapped."""
    return birth_dates.repair_swapped_columns(read_records(spark, data_dir))


def country_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each workbook record's country code, defaulting to `ZZ` when unmatched."""
    sheet = read_table(spark, data_dir, "sheet_users").select(
        "row_id", "user_id", "country"
    )
    return spellings.standardize_countries(
        sheet, read_table(spark, data_dir, "country_codes")
    )


def country_list_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find country spellings missing from the lookup table and suggest codes for likely typos."""
    sheet, codes = (
        read_table(spark, data_dir, name) for name in ("sheet_users", "country_codes")
    )
    return spellings.find_unlisted_countries(sheet, codes)


def city_spelling_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a lookup table that maps rare misspellings of a city to its canonical spelling."""
    return spellings.build_spelling_map(
        read_table(spark, data_dir, "csv_users"), "city"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored RAW and FINAL rows per load and flag inconsistent loads."""
    raw, final = (
        read_table(spark, data_dir, name) for name in ("loaded_raw", "loaded_final")
    )
    return targets.reconcile_loads(raw, final)


def final_table_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored FINAL rows that violate the job's id, gender, birth date or age rules."""
    return targets.find_invalid_rows(read_table(spark, data_dir, "loaded_final"))


def load_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning and churned users for each FINAL load."""
    return targets.compute_load_churn(read_table(spark, data_dir, "loaded_final"))


def delivery_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the reliability of each delivery's birth dates from 0 to 1."""
    return trust.score_delivery_trust(read_records(spark, data_dir))


def delivery_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each delivery's drift from its source's baseline formats, nulls, genders and ages.

    `anomaly_score` is the largest deviation, in standard deviations, and `top_feature` is the
    feature that produced it. `share` and `usual_share` are its observed and expected proportions.
    """
    delivery_profiles = materialize(
        drift.profile_deliveries(read_records(spark, data_dir))
    )
    return drift.score_deliveries(
        delivery_profiles, drift.fit_baseline(delivery_profiles)
    )
