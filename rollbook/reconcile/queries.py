"""Predefined reconciliation reports over the landed sources."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollbook.clock import REPORT_CLOCK, RunClock
from rollbook.reconcile import population, records
from rollbook.sources.tables import read_records, read_sources, read_table


def field_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find name, gender and birth date conflicts between the sources after normalization."""
    return records.find_conflicts(*read_sources(spark, data_dir))


def golden_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per user from all rows of both sources."""
    return records.build_golden_records(read_records(spark, data_dir))


def asof_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each CSV record with the workbook record that was current as of its export time."""
    return records.join_as_of_export(*read_sources(spark, data_dir))


def upcoming_eligible(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Return users who will turn 19 and become eligible for FINAL by the end of next year."""
    end_of_next_year = date(clock.processing_date.year + 1, 12, 31)
    return population.find_upcoming_eligible_users(
        *read_sources(spark, data_dir), clock, end_of_next_year
    )


def demographics_cube(
    spark: SparkSession, data_dir: str, clock: RunClock = REPORT_CLOCK
) -> DataFrame:
    """Count current FINAL users by country, gender and age band, with all subtotals."""
    country_codes = read_table(spark, data_dir, "country_codes")
    return population.count_demographics(
        *read_sources(spark, data_dir), country_codes, clock
    )
