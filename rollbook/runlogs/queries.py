"""Built-in reports on the `run_logs` table, which has one row per log line."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.runlogs import runs
from rollbook.runlogs.entries import summarize_errors, parse_lines, parse_stage_entries
from rollbook.sources.tables import read_table
from rollbook.workspace import materialize


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the logs into timestamped entries with stage, outcome and row counts."""
    return parse_lines(read_table(spark, data_dir, "run_logs").distinct())


def error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures and affected installations by stage and error kind."""
    return summarize_errors(
        parse_lines(read_table(spark, data_dir, "run_logs")).distinct()
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's timing and status, and whether its built and loaded row counts match."""
    return runs.summarize_runs(
        parse_stage_entries(read_table(spark, data_dir, "run_logs"))
    )


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duration statistics and failure counts by stage and month."""
    return runs.summarize_stage_durations(
        parse_stage_entries(read_table(spark, data_dir, "run_logs"))
    )


def failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each installation's streaks of unsuccessful runs and their recovery times."""
    return runs.find_failure_streaks(materialize(run_summary(spark, data_dir)))


def row_count_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful runs whose RAW row count is an outlier vs. the installation's recent runs."""
    return runs.find_size_anomalies(materialize(run_summary(spark, data_dir)))
