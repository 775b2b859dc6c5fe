"""Derive runs, durations and failures from the stage entries in the logs.

Log volume can be heavily skewed toward one installation, so all lookups of preceding lines use
`apply_block_windows` rather than a window over the whole log.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    get,
    max_by,
    min_by,
    size,
    sort_array,
    trunc,
    when,
)

from rollbook.functions.dates import millis_between
from rollbook.functions.rules import first_matching_condition
from rollbook.operators.latest import earliest_value
from rollbook.operators.ordered import (
    BlockWindowFunction,
    apply_block_windows,
    previous_value,
    preceding_values,
    with_position_blocks,
)
from rollbook.operators.quantiles import histogram_percentile, with_cumulative_counts


def summarize_runs(entries: DataFrame) -> DataFrame:
    """Return one row per run, from a `setup` entry up to but excluding the log's next `setup`."""
    line_no = col("line_no")
    stage = col("stage")
    outcome = col("outcome")
    setup_line = when(stage == "setup", line_no)

    def first_count(stage_name: str, count_column: str) -> Column:
        return earliest_value(when(stage == stage_name, col(count_column)), line_no)

    started_at = min_by("logged_at", line_no)
    failed_stage = earliest_value(when(outcome == "failed", stage), line_no)
    raw_rows = first_count("raw", "raw_rows")
    final_rows = first_count("final", "final_rows")
    loaded_raw = first_count("load", "raw_rows")
    loaded_final = first_count("load", "final_rows")
    status = first_matching_condition(
        {"failed": failed_stage.isNotNull(), "ok": loaded_raw.isNotNull()},
        otherwise="incomplete",
    )
    row_count_diff = F.abs(raw_rows - loaded_raw) + F.abs(final_rows - loaded_final)
    return (
        _fold_by_log(entries, "line_no", earlier_setup=previous_value(setup_line))
        .withColumn("start_line", coalesce(setup_line, "earlier_setup"))
        .filter(col("start_line").isNotNull())
        .groupBy("log_id", "start_line")
        .agg(
            started_at.alias("started_at"),
            millis_between(started_at, max_by("logged_at", line_no)).alias(
                "duration_ms"
            ),
            status.alias("status"),
            failed_stage.alias("failed_stage"),
            raw_rows.alias("raw_rows"),
            final_rows.alias("final_rows"),
            (row_count_diff == 0).alias("counts_agree"),
        )
    )


def summarize_stage_durations(entries: DataFrame) -> DataFrame:
    """Return entry and failure counts and total, median and p95 duration per stage and month.

    Duration is the time since the previous entry. Setup entries are excluded because they have no
    start time, as are negative durations, which indicate that the clock was set back.
    """
    logged_at = col("logged_at")
    duration = col("duration")
    group_keys = ["stage", "month_start"]
    histogram = (
        _fold_by_log(entries, "line_no", began_at=previous_value(logged_at))
        .withColumns(
            {
                "duration": millis_between(col("began_at"), logged_at),
                "month_start": trunc(logged_at.cast("date"), "month"),
            }
        )
        .filter((col("stage") != "setup") & (duration >= 0))
        .groupBy(*group_keys, "duration")
        .agg(
            count("*").alias("rows"),
            count_if(col("outcome") == "failed").alias("failed"),
        )
    )
    return (
        with_cumulative_counts(histogram, group_keys, "duration")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows").alias("entry_count"),
            F.sum("failed").alias("failed_count"),
            F.sum(duration * col("rows")).alias("total_ms"),
            histogram_percentile("duration", 50).alias("median_ms"),
            histogram_percentile("duration", 95).alias("p95_ms"),
        )
    )


def find_failure_streaks(runs: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive non-`ok` runs, with its recovery time."""
    start_line = col("start_line")
    is_ok = col("status") == "ok"
    started_at = min_by("started_at", start_line)
    recovered_at = F.max(when(is_ok, col("started_at")))
    return (
        _fold_by_log(
            runs, "start_line", last_good_run=previous_value(when(is_ok, start_line))
        )
        .groupBy("log_id", "last_good_run")
        .agg(
            F.min(start_line).alias("start_line"),
            started_at.alias("started_at"),
            count_if(~is_ok).alias("run_count"),
            count_if(col("status") == "failed").alias("failed_runs"),
            recovered_at.alias("recovered_at"),
            millis_between(started_at, recovered_at).alias("outage_ms"),
        )
        .filter(col("run_count") > 0)
        .drop("last_good_run")
    )


def find_size_anomalies(
    runs: DataFrame, lookback: int = 5, factor: int = 2
) -> DataFrame:
    """Find successful runs with an anomalous RAW row count.

    A count is anomalous if it is more than `factor` times above or below the median of the
    previous `lookback` successful runs.
    """
    raw_rows = col("raw_rows")
    median_rows = col("usual_rows")
    prior_counts = col("earlier")
    successful_runs = runs.filter((col("status") == "ok") & raw_rows.isNotNull())
    direction = first_matching_condition(
        {
            "drop": raw_rows * factor < median_rows,
            "jump": raw_rows > median_rows * factor,
        }
    )
    return (
        _fold_by_log(
            successful_runs, "start_line", earlier=preceding_values(raw_rows, lookback)
        )
        .filter(size(prior_counts) == lookback)
        .withColumn("usual_rows", get(sort_array(prior_counts), lookback // 2))
        .select("log_id", "start_line", "started_at", raw_rows, median_rows)
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
    )


def _fold_by_log(
    df: DataFrame, order_by: str, **window_fns: BlockWindowFunction
) -> DataFrame:
    return apply_block_windows(
        with_position_blocks(df, order_by), ["log_id"], [order_by], **window_fns
    )
