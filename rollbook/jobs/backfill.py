"""Backfill point-in-time snapshots of FINAL for past run times."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.clock import RunClock
from rollbook.plans.final import build_final
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.sinks.folders import LoadPartitionedTable


def backfill_final(
    csv_df: DataFrame,
    sheet_df: DataFrame,
    snapshot_table: LoadPartitionedTable,
    clocks: Iterable[RunClock],
    rules: LayerRules = DEFAULT_RULES,
) -> dict[RunClock, int]:
    """Write one snapshot per run time from the records received before it; return the row counts.

    Each snapshot is a separate load, so rerunning a run time overwrites only that snapshot.
    """
    row_counts = {}
    for clock in clocks:
        is_received = col("received_at") < clock.load_timestamp
        final_df = build_final(
            csv_df.filter(is_received), sheet_df.filter(is_received), clock, rules
        )
        row_counts[clock] = snapshot_table.write(
            clock.run_time.isoformat().replace(":", ""), final_df
        )
    return row_counts
