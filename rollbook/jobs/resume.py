"""An idempotent append job that can resume at any point without losing or duplicating rows."""

from datetime import datetime

from pyspark.sql import DataFrame

from rollbook.clock import RunClock
from rollbook.jobs.load import LoadReport
from rollbook.plans.final import build_final
from rollbook.plans.raw import build_raw
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.sinks.folders import LoadPartitionedTable


def append_once(
    run_id: str,
    csv_df: DataFrame,
    sheet_df: DataFrame,
    raw_table: LoadPartitionedTable,
    final_table: LoadPartitionedTable,
    journal: LoadPartitionedTable,
    clock: RunClock | None = None,
    rules: LayerRules = DEFAULT_RULES,
) -> LoadReport:
    """Append RAW and FINAL as load `run_id`, skipping any layer that is already committed.

    The first attempt saves its run time in the journal, and retries reuse it for load timestamps
    and ages. Progress is derived from each table's committed loads, so it cannot get out of sync
    with the stored data. Returns the row counts written by this attempt.
    """
    run_time = journal.remember(run_id, (clock or RunClock.at()).run_time.isoformat)
    clock = RunClock(datetime.fromisoformat(run_time))
    raw_count = final_count = 0
    if not raw_table.has(run_id):
        raw_count = raw_table.write(run_id, build_raw([csv_df, sheet_df], clock, rules))
    if not final_table.has(run_id):
        final_count = final_table.write(
            run_id, build_final(csv_df, sheet_df, clock, rules)
        )
    return LoadReport(raw_count, final_count)
