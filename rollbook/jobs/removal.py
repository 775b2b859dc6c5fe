"""Delete rows from RAW and FINAL. Both jobs are idempotent and safe to rerun if interrupted."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, count_if, lit

from rollbook.clock import RunClock
from rollbook.jobs.load import both_layers
from rollbook.operators.columns import union_with_source_label
from rollbook.operators.skew import Lookup, materialize_with_size, estimate_size
from rollbook.sinks.table import Table
from rollbook.sources.tables import drop_null_ids
from rollbook.workspace import materialize


def roll_back(
    load_timestamps: Sequence[datetime],
    raw_table: Table,
    final_table: Table,
    archive: Table,
) -> int:
    """Move rows with the given load timestamps to the archive; return the number newly archived.

    Rows are archived before deletion and already archived rows are skipped, so retries never lose
    or duplicate data. Tables that contain none of the loads are not rewritten.
    """
    raw_table.require()
    final_table.require()
    should_roll_back = coalesce(
        col("load_timestamp").isin(
            [RunClock(timestamp).load_timestamp for timestamp in load_timestamps]
        ),
        lit(False),
    )
    rollback_df = both_layers(raw_table.read(), final_table.read()).filter(
        should_roll_back
    )
    if archive.exists():
        rollback_df = materialize(
            rollback_df.exceptAll(
                archive.read().filter(should_roll_back)[rollback_df.columns]
            )
        )
    archived_count = archive.create_or_append(rollback_df)
    for table in (raw_table, final_table):
        if not table.read().filter(should_roll_back).isEmpty():
            table.rewrite(lambda df: df.filter(~should_roll_back))
    return archived_count


def erase_departed_users(
    csv_df: DataFrame,
    sheet_df: DataFrame,
    raw_table: Table,
    final_table: Table,
    audit_table: Table,
    clock: RunClock,
) -> int:
    """Erase users absent from both sources from RAW and FINAL, and return the user count.

    Each user is first logged once in `audit_table`, with only their id, row counts and erasure
    time. Tables that retain old row versions in their files are rejected before any change.
    """
    for table in (raw_table, final_table):
        table.require()
        if table.keeps_old_rows:
            raise ValueError(
                f"{table} keeps older versions, in which erased rows would remain"
            )
    datasets = {
        "csv": csv_df,
        "sheet": sheet_df,
        "raw": raw_table.read(),
        "final": final_table.read(),
    }
    dataset_label = col("part")
    departed_df = materialize_with_size(
        drop_null_ids(
            union_with_source_label(
                {name: df.select("user_id") for name, df in datasets.items()}, "part"
            )
        )
        .groupBy("user_id")
        .agg(
            count_if(dataset_label == "raw").alias("raw_rows"),
            count_if(dataset_label == "final").alias("final_rows"),
            bool_or(dataset_label.isin("csv", "sheet")).alias("is_sent"),
        )
        .filter(~col("is_sent"))
        .drop("is_sent")
    )
    unlogged_df = departed_df
    if audit_table.exists():
        unlogged_df = materialize(
            departed_df.join(audit_table.read(), "user_id", "left_anti")
        )
    audit_table.create_or_append(
        unlogged_df.withColumn("erased_at", clock.load_timestamp)
    )

    def drop_departed_users(df: DataFrame) -> DataFrame:
        user_lookup = Lookup.plan(df, departed_df, ["user_id"])
        return user_lookup.join(df, departed_df.select("user_id"), "left_anti")[
            df.columns
        ]

    if user_count := estimate_size(departed_df).rows:
        for table in (raw_table, final_table):
            table.rewrite(drop_departed_users)
    return user_count
