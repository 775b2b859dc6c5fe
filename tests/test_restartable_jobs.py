"""Tests that jobs produce correct results after failures, reruns and late-arriving data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from rollbook.clock import RunClock
from rollbook.jobs.backfill import backfill_final
from rollbook.jobs.daily import read_daily_raw, reload_changed_days
from rollbook.jobs.history import UserHistory
from rollbook.jobs.incremental import load_new_files
from rollbook.jobs.maintenance import refresh_ages, upsert
from rollbook.jobs.resume import append_once
from rollbook.jobs.sql import AGE_REFRESH, FINAL_UPSERT, USER_HISTORY
from rollbook.plans.queries import final_latest
from rollbook.plans.sql import FINAL_LAYER, RAW_LAYER
from rollbook.sinks.folders import LoadPartitionedTable, create_temp_table
from rollbook.sources.scan import CSV_FILES, WORKBOOKS
from rollbook.sources.tables import TABLE_SCHEMAS, read_sources, read_table
from tests.support.frames import assert_matches_sql, bag, make_df
from tests.support.outages import failing_writes, get_file_mtimes
from tests.support.samples import CLOCK, CSV_TEXT, WORKBOOK


def make_load_folders(spark, root, *names):
    return [LoadPartitionedTable(spark, str(root / name)) for name in names]


def test_incremental_load_ingests_each_file_exactly_once(spark, tmp_path):
    def make_sources(*csv_files):
        def make_files_df(entries):
            rows = [
                (file_id, "users", datetime(2026, 1, day), content)
                for file_id, day, content in entries
            ]
            return make_df(spark, TABLE_SCHEMAS["csv_files"], rows)

        return {
            CSV_FILES: make_files_df(csv_files),
            WORKBOOKS: make_files_df([(1, 1, WORKBOOK)]),
        }

    raw, ledger = make_load_folders(spark, tmp_path, "raw", "ledger")
    users_csv = CSV_TEXT.encode()
    initial_sources = make_sources((1, 9, users_csv), (2, 5, users_csv), (3, 5, b""))
    assert load_new_files(initial_sources, raw, ledger, CLOCK) == 14

    # The change to file 1 must be ignored, because files already in the ledger are not re-read.
    updated_sources = make_sources(
        (1, 9, b"user_id\n5\n"),
        (4, 1, users_csv),
        (5, 9, b""),
        (6, 9, b"user_id\n9\nx\n"),
    )
    with pytest.raises(OSError), failing_writes(ledger):
        load_new_files(updated_sources, raw, ledger, CLOCK)
    assert load_new_files(updated_sources, raw, ledger, CLOCK) == 1
    mtimes_before = get_file_mtimes(tmp_path)
    assert load_new_files(updated_sources, raw, ledger, CLOCK) == 0
    assert get_file_mtimes(tmp_path) == mtimes_before and raw.read().count() == 15

    columns = ("source", "file_id", "run_no", "status", "duplicate_of")
    assert bag(ledger.read().select(*columns, "rows_loaded", "rows_rejected")) == bag(
        [
            ("sheet", 1, 1, "loaded", None, 7, 0),
            ("csv", 1, 1, "duplicate", 2, 0, 0),
            ("csv", 2, 1, "loaded", None, 7, 0),
            ("csv", 3, 1, "rejected", None, 0, 0),
            ("csv", 4, 2, "duplicate", 2, 0, 0),
            ("csv", 5, 2, "duplicate", 3, 0, 0),
            ("csv", 6, 2, "loaded", None, 1, 1),
        ]
    )


def test_daily_reload_overwrites_only_partitions_with_new_rows(spark, tmp_path):
    def make_sources(*export_days):
        rows = [(day, datetime(2026, 1, day, 23, 59)) for day in export_days]
        return [make_df(spark, "user_id bigint, exported_at timestamp_ntz", rows)]

    path = tmp_path / "raw"
    assert reload_changed_days(make_sources(1, 1, 2), str(path), CLOCK) == 3
    mtimes_before = get_file_mtimes(path / "export_date=2026-01-01")
    assert reload_changed_days(make_sources(1, 1, 2, 2, 3), str(path), CLOCK) == 3
    assert reload_changed_days(make_sources(1, 1, 2, 2, 3), str(path), CLOCK) == 0
    assert get_file_mtimes(path / "export_date=2026-01-01") == mtimes_before
    assert bag(read_daily_raw(spark, str(path)).select("user_id")) == {
        (1,): 2,
        (2,): 2,
        (3,): 1,
    }


def test_backfill_rerun_replaces_only_target_snapshot(spark, odd_dir, tmp_path):
    (snapshots,) = make_load_folders(spark, tmp_path, "snapshots")
    (csv_df, sheet_df), january_clock = read_sources(spark, odd_dir), RunClock(
        datetime(2026, 1, 9)
    )
    row_counts = backfill_final(csv_df, sheet_df, snapshots, [january_clock, CLOCK])
    assert 0 < row_counts[january_clock] < row_counts[CLOCK]
    assert backfill_final(csv_df.limit(0), sheet_df, snapshots, [january_clock]) == {
        january_clock: 0
    }
    assert bag(snapshots.read().select("load_timestamp")) == {
        (CLOCK.run_time,): row_counts[CLOCK]
    }


def test_history_is_independent_of_delivery_order(spark, odd_dir, tmp_path):
    users_df = read_table(spark, odd_dir, "csv_users")
    history = UserHistory(spark, str(tmp_path))
    for batch_id in (0, 1, 1, 2):
        history.merge(batch_id, users_df.filter(pmod(F.hash("row_id"), 3) == batch_id))
    assert_matches_sql(history.read(), USER_HISTORY, odd_dir)


@pytest.mark.parametrize("sql", [FINAL_UPSERT, AGE_REFRESH], ids=["upsert", "ages"])
def test_maintenance_jobs_are_idempotent(spark, odd_dir, sql):
    table = create_temp_table(
        spark, "final", read_table(spark, odd_dir, "loaded_final")
    )
    for _ in range(2):
        if sql is FINAL_UPSERT:
            upsert(table, final_latest(spark, odd_dir))
        else:
            refresh_ages(table, CLOCK)
    assert_matches_sql(table.read(), sql, odd_dir)
