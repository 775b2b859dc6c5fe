"""End-to-end tests for each CLI command, from arguments to persisted output."""

import shutil
import uuid
from datetime import datetime

import pytest

from rollbook.cli import main
from rollbook.jobs.daily import read_daily_raw
from rollbook.jobs.history import UserHistory
from rollbook.jobs.sql import AGE_REFRESH, FINAL_UPSERT, USER_HISTORY
from rollbook.plans.sql import FINAL_LAYER, RAW_LAYER
from rollbook.registry import get_builtin_streams
from rollbook.runlogs.entries import parse_stage_entries
from rollbook.runlogs.runs import summarize_runs
from rollbook.session import temporary_settings
from rollbook.sinks.folders import FolderTable, LoadPartitionedTable
from rollbook.sinks.jdbc import SETTINGS_PREFIX, Database, JdbcTable
from rollbook.sources.tables import TABLE_SCHEMAS, read_table
from tests.support.frames import assert_matches_sql, bag, make_df
from tests.support.samples import FINAL_ROWS, write_sample_folders

RUN_TIME_ARG = "--run-time=2026-02-09"


def test_load_supports_mixed_sinks_and_writes_parseable_log(spark, tmp_path):
    log_file = tmp_path / "job.log"
    database = Database.embedded(str(tmp_path / "database"))
    settings = {
        SETTINGS_PREFIX + key: getattr(database, key)
        for key in ("url", "rename_statement")
    }
    options = [
        f"--raw={tmp_path}/raw",
        "--final=jdbc:ADULTS",
        f"--rejects={tmp_path}/rejects",
    ]
    options += [
        f"--audit=t{uuid.uuid4().hex}",
        "--age-limit=19",
        f"--log-file={log_file}",
    ]
    with temporary_settings(spark, settings):
        main(["load", *write_sample_folders(tmp_path), *options, RUN_TIME_ARG])
    assert bag(JdbcTable(spark, database, "ADULTS").read()) == bag(FINAL_ROWS[:2])

    lines = [(1, i, line) for i, line in enumerate(log_file.read_text().splitlines())]
    runs_df = summarize_runs(
        parse_stage_entries(make_df(spark, TABLE_SCHEMAS["run_logs"], lines))
    )
    assert bag(runs_df.select("status", "raw_rows", "counts_agree")) == bag(
        [("ok", 14, True)]
    )


@pytest.mark.parametrize(
    ("command", "folder"),
    [
        (["append-once", "--run-id=a"], "final"),
        (["publish"], "final"),
        (["backfill"], ""),
    ],
)
def test_commands_write_final_layer(spark, small_dir, tmp_path, command, folder):
    main([*command, small_dir, str(tmp_path), RUN_TIME_ARG])
    assert_matches_sql(
        LoadPartitionedTable(spark, str(tmp_path / folder)).read(),
        FINAL_LAYER,
        small_dir,
    )


def test_commands_write_raw_layer(spark, small_dir, tmp_path, capsys):
    main(["load-new", small_dir, f"{tmp_path}/new"])
    row_count = LoadPartitionedTable(spark, f"{tmp_path}/new/raw").read().count()
    assert row_count > 0 and capsys.readouterr().out == f"{row_count} rows written\n"
    main(["reload-days", small_dir, f"{tmp_path}/days", RUN_TIME_ARG])
    raw_df = read_daily_raw(spark, f"{tmp_path}/days").drop("export_date")
    assert_matches_sql(raw_df, RAW_LAYER, small_dir)


def test_maintenance_commands_update_tables(spark, small_dir, tmp_path):
    table = FolderTable(spark, str(tmp_path / "final"))
    for command, sql in (
        (["upsert", small_dir], FINAL_UPSERT),
        (["refresh-ages"], AGE_REFRESH),
    ):
        table.replace(read_table(spark, small_dir, "loaded_final"))
        main([*command, f"--final={table}", RUN_TIME_ARG])
        assert_matches_sql(table.read(), sql, small_dir)
    main(["merge-history", small_dir, f"{tmp_path}/history", "--batch-no=1"])
    assert_matches_sql(
        UserHistory(spark, f"{tmp_path}/history").read(), USER_HISTORY, small_dir
    )


def test_load_typed_writes_one_table_per_source(spark, tmp_path, capsys):
    main(["load-typed", *write_sample_folders(tmp_path), f"{tmp_path}/out"])
    assert capsys.readouterr().out == "14 rows written\n"
    assert ("USER_ID", "bigint") in FolderTable(
        spark, f"{tmp_path}/out/sheet"
    ).read().dtypes


def test_watch_ingests_available_files(spark, tmp_path):
    main(["watch", *write_sample_folders(tmp_path), f"{tmp_path}/out"])
    assert LoadPartitionedTable(spark, f"{tmp_path}/out/raw").read().count() == 14


@pytest.mark.parametrize("name", get_builtin_streams())
def test_each_stream_populates_output_table(spark, small_dir, tmp_path, name):
    for table in ("csv_users.parquet", "sheet_users.parquet", "run_logs.parquet"):
        (tmp_path / table).mkdir()
        shutil.copy(f"{small_dir}/{table}", tmp_path / table)
    main(["stream", name, str(tmp_path), f"{tmp_path}/out", RUN_TIME_ARG])
    reader = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.parquet")
    assert not reader.parquet(f"{tmp_path}/out/table").isEmpty()


def test_queries_are_listed_and_use_given_run_time(spark, small_dir, tmp_path, capsys):
    main(["list"])
    assert "final_drop_reasons" in capsys.readouterr().out
    main(
        [
            "query",
            "raw_layer",
            small_dir,
            f"--out={tmp_path}",
            "--run-time=2030-01-01T08:00",
        ]
    )
    timestamps_df = (
        FolderTable(spark, str(tmp_path)).read().select("load_timestamp").distinct()
    )
    assert bag(timestamps_df) == bag([(datetime(2030, 1, 1, 8),)])
