"""Streaming results match batch results regardless of batching, ordering, restarts and replays."""

import os
import random
import re
import uuid
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollbook.operators.skew import Salting
from rollbook.plans.rules import LayerRules
from rollbook.plans.sql import FINAL_LATEST, FINAL_LAYER
from rollbook.schemas import FINAL_SCHEMA, RAW_SCHEMA
from rollbook.sinks.folders import LoadPartitionedTable, numbered
from rollbook.sinks.keyed import KeyedTable
from rollbook.sources.tables import TABLE_SCHEMAS, union_sources, read_table_stream
from rollbook.streaming.dedupe import dedupe_continuously
from rollbook.streaming.files import load_raw_continuously
from rollbook.streaming.final import (
    append_final_continuously,
    upsert_final_continuously,
)
from rollbook.streaming.incidents import INCIDENT_KEYS, INCIDENT_SCHEMA, track_incidents
from rollbook.streaming.monitor import WINDOW_KEYS, WINDOW_SCHEMA, monitor_quality
from rollbook.streaming.overdue import ALERT_SCHEMA, alert_on_overdue_records
from rollbook.streaming.runner import StreamSettings
from rollbook.workspace import hadoop_path, get_shared_folder
from tests.support.files import write_files
from tests.support.frames import make_arrow_table, assert_matches_sql, bag, plan_of
from tests.support.outages import failing_writes
from tests.support.samples import (
    EDGE_CASE_FILES,
    EDGE_CASE_REJECT_REASONS,
    CLOCK,
    CSV_TEXT,
    HUGE_ROW_NUMBER_WORKBOOK,
    WORKBOOK,
    write_sample_folders,
)
from tests.support.tables import generate_edge_case_tables

# Backdate later files to 2001 to simulate files moved in long after they were created.
OLD_EPOCH_SECONDS = 1_000_000_000


class FileStreamSource:
    """A streaming source directory that tests write a table's rows to as Parquet files."""

    def __init__(self, spark, root, name):
        self.name = name
        self.folder = root / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = read_table_stream(spark, str(root), name)

    def land(self, *rows):
        staging_path = self.folder.parent / f"{uuid.uuid4().hex}.parquet"
        pq.write_table(make_arrow_table(TABLE_SCHEMAS[self.name], rows), staging_path)
        if any(self.folder.iterdir()):
            os.utime(staging_path, (OLD_EPOCH_SECONDS, OLD_EPOCH_SECONDS))
        staging_path.rename(self.folder / staging_path.name)

    def land_odd_rows(self, batch_index):
        rows = generate_edge_case_tables()[self.name]
        random.Random(5).shuffle(rows)
        self.land(*rows[batch_index::3])


@pytest.fixture
def csv(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "csv_users")


@pytest.fixture
def sheet(spark, tmp_path):
    return FileStreamSource(spark, tmp_path, "sheet_users")


@pytest.fixture
def settings(tmp_path):
    return StreamSettings(str(tmp_path / "checkpoint"), state_partitions=2)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def crash_stream_at_commit(start_query, table, committed):
    """Run the stream and inject a failure just before or after it commits a batch to the table."""
    with failing_writes(table, committed), pytest.raises(
        StreamingQueryException, match="storage"
    ):
        start_query().awaitTermination()


def test_files_load_exactly_once_and_bad_input_is_rejected(
    spark, tmp_path, settings, out
):
    folders = write_sample_folders(tmp_path)
    raw = LoadPartitionedTable(spark, out, RAW_SCHEMA)
    rejects = LoadPartitionedTable(spark, f"{out}-rejects")

    def start_query():
        return load_raw_continuously(
            spark, *folders, raw, rejects, settings, clock=CLOCK, whole_file_bytes=1000
        )

    crash_stream_at_commit(start_query, raw, committed=False)
    write_files(
        tmp_path / "csv", {"large [1].csv": CSV_TEXT + "9,Ida\n" * 300, "empty.csv": ""}
    )
    os.utime(tmp_path / "csv" / "large [1].csv", (OLD_EPOCH_SECONDS, OLD_EPOCH_SECONDS))
    start_query().awaitTermination()
    assert raw.read().count() == 14 + 7 + 300
    expected = [("csv", "bad_id"), ("csv", "unreadable"), ("sheet", "unreadable")]
    assert bag(rejects.read().select("source", "reason")) == bag(expected)


@pytest.mark.parametrize("limit", [10, 10**6], ids=["split", "whole"])
def test_edge_case_files_match_batch_load(spark, tmp_path, settings, out, limit):
    csv_folder = write_files(tmp_path / "csv", EDGE_CASE_FILES)
    workbook_folder = write_files(
        tmp_path / "x", {"a.xlsx": HUGE_ROW_NUMBER_WORKBOOK, "b.xlsx": WORKBOOK}
    )
    raw = LoadPartitionedTable(spark, out, RAW_SCHEMA)
    rejects = LoadPartitionedTable(spark, f"{out}-rejects")
    load_raw_continuously(
        spark,
        csv_folder,
        workbook_folder,
        raw,
        rejects,
        settings,
        whole_file_bytes=limit,
    ).awaitTermination()
    assert raw.read().count() == 3 * 7
    expected = [("csv", reason) for reason in EDGE_CASE_REJECT_REASONS.values()] + [
        ("sheet", "unreadable")
    ]
    assert bag(rejects.read().select("source", "reason")) == bag(expected)


def test_streaming_final_salts_skewed_keys_and_matches_batch_layer(
    spark, odd_dir, csv, sheet, settings, out, monkeypatch
):
    final = LoadPartitionedTable(spark, out, FINAL_SCHEMA)
    original_measure = Salting.measure
    saltings = []

    def spy_measure(*args):
        saltings.append(original_measure(*args))
        return saltings[-1]

    def start_query():
        return append_final_continuously(
            csv.stream, sheet.stream, final, settings, CLOCK
        )

    monkeypatch.setattr(Salting, "measure", spy_measure)
    start_query().awaitTermination()
    for batch_index in range(3):
        csv.land_odd_rows(batch_index)
        sheet.land_odd_rows(batch_index)
        if batch_index:
            crash_stream_at_commit(start_query, final, committed=batch_index == 2)
        start_query().awaitTermination()
    assert (
        all(max(salting.left.slices.values()) > 4 for salting in saltings) and saltings
    )
    assert_matches_sql(final.read(), FINAL_LAYER, odd_dir)


def test_stored_records_are_shuffled_only_for_join_and_never_checkpointed(
    spark, csv, sheet, settings, out, monkeypatch
):
    final = LoadPartitionedTable(spark, out, FINAL_SCHEMA)
    get_shared_folder(spark)
    fs, checkpoint_dir = hadoop_path(spark, spark.sparkContext.getCheckpointDir())
    original_write = final.write
    plans = []
    checkpointed_bytes = []

    def spy_write(load_id, df):
        plans.append(plan_of(df))
        checkpointed_bytes.append(
            fs.getContentSummary(checkpoint_dir).getLength() - bytes_before
        )
        return original_write(load_id, df)

    monkeypatch.setattr(final, "write", spy_write)
    # Use random synthetic names so that compression cannot hide a copy of the data.
    names = {
        user_id: random.Random(user_id).randbytes(1000).hex() for user_id in range(600)
    }
    for batch_index in range(3):
        csv.land(
            *[
                {"user_id": user_id, "name": names[user_id]}
                for user_id in range(batch_index, 600, 3)
            ]
        )
        sheet.land(
            *[
                {"user_id": user_id, "dob": "1990-1-1"}
                for user_id in range(2 - batch_index, 600, 3)
            ]
        )
        bytes_before = fs.getContentSummary(checkpoint_dir).getLength()
        query = append_final_continuously(
            csv.stream, sheet.stream, final, settings, CLOCK
        )
        query.awaitTermination()
    assert bag(final.read().select("user_id", "name")) == bag(names.items())
    assert len(checkpointed_bytes) == 3 and max(checkpointed_bytes) < 40_000
    assert all(len(re.findall(r"\(\d+\) Exchange", plan)) <= 4 for plan in plans)


def test_micro_batch_is_scanned_only_to_store_it_and_filter_earlier_records(
    spark, csv, sheet, settings, out
):
    final = LoadPartitionedTable(spark, out, FINAL_SCHEMA)
    rows_read = []
    for batch_index in range(2):
        csv.land(
            *[
                {"user_id": user_id, "name": "a"}
                for user_id in range(batch_index, 100, 2)
            ]
        )
        sheet.land(
            *[
                {"user_id": user_id, "dob": "1990-1-1"}
                for user_id in range(1 - batch_index, 100, 2)
            ]
        )
        query = append_final_continuously(
            csv.stream, sheet.stream, final, settings, CLOCK
        )
        query.awaitTermination()
        rows_read.append(
            sum(progress.numInputRows for progress in query.recentProgress)
        )
    assert rows_read == [100, 2 * 100]
    assert bag(final.read().select("user_id")) == bag(spark.range(100))


@pytest.mark.parametrize("match_null_keys", [False, True])
def test_streaming_final_handles_null_keys_duplicates_and_empty_batches(
    spark, csv, sheet, settings, out, match_null_keys
):
    final = LoadPartitionedTable(spark, out, FINAL_SCHEMA)
    rules = LayerRules(match_null_keys=match_null_keys)
    for csv_ids, sheet_ids in [
        ([None], [None]),
        ([1, 1], []),
        ([], []),
        ([None], [1, 1, None]),
    ]:
        csv.land(*[{"user_id": user_id} for user_id in csv_ids])
        sheet.land(*[{"user_id": user_id, "dob": "1990-1-1"} for user_id in sheet_ids])
        query = append_final_continuously(
            csv.stream, sheet.stream, final, settings, CLOCK, rules
        )
        query.awaitTermination()
    expected_ids = [1, None] if match_null_keys else [1]
    assert bag(final.read().select("user_id", "name")) == {
        (user_id, None): 4 for user_id in expected_ids
    }


def test_later_batches_do_not_list_earlier_loads(
    spark, csv, sheet, settings, out, monkeypatch
):
    alerts = LoadPartitionedTable(spark, out, ALERT_SCHEMA)
    for day in (1, 20):
        csv.land({"row_id": day, "user_id": 1, "received_at": datetime(2026, 1, day)})
        alert_on_overdue_records(
            csv.stream, sheet.stream, alerts, settings
        ).awaitTermination()
        monkeypatch.setattr(LoadPartitionedTable, "loads", None)
    assert alerts.read([numbered(1)]).count() == 1


def test_streaming_upserts_match_latest_layer(
    spark, odd_dir, csv, sheet, settings, out
):
    final = KeyedTable(spark, out, FINAL_SCHEMA, ["user_id"])
    for batch_index in range(3):
        csv.land_odd_rows(batch_index)
        sheet.land_odd_rows(batch_index)
        query = upsert_final_continuously(
            csv.stream, sheet.stream, final, settings, CLOCK
        )
        query.awaitTermination()
    assert_matches_sql(final.read(), FINAL_LATEST, odd_dir)


def test_user_is_deleted_and_reinserted_while_stream_runs(
    spark, csv, sheet, tmp_path, out
):
    def make_record(day, dob):
        return {
            "row_id": day,
            "user_id": 1,
            "dob": dob,
            "exported_at": datetime(2026, 1, day),
        }

    final = KeyedTable(spark, out, FINAL_SCHEMA, ["user_id"], fold_every=2)
    sheet.land(make_record(1, None))
    steps = [
        (5, "1990-1-1", [36]),
        (4, "junk", [36]),
        (6, "2020-1-1", []),
        (7, "2000-1-1", [26]),
    ]
    settings = StreamSettings(
        str(tmp_path / "checkpoint"), "100 milliseconds", state_partitions=2
    )
    query = upsert_final_continuously(csv.stream, sheet.stream, final, settings, CLOCK)
    try:
        for day, dob, expected_ages in steps:
            csv.land(make_record(day, dob))
            query.processAllAvailable()
            assert [row.age for row in final.read().collect()] == expected_ages
    finally:
        query.stop()


@pytest.mark.parametrize("committed", [False, True])
def test_deduplicates_records_across_crash_and_restart(
    spark, csv, settings, out, committed
):
    table = LoadPartitionedTable(spark, out)

    def start_query():
        return dedupe_continuously(csv.stream, ["user_id", "name"], table, settings)

    csv.land({"user_id": 1, "name": "a"}, {"user_id": 1, "name": "a"}, {})
    crash_stream_at_commit(start_query, table, committed)
    csv.land({"user_id": 1, "name": "a"}, {"user_id": 1, "name": "A"}, {"name": ""}, {})
    start_query().awaitTermination()
    assert bag(table.read()) == bag([(1, "a"), (1, "A"), (None, ""), (None, None)])


def test_existing_table_with_new_checkpoint_raises(spark, csv, settings, out):
    table = LoadPartitionedTable(spark, out)
    table.write(numbered(0), spark.range(1))
    with pytest.raises(ValueError, match="knows nothing of"):
        dedupe_continuously(csv.stream, ["user_id"], table, settings)


def test_late_rows_update_their_windows(spark, csv, sheet, settings, out):
    window_counts = KeyedTable(spark, out, WINDOW_SCHEMA, WINDOW_KEYS)
    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    midnight = datetime(2025, 3, 9)
    for exported_at, delay in (
        (midnight, day),
        (midnight - microsecond, day + microsecond),
    ):
        csv.land(
            {
                "exported_at": exported_at,
                "received_at": exported_at + delay,
                "user_id": 1,
            }
        )
        records_df = union_sources(csv.stream, sheet.stream)
        monitor_quality(records_df, window_counts, settings).awaitTermination()
    assert bag(window_counts.read()) == bag(
        [
            ("csv", midnight - 2 * day, 1, 1, 0, 1),
            ("csv", midnight - day, 2, 1, 0, 2),
            ("csv", midnight, 1, 0, 0, 1),
        ]
    )


def test_alerts_are_emitted_after_deadline_and_never_retracted(
    spark, csv, sheet, settings, out
):
    alerts = LoadPartitionedTable(spark, out, ALERT_SCHEMA)

    def make_record(user_id, days, microseconds=0, row_id=0):
        received_at = datetime(2026, 1, 1) + timedelta(days, microseconds=microseconds)
        return {
            "row_id": row_id or user_id,
            "user_id": user_id,
            "received_at": received_at,
        }

    def start_query():
        return alert_on_overdue_records(csv.stream, sheet.stream, alerts, settings)

    def run_and_get_alerted_ids():
        start_query().awaitTermination()
        return sorted(row.row_id for row in alerts.read().collect())

    sheet.land(make_record(1, -100))
    assert run_and_get_alerted_ids() == []
    csv.land(
        make_record(1, 0),
        make_record(2, 0),
        make_record(3, 0),
        make_record(3, 0, row_id=33),
        make_record(4, 0, 1),
        make_record(None, 0),
        make_record(5, 7),
    )
    assert run_and_get_alerted_ids() == []
    sheet.land(make_record(2, 7), make_record(3, 7, 1))
    crash_stream_at_commit(start_query, alerts, committed=True)
    assert run_and_get_alerted_ids() == [3, 33]
    csv.land(make_record(None, 30))
    assert run_and_get_alerted_ids() == [3, 4, 5, 33]


def test_late_log_line_merges_two_incidents(spark, tmp_path, settings, out):
    logs = FileStreamSource(spark, tmp_path, "run_logs")
    incidents = KeyedTable(spark, out, INCIDENT_SCHEMA, INCIDENT_KEYS)

    def ingest_and_get_incidents(*lines):
        # These log lines are synthetic test data.
        logs.land(
            *[
                (1, line_no, f"2025-03-09 {time} | {level} | x")
                for line_no, time, level in lines
            ]
        )
        track_incidents(logs.stream, incidents, settings).awaitTermination()
        rows = incidents.read().collect()
        return sorted(
            (f"{r.first_at:%H:%M}", f"{r.last_at:%H:%M}", r.failure_count) for r in rows
        )

    first = (1, "01:30:00,000", "CRITICAL")
    second = (2, "02:30:00,000", "CRITICAL")
    assert ingest_and_get_incidents(
        first, second, (3, "02:00:00,000", "INFO"), (4, "03:00:00,001", "CRITICAL")
    ) == [
        ("01:30", "01:30", 1),
        ("02:30", "02:30", 1),
        ("03:00", "03:00", 1),
    ]
    late_line = (5, "02:00:00,000", "CRITICAL")
    assert ingest_and_get_incidents(second, late_line) == [
        ("01:30", "02:30", 3),
        ("03:00", "03:00", 1),
    ]
