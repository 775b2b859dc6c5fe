"""Tests for reports against hand-computed results. All records and log lines are synthetic."""

from datetime import date, datetime

from rollbook.jobs.queries import incremental_file_load
from rollbook.plans import queries as plans
from rollbook.quality import queries as quality
from rollbook.runlogs.queries import error_digest
from rollbook.sinks.folders import LoadPartitionedTable
from tests.support.frames import bag
from tests.support.samples import RUN_TIME
from tests.support.tables import write_tables


def records(columns, *rows):
    return [
        {
            "row_id": row_id,
            "delivery_id": 1,
            **dict(zip(columns.split(), row, strict=True)),
        }
        for row_id, row in enumerate(rows, 1)
    ]


def test_column_swap_is_detected_from_either_column(spark, tmp_path):
    csv_rows = records(
        "gender dob",
        ("1990-3-5", "male"),
        ("1990/3/5", "Unknown"),
        (None, " Female"),
        ("05/03/1990", "F"),
        ("m", "f"),
        ("1990-3-5", "1991-1-1"),
        (None, "junk"),
    )
    repaired_df = quality.swapped_column_repair(
        spark, write_tables(tmp_path, {"csv_users": csv_rows})
    )
    assert bag(repaired_df["row_id", "gender_code", "birth_date"]) == bag(
        [
            (1, "M", date(1990, 3, 5)),
            (2, "O", date(1990, 3, 5)),
            (3, "F", None),
            (4, "F", None),
        ]
    )


def test_shorter_country_names_allow_fewer_typos(spark, tmp_path):
    country_codes = {
        "india": "IN",
        "in": "IN",
        "iran": "IR",
        "iraq": "IQ",
        "germany": "DE",
    }
    expected = {"indya": "IN", "yndya": None, "io": None, "irak": None, "grmanny": "DE"}
    sheet_rows = records("country", *zip([*expected, " INDYA", "India"]))
    tables = {"sheet_users": sheet_rows, "country_codes": list(country_codes.items())}
    assert bag(quality.country_list_gaps(spark, write_tables(tmp_path, tables))) == bag(
        (spelling, 1 + (spelling == "indya"), code)
        for spelling, code in expected.items()
    )


def test_error_digest_groups_by_message_template(spark, tmp_path):
    errors = [
        "column 'DOB' is absent",
        "column 'NAME' is absent",
        "column 'DOB' is absent " + "and so on " * 500,
        "column",
        "byte 0xe9 is not text",
        "byte 0xFF is not text",
    ]
    lines = [
        (i % 2, i, f"2026-01-0{i} 00:00:00,000 | CRITICAL | raw failed: {error}")
        for i, error in enumerate(errors, 1)
    ]
    timestamps = {day: datetime(2026, 1, day) for day in range(1, 7)}
    assert bag(
        error_digest(spark, write_tables(tmp_path, {"run_logs": lines + lines[:1]}))
    ) == bag(
        [
            ("raw", "column '?' is absent", 3, 2, timestamps[1], timestamps[3]),
            ("raw", "column", 1, 1, timestamps[4], timestamps[4]),
            ("raw", "byte # is not text", 2, 2, timestamps[5], timestamps[6]),
        ]
    )


def test_incremental_load_uses_configured_clock_for_all_runs(
    spark, small_dir, tmp_path
):
    ledger_df = incremental_file_load(spark, small_dir, output=str(tmp_path))
    timestamps_df = (
        LoadPartitionedTable(spark, f"{tmp_path}/raw").read().select("load_timestamp")
    )
    assert bag(timestamps_df) == {
        (RUN_TIME,): sum(entry.rows_loaded for entry in ledger_df.collect())
    }


def test_layer_counts_and_field_lineage(spark, tmp_path):
    columns = "user_id name gender dob"
    csv_rows = records(
        columns,
        (1, "Ada", " FEMALE", "1990/3/5"),
        (1, None, None, None),
        (2, "Ben", "x", "2007-02-10"),
        (None, "Cy", "m", "1990-02-30"),
    )
    sheet_rows = records(
        columns, *[(1, "A.", None, "1980-1-1")] * 2, (2, "B.", "m", "1980-1-1")
    )
    data_dir = write_tables(
        tmp_path, {"csv_users": csv_rows, "sheet_users": sheet_rows}
    )

    assert bag(plans.layer_counts(spark, data_dir)) == bag([("RAW", 7), ("FINAL", 4)])
    assert bag(plans.final_field_sources(spark, data_dir)) == bag(
        [
            ("name", "csv", 2),
            ("name", "sheet", 2),
            ("gender", "csv", 2),
            ("gender", "neither", 2),
            ("dob", "csv", 2),
            ("dob", "sheet", 2),
        ]
    )
    trace_df = (
        plans.cleansing_trace(spark, data_dir).filter("source = 'csv'").drop("source")
    )
    assert bag(trace_df) == bag(
        [
            (
                1,
                " FEMALE",
                "female",
                "F",
                "1990/3/5",
                date(1990, 3, 5),
                "05-03-1990",
                35,
                True,
            ),
            (2, None, None, "O", None, None, None, None, False),
            (
                3,
                "x",
                "x",
                "O",
                "2007-02-10",
                date(2007, 2, 10),
                "10-02-2007",
                18,
                False,
            ),
            (4, "m", "m", "M", "1990-02-30", None, None, None, False),
        ]
    )


def test_resent_deliveries_require_identical_records_in_any_order(spark, tmp_path):
    deliveries = {5: "aab", 3: "aba", 4: "abb", 6: "ab"}
    csv_rows = records(
        "delivery_id name received_at",
        *(
            (delivery_id, name, datetime(2026, 1, day))
            for day, (delivery_id, names) in enumerate(deliveries.items(), 1)
            for name in names
        ),
    )
    resent_df = quality.resent_deliveries(
        spark, write_tables(tmp_path, {"csv_users": csv_rows})
    )
    assert bag(resent_df) == bag([("csv", 3, 5, 3)])
