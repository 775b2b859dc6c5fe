"""Tests for whole-file and chunked CSV reads on synthetic files, many deliberately malformed."""

import random
from dataclasses import replace
from functools import partial

import pytest
from pyspark.sql.functions import col, regexp_extract

from rollbook.session import temporary_settings
from rollbook.sinks.folders import FolderTable
from rollbook.sources.folders import read_lines, scan_csv_folder
from rollbook.sources.large_csv import pieces_of_large_files, decode_lines
from rollbook.sources.scan import CSV_FILES, scan_files, scan_pieces
from tests.support.files import ParsedFile, csv_rows, write_files
from tests.support.frames import bag, make_df, plan_of
from tests.support.samples import EDGE_CASE_FILES, EDGE_CASE_REJECT_REASONS
from tests.support.stages import tasks_by_stage


def scan_contents(spark, *contents, source=CSV_FILES):
    files = enumerate(
        text if isinstance(text, bytes) else text.encode() for text in contents
    )
    return scan_files(
        make_df(spark, "file_id bigint, file_bytes binary", files), source
    )


def generate_random_files(count, length):
    rng = random.Random(4)
    headers = [
        "user_id,name,city\n",
        '﻿\r\n\n"CITY\n",USER_ID\r\n',
        "name,user_id\n",
        "",
    ]
    tokens = [
        '"',
        '""',
        ",",
        ',"',
        '",',
        "\n",
        "\r\n",
        "\r",
        "\n7,",
        "\n8.0",
        "é😀",
        " ",
        "NA",
        "\\",
    ]
    return [
        (rng.choice(headers) + "".join(rng.choices(tokens, k=length))).encode()
        + rng.choice([b""] * 15 + [b"\xe9"])
        for _ in range(count)
    ]


def assert_matches_reference_parser(scan, contents):
    parsed = [ParsedFile.of(csv_rows(content)) for content in contents]
    file_index = regexp_extract(col("file_id").cast("string"), r"\d+$", 0).cast("int")
    accepted = [
        (i, *row)
        for i, file in enumerate(parsed)
        for row in file.accepted(CSV_FILES.fields)
    ]
    rejects = [(i, None, file.fault) for i, file in enumerate(parsed) if file.fault]
    rejects += [
        (i, record_no, reason)
        for i, file in enumerate(parsed)
        for record_no, reason, _ in file.records
        if reason
    ]
    assert accepted and rejects
    assert bag(scan.accepted().select(file_index, *CSV_FILES.columns)) == bag(accepted)
    assert bag(scan.rejects().select(file_index, "record_no", "reason")) == bag(rejects)


def test_each_file_is_parsed_with_its_own_header(spark):
    scan = scan_contents(
        spark,
        '﻿ City\xa0,extra,user_id,NAME\r\n Avon ,x,7.0,"North, ""Ada""\r\nJr"\r\n\r\nNA,,"NULL"',
        'USER_ID,NAME\n\n0012,5" tall\n' + "9" * 18 + "\n",
        "USER_ID,NAME\n",
    )
    assert bag(scan.accepted().drop("row_id")) == bag(
        [
            (0, 7, 'North, "Ada"\r\nJr', None, None, " Avon "),
            (0, None, None, None, None, None),
            (1, 12, '5" tall', None, None, None),
            (1, 10**18 - 1, None, None, None, None),
        ]
    )
    assert scan.rejects().isEmpty()
    assert "Exchange" not in plan_of(scan.accepted()) and "Python" not in plan_of(
        scan.accepted()
    )


def test_rejects_include_position_reason_and_content(spark):
    scan = scan_contents(
        spark,
        "",
        "USER_ID,NAME\n1,é\n".encode("latin-1"),
        'USER_ID,NAME\n1,"open\n2,b\n',
        "USER_ID, user_id\n1,2\n",
        "USER_ID;NAME\n1;a\n",
        'USER_ID,NAME\n1,"a\nb"\n\n 2,c\nx,d,e\nUSER_ID,NAME\n',
    )
    assert bag(scan.rejects().drop("source")) == bag(
        [
            (0, None, "unreadable", None, None),
            (1, None, "unreadable", None, None),
            (2, None, "unreadable", None, None),
            (3, None, "collision", None, '["USER_ID","USER_ID"]'),
            (4, None, "no_key", None, '["USER_ID;NAME"]'),
            (5, 3, "bad_id", " 2", '[" 2","c"]'),
            (5, 4, "extra_fields", None, '["x","d","e"]'),
            (5, 5, "bad_id", "USER_ID", '["USER_ID","NAME"]'),
        ]
    )
    assert bag(scan.accepted().select("user_id", "name")) == bag([(1, "a\nb")])


def test_null_markers_are_configurable(spark):
    source = replace(CSV_FILES, null_markers=("?",))
    scan = scan_contents(spark, "user_id,city,name\n1,NA,?\n", source=source)
    assert bag(scan.accepted().select("city", "name")) == bag([("NA", None)])


def test_multi_megabyte_field_is_not_truncated(spark):
    name = 'say "hi",\n' * 200_000
    scan = scan_contents(spark, 'user_id,name\n1,"' + name.replace('"', '""') + '"')
    assert scan.accepted().first().name == name


def test_random_files_match_reference_parser(spark):
    contents = generate_random_files(600, 25)
    assert_matches_reference_parser(scan_contents(spark, *contents), contents)


@pytest.mark.parametrize("chunk_bytes", [1, 40, 10_000])
def test_chunked_files_match_reference_parser(spark, tmp_path, chunk_bytes):
    contents = [*generate_random_files(30, 150), b"\n\r\n\n", b"user_id"]
    folder = write_files(
        tmp_path, {str(i): content for i, content in enumerate(contents)}
    )
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": "150",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with temporary_settings(spark, small_split_settings):
        chunks = decode_lines(read_lines(spark, [folder]), chunk_bytes)
    assert_matches_reference_parser(scan_pieces(chunks, CSV_FILES), contents)


def test_large_files_in_binary_column_are_chunked(spark):
    contents = [*generate_random_files(30, 150), *generate_random_files(10, 10), b""]
    chunked_decoder = partial(pieces_of_large_files, chunk_bytes=30)
    source = replace(CSV_FILES, decode_large=chunked_decoder, whole_file_bytes=100)
    assert_matches_reference_parser(
        scan_contents(spark, *contents, source=source), contents
    )


def test_scans_folder_with_small_large_and_empty_files(spark, tmp_path):
    large_csv = "name,user_id\n" + "".join(f'"line\n{i}",{i}\n' for i in range(500))
    files = {
        "a b/users [1].csv": "user_id\n1000\n",
        "large%.csv": large_csv,
        "nothing é.csv": "",
    }
    folder = write_files(tmp_path / "in{box}", files)
    rejects_table = FolderTable(spark, str(tmp_path / "rejects"))
    scan = scan_csv_folder(spark, folder, replace(CSV_FILES, whole_file_bytes=100))
    accepted_df = scan.set_rejects_aside(rejects_table)
    expected = [(i, f"line\n{i}") for i in range(500)] + [(1000, None)]
    assert bag(accepted_df.select("user_id", "name")) == bag(expected)
    (reject,) = rejects_table.read().collect()
    assert "nothing" in reject.file_id and reject.reason == "unreadable"


@pytest.mark.parametrize("whole_file_bytes", [10, 10**6], ids=["split", "whole"])
def test_chunked_and_whole_reads_accept_and_reject_same_files(
    spark, tmp_path, whole_file_bytes
):
    folder = write_files(tmp_path / "_in box", EDGE_CASE_FILES)
    scan = scan_csv_folder(
        spark, folder, replace(CSV_FILES, whole_file_bytes=whole_file_bytes)
    )
    rel_path = regexp_extract("file_id", "box/(.*)", 1)
    assert bag(scan.accepted().select(rel_path)) == {
        ("plain.csv",): 7,
        ("_day=1/x.csv",): 7,
    }
    assert bag(scan.rejects().select(rel_path, "reason")) == bag(
        EDGE_CASE_REJECT_REASONS.items()
    )


def test_skipped_files_are_reported_on_filesystem_only_spark_can_list(spark, tmp_path):
    write_files(tmp_path, {"users.csv": "user_id\n1\n", "_export.csv": "user_id\n2\n"})
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.store.link./in", tmp_path.as_uri()
    )
    scan = scan_csv_folder(spark, "viewfs://store/in")
    assert bag(scan.accepted().select("user_id")) == bag([(1,)])
    assert bag(scan.rejects()["file_id", "reason"]) == bag(
        [("viewfs://store/in", "unlisted")]
    )


def test_many_small_files_are_all_scanned_with_bounded_task_count(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    files = {f"{i}.csv": "user_id,name\n1,\n,a\n" for i in range(3 * cores)}
    folder = write_files(tmp_path, files | {"empty.csv": ""})
    split_per_file_settings = {"spark.sql.files.openCostInBytes": "128m"}
    with temporary_settings(spark, split_per_file_settings), tasks_by_stage(
        spark
    ) as task_counts:
        scan = scan_csv_folder(spark, folder)
    assert max(task_counts) <= cores
    assert bag(scan.accepted()["user_id", "name"]) == bag(
        [(1, None), (None, "a")] * len(files)
    )
    assert bag(scan.rejects().select("reason")) == bag([("unreadable",)])


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert scan_csv_folder(spark, str(tmp_path)).rows.isEmpty()
    with pytest.raises(FileNotFoundError):
        scan_csv_folder(spark, str(tmp_path / "absent"))
