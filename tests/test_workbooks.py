"""Tests for reading Excel workbooks. Inputs are synthetic, and some are intentionally corrupt."""

import io
import random
import tracemalloc
import zipfile

import pytest

from rollbook.sources import workbooks
from rollbook.sources.diagnostics import list_sheets
from rollbook.sources.folders import scan_workbook_folder
from rollbook.sources.scan import WORKBOOKS, scan_files
from rollbook.sources.workbooks import ROWS_PER_PIECE, decode_workbook
from tests.support.files import (
    BUILT_IN_DATE,
    CUSTOM_DATE,
    LABELLED_NUMBER,
    build_sheet_xml,
    workbook,
    write_files,
)
from tests.support.frames import bag, make_df
from tests.support.samples import HUGE_ROW_NUMBER_WORKBOOK, WORKBOOK


def make_files_df(spark, *contents):
    return make_df(
        spark, "file_id bigint, file_bytes binary", list(enumerate(contents))
    )


def build_styled_cell(style, number):
    return f'<c s="{style}"><v>{number}</v></c>'


def assert_cells_read_as(spark, expected, **options):
    sheet_xml = build_sheet_xml(["user_id", "name"], *enumerate(expected))
    scan = scan_files(
        make_files_df(spark, workbook({"Users": sheet_xml}, **options)), WORKBOOKS
    )
    assert bag(scan.accepted().select("user_id", "name")) == bag(
        enumerate(expected.values())
    )


def test_all_cell_types_are_read_as_strings(spark):
    shared_strings = "<si><t> Ada </t></si><si><r><t>Be</t></r><r><t>n</t></r><rPh><t>hint</t></rPh></si>"
    expected = {
        '<c t="s"><v>0</v></c>': " Ada ",
        '<c t="s"><v>1</v></c>': "Ben",
        '<c t="str"><f>"C"&amp;"y"</f><v>Cy</v></c>': "Cy",
        "<c><f>1+1</f><v>2</v></c>": "2",
        '<c t="b"><v>1</v></c>': "True",
        '<c t="b"><v>0</v></c>': "False",
        '<c t="e"><v>#VALUE!</v></c>': None,
        '<c t="d"><v>1990-03-05T10:00:00Z</v></c>': "1990-03-05T10:00:00",
        "a_x000D_b_x005F_x000D_": "a\rb_x000D_",
        "N/A": None,
        None: None,
        7.0: "7",
        1e-7: "0.0000001",
        1e21: "1" + "0" * 21,
        "<c><v>0.10000000000000001</v></c>": "0.1",
        123456789012345678: "123456789012345678",
        build_styled_cell(LABELLED_NUMBER, 32937): "32937",
    }
    assert_cells_read_as(spark, expected, shared=shared_strings)


def test_date_cells_use_workbook_date_system(spark):
    expected_1900 = {
        build_styled_cell(BUILT_IN_DATE, 32937): "1990-03-05T00:00:00",
        build_styled_cell(CUSTOM_DATE, 32937.999999): "1990-03-06T00:00:00",
        build_styled_cell(CUSTOM_DATE, 32937.7708333333): "1990-03-05T18:30:00",
        build_styled_cell(BUILT_IN_DATE, 1): "1900-01-01T00:00:00",
        build_styled_cell(BUILT_IN_DATE, 61): "1900-03-01T00:00:00",
        build_styled_cell(BUILT_IN_DATE, 1e12): None,
    }
    assert_cells_read_as(spark, expected_1900)
    expected_1904 = {build_styled_cell(BUILT_IN_DATE, 31475): "1990-03-05T00:00:00"}
    assert_cells_read_as(spark, expected_1904, from_1904=True)


def test_sparse_rows_preserve_row_numbers_and_column_positions(spark):
    sheet_xml = build_sheet_xml(["Name", " user_id ", "Country", None]) + (
        '<row r="4"><c r="B4"><v>1</v></c><c r="AB4"><v>9</v></c></row>'
        '<row r="5"><c r="A5" s="1"/></row>'
        '<row r="7"><c r="B7"><v>1.5</v></c><c r="C7"><v>3</v></c></row>'
        '<row r="8"><c r="C8" t="e"><v>#N/A</v></c></row>'
    )
    scan = scan_files(make_files_df(spark, workbook({"Users": sheet_xml})), WORKBOOKS)
    assert bag(scan.accepted().select("user_id", "country")) == bag(
        [(1, None), (None, None)]
    )
    assert bag(scan.rejects().select("record_no", "id_text")) == bag([(7, "1.5")])


def test_only_first_sheet_is_loaded_but_all_are_listed(spark):
    sheets = {
        "New": build_sheet_xml(["USER_ID"], [1]),
        "Old": build_sheet_xml(["ID"], [2], [None], [3]),
    }
    sheets |= {"Blank": ""}
    files_df = make_files_df(spark, workbook(sheets), b"<html/>")
    assert bag(scan_files(files_df, WORKBOOKS).accepted().select("user_id")) == bag(
        [(1,)]
    )
    expected = [
        (0, 1, "New", 1, True),
        (0, 2, "Old", 2, False),
        (0, 3, "Blank", 0, False),
    ]
    assert bag(list_sheets(files_df)) == bag(expected)


def test_invalid_workbooks_are_rejected_without_failing_scan(spark):
    valid_xml = build_sheet_xml(["USER_ID"], [1])
    reject_cases = {
        b"": "unreadable",
        workbook({"A": valid_xml})[:-40]: "unreadable",
        workbook({"A": valid_xml + "<row>"}): "unreadable",
        workbook(
            {"A": valid_xml + build_sheet_xml(['<c t="s"><v>5</v></c>'])}
        ): "unreadable",
        workbook({}): "unreadable",
        HUGE_ROW_NUMBER_WORKBOOK: "unreadable",
        workbook(
            {"A": valid_xml + '<row><c r="ZZZ3"><v>1</v></c></row>'}
        ): "unreadable",
        workbook({"A": "", "B": valid_xml}): "no_key",
        workbook({"A": build_sheet_xml(["USER_ID", "user_id"], [1, 1])}): "collision",
    }
    scan = scan_files(
        make_files_df(spark, *reject_cases, workbook({"A": valid_xml})), WORKBOOKS
    )
    assert bag(scan.rejects().select("file_id", "reason")) == bag(
        enumerate(reject_cases.values())
    )
    assert bag(scan.accepted().select("file_id")) == bag([(len(reject_cases),)])


def test_folder_scan_reads_all_rows_of_multi_chunk_sheet(spark, tmp_path):
    ids = [[user_id] for user_id in range(2 * ROWS_PER_PIECE + 1)]
    files = {
        "long.xlsx": workbook({"A": build_sheet_xml(["USER_ID"], *ids)}),
        "empty.xlsx": b"",
    }
    scan = scan_workbook_folder(spark, write_files(tmp_path, files))
    assert bag(scan.accepted().select("user_id")) == bag(ids)
    assert bag(scan.rejects().select("reason")) == bag([("unreadable",)])
    with pytest.raises(FileNotFoundError):
        scan_workbook_folder(spark, str(tmp_path / "absent"))


def test_header_gaps_are_skipped_without_inflating_memory_usage(spark):
    note_cell = '<c r="XFD1" t="inlineStr"><is><t>note</t></is></c>'
    content = workbook(
        {
            "A": build_sheet_xml(
                ["USER_ID", note_cell], *([user_id] for user_id in range(3_000))
            )
        }
    )
    assert (
        scan_files(make_files_df(spark, content), WORKBOOKS).accepted().count() == 3_000
    )
    tracemalloc.start()
    list(decode_workbook(content, 1))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 5_000_000


def test_workbook_too_large_to_buffer_is_decoded_all_or_nothing(monkeypatch):
    monkeypatch.setattr(workbooks, "ROWS_PER_PIECE", 2)
    valid_xml = build_sheet_xml(["USER_ID"], *([user_id] for user_id in range(100)))

    def get_chunk_sizes(sheet_xml):
        chunks = decode_workbook(workbook({"A": sheet_xml}), 1)
        return [len(chunk["records"][0]) for chunk in chunks]

    assert get_chunk_sizes(valid_xml) == [2] * 50 and get_chunk_sizes(
        valid_xml + "<row>"
    ) == [0]


def test_decoding_fuzzed_workbooks_never_raises():
    rng = random.Random(8)
    valid_archive = zipfile.ZipFile(io.BytesIO(WORKBOOK))

    def corrupt_bytes(content, replacements):
        content = bytearray(content)
        for _ in range(rng.choice([0, 0, 1, 3])):
            content[rng.randrange(len(content))] = rng.choice(replacements)
        return bytes(content)

    for _ in range(2_000):
        zip_buffer = io.BytesIO()
        compression_methods = [zipfile.ZIP_DEFLATED] * 30 + [
            zipfile.ZIP_LZMA,
            zipfile.ZIP_BZIP2,
        ]
        with zipfile.ZipFile(
            zip_buffer, "w", rng.choice(compression_methods)
        ) as archive:
            for name in valid_archive.namelist():
                archive.writestr(
                    name, corrupt_bytes(valid_archive.read(name), b"09-.esrA/ ")
                )
        assert list(
            decode_workbook(corrupt_bytes(zip_buffer.getvalue(), range(256)), None)
        )
