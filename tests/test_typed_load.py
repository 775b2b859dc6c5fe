"""Tests for what is cached during a load without a declared schema."""

from rollbook.jobs import typed
from rollbook.sinks.folders import FolderTable
from rollbook.workspace import cached
from tests.support.files import build_sheet_xml, workbook, write_files
from tests.support.frames import bag


def test_caches_each_value_once_and_preserves_edge_case_records(
    spark, tmp_path, monkeypatch
):
    cached_rows = []

    def spy_cached(df):
        cached_rows.extend(df.collect())
        return cached(df)

    monkeypatch.setattr(typed, "cached", spy_cached)
    # Synthetic records, one with an intentionally invalid ID.
    files = {
        "a.csv": "user_id,name,city\n1,Ada,NA\n1,,Cole\n,NULL\nbad,Ben,\n",
        "empty.csv": "",
    }
    workbooks = {
        "a.xlsx": workbook(
            {"A": build_sheet_xml(["user_id", "country"], [1, "Peru"], [1])}
        )
    }
    folders = write_files(tmp_path / "csv", files), write_files(
        tmp_path / "x", workbooks
    )
    csv, sheet, rejects = (FolderTable(spark, str(tmp_path / name)) for name in "abc")
    assert typed.load_typed(spark, *folders, csv, sheet, rejects) == (3, 2)
    assert [
        str(cached_rows).count(repr(value)) for value in ("Ada", "Cole", "Peru")
    ] == [1, 1, 1]
    expected = [(1, "Ada", None), (1, None, "Cole"), (None, None, None)]
    assert bag(csv.read()["USER_ID", "NAME", "CITY"]) == bag(expected)
    assert bag(sheet.read()["USER_ID", "COUNTRY"]) == bag([(1, "Peru"), (1, None)])
    assert bag(rejects.read()["reason", "content"]) == bag(
        [("bad_id", '["bad","Ben",""]'), ("unreadable", None)]
    )
