"""End-to-end tests for the load job, from input folders to target tables."""

import uuid

import pytest
from rollbook.jobs.typed import ORIGIN, load_typed
from rollbook.runlogs.runs import summarize_runs
from rollbook.sinks.folders import FolderTable
from tests.support.files import write_files
from tests.support.frames import bag
from tests.support.samples import write_sample_folders


@pytest.fixture
def folders(tmp_path):
    return write_sample_folders(tmp_path)


@pytest.fixture
def targets(spark, tmp_path):
    return [
        FolderTable(spark, str(tmp_path / name)) for name in ("raw", "final", "rejects")
    ]


@pytest.fixture
def audit(spark, tmp_path):
    return FolderTable(spark, str(tmp_path / "audit"))


def get_audit_stages(audit):
    sorted_rows = audit.read().orderBy("logged_at_utc").collect()
    return [(row.stage, row.status, row.row_count) for row in sorted_rows]


def test_load_typed_preserves_all_columns_and_infers_types(spark, tmp_path, targets):
    files = {
        "a.csv": "user_id,a.b,flag,file_id,,blank\n1,+5,TRUE,x,z,NA\nbad,text,,,,\n",
        "b.csv": "A.B ,User_Id\n-7,2.0\n",
        "c.csv": "id,unseen\n1,2\n",
    }
    folders = write_files(tmp_path / "csv", files), write_files(tmp_path / "x", {})
    assert load_typed(spark, *folders, *targets) == (2, 0)
    loaded_df = targets[0].read().drop(ORIGIN)
    assert dict(loaded_df.dtypes) == {
        "A.B": "bigint",
        "BLANK": "double",
        "FILE_ID": "string",
        "FLAG": "boolean",
        "USER_ID": "double",
    }
    assert bag(loaded_df) == bag(
        [(5, None, "x", True, 1.0), (-7, None, None, None, 2.0)]
    )
