"""Tests for load rollback and user erasure, including interrupted runs. All users are synthetic."""

from datetime import datetime
from unittest.mock import patch

import pytest

from rollbook.jobs.removal import erase_departed_users, roll_back
from rollbook.schemas import FINAL_SCHEMA, RAW_SCHEMA
from rollbook.sinks.catalog import CatalogTable, create_temp_catalog_tables
from rollbook.sinks.folders import create_temp_table
from tests.support.frames import bag, make_df
from tests.support.samples import CLOCK, RUN_TIME

GOOD = datetime(2025, 3, 9, 2, 30)
BAD = datetime(2025, 3, 9, 2, 30, 0, 1)
STORED_ROWS = [(1, GOOD), (1, BAD), (1, BAD), (2, GOOD), (None, BAD)]


@pytest.fixture
def tables(spark):
    raw, final, audit = create_temp_catalog_tables(spark, "raw", "final", "third")
    rows = [
        {"user_id": user_id, "name": f"n{user_id}", "load_timestamp": ts}
        for user_id, ts in STORED_ROWS
    ]
    raw.replace(make_df(spark, RAW_SCHEMA, rows))
    final.replace(make_df(spark, FINAL_SCHEMA, rows[:2]))
    return raw, final, audit


def fail_before_final_rewrite(job):
    original_rewrite = CatalogTable.rewrite

    def fail_on_final(table, transform):
        if table.name == "final":
            raise OSError("stopped")
        return original_rewrite(table, transform)

    with patch.object(CatalogTable, "rewrite", fail_on_final), pytest.raises(OSError):
        job()


def test_interrupted_rollback_does_not_lose_or_duplicate_rows(tables):
    raw, final, archive = tables
    fail_before_final_rewrite(lambda: roll_back([BAD, RUN_TIME], *tables))
    assert [
        roll_back(load_timestamps, *tables) for load_timestamps in ([BAD], [BAD], [])
    ] == [0, 0, 0]
    assert bag(raw.read()["user_id", "load_timestamp"]) == bag([(1, GOOD), (2, GOOD)])
    assert bag(final.read()["user_id", "load_timestamp"]) == bag([(1, GOOD)])
    assert bag(archive.read()["layer", "user_id"]) == bag(
        [("RAW", 1), ("RAW", 1), ("RAW", None), ("FINAL", 1)]
    )


def test_erasure_removes_user_from_all_files_except_audit_log(spark, tables):
    raw, final, audit = tables
    source_dfs = [
        make_df(spark, "user_id bigint", ids) for ids in ([(None,)], [(2,), (2,)])
    ]
    fail_before_final_rewrite(lambda: erase_departed_users(*source_dfs, *tables, CLOCK))
    assert [erase_departed_users(*source_dfs, *tables, CLOCK) for _ in range(2)] == [
        1,
        0,
    ]
    assert bag(audit.read()) == bag([(1, 3, 2, RUN_TIME)])
    database_uri = spark.catalog.getDatabase(raw.schema).locationUri
    all_names_df = spark.read.schema("name string").parquet(
        database_uri, recursiveFileLookup=True
    )
    assert bag(all_names_df.dropna()) == bag([("n2",), ("nNone",)])


def test_erasure_rejects_versioned_table(spark, tables):
    raw, final, audit = tables
    empty_df = raw.read().limit(0)
    versioned_table = create_temp_table(spark, "final", final.read())
    with pytest.raises(ValueError, match="older versions"):
        erase_departed_users(empty_df, empty_df, raw, versioned_table, audit, CLOCK)
    assert raw.read().count() == len(STORED_ROWS) and not audit.exists()
