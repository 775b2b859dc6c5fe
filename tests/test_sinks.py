"""Tests that every sink round-trips data, reports row counts and recovers from failed writes."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql.functions import col, raise_error, udf
from pyspark.sql.readwriter import DataFrameWriter

from rollbook.jobs.maintenance import refresh_ages, upsert
from rollbook.schemas import FINAL_SCHEMA
from rollbook.session import temporary_settings
from rollbook.sinks.addresses import resolve_table
from rollbook.sinks.catalog import CatalogTable, create_temp_catalog_tables
from rollbook.sinks.folders import FolderTable, LoadPartitionedTable
from rollbook.sinks.jdbc import SETTINGS_PREFIX, Database, JdbcTable
from rollbook.sinks.notes import JsonCheckpoint
from rollbook.sinks.table import MissingTableError
from tests.support.frames import bag, make_df
from tests.support.samples import CLOCK, FINAL_ROWS

SCHEMA = "user_id bigint, name string, load_timestamp timestamp_ntz"
ROWS = [
    (2**62, " Ада\r\n😀 " + "x" * 40_000, datetime(2025, 3, 9, 2, 30, 0, 123_456)),
    (-5, "", None),
    (None, None, datetime(2026, 2, 9)),
]


@pytest.fixture(params=["catalog", "folder", "connector", "jdbc"])
def table(request, spark, tmp_path):
    name = f"t{uuid.uuid4().hex}"
    if request.param == "catalog":
        spark.sql(f"CREATE SCHEMA {name}")
        return CatalogTable.named(spark, f"spark_catalog.{name}.users")
    if request.param == "folder":
        return FolderTable(spark, str(tmp_path / "users [all]"))
    if request.param == "connector":
        return resolve_table(
            spark, f"connector:orc?path={tmp_path}/a+b&compression=zlib"
        )
    database = Database.embedded(str(tmp_path / "database"), "Sales")
    return JdbcTable(spark, database, 'odd "name"', split_by=("user_id",))


def failing(rows):
    return rows.withColumn("name", raise_error("disk full").cast("string"))


def test_replace_overwrites_schema_and_data(spark, table):
    assert not table.exists()
    assert table.replace(make_df(spark, "user_id bigint, other int", [(1, 2)])) == 1
    assert table.replace(make_df(spark, SCHEMA, ROWS)) == 3
    assert bag(table.read()) == bag(ROWS)
    assert table.replace(make_df(spark, SCHEMA, [])) == 0
    assert (
        table.read().isEmpty()
        and table.read().dtypes == make_df(spark, SCHEMA, []).dtypes
    )


def test_append_resolves_columns_by_name_and_requires_existing_table(spark, table):
    new_df = make_df(
        spark, "LOAD_TIMESTAMP string, user_id double", [("2026-02-10 01:02:03", 7.0)]
    )
    with pytest.raises(MissingTableError):
        table.append(new_df)
    table.replace(make_df(spark, SCHEMA, ROWS))
    assert [table.append(new_df), table.append(new_df)] == [1, 1]
    assert bag(table.read()) == bag(
        ROWS + [(7, None, datetime(2026, 2, 10, 1, 2, 3))] * 2
    )
    with pytest.raises(ValueError, match="phone"):
        table.append(make_df(spark, "phone string", []))


def test_rewrite_can_read_target_and_preserves_data_on_failure(spark, table):
    table.replace(make_df(spark, SCHEMA, ROWS))
    with pytest.raises(Exception, match="disk full"):
        table.rewrite(failing)
    assert table.rewrite(lambda rows: rows.filter("user_id is not null")) == 2
    assert bag(table.read()) == bag(ROWS[:2])


def test_folder_table_lists_superseded_folders(spark, tmp_path):
    table = FolderTable(spark, str(tmp_path))
    df = make_df(spark, SCHEMA, ROWS)
    table.replace(df)
    table.append(df)
    snapshot_df = table.read()
    assert table.superseded_folders() == []
    table.replace(df.limit(1))
    assert len(table.superseded_folders()) == 2
    assert (snapshot_df.count(), table.read().count()) == (6, 1)


def test_write_rejects_path_traversal_in_load_id(spark, tmp_path):
    with pytest.raises(ValueError, match="load id"):
        LoadPartitionedTable(spark, str(tmp_path)).write("x/../..", spark.range(1))


def test_failed_jdbc_write_preserves_existing_data(spark, tmp_path):
    table = JdbcTable(spark, Database.embedded(str(tmp_path / "database")), "USERS")
    table.replace(make_df(spark, SCHEMA, ROWS))
    with pytest.raises(Exception, match="disk full"):
        table.replace(failing(spark.range(3)))
    assert bag(table.read()) == bag(ROWS)


def test_jdbc_task_retry_does_not_duplicate_rows(spark, tmp_path, monkeypatch):
    original_jdbc = DataFrameWriter.jdbc
    written_tables = []

    def duplicate_first_write(writer, url, name, mode, properties):
        original_jdbc(writer, url, name, mode, properties)
        if not written_tables:
            original_jdbc(writer, url, name, "append", properties)
        written_tables.append(name)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    table = JdbcTable(spark, Database.embedded(str(tmp_path / "database")), "USERS")
    assert table.replace(make_df(spark, SCHEMA, ROWS)) == 3
    assert len(written_tables) == 2 and bag(table.read()) == bag(ROWS)


def test_database_reads_session_config_and_hides_secrets_in_repr(spark):
    # Dummy credentials for testing only.
    settings = {
        "url": "jdbc:x://h.invalid",
        "schema": "S",
        "batch_size": "5",
        "password": "made-up",
    }
    with temporary_settings(
        spark, {SETTINGS_PREFIX + key: value for key, value in settings.items()}
    ):
        database = Database.of_session(spark)
    assert database == Database(
        settings["url"], "S", options={"password": "made-up"}, batch_size=5
    )
    assert "made-up" not in repr(database) and "h.invalid" not in repr(database)


def test_catalog_table_preserves_format_and_partitioning(spark):
    (table,) = create_temp_catalog_tables(spark, "users")
    make_df(spark, FINAL_SCHEMA, FINAL_ROWS).write.saveAsTable(
        str(table), "orc", None, "gender"
    )
    assert table.append(make_df(spark, FINAL_SCHEMA, FINAL_ROWS[:2])) == 2
    upsert(table, make_df(spark, FINAL_SCHEMA, FINAL_ROWS[:1]))
    assert bag(table.read()[FINAL_SCHEMA.names]) == bag(FINAL_ROWS + FINAL_ROWS[1:2])
    assert all(
        "gender=" in path and path.endswith(".orc")
        for path in table.read().inputFiles()
    )


@pytest.mark.parametrize("step", ["write", "rename"])
def test_failed_catalog_write_preserves_existing_data(spark, monkeypatch, step):
    (table,) = create_temp_catalog_tables(spark, "users")
    df = make_df(spark, FINAL_SCHEMA, FINAL_ROWS)
    table.replace(df)
    original_rename = CatalogTable._rename

    def fail_on_staging_rename(self, target):
        if "staging" in self.name:
            raise OSError("disk full")
        original_rename(self, target)

    if step == "write":
        monkeypatch.setattr(
            "rollbook.sinks.catalog.counted_save",
            lambda rows, write: write(failing(rows)),
        )
    else:
        monkeypatch.setattr(CatalogTable, "_rename", fail_on_staging_rename)
    for operation, argument in (
        (CatalogTable.replace, df),
        (upsert, df),
        (refresh_ages, CLOCK),
    ):
        with pytest.raises(Exception, match="disk full"):
            operation(table, argument)
        assert bag(table.read()) == bag(FINAL_ROWS)
    assert [entry.name for entry in spark.catalog.listTables(table.schema)] == ["users"]


def test_failed_rename_preserves_table_with_autocommit_ddl(
    spark, tmp_path, monkeypatch
):
    table = JdbcTable(spark, Database.embedded(str(tmp_path / "database")), "USERS")
    table.replace(make_df(spark, SCHEMA, ROWS))
    original_execute = JdbcTable._execute

    def autocommit_until_staging_rename(self, *statements):
        for statement in statements:
            if statement.startswith('RENAME TABLE "STAGING'):
                raise OSError("connection lost")
            original_execute(self, statement)

    monkeypatch.setattr(JdbcTable, "_execute", autocommit_until_staging_rename)
    with pytest.raises(OSError, match="connection lost"):
        table.replace(make_df(spark, SCHEMA, []))
    assert bag(table.read()) == bag(ROWS)


def test_jdbc_table_evaluates_input_once_and_supports_partitioned_reads(
    spark, tmp_path
):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda value: call_count.add(1) or value % 7 or None, "bigint")
    df = spark.range(-20, 80).select(
        col("id").alias("user_id"), counting_udf("id").alias("age")
    )
    database = Database.embedded(str(tmp_path / "database"))
    table = JdbcTable(spark, database, "USERS", split_by=("user_id", "age"))
    assert table.replace(df.distinct()) == call_count.value == 100
    assert bag(table.read()) == bag(
        (value, value % 7 or None) for value in range(-20, 80)
    )


def test_jdbc_driver_is_loaded_before_first_connection(spark):
    database = Database(
        "jdbc:x://h.invalid", options={"driver": "invalid.example.Jdbc"}
    )
    with pytest.raises(Exception, match="ClassNotFoundException: invalid.example.Jdbc"):
        JdbcTable(spark, database, "USERS").exists()


def test_connector_options_fall_back_to_environment_variables(spark, monkeypatch):
    # Dummy credentials for testing only.
    monkeypatch.setenv("ROLLBOOK_ORG_EXAMPLE_STORE_password", "made-up")
    monkeypatch.setenv("ROLLBOOK_ORG_EXAMPLE_STORE_USER", "fallback")
    table = resolve_table(
        spark, "connector:org.example.store?dbtable=A%26B&user=loader"
    )
    assert table.all_options() == {
        "dbtable": "A&B",
        "user": "loader",
        "password": "made-up",
    }
    assert "made-up" not in f"{table} {table!r}"


def test_truncated_checkpoint_falls_back_to_previous_value(spark, tmp_path):
    checkpoint = JsonCheckpoint(spark, str(tmp_path / "mark"))
    assert checkpoint.read() is None
    for value in ("a", "b", {"c": [1]}):
        checkpoint.write(value)
        assert checkpoint.read() == value
    (tmp_path / "mark.1").write_text('[3, {"c"')
    assert checkpoint.read() == "b"
