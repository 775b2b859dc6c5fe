"""Resolve address strings to tables of any supported type."""

from urllib.parse import parse_qsl

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from rollbook.schemas import FINAL_SCHEMA
from rollbook.sinks.catalog import CatalogTable
from rollbook.sinks.connector import ConnectorTable
from rollbook.sinks.folders import FolderTable
from rollbook.sinks.jdbc import Database, JdbcTable
from rollbook.sinks.keyed import KeyedTable
from rollbook.sinks.table import Table


def resolve_table(
    spark: SparkSession, address: Table | str, schema: StructType | None = None
) -> Table:
    """Resolve an address to a table. A `Table` instance is returned unchanged.

    - `connector:FORMAT?option=value&...` uses that data source; values are percent-encoded.
    - `jdbc:NAME` is a table in the database configured for the session.
    - `keyed:PATH` is a Parquet folder bucketed by `user_id`, with the FINAL schema by default.
    - Any other string containing a slash is a Parquet folder.
    - Anything else is `[[database.]schema.]table` in the Spark catalog.

    `schema` is used by table types that cannot infer their own.
    """
    if isinstance(address, Table):
        return address
    scheme, _, target = address.partition(":")
    if scheme == "connector" and target:
        name, _, options = target.replace("+", "%2B").partition("?")
        return ConnectorTable(
            spark, name, dict(parse_qsl(options, keep_blank_values=True)), schema
        )
    if scheme == "jdbc" and target:
        return JdbcTable(spark, Database.of_session(spark), target)
    if scheme == "keyed" and target:
        return KeyedTable(spark, target, schema or FINAL_SCHEMA, ["user_id"])
    if "/" in address:
        return FolderTable(spark, address)
    return CatalogTable.named(spark, address)
