"""Tables in the session's catalog."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.operators.columns import conform_to_schema, quoted
from rollbook.sinks.table import Table, counted_save
from rollbook.workspace import new_temp_path


@dataclass(frozen=True)
class CatalogTable(Table):
    """A table identified by database (the catalog in Spark), schema and name.

    All identifiers are quoted, and the session's current database and schema are never changed.
    Replacement data is written to a staging table and swapped in once complete, so a failed write
    preserves the existing data. `format` and `options` apply to tables created by `replace`;
    appends and rewrites keep the table's existing format and partitioning.
    """

    spark: SparkSession
    name: str
    schema: str | None = None
    database: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        if self.database and not self.schema:
            raise ValueError("A table in a named database also needs a schema")
        if "path" in self.options:
            raise ValueError(
                "A fixed path leaves no room for staging; use a ConnectorTable"
            )

    @classmethod
    def named(cls, spark: SparkSession, identifier: str) -> CatalogTable:
        """Parse a `table`, `schema.table` or `database.schema.table` identifier."""
        return cls(spark, *reversed(identifier.split(".", 2)))

    def __str__(self) -> str:
        return ".".join(
            quoted(part) for part in (self.database, self.schema, self.name) if part
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(str(self))

    def read(self) -> DataFrame:
        return self.spark.table(str(self))

    def replace(self, df: DataFrame) -> int:
        with self._successor() as staging:
            return counted_save(
                df,
                lambda out: out.write.saveAsTable(
                    str(staging), self.format, **self.options
                ),
            )

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        self.require()
        existing_df = self.read()
        df = conform_to_schema(transform(existing_df), existing_df.schema)
        if not self._is_built_in():
            # Other catalogs do not support CREATE TABLE LIKE, but they overwrite atomically.
            return counted_save(
                df, lambda out: out.writeTo(str(self)).overwrite(lit(True))
            )
        with self._successor() as staging:
            self.spark.sql(
                f"CREATE TABLE {staging._in_catalog()} LIKE {self._in_catalog()}"
            )
            return staging._add(df)

    def _add(self, df: DataFrame) -> int:
        return counted_save(df, lambda out: out.write.insertInto(str(self)))

    @contextmanager
    def _successor(self) -> Iterator[CatalogTable]:
        """Yield a staging table, then swap it in. The old table is dropped only after the swap."""
        staging, backup = (
            replace(self, name=f"{self.name}_{role}_{uuid.uuid4().hex[:8]}")
            for role in ("staging", "retired")
        )
        try:
            yield staging
            if self.exists():
                self._rename(backup)
            staging._rename(self)
        except Exception:
            if backup.exists() and not self.exists():
                backup._rename(self)
            self.spark.sql(f"DROP TABLE IF EXISTS {staging} PURGE")
            raise
        self.spark.sql(f"DROP TABLE IF EXISTS {backup} PURGE")

    def _rename(self, target: CatalogTable) -> None:
        self.spark.sql(f"ALTER TABLE {self} RENAME TO {target._in_catalog()}")
        if target._is_built_in() and target._is_partitioned():
            # The files have moved, but partition metadata may still point to the old location.
            self.spark.sql(f"REPAIR TABLE {target} SYNC PARTITIONS")

    def _is_built_in(self) -> bool:
        return (self.database or self.spark.catalog.currentCatalog()) == "spark_catalog"

    def _is_partitioned(self) -> bool:
        description = self.spark.sql(f"DESCRIBE TABLE {self}").collect()
        return any(row.col_name == "# Partition Information" for row in description)

    def _in_catalog(self) -> str:
        return str(replace(self, database=None))


def create_temp_catalog_tables(spark: SparkSession, *names: str) -> list[CatalogTable]:
    """Create a temporary schema in the shared folder and return handles to its uncreated tables."""
    schema = f"rollbook_{uuid.uuid4().hex}"
    spark.sql(f"CREATE SCHEMA {schema} LOCATION {new_temp_path(spark, 'schema')!r}")
    return [
        CatalogTable(spark, name, schema, spark.catalog.currentCatalog())
        for name in names
    ]
