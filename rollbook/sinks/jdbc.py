"""Tables in an external SQL database, loaded by parallel batched inserts over JDBC.

Spark commits each task's inserts independently, so a task retried after its commit would duplicate
rows, and a failed job would leave a partial write. Rows are therefore written to a staging table
and moved to the target only after the row count is verified. A replaced table is renamed to a
backup and dropped last, so its rows survive a failure even on databases that auto-commit DDL.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, fields, replace
from itertools import pairwise, product
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.columns import lower_case_headers, normalize_headers
from rollbook.sinks.table import Table
from rollbook.workspace import cached, new_temp_path

SETTINGS_PREFIX = "spark.rollbook.jdbc."
STAGING_ATTEMPTS = 3


@dataclass(frozen=True)
class Database:
    """Connection settings and table namespace for a JDBC database.

    `options` holds credentials and any other option of Spark's JDBC source. `name` is needed only
    if the URL does not select the database. `max_connections` limits concurrent write tasks.
    `quote` and `rename_statement` configure the SQL dialect. The statement may use `{table}` for
    the current table and `{name}` or `{qualified_name}` for its new name.
    """

    url: str = field(repr=False)
    schema: str | None = None
    name: str | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 32
    batch_size: int = 10_000
    quote: str = '"'
    rename_statement: str = "ALTER TABLE {table} RENAME TO {name}"

    @classmethod
    def of_session(cls, spark: SparkSession, embed_if_local: bool = False) -> Database:
        """Build a `Database` from the session's `spark.rollbook.jdbc.*` settings.

        Settings that do not match a field, such as `user`, become JDBC options. If there are no
        settings and Spark runs in local mode, `embed_if_local` creates a new embedded database.
        """
        settings = {
            key.removeprefix(SETTINGS_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(SETTINGS_PREFIX)
        }
        is_local_mode = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
        if embed_if_local and is_local_mode and not settings:
            return cls.embedded(urlsplit(new_temp_path(spark, "database")).path)
        if "url" not in settings:
            raise ValueError(
                f"Set {SETTINGS_PREFIX}url to a database that all executors can reach"
            )
        attributes = {
            attr.name: (int if isinstance(attr.default, int) else str)(
                settings.pop(attr.name)
            )
            for attr in fields(cls)
            if attr.name in settings
        }
        return cls(**attributes, options=settings)

    @classmethod
    def embedded(cls, folder: str, schema: str | None = None) -> Database:
        """Configure a single-process embedded database using Derby, which ships with Spark."""
        return cls(
            f"jdbc:derby:{folder};create=true",
            schema,
            rename_statement="RENAME TABLE {table} TO {name}",
        )


@dataclass(frozen=True)
class JdbcTable(Table):
    """A table in a `Database`. Identifiers are quoted and case-sensitive; columns are upper case.

    `split_by` lists integer columns used to range-partition parallel reads, so the database can
    prune rows using indexes or statistics. A second column spreads a hot key across partitions.
    """

    spark: SparkSession
    database: Database
    name: str
    split_by: tuple[str, ...] = ()

    def __str__(self) -> str:
        return ".".join(self._parts())

    def exists(self) -> bool:
        with self._connection() as connection:
            schema = self.database.schema or connection.getSchema()
            tables = connection.getMetaData().getTables(
                self.database.name, schema, self.name, None
            )
            while tables.next():
                # `getTables` treats `_` as a wildcard, so check for an exact match.
                if tables.getString("TABLE_NAME") == self.name:
                    return True
            return False

    def read(self) -> DataFrame:
        predicates = None
        if self.split_by:
            tasks = min(
                self.database.max_connections,
                self.spark.sparkContext.defaultParallelism,
            )
            num_ranges = int(tasks ** (1 / len(self.split_by)))
            ranges = [
                self._ranges(self._quote(name.upper()), num_ranges)
                for name in self.split_by
            ]
            predicates = [" AND ".join(conditions) for conditions in product(*ranges)]
        return lower_case_headers(self._stored(predicates))

    def replace(self, df: DataFrame) -> int:
        backup = self._sibling("RETIRED")
        with self._staged(df) as (staging, row_count):
            backup_statements = [self._renaming(backup)] if self.exists() else []
            try:
                self._execute(*backup_statements, staging._renaming(self))
            except Exception:
                if backup.exists() and not self.exists():
                    self._execute(backup._renaming(self))
                raise
        if backup_statements:
            self._execute(f"DROP TABLE {backup._sql_name()}")
        return row_count

    def _add(self, df: DataFrame) -> int:
        columns = ", ".join(map(self._quote, self._stored().columns))
        with self._staged(df) as (staging, row_count):
            staging_query = f"SELECT * FROM {staging._sql_name()}"
            self._execute(f"INSERT INTO {self._sql_name()} ({columns}) {staging_query}")
        return row_count

    def _ranges(self, column: str, num_ranges: int) -> list[str]:
        """Build equal-width range predicates for a column. Each row matches exactly one."""
        lower, upper = self._totals(f"MIN({column})", f"MAX({column})")
        bounds = sorted(
            {
                lower + (upper - lower + 1) * i // num_ranges
                for i in range(1, num_ranges)
            }
        )
        if not bounds:
            return ["1 = 1"]
        inner = [
            f"{column} >= {start} AND {column} < {end}"
            for start, end in pairwise(bounds)
        ]
        return [
            f"({column} < {bounds[0]} OR {column} IS NULL)",
            *inner,
            f"{column} >= {bounds[-1]}",
        ]

    def _sibling(self, prefix: str) -> JdbcTable:
        return replace(self, name=f"{prefix}_{uuid.uuid4().hex[:16].upper()}")

    def _renaming(self, target: JdbcTable) -> str:
        return self.database.rename_statement.format(
            table=self._sql_name(),
            name=self._quote(target.name),
            qualified_name=target._sql_name(),
        )

    def _stored(self, predicates: list[str] | None = None) -> DataFrame:
        return self.spark.read.jdbc(
            self.database.url,
            self._sql_name(),
            predicates=predicates,
            properties=self._options(),
        )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[tuple[JdbcTable, int]]:
        """Yield a staging table containing each row of `df` exactly once, and its row count."""
        staging = self._sibling("STAGING")
        try:
            yield staging, staging._fill(normalize_headers(df))
        finally:
            if staging.exists():
                self._execute(f"DROP TABLE {staging._sql_name()}")

    def _fill(self, df: DataFrame) -> int:
        with cached(df):
            row_count = df.count()
            for _ in range(STAGING_ATTEMPTS):
                df.write.jdbc(
                    self.database.url, self._sql_name(), "overwrite", self._options()
                )
                if self._totals("COUNT(*)") == [row_count]:
                    return row_count
        raise RuntimeError(
            "Retried tasks kept doubling rows; the target was left as it was"
        )

    def _totals(self, *aggregates: str) -> list[int]:
        with self._connection() as connection:
            query = f"SELECT {', '.join(aggregates)} FROM {self._sql_name()}"
            result = connection.createStatement().executeQuery(query)
            result.next()
            return [result.getLong(index + 1) for index in range(len(aggregates))]

    def _execute(self, *statements: str) -> None:
        """Run statements in one transaction. DDL is atomic only if the database supports it."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                for statement in statements:
                    connection.createStatement().execute(statement)
            except Exception:
                connection.rollback()
                raise
            connection.commit()

    def _connection(self) -> closing:
        java = self.spark._jvm.java
        if driver_class := self.database.options.get("driver"):
            # `DriverManager` cannot see a driver loaded through `--jars` unless it is registered.
            sources = self.spark._jvm.org.apache.spark.sql.execution.datasources
            sources.jdbc.DriverRegistry.register(driver_class)
        properties = java.util.Properties()
        for key, value in self.database.options.items():
            properties.setProperty(key, value)
        return closing(
            java.sql.DriverManager.getConnection(self.database.url, properties)
        )

    def _options(self) -> dict[str, str]:
        return {
            "preferTimestampNTZ": "true",
            "numPartitions": str(self.database.max_connections),
            "batchsize": str(self.database.batch_size),
            "fetchsize": str(self.database.batch_size),
            **self.database.options,
        }

    def _parts(self) -> list[str]:
        return [
            part
            for part in (self.database.name, self.database.schema, self.name)
            if part
        ]

    def _sql_name(self) -> str:
        return ".".join(map(self._quote, self._parts()))

    def _quote(self, name: str) -> str:
        quote_char = self.database.quote
        return quote_char + name.replace(quote_char, quote_char * 2) + quote_char
