"""Tables backed by any Spark data source, such as a warehouse's bulk-loading connector."""

from __future__ import annotations

import os
import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.sinks.table import Table, counted_save


@dataclass(frozen=True)
class ConnectorTable(Table):
    """A table identified by a format and its options. Write atomicity depends on the connector.

    Options are passed to the connector unchanged. To keep credentials off the command line, they
    can also be set as `ROLLBOOK_<FORMAT>_<option>` environment variables; explicit options take
    precedence. `schema` is for formats that do not store one, such as JSON.
    """

    spark: SparkSession
    format: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: StructType | None = None

    def __str__(self) -> str:
        targets = (
            self.options[key]
            for key in ("path", "dbtable", "table")
            if key in self.options
        )
        return f"{self.format} table {next(targets, '')}".strip()

    def exists(self) -> bool:
        try:
            self.read()
        except AnalysisException:
            return False
        return True

    def read(self) -> DataFrame:
        reader = self.spark.read.options(**self.all_options())
        return reader.load(format=self.format, schema=self.schema)

    def replace(self, df: DataFrame) -> int:
        return self._save(df, "overwrite")

    def _add(self, df: DataFrame) -> int:
        return self._save(df, "append")

    def all_options(self) -> dict[str, str]:
        """Merge explicit options over environment ones. Keys are case-insensitive, as in Spark."""
        prefix = f"ROLLBOOK_{re.sub(r'\W', '_', self.format).upper()}_"
        explicit_keys = {key.lower() for key in self.options}
        env_options = {
            name.removeprefix(prefix): value
            for name, value in os.environ.items()
            if name.startswith(prefix)
            and name.removeprefix(prefix).lower() not in explicit_keys
        }
        return {**env_options, **self.options}

    def _save(self, df: DataFrame, mode: str) -> int:
        def save(out: DataFrame) -> None:
            out.write.options(**self.all_options()).save(format=self.format, mode=mode)

        return counted_save(df, save)
