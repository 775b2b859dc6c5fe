"""Common interface for table storage backends."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, lit

from rollbook.operators.columns import conform_to_schema
from rollbook.operators.skew import Lookup, materialize_with_size
from rollbook.workspace import materialize


class MissingTableError(LookupError):
    """Raised when a required table does not exist."""


class Table(ABC):
    """A stored table. Every write returns the number of rows written."""

    # Whether replaced rows remain in the table's data files.
    keeps_old_rows = False

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def replace(self, df: DataFrame) -> int:
        """Create the table or overwrite its schema and data, even if `df` is empty."""

    @abstractmethod
    def _add(self, df: DataFrame) -> int:
        """Append rows that already match the table's schema."""

    def append(self, df: DataFrame) -> int:
        """Append rows to an existing table, matching columns by name and casting their types."""
        self.require()
        return self._add(conform_to_schema(df, self.read().schema))

    def create_or_append(self, df: DataFrame) -> int:
        """Append rows, creating the table from them if it does not exist yet."""
        return self.append(df) if self.exists() else self.replace(df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        """Apply `transform` to the table, materializing the result before overwriting it."""
        self.require()
        return self.replace(materialize(transform(self.read())))

    def merge(self, source_df: DataFrame, keys: Sequence[str]) -> int:
        """Upsert by key: each source row replaces all matching rows, or is inserted if none match.

        `source_df` must have one row per key. Existing rows with unmatched or null keys are kept.
        This requires a full rewrite unless the table is already keyed by `keys`.
        """
        source_df = materialize_with_size(source_df)

        def upsert(target_df: DataFrame) -> DataFrame:
            lookup = Lookup.plan(target_df, source_df, keys)
            unmatched_df = lookup.join(target_df, source_df.select(*keys), "left_anti")
            return conform_to_schema(source_df, target_df.schema).unionByName(
                unmatched_df
            )

        return self.rewrite(upsert)

    def require(self) -> None:
        """Raise `MissingTableError` unless the table exists."""
        if not self.exists():
            raise MissingTableError(f"Table does not exist: {self}")


def write_and_count(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Run a write and return its row count, using an `Observation` to avoid a second scan."""
    observation = Observation()
    write(df.observe(observation, count(lit(1)).alias("rows")))
    return observation.get["rows"]


def counted_save(df: DataFrame, write: Callable[[DataFrame], None]) -> int:
    """Like `write_and_count`, with a `count()` fallback as RDD-based connectors report no metrics."""
    return write_and_count(df, write) or df.count()
