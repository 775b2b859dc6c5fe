"""Parquet tables with idempotent, atomic writes.

Each write goes to its own subfolder and is committed only once Spark writes the `_SUCCESS` marker
there. Readers never see partial writes, on either file systems or object stores. Concurrent
writers to the same table are not supported.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from rollbook.operators.columns import empty_dataframe
from rollbook.sinks.table import MissingTableError, Table, write_and_count
from rollbook.workspace import literally, glob_paths, path_exists, new_temp_path

# Marks a numbered load as a full load, which supersedes all earlier loads.
FULL_LOAD_SUFFIX = "-full"

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def numbered(number: int) -> str:
    """Format a number as a zero-padded load id that sorts in numeric order."""
    return f"{number:010d}"


class LoadPartitionedTable:
    """A table partitioned by load id, with each load stored at `<path>/load=<id>`.

    Retrying a load overwrites only its own partition, giving appends exactly-once semantics.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def __str__(self) -> str:
        return self.path

    def loads(self) -> list[str]:
        """Return the sorted ids of all committed loads."""
        markers = glob_paths(
            self.spark, f"{literally(self.path)}/load=*/{_SUCCESS_MARKER}"
        )
        return sorted(marker.split("/")[-2].removeprefix("load=") for marker in markers)

    def current_loads(self) -> list[str]:
        """Return the load ids from the latest full load onward, or all ids if there is none."""
        loads = self.loads()
        full_indices = [
            i for i, load_id in enumerate(loads) if load_id.endswith(FULL_LOAD_SUFFIX)
        ]
        return loads[max(full_indices, default=0) :]

    def superseded_folders(self) -> list[str]:
        """Return the load folders before the latest full load. This class never deletes them."""
        current = self.current_loads()
        return [
            self.folder(load_id) for load_id in self.loads() if load_id < current[0]
        ]

    def last_batch(self) -> int | None:
        """Return the latest committed load number, if any. Requires numbered load ids."""
        return max(map(load_number, self.loads()), default=None)

    def has_batch(self, number: int) -> bool:
        """Check whether the load with this number is committed, without listing other loads."""
        return self.has(numbered(number))

    def next_load(self) -> str:
        """Return the next load id after `last_batch`."""
        return numbered((self.last_batch() or 0) + 1)

    def has(self, load_id: str) -> bool:
        """Check whether the load is committed."""
        return path_exists(self.spark, f"{self.folder(load_id)}/{_SUCCESS_MARKER}")

    def write(self, load_id: str, df: DataFrame) -> int:
        """Write a load, overwriting any previous attempt, and return its row count."""
        folder = self.folder(load_id)
        return write_and_count(
            df,
            lambda out: out.write.option(_SUCCESS_MARKER_SETTING, True).parquet(
                folder, "overwrite"
            ),
        )

    def read(self, load_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default."""
        load_ids = self.loads() if load_ids is None else load_ids
        folders = [literally(self.folder(load_id)) for load_id in load_ids]
        if self.schema is None:
            if not folders:
                raise MissingTableError(f"Table does not exist: {self}")
            return self.spark.read.parquet(*folders)
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def remember(self, load_id: str, compute_value: Callable[[], str]) -> str:
        """Return the value stored in a single-row load, computing and writing it if absent."""
        if self.has(load_id):
            return self.read([load_id]).first().note
        value = compute_value()
        self.write(
            load_id,
            self.spark.range(1, numPartitions=1).select(lit(value).alias("note")),
        )
        return value

    def folder(self, load_id: str) -> str:
        """Validate the load id and return its folder path."""
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"A load id may hold only letters, digits and _.-: {load_id!r}"
            )
        return f"{self.path}/load={load_id}"


class FolderTable(Table):
    """A folder-backed `Table` with atomic `replace`, `append` and `rewrite`.

    It consists of the latest full load and subsequent appends. Earlier loads are retained for
    readers that still use them; `superseded_folders` lists them for a retention policy.
    """

    keeps_old_rows = True

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._folders = LoadPartitionedTable(spark, path)

    def __str__(self) -> str:
        return str(self._folders)

    def exists(self) -> bool:
        return bool(self._folders.loads())

    def read(self) -> DataFrame:
        return self._folders.read(self._folders.current_loads())

    def replace(self, df: DataFrame) -> int:
        return self._folders.write(self._folders.next_load() + FULL_LOAD_SUFFIX, df)

    def _add(self, df: DataFrame) -> int:
        return self._folders.write(self._folders.next_load(), df)

    def rewrite(self, transform: Callable[[DataFrame], DataFrame]) -> int:
        return self.replace(transform(self.read()))

    def superseded_folders(self) -> list[str]:
        """Return the folders that are no longer part of the table."""
        return self._folders.superseded_folders()


def load_number(load_id: str) -> int:
    """Parse the numeric prefix of a load id."""
    return int(load_id.partition("-")[0])


def create_temp_table(
    spark: SparkSession, label: str, df: DataFrame | None = None
) -> FolderTable:
    """Return a new temporary table in the shared folder, populated with `df` if provided."""
    table = FolderTable(spark, new_temp_path(spark, label))
    if df is not None:
        table.replace(df)
    return table
