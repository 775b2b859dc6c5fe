"""Find files that Spark's readers silently skip, so they can be reported to the sender.

Spark skips empty files and ignores any file or folder whose name marks it as temporary.
Folders are listed on the executors to avoid collecting all file names in one place.
"""

import re
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.workspace import hadoop_path

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Names that Spark treats as hidden. It still lists folders named like Parquet summary files.
_HIDDEN_FILE_PATTERN = re.compile(r"\.|_[^=]*\Z|.*\._COPYING_\Z", re.DOTALL)
_SUMMARY_FILES = ("_metadata", "_common_metadata")

_ENTRY_COLUMNS = "file_id string, is_folder boolean, reason string"
_ENTRY_TYPE = pa.struct(
    {"file_id": pa.string(), "is_folder": pa.bool_(), "reason": pa.string()}
)


def count_all_files(spark: SparkSession, folder: str) -> int:
    """Count the files in a folder recursively, including those Spark skips."""
    file_system, path = hadoop_path(spark, folder)
    return file_system.getContentSummary(path).getFileCount()


def skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return `(file_id, reason)` for each skipped file: `hidden_name`, or `unreadable` if empty.

    A folder that Arrow cannot list is reported as `unlisted` in place of its skipped files.
    """
    file_system, path = hadoop_path(spark, folder)
    root = spark.range(1, numPartitions=1).select(
        lit(file_system.makeQualified(path).toUri().toASCIIString()).alias("file_id"),
        lit(True).alias("is_folder"),
        lit(None).cast("string").alias("reason"),
    )
    return (
        root.mapInArrow(partial(_expand_folders, recursive=False), _ENTRY_COLUMNS)
        .repartition(spark.sparkContext.defaultParallelism, "file_id")
        .mapInArrow(partial(_expand_folders, recursive=True), _ENTRY_COLUMNS)
        .drop("is_folder")
    )


def _expand_folders(
    batches: Iterator[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        entries = (
            entry
            for row in batch.to_pylist()
            for entry in _iter_entries(*row.values(), recursive)
        )
        for entry_batch in batched(entries, 10_000):
            yield pa.RecordBatch.from_struct_array(pa.array(entry_batch, _ENTRY_TYPE))


def _iter_entries(
    url: str, is_folder: bool, reason: str | None, recursive: bool
) -> Iterator[tuple]:
    """Yield a file as is, or a folder's skipped files and subfolders (expanded if `recursive`)."""
    if not is_folder:
        yield url, False, reason
        return
    try:
        file_system, path = pyarrow.fs.FileSystem.from_uri(
            re.sub(r"\As3[an]:", "s3:", url)
        )
        entries = file_system.get_file_info(pyarrow.fs.FileSelector(path))
    except (pa.ArrowException, OSError):
        yield url, False, "unlisted"
        return
    for entry in entries:
        name = entry.base_name
        is_hidden = _HIDDEN_FILE_PATTERN.match(name) and (
            entry.is_file or not name.startswith(_SUMMARY_FILES)
        )
        child_url = f"{url.rstrip('/')}/{quote(name, '=')}"
        child_reason = "hidden_name" if is_hidden else reason
        if entry.type == pyarrow.fs.FileType.Directory:
            yield from (
                _iter_entries(child_url, True, child_reason, True)
                if recursive
                else [(child_url, True, child_reason)]
            )
        elif child_reason or not entry.size:
            yield child_url, False, child_reason or "unreadable"
