"""Read or reject every file in a folder and its subfolders. A file's `file_id` is its URL."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit

from rollbook.sources.large_csv import decode_lines
from rollbook.sources.scan import (
    CSV_FILES,
    WORKBOOKS,
    FileSource,
    Scan,
    scan_files,
    scan_pieces,
)
from rollbook.sources.skipped import count_all_files, skipped_files
from rollbook.sources.tables import READ_STREAM_OPTIONS
from rollbook.workspace import literally, path_exists

# Target input per task. By default Spark packs only 32 small files into a task, which would
# produce many tiny output files in RAW.
BYTES_PER_TASK = 64 * 1024 * 1024
FILES_PER_TASK = 2000

# File extensions that Spark's text reader would automatically decompress.
_ARCHIVE_NAME = r"(?i)\.(?:bz2|deflate|gz|gzip|lz4|lzo|snappy|zst|zstd)\z"


def scan_csv_folder(
    spark: SparkSession, folder: str, source: FileSource = CSV_FILES
) -> Scan:
    """Read a folder of CSV files of any size. Raise `FileNotFoundError` if the folder is missing.

    Files with a compression extension are assumed not to be UTF-8 text and are rejected as
    `unreadable` regardless of size.
    """
    listing = _Listing(spark, folder)
    is_large = col("_metadata.file_size") > source.whole_file_bytes
    chunks_df = source.decode(listing.packed(~is_archive() & ~is_large))
    if listing.largest > source.whole_file_bytes:
        lines_df = read_lines(spark, [folder]).filter(~is_archive() & is_large)
        chunks_df = chunks_df.unionByName(decode_lines(lines_df))
    scan = scan_pieces(chunks_df, source)
    if listing.has_archives:
        scan = scan.with_unread(find_archives(listing.rows))
    return listing.with_skipped(scan)


def scan_workbook_folder(
    spark: SparkSession, folder: str, source: FileSource = WORKBOOKS
) -> Scan:
    """Read the first sheet of each workbook. Raise `FileNotFoundError` if the folder is missing."""
    listing = _Listing(spark, folder)
    return listing.with_skipped(scan_files(listing.packed(lit(True)), source))


def read_folder_stream(
    spark: SparkSession, folder: str, files_per_batch: int
) -> DataFrame:
    """Stream the files that land in a folder using Spark's `binaryFile` source."""
    return spark.readStream.load(
        _require_folder(spark, folder),
        "binaryFile",
        "path string, modificationTime timestamp_ltz, length bigint, content binary",
        maxFilesPerTrigger=files_per_batch,
        **READ_STREAM_OPTIONS,
    )


def select_file_contents(files_df: DataFrame) -> DataFrame:
    """Select `(file_id, file_bytes)` from a `binaryFile` DataFrame."""
    return files_df.select(_file_id(), col("content").alias("file_bytes"))


def is_archive() -> Column:
    """Check whether a row's source file has a compression extension, without opening the file."""
    return col("_metadata.file_name").rlike(_ARCHIVE_NAME)


def find_archives(files_df: DataFrame) -> DataFrame:
    """Return `(file_id, reason)` for the compressed files in a `binaryFile` DataFrame."""
    return files_df.filter(is_archive()).select(
        _file_id(), lit("unreadable").alias("reason")
    )


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read lines from files or folders, splitting only on LF to preserve CRs in quoted fields."""
    return spark.read.text(
        list(map(literally, paths)), lineSep="\n", recursiveFileLookup=True
    )


class _Listing:
    """A `binaryFile` listing of a folder, with statistics computed once from file metadata only."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        path = _require_folder(spark, folder)
        self.rows = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
        self.count_with_skipped = count_all_files(spark, folder)
        metadata_df = self.rows.select("length", is_archive().alias("is_archive"))
        stats_df = metadata_df.coalesce(self._tasks_for(self.count_with_skipped)).agg(
            count("*"), F.sum("length"), F.max("length"), bool_or("is_archive")
        )
        self.count, self.size, self.largest, self.has_archives = (
            n or 0 for n in stats_df.first()
        )

    def packed(self, predicate: Column) -> DataFrame:
        return select_file_contents(self.rows.filter(predicate)).coalesce(
            self._tasks_for(self.count, self.size)
        )

    def with_skipped(self, scan: Scan) -> Scan:
        if self.count_with_skipped == self.count:
            return scan
        return scan.with_unread(skipped_files(self.spark, self.folder))

    def _tasks_for(self, file_count: int, content_bytes: int = 0) -> int:
        parallelism = self.spark.sparkContext.defaultParallelism
        return max(
            file_count // FILES_PER_TASK, content_bytes // BYTES_PER_TASK, parallelism
        )


def _file_id() -> Column:
    return col("_metadata.file_path").alias("file_id")


def _require_folder(spark: SparkSession, folder: str) -> str:
    if not path_exists(spark, folder):
        raise FileNotFoundError(f"Source folder does not exist: {folder}")
    return literally(folder)
