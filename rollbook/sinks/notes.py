"""Small metadata files stored alongside a job's tables, on any file system Spark can write to."""

import json
from contextlib import closing, suppress
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from rollbook.workspace import hadoop_path


@dataclass(frozen=True)
class JsonCheckpoint:
    """A single-writer JSON checkpoint whose cost does not grow with the number of updates.

    Writes alternate between two files, so an interrupted write leaves the previous value intact.
    """

    spark: SparkSession
    path: str

    def read(self) -> object:
        """Return the last fully written value, or None."""
        return self._latest()[1]

    def write(self, value: object) -> None:
        """Replace the value."""
        version = self._latest()[0] + 1
        file_system, jvm_path = _raw_hadoop_path(
            self.spark, f"{self.path}.{version % 2}"
        )
        with closing(file_system.create(jvm_path)) as stream:
            stream.write(json.dumps([version, value]).encode())

    def _latest(self) -> list:
        snapshots = [[0, None]]
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                snapshots.append(
                    json.loads(
                        _read_bytes(
                            *_raw_hadoop_path(self.spark, f"{self.path}.{slot}")
                        )
                    )
                )
        return max(snapshots, key=lambda snapshot: snapshot[0])


def append_text(spark: SparkSession, path: str, text: str) -> None:
    """Append text to a file, rewriting it in full if the file system does not support appends."""
    file_system, jvm_path = _raw_hadoop_path(spark, path)
    can_append = file_system.hasPathCapability(jvm_path, "fs.capability.paths.append")
    if can_append and file_system.exists(jvm_path):
        existing_bytes = b""
        stream = file_system.append(jvm_path)
    else:
        existing_bytes = _read_bytes(file_system, jvm_path)
        stream = file_system.create(jvm_path)
    with closing(stream):
        stream.write(existing_bytes + text.encode())


def _raw_hadoop_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Like `hadoop_path`, but use the raw file system for local paths to avoid checksum files."""
    file_system, jvm_path = hadoop_path(spark, path)
    is_local = file_system.getUri().getScheme() == "file"
    return file_system.getRawFileSystem() if is_local else file_system, jvm_path


def _read_bytes(file_system: JavaObject, jvm_path: JavaObject) -> bytes:
    if not file_system.exists(jvm_path):
        return b""
    with closing(file_system.open(jvm_path)) as stream:
        return bytes(stream.readAllBytes())
