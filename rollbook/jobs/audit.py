"""Run auditing: write a log line and an audit table row as each stage finishes."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from rollbook.clock import RunClock
from rollbook.sinks.notes import append_text
from rollbook.sinks.table import Table

# Matches the log format that `rollbook.runlogs` parses.
LOG_FORMAT = "%(asctime)s | %(levelname)s | %(message)s"

log = logging.getLogger("rollbook")


@dataclass
class StageOutcome:
    """Optional details reported by a successful stage."""

    row_count: int | None = None
    remark: str | None = None


@dataclass(frozen=True)
class RunLog:
    """Logs a run's stages to the `rollbook` logger and optionally appends them to a file."""

    spark: SparkSession
    path: str | None = None

    @contextmanager
    def stage(self, name: str) -> Iterator[StageOutcome]:
        """Log the status of the enclosed block. Exceptions are logged and re-raised."""
        outcome = StageOutcome()
        with _report_on_failure(
            lambda error: self._write(logging.CRITICAL, f"{name} failed: {error}")
        ):
            yield outcome
        self._write(
            logging.INFO, " | ".join(filter(None, [f"{name} ok", outcome.remark]))
        )

    def _write(self, level: int, message: str) -> None:
        # Collapse newlines so a multiline error is not parsed as separate log entries.
        message = " ".join(message.splitlines())
        log.log(level, message)
        if self.path:
            record = log.makeRecord(log.name, level, "", 0, message, (), None)
            append_text(
                self.spark,
                self.path,
                logging.Formatter(LOG_FORMAT).format(record) + "\n",
            )


@dataclass(frozen=True)
class RunAudit:
    """Records a run's stages in an audit table, if one is configured."""

    spark: SparkSession
    run_id: str
    clock: RunClock
    table: Table | None = None

    @contextmanager
    def stage(self, name: str, only_if_failed: bool = False) -> Iterator[StageOutcome]:
        """Record the status of the enclosed block. Exceptions are recorded and re-raised."""
        outcome = StageOutcome()
        with _report_on_failure(
            lambda error: self._record(name, "FAILED", None, error)
        ):
            yield outcome
        if not only_if_failed:
            self._record(name, "OK", outcome.row_count, None)

    def _record(
        self, stage: str, status: str, row_count: int | None, error: str | None
    ) -> None:
        if self.table is None:
            return
        audit_df = self.spark.range(1, numPartitions=1).select(
            lit(self.run_id).alias("run_id"),
            self.clock.load_timestamp.alias("load_timestamp"),
            lit(stage).alias("stage"),
            lit(status).alias("status"),
            lit(row_count).cast("bigint").alias("row_count"),
            lit(error).cast("string").alias("error"),
            RunClock.at(whole_seconds=False).load_timestamp.alias("logged_at_utc"),
        )
        self.table.create_or_append(audit_df)


@contextmanager
def _report_on_failure(report: Callable[[str], None]) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        try:
            report(f"{type(error).__name__}: {error}")
        except Exception as report_error:
            error.add_note(f"The failure could not be recorded either: {report_error}")
        raise
