"""Publish RAW and FINAL atomically, so readers always see the same release of both."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from rollbook.jobs.load import LoadReport, both_layers
from rollbook.sinks.folders import LoadPartitionedTable
from rollbook.sinks.table import MissingTableError


@dataclass(frozen=True)
class PublishedLayers:
    """The RAW and FINAL layers, stored as numbered releases.

    FINAL is written last, and its completion marker commits the release for both tables. Output
    from a failed attempt is not visible to readers and is overwritten by the next attempt.
    """

    raw: LoadPartitionedTable
    final: LoadPartitionedTable

    def publish(self, raw_df: DataFrame, final_df: DataFrame) -> LoadReport:
        """Write a new release."""
        release_id = self.final.next_load()
        return LoadReport(
            self.raw.write(release_id, raw_df), self.final.write(release_id, final_df)
        )

    def read(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest RAW and FINAL. Both remain valid as later releases are published."""
        latest_release = self.final.loads()[-1:]
        if not latest_release:
            raise MissingTableError(f"Nothing has been published to {self.final}")
        return self.raw.read(latest_release), self.final.read(latest_release)

    def describe(self) -> DataFrame:
        """Return row count, user count and latest load time per layer for the latest release."""
        aggregations = (
            count("*").alias("row_count"),
            count_distinct("user_id").alias("user_count"),
            F.max("load_timestamp").alias("newest_load"),
        )
        return both_layers(*(df.agg(*aggregations) for df in self.read()))
