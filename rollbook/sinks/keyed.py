"""A merge-on-read Parquet table whose upserts and deletes scale with the size of the change.

The table is hash-partitioned into buckets on its first key column. Each batch appends deltas to
the affected buckets without reading existing data; reads resolve the latest change per key. Once
a bucket accumulates enough deltas, they are merged (minor compaction). Its base rows are rewritten
(major compaction) only when deltas make up a large enough fraction of it. Other buckets are
neither read nor written.
"""

from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    col,
    collect_set,
    count_if,
    expr,
    inline,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from rollbook.estimates.key_filter import prefilter_by_keys
from rollbook.operators.columns import conform_to_schema, empty_dataframe
from rollbook.operators.latest import get_latest_rows
from rollbook.operators.skew import fits_broadcast, join_lookup, materialize_with_size
from rollbook.sinks.notes import JsonCheckpoint
from rollbook.sinks.table import Table
from rollbook.workspace import literally

# Flag column on change rows: true for an upsert, false for a delete (tombstone).
IS_PRESENT = "is_present"

# Minimum fraction of delta rows at which a bucket's deltas are compacted into its base rows.
COMPACTION_RATIO = 0.2

_BUCKET = "key_bucket"
_IS_CHANGE = "is_change"
_WRITE = "write_no"
_METADATA_COLUMNS = (
    f"{IS_PRESENT} boolean, {_WRITE} int, {_BUCKET} int, {_IS_CHANGE} boolean"
)


class WriteStats(NamedTuple):
    """A write's upserted row count, affected buckets and approximate distinct first-key count."""

    rows: int
    buckets: list[int]
    key_count: int


@dataclass
class _WriteProgress:
    """Checkpointed write and compaction state of a table.

    Attributes:
        unmerged: Number of deltas per bucket, or None if the bucket has never been written.
        unfinished: Numbers of uncommitted writes, whose rows are ignored on read.
        folding, merging: Buckets whose major or minor compaction output, respectively, is fully
            staged but may not have been published yet.
    """

    unmerged: list[int | None]
    batch: int | None = None
    writes: int = 0
    unfinished: list[int] = field(default_factory=list)
    folding: list[int] = field(default_factory=list)
    merging: list[int] = field(default_factory=list)


class KeyedTable(Table):
    """A table updated by numbered batches, each applied atomically and exactly once.

    Only one writer at a time is supported, and change keys must not be null. `buckets` is fixed by
    the first write and defaults to the cluster's core count. Compaction replaces a bucket's files,
    so do not reuse a DataFrame of the table across batches. `insert_only` skips deduplication on
    read; the writer must guarantee that no key is ever rewritten or deleted.
    """

    keeps_old_rows = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        fold_every: int = 16,
        buckets: int | None = None,
        insert_only: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.fold_every = fold_every
        self.insert_only = insert_only
        self._buckets = buckets or spark.sparkContext.defaultParallelism
        self._columns = StructType([*schema, *StructType.fromDDL(_METADATA_COLUMNS)])
        self._bookmark = JsonCheckpoint(spark, f"{self.path}/progress")

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        progress = self._progress()
        return progress.writes > len(progress.unfinished)

    def last_batch(self) -> int | None:
        """Return the number of the last applied batch."""
        return self._progress().batch

    def has_batch(self, batch_no: int) -> bool:
        """Return whether this is the last applied batch. Raise `ValueError` if it is older."""
        last_batch_no = self.last_batch()
        if last_batch_no is not None and batch_no < last_batch_no:
            raise ValueError(
                f"Batch numbers must rise, but {batch_no} is before the last"
            )
        return batch_no == last_batch_no

    def read(self) -> DataFrame:
        progress = self._progress()
        return self._current(
            self._stored(progress, range(len(progress.unmerged))), progress
        )

    def rows_for(self, lookup_df: DataFrame) -> DataFrame:
        """Return current rows whose first key is in `lookup_df`, reading only their buckets."""
        progress = self._progress()
        join_key = self.keys[:1]
        observation = Observation()
        keys_df = lookup_df.select(*join_key).distinct()
        keys_df = materialize_with_size(
            keys_df.observe(
                observation, collect_set(self._bucket(progress)).alias("buckets")
            )
        )
        stored_df = self._stored(progress, observation.get["buckets"])
        if not fits_broadcast(keys_df):
            stored_df = prefilter_by_keys(stored_df, keys_df, self._first_key())
        return self._current(
            join_lookup(stored_df, keys_df, join_key, "left_semi"), progress
        )

    def candidates_for(
        self, lookup_df: DataFrame, write_stats: WriteStats | None = None
    ) -> DataFrame:
        """Like `rows_for`, but allow false positives to save a shuffle before a join on the key.

        If `lookup_df` was just applied, pass the stats from `apply` to avoid an extra scan of it.
        """
        progress = self._progress()
        key_stats = (
            write_stats or lookup_df.agg(*self._spread(self._bucket(progress))).first()
        )
        stored_df = self._stored(progress, key_stats.buckets)
        return self._current(
            prefilter_by_keys(
                stored_df, lookup_df, self._first_key(), key_stats.key_count
            ),
            progress,
        )

    def apply(self, batch_no: int, changes_df: DataFrame) -> WriteStats | None:
        """Upsert or delete rows by key according to `IS_PRESENT`. A replay is a no-op returning None.

        Batch numbers must increase. A batch may upsert each key at most once, and an upsert takes
        precedence over a delete of the same key in that batch.
        """
        return None if self.has_batch(batch_no) else self._change(changes_df, batch_no)

    def exchange(self, batch_no: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Delete the keys in `old_df` and upsert the rows of `new_df` in a single batch."""
        deletes_df = old_df.select(*self.keys, lit(False).alias(IS_PRESENT))
        self.apply(
            batch_no,
            as_upserts(new_df).unionByName(deletes_df, allowMissingColumns=True),
        )

    def merge(self, source_df: DataFrame, keys: Sequence[str]) -> int:
        if list(keys) != self.keys:
            return super().merge(source_df, keys)
        self.require()
        return self._change(
            as_upserts(conform_to_schema(source_df, self.schema)), self.last_batch()
        ).rows

    def replace(self, df: DataFrame) -> int:
        df = as_upserts(conform_to_schema(df, self.schema))
        progress = self._recovered()
        if not self.exists():
            return self._change(df, None).rows
        buckets = list(range(len(progress.unmerged)))
        return self._overwrite(self._placed(df, progress, False), progress, buckets, [])

    def _add(self, df: DataFrame) -> int:
        """Append by rewriting the table, since an upsert would not preserve duplicate keys."""
        previous_count = self.read().count()
        return self.replace(self.read().union(df)) - previous_count

    def _change(self, changes_df: DataFrame, batch_no: int | None) -> WriteStats:
        progress = self._recovered()
        is_change = progress.writes > len(progress.unfinished)
        progress.writes += 1
        progress.unfinished.append(progress.writes)
        self._bookmark.write(asdict(progress))
        stats = self._write(
            self._placed(changes_df, progress, is_change), "rows", "append"
        )

        progress.unfinished.pop()
        progress.batch = batch_no
        for bucket in stats.buckets:
            progress.unmerged[bucket] = (progress.unmerged[bucket] or 0) + is_change
        self._bookmark.write(asdict(progress))
        if to_compact := [
            n for n in stats.buckets if progress.unmerged[n] >= self.fold_every
        ]:
            self._compact(progress, to_compact)
        return stats

    def _compact(self, progress: _WriteProgress, buckets: list[int]) -> None:
        delta_ratio = avg(col(_IS_CHANGE).cast("int"))
        ratios = (
            self._stored(progress, buckets).groupBy(_BUCKET).agg(delta_ratio).collect()
        )
        major_buckets = [
            bucket for bucket, delta_ratio in ratios if delta_ratio >= COMPACTION_RATIO
        ]
        minor_buckets = [
            bucket for bucket, delta_ratio in ratios if delta_ratio < COMPACTION_RATIO
        ]
        base_df = as_upserts(
            self._current(self._stored(progress, major_buckets), progress)
        )
        compacted_df = self._placed(base_df, progress, False).unionByName(
            self._newest_changes(self._stored(progress, minor_buckets))
        )
        self._overwrite(compacted_df, progress, major_buckets, minor_buckets)

    def _overwrite(
        self,
        df: DataFrame,
        progress: _WriteProgress,
        major_buckets: list[int],
        minor_buckets: list[int],
    ) -> int:
        """Overwrite `major_buckets` entirely and only the deltas of `minor_buckets`.

        Spark swaps partitions one at a time, so rows are staged first to make an interrupted swap
        retryable. Dynamic overwrite skips partitions with no rows, so each gets a dummy tombstone.
        """
        partitions = [f"({n}, false)" for n in major_buckets] + [
            f"({n}, true)" for n in major_buckets + minor_buckets
        ]
        partition_array = expr(f"array({', '.join(partitions)})")
        tombstones_df = self.spark.range(1).select(
            inline(partition_array).alias(_BUCKET, _IS_CHANGE),
            lit(False).alias(IS_PRESENT),
        )
        stats = self._write(
            df.unionByName(tombstones_df, True), "staged", "overwrite", "static"
        )
        for bucket in major_buckets:
            progress.unmerged[bucket] = 0
        for bucket in minor_buckets:
            progress.unmerged[bucket] = 1
        progress.folding, progress.merging = major_buckets, minor_buckets
        self._bookmark.write(asdict(progress))
        self._recovered()
        return stats.rows

    def _progress(self) -> _WriteProgress:
        return _WriteProgress(
            **self._bookmark.read() or {"unmerged": [None] * self._buckets}
        )

    def _recovered(self) -> _WriteProgress:
        """Publish any pending staged rows and return the updated progress."""
        progress = self._progress()
        if staged_buckets := progress.folding + progress.merging:
            self._write(self._scan("staged", staged_buckets), "rows", "overwrite")
            progress.folding, progress.merging = [], []
            self._bookmark.write(asdict(progress))
        return progress

    def _first_key(self) -> Column:
        return col(self.keys[0]).cast(self.schema[self.keys[0]].dataType)

    def _bucket(self, progress: _WriteProgress) -> Column:
        return pmod(xxhash64(self._first_key()), lit(len(progress.unmerged))).cast(
            "int"
        )

    def _spread(self, bucket: Column) -> tuple[Column, Column]:
        key_count = approx_count_distinct(xxhash64(self._first_key()))
        return collect_set(bucket).alias("buckets"), key_count.alias("key_count")

    def _placed(
        self, df: DataFrame, progress: _WriteProgress, is_change: bool
    ) -> DataFrame:
        return df.select(
            *self.schema.names,
            IS_PRESENT,
            lit(progress.writes).alias(_WRITE),
            self._bucket(progress).alias(_BUCKET),
            lit(is_change).alias(_IS_CHANGE),
        )

    def _write(
        self, df: DataFrame, folder: str, mode: str, overwrite_mode: str = "dynamic"
    ) -> WriteStats:
        observation = Observation()
        metrics = count_if(IS_PRESENT).alias("rows"), *self._spread(col(_BUCKET))
        (
            df.hint("rebalance", _BUCKET)
            .observe(observation, *metrics)
            .sortWithinPartitions(_BUCKET, _IS_CHANGE, *self.keys)
            .write.option("partitionOverwriteMode", overwrite_mode)
            .parquet(f"{self.path}/{folder}", mode, [_BUCKET, _IS_CHANGE])
        )
        return WriteStats(**observation.get)

    def _scan(self, folder: str, buckets: Iterable[int], subdir: str = "") -> DataFrame:
        base = f"{self.path}/{folder}"
        paths = [
            f"{literally(base)}/{_BUCKET}={bucket}/{subdir}"
            for bucket in sorted(buckets)
        ]
        if not paths:
            return empty_dataframe(self.spark, self._columns)
        return (
            self.spark.read.schema(self._columns)
            .option("basePath", base)
            .parquet(*paths)
        )

    def _stored(self, progress: _WriteProgress, buckets: Iterable[int]) -> DataFrame:
        existing_buckets = {
            bucket for bucket in buckets if progress.unmerged[bucket] is not None
        }
        staged_buckets = existing_buckets.intersection(
            progress.folding + progress.merging
        )
        df = self._scan("rows", existing_buckets - staged_buckets)
        if staged_buckets:
            base_df = self._scan(
                "rows", staged_buckets & set(progress.merging), f"{_IS_CHANGE}=false"
            )
            df = df.union(self._scan("staged", staged_buckets)).union(base_df)
        write_no = col(_WRITE)
        return df.filter(
            (write_no <= progress.writes) & ~write_no.isin(progress.unfinished)
        )

    def _newest_changes(self, df: DataFrame) -> DataFrame:
        return get_latest_rows(df.filter(_IS_CHANGE), self.keys, [_WRITE, IS_PRESENT])

    def _current(self, df: DataFrame, progress: _WriteProgress) -> DataFrame:
        max_deltas = max(count or 0 for count in progress.unmerged)
        if max_deltas and not self.insert_only:
            changes_df = df.filter(_IS_CHANGE)
            unchanged_df = df.filter(~col(_IS_CHANGE)).join(
                changes_df, self.keys, "left_anti"
            )
            df = unchanged_df.unionByName(
                self._newest_changes(df) if max_deltas > 1 else changes_df
            )
        return df.filter(IS_PRESENT).select(*self.schema.names)


def as_upserts(df: DataFrame) -> DataFrame:
    """Mark every row as an upsert."""
    return df.withColumn(IS_PRESENT, lit(True))
