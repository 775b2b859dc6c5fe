"""Skew-aware joins that use salting to spread hot keys across tasks.

Rows with a hot key are salted with a hash of their content, and matching rows on the other side
are replicated once per salt bucket. Unlike a random salt, the hash assigns a row to the same bucket
when a task is retried. Keys not detected as hot are joined normally, so skew detection affects
only performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import and_
from typing import NamedTuple
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
)
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from rollbook.operators.columns import column, quoted
from rollbook.operators.merging import (
    quantile_boundaries,
    frequent_items,
    most_frequent,
    parallelism,
    row_count,
    tree_aggregate,
)
from rollbook.workspace import materialize

SLICES_PER_PARTITION = 8
MAX_HOT_KEYS = 4096
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


class TableSize(NamedTuple):
    """A table's row count and estimated in-memory size as a hash table."""

    rows: int
    bytes: int


_KNOWN_SIZES: WeakKeyDictionary[DataFrame, TableSize] = WeakKeyDictionary()


@dataclass(frozen=True)
class HotKeys:
    """The number of salt buckets (`slices`) for each hot key, indexed by the key's `xxhash64`."""

    slices: Mapping[int, int] = field(default_factory=dict)

    def __bool__(self) -> bool:
        return bool(self.slices)

    def contains(self, keys: Sequence[str]) -> Column:
        """Return whether a row's key is hot."""
        hashes = ", ".join(f"{key_hash}L" for key_hash in self.slices)
        return expr(f"{_hash_sql(keys)} IN ({hashes})") if self else lit(False)

    def slice_of(self, keys: Sequence[str], content_cols: Sequence[str]) -> Column:
        """Return a row's salt value, or 0 if its key is not hot."""
        if not self:
            return lit(0)
        salt = pmod(_hash(content_cols), self._slice_count(keys)).cast("int")
        return when(self.contains(keys), salt).otherwise(0)

    def every_slice(self, keys: Sequence[str]) -> Column:
        """Explode a row into one row per salt value of its key."""
        salt_values = sequence(lit(0), self._slice_count(keys) - 1)
        return explode(when(self.contains(keys), salt_values).otherwise(array(lit(0))))

    def _slice_count(self, keys: Sequence[str]) -> Column:
        entries = ", ".join(
            f"{key_hash}L, {count}" for key_hash, count in self.slices.items()
        )
        return expr(f"map({entries})")[_hash(keys)]


@dataclass(frozen=True)
class Salting:
    """The hot keys on each side of a join. The empty default suits inputs with unique keys."""

    left: HotKeys = field(default_factory=HotKeys)
    right: HotKeys = field(default_factory=HotKeys)

    @classmethod
    def measure(cls, left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Salting:
        """Find the hot keys of both sides in one job."""
        return cls(
            *(hot_keys for hot_keys, _ in _profile_join_keys([left, right], keys))
        )


def get_max_slices(spark: SparkSession) -> int:
    """Return the maximum number of buckets per table, a multiple of the shuffle partition count."""
    return SLICES_PER_PARTITION * parallelism(spark)


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition if there are fewer partitions than cores. Use before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would cause skewed shuffle partitions.

    Scans the key columns once to build a frequent-items sketch. Only sketches are shuffled, and
    at most `MAX_HOT_KEYS` entries are collected to the driver.
    """
    return _profile_join_keys([rows], keys)[0][0]


def find_hot_keys_and_quantiles(
    rows: DataFrame, keys: Sequence[str], value: Column
) -> tuple[HotKeys, list[float]]:
    """Find the hot keys and the approximate quantile boundaries of `value` in a single pass."""
    return _profile_join_keys([rows], keys, value)[0]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    salting: Salting | None = None,
    match_nulls: bool = False,
) -> DataFrame:
    """Perform an `inner`, `left`, `left_semi` or `left_anti` equi-join, salting the hot keys.

    In an inner join, a key that is hot on both sides gets two independent salts. Salts are derived
    from row content, so include a row id if a table may contain exact duplicates. Pass `salting` to
    reuse hot keys detected earlier, or detected on a cheaper version of the same rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of kind {how!r}")
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise ValueError(f"Join key {key} has different types on the two sides")
    if salting is None and how == "inner":
        salting = Salting.measure(left, right, keys)
    elif salting is None:
        salting = Salting(find_hot_keys(left, keys))

    salt_cols = []
    if salting.left:
        salt_cols.append("_left_slice")
        left = left.withColumn(salt_cols[-1], salting.left.slice_of(keys, left.columns))
        right = right.withColumn(salt_cols[-1], salting.left.every_slice(keys))
    if salting.right and how == "inner":
        content_cols = [name for name in right.columns if name not in salt_cols]
        salt_cols.append("_right_slice")
        right = right.withColumn(
            salt_cols[-1], salting.right.slice_of(keys, content_cols)
        )
        left = left.withColumn(salt_cols[-1], salting.right.every_slice(keys))
    return _join(left, right, [*keys, *salt_cols], how, match_nulls).drop(*salt_cols)


@dataclass(frozen=True)
class Lookup:
    """A reusable join strategy for a lookup table with one row per key.

    A table within `MAX_BROADCAST_BYTES` is broadcast to avoid shuffling the other side. A larger
    one uses a salted shuffle join.
    """

    keys: Sequence[str]
    salting: Salting | None

    @classmethod
    def plan(cls, rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Choose a join strategy based on the size of `table`.

        Sizing may scan the table, so it should be stored or come from `materialize_with_size`.
        """
        return cls(
            keys, None if fits_broadcast(table) else Salting(find_hot_keys(rows, keys))
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "left") -> DataFrame:
        """Join `rows` to `table`, which must be no larger than the table passed to `plan`."""
        if self.salting is None:
            return rows.join(broadcast(table), list(self.keys), how)
        return salted_join(rows, table, self.keys, how, self.salting)


def join_lookup(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `rows` to a lookup table with a single-use `Lookup` plan."""
    return Lookup.plan(rows, table, keys).join(rows, table, how)


def materialize_with_size(rows: DataFrame) -> DataFrame:
    """Materialize `rows` and cache the observed size, so `estimate_size` needs no extra job."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, *_size_aggregates(rows)))
    _KNOWN_SIZES[materialized_df] = TableSize(**observation.get)
    return materialized_df


def estimate_size(rows: DataFrame) -> TableSize:
    """Estimate a table's size from its values, using the cached size if available."""
    return _KNOWN_SIZES.get(rows) or TableSize(
        *rows.agg(*_size_aggregates(rows)).first()
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether a table is small enough to broadcast."""
    return estimate_size(table).bytes <= MAX_BROADCAST_BYTES


def _size_aggregates(rows: DataFrame) -> tuple[Column, Column]:
    row_overhead = 32 + 8 * len(rows.columns)
    row_size = sum(
        map(_variable_field_size, rows.schema), lit(row_overhead).cast("bigint")
    )
    return F.count(lit(1)).alias("rows"), coalesce(F.sum(row_size), lit(0)).alias(
        "bytes"
    )


def _variable_field_size(struct_field: StructField) -> Column:
    value = column(struct_field.name)
    if not isinstance(struct_field.dataType, AtomicType):
        value = to_json(value)
    elif not isinstance(struct_field.dataType, (StringType, BinaryType)):
        return lit(0)
    return coalesce(octet_length(value), lit(0))


def _hash(col_names: Sequence[str]) -> Column:
    return expr(_hash_sql(col_names))


def _hash_sql(col_names: Sequence[str]) -> str:
    return f"xxhash64({', '.join(map(quoted, col_names))})"


def _profile_join_keys(
    tables: Sequence[DataFrame], keys: Sequence[str], value: Column | None = None
) -> list[tuple[HotKeys, list[float]]]:
    max_slices = get_max_slices(tables[0].sparkSession)
    max_items = min(max_slices, MAX_HOT_KEYS)
    value_cols, quantile_aggs = [], {}
    if value is not None:
        value_cols, quantile_aggs = [value.alias("value")], {
            "cuts": quantile_boundaries("value", max_items)
        }
    hashed_dfs = [
        df.select(lit(side).alias("side"), _hash(keys).alias("key"), *value_cols)
        for side, df in enumerate(tables)
    ]
    summaries = tree_aggregate(
        reduce(DataFrame.union, hashed_dfs),
        ["side"],
        all_rows=row_count(),
        sketch=frequent_items("key", tracked=8 * max_items),
        **quantile_aggs,
    ).select("side", "all_rows", most_frequent("sketch", max_items), *quantile_aggs)
    profiles = [(HotKeys(), [])] * len(tables)
    for side, total_rows, key_counts, *boundaries in summaries.collect():
        rows_per_slice = max(total_rows / max_slices, 1)
        slices = {
            key: math.ceil(n / rows_per_slice)
            for key, n in key_counts
            if n > rows_per_slice
        }
        profiles[side] = HotKeys(slices), next(iter(boundaries), None) or []
    return profiles


def _join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, match_nulls: bool
) -> DataFrame:
    if not match_nulls:
        return left.join(right, keys, how)
    right_keys = {key: f"_partner_{key}" for key in keys}
    condition = reduce(
        and_, [column(key).eqNullSafe(column(right_keys[key])) for key in keys]
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )
