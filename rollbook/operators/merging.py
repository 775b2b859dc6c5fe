"""Tree aggregation for a few large sketches, avoiding a single-task merge bottleneck.

Spark sends every input task's partial sketch for a group to the same reducer. With a million input
tasks that reducer would read hundreds of gigabytes, so on a large cluster the partial sketches are
first merged in parallel intermediate groups (lanes).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    expr,
    flatten,
    lit,
    percentile_approx,
    sort_array,
    spark_partition_id,
)

PARTITIONS_PER_LANE = 32


class MergeableAggregate(NamedTuple):
    """An aggregate expression and the function that merges its partial results."""

    build: Column
    merge: Callable[[Column], Column]


def parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def tree_aggregate(
    rows: DataFrame, keys: Sequence[str], **aggregates: MergeableAggregate
) -> DataFrame:
    """Compute the aggregates for each key, in two stages when parallelism is high."""
    build_exprs = [
        aggregate.build.alias(name) for name, aggregate in aggregates.items()
    ]
    num_lanes = parallelism(rows.sparkSession) // PARTITIONS_PER_LANE
    if num_lanes < 2:
        return rows.groupBy(*keys).agg(*build_exprs)
    merge_exprs = [
        aggregate.merge(col(name)).alias(name) for name, aggregate in aggregates.items()
    ]
    partial_groups = rows.withColumn("_lane", spark_partition_id() % num_lanes).groupBy(
        *keys, "_lane"
    )
    return partial_groups.agg(*build_exprs).groupBy(*keys).agg(*merge_exprs)


def row_count(col_name: str = "*") -> MergeableAggregate:
    """Count all rows, or the non-null values of a column."""
    return MergeableAggregate(count(col_name), F.sum)


def frequent_items(col_name: str, tracked: int) -> MergeableAggregate:
    """Build a frequent-items sketch with a count error of at most 3.5 * row count / `tracked`."""
    sketch_size = lit(tracked)
    return MergeableAggregate(
        call_function("approx_top_k_accumulate", col(col_name), sketch_size),
        lambda sketch: call_function("approx_top_k_combine", sketch, sketch_size),
    )


def most_frequent(sketch_col: str, k: int) -> Column:
    """Return the top `k` `(item, count)` entries of a `frequent_items` sketch."""
    return call_function("approx_top_k_estimate", col(sketch_col), lit(k))


def quantile_boundaries(col_name: str, num_buckets: int) -> MergeableAggregate:
    """Compute the sorted quantiles that split a column into roughly equal-sized buckets."""
    percentiles = expr(
        f"array({', '.join(f'{i / num_buckets}D' for i in range(1, num_buckets))})"
    )

    def merge_quantiles(quantiles: Column) -> Column:
        all_quantiles = sort_array(flatten(collect_list(quantiles)))
        return F.filter(all_quantiles, lambda _, index: index % count(quantiles) == 0)

    return MergeableAggregate(
        percentile_approx(col_name, percentiles, 4 * num_buckets), merge_quantiles
    )
