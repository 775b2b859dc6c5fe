"""Distinct counts, overlaps, quantiles and heavy hitters from small mergeable sketches.

Each task reduces its rows to a sketch of bounded size, so data skew is not a concern.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    substring,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
)

from rollbook.operators.columns import union_with_source_label
from rollbook.operators.merging import (
    MergeableAggregate,
    frequent_items,
    most_frequent,
    row_count,
    tree_aggregate,
)
from rollbook.sources.tables import is_from_source

# 2^14 registers or samples give a standard error below 1%.
LOG_SKETCH_SIZE = 14


def build_monthly_user_sketches(records_df: DataFrame) -> DataFrame:
    """Build a row count and user id HyperLogLog (at most 16 kB) per source and export month."""
    month = substring(col("exported_at").cast("date").cast("string"), 1, len("yyyy-MM"))
    return tree_aggregate(
        records_df.withColumn("export_month", month),
        ["source", "export_month"],
        row_count=row_count(),
        users=MergeableAggregate(
            hll_sketch_agg("user_id", LOG_SKETCH_SIZE), hll_union_agg
        ),
    )


def update_user_sketches(
    sketches_df: DataFrame, new_records_df: DataFrame
) -> DataFrame:
    """Merge new records into existing sketches without rereading earlier records."""
    combined_df = sketches_df.unionByName(build_monthly_user_sketches(new_records_df))
    return combined_df.groupBy("source", "export_month").agg(
        F.sum("row_count").alias("row_count"), hll_union_agg("users").alias("users")
    )


def estimate_distinct_users(sketches_df: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users per source and month, with cube totals as `ALL`."""
    dimensions = ["source", "export_month"]
    return (
        sketches_df.cube(*dimensions)
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("users")).alias("approx_users"),
        )
        .fillna("ALL", dimensions)
    )


def estimate_overlaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate pairwise user id union and intersection sizes from one theta sketch per source."""
    ids_df = union_with_source_label(
        {name: df.select("user_id") for name, df in sources.items()}
    )
    sketches = {
        name: MergeableAggregate(
            theta_sketch_agg(
                when(is_from_source(name), col("user_id")), LOG_SKETCH_SIZE
            ),
            lambda sketch: theta_union_agg(sketch, LOG_SKETCH_SIZE),
        )
        for name in sources
    }

    def estimate_pair_overlap(left: str, right: str) -> Column:
        union_size = theta_sketch_estimate(theta_union(left, right, LOG_SKETCH_SIZE))
        intersection_size = theta_sketch_estimate(theta_intersection(left, right))
        return struct(
            lit(left).alias("left_source"),
            lit(right).alias("right_source"),
            union_size.alias("approx_union"),
            least(intersection_size, union_size).alias("approx_shared"),
        )

    overlaps = [
        estimate_pair_overlap(*pair) for pair in combinations(sorted(sources), 2)
    ]
    return tree_aggregate(ids_df, [], **sketches).select(inline(array(*overlaps)))


def compute_age_quantiles(
    raw_df: DataFrame,
    group_cols: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Compute the nearest-rank age percentile for each group and `pct`.

    The birth year range allows at most 10,000 distinct ages, so an exact histogram is as small as
    a sketch. The window functions run over that histogram.
    """
    group_window = Window.partitionBy(*group_cols)
    reaches_percentile = col("ages_up_to") * 100 >= col("age_count") * col("pct")
    return (
        raw_df.groupBy(*group_cols, "age")
        .agg(count("age").alias("ages"))
        .filter(col("ages") > 0)
        .withColumns(
            {
                "ages_up_to": F.sum("ages").over(group_window.orderBy("age")),
                "age_count": F.sum("ages").over(group_window),
            }
        )
        .withColumn("pct", explode(lit(list(percentiles))))
        .filter(reaches_percentile)
        .groupBy(*group_cols, "pct", "age_count")
        .agg(F.min("age").alias("approx_age"))
    )


def estimate_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.002
) -> DataFrame:
    """Find values that occur in more than a `min_support` fraction of a column's non-null rows.

    There are no false negatives, no value below half of `min_support` is reported, and the count
    error is at most `min_support / 4` times the non-null row count.
    """
    max_error = min_support / 4
    strings_df = df.select(*[col(name).cast("string") for name in columns])
    sketch_df = tree_aggregate(
        strings_df.unpivot([], list(columns), "column_name", "value").dropna(),
        ["column_name"],
        value_count=row_count(),
        sketch=frequent_items("value", tracked=round(4 / max_error)),
    )
    top_k = inline(most_frequent("sketch", round(2 / min_support)))
    return (
        sketch_df.select(
            "column_name", "value_count", top_k.alias("value_text", "approx_count")
        )
        .filter(col("approx_count") > (min_support - max_error) * col("value_count"))
        .drop("value_count")
    )
