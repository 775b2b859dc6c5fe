"""Tests for block windows and the as-of join built on them, against reference implementations."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, last, lead, xxhash64

from rollbook.operators import ordered
from rollbook.operators.asof import asof_join
from rollbook.reconcile.queries import asof_reconcile
from rollbook.runlogs.queries import run_summary
from tests.support.frames import bag, make_df, plan_of


@pytest.mark.parametrize(
    "block", ["place div 3", "place div 40", "if(key = 0, place div 7, null)"]
)
def test_block_windows_match_native_windows(spark, block):
    rng = random.Random(1)
    rows = [
        (
            rng.choice([0, 0, 1, 2]),
            position,
            rng.randint(0, 9),
            rng.choice([None] * 9 + [position]),
        )
        for position in range(400)
    ]
    df = make_df(
        spark, "key int, place int, value bigint, rare int", [*rows, (3, 5, 1, None)]
    )
    value_col = col("value")
    sparse_col = col("rare")
    actual_df = ordered.apply_block_windows(
        df.withColumn(ordered.BLOCK_COLUMN, expr(block)),
        ["key"],
        ["place"],
        last_rare=ordered.previous_value(sparse_col),
        next_value=ordered.following(value_col),
        so_far=ordered.running_total(value_col),
        total=ordered.group_total(value_col),
        last_five=ordered.preceding_values(value_col, 5),
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = df.withColumns(
        {
            "last_rare": last(sparse_col, True).over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_value": lead(value_col).over(window),
            "so_far": F.sum(value_col).over(window),
            "total": F.sum(value_col).over(Window.partitionBy("key")),
            "last_five": collect_list(value_col).over(window.rowsBetween(-5, -1)),
        }
    )
    assert bag(actual_df.select(*expected_df.columns)) == bag(expected_df)


def test_position_blocks_are_bounded_in_count_and_size(spark):
    blocks_df = ordered.with_position_blocks(spark.range(-5, 1_000_000), "id")
    num_blocks, max_size = (
        blocks_df.groupBy(ordered.BLOCK_COLUMN)
        .count()
        .agg(F.count("*"), F.max("count"))
        .first()
    )
    assert num_blocks < 200 and max_size < 20_000


def test_time_blocks_split_only_hot_keys(spark):
    df = spark.range(30_000).select(
        expr("if(id % 3 = 0, 0, id)").alias("key"),
        expr("timestamp_ntz '2026-01-01' + interval 1 microsecond * id").alias("time"),
    )
    blocks_df = ordered.with_time_blocks(df, ["key"], "time")
    assert (
        blocks_df.groupBy("key", ordered.BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 500
    )
    assert blocks_df.filter(col(ordered.BLOCK_COLUMN).isNull()).count() == 20_000


def test_time_blocks_split_tied_timestamps_and_preserve_order(spark, any_cluster_size):
    df = spark.range(30_000).selectExpr(
        "id",
        "0 AS key",
        "timestamp_ntz '2026-01-01' + interval 1 second * if(id % 2 = 0, 15000, id) AS time",
    )
    blocks_df = ordered.with_time_blocks(df, ["key"], "time", xxhash64("id"))
    block_stats = (
        blocks_df.groupBy(ordered.BLOCK_COLUMN)
        .agg(F.min("time"), F.max("time"), F.count("*"))
        .collect()
    )
    timestamps = [ts for _, *bounds, _ in sorted(block_stats) for ts in bounds]
    assert (
        timestamps == sorted(timestamps)
        and max(size for *_, size in block_stats) < 1_000
    )


@pytest.mark.parametrize(("query", "tables"), [(run_summary, 1), (asof_reconcile, 2)])
def test_block_window_queries_scan_each_table_once(spark, odd_dir, query, tables):
    result_df = query(spark, odd_dir)
    result_df.collect()
    assert (
        plan_of(result_df).partition("Initial Plan")[0].count("Scan parquet") == tables
    )


@pytest.mark.parametrize("hot_share", [0, 0.4])
def test_asof_join_selects_latest_version_at_or_before_each_row(spark, hot_share):
    rng = random.Random(2)

    def generate_events(count):
        return [
            (
                event_id,
                0 if rng.random() < hot_share else rng.choice([None, *range(300)]),
                datetime(2026, 1, 1)
                + timedelta(hours=rng.choice([70, rng.randint(0, 150)])),
            )
            for event_id in range(count)
        ]

    def get_version_as_of(key, as_of):
        candidates = [
            (ts, version_id)
            for version_id, version_key, ts in versions
            if version_key == key and ts <= as_of
        ]
        return max(candidates)[1] if candidates and key is not None else None

    rows = generate_events(900)
    versions = generate_events(400)
    schema = "no int, key int, time timestamp_ntz"
    input_dfs = make_df(spark, schema, rows), make_df(spark, schema, versions)
    joined_df = asof_join(*input_dfs, "key", "time", tie_break="no", alias="v")
    assert bag(joined_df.select("no", "v.no")) == bag(
        (row_id, get_version_as_of(key, ts)) for row_id, key, ts in rows
    )
