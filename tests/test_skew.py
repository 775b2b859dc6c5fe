"""Tests that salted and lookup joins match a regular join while spreading hot keys across partitions."""

import pytest
from pyspark.sql.functions import col, expr, rpad, spark_partition_id

from rollbook.operators.skew import Salting, find_hot_keys, join_lookup, salted_join
from rollbook.session import temporary_settings
from tests.support.frames import bag, make_df, plan_of

NO_BROADCAST_NO_AQE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame of 90,000 rows, a third of which have key 0."""
    return spark.range(90_000).withColumn("key", expr("if(id % 3 = 0, 0, id)"))


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    left_keys = [1] * 60 + [2] * 2 + [3] * 40 + [None] * 30 + list(range(10, 60))
    right_keys = [1] * 30 + [2] * 50 + [None] * 20 + list(range(40, 90))
    left_df = make_df(
        spark, "a int, key bigint", [(i // 2, key) for i, key in enumerate(left_keys)]
    )
    right_df = make_df(spark, "b int, key bigint", list(enumerate(right_keys)))
    assert bag(salted_join(left_df, right_df, ["key"], how)) == bag(
        left_df.join(right_df, "key", how)
    )


def test_only_hot_keys_are_salted(spark, skewed, any_cluster_size):
    assert len(find_hot_keys(skewed, ["key"]).slices) == 1
    assert not find_hot_keys(skewed, ["id"])
    assert not find_hot_keys(skewed.limit(0), ["key"])


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_salted_join_spreads_hot_key_across_partitions(spark, skewed, hot_side):
    input_dfs = [skewed, spark.range(90_000).toDF("key")][
        :: 1 if hot_side == "left" else -1
    ]
    with temporary_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert largest_partition_fraction(input_dfs[0].join(input_dfs[1], "key")) > 0.4
        assert largest_partition_fraction(salted_join(*input_dfs, ["key"])) < 0.2


def test_salting_can_be_precomputed(skewed):
    salting = Salting.measure(skewed, skewed.select(col("id").alias("key")), ["key"])
    assert salting.left and not salting.right


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(ValueError, match="different types"):
        salted_join(
            make_df(spark, "key int", []), make_df(spark, "key bigint", []), ["key"]
        )


def test_lookup_broadcast_depends_on_byte_size_not_row_count(spark, skewed):
    def make_lookup_df(text_bytes):
        return (
            spark.range(100)
            .toDF("key")
            .withColumn("text", rpad("key", text_bytes, "x"))
        )

    with temporary_settings(spark, NO_BROADCAST_NO_AQE_CONF):
        assert "BroadcastHashJoin" in plan_of(
            join_lookup(skewed, make_lookup_df(10), ["key"])
        )
        assert "Broadcast" not in plan_of(
            join_lookup(skewed, make_lookup_df(1_000_000), ["key"])
        )
