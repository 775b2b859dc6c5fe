"""Tests for temporary storage and caching of intermediate results."""

from types import SimpleNamespace

import pytest

from rollbook.session import temporary_settings
from rollbook.workspace import (
    CHECKPOINT_SETTING,
    cached,
    new_temp_path,
    get_shared_folder,
)


def mock_cluster_session(conf):
    """Return a mock SparkSession for a cluster with remote executors."""
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_temp_paths_are_unique_and_under_shared_folder():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs://shared/work/"})
    first = new_temp_path(session, "x")
    second = new_temp_path(session, "x")
    assert first != second and first.startswith("hdfs://shared/work/rollbook/x-")


def test_cluster_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_cluster_session({}))


def test_cache_is_released_and_config_restored_after_failure(spark):
    df = spark.range(3)
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    with pytest.raises(KeyError), cached(df), temporary_settings(
        spark, {conf_key: "3", "x": "y"}
    ):
        raise KeyError
    assert not df.is_cached
    assert (spark.conf.get(conf_key), spark.conf.get("x", None)) == (
        original_value,
        None,
    )
