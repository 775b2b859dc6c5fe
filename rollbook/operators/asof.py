"""As-of join: match each row to the record version that was current at its timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when, xxhash64

from rollbook.operators.ordered import (
    apply_block_windows,
    previous_value,
    with_time_blocks,
)


def asof_join(
    rows: DataFrame,
    versions: DataFrame,
    key: str,
    time: str,
    tie_break: str,
    alias: str,
) -> DataFrame:
    """Add the struct `alias` with the latest version of each row's key at or before its `time`.

    Ties are broken by the highest `tie_break`. The struct is null if the key is null or no version
    matches. Rows and versions are unioned into one timeline rather than joined, so the cost is
    linear even when a key is skewed on both sides. A hot key's timeline is split into blocks, as
    are its rows that share a timestamp. The timeline is profiled once and shuffled once.
    """
    payload = struct(*[name for name in versions.columns if name != key])
    versions = versions.filter(col(key).isNotNull()).select(
        key, time, payload.alias(alias)
    )
    version = col(alias)
    timeline = rows.unionByName(versions, allowMissingColumns=True).withColumns(
        {"_key": struct(key), "_is_row": version.isNull(), "_rank": version[tie_break]}
    )
    salt = when(col("_is_row"), xxhash64(*rows.columns)).otherwise(0)
    blocked_df = with_time_blocks(timeline, ["_key"], time, salt)
    return (
        apply_block_windows(
            blocked_df,
            ["_key"],
            [time, "_is_row", "_rank"],
            _current=previous_value(version),
        )
        .filter("_is_row")
        .select(*rows.columns, col("_current").alias(alias))
    )
