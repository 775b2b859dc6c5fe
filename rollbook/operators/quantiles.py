"""Exact integer quantiles, computed without collecting a group's values into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollbook.operators.ordered import (
    BLOCK_COLUMN,
    apply_block_windows,
    group_total,
    running_total,
    with_position_blocks,
)
from rollbook.workspace import materialize


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add the counts that `histogram_percentile` needs to a `(keys, value_col, rows)` histogram.

    `rows_up_to` is the group's cumulative row count up to and including this value, and
    `group_rows` is its total row count.
    """
    blocks = with_position_blocks(materialize(histogram), value_col)
    return apply_block_windows(
        blocks,
        keys,
        [value_col],
        rows_up_to=running_total(col("rows")),
        group_rows=group_total(col("rows")),
    ).drop(BLOCK_COLUMN)


def histogram_percentile(value_col: str, percent: int) -> Column:
    """Aggregate a cumulative histogram to the smallest value covering `percent`% of the rows."""
    return F.min(
        when(col("rows_up_to") * 100 >= col("group_rows") * percent, col(value_col))
    )
