"""Window functions for groups that are too large for a single task.

A standard window sorts each group in one task. Here a large group is split into blocks of
consecutive rows. The window runs within each block, and the state it needs from other blocks is
computed from one summary row per block and joined back. The result matches the standard window.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    floor,
    greatest,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    size,
    sqrt,
    struct,
    try_element_at,
    when,
)

from rollbook.functions.dates import micros_between, timestamp_literal
from rollbook.operators.columns import column, with_columns_no_pushdown
from rollbook.operators.latest import latest_value
from rollbook.operators.skew import find_hot_keys_and_quantiles

# Column holding the block id within a group. It must be non-decreasing in the sort order, and is
# null for all rows of an unsplit group, which needs no summaries.
BLOCK_COLUMN = "_block"
_UNSPLIT_BLOCK_ID = -(2**63)


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function decomposed into steps that can be evaluated block by block.

    Attributes:
        within_block: Evaluates the function over the current row's block.
        contribution: Computes each row's input to its block's summary.
        summarize: Aggregates a block's contributions, given their sort key, into its summary.
        across_blocks: Computes the state carried into a block from its group's summaries.
        combine: Combines the results of `within_block` and `across_blocks`.
    """

    within_block: Callable[[WindowSpec], Column]
    contribution: Callable[[WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    across_blocks: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def previous_value(value: Column) -> BlockWindowFunction:
    """Return the last non-null value before the current row."""
    return BlockWindowFunction(
        within_block=lambda window: F.last(value, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        contribution=lambda window: value,
        summarize=latest_value,
        across_blocks=lambda last, window: F.last(last, ignorenulls=True).over(
            _preceding_frame(window)
        ),
    )


def following(value: Column) -> BlockWindowFunction:
    """Return the next row's value, like `lead`. `value` must be non-null."""
    return BlockWindowFunction(
        within_block=lambda window: lead(value).over(window),
        contribution=lambda window: value,
        summarize=min_by,
        across_blocks=lambda first, window: lead(first).over(window),
    )


def running_total(value: Column) -> BlockWindowFunction:
    """Compute the cumulative sum, including the current row. `value` must be non-null."""
    return BlockWindowFunction(
        within_block=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        contribution=lambda window: value,
        summarize=lambda contribution, order: F.sum(contribution),
        across_blocks=lambda total, window: F.sum(total).over(_preceding_frame(window)),
        combine=lambda within, carried: within + coalesce(carried, lit(0)),
    )


def group_total(value: Column) -> BlockWindowFunction:
    """Sum `value` over the current row's entire group."""

    def sum_over_partition(expr: Column, window: WindowSpec) -> Column:
        unbounded_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return F.sum(expr).over(unbounded_window)

    return BlockWindowFunction(
        within_block=lambda window: sum_over_partition(value, window),
        contribution=lambda window: value,
        summarize=lambda contribution, order: F.sum(contribution),
        across_blocks=sum_over_partition,
        combine=lambda within, carried: coalesce(carried, within),
    )


def preceding_values(value: Column, count: int) -> BlockWindowFunction:
    """Collect up to `count` values immediately before the current row. `value` must be non-null."""

    def collect_frame(expr: Column, window: WindowSpec, frame_end: int) -> Column:
        return collect_list(expr).over(
            window.rowsBetween(frame_end - count + 1, frame_end)
        )

    def take_last_values(within: Column, carried: Column) -> Column:
        values = coalesce(concat(carried, within), within)
        return F.slice(values, greatest(size(values) - count + 1, lit(1)), count)

    return BlockWindowFunction(
        within_block=lambda window: collect_frame(value, window, -1),
        contribution=lambda window: collect_frame(value, window, 0),
        summarize=max_by,
        across_blocks=lambda tails, window: flatten(collect_frame(tails, window, -1)),
        combine=take_last_values,
    )


def apply_block_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **window_funcs: BlockWindowFunction,
) -> DataFrame:
    """Add one column per window function, partitioned by `keys` and sorted by `order`.

    `rows` must have a `BLOCK_COLUMN`, non-null keys and a sort order without ties. The input is
    computed and shuffled once: the summaries and the result reuse the same shuffle files.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    summary_window = Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
    carry_funcs = {f"_carried_{name}": func for name, func in window_funcs.items()}
    summary_exprs = [
        func.summarize(col(name), struct(*order)).alias(name)
        for name, func in carry_funcs.items()
    ]
    carry_exprs = {
        name: func.across_blocks(col(name), summary_window)
        for name, func in carry_funcs.items()
    }
    result_exprs = {
        name: func.combine(col(name), col(f"_carried_{name}"))
        for name, func in window_funcs.items()
    }

    # Spark reuses an exchange only if neither consumer has a filter or projection pushed into it.
    shuffle_input = rows.withColumn(
        BLOCK_COLUMN, coalesce(BLOCK_COLUMN, lit(_UNSPLIT_BLOCK_ID))
    )
    for key in keys:
        shuffle_input = shuffle_input.filter(column(key).isNotNull())
    rows = with_columns_no_pushdown(
        shuffle_input.repartition(*block_keys),
        _is_cut=col(BLOCK_COLUMN) != _UNSPLIT_BLOCK_ID,
        **{name: column(name) for name in rows.columns if name not in block_keys},
    )
    carry_df = (
        rows.filter("_is_cut")
        .withColumns(
            {
                name: func.contribution(block_window)
                for name, func in carry_funcs.items()
            }
        )
        .groupBy(*block_keys)
        .agg(*summary_exprs)
        .withColumns(carry_exprs)
    )
    return (
        rows.withColumns(
            {
                name: func.within_block(block_window)
                for name, func in window_funcs.items()
            }
        )
        .join(carry_df, block_keys, "left")
        .withColumns(result_exprs)
        .drop("_is_cut", *carry_funcs)
    )


def with_single_block(rows: DataFrame) -> DataFrame:
    """Mark every group as unsplit, for data without hot keys."""
    return rows.withColumn(BLOCK_COLUMN, lit(None).cast("int"))


def with_position_blocks(rows: DataFrame, position_col: str) -> DataFrame:
    """Split groups into blocks by a sequential position, such as a line number.

    Block size grows with the square root of the position. Both the size and the number of blocks
    then scale with the square root of the group size, with no need to count the rows first.
    """
    block_id = floor(sqrt(greatest(col(position_col), lit(0))) / 8)
    return rows.withColumn(BLOCK_COLUMN, coalesce(block_id, lit(0)))


def with_time_blocks(
    rows: DataFrame, keys: Sequence[str], time_col: str, salt: Column | None = None
) -> DataFrame:
    """Split hot keys into blocks at the timestamp quantiles of the whole input.

    Hot keys and quantiles are computed in a single pass. A burst of rows at one timestamp that
    spans several quantiles gets one block per quantile. If the order within a timestamp does not
    matter, `salt` distributes its rows across those blocks; a salt of 0 selects the first.
    """
    epoch_micros = micros_between(
        timestamp_literal(datetime(1970, 1, 1)), col(time_col)
    )
    hot_keys, quantiles = find_hot_keys_and_quantiles(
        rows, keys, epoch_micros.cast("double")
    )
    if not hot_keys:
        return with_single_block(rows)
    split_counts = Counter(sorted([-float("inf"), 0.0, *quantiles]))
    bucketizer = Bucketizer(
        splits=[*split_counts, float("inf")],
        inputCol="_instant",
        outputCol=BLOCK_COLUMN,
    )
    bucketizer_input = rows.withColumn(
        "_instant", when(hot_keys.contains(keys), epoch_micros.cast("double"))
    )

    block_id = col(BLOCK_COLUMN).cast("bigint")
    bursts_sql = ", ".join(
        f"{split}D, {count}" for split, count in split_counts.items() if count > 1
    )
    if bursts_sql and salt is not None:
        max_offset = max(split_counts.values())
        salt_offset = pmod(
            salt, try_element_at(F.expr(f"map({bursts_sql})"), col("_instant"))
        )
        block_id = block_id * (max_offset + 1) + coalesce(salt_offset, lit(max_offset))
    return (
        bucketizer.transform(bucketizer_input)
        .withColumn(BLOCK_COLUMN, block_id)
        .drop("_instant")
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
