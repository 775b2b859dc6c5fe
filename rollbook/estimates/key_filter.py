"""A Bloom filter stored as a table, for prefiltering a source before a join.

The filter is split into blocks of eight 64-bit words, and a key sets one bit in each word of one
block (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). A block
is a row, so the filter is built by an aggregation and probed by a join. Unlike a single bit array,
it never has to fit on one machine.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from rollbook.operators.skew import join_lookup, materialize_with_size

# About two bytes per key, giving a false positive rate of roughly 0.1%.
KEYS_PER_BLOCK = 32

# A filter with this many blocks is still small enough to broadcast.
BROADCAST_BLOCKS = 2**19

_WORDS = [f"word_{index}" for index in range(8)]


def build_key_filter(
    rows: DataFrame,
    key: str,
    max_blocks: int | None = None,
    key_count: int | None = None,
) -> DataFrame:
    """Build a Bloom filter from the non-null values of an integer column.

    Capping the size with `max_blocks` raises the false positive rate but causes no false negatives.
    Distinct keys are counted in a separate pass unless `key_count` provides an estimate.
    """
    keys_df = rows.select(key).dropna()
    if key_count is None:
        key_count = keys_df.agg(approx_count_distinct(key)).first()[0]
    required_blocks = max(math.ceil(key_count / KEYS_PER_BLOCK), 1)
    block_count = lit(min(required_blocks, max_blocks or required_blocks)).cast(
        "bigint"
    )
    return (
        keys_df.groupBy(_block(key, block_count).alias("filter_block"))
        .agg(*[bit_or(mask).alias(word) for word, mask in _key_bit_masks(key).items()])
        .withColumn("block_count", block_count)
    )


def apply_key_filter(rows: DataFrame, key: str, filter_df: DataFrame) -> DataFrame:
    """Return rows whose key is in the Bloom filter, plus false positives. Null keys are dropped."""
    first_block = filter_df.select("block_count").first()
    if first_block is None:
        return rows.limit(0)
    probe_df = rows.filter(col(key).isNotNull()).withColumn(
        "filter_block", _block(key, lit(first_block.block_count))
    )
    joined_df = join_lookup(probe_df, filter_df, ["filter_block"], "inner")
    candidates_df = joined_df.drop(filter_df["block_count"])
    for word, mask in _key_bit_masks(key).items():
        candidates_df = candidates_df.filter(col(word).bitwiseAND(mask) != 0)
    return candidates_df.select(*rows.columns)


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, key: Column, key_count: int | None = None
) -> DataFrame:
    """Return rows whose key (of any type) appears in `wanted`, plus some false positives.

    The filter is broadcast regardless of the number of keys, so `rows` is never shuffled.
    """
    digest = xxhash64(key).alias("_digest")
    digests_df = wanted.select(digest)
    filter_df = materialize_with_size(
        build_key_filter(digests_df, "_digest", BROADCAST_BLOCKS, key_count)
    )
    return apply_key_filter(rows.select("*", digest), "_digest", filter_df).drop(
        "_digest"
    )


def _block(key: str, block_count: Column) -> Column:
    return pmod(xxhash64(col(key).cast("bigint"), lit("block")), block_count)


def _key_bit_masks(key: str) -> dict[str, Column]:
    """Return a single-bit mask for each word, positioned by six bits of the key's hash."""
    digest = xxhash64(col(key).cast("bigint"), lit("bits"))

    def build_mask(word_index: int) -> Column:
        bit_position = shiftright(digest, 6 * word_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    return {word: build_mask(word_index) for word_index, word in enumerate(_WORDS)}
