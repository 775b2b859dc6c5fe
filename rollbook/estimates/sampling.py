"""Deterministic stratified sampling."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from rollbook.operators.skew import join_lookup
from rollbook.workspace import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, size: int, seed: int = 0
) -> DataFrame:
    """Sample up to `size` rows per stratum, adding the stratum's row count as `stratum_rows`.

    Rows with the lowest id hashes are selected, so the sample is independent of input order and
    partitioning. Only rows below a hash threshold are shuffled and ranked. This leaves a few times
    `size` candidates per stratum, and the probability of too few is below 1 in 10^20.
    """
    counts_df = materialize(df.groupBy(*strata).agg(count("*").alias("stratum_rows")))
    row_hash = xxhash64(lit(seed), *strata, id_col)
    expected_candidates = size + 10 * math.sqrt(size) + 100
    is_candidate = row_hash / 2.0**64 + 0.5 <= expected_candidates / col("stratum_rows")
    rank = row_number().over(Window.partitionBy(*strata).orderBy(row_hash, id_col))
    return (
        join_lookup(df, counts_df, strata, "inner")
        .filter(is_candidate)
        .withColumn("_rank", rank)
        .filter(col("_rank") <= size)
        .select(*df.columns, "stratum_rows")
    )
