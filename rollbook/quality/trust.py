"""Score deliveries by birth date agreement using iterative truth discovery.

A *claim* is the birth date a delivery reports for a user. Its *belief* is the trust-weighted
fraction of that user's claims with the same date. A delivery's *trust* is the mean belief of its
claims. Trust is initialized to 1, then belief and trust are updated alternately.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    when,
    xxhash64,
)

from rollbook.functions.dates import parse_date
from rollbook.operators.columns import with_columns_no_pushdown
from rollbook.operators.skew import HotKeys, Lookup, Salting, find_hot_keys, salted_join
from rollbook.quality.gates import DELIVERY_KEYS
from rollbook.sources.tables import is_from_source, drop_null_ids
from rollbook.workspace import cached, materialize

_USER_KEYS = ["user_id"]
_USER_DATE_KEYS = ["user_id", "birth_date"]


def score_delivery_trust(records: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute each delivery's `claim_count` and `trust` from users in at least two deliveries.

    If all of a user's claims agree, each has a belief of 1 regardless of the trust scores, so the
    iterations only process the small fraction of disputed claims. These are partitioned by user
    once. To limit skew, hot users are further split by date, and hot dates by delivery.
    """
    claims = materialize(_find_overlapping_claims(records))
    deliveries = materialize(
        claims.groupBy(*DELIVERY_KEYS).agg(
            count("*").alias("claim_count"),
            count_if(~col("disputed")).cast("double").alias("belief"),
        )
    )
    trust = deliveries.select(*DELIVERY_KEYS, "claim_count", lit(1.0).alias("trust"))
    disputed = claims.filter("disputed").drop("disputed")
    hot_users = find_hot_keys(disputed, _USER_KEYS)
    hot_dates = find_hot_keys(disputed, _USER_DATE_KEYS)
    partition_key = xxhash64(
        "user_id",
        when(hot_users.contains(_USER_KEYS), col("birth_date")),
        when(
            hot_users.contains(_USER_KEYS) & hot_dates.contains(_USER_DATE_KEYS),
            col("delivery_id"),
        ),
    )
    trust_lookup = Lookup.plan(disputed, trust, DELIVERY_KEYS)

    num_partitions = claims.rdd.getNumPartitions() or 1
    with cached(
        disputed.withColumn("part", partition_key).repartition(num_partitions, "part")
    ) as partitioned:
        for _ in range(iterations):
            weighted = trust_lookup.join(partitioned, trust.drop("claim_count"))
            with_totals = _with_total_trust(
                weighted, weighted, _USER_DATE_KEYS, hot_dates, "date_weight"
            )
            with_totals = _with_total_trust(
                with_totals, weighted, _USER_KEYS, hot_users, "user_weight"
            )
            belief = col("date_weight") / col("user_weight")
            beliefs = with_totals.select(*DELIVERY_KEYS, belief.alias("belief"))
            trust = materialize(
                deliveries.unionByName(beliefs, allowMissingColumns=True)
                .groupBy(*DELIVERY_KEYS)
                .agg(
                    F.sum("claim_count").alias("claim_count"),
                    (F.sum("belief") / F.sum("claim_count")).alias("trust"),
                )
            )
    return trust


def _find_overlapping_claims(records: DataFrame) -> DataFrame:
    """Return claims for users in multiple deliveries, flagged `disputed` if their dates differ."""
    parsed = with_columns_no_pushdown(
        drop_null_ids(records), birth_date=parse_date(col("dob"))
    )
    claims = (
        parsed.filter(col("birth_date").isNotNull())
        .select(*DELIVERY_KEYS, *_USER_DATE_KEYS)
        .distinct()
    )

    def has_multiple_values(column: Column | str) -> Column:
        return F.min(column) != F.max(column)

    users = (
        claims.groupBy(*_USER_KEYS)
        .agg(
            (
                has_multiple_values(is_from_source("csv"))
                | has_multiple_values("delivery_id")
            ).alias("shared"),
            has_multiple_values("birth_date").alias("disputed"),
        )
        .filter("shared")
        .drop("shared")
    )
    return salted_join(
        claims,
        users,
        _USER_KEYS,
        salting=Salting(find_hot_keys(drop_null_ids(records), _USER_KEYS)),
    )


def _with_total_trust(
    df: DataFrame,
    weighted: DataFrame,
    keys: list[str],
    hot_keys: HotKeys,
    output_col: str,
) -> DataFrame:
    """Add the total trust of each group of claims as `output_col`.

    Non-skewed groups have a single `part` value and are summed with a window. Hot keys span
    partitions and are aggregated separately; there are at most `MAX_HOT_KEYS` of them, so their
    totals can be broadcast.
    """
    df = df.withColumn(
        output_col, F.sum("trust").over(Window.partitionBy("part", *keys))
    )
    if not hot_keys:
        return df
    totals = (
        weighted.filter(hot_keys.contains(keys))
        .groupBy(*keys)
        .agg(F.sum("trust").alias("total"))
    )
    joined = df.join(broadcast(totals), keys, "left")
    return joined.withColumn(output_col, coalesce("total", output_col)).drop("total")
