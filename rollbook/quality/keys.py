"""Diagnostics for the `user_id` join key, computed without materializing the joined pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from rollbook.clock import RunClock
from rollbook.functions.dates import parse_date
from rollbook.functions.rules import first_matching_condition
from rollbook.operators.skew import Salting, salted_join
from rollbook.plans.counts import count_qualifying_pairs
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.schemas import USER_FIELDS
from rollbook.sources.tables import is_from_source, union_sources, drop_null_ids


def find_duplicate_ids(records: DataFrame) -> DataFrame:
    """Return ids duplicated within a source, with their row, delivery and variant counts."""
    return (
        drop_null_ids(records)
        .groupBy("source", "user_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("delivery_id").alias("delivery_count"),
            count_distinct(struct(*USER_FIELDS)).alias("variant_count"),
        )
        .filter(col("row_count") > 1)
    )


def predict_fanout(records: DataFrame) -> DataFrame:
    """Count users and join output rows for each combination of per-source row counts."""
    return (
        drop_null_ids(records)
        .groupBy("user_id")
        .agg(
            count_if(is_from_source("csv")).alias("csv_rows"),
            count_if(is_from_source("sheet")).alias("sheet_rows"),
        )
        .groupBy("csv_rows", "sheet_rows")
        .agg(count("*").alias("user_count"), F.min("user_id").alias("least_user_id"))
        .withColumn(
            "joined_rows", col("user_count") * col("csv_rows") * col("sheet_rows")
        )
    )


def find_unmatched_records(csv: DataFrame, sheet: DataFrame) -> DataFrame:
    """Return records dropped by the inner join, with a `reason` of `no_id` or `no_partner`."""
    csv, sheet = (source.select("row_id", "user_id", "name") for source in (csv, sheet))
    skew = Salting.measure(drop_null_ids(csv), drop_null_ids(sheet), ["user_id"])

    def anti_join(df: DataFrame, other_df: DataFrame, salting: Salting) -> DataFrame:
        other_ids = drop_null_ids(other_df).select("user_id").distinct()
        unmatched = salted_join(
            drop_null_ids(df), other_ids, ["user_id"], "left_anti", salting
        )
        return df.filter(col("user_id").isNull()).unionByName(unmatched)

    return union_sources(
        anti_join(csv, sheet, Salting(skew.left)),
        anti_join(sheet, csv, Salting(skew.right)),
    ).withColumn(
        "reason", when(col("user_id").isNull(), "no_id").otherwise("no_partner")
    )


def explain_final(
    records: DataFrame, clock: RunClock, rules: LayerRules = DEFAULT_RULES
) -> DataFrame:
    """Return each user's pair count, FINAL row count and reason for inclusion or exclusion.

    `hidden_dob` marks users whose valid workbook birth date is overridden by an invalid CSV value.
    """
    is_csv = is_from_source("csv")
    is_sheet = is_from_source("sheet")
    birth_date = col("birth_date")
    final_rows = count_qualifying_pairs(
        clock.is_older_than(birth_date, rules.age_limit)
    )
    outcome = first_matching_condition(
        {
            "csv_only": count_if(is_sheet) == 0,
            "sheet_only": count_if(is_csv) == 0,
            "kept": final_rows > 0,
            "under_age": count_qualifying_pairs(birth_date.isNotNull()) > 0,
            "hidden_dob": count_if(is_sheet & birth_date.isNotNull()) > 0,
        },
        otherwise="no_dob",
    )
    return (
        drop_null_ids(records)
        .withColumn("birth_date", parse_date(col("dob"), rules.date_forms))
        .groupBy("user_id")
        .agg(
            (count_if(is_csv) * count_if(is_sheet)).alias("pair_count"),
            final_rows.alias("final_rows"),
            outcome.alias("outcome"),
        )
    )
