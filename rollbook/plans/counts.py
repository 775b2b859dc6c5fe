"""FINAL row counts computed from per-user aggregates, without running the row-level join."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from rollbook.clock import RunClock
from rollbook.functions.codes import gender_code
from rollbook.functions.dates import date_literal, format_timestamp, parse_date
from rollbook.functions.rules import first_matching_condition
from rollbook.plans.final import cleanse_source
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.sources.tables import SOURCE_NAMES, is_from_source


def count_qualifying_pairs(is_adult: Column) -> Column:
    """Return an aggregate that counts the FINAL rows produced by one user's unioned records.

    A CSV record with a qualifying dob matches every sheet record; one with a null dob matches only
    the sheet records that qualify.
    """
    is_csv = is_from_source("csv")
    is_sheet = is_from_source("sheet")
    csv_dob_pairs = count_if(is_csv & is_adult) * count_if(is_sheet)
    sheet_dob_pairs = count_if(is_csv & col("dob").isNull()) * count_if(
        is_sheet & is_adult
    )
    return csv_dob_pairs + sheet_dob_pairs


def predict_layer_counts(
    records: DataFrame, clock: RunClock, rules: LayerRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the expected `row_count` of each `layer` in one pass over the unioned sources."""
    pair_count = count_qualifying_pairs(col("is_adult"))
    is_joinable = lit(rules.match_null_keys) | col("user_id").isNotNull()
    is_adult = clock.is_older_than(
        parse_date(col("dob"), rules.date_forms), rules.age_limit
    )
    return (
        records.withColumn("is_adult", is_adult)
        .groupBy("user_id")
        .agg(count("*").alias("RAW"), when(is_joinable, pair_count).alias("FINAL"))
        .agg(
            *[coalesce(F.sum(layer), lit(0)).alias(layer) for layer in ("RAW", "FINAL")]
        )
        .unpivot([], ["RAW", "FINAL"], "layer", "row_count")
    )


def predict_final_counts(
    records: DataFrame,
    clocks: Mapping[str, RunClock],
    rules: LayerRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute FINAL's row count for each named clock in one pass over the unioned sources."""
    user_counts = (
        records.filter(lit(rules.match_null_keys) | col("user_id").isNotNull())
        .withColumn("birth_date", parse_date(col("dob"), rules.date_forms))
        .groupBy("user_id")
        .agg(
            array(
                *[
                    count_qualifying_pairs(
                        clock.is_older_than(col("birth_date"), rules.age_limit)
                    )
                    for clock in clocks.values()
                ]
            ).alias("pairs")
        )
    )
    clock_results = [
        struct(
            lit(name).alias("clock_name"),
            clock.load_timestamp.alias("load_timestamp"),
            format_timestamp(clock.load_timestamp).alias("load_text"),
            date_literal(clock.processing_date).alias("processing_date"),
            coalesce(F.sum(col("pairs")[index]), lit(0)).alias("final_rows"),
        )
        for index, (name, clock) in enumerate(clocks.items())
    ]
    return user_counts.agg(array(*clock_results).alias("outcomes")).select(
        inline("outcomes")
    )


def count_final_pairs(
    csv_df: DataFrame,
    sheet_df: DataFrame,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
) -> DataFrame:
    """Count FINAL rows by gender and age, along with the rows a null-safe join would add.

    A CSV record takes its gender, age, both or neither from the matching sheet record. Each user's
    sheet records are therefore counted in a cube over gender and age, and each group of CSV records
    joins only to the grouping set it needs. Even the null id then yields only a few rows per age.
    """

    def select_dimensions(df: DataFrame) -> DataFrame:
        age = clock.age(col("birth_date"))
        return df.withColumn(
            "birth_date", parse_date(col("dob"), rules.date_forms)
        ).select(
            col("user_id").isNotNull().alias("is_keyed"),
            coalesce("user_id", lit(0)).alias("user"),
            col("gender").isNotNull().alias("has_gender"),
            col("dob").isNotNull().alias("has_dob"),
            gender_code(col("gender"), rules.gender_codes).alias("gender"),
            when(age > rules.age_limit, age).alias("age"),
        )

    join_keys = ["is_keyed", "user", "has_gender", "has_dob"]
    csv_counts = (
        select_dimensions(csv_df)
        .groupBy(*join_keys, "gender", "age")
        .agg(count("*").alias("own_rows"))
    )
    user_keys = ["is_keyed", "user"]
    grouping_sets = [
        user_keys,
        [*user_keys, "gender"],
        [*user_keys, "age"],
        [*user_keys, "gender", "age"],
    ]
    sheet_counts = (
        select_dimensions(sheet_df)
        .groupingSets(grouping_sets, *grouping_sets[-1])
        .agg(
            (grouping("gender") == 1).alias("has_gender"),
            (grouping("age") == 1).alias("has_dob"),
            count("*").alias("partner_rows"),
        )
        .withColumnsRenamed({"gender": "partner_gender", "age": "partner_age"})
    )
    pair_count = col("own_rows") * col("partner_rows")
    return (
        csv_counts.join(sheet_counts, join_keys)
        .groupBy(
            coalesce("partner_gender", "gender").alias("gender"),
            coalesce("partner_age", "age").alias("age"),
        )
        .agg(
            F.sum(when(col("is_keyed"), pair_count).otherwise(0)).alias("keyed_rows"),
            F.sum(when(col("is_keyed"), 0).otherwise(pair_count)).alias(
                "null_key_rows"
            ),
        )
        .filter(col("age").isNotNull())
    )


def count_field_sources(
    csv_df: DataFrame,
    sheet_df: DataFrame,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
) -> DataFrame:
    """Count FINAL rows by the source (`csv`, `sheet` or `neither`) of their name, gender and dob.

    Each user's records are pre-aggregated into at most twelve groups per side before the join.
    """
    fields = ("name", "gender", "dob")

    def pre_aggregate(df: DataFrame, side: str) -> DataFrame:
        is_adult = clock.is_older_than(col("dob"), rules.age_limit)
        return (
            cleanse_source(df, fields, rules)
            .groupBy(
                "user_id",
                is_adult.alias(f"{side}_adult"),
                *[col(name).isNotNull().alias(f"{side}_{name}") for name in fields],
            )
            .agg(count("*").alias(f"{side}_rows"))
        )

    field_sources = {
        name: first_matching_condition(
            {side: col(f"{side}_{name}") for side in SOURCE_NAMES}, "neither"
        )
        for name in fields
    }
    return (
        pre_aggregate(csv_df, "csv")
        .join(pre_aggregate(sheet_df, "sheet"), "user_id")
        .filter(coalesce("csv_adult", "sheet_adult"))
        .withColumns({**field_sources, "pairs": col("csv_rows") * col("sheet_rows")})
        .unpivot("pairs", fields, "field_name", "supplied_by")
        .groupBy("field_name", "supplied_by")
        .agg(F.sum("pairs").alias("final_rows"))
    )
