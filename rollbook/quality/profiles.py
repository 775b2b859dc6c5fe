"""Data profiling for the sources' text columns.

Each report first counts rows per distinct value. Partial aggregation before the shuffle prevents
skew from hot values, and later trimming and parsing run once per value instead of once per row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    length,
    lit,
    map_from_entries,
    struct,
    when,
)

from rollbook.functions.codes import gender_code
from rollbook.functions.dates import parse_date
from rollbook.functions.text import normalize_text, text_shape, trim_space


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the null, blank and distinct counts, maximum length and mode of each text column."""
    value, count = col("value"), col("count")
    unpivoted = df.unpivot([], list(columns), "column_name", "value")
    # Add a zero-count row per column so every column is reported even if the input is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))), lit(None).cast("string"), lit(0)
    )
    most_frequent = F.min(
        when(value.isNotNull(), struct((-count).alias("rank"), value))
    )
    return (
        unpivoted.groupBy("column_name", "value")
        .count()
        .union(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(when(value.isNull(), count).otherwise(0)).alias("null_count"),
            F.sum(when(trim_space(value) == "", count).otherwise(0)).alias(
                "blank_count"
            ),
            F.count(value).alias("distinct_count"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(-most_frequent["rank"], lit(0)).alias("top_count"),
        )
    )


def count_gender_spellings(records: DataFrame) -> DataFrame:
    """Count normalized gender spellings per source, with their mapped code and share of rows."""
    counts = records.groupBy("source", "gender").count()
    totals = counts.groupBy("source").agg(F.sum("count").alias("source_rows"))
    totals_map = totals.agg(
        map_from_entries(collect_list(struct(*totals.columns)))
    ).scalar()
    spelling = coalesce(normalize_text(col("gender")), lit(""))
    return (
        counts.groupBy("source", spelling.alias("spelling"))
        .agg(F.sum("count").alias("row_count"))
        .select(
            "source",
            "spelling",
            gender_code(col("spelling")).alias("gender_code"),
            "row_count",
            (col("row_count") / totals_map[col("source")]).alias("row_share"),
        )
    )


def count_dob_shapes(records: DataFrame) -> DataFrame:
    """Count birth date format patterns per source, with valid row counts and year ranges."""
    dob, year = col("dob"), col("year")
    return (
        records.filter(dob.isNotNull())
        .groupBy("source", "dob")
        .count()
        .withColumns({"shape": text_shape(dob), "year": F.year(parse_date(dob))})
        .groupBy("source", "shape")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(year.isNotNull(), col("count")).otherwise(0)).alias(
                "valid_rows"
            ),
            F.min(year).alias("earliest_year"),
            F.max(year).alias("latest_year"),
        )
    )
