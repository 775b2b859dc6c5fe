"""Standardize free-text place names to codes and canonical spellings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, struct, when

from rollbook.functions.text import normalize_text
from rollbook.operators.near_matches import edit_distance_join
from rollbook.operators.skew import join_lookup
from rollbook.workspace import materialize

UNKNOWN_COUNTRY = "ZZ"


def with_country_code(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add `country_code` by looking up the normalized `country`; null if there is no match."""
    normalized = df.withColumn("spelling", normalize_text(col("country")))
    return join_lookup(normalized, country_codes, ["spelling"]).drop("spelling")


def standardize_countries(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Add `country_code`, defaulting to `ZZ` when unmatched, and a `matched` flag."""
    return (
        with_country_code(df, country_codes)
        .withColumn("matched", col("country_code").isNotNull())
        .fillna(UNKNOWN_COUNTRY, ["country_code"])
    )


def count_spellings(df: DataFrame, column_name: str) -> DataFrame:
    """Return the `row_count` for each normalized, non-empty `spelling` in a column."""
    return (
        df.groupBy(normalize_text(col(column_name)).alias("spelling"))
        .agg(count("*").alias("row_count"))
        .filter(col("spelling") != "")
    )


def build_spelling_map(
    df: DataFrame, column_name: str, min_ratio: int = 10
) -> DataFrame:
    """Build a lookup table that maps each spelling in a column to its likely canonical form.

    The canonical form is the most frequent spelling at edit distance 1 with at least `min_ratio`
    times as many rows. A spelling with no such candidate maps to itself.
    """
    spellings = materialize(count_spellings(df, column_name))
    frequent = spellings.filter(col("row_count") >= min_ratio).toDF(
        "candidate", "candidate_rows"
    )
    best_candidate = F.min(struct(-col("candidate_rows"), "candidate"))["candidate"]
    corrections = (
        edit_distance_join(spellings, frequent, "spelling", "candidate", max_edits=1)
        .filter(col("distance") == 1)
        .filter(col("candidate_rows") >= min_ratio * col("row_count"))
        .groupBy("spelling")
        .agg(best_candidate.alias("repaired"))
    )
    return spellings.join(corrections, "spelling", "left").select(
        "spelling",
        "row_count",
        coalesce("repaired", "spelling").alias("standard_spelling"),
    )


def find_unlisted_countries(df: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Return country spellings missing from the lookup, with row counts and a `suggested_code`.

    A code is suggested only if all fuzzy matches agree on it. The edit distance limit depends on
    the candidate's length: two for six or more characters, one for four or five. Shorter candidates
    are excluded because all two-letter codes are within two edits of each other.
    """
    unlisted = materialize(
        count_spellings(df, "country").join(country_codes, "spelling", "anti")
    )
    candidates = country_codes.select(
        col("spelling").alias("candidate"), "country_code"
    )
    unique_code = when(
        F.min("country_code") == F.max("country_code"), F.min("country_code")
    )
    suggestions = (
        edit_distance_join(unlisted, candidates, "spelling", "candidate", max_edits=2)
        .filter(2 * (col("distance") + 1) <= length("candidate"))
        .groupBy("spelling")
        .agg(unique_code.alias("suggested_code"))
    )
    return unlisted.join(suggestions, "spelling", "left")
