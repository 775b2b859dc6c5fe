"""FINAL layer: reconciled records for users who are in both sources and above the age limit.

FINAL is built from the uncleansed sources, not from RAW. Values are coalesced in source order, so
`Unknown` or an invalid date in the primary source takes precedence over a valid value in the
secondary. Records are still cleansed before the join, keeping null and invalid values distinct, so
that each string is parsed once and only the resulting codes and dates are shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_date, when

from rollbook.clock import RunClock
from rollbook.functions.codes import OTHER_GENDER, gender_code
from rollbook.functions.dates import as_date, format_stored_date
from rollbook.operators.columns import (
    with_columns_no_pushdown,
    conform_to_schema,
    lower_case_headers,
)
from rollbook.operators.latest import RECENCY_ORDER, get_latest_rows
from rollbook.operators.pairing import align_key_types, join_sources, resolve_column
from rollbook.operators.skew import Salting
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.schemas import FINAL_SCHEMA

JOIN_KEY = "user_id"
FINAL_FIELDS = ("name", "email", "gender", "dob")


def build_final(
    primary: DataFrame,
    secondary: DataFrame,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
    salting: Salting | None = None,
) -> DataFrame:
    """Build FINAL with one row per qualifying pair joined on `user_id`; duplicate ids fan out.

    The sources may have any schema, as long as both have the id and one has a name column. Hot
    keys are detected by scanning the id columns unless `salting` is given.
    """
    return final_rows(
        join_candidate_records(primary, secondary, clock, rules, salting), clock, rules
    )


def build_latest_final(
    primary: DataFrame,
    secondary: DataFrame,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
) -> DataFrame:
    """Build FINAL with one row per user, from the user's latest record in each source.

    Older records are never used as a fallback.
    """
    return final_rows(
        join_latest_records(primary, secondary, FINAL_FIELDS, rules), clock, rules
    )


def cleanse_source(
    df: DataFrame, fields: Sequence[str], rules: LayerRules
) -> DataFrame:
    """Select the join key and any `fields` present in the source, and cleanse them for the join.

    `gender` is mapped to its code and `dob` to a date or `invalid_date_sentinel`. Nulls are
    preserved in both.
    """
    df = lower_case_headers(df)
    df = df.select(*[name for name in (JOIN_KEY, *fields) if name in df.columns])
    exprs = {}
    if "gender" in df.columns:
        exprs["gender"] = gender_code(col("gender"), rules.gender_codes)
    if "dob" in df.columns:
        birth_date = as_date(col("dob"), df.schema["dob"].dataType, rules.date_forms)
        exprs["dob"] = coalesce(birth_date, invalid_date_sentinel())
    null_preserving = {
        name: when(col(name).isNotNull(), expr) for name, expr in exprs.items()
    }
    return with_columns_no_pushdown(df, **null_preserving)


def invalid_date_sentinel() -> Column:
    """Return the sentinel for an invalid dob, which is later than any valid date.

    It is non-null so that it still takes precedence when the sources are coalesced.
    """
    return make_date(lit(10_000), lit(1), lit(1))


def join_candidate_records(
    primary: DataFrame,
    secondary: DataFrame,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
    salting: Salting | None = None,
) -> DataFrame:
    """Cleanse and join the sources, dropping primary records with a non-null, ineligible dob."""
    primary, secondary = align_key_types(
        lower_case_headers(primary), lower_case_headers(secondary), JOIN_KEY
    )
    if salting is None:
        is_joinable = lit(rules.match_null_keys) | col(JOIN_KEY).isNotNull()
        salting = Salting.measure(
            primary.filter(is_joinable), secondary.filter(is_joinable), [JOIN_KEY]
        )
    primary, secondary = (
        cleanse_source(df, ("row_id", *FINAL_FIELDS), rules)
        for df in (primary, secondary)
    )
    if "dob" in primary.columns:
        primary = primary.filter(
            col("dob").isNull() | is_eligible(primary, clock, rules)
        )
    return join_sources(
        primary,
        secondary,
        JOIN_KEY,
        match_null_keys=rules.match_null_keys,
        salting=salting,
    )


def join_latest_records(
    primary: DataFrame,
    secondary: DataFrame,
    fields: Sequence[str],
    rules: LayerRules = DEFAULT_RULES,
) -> DataFrame:
    """Inner-join the cleansed `fields` of each user's latest record in each source.

    Both sides are first deduplicated to one row per user, and the join reuses that partitioning.
    """
    latest_dfs = [
        get_latest_rows(
            cleanse_source(df, (*RECENCY_ORDER, *fields), rules), [JOIN_KEY]
        )
        for df in (primary, secondary)
    ]
    return join_sources(*latest_dfs, JOIN_KEY, salting=Salting())


def final_rows(
    joined_df: DataFrame, clock: RunClock, rules: LayerRules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile the eligible joined records and conform them to the FINAL schema."""
    eligible_df = joined_df.filter(is_eligible(joined_df, clock, rules))
    return conform_to_schema(reconcile(eligible_df, clock, rules), FINAL_SCHEMA)


def resolve_gender(joined_df: DataFrame) -> Column:
    """Resolve the gender code by source precedence, defaulting to `OTHER_GENDER`."""
    return coalesce(resolve_column(joined_df, "gender"), lit(OTHER_GENDER))


def resolve_birth_date(joined_df: DataFrame) -> Column:
    """Resolve the birth date by source precedence."""
    return resolve_column(joined_df, "dob").cast("date")


def is_eligible(
    df: DataFrame, clock: RunClock, rules: LayerRules = DEFAULT_RULES
) -> Column:
    """Return whether the resolved age exceeds the age limit, or null if no source has a dob."""
    return clock.is_older_than(resolve_birth_date(df), rules.age_limit)


def reconcile(
    joined_df: DataFrame,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the resolved FINAL columns, plus those in `keep`, without filtering by age."""
    birth_date = resolve_birth_date(joined_df)
    return joined_df.select(
        JOIN_KEY,
        resolve_column(
            joined_df, "name", required=True, fall_back=rules.name_falls_back
        ).alias("name"),
        resolve_column(joined_df, "email").alias("email"),
        resolve_gender(joined_df).alias("gender"),
        format_stored_date(birth_date).alias("dob"),
        clock.age(birth_date).alias("age"),
        clock.load_timestamp.alias("load_timestamp"),
        *keep,
    )
