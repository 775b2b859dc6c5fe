"""Deterministic record linkage by similar name and equal birth date, or by shared email address."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    regexp_substr,
    struct,
    when,
)

from rollbook.functions.dates import parse_date
from rollbook.functions.text import normalize_text
from rollbook.operators.columns import with_columns_no_pushdown
from rollbook.operators.components import connected_components
from rollbook.operators.near_matches import edit_distance_join
from rollbook.operators.skew import Lookup, join_lookup, materialize_with_size
from rollbook.sources.tables import drop_null_ids
from rollbook.workspace import materialize

_PERSON_KEY = ["birth_date", "spelling"]
_CANDIDATE_KEY = ["birth_date", "candidate"]


def propose_ids(csv: DataFrame, sheet: DataFrame, max_edits: int = 2) -> DataFrame:
    """Match CSV records with no id to the workbook user with the same birth date and closest name.

    `tied_users` counts the users at the minimum edit distance; the smallest id is proposed.
    Matching runs on distinct names, so duplicate records and placeholder names or dates do not
    cause join fan-out.
    """
    unidentified = _filter_with_name_and_birth_date(csv.filter(col("user_id").isNull()))
    unidentified = materialize_with_size(unidentified.select("row_id", *_PERSON_KEY))
    known_users = _filter_with_name_and_birth_date(
        drop_null_ids(sheet)
    ).withColumnRenamed("spelling", "candidate")
    birth_dates = unidentified.select("birth_date").distinct()
    known_users = Lookup.plan(known_users, unidentified, ["birth_date"]).join(
        known_users, birth_dates, "left_semi"
    )
    candidates = materialize_with_size(
        _group_users_by_candidate_name(
            materialize_with_size(
                known_users.select(*_CANDIDATE_KEY, "user_id").distinct()
            )
        )
    )
    name_matches = edit_distance_join(
        unidentified.select(*_PERSON_KEY).distinct(),
        candidates.select(*_CANDIDATE_KEY).distinct(),
        "spelling",
        "candidate",
        max_edits,
        keys=["birth_date"],
    )
    distance = col("distance")
    users_by_distance = array(
        *[
            F.sum(when(distance == edits, col("users")))
            for edits in range(max_edits + 1)
        ]
    )
    proposals = (
        join_lookup(name_matches, candidates, _CANDIDATE_KEY, "inner")
        .select(*_PERSON_KEY, distance, "user_id", "users")
        .distinct()
        .groupBy(*_PERSON_KEY)
        .agg(
            F.min(struct(distance, "user_id"))["user_id"].alias("user_id"),
            F.min(distance).alias("edit_distance"),
            users_by_distance[F.min(distance)].alias("tied_users"),
        )
    )
    # Each record has at most one proposal, so `unidentified` bounds the size of `proposals`.
    person_lookup = Lookup.plan(unidentified, unidentified, _PERSON_KEY)
    return person_lookup.join(unidentified, proposals, "inner").select(
        "row_id", "user_id", "edit_distance", "tied_users"
    )


def cluster_by_email(accounts: DataFrame, max_users_per_email: int = 20) -> DataFrame:
    """Cluster the ids in `(user_id, email)` rows that share an email, directly or transitively.

    An email that is malformed or used by more than `max_users_per_email` ids is treated as a
    placeholder and creates no links. Each cluster is identified by its smallest user id.
    """
    email = normalize_text(col("email"))
    user_emails = materialize(
        drop_null_ids(accounts)
        .select(
            "user_id", regexp_substr(email, lit(r"\A[^@]+@[^@]+\z")).alias("address")
        )
        .distinct()
    )
    valid_emails = user_emails.filter(col("address").isNotNull())
    shared_emails = (
        valid_emails.groupBy("address")
        .agg(count("*").alias("sharers"), F.min("user_id").alias("a"))
        .filter(col("sharers").between(2, max_users_per_email))
    )
    edges = (
        join_lookup(
            valid_emails, materialize_with_size(shared_emails), ["address"], "inner"
        )
        .select("a", col("user_id").alias("b"))
        .filter(col("a") != col("b"))
    )
    clusters = connected_components(edges).withColumnRenamed("node", "user_id")
    return (
        user_emails.select("user_id")
        .distinct()
        .join(clusters, "user_id", "left")
        .select(
            "user_id",
            coalesce("component", "user_id").alias("cluster_id"),
            coalesce("size", lit(1)).alias("cluster_size"),
        )
    )


def _group_users_by_candidate_name(user_names: DataFrame) -> DataFrame:
    """Aggregate users by birth date and `candidate` name into a `users` count and the smallest id.

    Users with only that name for the date collapse into one row, which limits skew from
    placeholder names. A user with several names gets a separate row for each, so that they can be
    deduplicated when counting ties.
    """
    user_key = ["birth_date", "user_id"]
    name_flags = user_names.groupBy(*user_key).agg(
        (F.min("candidate") < F.max("candidate")).alias("has_several")
    )
    return (
        Lookup.plan(user_names, user_names, user_key)
        .join(user_names, name_flags)
        .groupBy(*_CANDIDATE_KEY, when(col("has_several"), col("user_id")))
        .agg(F.min("user_id").alias("user_id"), count("*").alias("users"))
        .select(*_CANDIDATE_KEY, "user_id", "users")
    )


def _filter_with_name_and_birth_date(records: DataFrame) -> DataFrame:
    parsed = with_columns_no_pushdown(
        records, birth_date=parse_date(col("dob")), spelling=normalize_text(col("name"))
    )
    return parsed.filter(col("birth_date").isNotNull() & (col("spelling") != ""))
