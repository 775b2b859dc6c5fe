"""Predict a user's country from their city, training on users whose country is known.

The model is a lookup table of the most likely country code per city, so it grows with the number
of cities and is applied with a join. Each city's counts are smoothed towards the global country
distribution. This breaks ties, lowers confidence for a city seen once, and handles unseen cities.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from rollbook.functions.text import normalize_text, null_if_blank
from rollbook.operators.latest import RECENCY_ORDER, get_latest_rows
from rollbook.operators.skew import join_lookup
from rollbook.quality.spellings import with_country_code
from rollbook.sources.tables import drop_null_ids
from rollbook.workspace import materialize

# Weight of the global prior as a pseudo-count of users. Below 1 it never overrides a city's
# majority.
PRIOR_USERS = 0.5


def get_user_cities_and_codes(
    csv: DataFrame, sheet: DataFrame, country_codes: DataFrame
) -> DataFrame:
    """Return each CSV user's latest normalized `city` and the `known_code` of their latest country.

    `known_code` is only set if that country is listed in `country_codes`.
    """

    def get_latest_values(records: DataFrame, column: str) -> DataFrame:
        rows = drop_null_ids(records).select("user_id", *RECENCY_ORDER, column)
        return get_latest_rows(rows, ["user_id"]).drop(*RECENCY_ORDER)

    users = get_latest_values(csv, "city").join(
        get_latest_values(sheet, "country"), "user_id", "left"
    )
    return with_country_code(users, country_codes).select(
        "user_id",
        normalize_text(null_if_blank(col("city"))).alias("city"),
        col("country_code").alias("known_code"),
    )


def train_country_model(users: DataFrame) -> DataFrame:
    """Return `(city, predicted_code, confidence)`; the null-city row covers unseen cities."""
    counts = materialize(
        users.groupBy("city", "known_code").agg(count("*").alias("users"))
    )
    total_users = counts.agg(F.sum("users")).scalar()
    code_totals = counts.groupBy("known_code").agg(F.sum("users").alias("code_users"))
    priors = materialize(
        code_totals.withColumn("share", col("code_users") / total_users)
    )

    observed = join_lookup(
        counts.filter(col("city").isNotNull()), priors, ["known_code"]
    )
    fallback = priors.withColumn("users", lit(0))
    smoothed_count = col("users") + PRIOR_USERS * col("share")
    return (
        observed.unionByName(fallback, allowMissingColumns=True)
        .groupBy("city")
        .agg(
            F.min(struct(-smoothed_count, "known_code"))["known_code"].alias(
                "predicted_code"
            ),
            (F.max(smoothed_count) / (F.sum("users") + PRIOR_USERS)).alias(
                "confidence"
            ),
        )
    )


def predict_countries(users: DataFrame, model: DataFrame) -> DataFrame:
    """Add `predicted_code` and `confidence` from a stored model, or nulls if the model is empty."""
    has_city = col("city").isNotNull()
    predicted = join_lookup(users, model.filter(has_city), ["city"])
    fallback = model.filter(~has_city).drop("city").first()
    return predicted if fallback is None else predicted.fillna(fallback.asDict())
