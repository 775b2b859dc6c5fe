"""Reports on users who are currently eligible for FINAL or will soon become eligible."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rollbook.clock import RunClock
from rollbook.functions.dates import birthday_at_age, date_literal
from rollbook.functions.rules import first_matching_condition
from rollbook.plans.final import (
    resolve_birth_date,
    resolve_gender,
    join_latest_records,
    is_eligible,
)
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.quality.spellings import standardize_countries

SUBTOTAL_LABEL = "ALL"


def find_upcoming_eligible_users(
    csv: DataFrame,
    sheet: DataFrame,
    clock: RunClock,
    end_date: date,
    rules: LayerRules = DEFAULT_RULES,
) -> DataFrame:
    """Return users who first exceed the age limit after the processing date and by `end_date`.

    `eligible_on` is the date each user becomes eligible.
    """
    pairs = join_latest_records(csv, sheet, ["dob", "email"], rules)
    eligible_on = col("eligible_on")
    return (
        pairs.withColumn("birth_date", resolve_birth_date(pairs))
        .withColumn(
            "eligible_on", birthday_at_age(col("birth_date"), rules.age_limit + 1)
        )
        .filter(eligible_on > date_literal(clock.processing_date))
        .filter(eligible_on <= date_literal(end_date))
        .select("user_id", "email", "birth_date", eligible_on)
    )


def count_demographics(
    csv: DataFrame,
    sheet: DataFrame,
    country_codes: DataFrame,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
) -> DataFrame:
    """Count current FINAL users by country, gender and age band, with subtotals labeled `ALL`.

    Users are pre-aggregated before the country lookup join and the cube's eightfold row expansion.
    """
    pairs = join_latest_records(csv, sheet, ["gender", "dob", "country"], rules)
    users = pairs.filter(is_eligible(pairs, clock, rules)).withColumns(
        {"gender": resolve_gender(pairs), "age": clock.age(resolve_birth_date(pairs))}
    )
    age = col("age")
    bands = {
        f"{rules.age_limit + 1}-29": age < 30,
        "30-44": age < 45,
        "45-64": age < 65,
    }
    grouped = users.groupBy(
        "country", "gender", first_matching_condition(bands, "65+").alias("age_band")
    )
    totals = grouped.agg(count("*").alias("users"), F.sum(age).alias("years"))
    dimensions = ["country_code", "gender", "age_band"]
    return (
        standardize_countries(totals, country_codes)
        .cube(*dimensions)
        .agg(
            F.sum("users").alias("user_count"),
            (F.sum("years") / F.sum("users")).alias("mean_age"),
        )
        .fillna(SUBTOTAL_LABEL, dimensions)
    )
