"""Per-load audits of the stored RAW and FINAL tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    unix_date,
    when,
)

from rollbook.functions.codes import OTHER_GENDER
from rollbook.functions.dates import age_in_years, parse_stored_date
from rollbook.functions.rules import all_matching_conditions, first_matching_condition
from rollbook.operators.columns import with_columns_no_pushdown
from rollbook.operators.ordered import (
    BLOCK_COLUMN,
    apply_block_windows,
    previous_value,
    with_time_blocks,
)
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.sources.tables import drop_null_ids
from rollbook.workspace import materialize

LOAD_KEY = "load_timestamp"


def reconcile_loads(raw: DataFrame, final: DataFrame) -> DataFrame:
    """Return the RAW and FINAL row counts and a reconciliation status for each load.

    A FINAL row is an orphan if its user has fewer than two RAW rows in the same load, since a
    joined user must have a row from each source.
    """
    in_raw = col("in_raw")
    combined = raw.select(LOAD_KEY, "user_id", lit(True).alias("in_raw")).union(
        final.select(LOAD_KEY, "user_id", lit(False))
    )
    is_orphan = col("user_id").isNotNull() & (col("raw_rows") < 2)
    status = first_matching_condition(
        {
            "raw_missing": col("raw_rows") == 0,
            "final_missing": col("final_rows") == 0,
            "orphans": col("orphan_rows") > 0,
        },
        otherwise="ok",
    )
    return (
        combined.groupBy(LOAD_KEY, "user_id")
        .agg(count_if(in_raw).alias("raw_rows"), count_if(~in_raw).alias("final_rows"))
        .groupBy(LOAD_KEY)
        .agg(
            F.sum("raw_rows").alias("raw_rows"),
            F.sum("final_rows").alias("final_rows"),
            F.sum(when(is_orphan, col("final_rows")).otherwise(0)).alias("orphan_rows"),
        )
        .withColumn("status", status)
    )


def find_invalid_rows(final: DataFrame, rules: LayerRules = DEFAULT_RULES) -> DataFrame:
    """Return stored FINAL rows that violate the job's rules, with all violations in `reasons`."""
    gender = col("gender")
    age = col("age")
    birth_date = col("birth_date")
    valid_codes = sorted({*rules.gender_codes.values(), OTHER_GENDER})
    reasons = all_matching_conditions(
        {
            "no_id": col("user_id").isNull(),
            "bad_gender": gender.isNull() | ~gender.isin(valid_codes),
            "bad_dob": birth_date.isNull(),
            "not_adult": age.isNull() | (age <= rules.age_limit),
            "wrong_age": age != age_in_years(birth_date, col(LOAD_KEY).cast("date")),
        }
    )
    return (
        with_columns_no_pushdown(final, birth_date=parse_stored_date(col("dob")))
        .select("user_id", gender, "dob", age, LOAD_KEY, reasons.alias("reasons"))
        .filter(col("reasons") != "")
    )


def compute_load_churn(final: DataFrame) -> DataFrame:
    """Count total, new, returning and churned users for each load.

    Each load a user appears in is paired with that user's previous load. These transitions are
    aggregated before the join to the load sequence, so a load's users are never joined or collected.
    """
    load_ts = col(LOAD_KEY)
    earlier_load = col("earlier_load")
    user_loads = materialize(final.select(LOAD_KEY, "user_id").distinct())
    users = drop_null_ids(user_loads)
    history = with_time_blocks(users, ["user_id"], LOAD_KEY)
    transitions = (
        apply_block_windows(
            history, ["user_id"], [LOAD_KEY], earlier_load=previous_value(load_ts)
        )
        .groupBy(LOAD_KEY, "earlier_load")
        .count()
    )
    transition_stats = transitions.groupBy(LOAD_KEY).agg(
        F.sum(when(earlier_load.isNull(), col("count"))).alias("new_users"),
        F.max(struct(earlier_load, "count")).alias("shortest_step"),
    )

    user_counts = user_loads.groupBy(LOAD_KEY).agg(count("user_id").alias("user_count"))
    loads = apply_block_windows(
        user_counts.withColumns(
            {"table": lit("FINAL"), BLOCK_COLUMN: unix_date(load_ts.cast("date"))}
        ),
        ["table"],
        [LOAD_KEY],
        before=previous_value(struct(load_ts, "user_count")),
    )
    is_consecutive = col("shortest_step.earlier_load") == col("before")[LOAD_KEY]
    retained_users = when(is_consecutive, col("shortest_step.count")).otherwise(0)
    new_users = coalesce("new_users", lit(0))
    return loads.join(transition_stats, LOAD_KEY, "left").select(
        LOAD_KEY,
        "user_count",
        new_users.alias("new_users"),
        (col("user_count") - new_users - retained_users).alias("returned_users"),
        (coalesce("before.user_count", lit(0)) - retained_users).alias("lost_users"),
    )
