"""Quality gates that quarantine invalid records and deliveries before a load."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from rollbook.clock import RunClock
from rollbook.functions.codes import map_gender_code
from rollbook.functions.dates import date_literal, parse_date
from rollbook.functions.rules import all_matching_conditions
from rollbook.functions.text import is_blank
from rollbook.operators.columns import with_columns_no_pushdown
from rollbook.operators.skew import join_lookup, salted_join
from rollbook.schemas import USER_FIELDS
from rollbook.sinks.table import Table
from rollbook.workspace import materialize

DELIVERY_KEYS = ["source", "delivery_id"]


@dataclass(frozen=True)
class DeliveryThresholds:
    """Maximum fraction of a delivery's rows that may lack a usable id, birth date or gender."""

    null_id_rows: Fraction = Fraction(1, 10)
    no_date_rows: Fraction = Fraction(1, 2)
    other_gender_rows: Fraction = Fraction(1, 2)


def with_rule_violations(records: DataFrame, clock: RunClock) -> DataFrame:
    """Add `reasons`, a comma-separated list of the validation rules each source record violates."""
    dob = col("dob")
    birth_date = col("_birth_date")
    reasons = all_matching_conditions(
        {
            "no_id": col("user_id").isNull(),
            "no_name": is_blank(col("name")),
            "no_dob": dob.isNull(),
            "bad_dob": dob.isNotNull() & birth_date.isNull(),
            "future_dob": birth_date > date_literal(clock.processing_date),
        }
    )
    parsed = records.withColumn("_birth_date", parse_date(dob))
    return with_columns_no_pushdown(parsed, reasons=reasons).drop("_birth_date")


def validate_records(
    records: DataFrame, valid_table: Table, quarantine_table: Table, clock: RunClock
) -> None:
    """Write valid records unchanged to `valid_table` and quarantine the rest with `reasons`."""
    validated = with_rule_violations(records, clock)
    valid_table.replace(validated.filter(col("reasons") == "").drop("reasons"))
    quarantine_table.replace(validated.filter(col("reasons") != ""))


def assess_deliveries(
    records: DataFrame, thresholds: DeliveryThresholds = DeliveryThresholds()
) -> DataFrame:
    """Return one row per delivery with its invalid value counts and a `passed` flag."""
    counts = records.groupBy(*DELIVERY_KEYS).agg(
        count("*").alias("row_count"),
        count_if(col("user_id").isNull()).alias("null_id_rows"),
        count_if(parse_date(col("dob")).isNull()).alias("no_date_rows"),
        count_if(map_gender_code(col("gender")).isNull()).alias("other_gender_rows"),
    )
    passed = lit(True)
    for metric, threshold in vars(thresholds).items():
        passed &= (
            col(metric) * threshold.denominator
            <= col("row_count") * threshold.numerator
        )
    return counts.withColumn("passed", passed)


def gate_deliveries(
    records: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
    thresholds: DeliveryThresholds = DeliveryThresholds(),
) -> DataFrame:
    """Write passing and failing deliveries to separate tables and return their assessments."""
    assessments = materialize(assess_deliveries(records, thresholds))
    failed_keys = assessments.filter(~col("passed")).select(*DELIVERY_KEYS)
    valid_table.replace(join_lookup(records, failed_keys, DELIVERY_KEYS, "left_anti"))
    quarantine_table.replace(
        join_lookup(records, failed_keys, DELIVERY_KEYS, "left_semi")
    )
    return assessments


def find_resent_deliveries(records: DataFrame) -> DataFrame:
    """Return deliveries that duplicate an earlier delivery's records, ignoring row order.

    Deliveries are compared by row count and two sums of 64-bit record hashes, which are partially
    aggregated before the shuffle. `first_delivery_id` is the earliest matching delivery.
    """
    columns = [col(name) for name in ("user_id", *USER_FIELDS)]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hashes = [xxhash64(lit(seed), *columns, *map(isnull, columns)) for seed in (1, 2)]
    deliveries = materialize(
        records.groupBy(*DELIVERY_KEYS).agg(
            count("*").alias("row_count"),
            F.min("received_at").alias("received_at"),
            array(*[F.sum(h.cast("decimal(20,0)")) for h in hashes]).alias(
                "fingerprint"
            ),
        )
    )
    content_keys = ["source", "row_count", "fingerprint"]
    first_id = min_by("delivery_id", struct("received_at", "delivery_id"))
    originals = deliveries.groupBy(*content_keys).agg(
        first_id.alias("first_delivery_id")
    )
    return (
        salted_join(deliveries, originals, content_keys, "left")
        .filter(col("delivery_id") != col("first_delivery_id"))
        .select(*DELIVERY_KEYS, "first_delivery_id", "row_count")
    )
