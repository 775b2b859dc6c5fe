"""Compare and merge each user's records from the two sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    struct,
    when,
)

from rollbook.functions.codes import OTHER_GENDER, map_gender_code
from rollbook.functions.dates import format_stored_date, parse_date
from rollbook.functions.text import normalize_text, null_if_blank
from rollbook.operators.asof import asof_join
from rollbook.operators.latest import RECENCY_ORDER, latest_value
from rollbook.operators.pairing import SUFFIXES
from rollbook.plans.final import join_latest_records, invalid_date_sentinel
from rollbook.sources.tables import is_from_source, drop_null_ids


def find_conflicts(csv_df: DataFrame, sheet_df: DataFrame) -> DataFrame:
    """Return one row per user and field where the latest records have different valid values.

    Values are normalized first, so `M` vs. `male` or a different date format is not a conflict.
    """
    normalizers = {
        "name": lambda name: nullif(normalize_text(name), lit("")),
        "gender": lambda code: nullif(code, lit(OTHER_GENDER)),
        "dob": lambda dob: when(
            dob != invalid_date_sentinel(), format_stored_date(dob)
        ),
    }
    csv_suffix, sheet_suffix = SUFFIXES
    comparisons = [
        struct(
            lit(field).alias("field_name"),
            normalize(col(field + csv_suffix)).alias("csv_value"),
            normalize(col(field + sheet_suffix)).alias("sheet_value"),
        )
        for field, normalize in normalizers.items()
    ]
    return (
        join_latest_records(csv_df, sheet_df, list(normalizers))
        .select("user_id", inline(array(*comparisons)))
        .filter(col("csv_value") != col("sheet_value"))
    )


def build_golden_records(records: DataFrame) -> DataFrame:
    """Build one record per user from the highest-priority valid value of each field.

    CSV rows take priority over workbook rows, then newer rows over older ones. Unlike in FINAL, a
    blank or invalid value never overrides a valid one.
    """
    text_columns = ("name", "city", "email", "country")
    birth_date = col("birth_date")
    cleaned = {
        **{name: null_if_blank(col(name)) for name in text_columns},
        "gender": map_gender_code(col("gender")),
        "dob": when(birth_date.isNotNull(), struct(birth_date, "source")),
    }
    return (
        drop_null_ids(records)
        .withColumns(
            {"birth_date": parse_date(col("dob")), "is_csv": is_from_source("csv")}
        )
        .withColumns(cleaned)
        .groupBy("user_id")
        .agg(
            *[
                latest_value(col(name), "is_csv", *RECENCY_ORDER).alias(name)
                for name in cleaned
            ]
        )
        .select(
            "user_id",
            "name",
            coalesce("gender", lit(OTHER_GENDER)).alias("gender"),
            format_stored_date(col("dob.birth_date")).alias("dob"),
            "city",
            "email",
            "country",
            col("dob.source").alias("dob_source"),
        )
    )


def join_as_of_export(csv_df: DataFrame, sheet_df: DataFrame) -> DataFrame:
    """Join each CSV record to the latest workbook record as of its export time."""
    common_columns = ("row_id", "user_id", "exported_at", "name")
    joined = asof_join(
        csv_df.select(*common_columns),
        sheet_df.select(*common_columns, "email", "country"),
        key="user_id",
        time="exported_at",
        tie_break="row_id",
        alias="partner",
    )
    return joined.select(
        "row_id",
        "user_id",
        col("partner.row_id").alias("sheet_row_id"),
        coalesce("name", "partner.name").alias("name"),
        "partner.email",
        "partner.country",
    )
