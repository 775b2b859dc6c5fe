"""RAW layer: cleansed records from all sources. No rows are dropped, merged or shuffled."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from rollbook.clock import RunClock
from rollbook.functions.codes import gender_code
from rollbook.functions.dates import (
    TEMPORAL_TYPES,
    as_date,
    format_stored_date,
    parse_date,
)
from rollbook.functions.text import normalize_text
from rollbook.operators.columns import (
    conform_to_schema,
    lower_case_headers,
    union_by_name,
)
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.schemas import RAW_SCHEMA, build_schema


def build_raw(
    sources: Iterable[DataFrame],
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Union the sources, deriving the gender code, formatted birth date, age and load timestamp.

    Columns are matched by name, and missing ones are filled with nulls. Source columns outside the
    RAW schema are dropped unless they are listed in `keep`.
    """
    return union_by_name(_cleanse(df, clock, rules, keep) for df in sources)


def conform_extract(df: DataFrame, drop: Sequence[str] = ()) -> DataFrame:
    """Conform an extract with its own ages and load times to the RAW schema, without cleansing.

    A column outside the RAW schema raises an error unless it is listed in `drop`.
    """
    df = lower_case_headers(df)
    if "dob" in df.columns and isinstance(df.schema["dob"].dataType, TEMPORAL_TYPES):
        df = df.withColumn("dob", format_stored_date(col("dob").cast("date")))
    return conform_to_schema(df, RAW_SCHEMA, drop)


def trace_cleansing(
    records: DataFrame, clock: RunClock, rules: LayerRules = DEFAULT_RULES
) -> DataFrame:
    """Return each record's gender and dob at every cleansing step, for debugging stored values."""
    gender = col("gender")
    birth_date = col("birth_date")
    age = clock.age(birth_date)
    return records.withColumn(
        "birth_date", parse_date(col("dob"), rules.date_forms)
    ).select(
        "source",
        "row_id",
        gender.alias("gender_text"),
        normalize_text(gender).alias("gender_spelling"),
        gender_code(gender, rules.gender_codes).alias("gender_code"),
        col("dob").alias("dob_text"),
        birth_date,
        format_stored_date(birth_date).alias("stored_dob"),
        age.alias("age"),
        coalesce(age > rules.age_limit, lit(False)).alias("is_adult"),
    )


def _cleanse(
    df: DataFrame, clock: RunClock, rules: LayerRules, keep: Sequence[str]
) -> DataFrame:
    df = lower_case_headers(df)
    missing_cols = [name for name in ("gender", "dob") if name not in df.columns]
    df = df.withColumns({name: lit(None).cast("string") for name in missing_cols})
    birth_date = as_date(col("dob"), df.schema["dob"].dataType, rules.date_forms)
    cleansed_df = df.withColumn("dob", birth_date).withColumns(
        {
            "gender": gender_code(col("gender"), rules.gender_codes),
            "dob": format_stored_date(col("dob")),
            "age": clock.age(col("dob")),
            "load_timestamp": clock.load_timestamp,
        }
    )
    fields = [*RAW_SCHEMA, *(df.schema[name] for name in keep)]
    schema = build_schema(**{field.name: field.dataType for field in fields})
    return conform_to_schema(cleansed_df, schema, drop=df.columns)
