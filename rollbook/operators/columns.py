"""Align schemas that differ in column names, order and types, without shuffling rows."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from rollbook.functions.conversions import FLOATING_TYPES, convert, inferred_type


def quoted(name: str) -> str:
    """Quote a name as a Spark SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains a dot."""
    return col(quoted(name))


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_cols = [lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(0).select(*null_cols).limit(0)


def with_columns_no_pushdown(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, blocking predicate pushdown of later filters on them.

    Spark would otherwise push the filter down and re-evaluate each expression for every reference.
    It cannot push a filter through a generator, and a single-row generator has negligible cost.
    """
    if not columns:
        return rows
    passthrough_cols = [quoted(name) for name in rows.columns if name not in columns]
    values = struct(*[value.alias(name) for name, value in columns.items()])
    return rows.select(*passthrough_cols, inline(array(values)))


def normalize_headers(
    rows: DataFrame, convert_case: Callable[[str], str] = str.upper
) -> DataFrame:
    """Trim column names and normalize their case. Raise `ValueError` if the results collide."""
    names = [convert_case(name.strip()) for name in rows.columns]
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise ValueError(
            f"Column names collide after normalizing: {', '.join(duplicates)}"
        )
    return rows if names == rows.columns else rows.toDF(*names)


def lower_case_headers(rows: DataFrame) -> DataFrame:
    """Trim and lowercase column names to match plans and target schemas."""
    return normalize_headers(rows, str.lower)


def common_type(types: Iterable[DataType]) -> DataType:
    """Return a common type, widening mixed numeric types and otherwise falling back to string."""
    distinct_types = {
        data_type for data_type in types if not isinstance(data_type, NullType)
    }
    if len(distinct_types) == 1:
        return distinct_types.pop()
    if not distinct_types or not all(
        isinstance(data_type, NumericType) for data_type in distinct_types
    ):
        return StringType()
    if all(isinstance(data_type, IntegralType) for data_type in distinct_types):
        return LongType()
    if any(isinstance(data_type, FLOATING_TYPES) for data_type in distinct_types):
        return DoubleType()
    return DecimalType(
        38, max(getattr(data_type, "scale", 0) for data_type in distinct_types)
    )


def conform_to_schema(
    rows: DataFrame, schema: StructType, drop: Iterable[str] = ()
) -> DataFrame:
    """Conform `rows` to `schema`, matching columns by name regardless of case or order.

    Types are converted and missing columns are filled with nulls. To prevent silent data loss, a
    column that is not in the schema raises `ValueError` unless it is listed in `drop`.
    """
    rows = lower_case_headers(rows)
    source_types = {field.name: field.dataType for field in rows.schema}
    unexpected_cols = set(source_types) - {
        name.strip().lower() for name in (*schema.names, *drop)
    }
    if unexpected_cols:
        raise ValueError(
            f"The target has no column for: {', '.join(sorted(unexpected_cols))}"
        )

    def conform_column(target: StructField) -> Column | str:
        name = target.name.lower()
        if name not in source_types:
            return lit(None).cast(target.dataType).alias(target.name)
        if name == target.name and not _needs_conversion(
            source_types[name], target.dataType
        ):
            return quoted(name)
        return convert(column(name), source_types[name], target.dataType).alias(
            target.name
        )

    return rows.select(*map(conform_column, schema))


def with_inferred_types(rows: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all its values.

    Types are inferred in a single pass. An empty DataFrame is returned unchanged.
    """
    string_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    if not string_cols:
        return rows
    *types, row_count = rows.agg(
        *[inferred_type(column(name)) for name in string_cols], F.count("*")
    ).first()
    if not row_count:
        return rows
    return rows.withColumns(
        {
            name: column(name).cast(data_type)
            for name, data_type in zip(string_cols, types, strict=True)
        }
    )


def union_by_name(sources: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Columns appear in first-seen order.

    Spark's built-in union would cast strings to the other side's type and fail on the first invalid
    value. Here a column with conflicting types becomes a string unless all of them are numeric.
    """
    sources = [lower_case_headers(source) for source in sources]
    types_by_column: dict[str, list[DataType]] = {}
    for source in sources:
        for field in source.schema:
            types_by_column.setdefault(field.name, []).append(field.dataType)
    target_types = {name: common_type(types) for name, types in types_by_column.items()}

    def align_types(source: DataFrame) -> DataFrame:
        converted_cols = {
            field.name: convert(
                column(field.name), field.dataType, target_types[field.name]
            )
            for field in source.schema
            if _needs_conversion(field.dataType, target_types[field.name])
        }
        return source.withColumns(converted_cols) if converted_cols else source

    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        map(align_types, sources),
    )


def union_with_source_label(
    sources: Mapping[str, DataFrame], label: str = "source"
) -> DataFrame:
    """Apply `union_by_name`, adding a leading column that identifies each row's source."""
    return union_by_name(
        rows.select(lit(name).alias(label), "*") for name, rows in sources.items()
    )


def _needs_conversion(source: DataType, target: DataType) -> bool:
    return source != target or isinstance(source, FLOATING_TYPES)
