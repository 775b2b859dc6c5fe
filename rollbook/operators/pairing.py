"""Join records from two sources and resolve each column by source precedence."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import NumericType

from rollbook.functions.conversions import convert
from rollbook.operators.columns import column, common_type
from rollbook.operators.skew import Salting, salted_join

# Left and right suffixes that disambiguate columns present in both sources.
SUFFIXES = ("_src_csv", "_src_xlsx")


def align_key_types(
    left: DataFrame, right: DataFrame, join_key: str
) -> tuple[DataFrame, DataFrame]:
    """Convert the join key to a common type on both sides.

    Numeric types are widened. Joining a string to a number raises `ValueError`, because Spark
    would coerce it silently and `007` would match `7`.
    """
    if join_key not in left.columns or join_key not in right.columns:
        raise ValueError(f"Both sources need the key column {join_key}")
    key_types = [side.schema[join_key].dataType for side in (left, right)]
    if key_types[0] != key_types[1] and not all(
        isinstance(data_type, NumericType) for data_type in key_types
    ):
        type_names = " to ".join(data_type.simpleString() for data_type in key_types)
        raise ValueError(
            f"Refusing to join {type_names} on {join_key}; convert one side first"
        )
    target_type = common_type(key_types)
    return (
        left.withColumn(join_key, convert(column(join_key), key_types[0], target_type)),
        right.withColumn(
            join_key, convert(column(join_key), key_types[1], target_type)
        ),
    )


def join_sources(
    left: DataFrame,
    right: DataFrame,
    join_key: str = "user_id",
    suffixes: Sequence[str] = SUFFIXES,
    match_null_keys: bool = False,
    salting: Salting | None = None,
) -> DataFrame:
    """Inner-join two sources, adding suffixes to the non-key columns present in both.

    Duplicate keys fan out. Null keys do not match unless `match_null_keys` is set, which joins
    every null-key record on one side to every null-key record on the other.
    """
    left, right = align_key_types(left, right, join_key)
    shared_cols = (set(left.columns) & set(right.columns)) - {join_key}
    sides = []
    for side, suffix in zip((left, right), suffixes, strict=True):
        side = side.withColumnsRenamed({name: name + suffix for name in shared_cols})
        sides.append(
            side if match_null_keys else side.filter(column(join_key).isNotNull())
        )
    return salted_join(*sides, [join_key], salting=salting, match_nulls=match_null_keys)


def resolve_column(
    joined_df: DataFrame,
    name: str,
    required: bool = False,
    fall_back: bool = True,
    suffixes: Sequence[str] = SUFFIXES,
) -> Column:
    """Coalesce the column `name` across the joined sources that contain it.

    The first source takes precedence. Its nulls are filled from the second unless `fall_back` is
    false. If neither source has the column, return null, or raise `ValueError` if it is `required`.
    """
    candidate_cols = [*(name + suffix for suffix in suffixes), name]
    fields = [
        joined_df.schema[col_name]
        for col_name in candidate_cols
        if col_name in joined_df.columns
    ]
    if not fields and required:
        raise ValueError(f"Neither source has a {name} column")
    if not fields:
        return lit(None).cast("string")
    if not fall_back:
        fields = fields[:1]
    target_type = common_type(field.dataType for field in fields)
    return coalesce(
        *[convert(column(field.name), field.dataType, target_type) for field in fields]
    )
