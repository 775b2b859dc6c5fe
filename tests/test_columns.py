"""Tests for aligning DataFrames with different schemas."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from rollbook.operators.columns import (
    conform_to_schema,
    normalize_headers,
    union_by_name,
    with_inferred_types,
)
from tests.support.frames import bag, make_df


def test_headers_are_trimmed_and_upper_cased(spark):
    df = make_df(spark, "a int, b int, c int", []).toDF(
        " user_id\t", "Opt in", "ref.note"
    )
    assert normalize_headers(df).columns == ["USER_ID", "OPT IN", "REF.NOTE"]
    with pytest.raises(ValueError, match="collide.*ID"):
        normalize_headers(df.toDF("id", " ID", "x"))


def test_conform_matches_by_name_and_rejects_unknown_columns(spark):
    target_schema = StructType.fromDDL("user_id bigint, name string, age bigint")
    df = make_df(spark, "AGE double, Phone string, User_Id int", [(40.5, "1", 7)])
    with pytest.raises(ValueError, match="no column for: phone"):
        conform_to_schema(df, target_schema)
    conformed_df = conform_to_schema(df, target_schema, drop=["PHONE"])
    assert conformed_df.dtypes == [
        ("user_id", "bigint"),
        ("name", "string"),
        ("age", "bigint"),
    ]
    assert bag(conformed_df) == bag([(7, None, 41)])


def test_union_widens_numeric_types_and_casts_other_conflicts_to_string(spark):
    text_df = make_df(
        spark, "id int, dob string, `ref.note` string", [(1, "1990/01/02", "x")] * 2
    )
    values = (date(1990, 1, 2), float("nan"), 2**40)
    typed_df = make_df(spark, "DOB date, score double, ID bigint", [values])
    unioned_df = union_by_name([text_df, typed_df])
    assert unioned_df.columns == ["id", "dob", "ref.note", "score"]
    expected = [(1, "1990/01/02", "x", None)] * 2 + [
        (2**40, "1990-01-02T00:00:00", None, None)
    ]
    assert bag(unioned_df) == bag(expected)


def test_types_are_inferred_from_all_values(spark):
    schema = "whole string, real string, flag string, gender string, huge string, blank string"
    rows = [
        ("+7", "7", "true", "f", "1" * 19, None),
        (None, "7.e1", "FALSE", "t", "1", None),
    ]
    df = with_inferred_types(make_df(spark, schema, rows))
    expected = ["bigint", "double", "boolean", "string", "string", "double"]
    assert [data_type for _, data_type in df.dtypes] == expected
    assert bag(df.select("whole", "real", "flag")) == bag(
        [(7, 7.0, True), (None, 70.0, False)]
    )
