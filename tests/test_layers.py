"""Tests for building the RAW and FINAL layers from varying schemas, and for their query plans."""

import re
from datetime import date

import pytest

from rollbook.functions.dates import BIRTH_DATE_FORMATS, DAY_FIRST
from rollbook.operators.pairing import join_sources
from rollbook.plans import queries
from rollbook.plans.final import build_final
from rollbook.plans.raw import build_raw, conform_extract
from rollbook.plans.rules import LayerRules
from rollbook.schemas import FINAL_SCHEMA, RAW_SCHEMA
from rollbook.session import temporary_settings
from tests.support.frames import bag, make_df, plan_of
from tests.support.samples import CLOCK, RUN_TIME

PERSON_SCHEMA = "user_id bigint, name string, dob string"


def test_duplicate_join_keys_fan_out_and_null_safe_join_is_opt_in(spark):
    left = make_df(
        spark,
        PERSON_SCHEMA,
        [(1, "a", "1990-01-02")] * 2 + [(None, "b", "1990-01-02")] * 2,
    )
    right = make_df(spark, PERSON_SCHEMA, [(1, "c", None)] * 3 + [(None, "d", None)])
    assert bag(build_final(left, right, CLOCK).select("user_id")) == {(1,): 6}
    null_safe_df = build_final(left, right, CLOCK, LayerRules(match_null_keys=True))
    assert bag(null_safe_df.select("user_id")) == {(1,): 6, (None,): 2}


def test_rules_override_age_limit_date_formats_and_name_fallback(spark):
    left = make_df(spark, PERSON_SCHEMA, [(1, None, "31/01/2010")])
    right = make_df(spark, PERSON_SCHEMA, [(1, "Ada", "1990-01-02")])
    assert build_final(left, right, CLOCK).isEmpty()
    formats = [*BIRTH_DATE_FORMATS, DAY_FIRST]
    rules = LayerRules(age_limit=15, date_forms=formats, name_falls_back=False)
    final_df = build_final(left, right, CLOCK, rules)
    assert bag(final_df) == bag([(1, None, None, "O", "31-01-2010", 16, RUN_TIME)])


def test_columns_are_resolved_from_either_source(spark):
    dob = date(1990, 1, 2)
    left = make_df(
        spark, "` User_Id` double, DOB date, Email string", [(1.0, dob, None)]
    )
    right_schema = "USER_ID int, name string, gender string, email string"
    right = make_df(spark, right_schema, [(1, "A", "f", "e")])
    final_df = build_final(left, right, CLOCK)
    assert final_df.dtypes == make_df(spark, FINAL_SCHEMA, []).dtypes
    assert bag(final_df) == bag([(1, "A", "e", "F", "02-01-1990", 36, RUN_TIME)])
    raw_df = build_raw([left, right], CLOCK)
    assert raw_df.dtypes == make_df(spark, RAW_SCHEMA, []).dtypes
    assert bag(raw_df.select("user_id", "gender", "age")) == bag(
        [(1, "O", 36), (1, "F", None)]
    )


def test_final_is_empty_without_dob_column(spark):
    names_df = make_df(spark, "user_id bigint, name string", [(1, "Ada")])
    assert build_final(names_df, names_df, CLOCK).isEmpty()


@pytest.mark.parametrize(
    ("schema", "complaint"),
    [
        ("user_id bigint, dob string", "Neither source has a name"),
        ("user_id string, name string", "Refusing to join string to bigint"),
        ("id bigint, name string", "need the key column"),
    ],
)
def test_invalid_schemas_fail_at_planning_time(spark, schema, complaint):
    with pytest.raises(ValueError, match=complaint):
        build_final(
            make_df(spark, schema, []), make_df(spark, "user_id bigint", []), CLOCK
        )


def test_only_shared_columns_get_suffixes(spark):
    left = make_df(spark, "id int, a int, b int", [])
    right = make_df(spark, "b int, id int, c int", [])
    assert join_sources(left, right, "id", ("_1", "_2")).columns == [
        "id",
        "a",
        "b_1",
        "b_2",
        "c",
    ]


def test_conform_extract_rejects_unknown_columns(spark):
    with pytest.raises(ValueError, match="phone"):
        conform_extract(make_df(spark, "user_id bigint, phone string", []))


def test_raw_plan_has_no_shuffle_or_python_udf(spark, small_dir):
    plan = plan_of(queries.raw_layer(spark, small_dir))
    assert "Exchange" not in plan and "Python" not in plan and "exported_at" not in plan


@pytest.mark.parametrize("query", [queries.final_layer, queries.final_latest])
def test_final_plan_prunes_scans_and_parses_and_shuffles_once_per_side(
    spark, small_dir, query
):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = plan_of(query(spark, small_dir))
    assert plan.count("PushedFilters: [IsNotNull(user_id)]") == 2
    assert "city" not in plan and "country" not in plan and "Python" not in plan
    assert plan.count("RLIKE") == 2 * len(BIRTH_DATE_FORMATS)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 2
