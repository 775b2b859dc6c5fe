"""Tests that each query matches the schema and rows of its reference SQL, where one exists."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from rollbook.registry import get_builtin_queries
from tests.support.frames import assert_matches_sql_across_dirs, assert_matches_sql

QUERIES = get_builtin_queries()


def get_reference_sql(name):
    module = QUERIES[name].__module__.replace(".queries", ".sql")
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query_matches_reference_sql(spark, small_dir, odd_dir, empty_dir, name):
    assert_matches_sql_across_dirs(
        spark, QUERIES[name], get_reference_sql(name), small_dir, odd_dir, empty_dir
    )


@pytest.mark.parametrize(
    "name",
    [
        "country_standardize",
        "delivery_trust",
        "final_upsert",
        "identity_clusters",
        "keyless_row_links",
        "parse_date_first_format",
        "user_history",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, odd_dir, nothing_fits_a_broadcast, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_REFERENCE_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_dir, name):
    expected_rows = 3 if name == "approx_source_overlap" else 0
    assert QUERIES[name](spark, empty_dir).toArrow().num_rows == expected_rows
