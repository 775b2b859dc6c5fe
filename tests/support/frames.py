"""Build small DataFrames and compare results regardless of row order."""

import contextlib
import io
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.sources.tables import TABLE_SCHEMAS


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; `schema` may be a DDL string."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_arrow_table(schema, rows):
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def bag(rows):
    """Return the rows of a DataFrame, Arrow table or list as a multiset, with floats rounded."""
    if hasattr(rows, "toArrow"):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns), strict=True)
    return Counter(tuple(map(_to_hashable, row)) for row in rows)


def run_sql(sql, data_dir):
    """Run reference SQL in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df, sql, data_dir):
    actual = result_df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert bag(actual) == bag(expected), data_dir


def assert_matches_sql_across_dirs(spark, query, sql, *data_dirs):
    """Compare a query with its reference SQL on each directory in parallel; fail on cross joins."""

    def run_and_compare(data_dir):
        result_df = query(spark, data_dir)
        assert_matches_sql(result_df, sql, data_dir)
        return result_df

    with ThreadPoolExecutor() as pool:
        result_dfs = list(pool.map(run_and_compare, data_dirs))
    for plan in map(plan_of, result_dfs):
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def plan_of(rows):
    """Return a DataFrame's formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dict):
        value = list(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
