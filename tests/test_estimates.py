"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql.functions import col, desc, expr

from rollbook.estimates import queries, sketches
from rollbook.estimates.key_filter import build_key_filter, apply_key_filter
from rollbook.estimates.sampling import stratified_sample
from rollbook.functions import sql
from rollbook.sinks.folders import FolderTable
from rollbook.sources.tables import read_records
from tests.support.frames import bag, run_sql

RECORDS_SQL = f"""
    SELECT *, strftime(exported_at, '%Y-%m') AS month, {sql.gender_code("gender")} AS code,
           {sql.age(sql.birth_date("dob"))} AS age
    FROM {sql.UNIONED_SOURCES}
"""


@pytest.fixture(scope="module", params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def records(data_dir):
    return run_sql(RECORDS_SQL, data_dir).to_pylist()


def get_user_ids(source, data_dir):
    return set(run_sql(f"FROM {source}_users", data_dir)["user_id"].to_pylist()) - {
        None
    }


def approx_estimate(exact, scale):
    return pytest.approx(exact, abs=max(2, 0.05 * scale))


def test_distinct_users(spark, data_dir, records, any_cluster_size):
    groups = defaultdict(list)
    for record in records:
        for source in (record["source"], "ALL"):
            for month in (record["month"], "ALL"):
                groups[source, month].append(record["user_id"])
    estimates = queries.approx_distinct_users(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for source, month, row_count, user_count in estimates:
        exact = len(set(groups[source, month]) - {None})
        assert (row_count, user_count) == (
            len(groups[source, month]),
            approx_estimate(exact, exact),
        )


def test_incremental_sketch_update_matches_full_rebuild(spark, odd_dir):
    df = read_records(spark, odd_dir)
    is_old = col("row_id") < 200
    existing_df = sketches.build_monthly_user_sketches(df.filter(is_old))
    updated_df = sketches.update_user_sketches(existing_df, df.filter(~is_old))
    rebuilt_df = sketches.build_monthly_user_sketches(df)
    assert bag(sketches.estimate_distinct_users(updated_df)) == bag(
        sketches.estimate_distinct_users(rebuilt_df)
    )


def test_source_overlap(spark, data_dir):
    estimates = queries.approx_source_overlap(spark, data_dir).collect()
    assert [row[:2] for row in estimates] == list(
        combinations(("branch", "csv", "sheet"), 2)
    )
    for left, right, union_size, intersection_size in estimates:
        a = get_user_ids(left, data_dir)
        b = get_user_ids(right, data_dir)
        assert union_size == approx_estimate(len(a | b), len(a | b))
        assert intersection_size == approx_estimate(len(a & b), len(a | b))


def test_overlap_when_cardinality_exceeds_sketch_capacity(spark, any_cluster_size):
    sources = {"a": spark.range(300_000), "b": spark.range(200_000, 1_000_000)}
    sources = {name: df.toDF("user_id") for name, df in sources.items()}
    (row,) = sketches.estimate_overlaps(sources).collect()
    assert (row.approx_union, row.approx_shared) == (
        approx_estimate(1e6, 1e6),
        approx_estimate(1e5, 1e6),
    )


def test_age_quantiles(spark, data_dir, records):
    groups = defaultdict(list)
    for record in records:
        if record["age"] is not None:
            groups[record["source"], record["code"]].append(record["age"])
    estimates = queries.approx_age_quantiles(spark, data_dir).collect()
    assert len(estimates) == 5 * len(groups)
    for source, gender, percentile, count, age in estimates:
        ages = sorted(groups[source, gender])
        assert count == len(ages) and age in ages
        assert bisect_left(ages, age) <= (percentile + 1) * count / 100 + 1
        assert bisect_right(ages, age) >= (percentile - 1) * count / 100 - 1


def test_heavy_hitters(spark, data_dir, records, any_cluster_size):
    estimates = queries.approx_heavy_values(spark, data_dir).collect()
    for source in ("csv", "sheet"):
        for column in ("user_id", "dob", "email"):
            values = [
                record[column] for record in records if record["source"] == source
            ]
            exact = Counter(str(value) for value in values if value is not None)
            approx = {
                row[2]: row[3] for row in estimates if row[:2] == (source, column)
            }
            max_error = exact.total() / 1000
            assert {
                value for value, count in exact.items() if count > 2 * max_error
            } <= approx.keys()
            assert all(
                exact[value] >= max_error >= abs(approx[value] - exact[value])
                for value in approx
            )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(
    spark, any_cluster_size
):
    value = expr(
        "case when id % 450 = 0 then -1 when id % 1100 = 1 then -2 else id end"
    )
    df = spark.range(0, 990_000, numPartitions=16).select(value.alias("value"))
    (row,) = sketches.estimate_heavy_hitters(df, ["value"]).collect()
    assert (row.value_text, row.approx_count) == ("-1", pytest.approx(2200, abs=495))


def test_key_prefilter(spark, data_dir, records):
    candidates = bag(queries.approx_key_prefilter(spark, data_dir))
    candidate_ids = {user_id for _, user_id in candidates}
    csv_ids = get_user_ids("csv", data_dir)
    sheet_ids = get_user_ids("sheet", data_dir)
    assert csv_ids & sheet_ids <= candidate_ids <= csv_ids
    assert len(candidate_ids - sheet_ids) <= 0.02 * len(csv_ids - sheet_ids) + 10
    rows = [
        (row["row_id"], row["user_id"]) for row in records if row["source"] == "csv"
    ]
    assert candidates == bag(row for row in rows if row[1] in candidate_ids)


def test_key_filter_is_compact_and_needs_no_broadcast(
    spark, tmp_path, nothing_fits_a_broadcast
):
    filter_table = FolderTable(spark, str(tmp_path))
    filter_table.replace(build_key_filter(spark.range(0, 400_000, 2), "id"))
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet")) < 3 * 200_000
    )
    filtered_df = apply_key_filter(spark.range(400_000), "id", filter_table.read())
    parity_counts = bag(filtered_df.selectExpr("id % 2"))
    assert parity_counts[0,] == 200_000 and parity_counts[1,] < 0.005 * 200_000


def test_review_sample(spark, data_dir, records):
    strata = defaultdict(dict)
    for record in records:
        strata[record["source"], record["code"]][record["row_id"]] = record
    sample = queries.review_sample(spark, data_dir).collect()
    for key, stratum in strata.items():
        sampled = [row for row in sample if (row.source, row.gender_code) == key]
        assert (
            len(sampled)
            == len({row.row_id for row in sampled})
            == min(200, len(stratum))
        )
        for row in sampled:
            expected = (
                stratum[row.row_id]["user_id"],
                stratum[row.row_id]["gender"],
                len(stratum),
            )
            assert (row.user_id, row.gender_text, row.stratum_rows) == expected
        median_id = sorted(stratum)[len(stratum) // 2]
        assert (
            len(sampled) < 200
            or 70 <= sum(row.row_id < median_id for row in sampled) <= 130
        )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(50_000).withColumn("kind", col("id") % 2)

    def sample(source_df, seed):
        return bag(stratified_sample(source_df, ["kind"], "id", 20, seed))

    assert sample(df, 1) == sample(
        df.repartition(5).sortWithinPartitions(desc("id")), 1
    )
    assert sample(df, 1) != sample(df, 2)
