"""Tests for KeyedTable upserts and deletes, bucket pruning and recovery from failed writes."""

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from rollbook.estimates import key_filter
from rollbook.jobs.history import UserHistory
from rollbook.jobs.maintenance import upsert
from rollbook.operators import skew
from rollbook.schemas import BIGINT, build_schema
from rollbook.sinks.keyed import KeyedTable, as_upserts
from rollbook.sources.tables import TABLE_SCHEMAS
from tests.support.frames import bag, make_df, plan_of
from tests.support.outages import get_file_mtimes

SCHEMA = build_schema(id=BIGINT, value=BIGINT)
CHANGE_SCHEMA = "id bigint, value bigint, is_present boolean"


@pytest.fixture
def table(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "users [all]"), SCHEMA, ["id"], fold_every=2, buckets=4
    )


def corrupt_other_buckets(spark, folder, key, num_buckets):
    """Corrupt all buckets except the key's. Return a getter for their mtimes to detect writes."""
    bucket = (
        spark.range(key, key + 1)
        .select(pmod(xxhash64("id"), lit(num_buckets)))
        .first()[0]
    )

    def get_other_mtimes():
        mtimes = get_file_mtimes(folder).items()
        return {
            p: t
            for p, t in mtimes
            if p.suffix == ".parquet" and f"bucket={bucket}/" not in str(p)
        }

    for path in get_other_mtimes():
        path.write_bytes(b"spoilt for the test")
    assert get_other_mtimes()
    return get_other_mtimes


def test_changes_apply_idempotently_across_compactions(spark, table):
    expected = {}
    assert table.read().isEmpty() and not table.exists()
    for batch in range(8):
        upserts = {batch % 4: batch, (batch * 3) % 5: batch}
        expected = {
            key: value for key, value in expected.items() if key != batch % 3
        } | upserts
        changes = [(batch % 3, None, False), *((*row, True) for row in upserts.items())]
        table.apply(batch, make_df(spark, CHANGE_SCHEMA, changes))
        table.apply(batch, make_df(spark, CHANGE_SCHEMA, [(9, 9, True)]))
        assert bag(table.read()) == bag(expected.items())
    for batch in (8, 9):
        table.apply(
            batch,
            make_df(spark, CHANGE_SCHEMA, [(key, None, False) for key in range(5)]),
        )
    table.apply(10, make_df(spark, CHANGE_SCHEMA, []))
    assert table.read().isEmpty()


def test_out_of_order_batch_is_rejected(spark, table):
    changes_df = make_df(spark, CHANGE_SCHEMA, [(1, 1, True)])
    table.apply(5, changes_df)
    with pytest.raises(ValueError, match="must rise"):
        table.apply(4, changes_df)


def test_single_key_upsert_leaves_other_buckets_and_base_files_untouched(
    spark, table, tmp_path
):
    table.replace(make_df(spark, SCHEMA, [(key, 0) for key in (None, 7, *range(200))]))
    get_other_mtimes = corrupt_other_buckets(spark, tmp_path, 7, 4)
    list_base_files = partial(tmp_path.rglob, "is_change=false/*.parquet")
    before = get_other_mtimes(), set(list_base_files())
    for value in range(1, 4):
        assert upsert(table, make_df(spark, SCHEMA, [(7, value)]), ["id"]) == 1
    assert bag(table.rows_for(make_df(spark, SCHEMA, [(7, None)]))) == bag([(7, 3)])
    assert (get_other_mtimes(), set(list_base_files())) == before
    assert len(list(tmp_path.rglob("rows/*/is_change=true/*.parquet"))) == 1


def test_lookup_above_broadcast_limit_prefilters_before_shuffle(
    spark, table, monkeypatch
):
    table.replace(make_df(spark, SCHEMA, [(key, 0) for key in (None, *range(10_000))]))
    table.apply(
        1,
        make_df(
            spark, CHANGE_SCHEMA, [(0, None, False), (1, 1, True), (9_999, 1, True)]
        ),
    )
    original_join = skew.salted_join
    shuffled_counts = []

    def spy_on_join(df, *args):
        shuffled_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(skew, "salted_join", spy_on_join)
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 10_000)
    matched_df = table.rows_for(
        make_df(spark, "id bigint", [(key,) for key in (None, *range(500))])
    )
    assert bag(matched_df) == bag([(1, 1), *((key, 0) for key in range(2, 500))])
    assert 500 <= sum(shuffled_counts) < 600


@pytest.mark.parametrize("blocks", [1, 100], ids=["overfull filter", "roomy filter"])
def test_insert_only_lookup_finds_all_matches_without_shuffle(
    spark, tmp_path, monkeypatch, blocks
):
    monkeypatch.setattr(key_filter, "BROADCAST_BLOCKS", blocks)
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, SCHEMA.names, 2, 4, insert_only=True
    )
    rows = [(key, batch) for key in range(1000) for batch in range(4)]
    for batch in range(4):
        table.apply(batch, as_upserts(make_df(spark, SCHEMA, rows[batch::4])))
    candidates_df = table.candidates_for(spark.range(200))
    assert ") Exchange" not in plan_of(candidates_df)
    assert bag(rows[:800]) <= bag(candidates_df) < bag(rows) == bag(table.read())
    assert table.candidates_for(spark.range(0)).isEmpty()


def test_candidates_match_with_write_stats_and_on_replay(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, SCHEMA.names, buckets=4, insert_only=True
    )
    table.apply(0, as_upserts(make_df(spark, SCHEMA, [(key, 0) for key in range(100)])))
    new_df = make_df(spark, SCHEMA, [(7, 1), (7, 2)])
    written, replayed = (table.apply(1, as_upserts(new_df)) for _ in range(2))
    assert (written.rows, len(written.buckets), written.key_count, replayed) == (
        2,
        1,
        1,
        None,
    )
    for write_stats in (written, replayed):
        assert bag(table.candidates_for(new_df, write_stats)) == bag(
            [(7, 0), (7, 1), (7, 2)]
        )


def test_single_user_history_merge_leaves_other_buckets_untouched(spark, tmp_path):
    def make_records(day, user_ids):
        timestamp = datetime(2026, 1, day)
        rows = [
            {"row_id": day, "user_id": n, "name": f"{day}", "exported_at": timestamp}
            for n in user_ids
        ]
        return make_df(spark, TABLE_SCHEMAS["csv_users"], rows)

    history = UserHistory(spark, str(tmp_path), buckets=4)
    history.merge(1, make_records(5, range(100)))
    get_other_mtimes = corrupt_other_buckets(spark, tmp_path, 7, 4)
    before = get_other_mtimes()
    history.merge(2, make_records(3, [7]))
    assert get_other_mtimes() == before
    versions_df = history.versions_of(make_records(1, [7])).select("version_no", "name")
    assert bag(versions_df) == bag([(1, "3"), (2, "5")])


@pytest.mark.parametrize("settled_rows", [4, 400], ids=["folded", "merged"])
@pytest.mark.parametrize("failing_write", [1, 2, 3], ids=["append", "staging", "swap"])
def test_interrupted_batch_is_atomic(
    spark, table, tmp_path, monkeypatch, settled_rows, failing_write
):
    expected = dict.fromkeys(range(settled_rows), 0)
    table.replace(make_df(spark, SCHEMA, expected.items()))
    table.apply(1, make_df(spark, CHANGE_SCHEMA, [(1, 1, True)]))
    original_write, write_results = table._write, []

    def inject_write_failure(*args):
        write_results.append(original_write(*args))
        if len(write_results) < failing_write:
            return write_results[-1]
        if failing_write == 3:
            for path in tmp_path.rglob("rows/*/is_change=true/*.parquet"):
                path.write_bytes(b"half moved, for the test")
        raise OSError("storage went away")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(table, "_write", inject_write_failure)
        table.apply(2, make_df(spark, CHANGE_SCHEMA, [(1, 2, True)]))
    expected[1] = table.last_batch()
    assert expected[1] == min(failing_write, 2) and bag(table.read()) == bag(
        expected.items()
    )
    table.apply(3, make_df(spark, CHANGE_SCHEMA, [(2, 3, True)]))
    assert table.append(make_df(spark, SCHEMA, [(2, 4)])) == 1
    assert bag(table.read()) == bag([*(expected | {2: 3}).items(), (2, 4)])
