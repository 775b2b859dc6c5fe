"""Tests for the edit-distance join against a brute-force pairwise comparison."""

import random

import pytest
from pyspark.sql.functions import col, concat, lit, md5, substring

from rollbook.operators import near_matches as operator
from rollbook.operators.near_matches import edit_distance_join
from tests.support.frames import bag, make_df


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[-1] + 1)
            )
    return row[-1]


@pytest.mark.parametrize(
    ("max_edits", "comparisons"), [(1, 100), (1, 1), (2, 100), (2, 3)]
)
def test_edit_distance_join_matches_brute_force(spark, max_edits, comparisons):
    rng = random.Random(max_edits)

    def generate_rows():
        return {
            (rng.randint(0, 1), "".join(rng.choices("ab😀é", k=rng.randint(0, 7))))
            for _ in range(300)
        }

    probes = generate_rows()
    candidates = generate_rows()
    matches_df = edit_distance_join(
        make_df(spark, "key int, text string", probes),
        make_df(spark, "key int, other string", candidates),
        "text",
        "other",
        max_edits,
        keys=["key"],
        comparisons_per_text=comparisons,
    )
    expected = [
        (key, text, other, distance)
        for key, text in probes
        for other_key, other in candidates
        if key == other_key and (distance := edit_distance(text, other)) <= max_edits
    ]
    assert bag(matches_df.select("key", "text", "other", "distance")) == bag(expected)


@pytest.mark.parametrize(
    ("start", "end"),
    [("guest of hotel ", ""), ("a note " * 100, "é" * 300)],
    ids=["short", "long"],
)
def test_candidate_pairs_stay_bounded_with_shared_prefix_and_suffix(
    spark, monkeypatch, start, end
):
    pair_counts = []
    original_join = operator.salted_join

    def join_and_count(*args, **kwargs):
        pairs_df = original_join(*args, **kwargs)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(operator, "salted_join", join_and_count)
    unique_token = substring(md5(col("id").cast("string")), 1, 15)
    name = concat(lit(start), unique_token, lit(end))
    candidates_df = spark.range(3000).select(name.alias("other"))
    probes_df = spark.range(3000).select(concat(name, lit("!")).alias("text"))
    assert (
        edit_distance_join(probes_df, candidates_df, "text", "other", 2).count() == 3000
    )
    assert sum(pair_counts) <= (3000 + 3000) * operator.COMPARISONS_PER_TEXT
