"""Source mixing meets the reference implementation's targets and favours high-quality documents."""

import random
from collections import Counter, defaultdict

import pytest

from rollbook.llm.mixing import (
    MixSettings,
    measure_documents,
    compute_mix_counts,
    mix_documents,
)
from rollbook.session import temporary_settings
from tests.llm.corpus import CONFLICTING_COLUMNS, DOCUMENT_SCHEMA, generate_text
from tests.support.frames import bag, make_df

DOCUMENT_METRICS_SCHEMA = "doc_id bigint, source string, size bigint, quality double"


def reference_reallocation(sizes, mix):
    sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = mix.weights
    if not isinstance(weights, dict):
        weights = {
            name: weights[index % len(weights)] for index, name in enumerate(sources)
        }
    fixed_targets = {name: 0 for name in sources if not weights.get(name)}
    while uncapped := [name for name in sources if name not in fixed_targets]:
        remaining_budget = mix.budget * sum(sizes.values()) - sum(
            fixed_targets.values()
        )
        targets = {
            name: remaining_budget * weights[name] / sum(map(weights.get, uncapped))
            for name in uncapped
        }
        over_cap = [
            name for name in uncapped if targets[name] > mix.max_epochs * sizes[name]
        ]
        if not over_cap:
            return fixed_targets | targets
        fixed_targets |= {name: mix.max_epochs * sizes[name] for name in over_cap}
    return fixed_targets


@pytest.mark.parametrize(
    "mix",
    [
        MixSettings((3, 1, 2), 1.5, 2),
        MixSettings((1,), 5, 2.5),
        MixSettings({"hot": 1, "b": 0.5, None: 2, "gone": 9}, 0.4),
    ],
)
def test_each_source_is_within_half_a_document_of_its_target(spark, mix):
    rng = random.Random(7)
    sources = ["hot"] * 12 + ["B", "b", "b", "é", "😀", "\uffee", "", None, None]
    qualities = [None, float("nan"), -1.0, 0.1, 0.5, 1.0, 1.0]
    rows = [
        (doc_id, rng.choice(sources), rng.randrange(100), rng.choice(qualities))
        for doc_id in range(3_000)
    ] + [(None, "b", 50, 1.0), (-1, "nothing", None, 1.0)]
    counts_df = compute_mix_counts(make_df(spark, DOCUMENT_METRICS_SCHEMA, rows), mix)

    rows_by_source = defaultdict(list)
    for row in counts_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    assert sum(map(len, rows_by_source.values())) == len(rows)
    for name, target in reference_reallocation(sizes, mix).items():
        source_rows = rows_by_source[name]
        assert (source_rows[0].source_size, source_rows[0].target) == (
            sizes[name],
            pytest.approx(target),
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 50
        assert all(
            0 <= row.copies - target // sizes[name] <= 1
            for row in source_rows
            if row.size
        )
    shuffled_df = make_df(spark, DOCUMENT_METRICS_SCHEMA, rows[::-1]).repartition(5)
    assert bag(compute_mix_counts(shuffled_df, mix)) == bag(counts_df)


def test_reallocates_budget_for_thousands_of_sources_across_partitions(spark):
    rng = random.Random(8)
    sizes = {f"site-{rng.random()}": int(rng.paretovariate(0.7)) for _ in range(5_000)}
    rows = [(doc_id, *source, 1.0) for doc_id, source in enumerate(sizes.items())]
    mix = MixSettings((3, 1, 2), 0.05, 2)
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        targets = (
            compute_mix_counts(make_df(spark, DOCUMENT_METRICS_SCHEMA, rows), mix)
            .select("source", "target")
            .collect()
        )
    assert dict(targets) == pytest.approx(reference_reallocation(sizes, mix))


def test_drop_probability_decays_exponentially_with_quality(spark):
    rows = [(doc_id, "a", 1, 1.0 + 2 * (doc_id % 2)) for doc_id in range(20_000)]
    counts_df = compute_mix_counts(
        make_df(spark, DOCUMENT_METRICS_SCHEMA, rows), MixSettings((1,), budget=0.5)
    )
    drop_counts = Counter(
        row.doc_id % 2 for row in counts_df.filter("copies = 0").collect()
    )
    assert drop_counts.total() == 10_000
    assert drop_counts[1] / 10_000 == pytest.approx(
        (drop_counts[0] / 10_000) ** 3, abs=0.02
    )


def test_mixed_rows_match_computed_copy_counts(spark):
    rows = [
        (n, generate_text(n, 5 + n % 40), "aa", [None, "a", "b"][n % 3])
        for n in range(150)
    ]
    docs_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, rows[0], (200, None, None, "a"), (201, " ", None, "c")],
    )
    docs_df = docs_df.selectExpr("*", *(f"0 AS {name}" for name in CONFLICTING_COLUMNS))
    mix = MixSettings((3, 1, 2), 1.2, 2)
    expected_copies = Counter()
    for row in compute_mix_counts(measure_documents(docs_df), mix).collect():
        expected_copies.update((row.doc_id, epoch) for epoch in range(row.copies))
    mixed_df = mix_documents(docs_df, mix)
    assert mixed_df.columns == [*docs_df.columns, "_epoch"]
    assert bag(mixed_df.select("doc_id", "_epoch")) == expected_copies


def test_empty_input_returns_empty_mix(spark):
    assert compute_mix_counts(
        make_df(spark, DOCUMENT_METRICS_SCHEMA, []), MixSettings((1,))
    ).isEmpty()
