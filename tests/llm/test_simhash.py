"""SimHash near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from rollbook.llm.queries import near_duplicates
from rollbook.llm.simhash import (
    SimHashSettings,
    covering_masks,
    drop_near_duplicates,
    fingerprint,
    build_hamming_edges,
    find_near_duplicate_groups,
)
from rollbook.session import temporary_settings
from tests.llm.corpus import CONFLICTING_COLUMNS, generate_text, create_texts_df
from tests.support.frames import bag, make_df


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingle_starts = range(max(len(words) - 3, 1)) if words else []
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text", ["", " \n", "One", "a B\tÉ", "a b c d e", generate_text(1, 70_000)], ids=len
)
def test_fingerprint_matches_reference_simhash(text):
    assert fingerprint(text.encode(), 4) % 2**64 == reference_simhash(text)


def test_masks_tolerate_any_four_bit_flips_and_two_levels_cover_most_bits():
    masks = covering_masks(4)
    for bits in combinations([1 << bit for bit in range(64)], 4):
        flipped_bits = sum(bits)
        assert not all(mask & flipped_bits for mask in masks)
    refined_masks = [
        mask | submask
        for mask in masks
        for submask in covering_masks(4, 2**64 - 1 ^ mask)
    ]
    assert min(mask.bit_count() for mask in refined_masks) >= 64 - 16


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(crowded=3),
        SimHashSettings(radius=2, crowded=1),
    ],
)
def test_hamming_edges_yield_same_components_as_brute_force(spark, settings):
    rng, fingerprints = random.Random(5), set()
    for size in [300, *[12] * 40]:
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flipped_bits = sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, 6))
            )
            cluster.append(rng.choice(cluster[:20]) ^ flipped_bits)
        fingerprints |= {value - 2**63 for value in cluster}
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= settings.radius
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "997"}
    ):
        edges = build_hamming_edges(
            make_df(spark, "fingerprint bigint", zip(fingerprints)), settings
        ).collect()
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_sample_document_groups_match_brute_force(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").collect()
    fingerprints = {doc.doc_id: reference_simhash(doc.text) for doc in docs}
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 4
    ]
    component_ids = reference_connected_components(fingerprints, near_pairs)
    assert any(fingerprints[a] != fingerprints[b] for a, b in near_pairs)
    assert bag(near_duplicates(spark, medium_dir).drop("component_size")) == bag(
        [
            (doc_id, f"{value:016x}", component_ids[doc_id])
            for doc_id, value in fingerprints.items()
        ]
    )


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    first, second, third = (generate_text(seed, 2_000) for seed in range(3))
    expected_rows = [(1, None), (3, first), (7, second), (None, third)]
    duplicate_rows = [
        (2, ""),
        (4, first.upper()),
        (5, f"{first} more"),
        (None, first),
        (7, second),
    ]
    docs_df = make_df(
        spark, "doc_id bigint, text string", expected_rows + duplicate_rows
    )
    docs_df = docs_df.selectExpr("*", *(f"0 AS {name}" for name in CONFLICTING_COLUMNS))
    assert bag(
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id")
    ) == bag(
        [
            (1, 1),
            (3, 3),
            (7, 7),
            (None, None),
            (2, 1),
            (4, 3),
            (5, 3),
            (None, 3),
            (7, 7),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and bag(
        deduplicated_df.select("doc_id", "text")
    ) == bag(expected_rows)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_texts_df(spark, [])).isEmpty()
