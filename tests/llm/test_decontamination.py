"""Tests for benchmark decontamination against a brute-force sliding-window reference.

All benchmark items are synthetic.
"""

import random
import re
from collections import Counter

import pytest
from xxhash import xxh64_intdigest

from rollbook.llm.decontamination import (
    WindowMatchSettings,
    find_benchmark_matches,
    build_contamination_report,
    drop_contaminated,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    generate_text,
    is_efficient_native_plan,
    create_texts_df,
)
from tests.support.frames import bag, make_df, plan_of

ITEM_SCHEMA = "item_id bigint, text string"


def reference_shingles(text, shingle_size):
    words = re.findall(r"[^\W_]+", text.lower())
    hashes = []
    for start in range(len(words) - shingle_size + 1):
        shingle_hash = 42
        for word in words[start : start + shingle_size]:
            shingle_hash = xxh64_intdigest(word.encode(), shingle_hash)
        hashes.append(shingle_hash)
    return hashes


def brute_force_window_matches(texts, items, settings):
    counts_by_item = [
        Counter(reference_shingles(item, settings.shingle_words)) for item in items
    ]
    item_frequency = Counter(
        shingle for item_counts in counts_by_item for shingle in item_counts
    )

    def sum_weights(counts):
        return sum(
            n * max(9 - max(item_frequency[s], 1).bit_length(), 1)
            for s, n in counts.items()
        )

    for doc_id, text in enumerate(texts):
        shingles = reference_shingles(text, settings.shingle_words)
        for item_id, item_counts in enumerate(counts_by_item):
            matches = []
            for start in range(max(len(shingles) - item_counts.total(), 0) + 1):
                window_counts = Counter(shingles[start : start + item_counts.total()])
                similarity = sum_weights(window_counts & item_counts) / sum_weights(
                    window_counts | item_counts
                )
                if similarity >= settings.min_similarity:
                    matches.append((-similarity, start))
            if matches:
                yield doc_id, item_id, -min(matches)[0], min(matches)[1]


@pytest.mark.parametrize(
    "match",
    [WindowMatchSettings(), WindowMatchSettings(shingle_words=2, min_similarity=0.6)],
)
def test_matches_agree_with_brute_force_reference(spark, match):
    rng = random.Random(6)
    boilerplate = "which of the following statements is true"
    items = [
        f"{boilerplate * (n % 2)} {generate_text(n, rng.randint(6, 80))}"
        for n in range(10)
    ]
    texts = []
    for seed in range(100, 160):
        words = rng.choice(items).split()
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, len(words) - 1, rng.randrange(len(words))])
            words[position : position + rng.randrange(2)] = ["zzz"] * rng.randrange(2)
        padding = (
            generate_text(seed + offset, rng.choice([0, 60, 85, 170]))
            for offset in (0, 500)
        )
        texts.append(f" {' '.join(words)} ".join(padding))

    expected = list(brute_force_window_matches(texts, items, match))
    benchmark = make_df(spark, ITEM_SCHEMA, enumerate(items))
    actual = find_benchmark_matches(create_texts_df(spark, texts), benchmark, match)
    assert sum(similarity < 1 for *_, similarity, _ in expected) >= 5
    assert bag(
        actual.select("key.doc_id", "item_id", "similarity", "first_word")
    ) == bag(expected)


def test_detects_all_near_duplicates_just_above_threshold(spark):
    # The word substitutions are synthetic.
    items = [generate_text(seed, 50 + seed).split() for seed in range(8)]
    texts = [
        " ".join([*words[:position], "zzz", *words[position + 1 :]])
        for words in items
        for position in range(len(words))
    ]
    benchmark = make_df(spark, ITEM_SCHEMA, enumerate(map(" ".join, items)))
    assert drop_contaminated(create_texts_df(spark, texts), benchmark).count() == 0


def test_detects_near_duplicate_ending_in_repeated_word(spark):
    # The replaced suffixes are synthetic.
    items = [generate_text(seed, 600) for seed in range(8)]
    texts = [" ".join(item.split()[:540] + ["0"] * 60) for item in items]
    actual = find_benchmark_matches(
        create_texts_df(spark, texts), make_df(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert bag(actual.select("key.doc_id", "item_id", "similarity")) == bag(
        [(n, n, 536 / 656) for n in range(8)]
    )


def test_compares_entire_document_when_shorter_than_item(spark):
    # The truncated copies are synthetic.
    question = generate_text(1, 59).split()
    essay = generate_text(2, 3_000).split()
    boilerplate = generate_text(3, 20, "bb")
    items = [" ".join(question), " ".join(essay)]
    items += [
        f"{boilerplate} {generate_text(seed, 40, 'cc')}" for seed in range(10, 74)
    ]
    copies = [
        question[:-1],
        essay[1:],
        question[:48],
        question[:47],
        ["zzz", *question[3:]],
    ]
    # The last text omits a third of its item, but only the boilerplate, which has a low weight.
    texts = [*map(" ".join, copies), items[2].removeprefix(boilerplate)]

    expected = list(brute_force_window_matches(texts, items, WindowMatchSettings()))
    assert [row[:2] for row in expected] == [(0, 0), (1, 1), (2, 0), (4, 0), (5, 2)]
    actual = find_benchmark_matches(
        create_texts_df(spark, texts), make_df(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert bag(
        actual.select("key.doc_id", "item_id", "similarity", "first_word", "n_words")
    ) == bag([(*row, len(texts[row[0]].split())) for row in expected])


def test_repeated_shingles_use_multiset_intersection(spark):
    phrase = f"{generate_text(1, 6)} "
    body = f"{generate_text(2, 60)} "
    items = [phrase * 5 + body]
    texts = [
        f"{generate_text(3)} {phrase * n}{body}{phrase * (n % 2)}{generate_text(4)}"
        for n in range(2, 8)
    ]
    expected = list(brute_force_window_matches(texts, items, WindowMatchSettings()))
    actual = find_benchmark_matches(
        create_texts_df(spark, texts), make_df(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert any(similarity < 1 for *_, similarity, _ in expected) and len(
        expected
    ) < len(texts)
    assert bag(
        actual.select("key.doc_id", "item_id", "similarity", "first_word")
    ) == bag(expected)


def test_handles_edge_cases_in_documents_and_benchmark(spark, nothing_fits_a_broadcast):
    item = generate_text(1, 20, "cc")
    other_item = generate_text(2, 30)
    benchmark = make_df(
        spark,
        ITEM_SCHEMA,
        [(5, item), (4, item), (None, other_item), (6, None), (7, "so few")],
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "so few"),
        (None, generate_text(3)),
        (8, " ".join(item.split()[:9])),
    ]
    contaminated_rows = [
        (4, item.upper().replace(" ", ",\n")),
        (5, f"{generate_text(4, 50_000)} {item} {other_item}"),
        *[(6, item)] * 2,
        (None, other_item),
    ]
    docs = make_df(spark, "doc_id bigint, text string", clean_rows + contaminated_rows)
    docs = docs.selectExpr("*", *(f"0 AS {name}" for name in CONFLICTING_COLUMNS))

    report = build_contamination_report(docs, benchmark)
    assert bag(
        report.select("doc_id", "contaminated", "n_items", "item_id", "first_word")
    ) == bag(
        [(doc_id, False, 0, None, None) for doc_id, _ in clean_rows]
        + [(4, True, 1, 4, 0), (5, True, 2, None, 50_020), (None, True, 1, None, 0)]
        + [(6, True, 1, 4, 0)] * 2
    )
    assert is_efficient_native_plan(plan_of(report))
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns and bag(
        clean_df.select("doc_id", "text")
    ) == bag(clean_rows)


def test_detects_edited_long_item_and_ignores_shared_phrases(spark):
    essay = generate_text(1, 3_000).split()
    phrases = generate_text(2, 600, "cc").split()
    items = [" ".join(essay)]
    items += [
        f"{' '.join(phrases[n : n + 6])} {generate_text(n, 30, 'bb')}"
        for n in range(0, 600, 20)
    ]
    essay[100::500] = ["zzz"] * 6
    docs = create_texts_df(
        spark, [f"{generate_text(3, 4_000)} {' '.join(essay)}", " ".join(phrases)]
    )
    report = build_contamination_report(
        docs, make_df(spark, ITEM_SCHEMA, enumerate(items))
    )
    assert bag(report.select("doc_id", "item_id", "first_word", "n_words")) == bag(
        [(0, 0, 4_000, 3_000), (1, None, None, None)]
    )


def test_matches_any_chunk_of_long_item_and_counts_item_once(spark):
    book = generate_text(1, 70_004).split()
    excerpts = [book[:204], book[-204:], book[30_100:30_900], book[5_000:5_100]]
    docs = create_texts_df(
        spark, [f"{generate_text(2, 50)} {' '.join(words)}" for words in excerpts]
    )
    benchmark = make_df(spark, ITEM_SCHEMA, [(9, " ".join(book))])
    report = build_contamination_report(
        docs, benchmark, WindowMatchSettings(part_shingles=200)
    )
    assert bag(
        report.select("doc_id", "n_items", "item_id", "first_word", "n_words")
    ) == bag(
        [
            (0, 1, 9, 50, 204),
            (1, 1, 9, 50, 204),
            (2, 1, 9, 150, 204),
            (3, 0, None, None, None),
        ]
    )


def test_detects_both_long_item_and_nested_short_item(spark):
    essay = generate_text(1, 2_000).split()
    items = [" ".join(essay), " ".join(essay[700:720])]
    docs = create_texts_df(spark, [f"{generate_text(2, 50)} {items[0]}"])
    actual = find_benchmark_matches(docs, make_df(spark, ITEM_SCHEMA, enumerate(items)))
    assert bag(actual.select("item_id", "similarity", "first_word", "n_words")) == bag(
        [(0, 1.0, 50, 2_000), (1, 1.0, 750, 20)]
    )


def test_empty_benchmark_keeps_all_documents(spark):
    assert (
        drop_contaminated(
            create_texts_df(spark, [generate_text(1)]), make_df(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
