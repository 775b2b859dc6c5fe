"""Tests for the quality rules, using brute-force counts and synthetic low-quality text."""

import base64
import random
import re
from string import ascii_lowercase

from rollbook.llm.compression import filter_by_quality, evaluate_quality
from rollbook.llm.queries import quality_rules
from tests.llm.corpus import collect_by_id, generate_text, create_texts_df
from tests.support.frames import plan_of

WORD = re.compile(r"[^ \t\n\v\f\r]+")
DEVANAGARI = {ord("a") + offset: ord("क") + offset for offset in range(26)}


def reference_counts(text):
    words = WORD.findall(text)
    lines = text.split("\n")
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        sum(
            bool(WORD.search(line)) and line in lines[:index]
            for index, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_match_brute_force_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "é😀",
        "#|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\x0b",
        "\x1c",
        "\xa0",
        "\x85",
        "\0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    texts += [None, "", " \n ", "a a a a", "x y z " * 40, generate_text(1)]
    actual = collect_by_id(evaluate_quality(create_texts_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id][1:7] == reference_counts(text or ""), text
        assert not (actual[doc_id].base_failed and actual[doc_id].kept)


def test_compression_thresholds_reject_text_missed_by_count_rules(spark):
    rng = random.Random(3)

    def generate_noise(num_words):
        return " ".join(
            base64.b85encode(rng.randbytes(24)).decode() for _ in range(num_words)
        )

    def generate_boilerplate(num_words):
        return " ".join(
            f"item-number-of-the-list-{number}" for number in range(num_words)
        )

    cases = {
        generate_text(1, 50): None,
        generate_text(2, 400, "bb"): None,
        generate_text(3, 200_000): None,
        generate_text(6, 2_000).translate(DEVANAGARI): None,
        generate_text(4, 49): "too_short",
        generate_text(5, 40) * 3: "repeated_words",
        generate_boilerplate(300): "repetitive",
        generate_noise(300): "incompressible",
        f"{generate_boilerplate(300)} {generate_noise(300)}": "odd_chunks",
    }
    docs = create_texts_df(spark, cases)
    actual = evaluate_quality(docs).sort("doc_id").collect()
    assert [row.reason for row in actual] == [*cases.values()]
    assert sorted(collect_by_id(filter_by_quality(docs))) == [0, 1, 2, 3]
    assert "Exchange" not in plan_of(evaluate_quality(docs))


def test_rejects_random_letters_and_hex_dumps_but_keeps_prose_of_same_size(spark):
    # The random words and hex dumps are synthetic.
    rng = random.Random(4)
    words = (
        "".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(50_000)
    )
    random_text = " ".join(words)
    hex_dumps = [
        rng.randbytes(150_000).hex(" ", group_size) for group_size in (1, 4, 16)
    ]
    sizes = [2_048, 4_096, 23_000, 300_000]
    noise_texts = [random_text[:size] for size in sizes]
    noise_texts += [dump[:size] for dump in hex_dumps for size in sizes[1:]]
    prose_texts = [
        generate_text(7, 50_000, lang)[:size] for lang in ("aa", "bb") for size in sizes
    ]
    actual = (
        evaluate_quality(create_texts_df(spark, noise_texts + prose_texts))
        .sort("doc_id")
        .collect()
    )
    assert [row.reason for row in actual] == ["incompressible"] * len(noise_texts) + [
        None
    ] * len(prose_texts)


def test_keeps_all_high_quality_documents_meeting_min_word_count(spark, medium_dir):
    high_quality_labels = spark.read.parquet(f"{medium_dir}/labels.parquet").filter(
        "quality = 1"
    )
    evaluated = (
        quality_rules(spark, medium_dir)
        .join(high_quality_labels, "doc_id")
        .filter("n_words >= 50")
    )
    assert evaluated.count() > 100 and evaluated.filter("NOT kept").isEmpty()
