"""Tests for language identification and language proportions on held-out documents."""

import pytest

from rollbook.llm.languages import (
    identify_languages,
    filter_by_language,
    train_language_model,
)
from rollbook.llm.queries import language_mixtures
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    collect_by_id,
    generate_text,
    create_texts_df,
)
from tests.support.frames import make_df


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (seed, generate_text(seed, 400, lang), lang, None)
        for lang in SYLLABLES
        for seed in range(10)
    ]
    edge_case_rows = [
        (None, None, "aa", None),
        (1, "123", "digits", None),
        (2, generate_text(1), None, None),
    ]
    return train_language_model(make_df(spark, DOCUMENT_SCHEMA, rows + edge_case_rows))


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    primary_text = generate_text(50, 300, "bb")
    secondary_text = generate_text(51, 100, "cc")
    predictions = collect_by_id(
        identify_languages(
            create_texts_df(spark, [primary_text, f"{secondary_text} {primary_text}"]),
            model,
        )
    )
    assert model.languages == ("aa", "bb", "cc")
    assert [tuple(entry) for entry in predictions[0].languages] == [("bb", 1.0)]
    assert [entry.lang for entry in predictions[1].languages] == ["bb", "cc"]
    expected_proportion = len(primary_text.encode()) / len(
        f"{secondary_text} {primary_text}".encode()
    )
    assert (predictions[1].lang_pred, predictions[1].score) == (
        "bb",
        pytest.approx(expected_proportion, abs=0.03),
    )


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(1, 200_000, 'aa')} {generate_text(2, 250_000, 'cc')}"
    prediction = identify_languages(create_texts_df(spark, [text]), model).first()
    assert [entry.lang for entry in prediction.languages] == ["cc", "aa"]


def test_rejects_text_without_letters_or_in_unknown_language(spark, model):
    texts = [
        None,
        "",
        "12 + 3 😀",
        "это совсем другой язык",
        "Ö",
        generate_text(60, 80, "aa").upper(),
    ]
    docs = create_texts_df(spark, texts)
    predictions = identify_languages(docs, model).sort("doc_id").collect()
    assert [row.lang_pred for row in predictions[:3]] == ["und"] * 3
    assert predictions[3].lang_pred in model.languages
    assert [row.score for row in predictions] == [0, 0, 0, 0, 1, 1]
    assert sorted(collect_by_id(filter_by_language(docs, model))) == [4, 5]
    assert sorted(collect_by_id(filter_by_language(docs, model, wanted=("bb",)))) == [4]


def test_empty_model_predicts_undetermined_language(spark):
    empty_model = train_language_model(make_df(spark, DOCUMENT_SCHEMA, []))
    assert (
        identify_languages(create_texts_df(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    predictions = language_mixtures(spark, medium_dir)
    held_out = predictions.filter("held_out").join(docs, "doc_id").collect()
    assert (
        sum(row.lang == row.lang_pred for row in held_out) >= 0.98 * len(held_out) > 200
    )
