"""Tests for the toxicity and quality classifiers on held-out documents.

The insults and low-quality texts are synthetic.
"""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from rollbook.llm import features
from rollbook.llm.quality_model import score_quality, train_quality
from rollbook.llm.queries import quality_scores, toxicity_scores
from rollbook.llm.toxicity import SubwordSettings, score_toxicity, train_toxicity
from rollbook.llm.training import SampleLimits, build_training_sample
from tests.llm.corpus import generate_text, create_texts_df
from tests.support.frames import bag, make_df

LABEL_SCHEMA = "doc_id bigint, label int"


def generate_text_with_words(seed, words):
    rng = random.Random(seed)
    tokens = generate_text(seed, 100).split()
    for word in rng.choices(words, k=4):
        tokens.insert(rng.randrange(len(tokens)), word)
    return " ".join(tokens)


def collect_scores(df):
    return [row.score for row in df.sort("doc_id").collect()]


def test_scores_unseen_misspelled_insults_as_toxic(spark):
    texts = [
        (
            generate_text_with_words(n, ["dimwit", "numbskull"])
            if n % 5 == 0
            else generate_text(n)
        )
        for n in range(200)
    ]
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n % 5 == 0)) for n in range(200)])
    model = train_toxicity(create_texts_df(spark, texts), labels)
    toxic_texts = [
        generate_text_with_words(900, ["dimwitt"]),
        generate_text_with_words(901, ["NUMBSKUL!", "numskull"]),
    ]
    toxic_texts.append(generate_text(902, 200_000) + " dimwit" * 8_000)
    scores = collect_scores(
        score_toxicity(
            create_texts_df(spark, [*toxic_texts, generate_text(903), None, "", "?!"]),
            model,
        )
    )
    assert min(scores[:3]) > 0.5 and 0 <= max(scores[3:]) < 0.3


def test_scores_repeated_words_as_low_quality_in_unseen_language(spark):
    def generate_repetitive_text(seed, lang):
        return " ".join(
            word for word in generate_text(seed, 6, lang).split() for _ in range(20)
        )

    texts = [
        generate_text(n) if n % 4 else generate_repetitive_text(n, "aa")
        for n in range(120)
    ]
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n % 4 > 0)) for n in range(120)])
    model = train_quality(create_texts_df(spark, texts), labels)
    unseen_texts = [
        generate_repetitive_text(500, "bb"),
        generate_text(501),
        generate_text(502, 200_000),
        None,
        "",
        " ",
    ]
    bad_score, good_score, long_score, *empty_scores = collect_scores(
        score_quality(create_texts_df(spark, unseen_texts), model)
    )
    assert (
        bad_score < 0.5 < min(good_score, long_score)
        and len(set(empty_scores)) == 1
        and 0 <= empty_scores[0] <= 1
    )
    training_scores = np.array(
        collect_scores(score_quality(create_texts_df(spark, texts), model))
    )
    assert (abs(training_scores - 0.5) > 0.44).all()


@pytest.mark.parametrize(
    ("train", "score"),
    [(train_toxicity, score_toxicity), (train_quality, score_quality)],
)
def test_training_handles_empty_and_single_class_labels(spark, train, score):
    docs = make_df(
        spark,
        "doc_id bigint, text string, score int",
        [(1, None, 5), (None, "a", 5)] * 2,
    )
    for labels in ([], [(1, 1), (None, 0), (1, None)]):
        model = train(docs, make_df(spark, LABEL_SCHEMA, labels))
        assert [0 <= value <= 1 for value in collect_scores(score(docs, model))] == [
            True
        ] * 4
    assert score(docs.limit(0), model).isEmpty()


def test_training_sample_is_capped_per_class_and_deterministic(spark):
    docs = create_texts_df(spark, [f"text {n:05d}" for n in range(300)])
    labels = make_df(spark, LABEL_SCHEMA, [(n, int(n < 5)) for n in range(1_000)])
    sample = build_training_sample(docs.union(docs), labels, SampleLimits(rows=20))
    assert bag(sample.select("label")) == {(0,): 20, (1,): 5}
    repartitioned_sample = build_training_sample(
        docs.repartition(3), labels, SampleLimits(rows=20)
    )
    assert sample.collect() == repartitioned_sample.collect()
    assert build_training_sample(docs, labels, SampleLimits(text_bytes=25)).count() == 6


def test_chunking_does_not_change_subword_features(monkeypatch):
    text = generate_text(1, 500, "bb").encode()
    subwords = SubwordSettings().subwords
    expected = features.bag_of(text, subwords, 19)
    monkeypatch.setattr(features, "PIECE_BYTES", 100)
    assert all(map(np.array_equal, expected, features.bag_of(text, subwords, 19)))
    assert features.bag_of("äbcd".encode(), subwords, 19)[1].sum() == 1 + 3 + 2 + 1


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "accuracy"),
    [(toxicity_scores, "toxic", 4, 2, 0.92), (quality_scores, "quality", 3, 1, 0.97)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, medium_dir, tmp_path, query, label, folds, fold, accuracy
):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    scored = query(spark, medium_dir)
    held_out = scored.filter("held_out").join(labels, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % folds == fold for row in held_out)
    assert (
        sum(row.predicted == row[label] for row in held_out)
        >= accuracy * len(held_out)
        > 50
    )

    is_held_out = col("doc_id").isin([row.doc_id for row in held_out])
    flipped_label = when(is_held_out, 1 - col(label)).otherwise(col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    docs.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    assert bag(query(spark, str(tmp_path))) == bag(scored)
