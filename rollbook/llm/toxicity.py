"""Score toxicity with a bag of subword embeddings and a linear softmax classifier.

Each word and each of its character n-grams has an embedding. A text is represented by their mean,
which a softmax layer maps to class probabilities. Both are trained jointly (Joulin et al., "Bag of
tricks for efficient text classification", 2017). An unseen misspelling shares most of its n-grams
with the intended word, so it gets a similar representation.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.llm.documents import map_text
from rollbook.llm.features import (
    bag_of,
    iter_feature_buckets,
    lower_letters_and_digits,
    ngram_hashes,
    segment_hashes,
    normalize_whitespace,
)
from rollbook.llm.training import (
    Examples,
    SampleLimits,
    fit_on_executor,
    logistic,
    build_training_sample,
)


@dataclass(frozen=True)
class SubwordSettings:
    """Model and training hyperparameters.

    Attributes:
        shortest, longest: Range of n-gram lengths in characters, including word boundaries.
        bucket_bits: Words and n-grams are hashed into `2 ** bucket_bits` buckets.
        dimensions: Embedding size.
        epochs, min_steps: Training runs for `epochs` passes, or more to reach about `min_steps`.
        embedding_rate: Learning rate of the embedding most strongly associated with a class. It is
            large because each embedding is one of thousands averaged per text.
    """

    shortest: int = 4
    longest: int = 6
    bucket_bits: int = 19
    dimensions: int = 8
    epochs: int = 4
    min_steps: int = 4_000
    embedding_rate: float = 100_000.0
    softmax_rate: float = 0.05
    seed: int = 0

    def subwords(self, data: np.ndarray) -> np.ndarray:
        """Hash every word in a text and every character n-gram within a word's boundaries."""
        normalized = normalize_whitespace(data).tobytes().decode(errors="replace")
        characters = np.frombuffer(normalized.encode("utf-32-le"), np.uint32)
        is_word_char = characters != ord(" ")
        feature_hashes = [
            segment_hashes(characters, np.flatnonzero(~is_word_char))[:-1]
        ]
        is_within_word = np.ones(len(characters), bool)
        for length, hashes in enumerate(
            ngram_hashes(characters, self.longest), start=1
        ):
            is_within_word = is_within_word[: len(hashes)]
            if length > 2:
                is_within_word = is_within_word & is_word_char[length - 2 : -1]
            if length >= self.shortest:
                feature_hashes.append(hashes[is_within_word])
        return np.concatenate(feature_hashes)


@dataclass(frozen=True)
class SubwordModel:
    """A trained model: per-bucket `embeddings` and per-class softmax `weights` and `biases`."""

    settings: SubwordSettings
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: SubwordSettings = SubwordSettings(),
    bound: SampleLimits = SampleLimits(),
) -> SubwordModel:
    """Train a model on a sample from `build_training_sample`, where label 1 means toxic."""
    sample = build_training_sample(docs, labels, bound)
    model_params = fit_on_executor(
        sample, lambda examples: _fit(examples, settings), lower_letters_and_digits
    )
    return SubwordModel(settings, *model_params)


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.3
) -> DataFrame:
    """Return `(doc_id, score, predicted)` for each row, without a shuffle.

    Each score depends only on the row's full text. A text that is null or has no words is scored
    from the softmax biases alone.
    """
    settings = model.settings
    # Averaging commutes with the linear layer, so tasks only need one margin per bucket.
    margins = model.embeddings @ (model.weights[1] - model.weights[0])
    bias = float(model.biases[1] - model.biases[0])

    def score_text(text: bytes) -> float:
        margin_sum = feature_count = 0
        for buckets in iter_feature_buckets(
            text, settings.subwords, settings.bucket_bits
        ):
            margin_sum += margins.take(buckets).sum(dtype=np.float64)
            feature_count += len(buckets)
        return logistic(margin_sum / max(feature_count, 1) + bias)

    scores = map_text(score_text, "double", lower_letters_and_digits)
    return docs.select("doc_id", scores.alias("score")).withColumn(
        "predicted", (col("score") >= threshold).cast("int")
    )


def _fit(examples: Examples, settings: SubwordSettings) -> list[np.ndarray]:
    """Minimize cross-entropy loss with SGD, decaying the learning rates linearly to zero."""
    doc_freqs = np.zeros((2, 2**settings.bucket_bits))
    bags = []
    for text, label in examples:
        buckets, counts = bag_of(text, settings.subwords, settings.bucket_bits)
        doc_freqs[label, buckets] += 1
        bags.append(
            (buckets, (counts / max(counts.sum(), 1)).astype(np.float32), label)
        )
    learning_rates = (
        settings.embedding_rate * _class_association_scores(doc_freqs)
    ).astype(np.float32)

    rng = np.random.default_rng(settings.seed)
    embeddings = np.zeros((len(learning_rates), settings.dimensions), np.float32)
    weights = rng.standard_normal((2, settings.dimensions), np.float32)
    weights /= settings.dimensions**0.5
    biases = np.zeros(2, np.float32)

    epochs = max(settings.epochs, settings.min_steps // max(len(bags), 1))
    order = np.concatenate([rng.permutation(len(bags)) for _ in range(epochs)])
    for step, example_index in enumerate(order):
        buckets, term_freqs, label = bags[example_index]
        vectors = embeddings.take(buckets, axis=0)
        pooled = term_freqs @ vectors
        logits = weights @ pooled + biases
        errors = np.exp(logits - np.logaddexp(*logits))
        errors[label] -= 1
        errors *= 1 - step / len(order)
        embeddings[buckets] = vectors - np.outer(
            term_freqs * learning_rates.take(buckets), errors @ weights
        )
        weights -= (
            settings.softmax_rate * np.outer(errors, pooled) / (1 + pooled @ pooled)
        )
        biases -= settings.softmax_rate * errors
    return [embeddings, weights, biases]


def _class_association_scores(doc_freqs: np.ndarray) -> np.ndarray:
    """Score each bucket's association with a class using its G statistic, scaled to [0, 1].

    Toxicity depends on only a few words. With one learning rate for all embeddings, the model
    would first overfit on the hundreds of benign n-grams around them.
    """
    total = max(doc_freqs.sum(), 1)
    expected = np.outer(doc_freqs.sum(axis=1) / total, doc_freqs.sum(axis=0))
    ratios = np.divide(
        doc_freqs, expected, out=np.ones_like(expected), where=doc_freqs > 0
    )
    statistic = (doc_freqs * np.log(ratios)).sum(axis=0)
    return statistic / max(statistic.max(), 1)
