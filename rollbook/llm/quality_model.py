"""Score quality with a support vector machine over naive Bayes features (NBSVM).

Each text is represented by binary n-gram features, scaled by their log-count ratio between high-
and low-quality texts (Wang and Manning, "Baselines and bigrams", ACL 2012). A linear model with
hinge loss is then fitted by dual coordinate descent (Hsieh et al., ICML 2008).

N-grams are built from both tokens and token shapes. Shape features let signals such as all-caps
text, symbols and repeated words generalise to words and languages outside the training sample.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.llm.documents import map_text
from rollbook.llm.features import bag_of, ngram_hashes, segment_hashes
from rollbook.llm.training import (
    Examples,
    SampleLimits,
    fit_on_executor,
    logistic,
    build_training_sample,
)

_SPACE, _WORD, _SIGN = range(3)
_CHARACTERS = [bytes([code]) for code in range(256)]
_TOKEN_KINDS = np.array(
    [
        (
            _SPACE
            if byte == b" "
            else _WORD if byte.isalnum() or not byte.isascii() else _SIGN
        )
        for byte in _CHARACTERS
    ],
    np.int8,
)
_LETTER_KINDS = np.array(
    [byte.islower() + 2 * byte.isupper() + 3 * byte.isdigit() for byte in _CHARACTERS],
    np.uint32,
)

# A text on the SVM margin scores 0.05 or 0.95.
_SCORE_SLOPE = 3.0


@dataclass(frozen=True)
class SvmSettings:
    """Hyperparameters for feature extraction and training.

    Attributes:
        token_ngrams, shape_ngrams: Maximum n-gram length for each feature type.
        bucket_bits: N-grams are hashed into `2 ** bucket_bits` buckets, each with one weight.
        smoothing: Additive smoothing for each n-gram's per-class document frequency.
        cost: Weight of the hinge loss relative to the regularisation term (the SVM's C).
        tolerance: Training stops once no projected gradient exceeds this, or after `max_epochs`.
    """

    token_ngrams: int = 2
    shape_ngrams: int = 4
    bucket_bits: int = 20
    smoothing: float = 1.0
    cost: float = 10.0
    tolerance: float = 0.01
    max_epochs: int = 60
    seed: int = 0

    def ngrams(self, text_bytes: np.ndarray) -> np.ndarray:
        """Hash all token and shape n-grams. A token is a word or a run of symbols and line breaks.

        A word's shape encodes the character classes of its first and last bytes, and whether it
        repeats the previous token. For non-word tokens, the shape is the token itself.
        """
        char_classes = _TOKEN_KINDS.take(text_bytes)
        starts = np.flatnonzero(np.diff(char_classes, prepend=np.int8(-1)))
        ends = np.append(starts[1:], len(text_bytes)) - 1
        is_token = char_classes[starts] != _SPACE
        tokens = segment_hashes(text_bytes, starts)[is_token]
        starts, ends = starts[is_token], ends[is_token]

        word_shapes = (
            8 * _LETTER_KINDS[text_bytes[starts]] + 2 * _LETTER_KINDS[text_bytes[ends]]
        )
        word_shapes[1:] += tokens[1:] == tokens[:-1]
        shapes = np.where(char_classes[starts] == _WORD, word_shapes, ~tokens)
        return np.concatenate(
            ngram_hashes(tokens, self.token_ngrams)
            + ngram_hashes(shapes, self.shape_ngrams)
        )

    def indicators(self, text: bytes) -> np.ndarray:
        """Return the bucket indices of the n-grams present in the text."""
        return bag_of(text, self.ngrams, self.bucket_bits)[0]


@dataclass(frozen=True)
class QualityModel:
    """Per-bucket log-count `ratios` and SVM `weights`; the last weight is the bias."""

    settings: SvmSettings
    ratios: np.ndarray
    weights: np.ndarray

    def score(self, text: bytes) -> float:
        """Return a quality score from 0 to 1, where 0.5 is the decision boundary."""
        buckets = self.settings.indicators(text)
        margin = (
            _normalize_features(buckets, self.ratios) @ self.weights.take(buckets)
            + self.weights[-1]
        )
        return logistic(_SCORE_SLOPE * margin)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: SvmSettings = SvmSettings(),
    bound: SampleLimits = SampleLimits(),
) -> QualityModel:
    """Train on a sample from `build_training_sample`, where label 1 means high quality.

    With no labels, the model scores every text 0.5.
    """
    sample = build_training_sample(docs, labels, bound)
    return QualityModel(
        settings, *fit_on_executor(sample, lambda examples: _fit(examples, settings))
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return `(doc_id, score, predicted)` for each row, based only on its full text.

    Requires no shuffle. Null or empty text is scored from the bias term alone.
    """
    return docs.select(
        "doc_id", map_text(model.score, "double").alias("score")
    ).withColumn("predicted", (col("score") >= threshold).cast("int"))


def _normalize_features(buckets: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Return L2-normalised feature values, so that long and short texts have equal weight."""
    features = ratios.take(buckets)
    return features / (np.sqrt(features @ features) or 1)


def _fit(examples: Examples, settings: SvmSettings) -> list[np.ndarray]:
    hashed_examples = [(settings.indicators(text), label) for text, label in examples]
    counts = np.zeros((2, 2**settings.bucket_bits))
    for buckets, label in hashed_examples:
        counts[label, buckets] += 1
    # Rescale both classes to the same total first, so that smoothing favours neither.
    totals = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    neg_log_counts, pos_log_counts = np.log(
        counts * (totals.min() / totals) + settings.smoothing
    )
    ratios = (pos_log_counts - neg_log_counts).astype(np.float32)
    return [ratios, _dual_coordinate_descent(hashed_examples, ratios, settings)]


def _dual_coordinate_descent(
    hashed_examples: list[tuple[np.ndarray, int]],
    ratios: np.ndarray,
    settings: SvmSettings,
) -> np.ndarray:
    """Optimise one example's dual variable at a time, keeping the primal weights in sync."""
    weights = np.zeros(len(ratios) + 1, np.float32)
    duals = np.zeros(len(hashed_examples))
    rng = np.random.default_rng(settings.seed)
    for _ in range(settings.max_epochs):
        max_gradient = 0.0
        for index in rng.permutation(len(hashed_examples)):
            buckets, label = hashed_examples[index]
            features = _normalize_features(buckets, ratios)
            sign = 2 * label - 1
            gradient = sign * float(features @ weights.take(buckets) + weights[-1]) - 1
            unclipped_dual = duals[index] - gradient / (float(features @ features) + 1)
            step = float(min(max(unclipped_dual, 0), settings.cost) - duals[index])
            if step:
                duals[index] += step
                weights[buckets] += step * sign * features
                weights[-1] += step * sign
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient <= settings.tolerance:
            break
    return weights
