"""Identify the languages in each document with a mixture model.

Each language is a distribution over byte trigrams, estimated from all labelled documents. A
document is modelled as a mixture of these, with weights fitted by expectation-maximisation (EM).
A language is added to the mixture only if it improves the log-likelihood by more than a penalty
(Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents", TACL 2014). A uniform distribution represents all languages not seen in training.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.llm.documents import iter_text_bytes, map_text, text_or_empty
from rollbook.llm.features import (
    bag_of,
    iter_feature_buckets,
    lower_letters,
    ngram_hashes,
    normalize_whitespace,
)

UNDETERMINED = "und"

# The model stores one value per language and bucket, so these limits cap its size at 128 MB.
MAX_LANGUAGES = 256
BUCKET_BITS = 17

# Fraction of each language's probability mass spread uniformly to cover unseen trigrams.
_SMOOTHING = 0.05
_MAX_STEPS = 200
_LOG_LIKELIHOOD_TOLERANCE = 0.25
_PREDICTION_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"


@dataclass(frozen=True)
class LanguageModel:
    """Trigram probabilities, with one row per entry in `languages` and a final uniform row.

    Attributes:
        penalty: Log-likelihood gain required to add a language, as a multiple of the log of the
            text's trigram count.
    """

    languages: tuple[str, ...]
    probabilities: np.ndarray
    penalty: float

    def identify(self, text: bytes) -> tuple[str, float, list[tuple[str, float]]]:
        """Return the primary language, its share and all shares for text from `lower_letters`."""
        buckets, counts = bag_of(text, _trigram_hashes, BUCKET_BITS)
        if not len(buckets) or not self.languages:
            return UNDETERMINED, 0.0, []
        likelihoods = self.probabilities.take(buckets, axis=1).astype(np.float64)
        counts = counts.astype(np.float64)
        component_logliks = np.log(likelihoods) @ counts
        min_gain = self.penalty * np.log1p(counts.sum())
        shares = _select_mixture(likelihoods, counts, component_logliks, min_gain)[:-1]
        detected = [
            (self.languages[index], min(float(shares[index]), 1.0))
            for index in np.argsort(-shares, kind="stable")[: np.count_nonzero(shares)]
        ]
        primary, share = (
            detected[0]
            if detected
            else (self.languages[component_logliks[:-1].argmax()], 0.0)
        )
        return primary, share, detected


def train_language_model(docs: DataFrame, penalty: float = 3.0) -> LanguageModel:
    """Train on trigram counts of all `(text, lang)` rows with a `lang`, including duplicates.

    Each task emits at most one partial count per language and bucket, regardless of input size.
    """
    labelled = docs.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    ).dropna()
    lang_rows = labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    if len(lang_rows) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    lang_to_index = {lang: index for index, (lang,) in enumerate(sorted(lang_rows))}

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(2**BUCKET_BITS, np.int64))
        for batch in batches:
            texts = iter_text_bytes(batch["text"], lower_letters)
            for text, lang in zip(texts, batch["lang"].to_pylist(), strict=True):
                for buckets in iter_feature_buckets(text, _trigram_hashes, BUCKET_BITS):
                    np.add.at(counts_by_lang[lang_to_index[lang]], buckets, 1)
        for index, counts in counts_by_lang.items():
            nonzero = np.flatnonzero(counts)
            yield pa.record_batch(
                {"cell": (index << BUCKET_BITS) + nonzero, "n": counts[nonzero]}
            )

    cell_counts = (
        labelled.mapInArrow(count_trigrams, "cell bigint, n bigint")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros((len(lang_to_index) + 1, 2**BUCKET_BITS), np.float32)
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    totals = counts.sum(axis=1, keepdims=True)
    counts *= (1 - _SMOOTHING) / np.maximum(totals, 1)
    counts += np.where(totals > 0, _SMOOTHING, 1) / 2**BUCKET_BITS
    trained_langs = [lang for lang, index in lang_to_index.items() if totals[index]]
    return LanguageModel(
        tuple(trained_langs),
        counts[[*map(lang_to_index.get, trained_langs), -1]],
        penalty,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return `(doc_id, lang_pred, score, languages)` for each row, based only on its full text.

    `languages` lists the selected languages by descending share, then by name. `lang_pred` is the
    first and `score` is its share. Text that matches no trained language gets the closest one with
    score 0. Null text or text without letters gets `und` and 0, as do all rows if the model has no
    languages.
    """
    prediction = map_text(model.identify, _PREDICTION_SCHEMA, lower_letters)
    return docs.select("doc_id", prediction.alias("found")).select("doc_id", "found.*")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: tuple[str, ...] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows with at least `min_share` of their text in `wanted` (default: model languages)."""
    allowed_langs = set(model.languages if wanted is None else wanted)

    def compute_allowed_share(text: bytes) -> float:
        return sum(
            share for lang, share in model.identify(text)[2] if lang in allowed_langs
        )

    return docs.filter(
        map_text(compute_allowed_share, "double", lower_letters) >= min_share
    )


def _trigram_hashes(data: np.ndarray) -> np.ndarray:
    return ngram_hashes(normalize_whitespace(data), 3)[-1]


def _select_mixture(
    likelihoods: np.ndarray,
    counts: np.ndarray,
    component_logliks: np.ndarray,
    min_gain: float,
) -> np.ndarray:
    """Return component shares from greedy forward selection, with 0 for unselected components.

    Start with the most likely single component and try the others by descending share in the full
    mixture. Stop once even the full mixture cannot improve the log-likelihood by over `min_gain`.
    """
    selected = [int(component_logliks.argmax())]
    shares = 1.0
    loglik = component_logliks.max()
    full_shares, full_loglik = _fit_mixture_weights(likelihoods, counts)
    for candidate in np.argsort(-full_shares, kind="stable"):
        if full_loglik - loglik <= min_gain:
            break
        if candidate not in selected:
            new_shares, new_loglik = _fit_mixture_weights(
                likelihoods[[*selected, candidate]], counts
            )
            if new_loglik - loglik > min_gain:
                selected = [*selected, candidate]
                shares = new_shares
                loglik = new_loglik
    mixture = np.zeros(len(likelihoods))
    mixture[selected] = shares
    return mixture


def _fit_mixture_weights(
    likelihoods: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit maximum-likelihood component shares by EM and return them with their log-likelihood.

    The log-likelihood is concave, so its largest partial derivative bounds the remaining gain.
    """
    total = counts.sum()
    shares = np.full(len(likelihoods), 1 / len(likelihoods))
    for _ in range(_MAX_STEPS):
        gradient = likelihoods @ (counts / (shares @ likelihoods))
        shares *= gradient / total
        if gradient.max() - total < _LOG_LIKELIHOOD_TOLERANCE:
            break
    return shares, counts @ np.log(shares @ likelihoods)
