"""Text quality rules based on word counts and Zstandard compression ratios.

Prose compresses to a narrow band of ratios. Repetitive text falls below it, and encoded or random
data falls above it. Longer texts compress better, so the band depends on length. Each text is
compressed whole, to detect long-range repetition, and in fixed-size chunks, to detect repetitive
and random sections that would cancel out in the overall ratio.

Random text from a small alphabet, such as letters or hex digits, compresses almost as well as dense
prose. Byte entropy separates the two: it accounts for all of the compression of random text,
whereas sufficiently long prose also benefits from repeated words.
"""

from bisect import bisect_right
from collections import Counter
from dataclasses import dataclass
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame

from rollbook.llm.documents import map_text

# (min_bytes, min_ratio, max_ratio) for prose at level 3, excluding frame overhead. The minimum is
# compressed size per character and the maximum is per byte, because multi-byte scripts would look
# repetitive against a per-byte minimum.
PROSE_RATIO_BANDS = (
    (0, 0.30, 1.00),
    (256, 0.30, 0.90),
    (512, 0.28, 0.78),
    (1_024, 0.26, 0.72),
    (2_048, 0.24, 0.68),
    (8_192, 0.21, 0.64),
    (32_768, 0.17, 0.60),
    (262_144, 0.12, 0.58),
)

# (min_bytes, max_ratio) for text that compresses no better than its byte entropy allows. That is
# also true of short prose, so the limit cannot be lowered for short texts.
PATTERNLESS_LIMITS = ((0, 1.00), (2_048, 0.57), (4_096, 0.40))

SYMBOLS = b"#*$%&|<>"

_COMPRESSION_LEVEL = 3
_FRAME_OVERHEAD_BYTES = 9
_VERDICT_SCHEMA = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
    "n_repeat_words bigint, base_failed boolean, kept boolean, reason string, "
    "compression_ratio double, n_chunks bigint, n_odd_chunks bigint"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count to pass the base rules.
        max_repeat_percent: Maximum percentage of words in repeated trigrams to pass the base rules.
        bands: `(min_bytes, min_ratio, max_ratio)` in ascending order of length, starting at 0.
        patternless_limits: `(min_bytes, max_ratio)` in the same order. Applies to a whole text
            whose ratio also exceeds its byte entropy.
        chunk_bytes: Chunk size. The last chunk overlaps the previous one if needed to be full size.
        max_odd_chunk_share: Maximum fraction of chunks outside the band for their size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: tuple[tuple[int, float, float], ...] = PROSE_RATIO_BANDS
    patternless_limits: tuple[tuple[int, float], ...] = PATTERNLESS_LIMITS
    chunk_bytes: int = 1_024
    max_odd_chunk_share: float = 0.3


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id`, quality metrics, `kept` flag and rejection reason.

    `reason` is the first of `too_short`, `repeated_words`, `repetitive`, `incompressible` and
    `odd_chunks` that applies. Null text is treated as empty, so it is too short and has a null
    ratio. Each row is evaluated independently, including duplicates, with no shuffle.
    """
    return docs.select("doc_id", _verdict_column(rules).alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as `kept`."""
    return docs.filter(_verdict_column(rules)["kept"])


def _verdict_column(rules: QualityRules) -> Column:
    return map_text(lambda text: _evaluate_text(text, rules), _VERDICT_SCHEMA)


def _evaluate_text(text: bytes, rules: QualityRules) -> dict:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    n_repeat_words = _count_words_in_repeated_trigrams(words)

    compressor = zstandard.ZstdCompressor(_COMPRESSION_LEVEL, write_content_size=False)

    def compression_ratio(data: bytes) -> float:
        return (len(compressor.compress(data)) - _FRAME_OVERHEAD_BYTES) / max(
            len(data), 1
        )

    def get_ratio_bounds(length: int) -> tuple[float, float]:
        _, min_ratio, max_ratio = rules.bands[
            bisect_right(rules.bands, length, key=itemgetter(0)) - 1
        ]
        return min_ratio * len(text.decode()) / max(len(text), 1), max_ratio

    chunk_size = rules.chunk_bytes
    chunk_ends = (
        [*range(chunk_size, len(text), chunk_size), len(text)]
        if len(text) > chunk_size
        else []
    )
    min_ratio, max_ratio = get_ratio_bounds(chunk_size)
    n_outlier_chunks = sum(
        not min_ratio <= compression_ratio(text[end - chunk_size : end]) <= max_ratio
        for end in chunk_ends
    )
    ratio = compression_ratio(text)
    min_ratio, max_ratio = get_ratio_bounds(len(text))
    limit = next(
        limit
        for min_bytes, limit in reversed(rules.patternless_limits)
        if min_bytes <= len(text)
    )
    is_random = ratio > limit and ratio > _byte_entropy(text)

    failures = {
        "too_short": len(words) < rules.min_words,
        "repeated_words": 100 * n_repeat_words > rules.max_repeat_percent * len(words),
        "repetitive": ratio < min_ratio,
        "incompressible": ratio > max_ratio or is_random,
        "odd_chunks": n_outlier_chunks > rules.max_odd_chunk_share * len(chunk_ends),
    }
    reason = next((name for name, failed in failures.items() if failed), None)
    return {
        "n_words": len(words),
        "word_chars": len(b"".join(words).decode()),
        "n_symbols": len(text) - len(text.translate(None, SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": failures["too_short"] or failures["repeated_words"],
        "kept": reason is None,
        "reason": reason,
        "compression_ratio": ratio if text else None,
        "n_chunks": len(chunk_ends),
        "n_odd_chunks": n_outlier_chunks,
    }


def _byte_entropy(text: bytes) -> float:
    """Return the normalized Shannon entropy: the best ratio from byte frequencies alone."""
    counts = np.bincount(np.frombuffer(text, np.uint8))
    probabilities = counts[counts > 0] / len(text)
    return float(-(probabilities * np.log2(probabilities)).sum() / 8)


def _count_words_in_repeated_trigrams(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    counts = Counter(trigrams)
    if len(counts) == len(trigrams):
        return 0
    is_repeated = np.fromiter(map(counts.get, trigrams), np.int64, len(trigrams)) > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(3, bool))))
