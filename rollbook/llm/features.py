"""Hashed n-gram features of one text's UTF-8 bytes, for the models that run inside tasks."""

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A long text is hashed in pieces of about this size, so that memory does not follow its length.
PIECE_BYTES = 2**20

_SPACE = re.compile(rb"\s")
# The multipliers of the MurmurHash3 finaliser.
_MIXERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))

Hasher = Callable[[np.ndarray], np.ndarray]


def lower_letters(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with a space for whatever is not a letter."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL ]+", " ")


def lower_letters_and_digits(texts: pa.Array) -> pa.Array:
    """Texts in lower case, with a space for whatever is not part of a word or number."""
    return pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")


def normalize_whitespace(data: np.ndarray) -> np.ndarray:
    """Bytes with exactly one space before, between and after their words."""
    space = np.array([ord(" ")], np.uint8)
    padded = np.concatenate([space, data, space])
    is_word = padded != space
    return np.concatenate([space, padded[1:][is_word[1:] | is_word[:-1]]])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """32-bit numbers with each bit of the input spread over all bits."""
    for mixer in _MIXERS:
        values = (values ^ (values >> 15)) * mixer
    return values ^ (values >> 15)


def ngram_hashes(items: np.ndarray, longest: int) -> list[np.ndarray]:
    """For each length from 1 to `longest`, a hash of every run of that many items."""
    hashes = [items.astype(np.uint32)]
    for length in range(1, longest):
        hashes.append((hashes[-1][:-1] + 1) * _MIXERS[0] + items[length:])
    return hashes


def segment_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of the bytes from each start up to the next; the first start is 0."""
    offsets = np.arange(len(data)) - np.repeat(
        starts, np.diff(starts, append=len(data))
    )
    placed = offsets.astype(np.uint32) << 8 | data
    return np.add.reduceat(mix_bits(placed), starts, dtype=np.uint32)


def iter_feature_buckets(
    text: bytes, hasher: Hasher, bits: int
) -> Iterator[np.ndarray]:
    """The bucket of every feature of a text, piece by piece. Pieces end at white space."""
    start = 0
    while start < len(text):
        space = _SPACE.search(text, start + PIECE_BYTES, start + 2 * PIECE_BYTES)
        end = space.start() if space else min(start + 2 * PIECE_BYTES, len(text))
        yield mix_bits(
            hasher(np.frombuffer(text, np.uint8, end - start, start))
        ) >> 32 - bits
        start = end


def bag_of(text: bytes, hasher: Hasher, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct buckets of a text's features, and how many features each got."""
    pieces = iter_feature_buckets(text, hasher, bits)
    if len(text) <= PIECE_BYTES:
        return np.unique(next(pieces, np.empty(0, np.uint32)), return_counts=True)
    counts = sum(np.bincount(buckets, minlength=2**bits) for buckets in pieces)
    buckets = np.flatnonzero(counts)
    return buckets.astype(np.uint32), counts[buckets]
