"""Near-duplicate document detection using SimHash and covering locality-sensitive hashing (LSH).

Two documents are linked if the Hamming distance between their 64-bit fingerprints is at most
`radius`. A family of bit masks is built so that any `radius` bit positions are all excluded by at
least one mask. The two fingerprints then share a bucket in that mask's hash table, so there are no
false negatives (Pagh, "Locality-sensitive hashing without false negatives", SODA 2016).

Fingerprints are deduplicated before bucketing. Oversized buckets are split using a second covering
family over the bits their mask excludes, and each bucket emits a spanning forest instead of all
matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    min_by,
    posexplode,
    struct,
    to_json,
    when,
)
from xxhash import xxh64_intdigest

from rollbook.llm.documents import (
    unique_column_name,
    filter_by_row_keys,
    map_text,
    row_key,
)
from rollbook.operators.components import connected_components
from rollbook.operators.skew import join_lookup, salted_join
from rollbook.workspace import materialize

# Matches the seed of Spark's `xxhash64`, so that fingerprints can be reproduced in SQL.
HASH_SEED = 42

_ALL_BITS = 2**64 - 1
_SHINGLE_BATCH_SIZE = 65_535


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for near-duplicate detection.

    Attributes:
        shingle_words: Number of consecutive words per shingle.
        radius: Maximum Hamming distance between linked fingerprints. Requires
            `2 ** (radius + 1) - 1` hash tables.
        crowded: Buckets with more distinct fingerprints than this are split, which affects load
            balancing but never the result. At radius 4 a split leaves at most 16 bits
            unconstrained, so no task compares more than 65,536 fingerprints with each other.
    """

    shingle_words: int = 4
    radius: int = 4
    crowded: int = 2_048

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.radius <= 6:
            raise ValueError(
                "A shingle needs a word, and the radius must be from 0 to 6"
            )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the shingle hashes. ASCII letters are lowercased
    and repeated shingles count each time. A text shorter than `shingle_words` words is treated as
    one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts = (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        votes += 2 * bit_counts.astype(np.int64) - len(batch)
    return int(np.packbits(votes > 0).view(np.int64)[0])


def covering_masks(radius: int, bits: int = _ALL_BITS) -> list[int]:
    """Build masks over the set bits of `bits` so that some mask excludes any `radius` of them.

    Each position is assigned a non-zero vector of `radius + 1` bits. Each such vector also defines
    a mask: the positions whose vector has an odd dot product with it. The vectors of `radius`
    positions cannot span the space, so some vector is orthogonal to all of them over GF(2).
    """
    positions = [position for position in range(64) if bits >> position & 1]
    vectors = range(1, 2 ** (radius + 1))
    return [
        sum(
            1 << position
            for index, position in enumerate(positions)
            if (vectors[index % len(vectors)] & vector).bit_count() % 2
        )
        for vector in vectors
    ]


def build_hamming_edges(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges `(a, b)` between the distinct `fingerprint` values.

    The edges form the same connected components as the full set of pairs within the radius.
    """
    masks = covering_masks(settings.radius)
    refined_masks = [
        [mask | extra for extra in covering_masks(settings.radius, _ALL_BITS ^ mask)]
        for mask in masks
    ]
    bucket_key = col("fingerprint").bitwiseAND(col("mask")).alias("bucket")
    entries = fingerprints.select(
        "fingerprint", posexplode(_mask_array(masks)).alias("table", "mask")
    ).select("fingerprint", "table", "mask", bucket_key)

    bucket_sizes = entries.groupBy("table", "bucket").count()
    oversized_buckets = materialize(
        bucket_sizes.filter(col("count") > settings.crowded)
    )
    entry_masks = when(col("count").isNull(), array("mask")).otherwise(
        array(*map(_mask_array, refined_masks))[col("table")]
    )
    buckets = (
        join_lookup(entries, oversized_buckets, ["table", "bucket"])
        .select("fingerprint", explode(entry_masks).alias("mask"))
        .repartition("mask", bucket_key)
        .sortWithinPartitions("mask", bucket_key, "fingerprint")
    )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, bucket_ids in _rebatch_by_bucket(batches):
            roots = _find_component_roots(members, bucket_ids, settings.radius)
            is_non_root = roots != np.arange(len(roots))
            yield pa.record_batch(
                {"a": members[roots[is_non_root]], "b": members[is_non_root]}
            )

    return buckets.mapInArrow(emit_edges, "a bigint, b bigint").distinct()


def find_near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id, component_size)` per row, including duplicates.

    `component_id` is the smallest `doc_id` in the row's connected component, and is null only if
    every id in it is null. Null and empty texts have fingerprint 0 and are linked like any other.
    """
    return _assign_components(docs, settings).select(
        "key.doc_id",
        "fingerprint",
        col("first_key.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the smallest id.

    Null ids sort last. If rows tie on both id and text, the one whose JSON representation sorts
    first is kept.
    """
    is_first = col("key") == col("first_key")
    duplicate_keys = materialize(
        _assign_components(docs, settings)
        .filter(col("component_size") > 1)
        .groupBy("key", is_first.alias("is_first"))
        .count()
        .filter(~col("is_first") | (col("count") > 1))
    )
    deduplicated = filter_by_row_keys(docs, duplicate_keys.select("key"), "left_anti")
    tied_keys = duplicate_keys.filter("is_first").select("key")
    if tied_keys.isEmpty():
        return deduplicated
    row_col = unique_column_name(docs.columns, "row")
    first_row = min_by(struct("*"), to_json(struct("*"))).alias(row_col)
    return deduplicated.union(
        filter_by_row_keys(docs, tied_keys, "left_semi")
        .groupBy(row_key())
        .agg(first_row)
        .select(f"{row_col}.*")
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's `key` and `fingerprint` with its component's `first_key` and size."""
    fingerprint_expr = map_text(
        lambda text: fingerprint(text, settings.shingle_words), "bigint"
    )
    rows = materialize(
        docs.select(row_key().alias("key"), fingerprint_expr.alias("fingerprint"))
    )
    nulls_last = struct(col("key.doc_id").isNull().alias("has_no_id"), "key")
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            F.min(nulls_last).alias("first"), F.count("*").alias("n")
        )
    )

    components = connected_components(build_hamming_edges(fingerprints, settings))
    labelled = materialize(
        fingerprints.join(components, col("fingerprint") == col("node"), "left").select(
            *fingerprints.columns,
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first")["key"].alias("first_key"), F.sum("n").alias("component_size")
    )
    groups = salted_join(
        labelled.select("fingerprint", "component"),
        component_stats,
        ["component"],
        "left",
    )
    return salted_join(rows, groups.drop("component"), ["fingerprint"], "left")


def _mask_array(masks: list[int]) -> Column:
    signed = np.array(masks, np.uint64).view(np.int64)
    return expr(f"array({', '.join(f'{mask}L' for mask in signed)})")


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Regroup sorted batches into `(fingerprints, bucket_ids)` so no bucket spans two batches."""
    members = masks = bucket_ids = np.empty(0, np.int64)
    for batch in batches:
        members = np.concatenate([members, batch["fingerprint"].to_numpy()])
        masks = np.concatenate([masks, batch["mask"].to_numpy()])
        is_new_bucket = (np.diff(masks) != 0) | (np.diff(members & masks) != 0)
        bucket_ids = np.concatenate([[0], np.cumsum(is_new_bucket)])
        tail_start = np.searchsorted(bucket_ids, bucket_ids[-1])
        yield members[:tail_start], bucket_ids[:tail_start]
        members = members[tail_start:]
        masks = masks[tail_start:]
        bucket_ids = bucket_ids[tail_start:]
    yield members, bucket_ids


def _find_component_roots(
    members: np.ndarray, bucket_ids: np.ndarray, radius: int
) -> np.ndarray:
    """Return the smallest index in each member's connected component within its bucket.

    Runs union-find on all buckets at once, comparing members at offset 1, then 2, and so on.
    """
    unsigned = members.view(np.uint64)
    parents = np.arange(len(members))

    def find_roots(nodes: np.ndarray) -> np.ndarray:
        roots = parents[nodes]
        while ((ancestors := parents[roots]) != roots).any():
            roots = ancestors
        parents[nodes] = roots
        return roots

    bucket_ends = np.searchsorted(bucket_ids, bucket_ids, side="right")
    active = np.arange(len(members))
    for offset in count(1):
        active = active[active + offset < bucket_ends[active]]
        if not len(active):
            return find_roots(np.arange(len(members)))
        matches = active[
            np.bitwise_count(unsigned[active] ^ unsigned[active + offset]) <= radius
        ]
        while len(matches):
            left = find_roots(matches)
            right = find_roots(matches + offset)
            needs_merge = left != right
            parents[np.maximum(left, right)[needs_merge]] = np.minimum(left, right)[
                needs_merge
            ]
            matches = matches[needs_merge]
