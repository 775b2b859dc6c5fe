"""Similarity join on edit distance, without comparing all pairs of strings.

If a string is split into `k + 1` segments, `k` edits leave at least one intact and near its
original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Candidates are indexed by
segment, and each probe looks up only the buckets for its own substrings.

Strings with a lot in common, such as a popular first name, can still produce an oversized bucket.
Instead of joining that bucket, the shared segment and any common prefix or suffix are stripped
from its strings, and the remainders are reindexed in the same way. Every iteration shortens the
strings, no match is lost, and strings of any length are compared in full.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    col,
    concat,
    count,
    count_if,
    expr,
    floor,
    inline,
    least,
    length,
    levenshtein,
    lit,
    reverse,
    split,
    substr,
    when,
    xxhash64,
    zip_with,
)

from rollbook.operators.columns import with_columns_no_pushdown
from rollbook.operators.skew import (
    Salting,
    join_lookup,
    materialize_with_size,
    salted_join,
    estimate_size,
)
from rollbook.workspace import materialize

# A bucket is joined directly if that takes at most this many comparisons per string in it.
COMPARISONS_PER_TEXT = 100
# Profile buckets for salting only if one exceeds this size; smaller ones cannot overload a task.
LIGHT_BUCKET_TEXTS = 10_000


def edit_distance_join(
    probes: DataFrame,
    candidates: DataFrame,
    probe_col: str,
    candidate_col: str,
    max_edits: int,
    keys: Sequence[str] = (),
    comparisons_per_text: int = COMPARISONS_PER_TEXT,
) -> DataFrame:
    """Join rows with equal `keys` whose strings are within `max_edits`, adding their `distance`.

    An edit inserts, deletes or replaces one code point. Each input must be unique by key and
    string, and should be stored or materialized because it is read repeatedly. The inputs must
    have no column names in common other than the join keys.
    """
    probe_cuts = [
        (segment, shift, length_diff)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        for length_diff in range(
            shift - (max_edits - segment), shift + (max_edits - segment) + 1
        )
    ]
    candidate_cuts = [(segment, 0, 0) for segment in range(max_edits + 1)]

    probes = probes.withColumns({"_bucket": lit(0), "_rest": col(probe_col)})
    candidates = candidates.withColumns(
        {"_bucket": lit(0), "_rest": col(candidate_col)}
    )
    bucket_keys = [*keys, "_bucket"]
    join_inputs, max_bucket_size = [], 0
    while True:
        probes = _index_by_segment(probes, probe_cuts, max_edits)
        candidates = _index_by_segment(candidates, candidate_cuts, max_edits)
        oversized, current_max_size = _find_oversized_buckets(
            probes, candidates, bucket_keys, max_edits, comparisons_per_text
        )
        max_bucket_size = max(max_bucket_size, current_max_size)
        if oversized is None:
            join_inputs.append((probes, candidates))
            break
        sides = (probes, candidates)
        join_inputs.append(
            [join_lookup(side, oversized, bucket_keys, "left_anti") for side in sides]
        )
        probes, candidates = (
            _strip_common_affixes(side, oversized, bucket_keys) for side in sides
        )

    left, right = (
        reduce(DataFrame.unionByName, side) for side in zip(*join_inputs, strict=True)
    )
    # Spark underestimates the size of the exploded candidates; the hint prevents a broadcast join.
    right = right.withColumnRenamed("_rest", "_other_rest").hint("merge")
    salting = Salting() if max_bucket_size <= LIGHT_BUCKET_TEXTS else None
    candidate_pairs = (
        salted_join(left, right, bucket_keys, salting=salting)
        .filter(levenshtein("_rest", "_other_rest", max_edits) >= 0)
        .drop("_bucket", "_rest", "_other_rest")
        .distinct()
    )
    distance = levenshtein(probe_col, candidate_col, max_edits)
    return with_columns_no_pushdown(candidate_pairs, distance=distance).filter(
        col("distance") >= 0
    )


def _index_by_segment(
    rows: DataFrame, cuts: Sequence[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Index each string once per cut, bucketing by the substring the cut removes from `_rest`.

    A cut `(segment, shift, length_diff)` assumes that the string is `length_diff` characters
    longer than its match and contains that segment of the match at an offset of `shift` positions.
    """
    cuts_sql = ", ".join(
        f"struct({segment}, {shift}, {length_diff})"
        for segment, shift, length_diff in cuts
    )
    remainder, segment, start, size = map(col, ("_rest", "_segment", "_start", "_size"))
    match_length = col("_length") - col("_growth")
    segment_text = remainder.substr(start + 1, size)

    def get_segment_start(index: Column) -> Column:
        return floor(index * match_length / (max_edits + 1)).cast("int")

    return (
        rows.withColumn("_length", length(remainder))
        .select(
            "*",
            inline(expr(f"array({cuts_sql})")).alias("_segment", "_shift", "_growth"),
        )
        .withColumns(
            {
                "_start": get_segment_start(segment) + col("_shift"),
                "_size": get_segment_start(segment + 1) - get_segment_start(segment),
            }
        )
        .filter((match_length >= 0) & (start >= 0) & (start + size <= col("_length")))
        .withColumns(
            {
                "_bucket": xxhash64("_bucket", match_length, segment, segment_text),
                "_rest": concat(
                    F.left(remainder, start), substr(remainder, start + size + 1)
                ),
            }
        )
        .select(*rows.columns)
    )


def _find_oversized_buckets(
    probes: DataFrame,
    candidates: DataFrame,
    bucket_keys: Sequence[str],
    max_edits: int,
    comparisons_per_text: int,
) -> tuple[DataFrame | None, int]:
    """Find buckets that are too expensive to join and whose strings are long enough to split.

    Return those buckets (or None if there are none) and the size of the largest bucket overall.
    `_head` and `_tail` hold the common prefix and suffix lengths of each bucket's remainders.
    """
    remainder = col("_rest")
    entries = probes.select(
        *bucket_keys, remainder, lit(False).alias("is_candidate")
    ).union(candidates.select(*bucket_keys, remainder, lit(True)))
    candidate_count = count_if("is_candidate").cast("double")
    pair_count = (count("*") - candidate_count) * candidate_count
    is_splittable = bool_or(col("is_candidate") & (length(remainder) > max_edits))
    is_oversized = (pair_count > comparisons_per_text * count("*")) & is_splittable
    observation = Observation()
    bucket_stats = (
        entries.groupBy(*bucket_keys)
        .agg(is_oversized.alias("is_crowded"), count("*").alias("texts"))
        .observe(observation, F.max("texts").alias("largest"))
    )
    oversized = materialize_with_size(
        bucket_stats.filter("is_crowded").select(*bucket_keys)
    )
    max_bucket_size = observation.get.get("largest") or 0
    if not estimate_size(oversized).rows:
        return None, max_bucket_size

    prefix_length = _common_prefix_length(remainder)
    suffix_length = least(
        _common_prefix_length(reverse(remainder)),
        F.min(length(remainder)) - prefix_length,
    )
    oversized_entries = join_lookup(entries, oversized, bucket_keys, "left_semi")
    affix_lengths = oversized_entries.groupBy(*bucket_keys).agg(
        prefix_length.alias("_head"), suffix_length.alias("_tail")
    )
    return materialize_with_size(affix_lengths), max_bucket_size


def _common_prefix_length(text: Column) -> Column:
    """Aggregate to the longest common prefix length by comparing the min and max strings."""
    char_matches = zip_with(
        split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a == b
    )
    first_mismatch = array_position(char_matches, False)
    return when(first_mismatch > 0, first_mismatch - 1).otherwise(F.min(length(text)))


def _strip_common_affixes(
    rows: DataFrame, crowded: DataFrame, bucket_keys: Sequence[str]
) -> DataFrame:
    prefix_length = col("_head").cast("int")
    suffix_length = col("_tail").cast("int")
    stripped_text = col("_rest").substr(
        prefix_length + 1, length("_rest") - prefix_length - suffix_length
    )
    oversized_entries = join_lookup(rows, crowded, bucket_keys, "inner")
    return materialize(
        oversized_entries.withColumn("_rest", stripped_text)
        .select(*rows.columns)
        .distinct()
    )
