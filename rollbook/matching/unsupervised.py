"""Unsupervised record linkage of two sources without ids, equivalent to comparing all pairs.

No cross join is needed. Two records agree on a set of fields if and only if they share the
blocking key built from those fields. The number of pairs that agree on at least those fields is
therefore a sum of products of per-key counts, and inclusion-exclusion gives the exact count for
each agreement pattern. A record's best match is likewise found by looking up its keys. The cost
is linear regardless of how common a name or date is.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce
from itertools import compress, product
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    length,
    lit,
    lpad,
    max_by,
    posexplode,
    struct,
    substr,
    substring,
    when,
    xxhash64,
)

from rollbook.functions.rules import first_matching_condition
from rollbook.matching.link_model import (
    DIFFERENT,
    EQUAL,
    INITIAL,
    MISSING,
    TYPO,
    AgreementPattern,
    LinkModel,
)
from rollbook.matching.people import MATCH_FIELDS
from rollbook.operators.skew import (
    Salting,
    find_hot_keys,
    ensure_min_partitions,
    salted_join,
)
from rollbook.workspace import materialize

# Each key kind flags which components the blocking key includes: the given name's initial, the
# rest of the given name, the family name and the birth date.
_KEY_KINDS = list(product((0, 1), repeat=4))
_GIVEN_LEVELS = {(0, 0): DIFFERENT, (1, 0): INITIAL, (0, 1): TYPO, (1, 1): EQUAL}
# Per-person attributes stored alongside each blocking key.
_CLASS_COLUMNS = ("named", "dated", "female")


def deduplicate_people(df: DataFrame) -> DataFrame:
    """Deduplicate on the match fields, keeping the lowest `row_id`."""
    people = df.groupBy(*MATCH_FIELDS).agg(F.min("row_id").alias("row_id"))
    return ensure_min_partitions(materialize(people))


def count_agreements(left: DataFrame, right: DataFrame) -> dict[AgreementPattern, int]:
    """Count all possible left-right pairs by agreement pattern."""
    all_kinds = range(len(_KEY_KINDS))
    left_counts = (
        _build_blocking_keys(left, all_kinds)
        .groupBy("kind", "key", *_CLASS_COLUMNS)
        .agg(count("*").alias("people"))
    )
    cumulative_counts = (
        left_counts.join(_aggregate_candidates_by_key(right, all_kinds), ["key"])
        .groupBy("kind", *_pair_context_columns())
        .agg(F.sum(col("people").cast("decimal(18,0)") * col("partners")))
    )
    exact_counts = Counter()
    for kind, *context, pair_count in sorted(cumulative_counts.collect()):
        for excluded in _KEY_KINDS:
            flags = [
                flag - drop
                for flag, drop in zip(_KEY_KINDS[kind], excluded, strict=True)
            ]
            if min(flags) >= 0:
                exact_counts[_agreement(flags, *context)] += (-1) ** sum(
                    excluded
                ) * int(pair_count)
    return dict(+exact_counts)


def find_best_matches(
    left: DataFrame, right: DataFrame, model: LinkModel, min_probability: float = 0.5
) -> DataFrame:
    """Return each left row's most likely match in `right`, if it reaches `min_probability`.

    `tied_partners` counts the candidates with the same agreement pattern; the lowest `row_id`
    breaks the tie. Matching relies on the model alone. Without labels it cannot learn that twins
    are different people, so matches with entirely different given names are flagged as
    `suspected_twin`.
    """
    decisions = _build_decision_table(model, min_probability)
    kinds = sorted(set(decisions["kind"].to_pylist()))
    probes = _build_blocking_keys(left, kinds)
    salting = Salting(find_hot_keys(probes, ["key"]))
    candidates = salted_join(
        probes, _aggregate_candidates_by_key(right, kinds), ["key"], salting=salting
    ).select("row_id", "kind", *_pair_context_columns(), "partner_id", "partners")
    join_keys = ["kind", "both_named", "both_dated", "genders"]
    likely_matches = candidates.join(
        broadcast(left.sparkSession.createDataFrame(decisions)), join_keys
    )
    decision_cols = [name for name in decisions.column_names if name not in join_keys]
    matches_by_pattern = likely_matches.groupBy("row_id", *decision_cols).agg(
        F.min("partner_id").alias("partner_id"),
        F.sum("partners").alias("tied_partners"),
    )
    sort_key = struct("match_weight", -col("partner_id"), *decision_cols)
    best_match = max_by(struct("partner_id", *decision_cols, "tied_partners"), sort_key)
    matches = (
        matches_by_pattern.groupBy("row_id")
        .agg(best_match.alias("best"))
        .select("row_id", "best.*")
    )
    return matches.withColumn("suspected_twin", col("given_agreement") == DIFFERENT)


def _build_blocking_keys(people: DataFrame, kinds: Sequence[int]) -> DataFrame:
    """Return one hashed blocking key per person and key kind, with the `_CLASS_COLUMNS`.

    Keys that depend on a missing field are omitted.
    """
    given = col("given")
    # Very short names have too few characters after the initial to indicate a typo.
    given_suffix = when(length(given) > 2, substr(given, lit(2))).otherwise(
        lpad(given, 3, " ")
    )
    key_parts = (substring(given, 1, 1), given_suffix, col("family"), col("birth_date"))
    presence_flags = (col("named"), col("named"), col("named"), col("dated"))

    def build_key(kind: int) -> Column:
        is_complete = reduce(
            and_, compress(presence_flags, _KEY_KINDS[kind]), lit(True)
        )
        return when(
            is_complete, xxhash64(lit(kind), *compress(key_parts, _KEY_KINDS[kind]))
        )

    keys = [
        build_key(kind) if kind in kinds else lit(None)
        for kind in range(len(_KEY_KINDS))
    ]
    classified_df = people.withColumns(
        {
            "named": col("family").isNotNull(),
            "dated": col("birth_date").isNotNull(),
            "female": col("gender") == "F",
        }
    )
    return classified_df.select(
        "row_id",
        *_CLASS_COLUMNS,
        posexplode(array(*keys).cast("array<bigint>")).alias("kind", "key"),
    ).filter(col("key").isNotNull())


def _aggregate_candidates_by_key(people: DataFrame, kinds: Sequence[int]) -> DataFrame:
    """Aggregate candidates by blocking key and class, producing at most twelve rows per key.

    Spark underestimates the size of the exploded keys from the much smaller input, so the merge
    hint is needed to prevent a broadcast join.
    """
    return (
        _build_blocking_keys(people, kinds)
        .groupBy(
            "key", *[col(name).alias(f"partner_{name}") for name in _CLASS_COLUMNS]
        )
        .agg(count("*").alias("partners"), F.min("row_id").alias("partner_id"))
        .hint("merge")
    )


def _pair_context_columns() -> list[Column]:
    """Return the pair attributes not encoded in the key: field presence and gender agreement."""
    same_gender = col("female") == col("partner_female")
    return [
        (col("named") & col("partner_named")).alias("both_named"),
        (col("dated") & col("partner_dated")).alias("both_dated"),
        first_matching_condition(
            {EQUAL: same_gender, DIFFERENT: ~same_gender}, MISSING
        ).alias("genders"),
    ]


def _agreement(
    flags: Sequence[int], both_named: bool, both_dated: bool, gender_level: str
) -> AgreementPattern:
    *given_flags, family_flag, birth_date_flag = flags
    return AgreementPattern(
        _GIVEN_LEVELS[tuple(given_flags)] if both_named else MISSING,
        (DIFFERENT, EQUAL)[family_flag] if both_named else MISSING,
        (DIFFERENT, EQUAL)[birth_date_flag] if both_dated else MISSING,
        gender_level,
    )


def _build_decision_table(model: LinkModel, min_probability: float) -> pa.Table:
    """Build a lookup table of the agreement patterns that reach `min_probability`.

    The table is keyed by key kind and pair context, and has at most 192 rows.
    """
    rows = []
    contexts = product((False, True), (False, True), (MISSING, DIFFERENT, EQUAL))
    for (kind, flags), (both_named, both_dated, gender_level) in product(
        enumerate(_KEY_KINDS), contexts
    ):
        agreement = _agreement(flags, both_named, both_dated, gender_level)
        rows.append(
            {
                "kind": kind,
                "both_named": both_named,
                "both_dated": both_dated,
                "genders": gender_level,
                **{
                    f"{field}_agreement": level
                    for field, level in agreement._asdict().items()
                },
                "match_weight": model.weight(agreement),
                "match_probability": model.probability(agreement),
            }
        )
    meets_threshold = [row["match_probability"] >= min_probability for row in rows]
    return pa.Table.from_pylist(rows).filter(meets_threshold)
