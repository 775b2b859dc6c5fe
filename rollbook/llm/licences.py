"""Detect licences by the digest of their canonical text, using only built-in Spark functions.

Copies of a licence differ in layout, case, punctuation, list numbers, copyright lines and a few
spellings. Canonicalisation removes these differences, so a hash join on the known licence digests
finds every copy, while any change in wording prevents a match. A licence file matches on its full
text. A notice inside a longer document matches on a complete paragraph or line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_min,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    when,
)

from rollbook.llm.documents import row_key, text_or_empty
from rollbook.operators.skew import join_lookup, materialize_with_size

# Spelling variants that are equivalent in licence text, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "authoris": "authoriz",
    "catalogue": "catalog",
    "centre": "center",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
}

SCOPES = ("text", "paragraph", "line")

# Match a full copyright statement or list number at the start of a line, after any comment markers.
_COPYRIGHT = r"(?:copyright:?\h*+(?:\(c\)|©|\d{4}|[\[<{])|©|\(c\)\h*+\d{4}).*"
_LIST_NUMBER = r"\(?(?:\d{1,2}|[a-z])[.)]\h"
_LINE_START = rf"(?md)^[^\p{{L}}\p{{N}}\n(©]*+(?:{_COPYRIGHT}|{_LIST_NUMBER})"


def canonicalize_lines(text: Column) -> Column:
    """Canonicalise licence text to lower-case letters and digits, preserving line breaks."""
    normalized = regexp_replace(lower(text), _LINE_START, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        normalized = replace(normalized, lit(variant), lit(canonical))
    return regexp_replace(normalized, r"[^\p{L}\p{N}\n]+", "")


def licence_digests(catalogue: DataFrame) -> DataFrame:
    """Return distinct `(digest, licence, permissive)` rows from `(licence, permissive, text)`.

    Rows without text may supply a precomputed digest in an optional `text_digest` column.
    """
    precomputed = (
        col("text_digest").cast("string")
        if "text_digest" in catalogue.columns
        else lit(None)
    )
    digest = coalesce(_digest(col("lines")), precomputed)
    return (
        catalogue.withColumn("lines", canonicalize_lines(text_or_empty()))
        .select(digest.alias("digest"), "licence", "permissive")
        .dropna(subset=["digest", "licence"])
        .distinct()
    )


def scan_licences(docs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return `(doc_id, digest, licences, scope, permissive)` for each distinct document.

    `digest` is the hash of the full canonical text, or null if that has no letters or digits.
    `licences` is the sorted list of matches, and `scope` is the broadest of `SCOPES` that matched.
    If the full text matches, paragraph and line matches are ignored. `permissive` is true if all
    matched licences are permissive; like `scope`, it is null when nothing matches. Rows are
    deduplicated by id and text. Only digests are shuffled.
    """
    lines = col("lines")
    segments = array(array(lines), split(lines, "\n{2,}"), split(lines, "\n"))
    digests = (
        docs.select(
            row_key().alias("key"), canonicalize_lines(text_or_empty()).alias("lines")
        )
        .select("key", posexplode(segments).alias("scope", "parts"))
        .select("key", "scope", explode("parts").alias("part"))
        .select("key", "scope", _digest(col("part")).alias("digest"))
    )
    is_full_text = col("scope") == 0
    is_match = col("licence").isNotNull()
    licence_match = when(is_match, struct("licence", "permissive"))
    matches_by_doc = (
        join_lookup(
            digests, materialize_with_size(licence_digests(catalogue)), ["digest"]
        )
        .filter(is_full_text | is_match)
        .groupBy("key")
        .agg(
            F.max(when(is_full_text, col("digest"))).alias("digest"),
            F.min(when(is_match, col("scope"))).alias("scope"),
            collect_set(when(is_full_text, licence_match)).alias("entire"),
            collect_set(licence_match).alias("anywhere"),
        )
    )
    reported_matches = when(is_full_text, col("entire")).otherwise(col("anywhere"))
    return matches_by_doc.select(
        "key.doc_id",
        "digest",
        sort_array(array_distinct(reported_matches["licence"])).alias("licences"),
        get(lit(list(SCOPES)), col("scope")).alias("scope"),
        array_min(reported_matches["permissive"]).alias("permissive"),
    )


def _digest(lines: Column) -> Column:
    return sha2(nullif(replace(lines, lit("\n"), lit("")), lit("")), 256)
