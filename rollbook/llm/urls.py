"""Allow or block URLs based on a rules table, using only built-in Spark functions.

Each rule is a regex over a URL's host, path and query. Testing every URL against every rule would
not scale, so each rule is indexed by one token that all of its matches must contain: its literal
token that is least frequent among the URLs. Joining on a URL's tokens then yields a small set of
candidate rules, and only their regexes are evaluated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    when,
)

from rollbook.operators.skew import join_lookup, materialize_with_size, salted_join

# Catch-all token added to every URL. Rules with no complete literal token are indexed by it.
_ANY_TOKEN = ""

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_ANY_SUBDOMAIN = r"^(?:[^/?]*\.)?"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from `(host, path, verdict)` matching a host, its subdomains and a path prefix.

    The longest matching site rule applies, and site rules take precedence over pattern rules. A
    null path matches every path. Rows without a host or a verdict are ignored.
    """
    host = _lower_ascii(col("host"))
    path = coalesce("path", lit(""))
    name = concat(host, path)
    return _build_rules(
        sites,
        kind="site",
        name=name,
        regex=concat(
            lit(_ANY_SUBDOMAIN),
            _escape_regex(host),
            lit("(?![^/?])"),
            _escape_regex(path),
        ),
        outline=concat(name, lit("*")),
        priority=array(lit(1), length(name)),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from `(pattern, verdict)` rows written in Adblock-style filter syntax.

    Patterns are case-insensitive and unanchored by default. `*` matches any text, `^` one
    non-alphanumeric character or either end of the URL, a leading `||` the start of a host label
    and a trailing `|` the end of the URL. `allow` patterns take precedence, then longer patterns.
    Rows without a pattern or a verdict are ignored.
    """
    pattern = col("pattern")
    body = regexp_replace(pattern, r"^\|\||\|\z", "")
    regex = replace(_escape_regex(body), lit(r"\*"), lit(".*"))
    regex = replace(regex, lit(r"\^"), lit(r"(?:[^a-z0-9]|^|\z)"))

    def add_anchors(expr: Column, start: str, end: str, unanchored: str) -> Column:
        return concat(
            when(pattern.startswith("||"), start).otherwise(unanchored),
            expr,
            when(pattern.endswith("|"), end).otherwise(unanchored),
        )

    return _build_rules(
        patterns,
        kind="pattern",
        name=pattern,
        regex=concat(lit("(?is)"), add_anchors(regex, _ANY_SUBDOMAIN, r"\z", "")),
        outline=add_anchors(body, "", "", "*"),
        priority=array(
            lit(0), (col("verdict") == "allow").cast("int"), length(pattern)
        ),
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each distinct rule by its `token` that appears in the fewest URLs."""
    entries = rules.select("rule", explode_outer("tokens").alias("token")).fillna(
        _ANY_TOKEN
    )
    rule_tokens = materialize_with_size(entries.select("token").distinct())
    counts = (
        join_lookup(url_tokens, rule_tokens, ["token"], "left_semi")
        .groupBy("token")
        .count()
    )
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return (
        join_lookup(entries, materialize_with_size(counts), ["token"])
        .groupBy("rule")
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def evaluate_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `(page_id, host, path, rule, verdict, pattern)` for each `(page_id, url)` row.

    `rule` names the applied site rule and `pattern` the applied pattern rule. If no rule matches,
    the verdict is `default`. Priority ties resolve to `block`. A URL that is null or lacks `://`
    has an empty host and path. Addresses are deduplicated, so each is evaluated only once.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    host, path, query = (regexp_extract(url, _URL_PARTS, group) for group in (1, 2, 3))
    addresses = pages.select(
        "page_id", concat(_lower_ascii(host), path, query).alias("address")
    )
    tokens = array_union(
        split(_lower_ascii(col("address")), "[^a-z0-9]+"), array(lit(_ANY_TOKEN))
    )
    url_tokens = (
        addresses.select("address").distinct().withColumn("token", explode(tokens))
    )

    rule_index = materialize_with_size(index_rules(rules, url_tokens))
    best_matches = (
        join_lookup(url_tokens, rule_index, ["token"], "inner")
        .filter(regexp_like("address", col("rule.regex")))
        .groupBy("address")
        .agg(F.max(col("rule").dropFields("regex")).alias("winner"))
    )

    def get_applied_rule_name(kind: str) -> Column:
        return when(col("winner.kind") == kind, col("winner.name"))

    return salted_join(addresses, best_matches, ["address"], "left").select(
        "page_id",
        regexp_extract("address", "^[^/?]*", 0).alias("host"),
        regexp_extract("address", "^[^/?]*([^?]*)", 1).alias("path"),
        get_applied_rule_name("site").alias("rule"),
        coalesce("winner.verdict", lit(default)).alias("verdict"),
        get_applied_rule_name("pattern").alias("pattern"),
    )


def _build_rules(
    df: DataFrame,
    kind: str,
    name: Column,
    regex: Column,
    outline: Column,
    priority: Column,
) -> DataFrame:
    """Build a `rule` struct and its indexable `tokens` for each valid row.

    `outline` is the rule's text with `*` wherever a URL may contain arbitrary characters. A token
    adjacent to a `*` may match only part of a URL token, so it cannot be used as a join key.
    """
    whole_tokens = regexp_extract_all(
        _lower_ascii(outline), lit("(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])"), 0
    )
    rule = struct(
        priority.alias("priority"),
        "verdict",
        lit(kind).alias("kind"),
        name.alias("name"),
        regex.alias("regex"),
    )
    return df.filter((name != "") & col("verdict").isNotNull()).select(
        rule.alias("rule"), whole_tokens.alias("tokens")
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, _UPPER, _UPPER.lower())


def _escape_regex(text: Column) -> Column:
    return regexp_replace(text, r"\p{Punct}", r"\\$0")
