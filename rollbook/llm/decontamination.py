"""Detect benchmark contamination in documents using only built-in Spark functions.

Every document window with the same length as a benchmark item is a potential match, as is any
whole document that is shorter than the item:

1. A matching window can miss only a small fraction of the item's weight, so it must contain one of
   the item's rarest shingles. Joining on those yields all candidate passage-item pairs (the prefix
   filter of Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data
   cleaning", ICDE 2006).
2. Running sums over each pair give an upper bound on the similarity of each of its windows.
3. Windows whose bound meets the threshold are verified by their exact weighted Jaccard similarity.

No step is approximate: the result is the same as comparing every window with every item.

Shingles that occur in more items get lower weights, so benchmark boilerplate does not cause a
match. A window can pass step 3 only if the fraction of its shingles found in the benchmark meets
the threshold. A first pass therefore shuffles only counts of benchmark shingles, and a second
extracts the passages with enough of them. This avoids shuffling text for common phrases that
happen to occur in a large benchmark.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_remove,
    array_repeat,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    expr,
    first,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    max_by,
    md5,
    min_by,
    pmod,
    posexplode,
    sequence,
    shiftright,
    sort_array,
    split,
    struct,
    unhex,
    when,
    xxhash64,
)

from rollbook.llm.documents import filter_by_row_keys, row_key, text_or_empty
from rollbook.operators.skew import join_lookup, materialize_with_size
from rollbook.workspace import materialize

# Weight of a shingle found in at most one item. It drops by one each time the item count doubles.
FULL_WEIGHT = 8
_WEIGHT_MASK = 2 ** FULL_WEIGHT.bit_length() - 1

# The Bloom filter has at most this many rows of three numbers, regardless of benchmark size.
_FILTER_SLOTS = 2**20
_MIN_TILE_STRIDE = 64


@dataclass(frozen=True)
class WindowMatchSettings:
    """Settings for matching document windows to benchmark items.

    Attributes:
        shingle_words: Words per shingle, where a word is a lowercased run of letters and digits.
            Shorter items have no shingles and never match, as a match could be coincidental.
        min_similarity: Minimum weighted Jaccard similarity between the two shingle multisets.
        part_shingles: Maximum shingles per part. A longer item, such as a whole book, is split into
            equal parts that cover all its shingles. A match on any part is a match for the item.
    """

    shingle_words: int = 5
    min_similarity: float = 0.8
    part_shingles: int = 4_096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "A shingle needs a word, and the similarity must be above 0, up to 1"
            )
        if self.part_shingles < 1:
            raise ValueError("A part needs a shingle")


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WindowMatchSettings = WindowMatchSettings(),
) -> DataFrame:
    """Find the best-matching window for each document and each `(item_id, text)` it contains.

    Returns the document's `key`, `item_id`, `similarity`, `first_word` (zero-based; ties go to the
    earliest window) and `n_words`. Items with identical words are deduplicated, keeping the lowest
    id. An item that is split into parts is reported once, using its best part. Null texts on either
    side never match.
    """
    items, item_shingles, weights = _build_weighted_items(benchmark, settings)
    max_item_size = items.agg(F.max("size")).first()[0] or 1
    occurrences = materialize(
        _extract_passages(
            docs, _find_candidate_spans(docs, weights, max_item_size, settings)
        )
    )
    pairs = _find_candidate_pairs(
        occurrences, _select_rarest_shingles(item_shingles, settings), settings
    )
    windows = _find_candidate_windows(
        _with_running_sums(pairs, item_shingles, weights, settings), settings
    )
    verified = materialize_with_size(_verify_candidates(windows, items, settings))

    first_word = col("offset") + col("start")
    match_details = struct("similarity", first_word.alias("first_word"), "n_words")
    return (
        join_lookup(occurrences.drop("words"), verified, ["passage"], "inner")
        .groupBy("key", "item.digest", "item_id")
        .agg(
            max_by(match_details, struct("similarity", -first_word, "n_words")).alias(
                "best"
            )
        )
        .select("key", "item_id", "best.*")
    )


def build_contamination_report(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WindowMatchSettings = WindowMatchSettings(),
) -> DataFrame:
    """Return a `contaminated` flag and the best match, if any, for each row including duplicates."""
    match_details = struct("item_id", "similarity", "first_word", "n_words")
    matches_by_doc = (
        find_benchmark_matches(docs, benchmark, settings)
        .groupBy("key")
        .agg(
            count("*").alias("n_items"),
            min_by(match_details, struct(-col("similarity"), match_details)).alias(
                "best"
            ),
        )
    )
    return (
        docs.select(row_key().alias("key"))
        .join(matches_by_doc, "key", "left")
        .select(
            "key.doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            coalesce("n_items", lit(0)).alias("n_items"),
            "best.*",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: WindowMatchSettings = WindowMatchSettings(),
) -> DataFrame:
    """Drop rows that contain a benchmark item. If the benchmark is empty, all rows are kept."""
    contaminated_keys = materialize_with_size(
        find_benchmark_matches(docs, benchmark, settings).select("key").distinct()
    )
    return filter_by_row_keys(docs, contaminated_keys, "left_anti")


def _tokenize_text() -> Column:
    return array_remove(split(lower(text_or_empty()), r"[^\p{L}\p{M}\p{N}]+"), "")


def _digest(words_col: str) -> Column:
    return unhex(md5(array_join(words_col, " ")))


def _explode_shingles(
    df: DataFrame, settings: WindowMatchSettings, spare: int = 0
) -> DataFrame:
    """Explode `words` into a row per shingle and `position`, plus `spare` trailing padding rows."""
    width = settings.shingle_words
    last_position = F.size("words") - width + spare
    positions = when(F.size("words") >= width, sequence(lit(0), last_position))
    shingle = xxhash64(
        *(get("words", col("position") + offset) for offset in range(width))
    )
    return df.withColumn("position", explode(positions)).withColumn("shingle", shingle)


def _pack_shingle_weight(weight: Column) -> Column:
    """Pack a weight into the low bits of the shingle hash, so entries sort as plain integers."""
    return col("shingle").bitwiseAND(~_WEIGHT_MASK) + weight


def _split_benchmark_items(
    benchmark: DataFrame, settings: WindowMatchSettings
) -> DataFrame:
    """Split distinct items into `(item, item_id, words)` parts; `item` is `(digest, part)`."""
    overlap = settings.shingle_words - 1
    start, end = (
        expr(f"int({part} * shingles div parts)") for part in ("part", "(part + 1)")
    )
    return (
        benchmark.groupBy(_tokenize_text().alias("words"))
        .agg(F.min("item_id").alias("item_id"))
        .withColumns(
            {"digest": _digest("words"), "shingles": F.size("words") - overlap}
        )
        .filter(col("shingles") > 0)
        .withColumn("parts", ceil(col("shingles") / settings.part_shingles))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
        .select(
            struct("digest", "part").alias("item"),
            "item_id",
            F.slice("words", start + 1, end - start + overlap).alias("words"),
        )
    )


def _build_weighted_items(
    benchmark: DataFrame, settings: WindowMatchSettings
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return distinct items with their multisets, per-item shingle counts, and shingle weights.

    Each shingle has a `weight`, the number of items that contain it (`holders`) and the size of
    the smallest such item (`shortest`).
    """
    size = F.size("words") - settings.shingle_words + 1
    shingle_counts = materialize(
        _explode_shingles(_split_benchmark_items(benchmark, settings), settings)
        .groupBy("item", "item_id", size.alias("size"), "shingle")
        .count()
    )
    weight = greatest(FULL_WEIGHT - F.length(F.bin(count("*"))) + 1, lit(1)).cast(
        "bigint"
    )
    weights = materialize_with_size(
        shingle_counts.groupBy("shingle").agg(
            weight.alias("weight"),
            count("*").alias("holders"),
            F.min("size").alias("shortest"),
        )
    )
    item_shingles = join_lookup(shingle_counts, weights, ["shingle"], "inner")
    entries = array_repeat(
        _pack_shingle_weight(col("weight")), col("count").cast("int")
    )
    items = item_shingles.groupBy("item", "item_id", "size").agg(
        flatten(collect_list(entries)).alias("bag")
    )
    return materialize_with_size(items), item_shingles, weights


def _select_rarest_shingles(
    item_shingles: DataFrame, settings: WindowMatchSettings
) -> DataFrame:
    """Select each item's prefix: enough of its rarest shingles that the rest cannot match alone."""
    weight_sum = F.sum(col("weight") * col("count"))
    item_window = Window.partitionBy("item")
    most_frequent_first = item_window.orderBy(desc("holders"), "shingle")
    totals = {
        "item_weight": weight_sum.over(item_window),
        "so_far": weight_sum.over(most_frequent_first),
    }
    return materialize_with_size(
        item_shingles.withColumns(totals)
        .filter(col("so_far") / col("item_weight") >= settings.min_similarity)
        .select("shingle", "item", "size", "item_weight")
    )


def _prefilter_shingles(
    docs: DataFrame, weights: DataFrame, settings: WindowMatchSettings
) -> DataFrame:
    """Return the document shingles that pass a Bloom filter of the benchmark shingles.

    `shortest` is a lower bound on the length of any matching window that contains the shingle.
    False positives, and slot collisions that lower `shortest`, only add work downstream.
    """
    slot = pmod(shiftright("shingle", 18), lit(_FILTER_SLOTS)).alias("slot")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, int(shingle >> {shift} & 63))" for shift in (0, 6, 12)
        )
    )
    bloom_filter = weights.groupBy(slot).agg(
        bit_or(bitmask).alias("known_bits"), F.min("shortest").alias("shortest")
    )
    return (
        _explode_shingles(
            docs.select(row_key().alias("key"), _tokenize_text().alias("words")),
            settings,
        )
        .withColumns(
            {"slot": slot, "n_shingles": F.size("words") - settings.shingle_words + 1}
        )
        .join(broadcast(bloom_filter), "slot")
        .filter(col("known_bits").bitwiseAND(bitmask) == bitmask)
        .withColumn("shortest", least("shortest", "n_shingles"))
    )


def _find_candidate_spans(
    docs: DataFrame,
    weights: DataFrame,
    max_item_size: int,
    settings: WindowMatchSettings,
) -> DataFrame:
    """Return `(key, spans)`, where the word spans cover every window that could match.

    Documents are split into tiles that overlap by the longest item, so each window fits in one.
    Tiles with too few Bloom filter hits are dropped. The rest are trimmed to their hits, padded on
    each side by the maximum number of misses that a matching window could have.
    """
    stride = max(_MIN_TILE_STRIDE, max_item_size)
    tiles_sql = f"sequence(greatest(position - {max_item_size - 1}, 0) div {stride}, position div {stride})"
    candidate_tiles = (
        _prefilter_shingles(docs, weights, settings)
        .withColumn("tile", explode(expr(tiles_sql)))
        .groupBy("key", (col("tile") * stride).cast("int").alias("tile_start"))
        .agg(
            least(count("*"), lit(max_item_size)).alias("known"),
            F.min("shortest").alias("shortest"),
            F.min("position").alias("first"),
            F.max("position").alias("last"),
        )
        .filter(col("known") / col("shortest") >= settings.min_similarity)
    )

    padding = ceil(col("known") * (1 / settings.min_similarity - 1)).cast("int")
    next_tile = col("tile_start") + stride
    start = greatest(col("first") - padding, "tile_start")
    end = (
        least(col("last") + padding, next_tile + max_item_size - 2)
        + settings.shingle_words
    )
    span = struct(start.alias("offset"), (end - start).alias("length"))
    return (
        candidate_tiles.filter(start < next_tile)
        .groupBy("key")
        .agg(collect_list(span).alias("spans"))
    )


def _extract_passages(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Extract each span's `key`, `offset` and `words`, with a `passage` deduplication key.

    `passage` holds the `digest` of the words and, if they are an entire document, their count as
    `whole_words`.
    """
    texts = docs.select(row_key().alias("key"), "text")
    words = F.slice("words", col("offset") + 1, col("length"))
    whole_words = when(F.size("words") == col("n_words"), col("n_words"))
    passage_key = struct(
        _digest("words").alias("digest"), whole_words.alias("whole_words")
    )
    return (
        join_lookup(texts, materialize_with_size(spans), ["key"], "inner")
        .withColumn("words", _tokenize_text())
        .select("key", "words", inline("spans"))
        .select("key", "offset", F.size("words").alias("n_words"), words.alias("words"))
        .select("key", "offset", "words", passage_key.alias("passage"))
    )


def _find_candidate_pairs(
    occurrences: DataFrame, prefix_shingles: DataFrame, settings: WindowMatchSettings
) -> DataFrame:
    """Pair each distinct passage with every item that has a prefix shingle in that passage.

    `length` is the pair's window size in shingles. `words` is trimmed to the range of windows that
    contain a prefix shingle, and `skipped` is the word offset of that range within the passage.
    """
    passages = occurrences.groupBy("passage").agg(first("words").alias("words"))
    length = least("size", col("passage.whole_words") - settings.shingle_words + 1)
    pairs = (
        join_lookup(
            _explode_shingles(passages, settings).drop("words"),
            prefix_shingles,
            ["shingle"],
            "inner",
        )
        .groupBy("passage", "item", "item_weight", length.alias("length"))
        .agg(F.min("position").alias("first"), F.max("position").alias("last"))
    )
    start = greatest(col("first") - col("length") + 1, lit(0))
    end = col("last") + col("length") + settings.shingle_words - 1
    return (
        pairs.join(passages, "passage")
        .withColumns(
            {"skipped": start, "words": F.slice("words", start + 1, end - start)}
        )
        .drop("first", "last")
    )


def _with_running_sums(
    pairs: DataFrame,
    item_shingles: DataFrame,
    weights: DataFrame,
    settings: WindowMatchSettings,
) -> DataFrame:
    """Add each pair's `shingles` and the running `sums` before and after each shingle.

    The sums track the total weight (`weight`) and the weight of shingles also in the item (`held`).
    """
    item_shingle_weights = materialize_with_size(
        item_shingles.select("item", "shingle", col("weight").alias("held"))
    )
    shingles = _explode_shingles(pairs, settings, spare=1).drop("words")
    weighted = join_lookup(
        join_lookup(shingles, weights, ["shingle"]),
        item_shingle_weights,
        ["item", "shingle"],
    )
    pair_window = Window.partitionBy("passage", "item")
    preceding_rows = pair_window.orderBy("position").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = [
        coalesce(F.sum(name).over(preceding_rows), lit(0)).alias(name)
        for name in ("weight", "held")
    ]
    entry = struct("position", _pack_shingle_weight(lit(0)).alias("shingle"), "sums")
    return (
        weighted.withColumn("weight", coalesce("weight", lit(FULL_WEIGHT)))
        .withColumn("sums", struct(*sums))
        .groupBy("passage", "item", "item_weight", "length", "skipped")
        .agg(sort_array(collect_list(entry)).alias("steps"))
        .withColumns({"shingles": col("steps.shingle"), "sums": col("steps.sums")})
        .drop("steps")
    )


def _weighted_jaccard(shared_weight: Column) -> Column:
    return shared_weight / (col("weight") + col("item_weight") - shared_weight)


def _find_candidate_windows(
    pairs: DataFrame, settings: WindowMatchSettings
) -> DataFrame:
    """Return each pair's windows whose similarity upper bound meets the threshold.

    The bound assumes that each shared shingle occurs at least as often in the item as in the window.
    """
    weight, shared_weight = (
        col("after")[name] - col("before")[name] for name in ("weight", "held")
    )
    return (
        pairs.select("*", posexplode("sums").alias("position", "before"))
        .withColumn("after", get("sums", col("position") + col("length")))
        .withColumn("weight", weight)
        .filter(
            _weighted_jaccard(least(shared_weight, "item_weight"))
            >= settings.min_similarity
        )
        .select(
            "passage",
            "item",
            "item_weight",
            "length",
            "weight",
            (col("skipped") + col("position")).alias("start"),
            F.slice("shingles", col("position") + 1, col("length")).alias("window"),
        )
    )


def _intersection_weight(window_shingles: Column, item_shingles: Column) -> Column:
    """Compute the intersection weight of two `_pack_shingle_weight` multisets in a single pass.

    Window entries have weight 0, so they sort before item entries for the same shingle. Each item
    entry then consumes one unmatched window entry, if any remain.
    """

    def accumulate(acc: Column, entry: Column) -> Column:
        weight = entry.bitwiseAND(_WEIGHT_MASK)
        unmatched = when(acc["shingle"] == entry - weight, acc["unpaired"]).otherwise(0)
        return struct(
            (entry - weight).alias("shingle"),
            (unmatched + when(weight == 0, 1).otherwise(-1)).alias("unpaired"),
            (acc["shared"] + when(unmatched > 0, weight).otherwise(0)).alias("shared"),
        )

    initial = expr("struct(0L AS shingle, 0 AS unpaired, 0L AS shared)")
    return aggregate(
        sort_array(concat(window_shingles, item_shingles)), initial, accumulate
    )["shared"]


def _verify_candidates(
    candidates: DataFrame, items: DataFrame, settings: WindowMatchSettings
) -> DataFrame:
    """Return the most similar window for each passage-item pair, if it meets the threshold."""
    joined = join_lookup(candidates, items, ["item"], "inner")
    scored = joined.withColumn(
        "shared", _intersection_weight(col("window"), col("bag"))
    )
    similarity = _weighted_jaccard(col("shared"))
    best = F.max(
        struct(similarity.alias("similarity"), (-col("start")).alias("earliness"))
    )
    n_words = col("length") + settings.shingle_words - 1
    return (
        scored.groupBy("passage", "item", "item_id", n_words.alias("n_words"))
        .agg(
            best["similarity"].alias("similarity"), (-best["earliness"]).alias("start")
        )
        .filter(col("similarity") >= settings.min_similarity)
    )
