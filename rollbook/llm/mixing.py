"""Mix sources to target weights using full epochs plus a quality-weighted sample.

Each source's target is first filled with as many full epochs as fit. For the remainder, each
document gets an exponential random key divided by its quality; the smallest keys form a weighted
sample without replacement (Efraimidis and Spirakis, "Weighted random sampling with a reservoir",
2006). Documents are selected in key order until their cumulative size reaches the remainder.

The result is one cutoff per source, so it can be applied without shuffling text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rollbook.llm.documents import WORD_PATTERN, unique_column_name, text_or_empty
from rollbook.operators.merging import parallelism
from rollbook.operators.ordered import BLOCK_COLUMN, apply_block_windows, running_total
from rollbook.operators.skew import join_lookup, materialize_with_size
from rollbook.workspace import materialize

# Floor for quality, also used for null and NaN. Such documents are sampled last but stay eligible.
MIN_QUALITY = 1e-6

_BLOCKS_PER_TASK = 3


@dataclass(frozen=True)
class MixSettings:
    """Configuration for mixing sources.

    Attributes:
        weights: Mapping of source name to weight, where `None` is the null source and unlisted
            sources get 0. Alternatively, a sequence assigned round-robin to the sources in code
            point order, nulls last.
        budget: Size of the mix as a multiple of the total corpus size.
        max_epochs: Cap on each target, as a multiple of its source's size. The excess is
            redistributed to the other sources by weight, or left unallocated if all are capped.
        seed: Runs with the same seed select the same documents, regardless of partitioning.
    """

    weights: dict[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, dict) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "A mix needs weights, and none of its figures may be negative"
            )


def size_and_lexical_diversity(words: Column) -> tuple[Column, Column]:
    """Return the word count and lexical diversity (Herdan's C), which serves as a quality score.

    Diversity is the log of the distinct word count divided by the log of the total word count. It
    is about 0.9 for prose of any length and much lower for repetitive text.
    """
    size = F.size(words).cast("bigint")
    return size, try_divide(log1p(F.size(array_distinct(words))), log1p(size))


def measure_documents(docs: DataFrame) -> DataFrame:
    """Return `(doc_id, source, size, quality)` using `size_and_lexical_diversity`.

    Null text has size 0.
    """
    size, quality = size_and_lexical_diversity(col("words"))
    return docs.select("doc_id", "source", _tokenize_text().alias("words")).select(
        "doc_id", "source", size.alias("size"), quality.alias("quality")
    )


def compute_mix_counts(doc_metrics: DataFrame, settings: MixSettings) -> DataFrame:
    """Compute how many copies of each `(doc_id, source, size, quality)` row the mix includes.

    The output columns are `doc_id`, `size`, `source_size`, `target`, `taken` (size times copies),
    `source` and `copies`. Any size and quality metrics can be used, such as token counts and
    classifier scores. Null is treated as its own source. Rows with a null or non-positive size are
    never selected. Each source is within half a document of its target, except that rows with the
    same id, size and quality are included or excluded together.
    """
    metrics = _stored(doc_metrics)
    copies = _copy_count(col("plan"), col("size"), col("quality"), settings)
    return join_lookup(
        metrics, _build_sampling_plans(metrics, settings), ["group"]
    ).select(
        "doc_id",
        "size",
        "plan.source_size",
        "plan.target",
        (col("size") * copies).alias("taken"),
        "group.source",
        copies.alias("copies"),
    )


def mix_documents(docs: DataFrame, settings: MixSettings) -> DataFrame:
    """Replicate each row according to `compute_mix_counts`, appending a zero-based `epoch` column.

    If the input already has an `epoch` column, the new one is prefixed with an underscore.
    """
    words_col, group_col, plan_col, epoch_col = (
        unique_column_name(docs.columns, name)
        for name in ("words", "group", "plan", "epoch")
    )
    plans = _build_sampling_plans(_stored(measure_documents(docs)), settings).toDF(
        group_col, plan_col
    )
    copies = _copy_count(
        col(plan_col), *size_and_lexical_diversity(col(words_col)), settings
    )
    epochs = transform(array_repeat(lit(0), copies.cast("int")), lambda _, index: index)
    return (
        join_lookup(docs.withColumn(group_col, _source_group_key()), plans, [group_col])
        .withColumn(words_col, _tokenize_text())
        .withColumn(epoch_col, explode(epochs))
        .drop(words_col, group_col, plan_col)
    )


def _tokenize_text() -> Column:
    return regexp_extract_all(text_or_empty(), lit(WORD_PATTERN), 0)


def _source_group_key() -> Column:
    """Return a null-safe join key for the source that sorts nulls last."""
    source = col("source").cast("string")
    return struct(source.isNull().alias("is_null"), source.alias("source"))


def _stored(doc_metrics: DataFrame) -> DataFrame:
    size = greatest(col("size").cast("bigint"), lit(0))
    return materialize(
        doc_metrics.select(
            "doc_id", _source_group_key().alias("group"), size.alias("size"), "quality"
        )
    )


def _clamp_quality(quality: Column) -> Column:
    return greatest(nanvl(quality.cast("double"), lit(0.0)), lit(MIN_QUALITY))


def _rank(size: Column, quality: Column, settings: MixSettings) -> Column:
    """Return a row's random sort key within its source. Hashing keeps task retries deterministic."""
    random_bits = shiftrightunsigned(xxhash64(lit(settings.seed), "doc_id", size), 12)
    key = -log((random_bits + 0.5) / 2.0**52) / _clamp_quality(quality)
    return struct(key.alias("key"), col("doc_id").alias("doc_id"))


def _copy_count(
    plan: Column, size: Column, quality: Column, settings: MixSettings
) -> Column:
    is_sampled = coalesce(_rank(size, quality, settings) <= plan["cutoff"], lit(False))
    return when(size > 0, plan["epochs"] + is_sampled.cast("int")).otherwise(0)


def _with_source_weights(sources: DataFrame, settings: MixSettings) -> DataFrame:
    """Add a `weight` column. A sequence is assigned by row number over range-partitioned names."""
    if isinstance(settings.weights, dict):
        weight_cases = [
            when(col("group.source").eqNullSafe(name), float(weight))
            for name, weight in settings.weights.items()
        ]
        return sources.withColumn("weight", coalesce(*weight_cases, lit(0.0)))
    partitioned = materialize(
        sources.repartitionByRange("group").withColumns(
            {"corpus": lit(0), BLOCK_COLUMN: spark_partition_id()}
        )
    )
    numbered = apply_block_windows(
        partitioned, ["corpus"], ["group"], place=running_total(lit(1))
    )
    weights = lit([float(weight) for weight in settings.weights])
    source_weight = weights[(col("place") - 1) % len(settings.weights)]
    return numbered.select(*sources.columns, source_weight.alias("weight"))


def _solve_size_per_weight(
    sources: DataFrame, size_cap: Column, budget: float
) -> float:
    """Solve for the size per unit of weight that uncapped sources get after redistribution.

    Each iteration caps the sources that have reached `size_cap` and redistributes the remaining
    budget to the others. This is Newton's method on a concave function, so it converges in a few
    iterations for any number of sources.
    """
    size_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = size_cap <= col("weight") * size_per_weight
        num_capped, capped_size, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, size_cap).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return size_per_weight
        size_per_weight = max(size_per_weight, (budget - capped_size) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_target_sizes(metrics: DataFrame, settings: MixSettings) -> DataFrame:
    """Return one row per source with its `target` size.

    No single task processes all sources, so this scales to one source per site.
    """
    source_stats = metrics.groupBy("group").agg(
        F.sum("size").alias("source_size"),
        count("*").alias("documents"),
        avg(_clamp_quality(col("quality"))).alias("mean_quality"),
    )
    sources = materialize(_with_source_weights(source_stats, settings))
    total_size, total_docs = (
        sources.agg(F.sum("source_size"), F.sum("documents")).fillna(0).first()
    )
    size_cap = col("source_size") * float(settings.max_epochs)
    target = least(
        size_cap,
        col("weight")
        * _solve_size_per_weight(sources, size_cap, settings.budget * total_size),
    )
    return sources.withColumns(
        {"target": target, "row_share": col("documents") / total_docs}
    )


def _build_sampling_plans(metrics: DataFrame, settings: MixSettings) -> DataFrame:
    """Return `(group, plan)` with each source's size, target, full `epochs` and cutoff rank."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    targets = materialize_with_size(
        _compute_target_sizes(metrics, settings).withColumn("epochs", epochs)
    )

    # Split large sources into key ranges for the running total. Quantiles keep them roughly equal.
    num_blocks = ceil(
        col("row_share") * _BLOCKS_PER_TASK * parallelism(metrics.sparkSession)
    )
    quantile = nanvl(-expm1(-col("rank.key") * col("mean_quality")), lit(0.0))
    ranked = (
        metrics.filter(col("size") > 0)
        .groupBy("group", _rank(col("size"), col("quality"), settings).alias("rank"))
        .agg(F.sum("size").alias("size"))
    )
    remainder = col("target") - col("epochs") * col("source_size")
    with_block_ids = join_lookup(ranked, targets, ["group"]).select(
        *ranked.columns,
        remainder.alias("remainder"),
        floor(quantile * num_blocks).alias(BLOCK_COLUMN)
    )
    cutoffs = (
        apply_block_windows(
            with_block_ids, ["group"], ["rank"], so_far=running_total(col("size"))
        )
        .filter(col("so_far") - col("size") / 2 <= col("remainder"))
        .groupBy("group")
        .agg(F.max("rank").alias("cutoff"))
    )
    plan = struct("source_size", "target", "epochs", "cutoff")
    return materialize_with_size(
        targets.join(cutoffs, "group", "left").select("group", plan.alias("plan"))
    )
