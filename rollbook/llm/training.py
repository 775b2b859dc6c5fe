"""Fit a classifier on a bounded, deterministic sample of labelled documents."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
)

from rollbook.llm.documents import Preprocessor, iter_text_bytes, text_or_empty

Examples = Iterator[tuple[bytes, int]]


@dataclass(frozen=True)
class SampleLimits:
    """Training sample size limits, applied per class so that a rare class is still represented.

    Documents are sampled in order of their id hash, so reruns select the same ones. Texts are
    never truncated: the one that crosses `text_bytes` is the last one included.
    """

    rows: int = 4_000
    text_bytes: int = 12 * 2**20


def build_training_sample(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Return a `(text, label)` sample in a single partition and in deterministic order.

    `labels` has columns `(doc_id, label)`. Labels other than 0 and 1, and labels with no matching
    document, are ignored. An id with both labels counts as 1, and duplicate rows count once.
    """
    valid_labels = (
        labels.select("doc_id", col("label").cast("int"))
        .filter(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn("draw", xxhash64("doc_id"))
    )
    negative, positive = (
        valid_labels.filter(col("label") == label).orderBy("draw").limit(limits.rows)
        for label in (0, 1)
    )
    sampled = (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(negative.union(positive)), "doc_id")
        .distinct()
    )
    preceding_rows = (
        Window.partitionBy("label")
        .orderBy("draw", "text")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    within_limits = (count("*").over(preceding_rows) < limits.rows) & (
        coalesce(F.sum(octet_length("text")).over(preceding_rows), lit(0))
        < limits.text_bytes
    )
    return (
        sampled.repartition(1)
        .withColumn("fits", within_limits)
        .filter("fits")
        .sortWithinPartitions("label", "draw", "text")
        .select("text", "label")
    )


def fit_on_executor(
    sample: DataFrame,
    fit: Callable[[Examples], list[np.ndarray]],
    preprocess: Preprocessor | None = None,
) -> list[np.ndarray]:
    """Run `fit` on an executor and collect only the fitted arrays to the driver.

    `sample` must have a single partition, as returned by `build_training_sample`.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = (
            example
            for batch in batches
            for example in zip(
                iter_text_bytes(batch["text"], preprocess),
                batch["label"].to_pylist(),
                strict=True,
            )
        )
        arrays = fit(examples)
        shapes = pa.array([array.shape for array in arrays], pa.list_(pa.int64()))
        values = pa.array([array.astype(np.float32).ravel() for array in arrays])
        yield pa.record_batch({"shape": shapes, "values": values})

    fitted = sample.mapInArrow(
        fit_partition, "shape array<bigint>, values array<float>"
    ).toArrow()
    arrays = [
        values.values.to_numpy().reshape(shape.as_py())
        for shape, values in zip(*fitted.columns, strict=True)
    ]
    # Spark launches no task for an empty sample, so fall back to fitting on the driver.
    return arrays or fit(iter(()))


def logistic(margin: float) -> float:
    """Apply the sigmoid function to map a margin to a score in [0, 1]."""
    return float(0.5 + 0.5 * np.tanh(margin / 2))
