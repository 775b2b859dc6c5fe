"""Read a CSV file of any size in parallel, including files with line breaks in quoted fields.

The file is split at line boundaries into chunks of a few megabytes. Whether a chunk starts inside
a quoted field depends on the preceding chunks, so its stats are computed for both cases. A window
over these stats, one small row per chunk, resolves each chunk's quote state and record offset.
Chunks are then parsed independently, and only records that span chunks are shuffled.
"""

import sys
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    get,
    greatest,
    lag,
    last,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    substr,
    try_validate_utf8,
    when,
)

from rollbook.operators.merging import parallelism
from rollbook.operators.skew import join_lookup
from rollbook.sources.csv_text import (
    ends_inside_quotes,
    parse_numbered_records,
    split_fields,
    split_records,
    strip_bom,
)
from rollbook.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# CSV files up to this size are parsed in a single task; larger files are split into chunks.
WHOLE_FILE_BYTES = 16 * 1024 * 1024
CHUNK_BYTES = 4 * 1024 * 1024

_CHUNK_POSITION = ("split_start", "chunk_no")


def decode_lines(lines: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Decode LF-delimited lines from `spark.read.text` into pieces; see `rollbook.sources.scan`."""
    lines_with_split = lines.select(
        col("_metadata.file_path").alias("file_id"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").cast("binary").alias("lines"),
    )
    return _decode_chunks(_split_into_chunks(lines_with_split, chunk_bytes))


def pieces_of_large_files(
    files: DataFrame, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Decode `(file_id, file_bytes)` into pieces, repartitioning the chunks across all tasks."""
    lines_with_split = files.select(
        "file_id",
        lit(0).cast("bigint").alias("split_start"),
        strip_bom(col("file_bytes")).alias("lines"),
    )
    chunks = _split_into_chunks(lines_with_split, chunk_bytes)
    return _decode_chunks(
        chunks.repartition(parallelism(files.sparkSession), "file_id", *_CHUNK_POSITION)
    )


def _decode_chunks(chunks: DataFrame) -> DataFrame:
    text = col("text")
    stats_columns = {
        "if_outside": _chunk_stats(text),
        "if_inside": _chunk_stats(_prepend_quote(text)),
    }
    decoded = chunks.withColumn("text", try_validate_utf8(text.cast("string")))
    chunks = materialize(decoded.withColumns(stats_columns))
    boundaries = materialize(_resolve_chunk_boundaries(chunks.drop("text")))
    parsed = join_lookup(
        chunks, boundaries.filter("readable"), ["file_id", *_CHUNK_POSITION], "inner"
    )
    parsed = parsed.withColumn(
        "texts",
        split_records(when(col("continues"), _prepend_quote(text)).otherwise(text)),
    )

    reassembled = materialize(_reassemble_split_records(parsed))
    record_groups = _extract_complete_records(parsed).unionByName(reassembled)
    first_groups = _extract_complete_records(
        parsed.filter(col("records_before") == 0)
    ).unionByName(reassembled.filter(col("records_before") == 0))
    parsed_headers = first_groups.filter(size("texts") > 0).select(
        "file_id", split_fields(get("texts", 0)).alias("header")
    )
    headers = materialize(
        boundaries.select("file_id").distinct().join(parsed_headers, "file_id", "left")
    )

    data_pieces = join_lookup(record_groups, headers, ["file_id"], "inner").select(
        "file_id",
        lit(False).alias("is_first"),
        "header",
        parse_numbered_records(col("texts"), col("records_before")).alias("records"),
    )
    return data_pieces.unionByName(
        headers.withColumn("is_first", lit(True)), allowMissingColumns=True
    )


def _split_into_chunks(lines_with_split: DataFrame, chunk_bytes: int) -> DataFrame:
    """Regroup each file split's consecutive complete `lines` into roughly equal-sized chunks."""
    id_type = lines_with_split.schema["file_id"].dataType.simpleString()
    return lines_with_split.mapInArrow(
        partial(_iter_chunks, chunk_bytes=chunk_bytes),
        f"file_id {id_type}, split_start bigint, chunk_no bigint, text binary",
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for (file_id, split_start), line_runs in groupby(
        _iter_line_runs(batches), key=itemgetter(0)
    ):
        for chunk_no, text in enumerate(
            _rechunk(map(itemgetter(1), line_runs), chunk_bytes)
        ):
            chunk = dict(
                file_id=file_id, split_start=split_start, chunk_no=chunk_no, text=text
            )
            yield pa.RecordBatch.from_pylist([chunk])


def _iter_line_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], bytes]]:
    """Yield the split key and joined text of consecutive lines in the same batch and file split."""
    for batch in batches:
        file_ids, split_starts, lines = batch.columns
        run_ends = [
            pc.run_end_encode(values).run_ends.to_pylist()
            for values in (file_ids, split_starts)
        ]
        for start, end in pairwise(sorted({0}.union(*run_ends))):
            text = pc.binary_join(pa.ListArray.from_arrays([start, end], lines), b"\n")[
                0
            ]
            yield (
                file_ids[start].as_py(),
                split_starts[start].as_py(),
            ), text.as_py() + b"\n"


def _rechunk(texts: Iterator[bytes], chunk_bytes: int) -> Iterator[bytes]:
    """Split a byte stream into chunks, ending each at the first line break after `chunk_bytes`."""
    buffer = b""
    for text in texts:
        buffer, start = buffer + text, 0
        while end := buffer.find(b"\n", start + chunk_bytes - 1) + 1:
            yield buffer[start:end]
            start = end
        buffer = buffer[start:]
    if buffer:
        yield buffer


def _prepend_quote(text: Column) -> Column:
    """Prepend an opening quote so text that starts inside a quoted field parses correctly."""
    return concat(lit('"'), text)


def _chunk_stats(text: Column) -> Column:
    """Return the record count (null for invalid UTF-8) and whether the text ends inside quotes."""
    records = split_records(text)
    return struct(
        array_size(records).alias("records"),
        ends_inside_quotes(records).alias("ends_open"),
    )


def _resolve_chunk_boundaries(chunk_stats: DataFrame) -> DataFrame:
    """Determine whether each chunk starts or ends mid-record, and how many records precede it.

    A chunk either ends in the same quote state however it starts, which resets the state, or it
    preserves or toggles its starting state. The current state is therefore the state at the last
    reset, inverted once for each toggle since.
    """
    file_window = Window.partitionBy("file_id").orderBy(*_CHUNK_POSITION)
    running_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = file_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    opens_quote = col("if_outside.ends_open")
    stays_open = col("if_inside.ends_open")
    flipped = col("flipped")
    continues = col("continues")
    base_state = last(
        when(opens_quote == stays_open, opens_quote != flipped), ignorenulls=True
    ).over(running_window)
    records_started = when(continues, col("if_inside.records") - 1).otherwise(
        col("if_outside.records")
    )
    return (
        chunk_stats.withColumn(
            "flipped", count_if(opens_quote & ~stays_open).over(running_window) % 2 == 1
        )
        .withColumn("ends_open", coalesce(base_state, lit(False)) != flipped)
        .withColumn("continues", lag("ends_open", 1, False).over(file_window))
        .select(
            "file_id",
            *_CHUNK_POSITION,
            "continues",
            "ends_open",
            (F.sum(records_started).over(running_window) - records_started).alias(
                "records_before"
            ),
            (
                bool_and(records_started.isNotNull()).over(full_window)
                & ~last("ends_open").over(full_window)
            ).alias("readable"),
        )
    )


def _extract_complete_records(parsed: DataFrame) -> DataFrame:
    leading_partial = col("continues").cast("int")
    trailing_partial = col("ends_open").cast("int")
    length = greatest(size("texts") - leading_partial - trailing_partial, lit(0))
    return parsed.select(
        "file_id",
        "records_before",
        F.slice("texts", leading_partial + 1, length).alias("texts"),
    )


def _reassemble_split_records(parsed: DataFrame) -> DataFrame:
    continues = col("continues")
    ends_open = col("ends_open")
    index = col("index")
    is_continuation = continues & (index == 0)
    sorted_fragments = sort_array(collect_list(struct(*_CHUNK_POSITION, "fragment")))[
        "fragment"
    ]
    return (
        parsed.filter(continues | ends_open)
        .withColumn("last_index", size("texts") - 1)
        .select("*", posexplode_outer("texts").alias("index", "fragment"))
        .filter(is_continuation | (ends_open & (index == col("last_index"))))
        .withColumns(
            {
                "records_before": col("records_before") + index - continues.cast("int"),
                "fragment": substr("fragment", is_continuation.cast("int") + 1),
            }
        )
        .groupBy("file_id", "records_before")
        .agg(array(array_join(sorted_fragments, "")).alias("texts"))
    )
