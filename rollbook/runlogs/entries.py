"""Parse log lines of the form `yyyy-MM-dd HH:mm:ss,SSS | LEVEL | message`."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_xor,
    col,
    count_distinct,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from rollbook.functions.dates import TIMESTAMP_PATTERN
from rollbook.operators.columns import with_columns_no_pushdown
from rollbook.operators.skew import join_lookup, materialize_with_size
from rollbook.workspace import literally, materialize

STAGES = ("setup", "extract", "raw", "final", "connect", "load", "close")

_TIME_WIDTH = len("yyyy-MM-dd HH:mm:ss,SSS")
_ENTRY_PATTERN = rf"\A{TIMESTAMP_PATTERN},\d{{3}} \| [A-Z]+ \| "
_COUNT_PATTERN = r"\d{1,18}"
_NUMBER_PATTERN = r"0[xX][0-9a-fA-F]+|\d+"
_STAGE_MESSAGE_PATTERN = (
    rf"\A(?:(?:{'|'.join(STAGES)}) failed: "
    r"|(?:setup|extract|connect|close) ok\z"
    rf"|(?:raw|final) ok \| Rows: {_COUNT_PATTERN}\z"
    rf"|load ok \| RAW: {_COUNT_PATTERN}, FINAL: {_COUNT_PATTERN}\z)"
)


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a log file, or a directory with one file per installation, in the `run_logs` schema."""
    lines = spark.read.text(literally(path), wholetext=True).select(
        xxhash64("_metadata.file_path").alias("log_id"),
        posexplode(split("value", r"\r?\n")).alias("line_no", "line_text"),
    )
    return lines.withColumn("line_no", col("line_no").cast("bigint") + 1)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse log lines into structured entries, without deduplicating.

    Stage messages populate `stage`, `outcome` (`ok` or `failed`) and any row counts. These columns
    are null for other messages. Truncated lines and error continuation lines are dropped.
    """
    line, message, stage, outcome = map(
        col, ("line_text", "message", "stage", "outcome")
    )
    timestamp_text = replace(substring(line, 1, _TIME_WIDTH), lit(","), lit("."))
    parts = split(line, r" \| ", 3)
    entries = with_columns_no_pushdown(
        lines.filter(line.rlike(_ENTRY_PATTERN)),
        logged_at=timestamp_text.try_cast("timestamp_ntz"),
        log_level=get(parts, 1),
        message=get(parts, 2),
    ).filter(col("logged_at").isNotNull())

    def parse_count(build_stage: str, label: str) -> Column:
        count = regexp_extract(message, rf"(?:Rows|{label}): (\d+)", 1).try_cast(
            "bigint"
        )
        return when((outcome == "ok") & stage.isin(build_stage, "load"), count)

    first_word = substring_index(message, " ", 1)
    second_word = regexp_extract(message, r" (\w+)", 1)
    return (
        with_columns_no_pushdown(
            entries, stage=when(message.rlike(_STAGE_MESSAGE_PATTERN), first_word)
        )
        .withColumn("outcome", when(stage.isNotNull(), second_word))
        .withColumns(
            {
                "raw_rows": parse_count("raw", "RAW"),
                "final_rows": parse_count("final", "FINAL"),
            }
        )
        .drop("line_text")
    )


def parse_stage_entries(lines: DataFrame) -> DataFrame:
    """Return deduplicated stage completion entries, dropping their text before the shuffle."""
    entries = parse_lines(lines.dropna(subset=["log_id", "line_no"]))
    return (
        entries.filter(col("stage").isNotNull()).drop("log_level", "message").distinct()
    )


def summarize_errors(entries: DataFrame) -> DataFrame:
    """Return the failure count, log count and first/last occurrence per stage and `error_kind`.

    Decimal and hexadecimal numbers are masked as `#` and quoted names as `'?'`. Each error is
    grouped under the most frequent error that is a word-level prefix of it, possibly itself.
    """
    error = get(split("message", " failed: ", 2), 1)
    masked = regexp_replace(
        regexp_replace(error, r"'[^']*+'", "'?'"), _NUMBER_PATTERN, "#"
    )
    failures = materialize(
        entries.filter(col("outcome") == "failed")
        .groupBy("stage", masked.alias("error"), "log_id")
        .agg(
            F.count("*").alias("failure_count"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
        .withColumn("error_id", xxhash64("stage", "error"))
    )
    return (
        join_lookup(
            failures, materialize_with_size(_classify_errors(failures)), ["error_id"]
        )
        .groupBy("stage", "error_kind")
        .agg(
            F.sum("failure_count").alias("failure_count"),
            count_distinct("log_id").alias("log_count"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def _classify_errors(failures: DataFrame) -> DataFrame:
    """Map errors to `error_kind`, joining on cumulative prefix hashes to keep long texts cheap."""
    errors = failures.groupBy("error_id", "stage", "error").agg(
        F.sum("failure_count").alias("n")
    )
    words = split("error", " ")
    window = Window.partitionBy("error_id").orderBy("place")
    prefixes = errors.select(
        "error_id", "stage", posexplode(words).alias("place", "word")
    )
    prefixes = prefixes.select(
        "error_id",
        bit_xor(xxhash64("stage", "place", "word")).over(window).alias("words_id"),
    )
    hashes = transform(words, lambda word, index: xxhash64("stage", index, word))
    error_hash = aggregate(
        hashes, lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
    )
    error_lookup = materialize_with_size(
        errors.select(error_hash.alias("words_id"), "error", "n")
    )
    return (
        join_lookup(prefixes, error_lookup, ["words_id"], "inner")
        .groupBy("error_id")
        .agg(F.min(struct(-col("n"), "error"))["error"].alias("error_kind"))
    )
