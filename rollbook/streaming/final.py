"""Incrementally update FINAL from two streams. Either side may arrive first, with any delay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from rollbook.clock import RunClock
from rollbook.operators.columns import lower_case_headers
from rollbook.operators.latest import RECENCY_ORDER, latest_value
from rollbook.operators.pairing import SUFFIXES
from rollbook.operators.skew import Salting
from rollbook.plans.final import (
    FINAL_FIELDS,
    JOIN_KEY,
    build_final,
    cleanse_source,
    is_eligible,
    reconcile,
)
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.sinks.folders import LoadPartitionedTable, numbered
from rollbook.sinks.keyed import IS_PRESENT, KeyedTable, as_upserts
from rollbook.sources.tables import (
    SOURCE_NAMES,
    is_from_source,
    union_sources,
    drop_null_ids,
)
from rollbook.streaming.runner import StreamSettings, apply_stream, start_stream


def append_final_continuously(
    csv: DataFrame,
    sheet: DataFrame,
    final_table: LoadPartitionedTable,
    settings: StreamSettings,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Append a FINAL row for each matched pair as soon as both records have arrived.

    All records are stored in a state table keyed by user. Each micro-batch looks up its users'
    records and runs the batch plan on the new pairs. Hot keys are detected per batch, so a key is
    salted as soon as it becomes skewed, which is not possible with stream-stream join state.
    The lookup only filters the state files, so stored records are shuffled only by the join.
    The first batch, often a full backlog, has no earlier records to filter out or join with.
    """
    source_columns = [
        [
            name
            for name in (JOIN_KEY, *FINAL_FIELDS)
            if name in lower_case_headers(source).columns
        ]
        for source in (csv, sheet)
    ]
    records = union_sources(
        csv.select(*source_columns[0]), sheet.select(*source_columns[1])
    )
    records = records if rules.match_null_keys else drop_null_ids(records)
    state_table = KeyedTable(
        csv.sparkSession,
        f"{settings.checkpoint}/records",
        _with_record_key(records, 0, lit(0)).schema,
        ["user_hash", "batch_no", "row_id"],
        buckets=settings.state_partitions,
        insert_only=True,
    )

    def write_batch(batch_no: int, batch: DataFrame) -> None:
        new_records = _with_record_key(batch, batch_no, monotonically_increasing_id())
        written = state_table.apply(batch_no, as_upserts(new_records))
        has_history = batch_no > 0
        candidates = (
            state_table.candidates_for(new_records, written)
            if has_history
            else state_table.read()
        )
        left, right = (
            candidates.filter(is_from_source(source)).select(
                "batch_no", "row_id", *columns
            )
            for source, columns in zip(SOURCE_NAMES, source_columns, strict=True)
        )
        salting = Salting.measure(left, right, [JOIN_KEY])
        is_new = col("batch_no") == batch_no
        final_rows = build_final(left.filter(is_new), right, clock, rules, salting)
        if has_history:
            final_rows = final_rows.union(
                build_final(
                    left.filter(~is_new), right.filter(is_new), clock, rules, salting
                )
            )
        final_table.write(numbered(batch_no), final_rows)

    return start_stream(
        records, final_table, settings, write_batch, output_mode="append"
    )


def upsert_final_continuously(
    csv: DataFrame,
    sheet: DataFrame,
    final_table: KeyedTable,
    settings: StreamSettings,
    clock: RunClock,
    rules: LayerRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Upsert one FINAL row per user, built from the latest record in each source.

    The state holds only those two records, so a late-arriving older record has no effect. A user
    whose latest records become ineligible is deleted, and is reinserted if eligible again.
    """
    records_with_id = drop_null_ids(union_sources(csv, sheet))
    records = cleanse_source(
        records_with_id, ("source", *RECENCY_ORDER, *FINAL_FIELDS), rules
    )
    values = struct(*FINAL_FIELDS)
    source_suffixes = dict(zip(SOURCE_NAMES, SUFFIXES, strict=True))
    latest_records = records.groupBy("user_id").agg(
        *[
            latest_value(when(is_from_source(source), values), *RECENCY_ORDER).alias(
                source
            )
            for source in source_suffixes
        ]
    )
    pairs = latest_records.filter(
        col("csv").isNotNull() & col("sheet").isNotNull()
    ).withColumns(
        {
            name + suffix: col(source)[name]
            for source, suffix in source_suffixes.items()
            for name in FINAL_FIELDS
        }
    )
    flagged_pairs = pairs.withColumn(
        IS_PRESENT, coalesce(is_eligible(pairs, clock, rules), lit(False))
    )
    return apply_stream(
        reconcile(flagged_pairs, clock, rules, keep=[IS_PRESENT]), final_table, settings
    )


def _with_record_key(records: DataFrame, batch_no: int, row_id: Column) -> DataFrame:
    """Add a unique composite key whose first column is a non-null hash of the user id."""
    return records.withColumns(
        {
            "user_hash": xxhash64(JOIN_KEY),
            "batch_no": lit(batch_no).cast("bigint"),
            "row_id": row_id.cast("bigint"),
        }
    )
