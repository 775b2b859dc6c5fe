"""Select the latest row for each key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct, when

# Order records by export time, breaking ties by ingestion order.
RECENCY_ORDER = ("exported_at", "row_id")


def get_latest_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = RECENCY_ORDER
) -> DataFrame:
    """Return the row with the highest `order` for each key.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per input task.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest_row = max_by(struct(*value_cols), struct(*order))
    return (
        rows.groupBy(*keys).agg(latest_row.alias("_newest")).select(*keys, "_newest.*")
    )


def latest_value(value: Column, *order: Column | str) -> Column:
    """Aggregate to the non-null value with the highest `order`, or null if there is none."""
    return F.max(_with_sort_key(value, order))["_value"]


def earliest_value(value: Column, *order: Column | str) -> Column:
    """Aggregate to the non-null value with the lowest `order`, or null if there is none."""
    return F.min(_with_sort_key(value, order))["_value"]


def _with_sort_key(value: Column, order: Sequence[Column | str]) -> Column:
    return when(value.isNotNull(), struct(*order, value.alias("_value")))
