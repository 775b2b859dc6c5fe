"""Track user record versions and their validity periods as an SCD Type 2 dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from rollbook.functions.codes import gender_code
from rollbook.functions.dates import format_stored_date, parse_date
from rollbook.operators.latest import get_latest_rows
from rollbook.operators.ordered import (
    BLOCK_COLUMN,
    apply_block_windows,
    following,
    previous_value,
    running_total,
    with_time_blocks,
)
from rollbook.plans.rules import DEFAULT_RULES, LayerRules
from rollbook.schemas import BIGINT, CSV_FIELDS, STRING, TIMESTAMP, build_schema
from rollbook.sinks.keyed import KeyedTable, as_upserts
from rollbook.workspace import materialize

_TRACKED_FIELDS = dict.fromkeys(CSV_FIELDS, STRING)
OBSERVATION_SCHEMA = build_schema(
    user_id=BIGINT, exported_at=TIMESTAMP, row_id=BIGINT, **_TRACKED_FIELDS
)
HISTORY_SCHEMA = build_schema(
    user_id=BIGINT,
    version_no=BIGINT,
    **_TRACKED_FIELDS,
    valid_from=TIMESTAMP,
    valid_to=TIMESTAMP,
)


class UserHistory:
    """A persisted SCD Type 2 history that supports out-of-order data.

    A late-arriving record can split a version in two, with the second part starting at a record
    that previously introduced no change. Every cleansed record is therefore stored as an
    *observation*, and a merge rebuilds each affected user's versions from all their observations.
    Both tables are bucketed by user, and only the affected users' buckets are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: LayerRules = DEFAULT_RULES,
        buckets: int | None = None,
    ) -> None:
        def build_keyed_table(name: str, schema: StructType, *keys: str) -> KeyedTable:
            return KeyedTable(
                spark, f"{path}/{name}", schema, ["user_id", *keys], buckets=buckets
            )

        self.rules = rules
        self._sightings = build_keyed_table(
            "sightings", OBSERVATION_SCHEMA, "exported_at", "row_id"
        )
        self._versions = build_keyed_table("versions", HISTORY_SCHEMA, "version_no")

    def read(self) -> DataFrame:
        """Return one row per user and version. `valid_to` is null for the current version."""
        return self._versions.read()

    def versions_of(self, users_df: DataFrame) -> DataFrame:
        """Return all versions of the given users, reading only their buckets."""
        return self._versions.rows_for(users_df)

    def merge(self, batch_no: int, batch_df: DataFrame) -> None:
        """Merge landed CSV records. Batch numbers must increase; replaying the last is a no-op."""
        if self._versions.has_batch(batch_no):
            return
        cleansed_df = cleanse_observations(batch_df, self.rules)
        self._sightings.apply(batch_no, as_upserts(cleansed_df))
        if self._versions.exists():
            rebuilt_df = build_versions(
                materialize(self._sightings.rows_for(cleansed_df))
            )
            self._versions.exchange(batch_no, self.versions_of(cleansed_df), rebuilt_df)
        else:
            self._versions.apply(
                batch_no, as_upserts(build_versions(self._sightings.read()))
            )


def cleanse_observations(df: DataFrame, rules: LayerRules = DEFAULT_RULES) -> DataFrame:
    """Drop records with a null user id and normalize gender and birth date to the RAW format."""
    cleansed_columns = {
        "gender": gender_code(col("gender"), rules.gender_codes),
        "dob": format_stored_date(parse_date(col("dob"), rules.date_forms)),
    }
    valid_df = df.filter(col("user_id").isNotNull())
    return valid_df.withColumns(cleansed_columns).select(*OBSERVATION_SCHEMA.names)


def build_versions(observations_df: DataFrame) -> DataFrame:
    """Start a new version whenever a user's tracked fields change, in export order.

    Ties on export time are resolved by keeping the last record ingested. Hot keys, such as a
    shared guest account, are split into time blocks to reduce skew.
    """
    keys, order_by = ["user_id"], ["exported_at"]
    blocks_df = with_time_blocks(observations_df, keys, "exported_at")
    deduplicated_df = get_latest_rows(
        blocks_df, [*keys, BLOCK_COLUMN, *order_by], ["row_id"]
    )
    tracked_values = struct(*_TRACKED_FIELDS)
    changes_df = (
        apply_block_windows(
            deduplicated_df, keys, order_by, before=previous_value(tracked_values)
        )
        .filter(~tracked_values.eqNullSafe(col("before")))
        .drop("before", "row_id")
    )
    versions_df = apply_block_windows(
        changes_df,
        keys,
        order_by,
        version_no=running_total(lit(1)),
        valid_to=following(col("exported_at")),
    )
    return versions_df.withColumnRenamed("exported_at", "valid_from").select(
        *HISTORY_SCHEMA.names
    )
