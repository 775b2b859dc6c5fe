"""Tests that each quality gate routes every record to exactly one of its two output tables."""

from fractions import Fraction

from rollbook.quality.gates import (
    DELIVERY_KEYS,
    DeliveryThresholds,
    gate_deliveries,
    validate_records,
)
from rollbook.sinks.folders import create_temp_table
from rollbook.sources.tables import read_records
from tests.support.frames import bag
from tests.support.samples import CLOCK


def test_validation_splits_records_without_modifying_them(spark, odd_dir):
    df = read_records(spark, odd_dir)
    valid_table = create_temp_table(spark, "passing")
    quarantine_table = create_temp_table(spark, "quarantine")
    validate_records(df, valid_table, quarantine_table, CLOCK)
    valid_rows = bag(valid_table.read())
    invalid_rows = bag(quarantine_table.read().drop("reasons"))
    assert valid_rows and invalid_rows and valid_rows + invalid_rows == bag(df)


def test_gate_passes_or_quarantines_entire_deliveries(spark, odd_dir):
    df = read_records(spark, odd_dir)
    passed_table = create_temp_table(spark, "passed")
    quarantine_table = create_temp_table(spark, "held")
    thresholds = DeliveryThresholds(other_gender_rows=Fraction(1))
    decisions_df = gate_deliveries(df, passed_table, quarantine_table, thresholds)
    passed_rows, failed_rows = (
        bag(table.read().select(*df.columns))
        for table in (passed_table, quarantine_table)
    )
    assert passed_rows and failed_rows and passed_rows + failed_rows == bag(df)
    failed_df = decisions_df.filter("not passed").select(*DELIVERY_KEYS, "row_count")
    assert bag(quarantine_table.read().groupBy(*DELIVERY_KEYS).count()) == bag(
        failed_df
    )
