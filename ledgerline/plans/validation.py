"""Validation of a migration run across the migrated table pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.validate import approx_distinct_keys, validate_row_counts, validation_failures
from ledgerline.sources.tables import read_table

# Migrated tables: name -> (source table, target table, key).
PAIRS = {
    "trades": ("src_trades", "tgt_trades", "trade_id"),
    "settlements": ("src_settlements", "tgt_settlements", "settlement_id"),
}


def rowcount_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of each migrated pair with signed difference and PASS or FAIL."""
    return validate_row_counts(
        {name: (read_table(spark, data_dir, s), read_table(spark, data_dir, t)) for name, (s, t, _) in PAIRS.items()}
    )


def rowcount_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pairs whose row counts differ; none means all passed."""
    return validation_failures(rowcount_validation(spark, data_dir))


def approx_distinct_key_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct keys on both sides of each migrated pair."""
    return approx_distinct_keys(
        {
            name: (read_table(spark, data_dir, s), read_table(spark, data_dir, t), key)
            for name, (s, t, key) in PAIRS.items()
        }
    )
