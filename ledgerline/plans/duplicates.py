"""Double loads of the target snapshot and key problems of change batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import duplicates
from ledgerline.sources.tables import read_table


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade ids in more than one target row, NULL ids as one group."""
    return duplicates.duplicate_keys(read_table(spark, data_dir, "tgt_trades"), "trade_id")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first-loaded target row of each trade id group."""
    return duplicates.keep_first(read_table(spark, data_dir, "tgt_trades"), "trade_id", "loaded_at")


def dedup_removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The target rows first-load deduplication discards."""
    return duplicates.removed_duplicates(
        read_table(spark, data_dir, "tgt_trades"), "trade_id", "loaded_at"
    )


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Original, kept and removed row counts of the first-load deduplication."""
    return duplicates.dedup_summary(read_table(spark, data_dir, "tgt_trades"), "trade_id")


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows repeated in every column, once each with their count."""
    return duplicates.exact_duplicates(read_table(spark, data_dir, "tgt_trades"))


def batch_latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each change batch reduced to the latest received row per trade id."""
    batches = read_table(spark, data_dir, "trade_batches")
    return duplicates.keep_latest(batches, ["batch_date", "trade_id"], "received_at").select(
        *batches.columns
    )


def batch_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch date: rows, NULL-key rows, repeated keys and the rows carrying them."""
    return duplicates.batch_key_violations(
        read_table(spark, data_dir, "trade_batches"), "batch_date", "trade_id"
    )
