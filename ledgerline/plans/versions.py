"""The trade audit log: newest version per trade, churn, and agreement with
the type 2 history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.columns import differ
from ledgerline.operators.scd2 import current_rows
from ledgerline.operators.versions import latest_version as _latest, version_churn as _churn
from ledgerline.sources.tables import read_table

CHURN_COLUMNS = [
    "trade_id", "trade_ref", "amount", "status", "version_count", "churn_flag", "updated_at",
]


def latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each trade: greatest updated_at (NULL lowest), then
    greatest version_id; all seven columns."""
    log = read_table(spark, data_dir, "trade_versions")
    return _latest(log, "trade_id", "updated_at", tie_break=["version_id"])


def version_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each trade, its version count (repeats included)
    and HIGH_CHURN when the count is above 3."""
    log = read_table(spark, data_dir, "trade_versions")
    return _churn(log, "trade_id", "updated_at", threshold=3, tie_break=["version_id"]).select(
        *CHURN_COLUMNS
    )


def history_vs_dim_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades whose newest audit-log version disagrees with the current type 2
    row on amount or status (both sides present)."""
    newest = latest_version(spark, data_dir).select(
        "trade_id", F.col("amount").alias("history_amount"), F.col("status").alias("history_status")
    )
    current = current_rows(read_table(spark, data_dir, "dim_trades")).select(
        "trade_id", F.col("amount").alias("dim_amount"), F.col("status").alias("dim_status")
    )
    joined = newest.join(current, "trade_id", "inner")
    return joined.filter(
        differ(F.col("history_amount"), F.col("dim_amount"))
        | differ(F.col("history_status"), F.col("dim_status"))
    ).select("trade_id", "history_amount", "dim_amount", "history_status", "dim_status")


def late_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit-log versions captured more than a day after their updated_at,
    once each (repeated deliveries share a version_id), with the delay in
    seconds."""
    log = read_table(spark, data_dir, "trade_versions")
    delay = F.timestamp_diff("SECOND", F.col("updated_at"), F.col("captured_at"))
    # Copies of a version are identical, so filtering first keeps the
    # deduplication to the late rows.
    return (
        log.select("version_id", "trade_id", "updated_at", "captured_at", delay.alias("delay_seconds"))
        .filter(F.col("delay_seconds") > LATE_AFTER_SECONDS)
        .dropDuplicates(["version_id"])
    )


LATE_AFTER_SECONDS = 24 * 60 * 60


def version_time_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trades with several distinct versions stamped with the same
    updated_at, where the newest version is decided by version_id alone;
    one row per (trade_id, updated_at) with the number of distinct versions."""
    log = read_table(spark, data_dir, "trade_versions").filter(F.col("updated_at").isNotNull())
    per_time = log.groupBy("trade_id", "updated_at").agg(F.count_distinct("version_id").alias("versions"))
    return per_time.filter(F.col("versions") > 1)
