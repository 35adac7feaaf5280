"""Reconciliation of the trade and settlement snapshots, source against target.

Each function takes a session and the folder holding the tables and returns
a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import reconcile
from ledgerline.operators.duplicates import duplicate_keys, keep_first
from ledgerline.functions.columns import all_not_null
from ledgerline.sources.tables import read_table


def _trades(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "src_trades"), read_table(spark, data_dir, "tgt_trades")


def _settlements(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "src_settlements"), read_table(spark, data_dir, "tgt_settlements")


def recon_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source trades whose trade_id never reached the target, all source columns."""
    src, tgt = _trades(spark, data_dir)
    return reconcile.missing_rows(src, tgt, "trade_id")


def recon_extra_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target rows whose trade_id has no source trade (NULL ids included)."""
    src, tgt = _trades(spark, data_dir)
    return reconcile.extra_rows(src, tgt, "trade_id")


def recon_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched trade pairs whose amounts are both present and differ."""
    src, tgt = _trades(spark, data_dir)
    return reconcile.value_mismatches(src, tgt, "trade_id", "amount", carry=["trade_ref"])


def recon_null_safe_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`recon_value_mismatches`, but a lost or invented amount also counts."""
    src, tgt = _trades(spark, data_dir)
    return reconcile.value_mismatches(
        src, tgt, "trade_id", "amount", carry=["trade_ref"], null_safe=True
    )


def recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows, target rows, missing trades and mismatched pairs."""
    src, tgt = _trades(spark, data_dir)
    return reconcile.reconciliation_summary(src, tgt, "trade_id", "amount")


def recon_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount mismatches per trade after the target is reduced to its first load
    (earliest loaded_at, then smallest amount, NULL last)."""
    src, tgt = _trades(spark, data_dir)
    first = keep_first(tgt.filter(all_not_null(["trade_id"])), "trade_id", "loaded_at", ["amount"])
    return reconcile.value_mismatches(src, first, "trade_id", "amount", carry=["trade_ref"])


def settlement_after_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement amount mismatches after the target is reduced to one row per
    settlement_id, the one with the smallest amount (NULL last)."""
    src = read_table(spark, data_dir, "src_settlements")
    tgt = read_table(spark, data_dir, "tgt_settlements").select("settlement_id", "amount")
    kept = keep_first(tgt, "settlement_id", "amount")
    return reconcile.value_mismatches(src, kept, "settlement_id", "amount", carry=["trade_id"])


def recon_column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared column, matched pairs that disagree and pairs of NULL against a value."""
    src, tgt = _trades(spark, data_dir)
    return reconcile.column_mismatch_counts(src, tgt, "trade_id")


def top_amount_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty mismatched pairs with the largest absolute difference."""
    mismatches = recon_value_mismatches(spark, data_dir)
    return reconcile.top_mismatches(
        mismatches,
        20,
        [F.col("difference").desc(), F.col("trade_id").asc(), F.col("target_amount").asc()],
    )


def settlement_missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source settlements whose settlement_id never reached the target."""
    src, tgt = _settlements(spark, data_dir)
    return reconcile.missing_rows(src, tgt, "settlement_id")


def settlement_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched settlements whose amounts differ, one row per differing target copy."""
    src, tgt = _settlements(spark, data_dir)
    return reconcile.value_mismatches(src, tgt, "settlement_id", "amount", carry=["trade_id"])


def settlement_recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows, target rows, missing settlements and mismatched pairs."""
    src, tgt = _settlements(spark, data_dir)
    return reconcile.reconciliation_summary(src, tgt, "settlement_id", "amount")


def settlement_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settlement ids inserted more than once into the target."""
    _, tgt = _settlements(spark, data_dir)
    return duplicate_keys(tgt.filter(F.col("settlement_id").isNotNull()), "settlement_id")


def amount_break_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mismatched trade pairs by how the amount broke (+1.00, a cent lost,
    cents dropped, decimal point shifted, other), with the total difference."""
    return reconcile.break_kind_counts(recon_value_mismatches(spark, data_dir), "source_amount", "target_amount")


def settlement_column_mismatch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared settlement column, matched pairs that disagree and pairs of
    NULL against a value."""
    src, tgt = _settlements(spark, data_dir)
    return reconcile.column_mismatch_counts(src, tgt, "settlement_id")


def trade_settlement_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every source trade against its source settlements: rows, settled
    amount, outstanding amount and UNSETTLED, PARTIAL, SETTLED, OVER_SETTLED
    or UNKNOWN (no amount on either side to compare)."""
    trades = read_table(spark, data_dir, "src_trades").select("trade_id", "trade_ref", "amount")
    settled = (
        read_table(spark, data_dir, "src_settlements")
        .groupBy("trade_id")
        .agg(
            F.count(F.lit(1)).alias("settlement_rows"),
            F.sum("amount").cast("decimal(28,2)").alias("settled_amount"),
        )
    )
    joined = trades.join(settled, "trade_id", "left")
    rows = F.coalesce(F.col("settlement_rows"), F.lit(0))
    amount, paid = F.col("amount"), F.col("settled_amount")
    status = (
        F.when(rows == 0, F.lit("UNSETTLED"))
        .when(amount.isNull() | paid.isNull(), F.lit("UNKNOWN"))
        .when(paid < amount, F.lit("PARTIAL"))
        .when(paid == amount, F.lit("SETTLED"))
        .otherwise(F.lit("OVER_SETTLED"))
    )
    return joined.select(
        "trade_id",
        "trade_ref",
        "amount",
        rows.cast("bigint").alias("settlement_rows"),
        "settled_amount",
        (amount - F.coalesce(paid, F.lit(0))).cast("decimal(29,2)").alias("outstanding"),
        status.alias("coverage_status"),
    )


def recon_status_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched trade pairs whose statuses are both present and differ (exact
    text), with both statuses; target repeats fan out."""
    src, tgt = _trades(spark, data_dir)
    return reconcile.value_mismatches(
        src, tgt, "trade_id", "status", carry=["trade_ref"], difference_name=None
    )


def settlement_extra_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target settlements whose settlement_id has no source settlement."""
    src, tgt = _settlements(spark, data_dir)
    return reconcile.extra_rows(src, tgt, "settlement_id")
