"""Cleaning of the all-text legacy extract and of the typed source snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators import cleaning
from ledgerline.sources.tables import read_table

EXTRACT_RULES = dict(numeric=["amount"], required=["trade_date"])


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean extract rows: repeats once, valid amounts as decimal(18,2), dates
    present, commodity upper-cased."""
    raw = read_table(spark, data_dir, "raw_trade_extract")
    return cleaning.clean_records(raw, upper=["commodity"], **EXTRACT_RULES)


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dropped extract row, as it arrived, with its reject_step."""
    raw = read_table(spark, data_dir, "raw_trade_extract")
    return cleaning.rejected_rows(raw, **EXTRACT_RULES)


def clean_drop_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left and removed by each cleaning step, and in total."""
    raw = read_table(spark, data_dir, "raw_trade_extract")
    return cleaning.drop_report(raw, **EXTRACT_RULES)


def clean_typed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The source snapshot with repeats once, amount and trade date present and
    commodity upper-cased."""
    src = read_table(spark, data_dir, "src_trades")
    return cleaning.clean_typed_records(src, required=["amount", "trade_date"], upper=["commodity"])
