"""Exposure of the source trades: net positions against the limit and the
distribution of amounts per commodity code."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.positions import net_positions as _net_positions
from ledgerline.operators.profile import approx_quantiles
from ledgerline.sources.tables import read_table

LIMIT = 50000


def net_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gross buy, gross sell, signed net and limit flag per commodity, by net descending."""
    return _net_positions(read_table(spark, data_dir, "src_trades"), ["commodity"], limit=LIMIT)


def net_positions_by_desk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net positions per (desk, commodity), by net descending."""
    return _net_positions(read_table(spark, data_dir, "src_trades"), ["desk_id", "commodity"], limit=LIMIT)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of amount per commodity code."""
    return approx_quantiles(read_table(spark, data_dir, "src_trades"), ["commodity_code"], "amount")
