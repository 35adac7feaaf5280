"""Enrichment of the source trades from the commodity lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators import enrich
from ledgerline.operators.duplicates import duplicate_keys
from ledgerline.sources.tables import read_table

KEY = "commodity_code"
ENRICHED_COLUMNS = [
    "trade_id", "trade_ref", "commodity_code", "commodity_name", "amount", "lot_size",
    "trade_value_lots", "currency", "desk_id",
]


def enriched_trades(trades: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every trade once per lookup row of equal code (or once with NULL lookup
    columns), with its value in lots."""
    joined = enrich.enrich(trades, lookup, KEY, ["commodity_name", "lot_size", "currency"])
    return enrich.with_lots(joined).select(*ENRICHED_COLUMNS)


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "src_trades"), read_table(spark, data_dir, "commodity_codes")


def lookup_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source trades whose commodity code has no lookup entry."""
    trades, lookup = _inputs(spark, data_dir)
    return enrich.unmatched_references(trades, lookup, KEY)


def lookup_unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched commodity codes with how many trades carry each."""
    trades, lookup = _inputs(spark, data_dir)
    return enrich.unmatched_codes(trades, lookup, KEY)


def lookup_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source trades with commodity name, lot size, currency and value in lots."""
    trades, lookup = _inputs(spark, data_dir)
    return enriched_trades(trades, lookup)


def lookup_duplicate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity codes listed more than once in the lookup."""
    _, lookup = _inputs(spark, data_dir)
    return duplicate_keys(lookup.filter(F.col(KEY).isNotNull()), KEY)


def enriched_lots_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, total amount and total value in lots per commodity name after enrichment."""
    enriched = lookup_enrich(spark, data_dir)
    return enriched.groupBy("commodity_name").agg(
        F.count(F.lit(1)).alias("trade_rows"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(28,2)").alias("total_amount"),
        F.coalesce(F.sum("trade_value_lots"), F.lit(0)).cast("decimal(28,2)").alias("total_lots"),
    )


def lookup_code_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unmatched commodity codes of the source trades with the lookup codes
    they match once case and white space are ignored."""
    trades, lookup = _inputs(spark, data_dir)
    return enrich.code_suggestions(trades, lookup, KEY)
