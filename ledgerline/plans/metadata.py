"""Flattening of the JSON trade metadata."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.flatten import (
    TRADE_METADATA_SCHEMA,
    field_inventory,
    flag_missing,
    flatten_json,
    quality_issues,
)
from ledgerline.sources.tables import read_table


def flattened_metadata(metadata: DataFrame) -> DataFrame:
    """The four metadata fields as columns, with data_quality_flag."""
    flat = flatten_json(metadata, "metadata_json", TRADE_METADATA_SCHEMA)
    return flag_missing(flat, ["counterparty"])


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per metadata row with counterparty, settlement_date, currency and broker_id."""
    return flatten_json(read_table(spark, data_dir, "trade_metadata"), "metadata_json", TRADE_METADATA_SCHEMA)


def json_quality_issues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened rows without a counterparty, flagged MISSING_COUNTERPARTY."""
    return quality_issues(flattened_metadata(read_table(spark, data_dir, "trade_metadata")))


def json_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-level field of the metadata documents, with its value types and
    how many rows hold it, to see what a declared schema would drop."""
    return field_inventory(read_table(spark, data_dir, "trade_metadata"), "metadata_json")
