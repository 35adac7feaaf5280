"""Declared schemas of the trade migration tables and a Parquet loader.

Declaring the schema avoids an inference scan per read and pins the types
every operator relies on: money is ``decimal(18,2)``, times are
``timestamp_ntz`` and ids are 64-bit.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TRADE_COLUMNS = (
    "trade_id bigint, trade_ref string, commodity string, commodity_code string, "
    "amount decimal(18,2), direction string, desk_id string, trade_date date, "
    "status string, loaded_at timestamp_ntz"
)

SCHEMAS: dict[str, str] = {
    "commodity_codes": "commodity_code string, commodity_name string, lot_size int, currency string",
    "src_trades": TRADE_COLUMNS,
    "tgt_trades": TRADE_COLUMNS,
    "trade_versions": (
        "version_id bigint, trade_id bigint, trade_ref string, amount decimal(18,2), "
        "status string, updated_at timestamp_ntz, captured_at timestamp_ntz"
    ),
    "raw_trade_extract": (
        "trade_id string, commodity string, amount string, trade_date string, desk_id string"
    ),
    "trade_metadata": "trade_id bigint, trade_ref string, metadata_json string, loaded_at date",
    "dim_trades": (
        "trade_id bigint, trade_ref string, amount decimal(18,2), status string, "
        "desk_id string, is_current boolean, valid_from date, valid_to date"
    ),
    "trade_batches": (
        "trade_id bigint, trade_ref string, amount decimal(18,2), status string, "
        "desk_id string, batch_date date, received_at timestamp_ntz"
    ),
    "src_settlements": (
        "settlement_id bigint, trade_id bigint, settle_date date, amount decimal(18,2), "
        "currency string, counterparty string"
    ),
    "tgt_settlements": (
        "settlement_id bigint, trade_id bigint, settle_date date, amount decimal(18,2), "
        "currency string, counterparty string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet file or folder)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a trade table from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def column_names(name: str) -> list[str]:
    """Column names of a declared table, in order."""
    parts = re.split(r",\s*(?![^()]*\))", SCHEMAS[name])
    return [part.strip().split(" ")[0] for part in parts]


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Parquet written by a job or stream at ``path``, with its schema; an
    empty table when nothing has been written there yet (a stream that has
    not produced a micro-batch)."""
    from ledgerline.session import path_exists

    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)
