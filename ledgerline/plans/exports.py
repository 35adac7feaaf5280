"""Exports of result tables as headed CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.plans.enrichment import lookup_enrich
from ledgerline.session import work_dir
from ledgerline.sources.csv import read_csv, write_csv


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched trades written as headed CSV to a new folder, replacing
    whatever the folder held, and read back with the same schema."""
    enriched = lookup_enrich(spark, data_dir)
    folder = work_dir(spark, "csv_sink")
    write_csv(enriched, folder, mode="overwrite")
    return read_csv(spark, folder, enriched.schema, multi_line=True)
