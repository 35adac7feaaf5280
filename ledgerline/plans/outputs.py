"""How jobs write what they compute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.sources.csv import write_csv


def write_result(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    """Write ``frame`` as Parquet beside ``path``, export it as headed CSV to
    ``path`` and return what was written as Parquet."""
    staged = write_stage(spark, frame, f"{path}.parquet")
    write_csv(staged, path)
    return staged


def write_stage(spark: SparkSession, frame: DataFrame, path: str) -> DataFrame:
    """Write an intermediate result as Parquet and read it back."""
    frame.write.mode("errorifexists").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
