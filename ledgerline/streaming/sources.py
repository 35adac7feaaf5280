"""Trade tables read as streams of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerline.session import filesystem
from ledgerline.sources.tables import SCHEMAS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` as a streaming DataFrame with its declared
    schema. A table stored as a folder streams every file that lands in it; a
    table stored as one file streams that file. Files are taken in
    modification order, ``max_files_per_trigger`` at a time when given."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, hadoop_path = filesystem(spark, path)
    if fs.getFileStatus(hadoop_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(str(hadoop_path.getParent()))
