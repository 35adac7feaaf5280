"""Headed CSV in and out, in one dialect that round-trips.

The dialect: comma separated, a header row, fields quoted with ``"`` and
inner quotes doubled (so JSON text survives), NULL as an unquoted empty
field and the empty string as ``""``, white space kept, dates
``yyyy-MM-dd`` and timestamps ``yyyy-MM-dd HH:mm:ss`` with microseconds.

Reading takes a declared schema, all text, or inferred types. Inference
costs an extra pass over the data and is fragile (one ``N/A`` makes a number
column text), so declared schemas are preferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

DIALECT = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
    "multiLine": "false",
}

# On read, an unquoted empty field must stay NULL while a quoted one stays
# empty text. The parser hands the null marker to Spark for an unquoted empty
# field, so the marker is a character that plain text never holds.
NULL_MARKER = "\u0000"
READ_OPTIONS = {k: v for k, v in DIALECT.items() if k != "emptyValue"} | {
    "nullValue": NULL_MARKER,
    "emptyValue": "",
    "mode": "PERMISSIVE",
}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str = "infer",
    columns: list[str] | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read headed CSV files at ``path`` (a file, folder or glob).

    ``schema`` is a ``StructType`` or DDL string to declare the columns,
    ``"string"`` to read every column as text (``columns`` names them, else
    the header does), or ``"infer"`` to infer types with an extra pass
    (integers come back as bigint).
    ``multi_line`` allows quoted fields spanning lines, at the cost of
    reading each file in one task.
    """
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multi_line).lower())
    if schema == "infer":
        inferred = reader.option("inferSchema", "true").csv(path)
        # Ids are 64-bit: an integer column inferred as int is widened to bigint.
        return inferred.select(
            *[
                F.col(f.name).cast(LongType()) if isinstance(f.dataType, IntegerType) else F.col(f.name)
                for f in inferred.schema.fields
            ]
        )
    if schema == "string":
        if columns is None:
            return reader.option("inferSchema", "false").csv(path)
        schema = StructType([StructField(c, StringType()) for c in columns])
    return reader.schema(schema).csv(path)


def write_csv(frame: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``frame`` as headed CSV into folder ``path``.

    By default an existing folder is an error; ``mode="overwrite"`` replaces
    what the folder held, so writing twice leaves one copy. Each task writes
    its own part file; with ``single_file`` the rows are first gathered into
    one task, which suits small reports only."""
    if single_file:
        frame = frame.coalesce(1)
    frame.write.mode(mode).options(**DIALECT).csv(path)


def write_named_csv(spark: SparkSession, frame: DataFrame, file_path: str) -> None:
    """Write a small result as one CSV file named ``file_path``.

    The rows go through one task into a sibling staging folder, whose single
    part file is then renamed; the staging folder was made by this call and
    is removed afterwards. An existing file is never replaced.
    """
    staging = f"{file_path}._staging"
    write_csv(frame, staging, single_file=True)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    target = jvm.org.apache.hadoop.fs.Path(file_path)
    fs = target.getFileSystem(conf)
    parts = [
        s.getPath()
        for s in fs.listStatus(jvm.org.apache.hadoop.fs.Path(staging))
        if s.getPath().getName().startswith("part-")
    ]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    if fs.exists(target):
        raise FileExistsError(file_path)
    fs.rename(parts[0], target)
    fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
