"""Keyed results kept up to date from a stream, in levels of sorted-out changes.

A stateful streaming aggregate (per key: newest row, first load, version
count) runs in ``update`` mode, so each micro-batch emits only the keys it
changed, with their new values. ``foreachBatch`` writes those rows to
``<table>/changes/<n>``, replacing that folder if the micro-batch is run again
after a failure, so every batch lands exactly once.

The table is the row of the highest batch per key (:func:`read_upserts`). So
that reads do not slow down as micro-batches add up, every ``FAN_IN`` changes
are merged into one run, every ``FAN_IN`` of those into a larger one, and so
on. A row is rewritten once per level, and a read opens fewer than ``FAN_IN``
folders per level. A merged run counts from the moment a small file names its
folder; until then readers use its parts, which stay where they are, so a
reader never sees half a run and a merge that was stopped is simply redone.

State lives in the checkpoint, one entry per key. At scale, use the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``), which keeps
it on disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from ledgerline.functions.columns import as_list
from ledgerline.session import list_names, path_exists, read_text, write_text

BATCH = "batch_id"
#: Changes, and then runs, that are merged into one.
FAN_IN = 8


def live_runs(spark: SparkSession, table: str) -> list[tuple[int, int, str]]:
    """``(first, last, folder)`` of the runs that make up the table now: the
    widest merged ones, and the changes that none of them covers."""
    merged = [tuple(map(int, name.split("-"))) for name in list_names(spark, f"{table}/merged")]
    changes = [int(name) for name in list_names(spark, f"{table}/changes")]
    runs, end = [], -1
    for first, last in sorted([*merged, *((n, n) for n in changes)], key=lambda run: (run[0], -run[1])):
        if last > end:
            runs.append((first, last))
            end = last
    return [
        (first, last, f"{table}/changes/{first}" if first == last else read_text(spark, f"{table}/merged/{first}-{last}").strip())
        for first, last in runs
    ]


def newest_rows(log: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch of every key, with that batch."""
    others = [c for c in log.columns if c not in keys]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), F.col(BATCH)).alias("_row"))
    return latest.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c) for c in log.columns])


def merge_runs(spark: SparkSession, table: str, keys: list[str], schema: StructType, batch_id: int) -> None:
    """Merge the runs that micro-batch ``batch_id`` completes, level by level."""
    width = FAN_IN
    while (batch_id + 1) % width == 0:
        first = batch_id + 1 - width
        name = f"{table}/merged/{first}-{batch_id}"
        if not path_exists(spark, name):
            parts = [folder for start, _, folder in live_runs(spark, table) if start >= first]
            folder = f"{table}/runs/{first}-{batch_id}-{uuid.uuid4().hex[:8]}"
            newest_rows(spark.read.schema(schema).parquet(*parts), keys).write.parquet(folder)
            write_text(spark, name, f"{folder}\n")
        width *= FAN_IN


def write_upserts(table: str, keys: str | Iterable[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each micro-batch's changed keys to
    its own folder of ``table`` and merging the runs it completes."""
    keys = as_list(keys)

    def write(changes: DataFrame, batch_id: int) -> None:
        numbered = changes.withColumn(BATCH, F.lit(batch_id).cast("long"))
        numbered.write.mode("overwrite").parquet(f"{table}/changes/{batch_id}")
        merge_runs(changes.sparkSession, table, keys, numbered.schema, batch_id)

    return write


def start_upserts(
    updates: DataFrame,
    table: str,
    keys: str | Iterable[str],
    checkpoint: str,
    name: str | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start keeping ``table`` up to date with the changed keys of a streaming
    aggregate. With ``available_now`` the query processes what has arrived and
    stops; otherwise it runs until stopped."""
    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.foreachBatch(write_upserts(table, keys)).start()


def read_upserts(spark: SparkSession, table: str, keys: str | Iterable[str], schema: StructType) -> DataFrame:
    """The current row of every key of ``table``; none before the first
    micro-batch. ``schema`` gives the row columns."""
    numbered = StructType([*schema.fields, StructField(BATCH, LongType())])
    folders = [folder for _, _, folder in live_runs(spark, table)]
    log = spark.read.schema(numbered).parquet(*folders) if folders else spark.createDataFrame([], numbered)
    return newest_rows(log, as_list(keys)).drop(BATCH)
